"""Hard negatives, fill-in-the-middle texts and page texts against plain versions.

All vectors, texts and pages are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import fill_in_middle, hard_negatives, html_text
from tests.llm.rows import ODD_TEXTS, documents, invented_texts

VECTORS = "vec_id bigint, label int, embedding array<float>, score string, a bigint, planes string"


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "own", 1, None) for r in rows], VECTORS).repartition(3)


def plain_negatives(rows, anchors, positives, negatives) -> set:
    usable = {}
    for i, label, value in rows:
        if value and None not in (i, label, *value) and all(map(math.isfinite, value)):
            usable[i] = (label, [math.floor(256 * float(np.float32(x))) for x in value])
    found = set()
    for a, (label, own) in usable.items():
        if a in anchors:
            scores = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in usable.items() if len(v) == len(own))
            near = [(-s, i) for s, i in scores if usable[i][0] == label and i != a][:positives]
            for p, i in near:
                hard = [(-s, j) for s, j in scores if usable[j][0] != label and 30 * p <= -100 * s <= 90 * p][:negatives]
                found |= {(a, i, rank, j, p, s) for rank, (s, j) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("size", [3, 8, 21])
def test_hard_negatives_equal_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 50)  # several blocks
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rng = random.Random(size)
    rows = [(i, i % 3, [rng.choice([0.0, -1.0, rng.gauss(0, 1), 0.25]) for _ in range(size)]) for i in range(0, 240, 2)]
    rows += [(i, 1, [0.5] * size) for i in range(301, 330)]  # ties
    rows += [(500, 1, None), (501, None, [0.5] * size), (502, 1, []), (503, 1, [None] * size), (504, 1, [math.inf] * size), (505, 2, [0.5] * (size + 1)),
             (506, 2, [0.0] * size), (None, 2, [0.5] * size), (507, 2, [3000.0] * size)]
    found = hard_negatives.mine_hard_negatives(vectors(spark, rows + rows[:9]), F.col("vec_id") % 5 == 1, 4, 6).collect()
    expected = plain_negatives(rows, {i for i in range(1000) if i % 5 == 1}, 4, 6)
    assert len(found) == len(expected) > 100
    assert {tuple(r) for r in found} == expected


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.mine_hard_negatives(vectors(spark, []), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors(spark, [(1, 1, [0.5])]), F.lit(True)).count() == 0


def test_scores_of_large_and_negative_numbers_are_exact():
    rng = np.random.default_rng(5)
    for bits in (1, 9, 28):
        x, y = (rng.integers(-(1 << bits), 1 << bits, (n, 13)) for n in (40, 7))
        planes = hard_negatives.bit_planes(x)
        assert (hard_negatives.from_planes(planes, 13) == x).all()
        assert (hard_negatives.score(hard_negatives.subset_sums(y), planes) == x @ y.T).all()


def plainly_rearranged(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    first = h[3] % 100 < 50
    joined = f"<S>{suffix}<P>{prefix}<M>{middle}" if first else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if first else "psm", len(prefix), len(middle), joined


def test_middles_move_and_return(spark):
    passage = "\n".join(t or "" for t in invented_texts(40, seed=8))
    texts = [*ODD_TEXTS, *ODD_TEXTS, *invented_texts(120, seed=9), "a <M> b", "ends <\nP>", "\n" * 300_000, "x" * 200_000, "é\n" * 70_000,
             passage, f"other start\n{passage}", f"{passage}<"]
    docs = documents(spark, texts).withColumnRenamed("lang", "form").withColumn("n", F.lit("own"))
    rows = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored()).collect()
    given = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        expected = plainly_rearranged(r["doc_id"], given[r["doc_id"]])
        assert tuple(r[c] for c in ("n", "form", "prefix_chars", "middle_chars", "text")) == expected
        assert r["back"] == (given[r["doc_id"]] or "")
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
    assert {r["form"] for r in fill_in_middle.fill_in_middle(docs, percent=0).collect()} == {"plain"}


def test_shared_passages_share_chunks():
    passage = "\n".join(t or "" for t in invented_texts(40, seed=8)).encode()
    chunks = []
    for text in (passage, b"something else in front, " + passage):
        ends = fill_in_middle.chunk_ends(text)
        chunks.append({text[a:b] for a, b in zip([0, *ends], ends)})
    assert len(chunks[0]) > 5 and len(chunks[0] - chunks[1]) <= 1
    assert max(np.diff([0, *fill_in_middle.chunk_ends(b"x" * 300_000)])) <= fill_in_middle.LARGEST


def page(body: str) -> str:
    return f"<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_main_text_of_one_page():
    html = page(
        "<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div>"
        "<article class=post-12><header><h1>A &amp; B</h1></header><p><b>First\n  line,<br>same block<p>Second &lt;p&gt; &eacute;"
        "<script>if (a</b) {}</script><aside>See also</aside><ul><li>one<li>two</ul><form><input>Your mail</form>"
        "<div class='ad-slot'>Buy</div><!-- no --><table><tr><td>x<td>y</tr></table></p></div>"
        "<section id=comments><p>Nice post " + "really " * 200 + "</section></article><footer>(c)</footer>"
    )
    assert html_text.main_text(html) == "A & B\nFirst line, same block\nSecond <p> é\none\ntwo\nx y"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("  plain\ttext ", "plain text"), ("<p>open", "open"), ("</p></div>closed<b", "closed"), (page(""), ""), ("a<!-- b", "a"),
    ("<b>" * 5000 + "deep" + "</i>" * 5000, "deep"), ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"), (page("<p>" + "w " * 100_000), "w " * 99_999 + "w"),
])
def test_odd_pages(html, text):
    assert html_text.main_text(html) == text


def test_a_host_agrees_on_the_container(spark):
    """A short text beside a long unmarked list is found where the host's other pages have theirs."""
    def story(text, beside):
        return page(f"<div class='grid g-{len(text)}'><div class='x{len(text)} text'><p>{text}</p></div><div class=y><p>{beside}</p></div></div>")

    long, beside = "prose " * 200, "something else " * 9
    pages = [(i, f"https://News.example.com/{i}", story(long + str(i), beside), None) for i in range(9)]
    pages += [(20, "https://news.example.com/short", story("brief", beside), None), (21, "https://other.example.com/", story("brief", beside), None),
              (22, None, story("brief", beside), None), (23, "no url", None, None), (None, "https://news.example.com/null", "", None)]
    table = spark.createDataFrame(pages + pages[:2], "page_id bigint, url string, html string, host string")
    found = html_text.extract_text(spark, table.withColumn("paths", F.lit(1))).collect()
    assert len(found) == len(pages) + 2
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[3] == (long + "3") and texts[20] == "brief"
    assert texts[21] == texts[22] == beside.strip() and texts[23] == texts[None] == ""
    assert html_text.extract_text(spark, table.limit(0)).count() == 0
