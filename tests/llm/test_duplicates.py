"""Document, line and vector deduplication against brute force."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from eventide.llm import line_dedup, ngram_join, vector_dedup
from eventide.operators.persons import components
from tests.llm.rows import ODD_TEXTS, by_id, documents, invented_texts


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    nodes = {n for link in links for n in link}
    assert {r["node"]: r["component"] for r in found} == smallest_reachable(nodes, links)
    assert len(found) == len(nodes)


def shingles(text: str | None, size: int) -> frozenset:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 90)])
def test_document_links_are_exact(spark, size, percent):
    base = " ".join(f"w{i}" for i in range(60))
    variants = [base.replace(f"w{i} ", f"v{i} ", 1) for i in range(50)]  # one group with more variants than a frequent n-gram needs
    short = [" ".join(f"s{n}.{i}" for i in range(n)) for n in (8, 9, 11)]  # a word more is as much as they may differ by, for one n each
    longer = [t for text in short for t in (f"{text} more", f"other {text}")]
    texts = [*ODD_TEXTS, *ODD_TEXTS, *variants, *short, *longer, *invented_texts(150, seed=size)]
    docs = documents(spark, texts)
    ids = by_id(docs, "text")
    sets = {i: shingles(t, size) for i, (t,) in ids.items()}
    links = [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(sets, links)
    found = by_id(ngram_join.link_documents(docs, size, percent), "n_shingles", "component_id")
    assert found == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_document_links_of_an_empty_table(spark):
    assert ngram_join.link_documents(documents(spark, ["x"]).limit(0)).count() == 0


def test_shared_lines_go_from_all_but_the_last_document(spark):
    long = "This line is long enough"
    texts = [*ODD_TEXTS, *invented_texts(120), *[f" {long}\t\nown {i}\n{long.upper()}" for i in range(30)], f"{'x' * 30}\n{'x' * 30}"]
    docs = documents(spark, texts).withColumn("n_lines", docs_clash())
    holders, keys = defaultdict(set), {}
    for i, (text,) in by_id(docs, "text").items():
        lines = (text or "").split("\n")
        keys[i] = [(re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\v\f\r")), x) for x in lines]
        for key, _ in keys[i]:
            holders[key].add(i)
    expected = {}
    for i, lines in keys.items():
        kept = [x for k, x in lines if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert by_id(line_dedup.drop_shared_lines(docs), "n_lines", "n_dropped", "text") == expected


def docs_clash():
    from pyspark.sql import functions as F

    return F.lit(-1)


def test_line_bitmaps_are_compressed_bits(spark):
    docs = documents(spark, ["short\n" + "a shared line of some length"] * 3)
    rows = line_dedup.keep_bitmaps(docs).collect()
    assert {r["doc_id"] for r in rows} == {1, 4}
    assert all(np.unpackbits(np.frombuffer(zlib.decompress(r["keep"]), np.uint8))[:2].tolist() == [1, 0] for r in rows)


@pytest.mark.parametrize(("passes", "window"), [(0, 1024), (6, 1024), (6, 64)])
def test_vector_links_against_all_pairs(spark, monkeypatch, passes, window):
    monkeypatch.setattr(vector_dedup, "WINDOW", window)
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1):
        for _ in range(120):
            centre = rng.normal(size=16)
            rows += [(label, (centre + rng.normal(size=16) * 0.08).tolist()) for _ in range(rng.integers(1, 4))]
    centre = rng.normal(size=16)
    rows += [(0, (centre + rng.normal(size=16) * 0.03).tolist()) for _ in range(700)]  # one large group
    rows += [(1, centre.tolist())] * 50  # equal vectors
    rows += [(0, None), (0, [0.0] * 16), (0, [float("nan")] * 16), (0, [None] * 16), (None, [1.0] * 16), (None, [1.0] * 16), (0, []), (0, [1.0])]
    table = [(2 * i, vector, label) for i, (label, vector) in enumerate(rows)]
    vectors = spark.createDataFrame(table, "vec_id bigint, embedding array<double>, label int")
    usable = {i: (v, y) for i, v, y in table if v and None not in v and np.isfinite(v).all() and any(v) and y is not None and len(v) == 16}
    ids = np.array(list(usable))
    x = np.array([usable[i][0] for i in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([usable[i][1] for i in ids])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    true = dict(zip(ids.tolist(), linked.sum(axis=1).tolist()))
    groups = smallest_reachable([r[0] for r in table], [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(np.triu(linked)))])
    found = {r["vec_id"]: r for r in vector_dedup.link_vectors(vectors, passes=passes).collect()}
    assert found.keys() == groups.keys()
    assert all(r["n_links"] <= true.get(i, 0) for i, r in found.items())  # no link below the threshold
    assert sum(r["n_links"] for r in found.values()) >= 0.99 * sum(true.values())
    assert sum(r["component_id"] == groups[i] for i, r in found.items()) >= 0.99 * len(groups)
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


def test_vector_links_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    assert vector_dedup.link_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(3, [1.0, 0.0], 0), (3, [1.0, 0.0], 0), (4, [0.0, 1.0], 0), (None, [1.0, 0.0], 0)], schema)
    found = sorted(map(tuple, vector_dedup.link_vectors(rows.where("vec_id is not null")).collect()))
    assert found == [(3, 1, 3, True), (3, 1, 3, True), (4, 0, 4, True)]
    assert vector_dedup.link_vectors(rows).count() == 4


def test_copies_that_link_only_with_their_original(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 1 << 16)  # several blocks
    rng = np.random.default_rng(7)
    original = np.eye(64)[0]
    away = rng.normal(size=(4000, 64)) * (original == 0)
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    x = np.vstack([0.981 * original + np.sqrt(1 - 0.981**2) * away, original])
    linked = x @ x.T >= 0.98
    vectors = spark.createDataFrame([(i, v, 0) for i, v in enumerate(x.tolist())], "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.link_vectors(vectors).collect()}
    assert found == {i: (n - 1, 0) for i, n in enumerate(linked.sum(axis=1).tolist())}
