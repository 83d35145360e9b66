"""Personal data, quality rules and the two classifiers on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import pii, quality_classifier, quality_rules, toxicity
from eventide.llm.labels import held_out
from tests.llm.rows import ODD_TEXTS, by_id, documents, invented_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v // 10 + v % 10 for v in values) % 10 == 0


def holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in found.split(".") if kind == "ip"),
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain_spans(text: str | None) -> list[tuple]:
    found = [(m.start(), k, m.end()) for k, (_, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if holds([*PATTERNS][k], m[0])]
    return sorted(found)


def test_known_forms_are_found_as_the_patterns_say(spark):
    rng = random.Random(1)
    parts = ["a.b@c.de", "@", ".", "x@y", "1.2.3.4", "300.1.1.1", "4539 1488 0343 6467", "4539148803436467", "+1 (988) 555-2485", "+", "-", " ", "7", "é", "a", "_d@e.f", "001.02.3.4"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(600)] + ODD_TEXTS + ["a" * 50_000 + " " + "1" * 50_000]
    docs = documents(spark, texts)
    found = by_id(pii.find_personal_data(docs), "spans")
    for i, (text,) in by_id(docs, "text").items():
        known = [(s["start"], s["rank"] - 1, s["end"]) for s in found[i][0] if s["known"]]
        assert known == plain_spans(text), text


def test_contexts_discover_identifiers_of_unknown_form(spark):
    # Invented contact lines; the last two numbers have no known form.
    known = [f"some text dial +1 (988) 555-24{i:02} now" for i in range(20)]
    docs = documents(spark, known + ["please dial 555-0199 now", "other dial 77-12/9 now.", "chapter 555-0100 of the book"])
    spans = by_id(pii.find_personal_data(docs), "spans")
    assert [[(s["kind"], s["known"]) for s in spans[i][0]] for i in (61, 64, 67)] == [[("phone", False)], [("phone", False)], []]
    masked = by_id(pii.mask(docs), "text")
    assert masked[61] == ("please dial [phone] now",) and masked[1] == ("some text dial [phone] now",)


def test_contexts_discover_identifiers_with_spaces(spark):
    # Invented contact lines; the numbers after the first twenty have no known form.
    known = [f"some text dial +1 (988) 555-24{i:02} now" for i in range(20)]
    spaced = ["please dial 0912 345 678", "dial (0913) 345 - 679, or come at 10 30", "chapter 0914 345 680 of the book"]
    masked = by_id(pii.mask(documents(spark, known + spaced)), "text")
    assert [masked[i][0] for i in (61, 64, 67)] == ["please dial [phone]", "dial [phone], or come at 10 30", spaced[2]]


def test_contexts_read_whole_words_at_any_distance(spark):
    # Invented contact lines: a long word or much white space in front of the number.
    long, gap = "telephone" * 9, " " * 300
    known = [f"text {long} +1 (988) 555-24{i:02}" for i in range(20)] + [f"text ring{gap}+1 (988) 555-25{i:02}" for i in range(20)]
    more = [f"{long} 555-0199", f"x{long[1:]} 555-0198", "ring 555-0197"]
    masked = by_id(pii.mask(documents(spark, known + more)), "text")
    assert [masked[3 * i + 1][0] for i in (40, 41, 42)] == [f"{long} [phone]", more[1], "ring [phone]"]


def test_discovery_goes_on_while_new_patterns_appear(spark, monkeypatch):
    monkeypatch.setattr(pii, "MIN_SCORE", 0.3)
    # Invented numbers: each word shares some with the word before it, and only the first stands by known ones.
    texts = [f"first +1 (988) 555-24{i:02}" for i in range(30)]
    for pair, n in ((("first", "second"), 12), (("second", "third"), 5), (("third", "fourth"), 3)):
        texts += [f"{word} 77-{n}/{'abcdefghijkl'[i]}" for i in range(n) for word in pair]
    masked = by_id(pii.mask(documents(spark, texts)), "text")
    assert {t for t, in masked.values()} == {f"{word} [phone]" for word in ("first", "second", "third", "fourth")}


def test_masking_keeps_columns_of_any_name(spark):
    docs = documents(spark, ["mail a.b@c.de", None]).selectExpr("*", "1 AS _s", "2 AS _e", "3 AS _k", "4 AS _start", "5 AS kind")
    rows = pii.mask(docs).orderBy("doc_id").collect()
    assert rows[0].asDict() | {"text": None} == docs.orderBy("doc_id").first().asDict() | {"text": None}
    assert [r["text"] for r in rows] == ["mail [email]", None]
    assert pii.mask(docs.limit(0)).count() == 0


def plain_figures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_figures_against_a_plain_count(spark):
    docs = documents(spark, [*ODD_TEXTS, *invented_texts(60), "a b c d e f a b c d e\na b\n\na b\n a b", "x " * 50])
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = by_id(quality_rules.judge_texts(docs), *columns)
    for i, (text,) in by_id(docs, "text").items():
        figures = plain_figures(text)
        assert found[i] == (*figures, figures[0] < 10 or 100 * figures[4] > 20 * figures[0])


def test_documents_of_host_boilerplate_are_rejected(spark):
    rng = random.Random(3)
    own = [" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(20)) for _ in range(200)]
    boilerplate = "all rights reserved by the owners of this large and friendly host of pages"
    texts = [f"{t}\n{boilerplate}" for t in own] + [boilerplate.upper()] * 5
    kept = by_id(quality_rules.judge_texts(documents(spark, texts)), "kept", "base_failed")
    assert [kept[3 * i + 1] for i in range(205)] == [(True, False)] * 200 + [(False, False)] * 5


def labelled(spark, texts, label, name):
    docs = documents(spark, texts)
    rows = [(3 * i + 1, int(label(t)), None) for i, t in enumerate(texts)] + [(10**9, 1, None)]
    other = "toxic" if name == "quality" else "quality"
    return docs, spark.createDataFrame(rows, f"doc_id bigint, {name} int, {other} int")


def test_quality_rules_separate_held_out_documents(spark):
    texts = [(t or "") if i % 3 else re.sub(r"\b ", "### ", t or "") for i, t in enumerate(invented_texts(900, seed=8))]
    docs, labels = labelled(spark, texts, lambda t: "###" not in t, "quality")
    rows = quality_classifier.score_quality(docs, docs, labels).join(labels, "doc_id").select("score", "quality").toPandas()
    assert ((rows["score"] >= 0.3) == (rows["quality"] == 1)).mean() > 0.97


def test_labels_of_held_out_documents_change_nothing(spark):
    texts = [(t or "") if i % 3 else re.sub(r"\b ", "### ", t or "") for i, t in enumerate(invented_texts(300, seed=8))]
    docs, labels = labelled(spark, texts, lambda t: "###" not in t, "quality")
    labels = labels.withColumn("toxic", 1 - F.col("quality"))
    flipped = labels.select("doc_id", *(F.when(held_out(), 1 - F.col(c)).otherwise(F.col(c)).alias(c) for c in ("quality", "toxic")))
    scores = [by_id(quality_classifier.score_quality(docs, docs, some), "score") for some in (labels, flipped)]
    assert scores[0] == scores[1] and len(set(scores[0].values())) > 1
    assert by_id(toxicity.score_toxicity(docs, labels), "score") == by_id(toxicity.score_toxicity(docs, flipped), "score")


def test_quality_score_goes_into_the_column_asked_for(spark):
    docs, labels = labelled(spark, ["a b", None], lambda t: True, "quality")
    rows = quality_classifier.score_quality(docs.withColumn("score", F.lit(-5.0)), docs, labels, "_score").collect()
    assert {r["score"] for r in rows} == {-5.0} and all(0 <= r["_score"] <= 1 for r in rows)


def test_scores_without_labels_and_of_odd_texts(spark):
    docs, labels = labelled(spark, ODD_TEXTS, lambda t: True, "quality")
    for some in (labels, labels.limit(0)):
        scores = [r["score"] for r in quality_classifier.score_quality(docs, docs, some).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
        scores = [r["score"] for r in toxicity.score_toxicity(docs, some.withColumn("toxic", F.lit(0))).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)


def test_toxic_words_anywhere_in_long_texts_are_found(spark):
    rng = random.Random(6)
    texts = []
    for i in range(700):
        words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 4))) for _ in range(rng.choice([30, 90, 400]))]
        if i % 2:  # made-up insults
            for at in rng.sample(range(len(words)), 4):
                words[at] = rng.choice(["Zorkish", "zorkface,", "quibbler"])
        texts.append(" ".join(words))
    docs, labels = labelled(spark, texts, lambda t: re.search("zork|quib", t.lower()) is not None, "toxic")
    rows = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").select("score", "toxic").toPandas()
    assert ((rows["score"] >= 0.5) == (rows["toxic"] == 1)).mean() > 0.95


def test_ends_of_long_unknown_words_count():
    rng = random.Random(2)
    toxic = np.arange(600) % 2
    # Made-up words that differ by class only after their tenth letter.
    texts = [" ".join("".join(rng.choices("abcdefgh", k=10)) + ("zzzz" if y else "eeee") for _ in range(20)) for y in toxic]
    evidence, network = toxicity.fit(texts[:400], toxic[:400])
    scores = toxicity.score_group([toxicity.words(t) for t in texts[400:]], evidence, network)
    assert ((scores >= 0.5) == (toxic[400:] == 1)).mean() > 0.95


def test_windows_cover_every_word():
    for n in (0, 1, toxicity.WINDOW, toxicity.WINDOW + 1, 1000):
        starts = toxicity.window_starts(n)
        assert starts[0] == 0 and starts[-1] + toxicity.WINDOW >= n
        assert all(0 < b - a <= toxicity.STRIDE for a, b in pairwise(starts))


def test_gradients_of_the_network():
    network, rng = toxicity.Network(3), np.random.default_rng(0)
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    network.training = True
    evidence, chars = rng.normal(size=(192, 2)), toxicity.letters([rng.bytes(n) for n in rng.integers(0, 16, 192)])
    at, real = np.arange(192).reshape(3, 64), np.arange(64) < np.array([64, 10, 3])[:, None]
    y = np.array([1, 0, 1])

    def loss():
        logits = network.forward(network.inputs(evidence, chars), at, real)[0]
        return np.mean(np.logaddexp(0, logits) - y * logits)

    for name, gradient in network.gradients(evidence, chars, at, real, y).items():
        place = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        value, sides = network.p[name][place], []
        for step in (1e-3, -1e-3):
            network.p[name][place] = value + step
            sides.append(loss())
        network.p[name][place] = value
        assert abs((sides[0] - sides[1]) / 2e-3 - gradient[place]) < 1e-4
