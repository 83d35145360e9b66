"""Small made-up corpora with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

ODD_TEXTS = [None, "", " ", "\n\n", "one", "two words", "a\tb\x0bc", " x y", "<|endoftext|> x", "é \U0001f600\U0001f600", "é" * 40, "A a A a"]


def invented_texts(n: int, seed: int = 1) -> list[str | None]:
    """Random words in lines, with exact and near copies and lines that many texts share."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgéñ", k=rng.randint(1, 7))) for _ in range(300)]
    shared = [" ".join(rng.choices(vocabulary, k=9)) for _ in range(3)]
    texts: list[str | None] = []
    for _ in range(n):
        if texts and rng.random() < 0.4:
            words = (rng.choice(texts) or "").split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8))]
            texts.append("\n".join(lines + [x.upper() + " " for x in shared if rng.random() < 0.3]))
    return texts


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame([(3 * i + 1, t, None, f"host{i % 2}", None) for i, t in enumerate(texts)], SCHEMA).repartition(5)


def by_id(df: DataFrame, *columns: str) -> dict:
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}
