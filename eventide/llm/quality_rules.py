"""Rules on a text's own repetition, and on lines that its host repeats.

Besides rules on single texts, lines are counted over all documents of a host.
Lines that too many of a host's documents hold are boilerplate; a document of
which little is left without them is rejected.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrow import map_batches, stored
from eventide.llm.lines import hashes, line_key, windows

WORD_CHARACTERS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def text_figures(text: str) -> dict[str, int]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated windows."""
    tokens = text.encode("utf-8", "surrogatepass").split()
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\v\f\r"):
            repeated_lines += line in seen
            seen.add(line)
    repeated_words = 0
    if len(tokens) > WINDOW:
        runs = windows(hashes(tokens), WINDOW)
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        if len(starts):
            covered = np.zeros(len(tokens) + 1, np.int64)
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + WINDOW, -1)
            repeated_words = int((np.cumsum(covered[:-1]) > 0).sum())
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    return {
        "n_words": len(tokens),
        "word_chars": len(text) - spaces,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": repeated_words,
    }


def judge_texts(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_line_percent: float = 5.0,
    min_line_documents: int = 20,
    min_left_percent: int = 30,
) -> DataFrame:
    """Per document its figures, ``base_failed`` by its own text, and ``kept``.

    A line is boilerplate if more than ``max_line_percent`` of the host's
    documents hold it, and at least ``min_line_documents``. A document is kept
    if its own text passes, and if at least ``min_left_percent`` of its words
    stand in other lines. Null texts count as empty; null hosts are one host.
    """

    def step(columns):
        rows = []
        for text in columns["text"].to_pylist():
            text = text or ""
            lines: dict[str, int] = {}
            for line in text.split("\n"):
                if n := len(line.encode("utf-8", "surrogatepass").split()):
                    key = line_key(line)
                    lines[key] = lines.get(key, 0) + n
            keys = hashes([k.encode("utf-8", "surrogatepass") for k in lines]).view(np.int64)
            rows.append((*text_figures(text).values(), keys.tolist(), list(lines.values())))
        return {"doc_id": columns["doc_id"], "host": columns["host"]} | dict(zip(list(kinds)[2:], zip(*rows)))

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kinds = {"doc_id": "bigint", "host": "string"} | dict.fromkeys(counts, "bigint")
    kinds |= {"lines": "array<bigint>", "line_words": "array<bigint>"}
    hosted = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    judged = stored(map_batches(hosted, lambda: step, kinds).withColumn("row", F.monotonically_increasing_id()))

    sizes = judged.groupBy("host").agg(F.count("*").alias("documents"))
    lines = judged.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    lines = lines.select("row", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    often = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_line_documents)
    often = often.join(sizes, "host").where(F.col("n") * 100 > F.col("documents") * max_line_percent)
    often = stored(often.select("host", "line"))
    removed = lines.join(often, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("removed"))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return judged.join(removed, "row", "left").select(
        "doc_id",
        *counts,
        left.alias("n_words_left"),
        failed.alias("base_failed"),
        (~failed & (100 * left >= min_left_percent * F.col("n_words"))).alias("kept"),
    )
