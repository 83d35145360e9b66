"""Fill-in-the-middle training texts: a middle part moved behind what surrounds it.

A text is cut between lines. To find the cuts it is split into chunks where a
rolling hash of its last bytes says so, hence the same passage gives the same
chunks in every document. How many lines and characters a chunk has is computed
once and remembered by its content; a document's cuts follow from adding up the
counts of its chunks, and only the chunk that holds a cut is searched.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrow import map_batches

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes that the rolling hash sees, chunks' mean and largest size, and how many bytes of chunks are remembered.
WINDOW, MEAN, LARGEST, REMEMBERED = 32, 1024, 1 << 16, 1 << 25
#: A number for each byte, spread over 32 bits.
SPREAD = (np.arange(1, 257, dtype=np.uint64) * 0x9E3779B97F4A7C15 >> np.uint64(32)).astype(np.uint32)
#: Bytes that go on with a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end: where its last ``WINDOW`` bytes hash to a small number, or at the largest size."""
    rolling = SPREAD[np.frombuffer(text, np.uint8)]
    seen = 1
    while seen < WINDOW:  # the sum over twice as many bytes, from the sums before
        rolling[seen:] += rolling[:-seen] << np.uint32(seen)
        seen *= 2
    small = np.flatnonzero(rolling[WINDOW - 1 :] < (1 << 32) // MEAN) + WINDOW
    ends, start = [], 0
    for end in [*small.tolist(), len(text)]:
        ends += [*range(start + LARGEST, end, LARGEST), end] if end > start else []
        start = end
    return ends


class Chunks:
    """Line ends and characters of chunks, remembered by their content."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, int]] = {}
        self.size = 0

    def counts(self, chunk: bytes) -> tuple[int, int]:
        found = self.known.get(chunk)
        if found is None:
            found = chunk.count(b"\n"), len(chunk.translate(None, CONTINUATION))
            self.size += len(chunk)
            if self.size > REMEMBERED:
                self.known, self.size = {}, len(chunk)
            self.known[chunk] = found
        return found


class Lines:
    """The lines of a text, counted by its chunks."""

    def __init__(self, text: bytes, chunks: Chunks):
        self.text, self.ends = text, chunk_ends(text) if text else []
        self.starts = [0, *self.ends]
        counts = [chunks.counts(text[a:b]) for a, b in zip(self.starts, self.ends)]
        self.lines = [0, *accumulate(lines for lines, _ in counts)]
        self.chars = [0, *accumulate(chars for _, chars in counts)]
        self.n = self.lines[-1] + (not text.endswith(b"\n") if text else 0)

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters in front of the cut after so many lines."""
        if lines == 0:
            return 0, 0
        if lines == self.n:
            return len(self.text), self.chars[-1]
        i = bisect_left(self.lines, lines) - 1
        chunk = self.text[self.starts[i] : self.ends[i]]
        end = int(np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10)[lines - self.lines[i] - 1]) + 1
        return self.starts[i] + end, self.chars[i] + len(chunk[:end].translate(None, CONTINUATION))


def rearrange(text: bytes, key: str, chunks: Chunks, percent: int, spm_percent: int) -> tuple:
    """A text's number of lines, form, length of prefix and middle in characters, and the new text."""
    lines = Lines(text, chunks)
    digest = sha256(key.encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= percent:
        return lines.n, "plain", None, None, text
    (a, prefix_chars), (b, chars) = (lines.after(n) for n in sorted((h1 % (lines.n + 1), h2 % (lines.n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < spm_percent:
        return lines.n, "spm", prefix_chars, chars - prefix_chars, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return lines.n, "psm", prefix_chars, chars - prefix_chars, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Every document with its middle at the end: doc_id, n, form, prefix_chars, middle_chars and text.

    ``n`` is the number of lines. ``percent`` of the documents are rearranged,
    and ``spm_percent`` of those have the suffix first (``spm``), the others the
    prefix (``psm``). The cuts depend only on ``seed`` and doc_id, so repeated rows
    give repeated results. Null and empty texts, and texts with one of the marks,
    stay as they are (``plain``, without lengths); a null text becomes an empty
    one. A null doc_id counts as an empty one. An empty table gives no rows.
    """

    def start():
        chunks = Chunks()

        def run(batch: dict) -> dict:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            rows = [rearrange(t or b"", f"{seed}:{'' if i is None else i}", chunks, percent, spm_percent) for i, t in zip(ids, texts)]
            return dict(zip(("n", "form", "prefix_chars", "middle_chars", "text"), zip(*rows))) | {"doc_id": ids}

        return run

    columns = {"doc_id": "bigint", "n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "text": "binary"}
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return map_batches(rows, start, columns).withColumn("text", F.col("text").cast("string"))


def restored(text: str | Column = "text", form: str | Column = "form") -> Column:
    """The original text, from a rearranged one and its form."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    parts = F.split(text, "<[PSM]>")
    order = F.when(form == "psm", F.array(F.lit(1), F.lit(3), F.lit(2))).otherwise(F.array(F.lit(2), F.lit(3), F.lit(1)))
    joined = F.array_join(F.transform(order, lambda i: F.get(parts, i)), "")
    return F.when(form == "plain", text).otherwise(joined)
