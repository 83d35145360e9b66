"""Packing documents into training sequences of a fixed number of tokens.

Only 1 to ``capacity - 1`` tokens are possible for a document's last open
piece, so the whole packing problem is a table of counts by length. The plan
is made on that table: at most two pieces above a third of the capacity fit
one sequence, so large pieces are matched greedily (each with the largest
partner that fits), and smaller pieces go, longest first, into the tightest
gap that holds them. Spark then numbers the pieces of each length and looks
every piece's place up in the plan. No task sees more than its own rows, and
the driver sees counts only.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.arrow import TYPES, stored
from eventide.llm.vocabulary import as_bytes, byte_level_encoder

#: Pieces of one length that one task numbers.
BLOCK_ROWS = 100_000


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Each document's token ids with an end token, cut into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids (little-endian
    unsigned 32-bit integers). The first piece takes what is left over by the
    full ones. A null text counts as empty: its only token is the end token.
    """

    def run(batches):
        encode = byte_level_encoder(tokenizer_file).encode
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc, text in zip(batch.column("doc_id")[at : at + 500].to_pylist(), texts[at : at + 500].to_pylist()):
                    ids = as_bytes([*encode(text or ""), end_id])
                    first = (len(ids) // 4 - 1) % capacity + 1
                    cuts = [0, *range(first, len(ids) // 4 + 1, capacity)]
                    rows += [(doc, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                kinds = ("bigint", "int", "bigint", "bigint", "binary")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, TYPES[k]) for c, k in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for so many pieces of each length.

    Returns runs (length, first rank, number of pieces, first sequence,
    offset): the run's pieces go, one each, into consecutive sequences, all
    at the same offset. The number of runs depends on the capacity only.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    used: defaultdict[int, int] = defaultdict(int)
    left = {n: c for n, c in counts.items() if c}
    gaps: list[int] = []  # the sizes of the gaps there are, sorted
    open_at: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of (first sequence, number)
    sequences = 0

    def place(length: int, n: int, first: int, offset: int) -> None:
        runs.append((length, used[length], n, first, offset))
        used[length] += n
        left[length] -= n

    def leave_gap(gap: int, first: int, n: int) -> None:
        if gap:
            if not open_at[gap]:
                insort(gaps, gap)
            open_at[gap].append((first, n))

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((n for n in reversed(large) if n <= capacity - length and left[n] > (n == length)), 0)
            n = min(left[length], left[partner]) if partner else left[length]
            n = left[length] // 2 if partner == length else n
            place(length, n, sequences, 0)
            if partner:
                place(partner, n, sequences, length)
            leave_gap(capacity - length - partner, sequences, n)
            sequences += n
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            i = bisect_left(gaps, length)
            if i == len(gaps):
                n = -(-left[length] // (capacity // length))
                leave_gap(capacity, sequences, n)
                sequences += n
                continue
            gap = gaps[i]
            first, n = open_at[gap].pop()
            if not open_at[gap]:
                gaps.pop(i)
            taken = min(n, left[length])
            place(length, taken, first, capacity - gap)
            leave_gap(gap - length, first, taken)
            if taken < n:
                leave_gap(gap, first + taken, n - taken)
    return runs


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign every piece (with columns doc_id, piece, length) a sequence_id and an offset in it.

    Other columns are kept. Pieces fill their sequence from offset 0 without
    gaps; sequence numbers run from 0. An empty table stays empty. Repeated
    rows are pieces of their own. Pieces of a hot length are numbered in
    blocks, each by its own task.
    """
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 << 20))
    pieces = stored(pieces.withColumn("_block", block))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).toLocalIterator()}
    blocks = max([1, *(-(-n // BLOCK_ROWS) for n in counts.values())])
    pieces = pieces.withColumn("_block", F.col("_block") % blocks)
    per_block = pieces.groupBy("length", "_block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_block.select("length", "_block", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_block").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("_rank", within).join(offsets, ["length", "_block"])

    table = np.array(sorted(plan_sequences(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    span = 1 << 40  # more than there are pieces of one length
    keys = table[:, 0] * span + table[:, 1]

    def look_up(batches):
        for batch in batches:
            key = batch.column("_key").to_numpy()
            run = table[np.searchsorted(keys, key, side="right") - 1]
            sequence = run[:, 3] + key % span - run[:, 1]
            kept = [name for name in batch.schema.names if name != "_key"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(sequence), pa.array(run[:, 4])],
                names=[*kept, "sequence_id", "offset"],
            )

    keyed = ranked.withColumn("_key", F.col("length") * span + F.col("_rank") + F.col("_before"))
    keyed = keyed.drop("_block", "_rank", "_before")
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in keyed.dtypes if name != "_key")
    return keyed.mapInArrow(look_up, f"{kinds}, sequence_id bigint, offset bigint")
