"""Hard negatives for contrastive training, by exact integer scores from lookup tables.

Components become integers, and each vector is stored as bit planes: one bit of
eight components makes a byte. For eight components of an anchor a table of 256
entries holds the sum of every subset of them. The score of an anchor and a
vector is then read from these tables with the vector's bytes, plane by plane
from the highest, doubling the sum before each next plane. No multiplication is
needed, and the scores are whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.arrow import stored

#: How many vectors and anchors a task compares, and how many of them at once.
ROWS, ANCHORS, ROWS_AT_ONCE, ANCHORS_AT_ONCE = 8192, 4096, 4096, 64


def bit_planes(parts: np.ndarray) -> np.ndarray:
    """Integers (vectors, components) as bytes (planes, groups of eight components, vectors), the sign's plane first."""
    planes = int(max(parts.max(initial=0), ~parts.min(initial=0))).bit_length() + 1
    shifts = np.arange(planes - 1, -1, -1).reshape(-1, 1, 1)
    return np.packbits((parts >> shifts & 1).astype(np.uint8), axis=2).transpose(0, 2, 1)


def from_planes(planes: np.ndarray, size: int) -> np.ndarray:
    """The integers (vectors, components) of bit planes."""
    total = np.zeros((planes.shape[2], size), np.int64)
    for i, plane in enumerate(planes):
        bits = np.unpackbits(plane.T, axis=1, count=size)
        total = 2 * total + bits if i else -bits.astype(np.int64)
    return total


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight components the sums of all subsets, by the byte that names the subset: (groups, 256, anchors)."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 1, len(anchors)), anchors.dtype)
    for i in range(7, -1, -1):  # the first component has the byte's highest bit
        sums = np.concatenate([sums, sums + groups[:, i : i + 1]], axis=1)
    return sums


def score(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (vectors, anchors) of vectors given as bit planes with the anchors of the tables."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for i, plane in enumerate(planes):
        total += total
        for table, byte in zip(sums, plane):
            if i:
                total += table[byte]
            else:
                total -= table[byte]
    return total


def index_vectors(vectors: DataFrame) -> DataFrame:
    """The usable vectors as integers in bit planes: vec_id, label, size, planes."""

    def run(batches):
        for batch in batches:
            rows = []
            for i, label, value in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "embedding"))):
                if value and None not in value and None not in (i, label):
                    x = np.array([value], np.float64)
                    if np.isfinite(x).all():
                        parts = np.clip(np.floor(256 * x), -(2.0**62), 2.0**62).astype(np.int64)
                        rows.append((i, label, len(value), bit_planes(parts).tobytes()))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "label", "size", "planes"])

    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
    indexed = rows.mapInArrow(run, "vec_id bigint, label bigint, size int, planes binary")
    one = F.min(F.struct("label", "size", "planes")).alias("v")
    return indexed.groupBy("vec_id").agg(one).select("vec_id", "v.*")


def aligned_planes(values: list[bytes], size: int) -> np.ndarray:
    """The bit planes of several vectors as one array; shorter numbers get more copies of their sign's plane."""
    groups = -(-size // 8)
    most = max(map(len, values))
    padded = b"".join(v[:groups] * ((most - len(v)) // groups) + v for v in values)
    return np.frombuffer(padded, np.uint8).reshape(len(values), -1, groups).transpose(1, 2, 0)


def highest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first; at equal scores the smaller id comes first."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def compared(index: DataFrame, anchors: DataFrame, blocks: tuple[int, int], pick: Callable, columns: str) -> DataFrame:
    """All anchors against all vectors of their size, a block of each per group.

    ``pick`` gets an anchor (its row as a dict), the ids and labels of a block of
    vectors and its scores with them, and returns the rows to keep of this block.
    """
    a, c = blocks
    extra = [name for name in anchors.columns if name not in index.columns]
    rows = index.withColumn("c", F.pmod(F.xxhash64("vec_id"), F.lit(c))).withColumn("a", F.explode(F.sequence(F.lit(0), F.lit(a - 1)).cast("array<bigint>")))
    asked = anchors.withColumn("a", F.pmod(F.xxhash64("vec_id"), F.lit(a))).withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(c - 1)).cast("array<bigint>")))
    both = rows.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    names = [part.split()[0] for part in columns.split(", ")]

    def run(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        here = table.filter(pc.invert(table.column("asked")))
        questions = table.filter(table.column("asked")).select(["vec_id", "label", *extra]).to_pylist()
        found = []
        if len(here) and questions:
            ids, labels = (here.column(n).to_numpy() for n in ("vec_id", "label"))
            planes = aligned_planes(here.column("planes").to_pylist(), size)
            parts = from_planes(aligned_planes(table.filter(table.column("asked")).column("planes").to_pylist(), size), size)
            largest = float(np.abs(parts.astype(np.float64)).sum(axis=1).max()) * 2.0 ** len(planes)
            parts = parts.astype(np.int32 if largest < 2**31 else np.int64)
            for start in range(0, len(questions), ANCHORS_AT_ONCE):
                sums = subset_sums(parts[start : start + ANCHORS_AT_ONCE])
                cuts = range(0, len(ids), ROWS_AT_ONCE)
                scores = np.concatenate([score(sums, planes[:, :, i : i + ROWS_AT_ONCE]) for i in cuts]).astype(np.int64)
                for k, question in enumerate(questions[start : start + ANCHORS_AT_ONCE]):
                    found += pick(question, ids, labels, np.ascontiguousarray(scores[:, k]))
        values = list(zip(*found)) if found else [[]] * len(names)
        return pa.table([pa.array(v, pa.int64()) for v in values], names=names)

    # Few bytes need much work here, so the number of tasks follows the pairs of blocks, not the bytes.
    return both.repartition(4 * a * c, "size", "a", "c").groupBy("size", "a", "c").applyInArrow(run, columns)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as those of its own label.

    ``anchors`` says which rows are anchors. An anchor's positives are the
    ``positives`` rows of its label with the highest scores. For each of them
    the first ``negatives`` rows of other labels are returned whose score is
    ``low`` to ``high`` percent of the positive's: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score. The score is the inner
    product of components rounded down to 1/256, in units of 1/65536; ties go to
    the smaller vec_id. Fewer rows are returned where there are fewer.

    All rows are compared with all anchors. Rows without an id or label, and
    vectors that are null, empty or hold null or non-finite components take no
    part; vectors of different sizes are never compared. Of rows with the same
    vec_id one counts, the first by label and vector. Components beyond 2**54
    count as that, and sums beyond 64 bits wrap around. No rows give no rows.
    """
    index = stored(index_vectors(vectors))
    chosen = stored(index.join(vectors.where(anchors).select("vec_id").distinct(), "vec_id", "left_semi"))
    blocks = tuple(max(1, -(-rows.count() // most)) for rows, most in ((chosen, ANCHORS), (index, ROWS)))

    def nearest(question, ids, labels, scores):
        own = np.flatnonzero((labels == question["label"]) & (ids != question["vec_id"]))
        best = own[highest(ids[own], scores[own], positives)]
        return [(question["vec_id"], i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]

    def harder(question, ids, labels, scores):
        others, found = np.flatnonzero(labels != question["label"]), []
        other_ids, other_scores = ids[others], scores[others]
        for positive in question["positives"]:
            p = positive["score"]
            fit = np.flatnonzero((other_scores >= -(-low * p // 100)) & (other_scores <= high * p // 100))
            best = fit[highest(other_ids[fit], other_scores[fit], negatives)]
            pairs = zip(other_ids[best].tolist(), other_scores[best].tolist())
            found += [(question["vec_id"], positive["vec_id"], p, i, s) for i, s in pairs]
        return found

    def first(rows: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), vec_id))
        return rows.withColumn("rank", place).where(F.col("rank") <= k)

    near = first(compared(index, chosen, blocks, nearest, "anchor bigint, vec_id bigint, score bigint"), ["anchor"], "score", "vec_id", positives)
    answered = near.groupBy(F.col("anchor").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    columns = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    hard = compared(index, chosen.join(answered, "vec_id"), blocks, harder, columns)
    ranked = first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
