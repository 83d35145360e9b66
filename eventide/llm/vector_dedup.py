"""Near-duplicate vectors by sorted projection passes.

Each pass sorts the vectors of a label by the signs of their products with
random directions, one after another. Similar vectors agree in most signs, so
they come to lie close together, and every vector is compared with a bounded
window of neighbours. What one pass separates, another brings together.

A group can be larger than a window. Where even the far end of a window is
about as close as two copies of one original are, a vector is crowded. All
crowded vectors of a label are compared with each other, in blocks of bounded
size with a task for each pair of blocks.

Passes compare rounded vectors and only propose groups. Within each group all
pairs are then compared in double precision, again in blocks, which gives the
links that count. Equal vectors are one vector with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrow import stored
from eventide.operators.persons import components

#: About how many numbers the vectors of a block have together, and how many vectors are compared with a block at once.
BLOCK, STRIPE = 1 << 19, 512
#: With how many neighbours on either side a pass compares each vector at least, and how many of them are a window's far end.
WINDOW, FAR_END = 1024, 32
#: By how much rounding to 16 bits may change a cosine.
ROUNDING = 0.001
PAIRS = "a bigint, b bigint"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """All rows with their usable vectors at length 1: vec_id, label, size, vector (doubles as bytes); NULL for others."""

    def run(batches):
        for batch in batches:
            rows = []
            for i, label, value in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "embedding"))):
                row = (i, None, None, None)
                if value and None not in value and None not in (i, label):
                    x = np.array(value, np.float64)
                    if np.isfinite(x).all() and x.any():
                        x /= np.abs(x).max()  # squares of very large or small components stay finite
                        row = (i, label, len(x), (x / np.linalg.norm(x)).tobytes())
                rows.append(row)
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "label", "size", "vector"])

    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
    return rows.mapInArrow(run, "vec_id bigint, label bigint, size int, vector binary")


def projected(rows: DataFrame, passes: int) -> DataFrame:
    """Every vector once per pass: pass, label, size, signs (of 64 products), vec_id, vector (16-bit floats as bytes)."""

    def run(batches):
        directions = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                x = np.frombuffer(b"".join(own.column("vector").to_pylist()), np.float64).reshape(-1, size)
                rounded = pa.array([v.tobytes() for v in x.astype(np.float16)], pa.binary())
                for i in range(passes):
                    if (size, i) not in directions:
                        directions[size, i] = np.random.default_rng((size, i)).normal(size=(size, 64))
                    signs = np.packbits(x @ directions[size, i] > 0, axis=1).view(">i8")[:, 0].astype(np.int64)
                    columns = [pa.array(np.full(len(x), i, np.int32)), own.column("label"), own.column("size"), pa.array(signs)]
                    names = ["pass", "label", "size", "signs", "vec_id", "vector"]
                    yield pa.RecordBatch.from_arrays([*columns, own.column("vec_id"), rounded], names=names)

    schema = "pass int, label bigint, size int, signs bigint, vec_id bigint, vector binary"
    return rows.select("label", "size", "vec_id", "vector").mapInArrow(run, schema)


Block = tuple[np.ndarray, np.ndarray]


def block_of(ids: bytes, vectors: bytes) -> Block:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float16).reshape(len(ids), -1).astype(np.float32)


def neighbour_pairs(before: Block, after: Block, threshold: float) -> list[tuple[int, int | None]]:
    """Links that connect what two neighbouring blocks connect, and (vector, None) for crowded vectors."""
    (i, x), (j, y) = before, after
    pairs = [(i[a], j[b]) for a, b in compare(x, y, threshold - ROUNDING, i is j)[2]]
    if i is not j:
        near = 2 * threshold**2 - 1 - ROUNDING  # the least cosine of two vectors that link with the same one
        pairs += [(k, None) for k in i[(x @ y[-FAR_END:].T >= near).mean(axis=1) >= 0.5]]
        pairs += [(k, None) for k in j[(y @ x[:FAR_END].T >= near).mean(axis=1) >= 0.5]]
    return pairs


def pairs_table(pairs: list) -> pa.Table:
    a, b = zip(*pairs) if pairs else ([], [])
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Block]]:
    """The vectors of each pass, label and size in pieces of WINDOW rows, the last one shorter, from sorted rows."""
    current, ids, vectors = None, [], []
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("pass", "label", "size", "vec_id", "vector"))
        for *key, i, vector in zip(*columns):
            if ids and (key != current or len(ids) == WINDOW):
                yield tuple(current), block_of(np.array(ids, np.int64).tobytes(), b"".join(vectors))
                ids, vectors = [], []
            current = key
            ids.append(i)
            vectors.append(vector)
    if ids:
        yield tuple(current), block_of(np.array(ids, np.int64).tobytes(), b"".join(vectors))


def window_pairs(rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) as in ``neighbour_pairs``, from all passes.

    A task compares the windows within its range of the order. The vectors at
    both ends of the range are then compared with those of the next ranges.
    """
    order = ["pass", "label", "size", "signs", "vec_id"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    names = ["a", "b", "pass", "label", "size", "border", "place", "ids", "vectors"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]

    def batch_of(rows):
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def run(batches):
        task, last, before = TaskContext.get().partitionId(), None, None

        def end(key, block, border, place):
            return (None, None, *key, border, place, block[0].tobytes(), block[1].astype(np.float16).tobytes())

        for key, block in sorted_runs(batches):
            pairs = neighbour_pairs(block, block, threshold)
            if last is None:
                yield batch_of([end(key, block, task, 1)])
            if key == last:
                pairs += neighbour_pairs(before, block, threshold)
                joined = [np.concatenate(c)[-WINDOW:] for c in zip(before, block)]
            else:
                joined = block
            yield batch_of([(a, b, *[None] * 7) for a, b in pairs])
            last, before, tail = key, block, joined
        if last is not None:
            yield batch_of([end(last, tail, task + 1, 0)])

    schema = "a bigint, b bigint, pass int, label bigint, size int, border int, place int, ids binary, vectors binary"
    found = stored(ranges.mapInArrow(run, schema))

    def meet(table: pa.Table) -> pa.Table:
        if len(table) < 2:
            return pairs_table([])
        ends = sorted(zip(*(table.column(c).to_pylist() for c in ("place", "ids", "vectors"))))
        return pairs_table(neighbour_pairs(*(block_of(i, v) for _, i, v in ends), threshold))

    borders = found.where("ids is not null").groupBy("pass", "label", "size", "border").applyInArrow(meet, PAIRS)
    return found.where("a is not null").select("a", "b").unionAll(borders).distinct()


def packed_blocks(rows: DataFrame) -> DataFrame:
    """A row per block: label, size, blocks (of the label), block, ids, copies and vectors (as bytes)."""
    sizes = rows.groupBy("label", "size").agg(F.ceil(F.count("*") * F.col("size") / BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(sizes, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    keys = ["label", "size", "blocks", "block"]

    def pack(table: pa.Table) -> pa.Table:
        packed = table.select(keys).slice(0, 1)
        for name, column in {"ids": "vec_id", "copies": "copies"}.items():
            packed = packed.append_column(name, pa.array([table.column(column).to_numpy().tobytes()]))
        return packed.append_column("vectors", pa.array([b"".join(table.column("vector").to_pylist())]))

    schema = "label bigint, size int, blocks int, block int, ids binary, copies binary, vectors binary"
    return dealt.select(*keys, "vec_id", "copies", "vector").groupBy(*keys).applyInArrow(pack, schema)


def compare(
    x: np.ndarray, y: np.ndarray, threshold: float, same: bool, copies: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """How many links each vector of x and of y has with the other block, and enough links to connect what all connect.

    ``same`` says that x and y are one block, whose vectors don't link with
    themselves. Links are only counted if ``copies`` says how many vectors each
    vector of x and of y stands for.
    """
    of_x, of_y, links = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64), []
    group = np.arange(len(y))  # equal for vectors of y that the links so far connect
    for start in range(0, len(x), STRIPE):
        linked = x[start : start + STRIPE] @ y.T >= threshold
        if same:
            np.fill_diagonal(linked[:, start:], False)
        if copies:
            of_x[start : start + STRIPE] = linked @ copies[1]
            of_y += copies[0][start : start + STRIPE] @ linked
        for i in np.flatnonzero(linked.any(axis=1)):
            others = np.flatnonzero(linked[i])
            groups = group[others]
            if (groups == groups[0]).all():
                links.append((start + i, others[0]))
            else:
                links += [(start + i, others[k]) for k in np.unique(groups, return_index=True)[1]]
                group[np.isin(group, groups)] = groups[0]
    return of_x, of_y, links


def block_links(blocks: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b), and rows (a, n) with the number of links that vector a has in a pair of blocks."""
    paired = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))

    def run(table: pa.Table) -> pa.Table:
        a, b, n = [np.empty(0, np.int64)], [], []
        same = table.column("i")[0] == table.column("j")[0]
        if same or len(table) == 2:  # a block may have got no vectors
            ids = [np.frombuffer(v, np.int64) for v in table.column("ids").to_pylist()]
            x = [np.frombuffer(v, np.float64).reshape(len(k), -1) for k, v in zip(ids, table.column("vectors").to_pylist())]
            copies = [np.frombuffer(v, np.int64) for v in table.column("copies").to_pylist()]
            of_x, of_y, links = compare(x[0], x[-1], threshold, same, (copies[0], copies[-1]))
            first, second = np.array(links, np.int64).reshape(-1, 2).T
            a, b = [ids[0][first]], ids[-1][second].tolist()
            for own, count in [(ids[0], of_x)] if same else [(ids[0], of_x), (ids[1], of_y)]:
                a.append(own[count > 0])
                n += count[count > 0].tolist()
        columns = np.concatenate(a), b + [None] * len(n), [None] * len(b) + n
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "n"])

    return paired.select("label", "size", "i", "j", "ids", "copies", "vectors").groupBy("label", "size", "i", "j").applyInArrow(run, "a bigint, b bigint, n bigint")


def proposed_groups(rows: DataFrame, threshold: float, passes: int) -> DataFrame:
    """The vectors that may link with others, with their proposed group in place of the label."""
    pairs = stored(window_pairs(projected(rows, passes), threshold))
    crowded = pairs.where("b is null").select(F.col("a").alias("vec_id"))
    among_crowded = block_links(packed_blocks(rows.join(crowded, "vec_id", "left_semi")), threshold)
    links = pairs.where("b is not null").unionAll(among_crowded.where("b is not null").select("a", "b"))
    groups = components(links).withColumnRenamed("node", "vec_id")
    return rows.drop("label").join(groups, "vec_id").withColumnRenamed("component", "label")


def link_vectors(vectors: DataFrame, threshold: float = 0.98, passes: int = 6) -> DataFrame:
    """Groups of near-equal vectors: vec_id, n_links, component_id and kept.

    Vectors link when their labels are equal and their cosine, in double
    precision, reaches the threshold. Vectors that are null, zero or hold
    null or non-finite components link with nothing, nor do vectors without a
    label or of different sizes. ``component_id`` is the smallest vec_id that
    links reach, ``kept`` marks one vector of each group. Repeated rows are
    vectors of their own that link with each other; an empty table gives no rows.

    More passes find more of the links between vectors that few others are
    close to. With 0 passes all vectors of a label are compared with each other,
    which misses nothing and takes time that grows with the square of a label's
    size.
    """
    same = ["label", "size", "digest"]
    units = unit_vectors(vectors).withColumn("digest", F.sha2("vector", 256))
    distinct = units.where("vector is not null").groupBy(*same)
    rows = stored(distinct.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    candidates = rows if passes == 0 else proposed_groups(rows, threshold, passes)
    links = stored(block_links(packed_blocks(candidates), threshold))
    group = components(links.where("b is not null")).withColumnRenamed("node", "vec_id")
    counts = links.where("n is not null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    found = rows.drop("vector").join(group, "vec_id", "left").join(counts, "vec_id", "left")
    found = found.select(
        *same,
        F.coalesce("component", "vec_id").alias("component"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    component = F.coalesce("component", "vec_id")
    return units.drop("vector").join(found, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
