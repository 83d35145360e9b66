"""Linking documents whose word n-gram sets are nearly equal.

Two sets whose Jaccard similarity reaches the threshold differ by at most
``slack(n)`` of the n members of either, so under any common order of the
n-grams their first ``slack(n) + l`` members share at least ``l``. Small sets
are joined on the subsets of two (l = 2) of those members, which are many but
rarely equal by chance. Large sets would have too many subsets; they scan the
inverted lists of single members (l = 1), where small sets near the boundary
also stand. The boundary is where subsets begin to cost more than scanning.

N-grams that many documents share come last in the order, so boilerplate
makes no candidates. Groups of copies don't make pairs either: equal sets are
one node, and the nodes of a list are first compared with one of them; only
nodes that this leaves in different components are compared with each other.
Two bounds keep most of these comparisons from becoming pairs: how many members
a set has skipped before it came to the list, and a sketch that shows how much
two sets differ at least.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrow import stored
from eventide.llm.graph import Filter
from eventide.llm.lines import hashes, windows, words
from eventide.operators.persons import components

#: N-grams in more sets than this come last in the order.
FREQUENT = 10
#: A sketch has this many numbers of 64 bits.
SKETCH = 8


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The hashes of a text's distinct n-grams, sorted."""
    return np.unique(windows(hashes(words(text)), size))


def node_of(members: np.ndarray) -> int:
    """One 64-bit hash for a whole set."""
    mixed = members * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return int((mixed * np.uint64(0xBF58476D1CE4E5B9)).sum(dtype=np.uint64).view(np.int64))


def sketch(members: np.ndarray) -> np.ndarray:
    """For each slot of a small table, whether an odd number of members falls into it.

    Each member that only one of two sets has changes one slot, so two sketches
    differ in no more bits than their sets in members.
    """
    slots = np.bincount((members >> np.uint64(20)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH)
    return np.packbits((slots & 1).astype(np.uint8)).view(np.int64)


def map_sets(docs: DataFrame, size: int, chosen: Filter | None, make: Callable, columns: str) -> DataFrame:
    """Rows that ``make`` returns for doc_ids and their sets, a thousand at a time.

    ``chosen`` leaves documents out by the hash of their id. Sets are several
    times as large as texts, so they are made anew where they are needed and
    never stored for all documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chosen is not None:
                batch = batch.filter(pa.array(chosen.has(batch.column("mark").to_numpy())))
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield make(part.column("doc_id"), [shingle_set(t.as_py(), size) for t in part.column("text")])

    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("mark")).mapInArrow(run, columns)


def shingle_sets(docs: DataFrame, size: int, chosen: Filter | None = None, share: int = 100) -> DataFrame:
    """Each document's set: doc_id, node (equal for equal sets; null for the empty set), n, sketch, members (bytes).

    ``share`` is how many hundredths of the members, and one more, are given; smallest hashes first.
    """

    def make(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        columns = [
            pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
            pa.array(list(map(len, sets)), pa.int64()),
            pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
            pa.array([s[: 1 + len(s) * share // 100].tobytes() for s in sets], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "node", "n", "sketch", "members"])

    return map_sets(docs, size, chosen, make, "doc_id bigint, node bigint, n bigint, sketch array<bigint>, members binary")


def slack(n: int, percent: int) -> int:
    """How many of n members a set linked with this one may lack."""
    return n * (100 - percent) // 100


def list_keys(members: np.ndarray, percent: int, boundary: int, frequent: Filter) -> tuple[np.ndarray, np.ndarray]:
    """The lists that a set stands in, as hashes, and its reach in each.

    The reach is how many members the set can share with another one if a list's
    members are the first that both have: all but those skipped before.
    """
    n = len(members)
    spare = slack(n, percent)
    late = frequent.has(members)
    members = np.concatenate([members[~late][: spare + 2], members[late][: spare + 2]])
    keys, skipped = [members[:0]], [np.empty(0, np.int64)]
    if n < boundary and 100 * n >= percent * (n + 1):  # smaller sets link with equal ones only
        first, second = np.triu_indices(min(n, spare + 2), 1)
        pairs = members[first] * np.uint64(0xC2B2AE3D27D4EB4F) + members[second]
        keys.append(pairs ^ (pairs >> np.uint64(32)))
        skipped.append(second - 1)
    if 100 * n >= percent * boundary and spare:
        keys.append(members[: spare + 1])
        skipped.append(np.arange(len(keys[-1])))
    return np.concatenate(keys), n - np.concatenate(skipped)


def list_rows(
    docs: DataFrame, size: int, chosen: Filter, percent: int, boundary: int, frequent: Filter, wanted: Filter | None = None
) -> DataFrame:
    """A row per set and list: list, node, n, reach. ``wanted`` leaves out lists that can't matter."""

    def make(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        lists = [list_keys(s, percent, boundary, frequent) for s in sets]
        if wanted is not None:
            lists = [(keys[mask], reach[mask]) for keys, reach in lists for mask in [wanted.has(keys)]]
        times = [len(keys) for keys, _ in lists]
        columns = [np.concatenate([keys for keys, _ in lists]).view(np.int64)]
        columns += [np.repeat(np.array(x, np.int64), times) for x in (list(map(node_of, sets)), list(map(len, sets)))]
        columns.append(np.concatenate([reach for _, reach in lists]))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["list", "node", "n", "reach"])

    return map_sets(docs, size, chosen, make, "list bigint, node bigint, n bigint, reach bigint")


def first_members(docs: DataFrame, size: int, share: int) -> DataFrame:
    """So many hundredths of each set's members, and one more, one a row in the column list; smallest hashes first."""

    def make(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        members = np.concatenate([s[: 1 + len(s) * share // 100] for s in sets]).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(members)], names=["list"])

    return map_sets(docs, size, None, make, "list bigint")


def can_share_enough(percent: int) -> Column:
    """Whether the sets of two rows of a list can reach the threshold with what they have left to share."""
    return F.least("reach", "other_reach") * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent


def alike(x: str, y: str, percent: int) -> Column:
    """Whether two sets, as structs of n and sketch, may reach the threshold by their sketches."""
    different = " + ".join(f"bit_count({x}.sketch[{i}] ^ {y}.sketch[{i}])" for i in range(SKETCH))
    return F.expr(f"({different}) * {100 + percent} <= {100 - percent} * ({x}.n + {y}.n)")


def with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with the nodes' values of a column as x and y."""
    left, right = (nodes.select(F.col("node").alias(n), F.col(column).alias(m)) for n, m in (("a", "x"), ("b", "y")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")


def differences(x: np.ndarray, y: np.ndarray) -> int:
    """How many members one of two sets has and the other hasn't."""
    return len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True))


def verified(pairs: DataFrame, docs: DataFrame, heads: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold; ``heads`` has each node's sketch and names a document of it."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = stored(with_both(pairs, heads, "head").where(alike("x", "y", percent)).select("a", "b"))
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(heads, "node")
    sets = shingle_sets(docs, size, Filter(named, "mark")).where("node is not null")
    sets = stored(sets.select("node", "members"))

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                first, second = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                keep.append((100 + percent) * differences(first, second) <= (100 - percent) * (len(first) + len(second)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_both(pairs, sets, "members").mapInArrow(compare, "a bigint, b bigint")


def boundary_by_cost(counts: DataFrame, percent: int) -> int:
    """The set size from which scanning lists costs less than enumerating subsets.

    With slack s, a set has (s + 2)(s + 1) / 2 subsets of two, or scans s + 1
    lists of the corpus's mean length as a list member sees it.
    """
    seen, rows = counts.where(F.col("count") <= FREQUENT).agg(F.sum(F.col("count") * F.col("count")), F.sum("count")).first()
    mean_length = (seen or 1) / (rows or 1)
    return int(np.ceil(2 * mean_length)) * 100 // (100 - percent)


def link_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """The group of near-equal documents that each document belongs to.

    Words are what stands between ASCII white space, with A-Z in lower case; a
    document's set has its distinct runs of ``size`` words, or all its words
    as one where there are fewer. Documents link when their sets' Jaccard
    similarity is at least ``percent`` hundredths; ``percent`` is below 100.
    Returns doc_id, n_shingles and component_id, the smallest doc_id that
    links reach. Documents without words, or null texts, link with nothing.
    """
    sets = stored(shingle_sets(docs, size, share=0).drop("members"))
    head = F.first(F.struct("n", "sketch")).alias("head")
    heads = stored(sets.where("node is not null").groupBy("node").agg(F.xxhash64(F.min("doc_id")).alias("mark"), head))
    # Twice as many members as lists use, since the order may skip frequent ones.
    counts = stored(first_members(docs, size, 2 * (100 - percent)).groupBy("list").count().where("count > 1"))
    frequent = Filter(counts.where(F.col("count") > FREQUENT), "list")
    boundary = boundary_by_cost(counts, percent)

    one_each = Filter(heads, "mark")
    lists = list_rows(docs, size, one_each, percent, boundary, frequent)
    lists = lists.groupBy("list").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    lists = stored(lists.where("first <> last").select("list"))
    rows = stored(list_rows(docs, size, one_each, percent, boundary, frequent, Filter(lists, "list")).distinct())

    # The set that skipped least is the likeliest to be what the others are copies of.
    leader = F.max_by(F.struct("node", "n", "reach"), F.struct(F.col("reach") / F.col("n"), "node")).alias("lead")
    leaders = rows.groupBy("list").agg(leader, F.count("*").alias("length")).where("length > 1")
    leaders = leaders.select("list", "length", *(F.col(f"lead.{c}").alias(f"other_{c}") for c in ("node", "n", "reach")))
    led = stored(rows.join(leaders, "list"))
    first = led.where("node <> other_node").where(can_share_enough(percent))
    first = stored(verified(first.select(F.col("node").alias("a"), F.col("other_node").alias("b")), docs, heads, size, percent))
    group = components(first)

    # What the leaders didn't join: compare nodes of different components within a list. In long lists sketches are compared at once.
    placed = led.join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lead = group.select(F.col("node").alias("other_node"), F.col("component").alias("lead_component"))
    placed = placed.join(lead, "other_node", "left").withColumn("apart", F.col("component") != F.coalesce("lead_component", "other_node"))
    placed = placed.select("list", "node", "n", "reach", "component", "apart", "length")
    long = placed.where(F.col("length") > FREQUENT).join(heads.select("node", "head"), "node")
    placed = stored(placed.where(F.col("length") <= FREQUENT).unionByName(long, allowMissingColumns=True).drop("length"))
    others = placed.select("list", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "reach", "component", "head")))
    rest = placed.where("apart").join(others, "list").where("component <> other_component").where(can_share_enough(percent))
    rest = rest.where(F.coalesce(alike("head", "other_head", percent), F.lit(True)))
    second = verified(rest.select(F.col("node").alias("a"), F.col("other_node").alias("b")), docs, heads, size, percent)

    group = components(first.unionAll(second))
    members = sets.select("doc_id", "node", "n").join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = stored(members)
    smallest = members.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
