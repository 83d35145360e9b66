"""Dropping lines that many documents share.

Line hashes are range-partitioned together with their document, so that even
a line that a third of all documents hold is spread over many tasks. Each task
streams its sorted rows and reports runs of documents, not lines. What comes
back per document is a compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrow import map_batches, stored
from eventide.llm.lines import hashes, line_key


def line_table(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct long line: line (hash), doc_id, positions."""

    def run(batches):
        for batch in batches:
            keys, ids, positions = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own: dict[str, list[int]] = {}
                for at, line in enumerate((text or "").split("\n")):
                    if len(line) >= min_chars and len(key := line_key(line)) >= min_chars:
                        own.setdefault(key, []).append(at)
                keys += (k.encode("utf-8", "surrogatepass") for k in own)
                ids += [doc] * len(own)
                positions += own.values()
            lines = pa.array(hashes(keys).view(np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [lines, pa.array(ids, pa.int64()), pa.array(positions, pa.list_(pa.int32()))],
                names=["line", "doc_id", "positions"],
            )

    kinds = "line bigint, doc_id bigint, positions array<int>"
    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, kinds)


def runs_of_documents(lines: DataFrame) -> DataFrame:
    """Per task and line that may be shared: line, n (documents) and holder (the largest of them).

    Rows arrive sorted by line and then document, largest first. A line that
    lies within the task and has one document only isn't reported.
    """

    def run(batches):
        last = None  # the run that the previous batch left open
        for batch in batches:
            if not batch.num_rows:
                continue
            line, doc = (batch.column(c).to_numpy() for c in ("line", "doc_id"))
            new = np.flatnonzero(np.diff(line, prepend=~line[0]) | np.diff(doc, prepend=~doc[0]))
            line, doc = line[new], doc[new]
            starts = np.flatnonzero(np.diff(line, prepend=~line[0]))
            found = [line[starts], np.diff(starts, append=len(line)), doc[starts]]
            edge = np.zeros(len(starts), bool)
            edge[[0, -1]] = True
            if last == (line[0], doc[0]):  # the same document went on in this batch
                found[1][0] -= 1
            last = (line[-1], doc[-1])
            keep = ((found[1] > 1) | edge) & (found[1] > 0)
            yield pa.RecordBatch.from_arrays([pa.array(x[keep], pa.int64()) for x in found], names=["line", "n", "holder"])

    ordered = lines.select("line", "doc_id").repartitionByRange("line", F.desc("doc_id"))
    return ordered.sortWithinPartitions("line", F.desc("doc_id")).mapInArrow(run, "line bigint, n bigint, holder bigint")


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Which lines of each document stay: doc_id, n_dropped, keep (compressed bits by line).

    A line is compared without surrounding white space and with A-Z in lower
    case. Lines of at least ``min_chars`` code points that ``min_documents``
    documents hold stay only in the document with the largest doc_id.
    Documents that keep all their lines have no row. Null texts have one
    empty line; rows without doc_id are left out.
    """
    lines = stored(line_table(docs, min_chars))
    shared = runs_of_documents(lines).groupBy("line").agg(F.sum("n").alias("n"), F.max("holder").alias("holder"))
    shared = stored(shared.where(F.col("n") >= min_documents).select("line", "holder"))
    dropped = lines.join(shared, "line").where("doc_id <> holder")
    dropped = dropped.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"))

    def step(columns):
        positions = [np.asarray(p) for p in columns["positions"].to_pylist()]
        bits = []
        for p in positions:
            keep = np.ones(p.max() // 8 * 8 + 8, bool)  # later lines stay, too
            keep[p] = False
            bits.append(zlib.compress(np.packbits(keep).tobytes()))
        return {"doc_id": columns["doc_id"], "n_dropped": [len(p) for p in positions], "keep": bits}

    return map_batches(dropped, lambda: step, {"doc_id": "bigint", "n_dropped": "bigint", "keep": "binary"})


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """The documents with their shared lines dropped, as ``keep_bitmaps`` says.

    All columns stay; ``text`` has the lines that are left, and n_lines and
    n_dropped tell how many there were and how many went. A null text comes
    back as empty.
    """
    names = docs.columns
    joined = docs.join(keep_bitmaps(docs, min_chars, min_documents).withColumnsRenamed({"n_dropped": "_lines_dropped", "keep": "_lines_kept"}), "doc_id", "left")
    kinds = dict(docs.dtypes)

    def run(batches):
        for batch in batches:
            texts, counts = [], []
            for text, keep in zip(batch.column("text").to_pylist(), batch.column("_lines_kept").to_pylist()):
                lines = (text or "").split("\n")
                counts.append(len(lines))
                if keep:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)].tolist()
                    lines = [x for x, bit in zip(lines, bits + [1] * (len(lines) - len(bits))) if bit]
                texts.append("\n".join(lines))
            columns = {name: batch.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
            columns |= {"n_lines": pa.array(counts, pa.int64()), "n_dropped": batch.column("_lines_dropped").fill_null(0)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = ", ".join(f"`{n}` {k}" for n, k in (kinds | {"n_lines": "bigint", "n_dropped": "bigint"}).items())
    return joined.mapInArrow(run, schema)
