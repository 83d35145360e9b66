"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Text and label (``y``) of at most ``per_class`` documents of each class that aren't held out.

    The same documents are taken every time, in the order of a hash of their
    ids. Null labels don't count. The sample of ids is small by construction
    and is broadcast.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(~held_out() & F.col("y").isin(0, 1))
    classes = [rows.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(classes[0].unionAll(classes[1])), "doc_id")
