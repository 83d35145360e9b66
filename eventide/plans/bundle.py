"""Report bundle: one nested document per report for publishing.

The bundle nests report tables that have one row per day, step or event name,
so assembling it in one row is bounded by the calendar and the spec, never by
event volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nested(df: DataFrame, order: list[str]) -> DataFrame:
    """All rows of a small report table as one sorted array of structs."""
    return df.agg(F.sort_array(F.collect_list(F.struct(*order, *[c for c in df.columns if c not in order]))).alias("rows"))


def report_bundle(
    bounds: DataFrame,
    tables: dict[str, DataFrame],
    spec: DataFrame,
    generated_at: dt.datetime,
) -> DataFrame:
    """One row: build time, date range, funnel spec, each table nested, and the JSON document.

    ``tables`` maps a name to a report table; each becomes an array of its
    rows sorted by its leading columns.
    """
    spec_rows = nested(spec, ["feature", "step_order"]).scalar()
    cols = [
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        F.struct(F.col("lo"), F.col("hi")).alias("date_range"),
        spec_rows.alias("spec"),
    ]
    for name, df in tables.items():
        cols.append(nested(df, df.columns[:2]).scalar().alias(name))
    doc = bounds.select(*cols)
    return doc.withColumn("document", F.to_json(F.struct(*[F.col(c) for c in doc.columns]), {"ignoreNullFields": "false"}))
