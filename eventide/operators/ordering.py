"""Result ordering for report tables.

Sorting is a global range-partitioned shuffle, so these are applied only to
report outputs (one row per day, step, event name or facet value), typically
right before export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXPLORER_KEYS = {"name": "event_name", "events": "events", "users": "users", "delta": "pct"}


def order_by_day(df: DataFrame, newest_first: bool = True) -> DataFrame:
    """Day rows newest (or oldest) first, with any total row (``is_total``) last."""
    day = F.col("d").desc_nulls_last() if newest_first else F.col("d").asc_nulls_last()
    keys: list[Column] = []
    if "is_total" in df.columns:
        keys.append(F.col("is_total").asc())
    return df.orderBy(*keys, day)


def order_by_metric(df: DataFrame, metric: str, *keys: str) -> DataFrame:
    """Descending by a metric, ties broken by the given keys ascending."""
    return df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def explorer_sort(explorer: DataFrame, key: str = "events", ascending: bool = False) -> DataFrame:
    """Sort the event explorer by name, events, users or delta; a NULL delta sorts lowest."""
    col = F.col(EXPLORER_KEYS[key])
    first = col.asc_nulls_first() if ascending else col.desc_nulls_last()
    return explorer.orderBy(first, F.col("event_name").asc())



def explorer_places(explorer: DataFrame) -> DataFrame:
    """Each event's place in the explorer's four orders, from 1; ties go by name.

    A change that is NULL is lower than any number. The windows run over one
    row per event name.
    """
    orders = {
        "by_name": [],
        "by_events": [F.col("events").desc()],
        "by_users": [F.col("users").desc()],
        "by_change": [F.col("pct").desc_nulls_last()],
    }
    places = [
        F.row_number().over(Window.orderBy(*keys, F.col("event_name").asc())).cast("int").alias(name)
        for name, keys in orders.items()
    ]
    return explorer.select("event_name", "grp", "events", "users", "pct", *places)
