"""The event log: tier merge, day parsing and row slicing.

The export has two tiers. ``final`` rows are the finished daily export;
``intraday`` rows are a provisional copy of days not yet finalized, and they
may repeat part of the final rows of the same day. The *log* every report reads
is all final rows plus the intraday rows of days that have no final row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.params import event_day

FINAL = "final"
INTRADAY = "intraday"


def day_index(raw: DataFrame) -> DataFrame:
    """One row per distinct ``event_date``: whether it has final rows, and the parsed day.

    Bounded by the number of calendar days in the export's span.
    """
    finals = F.max((F.col("tier") == FINAL).cast("int")).alias("_finals")
    return raw.groupBy("event_date").agg(finals).withColumn("_day", event_day())


def _merged(raw: DataFrame) -> DataFrame:
    """Rows kept by the tier rule, with the day index columns attached."""
    days = F.broadcast(day_index(raw))
    tier = F.col("tier")
    keep = (tier == FINAL) | ((tier == INTRADAY) & (F.coalesce(F.col("_finals"), F.lit(0)) == 0))
    return raw.join(days, on="event_date", how="left").where(keep)


def tier_merge(raw: DataFrame, prefer_final: bool = True) -> DataFrame:
    """Final rows plus intraday rows of days without final rows, multiplicity kept.

    With ``prefer_final=False`` both tiers are kept whole, so a day present in
    both counts twice (how a plain wildcard read over both exports behaves).

    One scan of the export is probed against a per-day index (one row per
    calendar day of the export's span, a few thousand rows for decades of
    data), so the index is broadcast and the event rows are never shuffled.
    Reading the export once, rather than once per tier, halves the scan when
    tiers are not stored in separate partitions.
    """
    if not prefer_final:
        return raw.where(F.col("tier").isin(FINAL, INTRADAY))
    return _merged(raw).select(*raw.columns)


def event_log(raw: DataFrame) -> DataFrame:
    """The tier-merged log with ``d``, the parsed day, added.

    The broadcast per-day index both decides the tier rule and supplies the
    parsed day, so each shard string is parsed once per day rather than once
    per event.
    """
    return _merged(raw).select(*raw.columns, F.col("_day").alias("d"))


def tier_overlap(raw: DataFrame) -> DataFrame:
    """Days present in both tiers, with the row count of each tier."""
    return (
        raw.where(F.col("tier").isin(FINAL, INTRADAY))
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("tier") == FINAL).alias("final_rows"),
            F.count_if(F.col("tier") == INTRADAY).alias("intraday_rows"),
        )
        .where((F.col("final_rows") > 0) & (F.col("intraday_rows") > 0))
    )


def _shard(day: date) -> str:
    return day.strftime("%Y%m%d")


def date_range_scan(log: DataFrame, start: date, end: date) -> DataFrame:
    """Rows whose day lies in ``[start, end]``; no rows when ``start > end``.

    The string bound on ``event_date`` prunes day partitions and reaches the
    Parquet scan as a pushed filter; the parsed-day bound keeps the result
    exact for malformed shard names.
    """
    if start > end:
        return log.limit(0)
    return log.where(
        F.col("event_date").between(_shard(start), _shard(end))
        & event_day().between(F.lit(start), F.lit(end))
    )


def event_slice(
    log: DataFrame,
    stream_id: str | None = None,
    versions: list[str] | tuple[str, ...] = (),
    countries: list[str] | tuple[str, ...] = (),
    names: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Keep rows of one surface, versions, countries and event names.

    OR within a list, AND across lists. An empty list adds no predicate at
    all (``isin()`` of nothing would match nothing). NULL never matches.
    """
    cond = F.lit(True)
    if stream_id is not None:
        cond = cond & (F.col("stream_id") == F.lit(stream_id))
    if versions:
        cond = cond & F.coalesce(F.col("app_info.version").isin(*versions), F.lit(False))
    if countries:
        cond = cond & F.coalesce(F.col("geo.country").isin(*countries), F.lit(False))
    if names:
        cond = cond & F.coalesce(F.col("event_name").isin(*names), F.lit(False))
    return log.where(cond)


# Reference SQL (DuckDB) for the log, used by tests as an independent statement
# of the tier merge, day parsing and parameter lookup. Each query's reference
# SQL starts with this prefix and selects from ``log``.
LOG_SQL = """
WITH log AS (
  SELECT e.*,
         CAST(try_strptime(e.event_date, '%Y%m%d') AS DATE) AS d,
         list_filter(e.event_params, lambda p: p.key = 'feature_name')[1].value.string_value AS feature_name,
         list_filter(e.event_params, lambda p: p.key = 'style')[1].value.string_value AS style,
         list_filter(e.event_params, lambda p: p.key = 'utm_source')[1].value.string_value AS utm_source,
         list_filter(e.event_params, lambda p: p.key = 'model_id')[1].value.string_value AS model_id,
         list_filter(e.event_params, lambda p: p.key = 'agent_id')[1].value.string_value AS agent_id,
         list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
         list_filter(e.event_params, lambda p: p.key = 'duration_ms')[1].value.int_value AS duration_ms
  FROM app_events e
  WHERE e.tier = 'final'
     OR (e.tier = 'intraday'
         AND NOT EXISTS (SELECT 1 FROM app_events f WHERE f.tier = 'final' AND f.event_date = e.event_date))
)
"""

TIER_MERGE_SQL = """
SELECT * FROM app_events e
WHERE e.tier = 'final'
   OR (e.tier = 'intraday'
       AND NOT EXISTS (SELECT 1 FROM app_events f WHERE f.tier = 'final' AND f.event_date = e.event_date))
"""

TIER_OVERLAP_SQL = """
SELECT event_date,
       CAST(count(*) FILTER (WHERE tier = 'final') AS BIGINT) AS final_rows,
       CAST(count(*) FILTER (WHERE tier = 'intraday') AS BIGINT) AS intraday_rows
FROM app_events
GROUP BY event_date
HAVING count(*) FILTER (WHERE tier = 'final') > 0 AND count(*) FILTER (WHERE tier = 'intraday') > 0
"""

DATE_RANGE_SCAN_SQL = """
SELECT * EXCLUDE (d, feature_name, style, utm_source, model_id, agent_id, ga_session_id, duration_ms)
FROM (""" + LOG_SQL + """ SELECT * FROM log) l
WHERE d BETWEEN DATE '${start}' AND DATE '${end}'
"""

EVENT_SLICE_SQL = """
SELECT * EXCLUDE (d, feature_name, style, utm_source, model_id, agent_id, ga_session_id, duration_ms)
FROM (""" + LOG_SQL + """ SELECT * FROM log) l
WHERE stream_id = '${stream_id}'
  AND app_info.version IN (${versions})
  AND geo.country IN (${countries})
"""
