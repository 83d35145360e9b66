"""Daily activity: per-event counts, daily totals, streams, inventory and day coverage.

Distinct devices are always counted in two aggregation levels: first grouped
by the report keys plus the device, then by the report keys. The first level
combines rows on the map side, so a device with a tenth of all rows (an
always-on test device) is reduced to one row per partition before any
shuffle, and the second level never sends all devices of a hot key to one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.params import param_int, param_string, session_key
from eventide.schema import WEB_APP_STREAM
from eventide.sources.events import LOG_SQL

DEVICE = "user_pseudo_id"


def _has_device():
    return F.col(DEVICE).isNotNull()


def event_daily(log: DataFrame) -> DataFrame:
    """Per day and event name: rows and distinct devices."""
    per_device = log.groupBy("d", "event_name", DEVICE).agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("d", "event_name").agg(
        F.sum("n").cast("long").alias("events"),
        F.count(DEVICE).alias("users"),
    )


def device_day_activity(
    log: DataFrame, keys: tuple[str, ...] = (), event_counts: dict[str, str] | None = None
) -> DataFrame:
    """One row per (keys, day, device): rows, first_open seen, distinct sessions.

    ``event_counts`` maps extra output columns to event names whose rows are
    counted in the same pass. Rows with a NULL device form their own group;
    they add to event totals only.
    """
    sid = param_int("ga_session_id")
    extra = [F.count_if(F.col("event_name") == F.lit(e)).alias(c) for c, e in (event_counts or {}).items()]
    return log.groupBy(*keys, "d", DEVICE).agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("event_name") == "first_open").cast("int")).alias("is_new"),
        F.count_distinct(sid).alias("sessions"),
        *extra,
    )


def totals_from_activity(
    activity: DataFrame, keys: tuple[str, ...] = (), event_counts: dict[str, str] | None = None
) -> DataFrame:
    dev = _has_device()
    extra = [F.sum(c).cast("long").alias(c) for c in (event_counts or {})]
    return activity.groupBy(*keys, "d").agg(
        F.count_if(dev).alias("dau"),
        F.count_if(dev & (F.col("is_new") == 1)).alias("new_users"),
        F.coalesce(F.sum(F.when(dev, F.col("sessions"))), F.lit(0)).cast("long").alias("sessions"),
        F.sum("n").cast("long").alias("total_events"),
        *extra,
    )


def daily_activity(log: DataFrame, event_counts: dict[str, str] | None = None) -> DataFrame:
    """Daily totals plus per-day row counts of chosen event names, in one pass."""
    return totals_from_activity(device_day_activity(log, (), event_counts), (), event_counts)


def daily_totals(log: DataFrame) -> DataFrame:
    """Per day: distinct devices, new devices (with first_open), sessions, rows.

    A session is a distinct (device, ga_session_id) pair; rows missing either
    are ignored, and a session crossing midnight counts on both days.
    """
    return totals_from_activity(device_day_activity(log))


def stream_daily_all(log: DataFrame) -> DataFrame:
    """Daily events, devices and sessions for every product surface."""
    t = totals_from_activity(device_day_activity(log, ("stream_id",)), ("stream_id",))
    return t.select("stream_id", "d", F.col("total_events").alias("events"), F.col("dau").alias("users"), "sessions")


def stream_daily(log: DataFrame, stream_id: str = WEB_APP_STREAM) -> DataFrame:
    """Daily events, devices and sessions for one surface (default: web app)."""
    one = log.where(F.col("stream_id") == F.lit(stream_id))
    t = totals_from_activity(device_day_activity(one))
    return t.select("d", F.col("total_events").alias("events"), F.col("dau").alias("users"), "sessions")


def event_inventory(log: DataFrame, stream_id: str = WEB_APP_STREAM) -> DataFrame:
    """Per event name on one surface: rows, distinct devices, first and last day."""
    one = log.where(F.col("stream_id") == F.lit(stream_id))
    per_device = one.groupBy("event_name", DEVICE).agg(
        F.count(F.lit(1)).alias("n"), F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    return per_device.groupBy("event_name").agg(
        F.sum("n").cast("long").alias("events"),
        F.count(DEVICE).alias("users"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )


def stream_totals(daily: DataFrame) -> DataFrame:
    """Headline totals of a stream from its daily rows.

    ``users`` is the largest daily device count, not distinct devices over the
    period; the report has always shown the busiest day's reach.
    """
    return daily.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.max("users"), F.lit(0)).cast("long").alias("users"),
        F.count(F.lit(1)).alias("days"),
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
    )


def date_bounds(log: DataFrame) -> DataFrame:
    """First and last day with data; NULLs on an empty log."""
    return log.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


def distinct_days(log: DataFrame) -> DataFrame:
    """The set of days with data (one row per calendar day at most)."""
    return log.select("d").where(F.col("d").isNotNull()).distinct()


def date_gaps(log: DataFrame) -> DataFrame:
    """Runs of missing calendar days between consecutive days with data.

    The window is unpartitioned but runs over distinct days only, one row per
    calendar day.
    """
    w = Window.orderBy("d")
    days = distinct_days(log).withColumn("prev", F.lag("d").over(w))
    return days.where(F.datediff("d", "prev") > 1).select(
        F.col("prev").alias("gap_after"),
        F.col("d").alias("gap_before"),
        (F.datediff("d", "prev") - 1).cast("int").alias("missing"),
    )


def date_coverage(log: DataFrame) -> DataFrame:
    """Days with data, days in the span, and missing days; zeros on an empty log."""
    days = distinct_days(log).agg(
        F.count(F.lit(1)).alias("days_with_data"),
        F.min("d").alias("lo"),
        F.max("d").alias("hi"),
    )
    span = F.coalesce(F.datediff("hi", "lo") + 1, F.lit(0)).cast("long")
    return days.select(
        F.col("days_with_data"),
        span.alias("days_in_span"),
        (span - F.col("days_with_data")).cast("long").alias("missing"),
    )


def event_params_flat(log: DataFrame) -> DataFrame:
    """Each log row with the report parameters flattened and its session key."""
    flat = log.select(
        "d",
        "event_name",
        DEVICE,
        "stream_id",
        param_string("feature_name").alias("feature_name"),
        param_string("style").alias("style"),
        param_string("utm_source").alias("utm_source"),
        param_string("model_id").alias("model_id"),
        param_string("agent_id").alias("agent_id"),
        param_int("ga_session_id").alias("ga_session_id"),
        param_int("duration_ms").alias("duration_ms"),
    )
    return flat.withColumn("session_key", session_key())


EVENT_DAILY_SQL = LOG_SQL + """
SELECT d, event_name, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users
FROM log GROUP BY d, event_name
"""

DAILY_TOTALS_SQL = LOG_SQL + """
SELECT d,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS dau,
       CAST(count(DISTINCT CASE WHEN event_name = 'first_open' THEN user_pseudo_id END) AS BIGINT) AS new_users,
       CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
                                THEN (user_pseudo_id, ga_session_id) END) AS BIGINT) AS sessions,
       CAST(count(*) AS BIGINT) AS total_events
FROM log GROUP BY d
"""

STREAM_DAILY_SQL = LOG_SQL + """
SELECT d, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
                                THEN (user_pseudo_id, ga_session_id) END) AS BIGINT) AS sessions
FROM log WHERE stream_id = '4821907925' GROUP BY d
"""

STREAM_DAILY_ALL_SQL = LOG_SQL + """
SELECT stream_id, d, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
                                THEN (user_pseudo_id, ga_session_id) END) AS BIGINT) AS sessions
FROM log GROUP BY stream_id, d
"""

EVENT_INVENTORY_SQL = LOG_SQL + """
SELECT event_name, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
       min(d) AS first_seen, max(d) AS last_seen
FROM log WHERE stream_id = '4821907925' GROUP BY event_name
"""

STREAM_TOTALS_SQL = LOG_SQL + """
, daily AS (
  SELECT d, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
  FROM log WHERE stream_id = '4821907925' GROUP BY d
)
SELECT CAST(coalesce(sum(events), 0) AS BIGINT) AS events,
       CAST(coalesce(max(users), 0) AS BIGINT) AS users,
       CAST(count(*) AS BIGINT) AS days, min(d) AS first_day, max(d) AS last_day
FROM daily
"""

DATE_BOUNDS_SQL = LOG_SQL + "SELECT min(d) AS lo, max(d) AS hi FROM log"

DATE_GAPS_SQL = LOG_SQL + """
, days AS (SELECT DISTINCT d FROM log WHERE d IS NOT NULL),
lagged AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM days)
SELECT prev AS gap_after, d AS gap_before, CAST(date_diff('day', prev, d) - 1 AS INTEGER) AS missing
FROM lagged WHERE date_diff('day', prev, d) > 1
"""

DATE_COVERAGE_SQL = LOG_SQL + """
, days AS (SELECT DISTINCT d FROM log WHERE d IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS days_with_data,
       CAST(coalesce(date_diff('day', min(d), max(d)) + 1, 0) AS BIGINT) AS days_in_span,
       CAST(coalesce(date_diff('day', min(d), max(d)) + 1, 0) - count(*) AS BIGINT) AS missing
FROM days
"""

EVENT_PARAMS_FLAT_SQL = LOG_SQL + """
SELECT d, event_name, user_pseudo_id, stream_id, feature_name, style, utm_source, model_id, agent_id,
       ga_session_id, duration_ms, user_pseudo_id || CAST(ga_session_id AS VARCHAR) AS session_key
FROM log
"""
