"""Content style usage: clicks, generations, results and paywalls per style.

A style row is any log row with a ``style`` parameter whose cleaned value
(label prefix removed, padding trimmed) is a real style name. Distinct
generating devices are counted in two levels (style and device first), so a
style holding a third of all rows never sends all of its devices to one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.params import param_string
from eventide.functions.text import clean_style
from eventide.sources.events import LOG_SQL

DEVICE = "user_pseudo_id"
CLICK_EVENT = "home_style_click"
GENERATE_EVENT = "service_request"
RESPONSE_EVENT = "service_response"
PAYWALL_EVENT = "iap_view"
RESULT_SUFFIX = "result_view"
COUNTS = ("clicks", "generates", "responses", "results", "paywalls")


def style_events(log: DataFrame) -> DataFrame:
    """Rows carrying a real style, with the raw and the cleaned style name."""
    raw = param_string("style")
    rows = log.select(
        "d",
        "event_name",
        DEVICE,
        param_string("feature_name").alias("feature_name"),
        raw.alias("style_raw"),
        clean_style(raw).alias("style"),
    )
    return rows.where(F.col("style").isNotNull())


def _row_flags(in_range: Column | None = None) -> list[Column]:
    ok = F.lit(True) if in_range is None else in_range
    name = F.col("event_name")
    return [
        F.count_if(ok & (name == CLICK_EVENT)).alias("clicks"),
        F.count_if(ok & (name == GENERATE_EVENT)).alias("generates"),
        F.count_if(ok & (name == RESPONSE_EVENT)).alias("responses"),
        F.count_if(ok & name.endswith(RESULT_SUFFIX)).alias("results"),
        F.count_if(ok & (name == PAYWALL_EVENT)).alias("paywalls"),
        F.max((ok & (name == GENERATE_EVENT)).cast("int")).alias("is_gen"),
    ]


def _sum_counts(has_device: Column) -> list[Column]:
    return [F.sum(c).cast("long").alias(c) for c in COUNTS] + [
        F.count_if(has_device & (F.col("is_gen") == 1)).alias("gen_users")
    ]


def _combined(rows: DataFrame, keys: list[str], *flags: Column) -> DataFrame:
    """Event rows combined by the keys, with their smallest feature name as ``feat``.

    The name is a key at first: a minimum of texts would make Spark sort all rows.
    """
    per_name = rows.groupBy(*keys, "feature_name").agg(*flags)
    return per_name.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("is_gen").alias("is_gen"), F.min("feature_name").alias("feat"))


def style_usage(log: DataFrame) -> DataFrame:
    """Per style and day, and per style in total (``d`` NULL, ``is_total``).

    ``feat`` is the smallest feature name over all of the style's rows ('' if
    none), the same on every row of the style. There is no all-styles row.
    """
    dev = F.col(DEVICE).isNotNull()
    per_day_device = _combined(style_events(log), ["style", "d", DEVICE], *_row_flags())
    day = per_day_device.groupBy("style", "d").agg(*_sum_counts(dev), F.min("feat").alias("feat"))
    per_device = per_day_device.groupBy("style", DEVICE).agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("is_gen").alias("is_gen"), F.min("feat").alias("feat")
    )
    total = per_device.groupBy("style").agg(*_sum_counts(dev), F.min("feat").alias("feat"))
    both = day.withColumn("is_total", F.lit(False)).unionByName(
        total.withColumn("d", F.lit(None).cast("date")).withColumn("is_total", F.lit(True))
    )
    feat = F.coalesce(F.min("feat").over(Window.partitionBy("style")), F.lit(""))
    return both.select("style", feat.alias("feat"), *COUNTS, "gen_users", "d", "is_total")


def _ordered(start: date, end: date) -> tuple[date, date]:
    return (end, start) if start > end else (start, end)


def _ranged(usage: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """``style_range`` with each style's generations at any time as ``all_time``, from one pass over the usage table."""
    if start is not None and end is not None:
        start, end = _ordered(start, end)
    day, total = ~F.col("is_total"), F.col("is_total")
    in_range = day
    if start is not None:
        in_range = in_range & (F.col("d") >= F.lit(start))
    if end is not None:
        in_range = in_range & (F.col("d") <= F.lit(end))
    values = (*COUNTS, "gen_users")
    styles = usage.groupBy("style").agg(
        F.min(F.when(total, F.col("feat"))).alias("feat"),
        *[F.sum(F.when(total, F.col(c))).alias(f"t_{c}") for c in values],
        *[F.sum(F.when(in_range, F.col(c))).alias(f"r_{c}") for c in values],
        F.count_if(in_range).alias("days"),
        F.min(F.when(day, F.col("d"))).alias("lo"),
        F.max(F.when(day, F.col("d"))).alias("hi"),
    )
    everything = Window.partitionBy()  # one row per style by now
    covers = F.lit(True)
    if start is not None:
        covers = covers & (F.min("lo").over(everything) >= F.lit(start))
    if end is not None:
        covers = covers & (F.max("hi").over(everything) <= F.lit(end))
    styles = styles.withColumn("covers", F.coalesce(covers, F.lit(True)))
    picked = [F.when(F.col("covers"), F.col(f"t_{c}")).otherwise(F.coalesce(f"r_{c}", F.lit(0))).cast("long").alias(c) for c in values]
    exact = (F.col("covers") | (F.col("days") <= 1)).alias("users_exact")
    out = styles.select("style", "feat", *picked, exact, F.col("t_generates").alias("all_time"))
    return out.where(sum(F.col(c) for c in COUNTS) > 0)


def style_range(usage: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Style usage over a date range, re-summed from the day rows.

    When the range covers every day of the usage table, each style's total row
    is used and ``gen_users`` is exact. Otherwise day rows in range are summed;
    ``gen_users`` is then a sum of daily distinct counts, exact only when the
    style has at most one day in range. A missing bound is open.
    """
    return _ranged(usage, start, end).drop("all_time")


def style_range_exact(log: DataFrame, start: date, end: date) -> DataFrame:
    """Style usage over a date range with generating devices counted from events."""
    start, end = _ordered(start, end)
    rows = style_events(log)
    in_range = F.col("d").between(F.lit(start), F.lit(end))
    per_device = _combined(rows, ["style", DEVICE], *_row_flags(in_range))
    dev = F.col(DEVICE).isNotNull()
    per_style = per_device.groupBy("style").agg(*_sum_counts(dev), F.min("feat").alias("feat"))
    out = per_style.select("style", F.coalesce("feat", F.lit("")).alias("feat"), *COUNTS, "gen_users")
    return out.where(sum(F.col(c) for c in COUNTS) > 0)


def style_totals(ranged: DataFrame) -> DataFrame:
    """Footer of the style table; ``gen_users`` is summed across styles."""
    return ranged.agg(
        F.count(F.lit(1)).alias("styles"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in (*COUNTS, "gen_users")],
        F.coalesce(F.bool_or(~F.col("users_exact")), F.lit(False)).alias("any_approx"),
    )


def style_rank(usage: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Rank styles by generations in range, then all-time generations, then name."""
    w = Window.orderBy(F.col("generates").desc(), F.col("all_time").desc(), F.col("style").asc())
    return _ranged(usage, start, end).select("style", F.row_number().over(w).cast("int").alias("rank"), "generates")


_STYLE_ROWS = """
, srows AS (
  SELECT d, event_name, user_pseudo_id, feature_name, style AS style_raw,
         trim(replace(style, 'Style Name:', ''), ' \t\n') AS style
  FROM log WHERE style IS NOT NULL
),
styled AS (SELECT * FROM srows WHERE style IS NOT NULL AND style NOT IN ('', '(none)', '(empty)'))
"""

STYLE_EVENTS_SQL = LOG_SQL + _STYLE_ROWS + "SELECT d, event_name, user_pseudo_id, feature_name, style_raw, style FROM styled"

USAGE_CTES_SQL = _STYLE_ROWS + """
, feats AS (SELECT style, coalesce(min(feature_name), '') AS feat FROM styled GROUP BY style),
usage AS (
  SELECT s.style, f.feat,
         CAST(count(*) FILTER (WHERE event_name = 'home_style_click') AS BIGINT) AS clicks,
         CAST(count(*) FILTER (WHERE event_name = 'service_request') AS BIGINT) AS generates,
         CAST(count(*) FILTER (WHERE event_name = 'service_response') AS BIGINT) AS responses,
         CAST(count(*) FILTER (WHERE suffix(event_name, 'result_view')) AS BIGINT) AS results,
         CAST(count(*) FILTER (WHERE event_name = 'iap_view') AS BIGINT) AS paywalls,
         CAST(count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'service_request') AS BIGINT) AS gen_users,
         s.d, false AS is_total
  FROM styled s JOIN feats f USING (style) GROUP BY s.style, f.feat, s.d
  UNION ALL
  SELECT s.style, f.feat,
         CAST(count(*) FILTER (WHERE event_name = 'home_style_click') AS BIGINT),
         CAST(count(*) FILTER (WHERE event_name = 'service_request') AS BIGINT),
         CAST(count(*) FILTER (WHERE event_name = 'service_response') AS BIGINT),
         CAST(count(*) FILTER (WHERE suffix(event_name, 'result_view')) AS BIGINT),
         CAST(count(*) FILTER (WHERE event_name = 'iap_view') AS BIGINT),
         CAST(count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'service_request') AS BIGINT),
         NULL::DATE, true
  FROM styled s JOIN feats f USING (style) GROUP BY s.style, f.feat
)
"""

STYLE_USAGE_SQL = LOG_SQL + USAGE_CTES_SQL + "SELECT * FROM usage"

_RANGE = USAGE_CTES_SQL + """
, span AS (SELECT min(d) AS lo, max(d) AS hi FROM usage WHERE NOT is_total),
covers AS (SELECT coalesce(lo >= DATE '${start}' AND hi <= DATE '${end}', true) AS c FROM span),
summed AS (
  SELECT style, sum(clicks) AS clicks, sum(generates) AS generates, sum(responses) AS responses,
         sum(results) AS results, sum(paywalls) AS paywalls, sum(gen_users) AS gen_users, count(*) AS days
  FROM usage WHERE NOT is_total AND d BETWEEN DATE '${start}' AND DATE '${end}' GROUP BY style
),
ranged AS (
  SELECT t.style, t.feat,
         CAST(CASE WHEN c.c THEN t.clicks ELSE coalesce(s.clicks, 0) END AS BIGINT) AS clicks,
         CAST(CASE WHEN c.c THEN t.generates ELSE coalesce(s.generates, 0) END AS BIGINT) AS generates,
         CAST(CASE WHEN c.c THEN t.responses ELSE coalesce(s.responses, 0) END AS BIGINT) AS responses,
         CAST(CASE WHEN c.c THEN t.results ELSE coalesce(s.results, 0) END AS BIGINT) AS results,
         CAST(CASE WHEN c.c THEN t.paywalls ELSE coalesce(s.paywalls, 0) END AS BIGINT) AS paywalls,
         CAST(CASE WHEN c.c THEN t.gen_users ELSE coalesce(s.gen_users, 0) END AS BIGINT) AS gen_users,
         c.c OR coalesce(s.days, 0) <= 1 AS users_exact
  FROM usage t CROSS JOIN covers c LEFT JOIN summed s USING (style)
  WHERE t.is_total
),
kept AS (SELECT * FROM ranged WHERE clicks + generates + responses + results + paywalls > 0)
"""

STYLE_RANGE_SQL = LOG_SQL + _RANGE + "SELECT * FROM kept"

STYLE_TOTALS_SQL = LOG_SQL + _RANGE + """
SELECT CAST(count(*) AS BIGINT) AS styles, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(generates), 0) AS BIGINT) AS generates, CAST(coalesce(sum(responses), 0) AS BIGINT) AS responses,
       CAST(coalesce(sum(results), 0) AS BIGINT) AS results, CAST(coalesce(sum(paywalls), 0) AS BIGINT) AS paywalls,
       CAST(coalesce(sum(gen_users), 0) AS BIGINT) AS gen_users, coalesce(bool_or(NOT users_exact), false) AS any_approx
FROM kept
"""

STYLE_RANK_SQL = LOG_SQL + _RANGE + """
SELECT k.style,
       CAST(row_number() OVER (ORDER BY k.generates DESC, t.generates DESC, k.style) AS INTEGER) AS rank,
       k.generates
FROM kept k JOIN usage t ON t.style = k.style AND t.is_total
"""

STYLE_RANGE_EXACT_SQL = LOG_SQL + _STYLE_ROWS + """
, feats AS (SELECT style, coalesce(min(feature_name), '') AS feat FROM styled GROUP BY style),
r AS (
  SELECT s.style, f.feat,
         CAST(count(*) FILTER (WHERE event_name = 'home_style_click') AS BIGINT) AS clicks,
         CAST(count(*) FILTER (WHERE event_name = 'service_request') AS BIGINT) AS generates,
         CAST(count(*) FILTER (WHERE event_name = 'service_response') AS BIGINT) AS responses,
         CAST(count(*) FILTER (WHERE suffix(event_name, 'result_view')) AS BIGINT) AS results,
         CAST(count(*) FILTER (WHERE event_name = 'iap_view') AS BIGINT) AS paywalls,
         CAST(count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'service_request') AS BIGINT) AS gen_users
  FROM styled s JOIN feats f USING (style)
  WHERE s.d BETWEEN DATE '${start}' AND DATE '${end}'
  GROUP BY s.style, f.feat
)
SELECT * FROM r WHERE clicks + generates + responses + results + paywalls > 0
"""
