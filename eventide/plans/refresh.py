"""Refresh jobs: recompute report tables from the whole log and store them.

Each stored table is replaced whole (``mode("overwrite")``) and stamped with
the build time. A job returns a manifest, one row per stored table with its
row count, read back from storage, so the manifest describes what was
actually written. Reading a stored table back also cuts the lineage: later
steps that use it start from files, not from a recomputation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import activity, cohorts, funnels, health, styles
from eventide.operators.cohorts import PAYMENTS_CTES_SQL
from eventide.operators.styles import USAGE_CTES_SQL
from eventide.sources.events import LOG_SQL
from eventide.schema import WEB_APP_STREAM
from eventide.specs import FunnelSpec

MANIFEST_COLUMNS = ["output", "row_count"]


@dataclass(frozen=True)
class Target:
    """Where a job stores its tables, and the build time stamped on them."""

    root: str
    built_at: dt.datetime

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def store_table(spark: SparkSession, df: DataFrame, target: Target, name: str) -> DataFrame:
    """Replace a stored table with ``df`` plus a ``built_at`` column; return it read back."""
    path = target.path(name)
    df.withColumn("built_at", F.lit(target.built_at).cast("timestamp")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def manifest(stored: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count") for name, df in stored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def console_refresh(spark: SparkSession, log: DataFrame, spec: FunnelSpec, target: Target) -> DataFrame:
    """Store per-event daily counts, daily totals and the feature funnel."""
    stored = {
        "event_daily": store_table(spark, activity.event_daily(log), target, "event_daily"),
        "daily_totals": store_table(spark, activity.daily_totals(log), target, "daily_totals"),
        "feature_funnel": store_table(spark, funnels.feature_funnel(log, spec), target, "feature_funnel"),
    }
    return manifest(stored)


def store_drop_rates(spark: SparkSession, funnel: DataFrame, target: Target) -> DataFrame:
    """Store the drop-rate report of a feature funnel (newest day first, total row last) and return its rows."""
    report = funnels.drop_rate_report(funnels.funnel_rates(funnel))
    return store_table(spark, report, target, "drop_rate").drop("built_at")


def drop_rate_refresh(spark: SparkSession, log: DataFrame, spec: FunnelSpec, target: Target) -> DataFrame:
    """Store the drop-rate report of the whole log and return its rows."""
    return store_drop_rates(spark, funnels.feature_funnel(log, spec), target)


def stream_health_refresh(
    spark: SparkSession, log: DataFrame, plan: DataFrame, target: Target, stream_id: str = WEB_APP_STREAM
) -> DataFrame:
    """Store the six stream health tables of one surface.

    The surface's rows are read from the log once and checkpointed for all
    tables. The event inventory is stored first and read back; coverage and
    journeys are built from the stored copy.
    """
    web = log.where(F.col("stream_id") == F.lit(stream_id)).checkpoint()
    stored = {"stream_daily": store_table(spark, activity.stream_daily(web, stream_id), target, "stream_daily")}
    inventory = store_table(spark, activity.event_inventory(web, stream_id), target, "event_inventory")
    stored["event_inventory"] = inventory
    inv = inventory.drop("built_at")
    stored["generation_health_exact"] = store_table(
        spark, health.generation_health_exact(web, stream_id), target, "generation_health_exact"
    )
    stored["session_quality"] = store_table(spark, health.session_quality(web, stream_id), target, "session_quality")
    stored["coverage_status"] = store_table(spark, health.coverage_status(inv, plan), target, "coverage_status")
    stored["journey_funnel"] = store_table(spark, health.journey_funnel(inv, plan), target, "journey_funnel")
    return manifest(stored)


def style_report_refresh(spark: SparkSession, log: DataFrame, target: Target) -> DataFrame:
    """Store style usage (day and total rows) and the whole-period style ranking."""
    usage = store_table(spark, styles.style_usage(log), target, "style_usage").drop("built_at")
    rank = store_table(spark, styles.style_rank(usage), target, "style_rank")
    return manifest({"style_usage": usage, "style_rank": rank})


def payback_refresh(spark: SparkSession, payments: DataFrame, ad_spend: DataFrame, target: Target) -> DataFrame:
    """Store cohort revenue, return on ad spend and break-even horizons."""
    revenue = store_table(spark, cohorts.cohort_revenue(payments), target, "cohort_revenue").drop("built_at")
    roas = store_table(spark, cohorts.cohort_roas(revenue, ad_spend), target, "cohort_roas").drop("built_at")
    be = store_table(spark, cohorts.break_even(roas), target, "break_even")
    return manifest({"cohort_revenue": revenue, "cohort_roas": roas, "break_even": be})


def daily_update(
    spark: SparkSession, log: DataFrame, spec: FunnelSpec, plan: DataFrame, target: Target
) -> DataFrame:
    """Console, drop-rate and stream-health refreshes in order, on one snapshot.

    The three jobs share the same ``log`` DataFrame, whose file listing is
    fixed when it is created, and one build time. The drop-rate report is built
    from the funnel that the console has stored. An exception stops the run
    before the later jobs; tables already written stay.
    """
    console = console_refresh(spark, log, spec, Target(target.path("console"), target.built_at))
    funnel = spark.read.parquet(f"{target.path('console')}/feature_funnel").drop("built_at")
    drop = store_drop_rates(spark, funnel, Target(target.path("drop_rate"), target.built_at))
    stream = stream_health_refresh(spark, log, plan, Target(target.path("stream_health"), target.built_at))
    drop_manifest = drop.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("drop_rate").alias("output"), "row_count")
    parts = [
        console.select(F.lit("console").alias("report"), *MANIFEST_COLUMNS),
        drop_manifest.select(F.lit("drop_rate").alias("report"), *MANIFEST_COLUMNS),
        stream.select(F.lit("stream_health").alias("report"), *MANIFEST_COLUMNS),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Reference SQL (DuckDB) for the refresh manifests: the row counts each stored
# table must have, stated from the log directly.
_CONSOLE_ROWS = """
SELECT 'event_daily' AS output, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT d, event_name FROM log)
UNION ALL SELECT 'daily_totals', CAST(count(DISTINCT d) AS BIGINT) FROM log
UNION ALL SELECT 'feature_funnel', CAST(((SELECT count(DISTINCT d) FROM log) + 1) * (SELECT count(*) FROM funnel_steps) AS BIGINT)
"""

_STREAM_HEALTH_ROWS = """
SELECT 'stream_daily' AS output, CAST(count(DISTINCT d) AS BIGINT) AS row_count FROM web
UNION ALL SELECT 'event_inventory', CAST(count(DISTINCT event_name) AS BIGINT) FROM web
UNION ALL SELECT 'generation_health_exact', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT coalesce(model_id, '(unknown)'), coalesce(agent_id, '(unknown)') FROM web
  WHERE event_name IN ('generate_start', 'generate_success', 'generate_fail'))
UNION ALL SELECT 'session_quality', CAST(1 AS BIGINT)
UNION ALL SELECT 'coverage_status', CAST(count(*) AS BIGINT) FROM (
  SELECT event_name FROM tracking_plan UNION SELECT event_name FROM web)
UNION ALL SELECT 'journey_funnel', CAST(count(*) AS BIGINT) FROM tracking_plan WHERE journey IS NOT NULL
"""

_WEB = ", web AS (SELECT * FROM log WHERE stream_id = '4821907925')\n"

CONSOLE_REFRESH_SQL = LOG_SQL + _CONSOLE_ROWS

STREAM_HEALTH_REFRESH_SQL = LOG_SQL + _WEB + _STREAM_HEALTH_ROWS

STYLE_REPORT_REFRESH_SQL = LOG_SQL + USAGE_CTES_SQL + """
SELECT 'style_usage' AS output, CAST(count(*) AS BIGINT) AS row_count FROM usage
UNION ALL SELECT 'style_rank', CAST(count(*) AS BIGINT) FROM usage
WHERE is_total AND clicks + generates + responses + results + paywalls > 0
"""

PAYBACK_REFRESH_SQL = PAYMENTS_CTES_SQL + """
SELECT 'cohort_revenue' AS output, CAST(6 * count(DISTINCT cohort_day) AS BIGINT) AS row_count FROM rev
UNION ALL SELECT 'cohort_roas', CAST(6 * count(DISTINCT cohort_day) AS BIGINT) FROM rev
UNION ALL SELECT 'break_even', CAST(count(DISTINCT cohort_day) AS BIGINT) FROM roas WHERE roas >= 1
"""

DAILY_UPDATE_SQL = LOG_SQL + _WEB + """
SELECT 'console' AS report, * FROM (""" + _CONSOLE_ROWS + """)
UNION ALL
SELECT 'drop_rate', 'drop_rate',
       CAST(((SELECT count(DISTINCT d) FROM log) + 1) * (SELECT count(*) FROM funnel_steps) AS BIGINT)
UNION ALL
SELECT 'stream_health', * FROM (""" + _STREAM_HEALTH_ROWS + ")"
