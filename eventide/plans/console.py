"""The event console's data as one document.

Everything in it has one entry per day, event group or event name, so one row
can hold it. All daily arrays follow the same day axis.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.activity import daily_totals, event_daily
from eventide.operators.taxonomy import _GROUPED
from eventide.sources.events import LOG_SQL
from eventide.specs import Rule, classify_event

TOTALS = ("dau", "new_users", "sessions", "total_events")


def console_document(log: DataFrame, rules: tuple[Rule, ...], generated_at: dt.datetime) -> DataFrame:
    """One row: build time, observed days, daily totals, event groups, and every event's daily series.

    Days without rows aren't filled in; an event has zeros on days without it.
    Rows without a real day are left out. An empty log gives empty arrays,
    except for the groups.
    """
    dated = log.where(F.col("d").isNotNull())
    by_day = daily_totals(dated).agg(F.sort_array(F.collect_list(F.struct("d", *TOTALS))).alias("t"))
    days = by_day.select("t.d").scalar()
    counts = event_daily(dated).groupBy("event_name").agg(
        F.map_from_entries(F.collect_list(F.struct("d", F.struct("events", "users")))).alias("at")
    )

    def daily(name):
        return F.transform("days", lambda d: F.coalesce(F.col("at")[d][name], F.lit(0))).alias(name)

    entry = F.struct("event_name", classify_event(rules, F.col("event_name")).alias("grp"), daily("events"), daily("users"))
    series = counts.withColumn("days", days).agg(F.sort_array(F.collect_list(entry))).scalar()
    groups = sorted({r.grp for r in rules} | {"other"})
    return by_day.select(
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        F.col("t.d").alias("days"),
        *(F.col(f"t.{c}").alias(c) for c in TOTALS),
        F.lit(groups).alias("groups"),
        series.alias("series"),
    )


def publish(spark: SparkSession, document: DataFrame, path: str, staging: str) -> DataFrame:
    """Replace the document at ``path`` by a new one, as a single JSON object, and return it read back.

    It is built in the fresh folder ``staging`` first: if that fails, the old
    document stays.
    """
    document.write.option("ignoreNullFields", "false").json(staging)
    spark.read.text(staging).coalesce(1).write.mode("overwrite").text(path)
    return spark.read.schema(document.schema).json(path)


CONSOLE_DOCUMENT_SQL = LOG_SQL + _GROUPED + """
, days AS (SELECT DISTINCT d FROM log WHERE d IS NOT NULL),
totals AS (
  SELECT d, count(DISTINCT user_pseudo_id) AS dau,
         count(DISTINCT CASE WHEN event_name = 'first_open' THEN user_pseudo_id END) AS new_users,
         count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
                             THEN (user_pseudo_id, ga_session_id) END) AS sessions,
         count(*) AS total_events
  FROM log WHERE d IS NOT NULL GROUP BY d
),
dense AS (
  SELECT g.event_name, g.grp, days.d, count(l.event_name) AS events, count(DISTINCT l.user_pseudo_id) AS users
  FROM groups g CROSS JOIN days LEFT JOIN log l ON l.event_name = g.event_name AND l.d = days.d
  GROUP BY ALL
),
series AS (
  SELECT event_name, grp, list(events ORDER BY d) AS events, list(users ORDER BY d) AS users FROM dense GROUP BY ALL
)
SELECT TIMESTAMP '${generated_at}' AS generated_at, list(d ORDER BY d) AS days, list(dau ORDER BY d) AS dau,
       list(new_users ORDER BY d) AS new_users, list(sessions ORDER BY d) AS sessions, list(total_events ORDER BY d) AS total_events,
       (SELECT list(grp ORDER BY grp) FROM (SELECT grp FROM event_rules UNION SELECT 'other')) AS groups,
       (SELECT list(struct_pack(event_name, grp, events, users) ORDER BY event_name) FROM series) AS series
FROM totals
"""
