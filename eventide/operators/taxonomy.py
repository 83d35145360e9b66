"""Event taxonomy: assign event names to feature groups by ordered rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.events import LOG_SQL
from eventide.specs import Rule, classify_event

DEVICE = "user_pseudo_id"


def event_groups(log: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Every distinct event name with its group (first matching rule, else ``other``)."""
    names = log.select("event_name").distinct()
    return names.select("event_name", classify_event(rules, F.col("event_name")).alias("grp"))


def event_group_daily(log: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per day and group: rows and exact distinct devices with any event of the group.

    Rows are counted per device and event name first; each distinct name is
    classified once.
    """
    per_name = log.groupBy("d", "event_name", DEVICE).agg(F.count(F.lit(1)).alias("n"))
    grouped = per_name.join(event_groups(log, rules), "event_name")
    per_device = grouped.groupBy("d", "grp", DEVICE).agg(F.sum("n").alias("n"))
    return per_device.groupBy("d", "grp").agg(
        F.sum("n").cast("long").alias("events"),
        F.count(DEVICE).alias("users"),
    )


_GROUPED = """
, names AS (SELECT DISTINCT event_name FROM log),
ranked AS (
  SELECT n.event_name, r.grp, r.rule_order
  FROM names n JOIN event_rules r
    ON (r.match_kind = 'exact' AND n.event_name = r.pattern)
    OR (r.match_kind = 'prefix' AND left(n.event_name, length(r.pattern)) = r.pattern)
),
groups AS (
  SELECT n.event_name, coalesce((SELECT arg_min(grp, rule_order) FROM ranked x WHERE x.event_name = n.event_name), 'other') AS grp
  FROM names n
)
"""

EVENT_GROUPS_SQL = LOG_SQL + _GROUPED + "SELECT event_name, grp FROM groups"

EVENT_GROUP_DAILY_SQL = LOG_SQL + _GROUPED + """
SELECT l.d, g.grp, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT l.user_pseudo_id) AS BIGINT) AS users
FROM log l JOIN groups g ON l.event_name = g.event_name
GROUP BY l.d, g.grp
"""
