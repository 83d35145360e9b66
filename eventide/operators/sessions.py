"""Sessions: where they end, and which event follows which.

A session is a device with a client-supplied session number and may cross
midnight. Automatic events show no choice of the user and are left out. An
always-on device can put any number of rows into one session, so rows are never
ordered a session at a time: first rows are combined, or ordered by the hour,
and then only one row per event name or hour is left of a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.params import param_int
from eventide.operators.taxonomy import _GROUPED
from eventide.sources.events import LOG_SQL
from eventide.specs import Rule, classify_event

SESSION = ["user_pseudo_id", "session"]
AUTOMATIC = "auto"


def _session_rows(log: DataFrame) -> DataFrame:
    """Rows that belong to a session: device, session number, time and event name."""
    rows = log.select("user_pseudo_id", param_int("ga_session_id").alias("session"), "event_ts", "event_name")
    return rows.where("user_pseudo_id IS NOT NULL AND session IS NOT NULL")


def _chosen(rules: tuple[Rule, ...]):
    return classify_event(rules, F.col("event_name")) != AUTOMATIC


def session_exits(log: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per event name: sessions containing it, sessions that end on it, and the share in percent.

    A session ends on its latest event; among events at that time, on the one
    whose name comes last. Repeated rows change nothing.
    """
    latest = _session_rows(log).groupBy(*SESSION, "event_name").agg(F.max("event_ts").alias("event_ts")).where(_chosen(rules))
    last = F.max(F.struct("event_ts", "event_name")).over(Window.partitionBy(*SESSION))
    marked = latest.select("event_name", (last["event_name"] == F.col("event_name")).alias("exit"))
    counts = marked.groupBy("event_name").agg(F.count("*").alias("sessions"), F.count_if("exit").alias("exits"))
    return counts.select("event_name", "sessions", "exits", (F.col("exits") / F.col("sessions") * 100).alias("exit_pct"))


def event_transitions(log: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per pair of event names that follow each other in a session: times, sessions, and share of the first name's rows.

    ``next_name`` is NULL where a session ends. Events at the same time are in
    the order of their names; rows equal in time and name are one event. Pairs
    within an hour come from that hour's rows, pairs across hours from the
    first and last event of each hour. Equal rows lie side by side in that
    order, so that one sort, which can spill, finds both them and the pairs.
    """
    keys = [*SESSION, "hour"]
    rows = _session_rows(log).where(_chosen(rules)).withColumn("hour", F.date_trunc("hour", "event_ts")).repartition(*keys)
    in_order = Window.partitionBy(*keys).orderBy("event_ts", "event_name")
    events = rows.select(
        *keys,
        "event_ts",
        "event_name",
        F.lead("event_ts").over(in_order).alias("next_ts"),
        F.lead("event_name").over(in_order).alias("next_name"),
        F.first("event_name").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("first"),
    )
    inside = events.where("next_ts > event_ts OR next_name <> event_name").select(*SESSION, "event_name", "next_name")
    hours = events.where("next_ts IS NULL")
    across = hours.select(*SESSION, "event_name", F.lead("first").over(Window.partitionBy(*SESSION).orderBy("hour")).alias("next_name"))
    pair = ["event_name", "next_name"]
    per_session = inside.unionAll(across).groupBy(*SESSION, *pair).agg(F.count("*").alias("times"))
    pairs = per_session.groupBy(*pair).agg(F.sum("times").alias("times"), F.count("*").alias("sessions"))
    total = F.sum("times").over(Window.partitionBy("event_name"))
    return pairs.select(*pair, "times", "sessions", (F.col("times") / total * 100).alias("share_pct"))


_SESSION_EVENTS = _GROUPED + """
, events AS (
  SELECT DISTINCT l.user_pseudo_id, l.ga_session_id, l.event_ts, l.event_name
  FROM log l JOIN groups g ON g.event_name = l.event_name
  WHERE l.user_pseudo_id IS NOT NULL AND l.ga_session_id IS NOT NULL AND g.grp <> 'auto'
),
followed AS (
  SELECT *, lead(event_name) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_ts, event_name) AS next_name
  FROM events
)
"""

SESSION_EXITS_SQL = LOG_SQL + _SESSION_EVENTS + """
SELECT event_name, CAST(count(DISTINCT (user_pseudo_id, ga_session_id)) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE next_name IS NULL) AS BIGINT) AS exits,
       count(*) FILTER (WHERE next_name IS NULL) / count(DISTINCT (user_pseudo_id, ga_session_id)) * 100 AS exit_pct
FROM followed GROUP BY event_name
"""

EVENT_TRANSITIONS_SQL = LOG_SQL + _SESSION_EVENTS + """
SELECT event_name, next_name, CAST(count(*) AS BIGINT) AS times,
       CAST(count(DISTINCT (user_pseudo_id, ga_session_id)) AS BIGINT) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY event_name) * 100 AS share_pct
FROM followed GROUP BY event_name, next_name
"""
