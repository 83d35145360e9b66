"""Ordered feature funnels: devices that pass a feature's steps one after another.

A device's history is cut into hours. For each hour a table says at which step
the device is afterwards, for every step at which it may be before. Such tables
can be computed for all hours at once and then chained, so an always-on device
with a large share of all rows is spread over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.funnels import DEVICE, step_masks, step_table
from eventide.specs import BITS_PER_MASK, FunnelSpec
from eventide.sources.events import LOG_SQL


def _next_places(spec: FunnelSpec) -> list[int]:
    """Where a device that waits for step ``i`` goes once it matches: to the next step, or past the last one."""
    steps, done = spec.steps, len(spec.steps)
    return [i + 1 if i + 1 < done and steps[i + 1].feature == steps[i].feature else done for i in range(done)] + [done]


def _moved(moment: Column, spec: FunnelSpec):
    """A function that moves a place by the steps which the moment's rows match: at most one step on."""
    after = F.lit(_next_places(spec))

    def move(place: Column) -> Column:
        mask = moment[spec.mask_columns[0]]
        for k, name in enumerate(spec.mask_columns[1:], 1):
            mask = F.when(place >= k * BITS_PER_MASK, moment[name]).otherwise(mask)
        matched = F.getbit(mask, place % BITS_PER_MASK) == 1
        return F.when((place < len(spec.steps)) & matched, F.get(after, place)).otherwise(place)

    return move


def device_progress(log: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per device with any step event, how many steps of each feature it has passed in order (``passed``).

    ``passed`` has one number per feature, in the order of ``spec.features``.
    """
    any_step = " OR ".join(f"{c} != 0" for c in spec.mask_columns)
    rows = step_masks(log, spec, ("event_ts",)).where(F.col(DEVICE).isNotNull() & F.expr(any_step))
    # One shuffle serves both groupings: rows of a device and hour stay together.
    hours = rows.withColumn("hour", F.date_trunc("hour", "event_ts")).repartition(DEVICE, "hour")
    moments = hours.groupBy(DEVICE, "hour", "event_ts").agg(*[F.bit_or(c).alias(c) for c in spec.mask_columns])
    in_order = F.array_sort(F.collect_list(F.struct("event_ts", *spec.mask_columns)))
    places = F.lit(list(range(len(spec.steps) + 1)))
    tables = moments.groupBy(DEVICE, "hour").agg(in_order.alias("moments")).select(
        DEVICE, "hour", F.aggregate("moments", places, lambda table, m: F.transform(table, _moved(m, spec))).alias("after")
    )
    firsts = [next(i for i, s in enumerate(spec.steps) if s.feature == f) for f in spec.features]
    sizes = [sum(s.feature == f for s in spec.steps) for f in spec.features]
    chained = tables.groupBy(DEVICE).agg(F.array_sort(F.collect_list(F.struct("hour", "after"))).alias("hours")).select(
        DEVICE, F.aggregate("hours", F.lit(firsts), lambda at, h: F.transform(at, lambda place: F.get(h["after"], place))).alias("at")
    )
    passed = [
        F.when(F.get("at", F.lit(k)) == len(spec.steps), size).otherwise(F.get("at", F.lit(k)) - first)
        for k, (first, size) in enumerate(zip(firsts, sizes))
    ]
    return chained.select(DEVICE, F.array(*passed).alias("passed"))


def ordered_funnel(log: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per feature and step: devices that reached it by passing all earlier steps in order, and the loss at it.

    A device reaches step ``k`` with ``k`` rows that match steps 1 to ``k``, each
    later than the one before; rows at the same time count as one moment and
    take a device one step at most. Other rows may lie between them, for any
    length of time. ``drop_pct`` compares with the feature's previous step and is
    NULL at the first step or after a step that nobody reached.
    """
    if not spec.steps:
        return log.sparkSession.createDataFrame([], "feature string, step_order int, step_key string, users bigint, drop_pct double")
    reached = device_progress(log, spec).select(F.posexplode("passed").alias("f", "passed")).groupBy("f", "passed").agg(F.count("*").alias("n"))
    per_step = reached.where("passed > 0").select("f", F.explode(F.sequence(F.lit(1), "passed")).alias("k"), "n")
    users = per_step.groupBy("f", "k").agg(F.sum("n").alias("users"))
    places = [(f"s{i}", spec.features.index(s.feature), 1 + sum(p.feature == s.feature for p in spec.steps[:i])) for i, s in enumerate(spec.steps)]
    steps = step_table(log.sparkSession, spec).join(log.sparkSession.createDataFrame(places, "_step string, f int, k int"), "_step")
    counted = steps.join(users, ["f", "k"], "left").withColumn("users", F.coalesce("users", F.lit(0)))
    before = F.lag("users").over(Window.partitionBy("feature").orderBy("k"))
    drop = F.when(before > 0, 100 - F.col("users") / before * 100)
    return counted.select("feature", "step_order", "step_key", "users", drop.alias("drop_pct"))


ORDERED_FUNNEL_SQL = LOG_SQL.replace("WITH log", "WITH RECURSIVE log", 1) + """
, steps AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY step_order) AS k FROM funnel_steps),
matches AS (
  SELECT DISTINCT l.user_pseudo_id, l.event_ts, s.feature, s.k
  FROM log l JOIN steps s ON l.event_name = s.event_name
   AND (s.feature_names IS NULL OR coalesce(list_contains(s.feature_names, l.feature_name), false))
  WHERE l.user_pseudo_id IS NOT NULL
),
reached AS (
  SELECT feature, user_pseudo_id, CAST(1 AS BIGINT) AS k, min(event_ts) AS ts FROM matches WHERE k = 1 GROUP BY ALL
  UNION ALL
  SELECT r.feature, r.user_pseudo_id, r.k + 1, min(m.event_ts)
  FROM reached r JOIN matches m
    ON m.feature = r.feature AND m.user_pseudo_id = r.user_pseudo_id AND m.k = r.k + 1 AND m.event_ts > r.ts
  GROUP BY r.feature, r.user_pseudo_id, r.k
),
counted AS (
  SELECT s.feature, s.step_order, s.step_key, s.k, count(r.user_pseudo_id) AS users
  FROM steps s LEFT JOIN reached r ON r.feature = s.feature AND r.k = s.k GROUP BY ALL
),
lagged AS (SELECT *, lag(users) OVER (PARTITION BY feature ORDER BY k) AS before FROM counted)
SELECT feature, step_order, step_key, CAST(users AS BIGINT) AS users,
       CASE WHEN before > 0 THEN 100 - users / before * 100 END AS drop_pct
FROM lagged
"""
