"""Device retention: who comes back exactly so many days after the first visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.events import LOG_SQL

DEVICE = "user_pseudo_id"
RETENTION_DAYS = (1, 7, 28)


def device_retention(log: DataFrame, horizons: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """Per first day and horizon: devices first seen then, and those active again on exactly the later day.

    ``returned`` and ``retention`` are NULL where the later day can't be judged:
    it has no rows at all (an export outage measures nothing), or it isn't
    earlier than the newest day, which is still provisional. Rows without a
    real day are ignored. A device is one row per day before its days are
    gathered, so no group grows beyond the number of days.
    """
    active = log.where(F.col("d").isNotNull()).select(DEVICE, "d").distinct()
    days = active.select("d").distinct()
    devices = active.where(F.col(DEVICE).isNotNull()).groupBy(DEVICE).agg(F.min("d").alias("cohort_day"), F.collect_list("d").alias("days"))
    back = [F.count_if(F.array_contains("days", F.date_add("cohort_day", h))).alias(f"r{h}") for h in horizons]
    cohorts = devices.groupBy("cohort_day").agg(F.count("*").alias("devices"), *back)
    entries = ", ".join(f"{h}, r{h}" for h in horizons)
    long = cohorts.select("cohort_day", "devices", F.expr(f"stack({len(horizons)}, {entries}) AS (horizon, r)"))
    judged = days.where(F.col("d") < days.agg(F.max("d")).scalar())
    later = F.date_add("cohort_day", F.col("horizon"))
    seen = long.join(judged, later == judged["d"], "left")
    returned = F.when(F.col("d").isNotNull(), F.col("r"))
    return seen.select("cohort_day", "horizon", "devices", returned.alias("returned"), (returned / F.col("devices")).alias("retention"))


DEVICE_RETENTION_SQL = LOG_SQL + """
, active AS (SELECT DISTINCT user_pseudo_id, d FROM log WHERE user_pseudo_id IS NOT NULL AND d IS NOT NULL),
firsts AS (SELECT user_pseudo_id, min(d) AS cohort_day FROM active GROUP BY ALL),
judged AS (SELECT DISTINCT d FROM log WHERE d < (SELECT max(d) FROM log)),
h AS (SELECT unnest([1, 7, 28]) AS horizon),
counted AS (
  SELECT f.cohort_day, CAST(h.horizon AS INTEGER) AS horizon, count(*) AS devices, count(a.d) AS returned,
         f.cohort_day + h.horizon IN (SELECT d FROM judged) AS known
  FROM firsts f CROSS JOIN h
  LEFT JOIN active a ON a.user_pseudo_id = f.user_pseudo_id AND a.d = f.cohort_day + h.horizon
  GROUP BY f.cohort_day, h.horizon
)
SELECT cohort_day, horizon, CAST(devices AS BIGINT) AS devices,
       CAST(CASE WHEN known THEN returned END AS BIGINT) AS returned,
       CASE WHEN known THEN returned / devices END AS retention
FROM counted
"""
