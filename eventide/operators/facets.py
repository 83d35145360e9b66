"""Filter facets for the live funnel: versions, countries and install sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.params import param_string
from eventide.functions.text import contains_ignore_case
from eventide.sources.events import LOG_SQL

DEVICE = "user_pseudo_id"
REFERRER_EVENT = "app_install_referrer"


def facet_values(log: DataFrame) -> DataFrame:
    """(typ, val, device) from one scan: each row yields its version, country and,
    for referrer events, its install source."""
    entries = F.array(
        F.struct(F.lit("version").alias("typ"), F.col("app_info.version").alias("val")),
        F.struct(F.lit("country").alias("typ"), F.col("geo.country").alias("val")),
        F.struct(
            F.lit("source").alias("typ"),
            F.when(F.col("event_name") == REFERRER_EVENT, param_string("utm_source")).alias("val"),
        ),
    )
    rows = log.where(F.col(DEVICE).isNotNull()).select(DEVICE, F.inline(entries))
    return rows.where(F.col("val").isNotNull() & (F.col("val") != ""))


def filter_facets(log: DataFrame) -> DataFrame:
    """Distinct devices per facet value over all dates; NULL and '' are dropped."""
    per_device = facet_values(log).groupBy("typ", "val", DEVICE).agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("typ", "val").agg(F.count(F.lit(1)).alias("users"))


def facet_search(facets: DataFrame, text: str = "", k: int = 200) -> DataFrame:
    """Per facet type, the ``k`` most used values containing ``text`` (any case)."""
    w = Window.partitionBy("typ").orderBy(F.col("users").desc(), F.col("val").asc())
    kept = facets.where(contains_ignore_case(F.col("val"), text))
    ranked = kept.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("typ", "val", "users", "rank")


FILTER_FACETS_SQL = LOG_SQL + """
, u AS (
  SELECT 'version' AS typ, app_info.version AS val, user_pseudo_id FROM log
  UNION ALL SELECT 'country', geo.country, user_pseudo_id FROM log
  UNION ALL SELECT 'source', utm_source, user_pseudo_id FROM log WHERE event_name = 'app_install_referrer'
)
SELECT typ, val, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users
FROM u WHERE val IS NOT NULL AND val <> '' AND user_pseudo_id IS NOT NULL
GROUP BY typ, val
"""

FACET_SEARCH_SQL = FILTER_FACETS_SQL.replace("SELECT typ, val, CAST", ", f AS (SELECT typ, val, CAST", 1).replace(
    "GROUP BY typ, val\n", "GROUP BY typ, val)\n", 1
) + """
SELECT * FROM (
  SELECT typ, val, users,
         CAST(row_number() OVER (PARTITION BY typ ORDER BY users DESC, val) AS INTEGER) AS rank
  FROM f WHERE contains(lower(val), lower('${text}'))
) WHERE rank <= ${k}
"""
