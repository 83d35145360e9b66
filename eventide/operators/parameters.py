"""Profile of the event parameters: which events carry them, and how well they are filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters that don't count as content.
BLANKS = " \t\n\r"
#: Start of a template token that the client never filled in.
TOKEN = "{{"


def param_inventory(log: DataFrame) -> DataFrame:
    """Per event name and parameter key: rows that have it, and how many of those are repeated, blank or unresolved.

    Only a row's first entry of a key is judged. Entries are counted per distinct
    value first, so neither a frequent event nor a key with very many values
    fills a task. An extra entry without a key counts the rows of each event name
    in the same pass.
    """
    keys = F.col("event_params.key")
    rows = log.select("event_name", keys.alias("keys"), F.posexplode(F.array_append("event_params", F.lit(None))).alias("i", "entry"))
    is_row = F.col("i") == F.size("keys")
    entries = rows.where(is_row | F.col("entry.key").isNotNull()).select(
        "event_name",
        F.col("entry.key").alias("key"),
        (is_row | (F.array_position("keys", F.col("entry.key")) == F.col("i") + 1)).alias("first"),
        # A key's last entry stands for its repetition, however often it is repeated.
        (~is_row & (F.array_position(F.reverse("keys"), F.col("entry.key")) == F.size("keys") - F.col("i"))).alias("last"),
        F.col("entry.value.string_value").alias("text"),
        F.col("entry.value.int_value").alias("number"),
    )
    judged = [F.when(F.col("first"), F.col(c)).alias(c) for c in ("text", "number")]
    values = entries.where("first OR last").select("event_name", "key", "first", (~F.col("first")).alias("again"), *judged)
    values = values.groupBy("event_name", "key", "first", "again", "text", "number").agg(F.count("*").alias("n"))
    text, number = F.col("text"), F.col("number")
    blank = number.isNull() & (F.coalesce(F.btrim(text, F.lit(BLANKS)), F.lit("")) == "")

    def rows_where(condition):
        return F.sum(F.when(F.col("first") & condition, F.col("n")).otherwise(0))

    counts = values.groupBy("event_name", "key").agg(
        rows_where(F.lit(True)).alias("with_key"),
        F.sum(F.when(F.col("again"), F.col("n")).otherwise(0)).alias("repeated"),
        rows_where(text.isNotNull()).alias("text_rows"),
        rows_where(number.isNotNull()).alias("int_rows"),
        rows_where(blank).alias("blank_rows"),
        rows_where(F.coalesce(F.contains(text, F.lit(TOKEN)), F.lit(False))).alias("unresolved_rows"),
        F.count_if(F.col("first") & ~blank).alias("distinct_values"),
    )
    all_rows = F.max(F.when(F.col("key").isNull(), F.col("with_key"))).over(Window.partitionBy("event_name"))
    return counts.withColumn("coverage_pct", F.col("with_key") / all_rows * 100).where("key IS NOT NULL")


PARAM_INVENTORY_SQL = """
WITH log AS (
  SELECT row_number() OVER () AS id, e.event_name, e.event_params FROM app_events e
  WHERE e.tier = 'final'
     OR (e.tier = 'intraday'
         AND NOT EXISTS (SELECT 1 FROM app_events f WHERE f.tier = 'final' AND f.event_date = e.event_date))
),
entries AS (
  SELECT id, event_name, unnest(range(1, len(event_params) + 1)) AS i, unnest(event_params) AS p FROM log
),
firsts AS (
  SELECT id, event_name, p.key AS key, count(*) AS n, arg_min(struct_pack(s := p.value.string_value, n := p.value.int_value), i) AS v
  FROM entries WHERE p.key IS NOT NULL GROUP BY id, event_name, p.key
),
judged AS (
  SELECT *, v.n IS NULL AND coalesce(trim(v.s, chr(32) || chr(9) || chr(10) || chr(13)), '') = '' AS blank FROM firsts
)
SELECT event_name, key, CAST(count(*) AS BIGINT) AS with_key, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated,
       CAST(count(v.s) AS BIGINT) AS text_rows, CAST(count(v.n) AS BIGINT) AS int_rows,
       CAST(count(*) FILTER (WHERE blank) AS BIGINT) AS blank_rows,
       CAST(count(*) FILTER (WHERE contains(v.s, '{{')) AS BIGINT) AS unresolved_rows,
       CAST(count(DISTINCT v) FILTER (WHERE NOT blank) AS BIGINT) AS distinct_values,
       count(*) / (SELECT count(*) FROM log l WHERE l.event_name = j.event_name) * 100 AS coverage_pct
FROM judged j GROUP BY event_name, key
"""
