"""Loaders and stores: validated export loads, payment and ad spend upserts, JSON exports.

Stores are folders of Parquet written by Spark. Loads are idempotent:

- The event store is partitioned by ``event_date`` and ``tier`` and written
  with dynamic partition overwrite, so a rerun replaces the partitions it
  touches and leaves the others alone.
- The payment store is append-only by load batch; a merge appends only
  transactions the store does not hold yet, so replaying a load appends
  nothing.
- The ad spend store is partitioned by ``spend_day``; a load rewrites the days
  it touches, keeping stored rows of keys the load does not mention. The
  merged days are first written to a staging folder, so the job never
  overwrites a path it is reading.

Invalid rows go to a quarantine folder with the reason they were rejected.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schema as S
from eventide.sources.events import FINAL, INTRADAY


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failed check, NULL when all pass (a NULL check fails)."""
    expr = None
    for reason, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def event_row_checks() -> list[tuple[str, Column]]:
    return [
        ("bad_event_date", F.col("event_date").rlike("^[0-9]{8}$") & F.try_to_date("event_date", "yyyyMMdd").isNotNull()),
        ("missing_event_name", F.length("event_name") > 0),
        ("missing_stream_id", F.length("stream_id") > 0),
        ("missing_event_ts", F.col("event_ts").isNotNull()),
        ("bad_tier", F.col("tier").isin(FINAL, INTRADAY)),
    ]


VALID = "valid"
QUARANTINE = "quarantine"


def event_store(target: str) -> str:
    """Folder of the loaded, valid export rows (partitioned by event_date and tier)."""
    return f"{target.rstrip('/')}/status={VALID}"


def event_quarantine(target: str) -> str:
    """Folder of rejected export rows, each with the reason it was rejected."""
    return f"{target.rstrip('/')}/status={QUARANTINE}"


def event_log_load(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load export shards: valid rows to the day/tier store, invalid rows to quarantine.

    Valid rows are stored unchanged (repeated rows kept: downstream counts
    count rows) under ``event_store(target)``. Dynamic partition overwrite
    replaces exactly the partitions a rerun touches. A stored partition without
    valid rows in a reloaded source is emptied if that source, and no other, has
    filled it before; each source's partitions are listed in a folder of its own.
    Rejected rows carry a ``reason`` and lie under ``event_quarantine(target)`` in
    one folder per source, which a reload of that source replaces. Returns one
    row per stored (event_date, tier) partition with its row count, read back
    from the store.
    """
    store = event_store(target)
    raw = spark.read.schema(S.APP_EVENTS).parquet(source)
    checked = raw.withColumn("reason", _first_failure(event_row_checks()))
    valid, rejected = checked.where(F.col("reason").isNull()), checked.where(F.col("reason").isNotNull())
    valid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "tier").parquet(store)
    name = hashlib.sha256(source.encode()).hexdigest()[:16]
    rejected.write.mode("overwrite").parquet(f"{event_quarantine(target)}/source={name}")

    filled = f"{target.rstrip('/')}/status=filled"
    columns = "event_date string, tier string, source string"
    before = spark.read.schema(columns).parquet(filled).distinct().collect() if path_exists(spark, filled) else []  # at most two per day and source
    now = valid.select("event_date", "tier").distinct()
    kept = {(r["event_date"], r["tier"]) for r in [*now.collect(), *(r for r in before if r["source"] != name)]}
    now.coalesce(1).write.mode("overwrite").parquet(f"{filled}/source={name}")
    for day, tier in {(r["event_date"], r["tier"]) for r in before if r["source"] == name} - kept:
        checked.drop("event_date", "tier").limit(0).write.mode("overwrite").parquet(f"{store}/event_date={day}/tier={tier}")
    stored = spark.read.schema(S.APP_EVENTS).parquet(store) if path_exists(spark, store) else raw.limit(0)
    return stored.groupBy("event_date", "tier").agg(F.count(F.lit(1)).alias("row_count"))


def _write_rejected(bad: DataFrame, quarantine: str) -> None:
    """Store rejected rows in a folder named by their content, so that loading the same rows again adds none."""
    found = bad.agg(F.count("*"), F.sum(F.xxhash64(*bad.columns).cast("decimal(38,0)"))).first()
    name = hashlib.sha256(repr(tuple(found)).encode()).hexdigest()[:16]
    bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={name}")


def payment_checks() -> list[tuple[str, Column]]:
    cols = [f.name for f in S.PAYMENTS.fields]
    return [(f"missing_{c}", F.col(c).isNotNull()) for c in cols] + [("negative_amount", F.col("amount") >= 0)]


def read_payment_store(spark: SparkSession, store: str) -> DataFrame:
    cols = [f.name for f in S.PAYMENTS.fields]
    if not path_exists(spark, store):
        return spark.createDataFrame([], S.PAYMENTS)
    return spark.read.schema(S.PAYMENTS).parquet(store).select(*cols)


def payments_upsert(spark: SparkSession, incoming: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Merge payment notifications into the store keyed by ``transaction_id``.

    Known transactions are skipped (a redelivered notification is identical),
    so merging the same input again appends nothing. Returns the store.
    """
    cols = [f.name for f in S.PAYMENTS.fields]
    batch = uuid.uuid4().hex[:12]
    checked = incoming.select(*cols).withColumn("_reason", _first_failure(payment_checks()))
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    known = read_payment_store(spark, store).select("transaction_id")
    new = valid.dropDuplicates(["transaction_id"]).join(known, on="transaction_id", how="left_anti")
    new.select(*cols).write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch={batch}")
    bad = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    _write_rejected(bad, quarantine)
    return read_payment_store(spark, store)


def ad_spend_checks() -> list[tuple[str, Column]]:
    return [
        ("missing_spend_day", F.col("spend_day").isNotNull()),
        ("missing_campaign_id", F.col("campaign_id").isNotNull()),
        ("missing_cost", F.col("cost").isNotNull()),
        ("negative_cost", F.col("cost") >= 0),
    ]


def read_ad_spend_store(spark: SparkSession, store: str) -> DataFrame:
    cols = [f.name for f in S.AD_SPEND.fields]
    if not path_exists(spark, store):
        return spark.createDataFrame([], S.AD_SPEND)
    return spark.read.schema(S.AD_SPEND).parquet(store).select(*cols)


def ad_spend_load(spark: SparkSession, incoming: DataFrame, store: str, staging: str, quarantine: str) -> DataFrame:
    """Upsert daily spend rows by (spend_day, campaign_id); a reloaded key is replaced.

    Days without rows stay absent. Returns the store.
    """
    cols = [f.name for f in S.AD_SPEND.fields]
    keys = ["spend_day", "campaign_id"]
    batch = uuid.uuid4().hex[:12]
    checked = incoming.select(*cols).withColumn("_reason", _first_failure(ad_spend_checks()))
    valid = checked.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates(keys)
    touched = valid.select("spend_day").distinct()
    kept = read_ad_spend_store(spark, store).join(touched, on="spend_day", how="left_semi").join(
        valid.select(*keys), on=keys, how="left_anti"
    )
    merged = valid.unionByName(kept.select(*cols))
    stage = f"{staging.rstrip('/')}/batch={batch}"
    merged.write.mode("overwrite").parquet(stage)
    (
        spark.read.schema(S.AD_SPEND).parquet(stage)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("spend_day")
        .parquet(store)
    )
    bad = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    _write_rejected(bad, quarantine)
    return read_ad_spend_store(spark, store)


def write_json_array(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> None:
    """Write a report table as one JSON array of objects whose values are all text.

    The document is assembled in one task, so this is for report tables (one
    row per day or per step), never for event-level data.
    """
    as_text = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "date":
            c = F.date_format(c, date_format)
        as_text.append(c.cast("string").alias(f.name))
    objects = df.select(F.to_json(F.struct(*as_text), {"ignoreNullFields": "false"}).alias("o"))
    doc = objects.agg(F.concat(F.lit("["), F.array_join(F.collect_list("o"), ","), F.lit("]")).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)


def read_json_array(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read a JSON array of text values and restore types.

    ``columns`` maps names to ``date`` or ``bigint``. A NULL, missing or
    non-integer count reads as 0.
    """
    from pyspark.sql import types as T

    text = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    raw = spark.read.schema(text).option("multiLine", True).json(path)
    out = []
    for c, kind in columns.items():
        col = F.col(c)
        if kind == "date":
            out.append(F.try_to_date(col, "yyyy-MM-dd").alias(c))
        else:
            trimmed = F.trim(col)
            as_int = F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
            out.append(F.coalesce(as_int, F.lit(0)).cast("bigint").alias(c))
    return raw.select(*out)


# Reference SQL (DuckDB) for the loaders' results.
EVENT_LOG_LOAD_SQL = """
SELECT event_date, tier, CAST(count(*) AS BIGINT) AS row_count
FROM app_events
WHERE regexp_matches(event_date, '^[0-9]{8}$') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
  AND length(event_name) > 0 AND length(stream_id) > 0 AND event_ts IS NOT NULL
  AND tier IN ('final', 'intraday')
GROUP BY event_date, tier
"""

PAYMENTS_UPSERT_SQL = """
SELECT DISTINCT ON (transaction_id) transaction_id, subscriber_id, paid_on, amount, store, product_id
FROM payments
WHERE transaction_id IS NOT NULL AND subscriber_id IS NOT NULL AND paid_on IS NOT NULL
  AND amount IS NOT NULL AND store IS NOT NULL AND product_id IS NOT NULL AND amount >= 0
"""

AD_SPEND_LOAD_SQL = """
SELECT DISTINCT ON (spend_day, campaign_id) spend_day, campaign_id, network, cost, impressions, installs
FROM ad_spend
WHERE spend_day IS NOT NULL AND campaign_id IS NOT NULL AND cost IS NOT NULL AND cost >= 0
"""
