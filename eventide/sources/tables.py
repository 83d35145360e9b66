"""Reading the input tables from a folder.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part files,
optionally partitioned). Tables are read under their declared schema, so no
inference job runs and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    declared = S.TABLES.get(name)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(data_dir, name))


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_spend")


def ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def subscriber_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_devices")


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funnel_steps")


def event_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_rules")


def tracking_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracking_plan")
