"""Keep per-event daily counts, daily totals and the feature funnel current as rows arrive.

Export files land in a folder in arrival (``loaded_at``) order. A file stream
reads them and ``foreachBatch`` applies each micro-batch:

1. The batch is reduced to partial aggregates: per shard day and tier, one row
   per event, device and session with its number of events and step masks,
   stored under ``partials/batch_id=<id>/event_date=<day>`` with overwrite of
   that batch's own folder, so replaying a batch after a failure rewrites the
   same files instead of adding copies. Raw rows are not kept: the partials
   are what a day's recomputation needs, and they merge exactly (counts add,
   sets union, masks OR). All tables come from them, so the batch is read and
   shuffled once.
2. The days the batch touches are recomputed from the partials of all
   batches for those days (partition pruning on ``event_date``), applying
   the tier rule: once a day has a final row, its intraday rows stop
   counting. A late row therefore revises only its own day, and nothing is
   dropped for lateness.
3. Per-event daily counts and the device-days are written with dynamic
   partition overwrite on ``d``: only touched days are replaced.
4. The daily totals and the funnel's day rows for touched days come from the
   device-days, which also hold the number of sessions, so that the partials
   are read for the event counts and the device-days alone.
   The period total comes from one row of step masks per device, to which a
   batch adds the masks of its days. Masks only lose steps when a day's first
   final rows replace its intraday rows; the devices of such intraday rows are
   the only ones whose other days are read again.

Tables that don't need each other are written at the same time.

Distinct counts cannot be kept as running sums, which is why days are
recomputed rather than incremented. Restart safety comes from the stream
checkpoint (which files were committed) and from every write being keyed by
batch id or day. The masks per device have two folders that batches fill in
turn, so a replayed batch still finds what was there before it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.params import param_int
from eventide.schema import APP_EVENTS
from eventide.operators import activity, funnels
from eventide.sources.events import FINAL, INTRADAY, day_index
from eventide.sources.stores import path_exists
from eventide.specs import FunnelSpec

DEVICE = "user_pseudo_id"
#: About how much of the landed files one micro-batch reads.
BATCH_BYTES = 1 << 30


@dataclass(frozen=True)
class ConsoleStore:
    """Folders of the incrementally maintained console tables."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def partials(self) -> str:
        return self.path("partials")

    def event_daily(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "event_daily", "d date, event_name string, events bigint, users bigint")

    def daily_totals(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "daily_totals", "d date, dau bigint, new_users bigint, sessions bigint, total_events bigint")

    def device_days(self, spark: SparkSession, spec: FunnelSpec) -> DataFrame:
        masks = ", ".join(f"{c} bigint" for c in spec.mask_columns)
        return self._read(spark, "device_days", f"d date, user_pseudo_id string, {masks}, n bigint, is_new int, sessions bigint")

    def device_steps(self, spark: SparkSession, spec: FunnelSpec, folder: int) -> DataFrame:
        masks = ", ".join(f"{c} bigint" for c in spec.mask_columns)
        return self._read(spark, f"device_steps/{folder}", f"user_pseudo_id string, {masks}, as_of bigint")

    def feature_funnel(self, spark: SparkSession) -> DataFrame:
        cols = "d date, is_total boolean, feature string, step_order int, step_key string, users bigint, user_active bigint"
        days = self._read(spark, "funnel_days", cols)
        total = self._read(spark, "funnel_total", cols)
        return days.select(*funnels.FUNNEL_COLUMNS).unionByName(total.select(*funnels.FUNNEL_COLUMNS))

    def _read(self, spark: SparkSession, name: str, ddl: str) -> DataFrame:
        cols = [part.strip().split(" ")[0] for part in ddl.split(",")]
        if not path_exists(spark, self.path(name)):
            return spark.createDataFrame([], ddl)
        return spark.read.schema(ddl).parquet(self.path(name)).select(*cols)


def _replace_days(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("d").parquet(path)


def _together(spark: SparkSession, *jobs: Callable[[], None]) -> None:
    """Run jobs that don't need each other at the same time: alone, none of them keeps all cores busy."""
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        for running in [pool.submit(inherit(job)) for job in jobs]:
            running.result()


def batch_rows(batch: DataFrame, spec: FunnelSpec) -> DataFrame:
    """What the partial aggregates need of each event: day, tier, name, device, session (sid) and step masks."""
    return funnels.step_masks(batch.withColumn("sid", param_int("ga_session_id")), spec, ("event_date", "tier", "event_name", "sid"))


def _combined_masks(spec: FunnelSpec) -> list[Column]:
    return [F.bit_or(c).alias(c) for c in spec.mask_columns]


def batch_partials(rows: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Partial aggregates of one batch's rows: events and step bits per shard day, tier, event, device and session.

    They merge exactly with those of other batches (counts add, sets union,
    masks OR), so a day can be recomputed from them without keeping raw rows.
    """
    return rows.groupBy("event_date", "tier", "event_name", DEVICE, "sid").agg(*_combined_masks(spec), F.count(F.lit(1)).alias("n"))


def partial_schema(spec: FunnelSpec) -> str:
    """Declared schema of the partial aggregates (the day typed as text)."""
    masks = ", ".join(f"{c} bigint" for c in spec.mask_columns)
    return f"event_date string, tier string, event_name string, user_pseudo_id string, sid bigint, {masks}, n bigint, batch_id bigint"


def _tier_rule(df: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of final tier, or of intraday tier on days without final rows; adds ``d``."""
    tier = F.col("tier")
    keep = (tier == FINAL) | ((tier == INTRADAY) & (F.coalesce(F.col("_finals"), F.lit(0)) == 0))
    joined = df.join(F.broadcast(days), on="event_date", how="left").where(keep)
    return joined.withColumn("d", F.col("_day")).drop("_finals", "_day")


def replaced_devices(partials: DataFrame, batch_id: int) -> DataFrame | None:
    """Devices of earlier intraday rows on days whose first final rows came with this batch; None without such days."""
    first = partials.groupBy("event_date").agg(
        F.min(F.when(F.col("tier") == FINAL, F.col("batch_id"))).alias("final"),
        F.min(F.when(F.col("tier") == INTRADAY, F.col("batch_id"))).alias("intraday"),
    )
    # At most one value per calendar day.
    days = [r[0] for r in first.where((F.col("final") == batch_id) & (F.col("intraday") < batch_id)).collect()]
    if not days:
        return None
    return partials.where((F.col("tier") == INTRADAY) & F.col("event_date").isin(days)).select(DEVICE).distinct()


def update_device_steps(
    spark: SparkSession, batch_id: int, store: ConsoleStore, spec: FunnelSpec, touched: DataFrame, replaced: DataFrame | None
) -> DataFrame:
    """Bring the step masks per device up to date with the device-days that the batch touched, and return them."""
    kept = {i: store.device_steps(spark, spec, i) for i in (0, 1)}
    as_of = {i: -1 if (last := df.agg(F.max("as_of")).first()[0]) is None else last for i, df in kept.items()}
    columns = [DEVICE, *spec.mask_columns]
    earlier = [i for i in kept if 0 <= as_of[i] < batch_id]
    if earlier:
        latest = max(earlier, key=as_of.get)
        rows, folder = kept[latest].select(*columns), 1 - latest
        if replaced is not None:
            again = store.device_days(spark, spec).select(*columns).join(replaced, DEVICE, "left_semi")
            rows = rows.join(replaced, DEVICE, "left_anti").unionByName(again)
        rows = rows.unionByName(touched.select(*columns))
    else:
        rows, folder = store.device_days(spark, spec), min(as_of, key=as_of.get)
    steps = funnels.device_masks(rows.where(F.col(DEVICE).isNotNull()), spec, ())
    steps.withColumn("as_of", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(store.path(f"device_steps/{folder}"))
    return store.device_steps(spark, spec, folder)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: ConsoleStore, spec: FunnelSpec) -> None:
    """Apply one micro-batch; safe to run again for the same ``batch_id``."""
    landed = f"{store.partials}/batch_id={batch_id}"
    batch_partials(batch_rows(batch, spec), spec).write.mode("overwrite").partitionBy("event_date").parquet(landed)
    schema = partial_schema(spec)
    # Days touched by this batch: at most one value per calendar day.
    day = F.try_to_date("event_date", "yyyyMMdd")
    days_touched = [r[0] for r in spark.read.schema(schema).parquet(landed).select(day).distinct().collect()]
    if not days_touched:
        return

    def touched(d: Column) -> Column:
        """Whether a day is among them; shards without a readable day are one day, NULL."""
        known = F.coalesce(d.isin([t for t in days_touched if t is not None]), F.lit(False))
        return known | d.isNull() if None in days_touched else known

    partials = spark.read.schema(schema).parquet(store.partials).where(touched(day))
    rows = _tier_rule(partials, day_index(partials))

    per_device = rows.groupBy("d", "event_name", DEVICE).agg(F.sum("n").alias("n"))
    event_daily = per_device.groupBy("d", "event_name").agg(
        F.sum("n").cast("long").alias("events"), F.count(DEVICE).alias("users")
    )
    is_new = F.max((F.col("event_name") == "first_open").cast("int")).alias("is_new")
    device_days = rows.groupBy("d", DEVICE).agg(
        *_combined_masks(spec), F.sum("n").alias("n"), is_new, F.count_distinct("sid").alias("sessions")
    )

    def replace_total(dd_touched: DataFrame) -> None:
        steps = update_device_steps(spark, batch_id, store, spec, dd_touched, replaced_devices(partials, batch_id))
        funnels.funnel_total(steps, spec).write.mode("overwrite").parquet(store.path("funnel_total"))

    def replace_device_days() -> None:
        _replace_days(device_days, store.path("device_days"))
        dd_touched = store.device_days(spark, spec).where(touched(F.col("d")))
        _together(
            spark,
            lambda: _replace_days(funnels.funnel_days(dd_touched, spec), store.path("funnel_days")),
            lambda: _replace_days(activity.totals_from_activity(dd_touched), store.path("daily_totals")),
            lambda: replace_total(dd_touched),
        )

    _together(spark, lambda: _replace_days(event_daily, store.path("event_daily")), replace_device_days)


def run_incremental_refresh(
    spark: SparkSession,
    landing: str,
    store: ConsoleStore,
    checkpoint: str,
    spec: FunnelSpec,
    bytes_per_batch: int = BATCH_BYTES,
) -> None:
    """Process every file that has landed, in arrival order, then stop.

    Uses ``trigger(availableNow=True)`` so a scheduled run drains the backlog
    in micro-batches of about ``bytes_per_batch`` and exits; rerunning later picks up only new
    files, because the checkpoint records what was committed.
    """
    stream = (
        spark.readStream.schema(APP_EVENTS)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, store, spec))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
