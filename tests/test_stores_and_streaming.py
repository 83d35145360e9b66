"""Loaders, stores and the incremental refresh: idempotent, restartable, exact.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from eventide import schema as S
from eventide import specs
from eventide.operators import activity, funnels
from eventide.sources import events, stores, tables
from eventide.streaming import ConsoleStore, run_incremental_refresh
from eventide.streaming.incremental import _together, apply_batch
from tests.compare import spark_rows
from tests.conftest import data_dir
from tests.rows import event, frame, params

D = dt.date


def fresh(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"eventide-{label}-")


@pytest.fixture(scope="module")
def spec(spark):
    return specs.funnel_spec(tables.funnel_steps(spark, data_dir("sf0.001")))


def test_event_log_load_quarantines_and_reruns(spark):
    root = fresh("load")
    src = os.path.join(root, "src")
    rows = [
        event("20260101", "home_view", "a"),
        event("20260101", "home_view", "a"),
        event("20260132", "home_view", "a"),
        event("20260102", "", "a"),
        event("20260102", "home_view", "b", tier="intraday"),
        event("20260102", "home_view", "b", tier="draft"),
    ]
    frame(spark, rows).write.parquet(src)
    target = f"{root}/events"
    first = sorted(tuple(r) for r in stores.event_log_load(spark, src, target).collect())
    assert first == [("20260101", "final", 2), ("20260102", "intraday", 1)]
    again = sorted(tuple(r) for r in stores.event_log_load(spark, src, target).collect())
    assert again == first
    quarantined = spark.read.parquet(stores.event_quarantine(target)).collect()
    assert sorted(r["reason"] for r in quarantined) == ["bad_event_date", "bad_tier", "missing_event_name"]
    stored = spark.read.parquet(stores.event_store(target))
    assert stored.where(F.col("reason").isNotNull()).count() == 0 and stored.count() == 3


def test_event_log_reload_follows_the_corrected_file(spark):
    root = fresh("reload")
    src, target = os.path.join(root, "src"), f"{root}/events"

    def load(*rows):
        frame(spark, list(rows)).write.mode("overwrite").parquet(src)
        counts = {tuple(r)[:2]: r[2] for r in stores.event_log_load(spark, src, target).collect()}
        assert sum(counts.values()) + spark.read.parquet(stores.event_quarantine(target)).count() == len(rows)
        return counts

    good, bad = event("20260101", "home_view", "a"), event("20260101", "", "a")
    assert load(bad, event("2026", "home_view", "a")) == {}
    assert load(good, bad) == {("20260101", "final"): 1}
    assert load(good, good) == {("20260101", "final"): 2}
    assert load(bad, bad) == {}


def test_payments_upsert_is_idempotent(spark):
    root = fresh("pay")
    incoming = spark.createDataFrame(
        [
            (1, "s1", D(2026, 1, 1), Dec("9.99"), "app_store", "weekly"),
            (1, "s1", D(2026, 1, 1), Dec("9.99"), "app_store", "weekly"),
            (2, "s2", D(2026, 1, 2), Dec("-1.00"), "app_store", "weekly"),
            (3, None, D(2026, 1, 2), Dec("1.00"), "app_store", "weekly"),
            (4, "s4", D(2026, 1, 3), Dec("0.00"), "web_checkout", "trial"),
        ],
        S.PAYMENTS,
    )
    first = spark_rows(stores.payments_upsert(spark, incoming, f"{root}/store", f"{root}/q"))
    assert [r[0] for r in first] == [1, 4]
    again = spark_rows(stores.payments_upsert(spark, incoming, f"{root}/store", f"{root}/q"))
    assert again == first


def test_ad_spend_load_replaces_keys(spark):
    root = fresh("spend")
    day1 = spark.createDataFrame(
        [(D(2026, 1, 1), 1, "a", Dec("100.00"), 10, 1), (D(2026, 1, 1), 2, "b", Dec("50.00"), 5, None)], S.AD_SPEND
    )
    stores.ad_spend_load(spark, day1, f"{root}/store", f"{root}/stage", f"{root}/q")
    again = spark.createDataFrame(
        [(D(2026, 1, 1), 1, "a", Dec("120.00"), 12, 1), (D(2026, 1, 2), 1, None, Dec("-5.00"), 0, None)], S.AD_SPEND
    )
    out = {(r["spend_day"], r["campaign_id"]): r["cost"] for r in stores.ad_spend_load(
        spark, again, f"{root}/store", f"{root}/stage", f"{root}/q").collect()}
    assert out == {(D(2026, 1, 1), 1): Dec("120.00"), (D(2026, 1, 1), 2): Dec("50.00")}


def test_json_roundtrip_restores_numbers(spark):
    root = fresh("json")
    daily = spark.createDataFrame([(D(2026, 1, 1), 3, 1, 2, 6)], "d date, dau bigint, new_users bigint, sessions bigint, total_events bigint")
    stores.write_json_array(daily, f"{root}/a.json")
    text = spark.read.text(f"{root}/a.json").collect()[0][0]
    assert text == '[{"d":"2026-01-01","dau":"3","new_users":"1","sessions":"2","total_events":"6"}]'
    types = {"d": "date", "dau": "bigint", "new_users": "bigint", "sessions": "bigint", "total_events": "bigint"}
    assert [tuple(r) for r in stores.read_json_array(spark, f"{root}/a.json", types).collect()] == [(D(2026, 1, 1), 3, 1, 2, 6)]
    with open(os.path.join(root, "b.json"), "w") as fh:
        fh.write('[{"d":"2026-01-02","dau":"1.5","new_users":null,"sessions":"x"}]')
    assert [tuple(r) for r in stores.read_json_array(spark, f"{root}/b.json", types).collect()] == [(D(2026, 1, 2), 0, 0, 0, 0)]


def _arrivals():
    t = dt.datetime(2026, 1, 1)
    first = [
        event("20260101", "home_view", "a", params(ga_session_id=1), loaded_at=t),
        event("20260101", "first_open", "b", params(ga_session_id=2), loaded_at=t),
        event("20260102", "home_view", "a", params(ga_session_id=3), tier="intraday", loaded_at=t),
        event("20260102", "iap_view", "c", params(feature_name="I2I"), tier="intraday", loaded_at=t),
    ]
    second = [
        event("20260102", "home_view", "a", params(ga_session_id=3), loaded_at=t + dt.timedelta(days=1)),
        event("20260103", "service_request", "d", params(feature_name="Enhance"), loaded_at=t + dt.timedelta(days=1)),
        event("2026-1-3", "home_view", "f", params(ga_session_id=8), loaded_at=t + dt.timedelta(days=1)),  # no readable day
    ]
    late = [
        event("20260101", "home_style_click", "e", params(feature_name="IMAGE"), loaded_at=t + dt.timedelta(days=3)),
        event("unknown", "home_view", "f", params(ga_session_id=9), loaded_at=t + dt.timedelta(days=3)),
    ]
    return [first, second, late]


def test_incremental_refresh_equals_batch_after_restart(spark, spec):
    root = fresh("stream")
    landing = os.path.join(root, "landing")
    store = ConsoleStore(os.path.join(root, "store"))
    ck = os.path.join(root, "ck")
    parts = _arrivals()
    for i, rows in enumerate(parts[:2]):
        frame(spark, rows).coalesce(1).write.parquet(f"{landing}/arrival={i}")
    run_incremental_refresh(spark, landing, store, ck, spec)
    frame(spark, parts[2]).coalesce(1).write.parquet(f"{landing}/arrival=2")
    run_incremental_refresh(spark, landing, store, ck, spec)

    log = events.event_log(frame(spark, [r for p in parts for r in p]))
    assert spark_rows(store.daily_totals(spark)) == spark_rows(activity.daily_totals(log))
    assert spark_rows(store.event_daily(spark)) == spark_rows(activity.event_daily(log))
    assert spark_rows(store.feature_funnel(spark)) == spark_rows(funnels.feature_funnel(log, spec))
    day2 = [r for r in store.daily_totals(spark).collect() if r["d"] == D(2026, 1, 2)][0]
    assert (day2["dau"], day2["total_events"]) == (1, 1)


def test_several_batches_in_one_run_equal_the_batch_result(spark, spec):
    root = fresh("batches")
    landing, store = f"{root}/landing", ConsoleStore(f"{root}/store")
    parts = _arrivals()
    for i, rows in enumerate(parts):
        frame(spark, rows).coalesce(1).write.parquet(f"{landing}/arrival={i}")
    run_incremental_refresh(spark, landing, store, f"{root}/checkpoint", spec, bytes_per_batch=1)
    log = events.event_log(frame(spark, [r for p in parts for r in p]))
    assert spark_rows(store.feature_funnel(spark)) == spark_rows(funnels.feature_funnel(log, spec))
    assert max(store.device_steps(spark, spec, i).agg(F.max("as_of")).first()[0] for i in (0, 1)) == 2


def test_final_rows_take_steps_back_and_the_last_batch_can_run_again(spark, spec):
    """A device keeps the steps of its other days when a day's final rows replace its intraday rows."""
    step = params(feature_name="I2I")
    parts = [
        [event("20260101", "home_view", "a"), event("20260102", "iap_view", "a", step, tier="intraday")],
        [event("20260102", "home_view", "b"), event("20260103", "home_view", "b")],
        [event("20260103", "iap_view", "c", step)],
    ]
    store = ConsoleStore(f"{fresh('back')}/store")
    for i, rows in enumerate(parts):
        for _ in range(2):
            apply_batch(spark, frame(spark, rows), i, store, spec)
            log = events.event_log(frame(spark, [r for p in parts[: i + 1] for r in p]))
            assert spark_rows(store.feature_funnel(spark)) == spark_rows(funnels.feature_funnel(log, spec))


def test_replayed_batch_changes_nothing(spark, spec):
    root = fresh("replay")
    store = ConsoleStore(os.path.join(root, "store"))
    parts = _arrivals()
    for i, rows in enumerate(parts):
        apply_batch(spark, frame(spark, rows), i, store, spec)
    before = (spark_rows(store.daily_totals(spark)), spark_rows(store.feature_funnel(spark)))
    apply_batch(spark, frame(spark, parts[1]), 1, store, spec)
    after = (spark_rows(store.daily_totals(spark)), spark_rows(store.feature_funnel(spark)))
    assert before == after


def test_device_days_count_sessions_once_across_batches(spark, spec):
    store = ConsoleStore(f"{fresh('sessions')}/store")
    parts = [
        [event("20260101", "home_view", "a", params(ga_session_id=i)) for i in (1, 1, 2)],
        [event("20260101", "iap_view", "a", params(ga_session_id=2)), event("20260101", "home_view", "a")],
    ]
    for i, rows in enumerate(parts):
        apply_batch(spark, frame(spark, rows), i, store, spec)
    assert [(r["n"], r["sessions"]) for r in store.device_days(spark, spec).collect()] == [(5, 2)]
    # One stored row per event, device and session of a batch serves every table.
    stored = spark.read.parquet(store.partials).groupBy("batch_id").count().collect()
    assert sorted(map(tuple, stored)) == [(0, 2), (1, 2)]


def test_independent_writes_of_a_batch_run_at_the_same_time(spark):
    both, done = threading.Barrier(2, timeout=60), []

    def job():
        both.wait()
        done.append(spark.range(3).count())

    _together(spark, job, job)
    assert done == [3, 3]
    with pytest.raises(ZeroDivisionError):
        _together(spark, lambda: None, lambda: 1 / 0)


def test_stored_funnel_total_is_exact(spark, spec):
    root = fresh("exact")
    store = ConsoleStore(os.path.join(root, "store"))
    parts = _arrivals()
    for i, rows in enumerate(parts):
        apply_batch(spark, frame(spark, rows), i, store, spec)
    # Device c only has intraday rows of a day that later got final rows.
    total = store.feature_funnel(spark).where(F.col("is_total")).select("user_active").distinct().collect()
    assert [r[0] for r in total] == [5]


def test_loaded_store_prunes_day_partitions(spark):
    root = fresh("prune")
    src = os.path.join(root, "src")
    days = ["20260101", "20260102", "20260103", "20260104"]
    frame(spark, [event(d, "home_view", f"dev{i}") for i, d in enumerate(days)]).write.parquet(src)
    target = f"{root}/events"
    stores.event_log_load(spark, src, target).collect()
    stored = spark.read.schema(S.APP_EVENTS).parquet(stores.event_store(target))
    scan = events.date_range_scan(events.tier_merge(stored), dt.date(2026, 1, 2), dt.date(2026, 1, 3))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan.split("PartitionFilters")[1][:200]
    assert sorted(r["event_date"] for r in scan.collect()) == ["20260102", "20260103"]
    stored_log = events.event_log(stored)
    assert activity.daily_totals(stored_log).count() == 4


def test_reports_from_loaded_store_equal_reports_from_export(spark, spec):
    folder = data_dir("sf0.001")
    target = f"{fresh('roundtrip')}/events"
    stores.event_log_load(spark, f"{folder}/app_events.parquet", target).collect()
    stored = events.event_log(spark.read.schema(S.APP_EVENTS).parquet(stores.event_store(target)))
    export = events.event_log(tables.app_events(spark, folder))
    assert spark_rows(funnels.feature_funnel(stored, spec)) == spark_rows(funnels.feature_funnel(export, spec))
    assert spark_rows(activity.daily_totals(stored)) == spark_rows(activity.daily_totals(export))


def test_a_source_of_invalid_rows_leaves_other_sources_alone(spark, scratch_dir):
    target, good, bad = (f"{scratch_dir}/two-sources/{n}" for n in ("store", "good", "bad"))
    valid, nameless = event("20260101", "open", "a"), event("20260101", "", "a")
    frame(spark, [valid, valid]).write.parquet(good)
    frame(spark, [nameless]).write.parquet(bad)
    stores.event_log_load(spark, good, target)
    for source in (bad, bad, good):
        assert [r["row_count"] for r in stores.event_log_load(spark, source, target).collect()] == [2]
    frame(spark, [nameless]).write.mode("overwrite").parquet(good)  # a corrected export
    assert stores.event_log_load(spark, good, target).count() == 0


def test_rejected_payments_are_stored_once(spark, scratch_dir):
    store, rejected = (f"{scratch_dir}/rejected-payments/{n}" for n in ("store", "rejected"))
    rows = spark.createDataFrame([(1, "s", None, None, "web", "p"), (2, None, None, None, "web", "p")], S.PAYMENTS)
    for _ in range(2):
        assert stores.payments_upsert(spark, rows, store, rejected).count() == 0
    assert spark.read.parquet(rejected).count() == 2
