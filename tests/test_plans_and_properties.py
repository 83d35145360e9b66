"""Refresh jobs, the report bundle, and the funnel against a brute-force count.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide import jobs, specs
from eventide.operators import activity, funnels
from eventide.plans import bundle, refresh
from eventide.sources import events, tables
from tests.conftest import data_dir
from tests.rows import event, frame, params


@pytest.fixture(scope="module")
def spec(spark):
    return specs.funnel_spec(tables.funnel_steps(spark, data_dir("sf0.001")))


def test_daily_update_stamps_one_build_time(spark):
    out = tempfile.mkdtemp(prefix="eventide-daily-")
    built = dt.datetime(2026, 1, 2, 3, 4, 5)
    folder = data_dir("sf0.001")
    target = refresh.Target(out, built)
    manifest = refresh.daily_update(
        spark, jobs.log(spark, folder), jobs.funnel_spec(spark, folder), tables.tracking_plan(spark, folder), target
    )
    rows = {(r["report"], r["output"]): r["row_count"] for r in manifest.collect()}
    assert set(r for r, _ in rows) == {"console", "drop_rate", "stream_health"}
    days = jobs.daily_totals(spark, folder).count()
    assert rows[("console", "feature_funnel")] == (days + 1) * 60
    assert rows[("drop_rate", "drop_rate")] == (days + 1) * 60
    stamps = set()
    for sub in ("console/event_daily", "console/daily_totals", "drop_rate/drop_rate", "stream_health/coverage_status"):
        stamps |= {r[0] for r in spark.read.parquet(os.path.join(out, sub)).select("built_at").distinct().collect()}
    assert stamps == {built}


def test_daily_update_stops_at_first_failure(spark, spec):
    out = tempfile.mkdtemp(prefix="eventide-fail-")
    lg = events.event_log(frame(spark, [event("20260101", "home_view", "a")]))
    broken_plan = spark.createDataFrame([("x",)], "name string")
    with pytest.raises(Exception):
        refresh.daily_update(spark, lg, spec, broken_plan, refresh.Target(out, dt.datetime(2026, 1, 1)))
    assert os.path.isdir(os.path.join(out, "console", "feature_funnel"))
    assert os.path.isdir(os.path.join(out, "drop_rate", "drop_rate"))
    assert not os.path.isdir(os.path.join(out, "stream_health", "coverage_status"))


def test_report_bundle_nests_tables(spark):
    folder = data_dir("sf0.001")
    when = dt.datetime(2026, 1, 1, 0, 0)
    row = jobs.report_bundle(spark, folder, when).collect()[0]
    doc = json.loads(row["document"])
    assert doc["generated_at"].startswith("2026-01-01")
    assert len(doc["spec"]) == 60
    assert len(doc["daily_totals"]) == jobs.daily_totals(spark, folder).count()
    assert doc["date_range"]["lo"] is not None


def test_bundle_of_empty_table(spark):
    bounds = spark.createDataFrame([(None, None)], "lo date, hi date")
    empty = spark.createDataFrame([], "d date, n bigint")
    spec_df = spark.createDataFrame([("f", 1)], "feature string, step_order int")
    row = bundle.report_bundle(bounds, {"t": empty}, spec_df, dt.datetime(2026, 1, 1)).collect()[0]
    assert json.loads(row["document"])["t"] == []


NAMES = ["home_view", "home_style_click", "service_request", "iap_view", "splash_view", "other_event"]
FEATURES = [None, "I2I", "IMAGE", "Enhance", "I2V", "i2i"]
DEVICES = [None, "a", "b", "c", "d"]
DAYS = ["20260101", "20260102", "20260104"]

event_rows = st.lists(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(NAMES), st.sampled_from(DEVICES), st.sampled_from(FEATURES)),
    min_size=0,
    max_size=25,
)


def brute_force(rows, spec):
    """Distinct devices per (day or total, step) by direct set arithmetic."""
    out = {}
    days = {r[0] for r in rows}
    for s in spec.steps:
        for day in list(days) + [None]:
            hit = {
                r[2]
                for r in rows
                if r[2] is not None
                and (day is None or r[0] == day)
                and r[1] == s.event_name
                and (s.feature_names is None or r[3] in s.feature_names)
            }
            active = {r[2] for r in rows if r[2] is not None and (day is None or r[0] == day)}
            key = None if day is None else dt.datetime.strptime(day, "%Y%m%d").date()
            out[(key, s.feature, s.step_key)] = (len(hit), len(active))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=event_rows)
def test_funnel_equals_brute_force(spark, spec, rows):
    built = [event(d, n, dev, params(feature_name=f)) for d, n, dev, f in rows]
    lg = events.event_log(frame(spark, built))
    got = {(r["d"], r["feature"], r["step_key"]): (r["users"], r["user_active"]) for r in funnels.feature_funnel(lg, spec).collect()}
    assert got == brute_force(rows, spec)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=event_rows)
def test_daily_totals_laws(spark, rows):
    built = [event(d, n, dev, params(ga_session_id=i % 3)) for i, (d, n, dev, _) in enumerate(rows)]
    lg = events.event_log(frame(spark, built))
    totals = {r["d"]: r for r in activity.daily_totals(lg).collect()}
    daily = activity.event_daily(lg).groupBy("d").agg(F.sum("events").alias("e")).collect()
    for r in daily:
        assert totals[r["d"]]["total_events"] == r["e"]
    for t in totals.values():
        assert t["new_users"] <= t["dau"]


durations = st.lists(
    st.tuples(st.sampled_from(["m1", "m2"]), st.one_of(st.integers(-1500, 5000), st.sampled_from([0, 999, 1000, 1001, 2000]))),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=durations)
def test_exact_quantiles_equal_ranks(spark, rows):
    from eventide.operators.health import exact_quantiles

    dist = spark.createDataFrame([(m, "generate_fail", ms, 1) for m, ms in rows], "model_id string, event_name string, ms bigint, c bigint")
    got = {r["model_id"]: (r["q50"], r["q95"]) for r in exact_quantiles(dist, ["model_id"], (50, 95)).collect()}
    want = {}
    for m in {m for m, _ in rows}:
        vals = sorted(ms for mm, ms in rows if mm == m)
        n = len(vals)
        want[m] = (vals[(50 * n + 99) // 100 - 1], vals[(95 * n + 99) // 100 - 1])
    assert got == want


def test_report_bundle_round_trips_its_tables(spark):
    from eventide.operators import activity as act
    from eventide.operators import taxonomy

    folder = data_dir("sf0.01")
    row = jobs.report_bundle(spark, folder, dt.datetime(2026, 1, 1)).collect()[0]
    doc = json.loads(row["document"])
    lg = jobs.log(spark, folder)

    def as_json_rows(df):
        return sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})).collect())

    def doc_rows(name):
        return sorted(json.dumps(r, sort_keys=True) for r in doc[name])

    assert doc_rows("daily_totals") == as_json_rows(act.daily_totals(lg))
    assert doc_rows("event_groups") == as_json_rows(taxonomy.event_groups(lg, jobs.rules(spark, folder)))
    assert doc_rows("coverage_status") == as_json_rows(jobs.coverage_status(spark, folder))
    bounds = act.date_bounds(lg).collect()[0]
    assert doc["date_range"] == {"lo": bounds["lo"].isoformat(), "hi": bounds["hi"].isoformat()}
