"""Relations that must hold between reports, checked on the sf0.01 and dirty tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide import jobs
from eventide.operators import funnels
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_day_coverage_matches_gaps(spark, folder):
    path = data_dir(folder)
    cov = jobs.date_coverage(spark, path).collect()[0]
    gaps = jobs.date_gaps(spark, path).agg(F.coalesce(F.sum("missing"), F.lit(0))).collect()[0][0]
    assert cov["missing"] == gaps
    assert cov["days_with_data"] == jobs.daily_totals(spark, path).where(F.col("d").isNotNull()).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_daily_all_matches_each_stream(spark, folder):
    path = data_dir(folder)
    everything = jobs.stream_daily_all(spark, path)
    for sid in [r[0] for r in everything.select("stream_id").distinct().collect()]:
        one = rows(jobs.stream_daily(spark, path, sid), "d")
        part = rows(everything.where(F.col("stream_id") == sid), "d")
        assert {k: tuple(v)[1:] for k, v in one.items()} == {k: tuple(v)[2:] for k, v in part.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_daily_sums_to_daily_totals(spark, folder):
    path = data_dir(folder)
    ev = rows(jobs.event_daily(spark, path).groupBy("d").agg(F.sum("events").alias("e")), "d")
    tot = rows(jobs.daily_totals(spark, path), "d")
    assert {k: v["e"] for k, v in ev.items()} == {k: v["total_events"] for k, v in tot.items()}
    groups = jobs.event_group_daily(spark, path).groupBy("d").agg(F.max("users").alias("u"), F.sum("events").alias("e"))
    for k, g in rows(groups, "d").items():
        assert g["u"] <= tot[k]["dau"] and g["e"] == tot[k]["total_events"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_funnel_by_version_equals_filtered_totals(spark, folder):
    path = data_dir(folder)
    lg, spec = jobs.log(spark, path), jobs.funnel_spec(spark, path)
    by_version = jobs.funnel_by_version(spark, path)
    versions = [r[0] for r in by_version.select("version").where(F.col("version").isNotNull()).distinct().limit(3).collect()]
    for v in versions:
        f = funnels.filtered_funnel(lg, spec, dt.date(1970, 1, 1), dt.date(2100, 1, 1), versions=[v]).where("is_total")
        want = {(r["feature"], r["step_key"]): (r["users"], r["user_active"]) for r in f.collect()}
        got = {(r["feature"], r["step_key"]): (r["users"], r["user_active"]) for r in by_version.where(F.col("version") == v).collect()}
        assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_funnel_by_source_equals_filtered_totals(spark, folder):
    path = data_dir(folder)
    lg, spec = jobs.log(spark, path), jobs.funnel_spec(spark, path)
    by_source = jobs.funnel_by_source(spark, path)
    for src in [r[0] for r in by_source.select("source").distinct().limit(3).collect()]:
        f = funnels.filtered_funnel(lg, spec, dt.date(1970, 1, 1), dt.date(2100, 1, 1), sources=[src]).where("is_total")
        want = {(r["feature"], r["step_key"]): (r["users"], r["user_active"]) for r in f.collect()}
        got = {(r["feature"], r["step_key"]): (r["users"], r["user_active"]) for r in by_source.where(F.col("source") == src).collect()}
        assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_day_steps_rebuild_the_funnel(spark, folder):
    path = data_dir(folder)
    steps = jobs.device_day_steps(spark, path).select("d", "user_pseudo_id", F.explode("steps").alias("step"))
    day = rows(steps.groupBy("d", "step").agg(F.count(F.lit(1)).alias("n")), "d", "step")
    total = rows(steps.groupBy("step").agg(F.count_distinct("user_pseudo_id").alias("n")), "step")
    funnel = jobs.feature_funnel(spark, path).where(F.col("users") > 0).collect()
    for r in funnel:
        name = f"{r['feature']}__{r['step_key']}"
        if r["is_total"]:
            assert total[(name,)]["n"] == r["users"]
        else:
            assert day[(r["d"], name)]["n"] == r["users"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_partitions_the_plan(spark, folder):
    path = data_dir(folder)
    s = jobs.coverage_summary(spark, path).collect()[0]
    assert s["fired"] + s["never_fired"] + s["pending"] == s["declared"] == 22
    assert s["pending_names"] == sorted(s["pending_names"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_style_devices_never_exceed_summed(spark, folder):
    path = data_dir(folder)
    start, end = dt.date(2025, 11, 1), dt.date(2025, 11, 30)
    approx = rows(jobs.style_range(spark, path, start, end), "style")
    exact = rows(jobs.style_range_exact(spark, path, start, end), "style")
    assert set(approx) == set(exact)
    for k, e in exact.items():
        assert e["gen_users"] <= approx[k]["gen_users"]
        if approx[k]["users_exact"]:
            assert e["gen_users"] == approx[k]["gen_users"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohort_revenue_grows_with_horizon(spark, folder):
    path = data_dir(folder)
    by_cohort = {}
    for r in jobs.cohort_revenue(spark, path).collect():
        by_cohort.setdefault(r["cohort_day"], []).append((r["horizon"], r["revenue"]))
    for series in by_cohort.values():
        matured = [v for _, v in sorted(series) if v is not None]
        assert matured == sorted(matured)
        assert len(series) == 6


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_window_devices_bound_daily_figures(spark, folder):
    path = data_dir(folder)
    win = rows(jobs.window_devices(spark, path), "window_tag")
    kpi = rows(jobs.kpi_summary(spark, path), "kpi")
    cur = win[("current",)]
    assert kpi[("dau_avg",)]["cur"] <= cur["devices"] <= kpi[("dau_avg",)]["cur"] * cur["days"] + 1e-9
    explorer = rows(jobs.event_explorer(spark, path), "event_name")
    for k, e in rows(jobs.explorer_users_exact(spark, path), "event_name").items():
        assert e["users"] <= explorer[k]["users"]
