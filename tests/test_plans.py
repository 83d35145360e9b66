"""Physical plan checks: pruning, pushdown, no Python in the hot path, bounded expansion."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from eventide import jobs
from eventide.plans import refresh
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_JOBS = [
    "event_daily", "daily_totals", "stream_daily_all", "event_inventory", "feature_funnel", "filtered_funnel",
    "funnel_by_source", "funnel_by_version", "device_day_steps", "event_group_daily", "filter_facets",
    "kpi_all_periods", "event_explorer", "event_series_dense", "style_usage", "style_range_exact",
    "generation_health_exact", "generation_health", "session_quality", "coverage_status", "cohort_roas",
]


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_python_evaluation(spark, name):
    plan = physical(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _expands_event_rows(node) -> bool:
    """True when some Expand reaches a file scan without an aggregate in between."""

    def reaches_scan(n) -> bool:
        name = n.nodeName()
        if "HashAggregate" in name or "ObjectHashAggregate" in name:
            return False
        if "Scan" in name:
            return True
        return any(reaches_scan(c) for c in _children(n))

    if node.nodeName() == "Expand" and reaches_scan(node):
        return True
    return any(_expands_event_rows(c) for c in _children(node))


def test_funnel_reads_only_needed_columns_and_expands_no_event_rows(spark):
    df = jobs.feature_funnel(spark, data_dir("sf0.001"))
    assert not _expands_event_rows(df._jdf.queryExecution().sparkPlan())
    plan = physical(df)
    for unused in ("loaded_at", "event_ts", "geo", "app_info", "user_id"):
        assert f"{unused}:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_date_range_pushes_day_filter(spark):
    df = jobs.date_range_scan(spark, data_dir("sf0.001"), dt.date(2025, 11, 1), dt.date(2025, 11, 30))
    plan = physical(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(event_date,20251101)" in plan
    assert "LessThanOrEqual(e" in plan


def test_tier_merge_does_not_shuffle_events(spark):
    df = jobs.tier_merge(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["style_usage", "style_range", "style_totals", "style_rank", "style_range_exact"])
def test_style_reports_read_the_log_once_and_sort_no_events(spark, name):
    """One pass over the rows, and one over the days for the tier rule."""
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.collect()
    plan = physical(df).split("== Initial Plan ==")[0]
    assert plan.count("FileScan") <= 2
    assert re.findall(r"\w*Aggregate", plan.split("FileScan")[0])[-1] == "HashAggregate"


@pytest.mark.parametrize("name", ["generation_health_exact", "generation_health_daily"])
def test_exact_quantiles_read_the_log_once(spark, name):
    """One pass over the rows, and one over the days for the tier rule."""
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.collect()
    assert physical(df).split("== Initial Plan ==")[0].count("FileScan") <= 2


def test_daily_update_reads_the_log_for_four_results(spark, scratch_dir, monkeypatch):
    """Three console tables and the web rows come from the log, the other tables from what is stored by then."""
    store, from_log = refresh.store_table, []

    def noted(session, df, target, name):
        if "app_events" in physical(df):
            from_log.append(name)
        return store(session, df, target, name)

    monkeypatch.setattr(refresh, "store_table", noted)
    jobs.daily_update(spark, data_dir("sf0.001"), f"{scratch_dir}/daily")
    assert from_log == ["event_daily", "daily_totals", "feature_funnel"]


def test_event_transitions_hash_no_event_rows(spark):
    """Equal events are found in the sorted rows: a hash table of them would not fit a task on a large log."""
    plan = physical(jobs.event_transitions(spark, data_dir("sf0.001")))
    assert "Window" in plan
    assert not re.search(r"Aggregate\(keys=\[[^\]]*event_ts", plan)
