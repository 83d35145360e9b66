"""Hand-made rows for the semantics that are easy to get wrong.

All device ids, dates and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide import specs
from eventide.operators import activity, funnels, health, styles
from eventide.plans import live
from eventide.sources import events, tables
from tests.conftest import data_dir
from tests.rows import event, frame, params

D = dt.date


@pytest.fixture(scope="module")
def spec(spark):
    return specs.funnel_spec(tables.funnel_steps(spark, data_dir("sf0.001")))


@pytest.fixture(scope="module")
def handmade(spark):
    rows = [
        event("20260101", "first_open", "a", params(ga_session_id=1)),
        event("20260101", "home_view", "a", params(ga_session_id=1)),
        event("20260101", "home_style_click", "a", params(ga_session_id=1, feature_name="I2I")),
        event("20260101", "home_style_click", "a", params(ga_session_id=1, feature_name="IMAGE")),
        event("20260101", "service_request", "b", params(ga_session_id=7, feature_name="I2I")),
        event("20260101", "home_view", "c", params()),
        event("20260102", "home_view", "a", params(ga_session_id=1)),
        event("20260102", "iap_view", "a", params(ga_session_id=2, feature_name="Enhance")),
        event("20260105", "home_style_click", "b", params(ga_session_id=8, feature_name="IMAGE")),
        event("20260105", "home_view", None, params(ga_session_id=9)),
    ]
    return events.event_log(frame(spark, rows))


def test_daily_totals_handmade(handmade):
    got = {r["d"]: tuple(r)[1:] for r in activity.daily_totals(handmade).collect()}
    assert got == {
        D(2026, 1, 1): (3, 1, 2, 6),
        D(2026, 1, 2): (1, 0, 2, 2),
        D(2026, 1, 5): (1, 0, 1, 2),
    }


def test_i2i_funnel_handmade(handmade, spec):
    rows = funnels.feature_funnel(handmade, spec).where(F.col("feature") == "i2i").collect()
    got = {(r["d"], r["step_key"]): (r["users"], r["user_active"]) for r in rows}
    expect = {
        "home_view": (2, 1, 0, 2),
        "click_style": (1, 0, 1, 2),
        "generate": (1, 0, 0, 1),
        "paywall": (0, 0, 0, 0),
    }
    active = (3, 1, 1, 3)
    days = [D(2026, 1, 1), D(2026, 1, 2), D(2026, 1, 5), None]
    for key, values in expect.items():
        for day, v, a in zip(days, values, active):
            assert got[(day, key)] == (v, a), (key, day)


def test_funnel_laws(handmade, spec):
    f = funnels.feature_funnel(handmade, spec)
    assert f.where(F.col("users") > F.col("user_active")).count() == 0
    day = f.where(~F.col("is_total")).groupBy("feature", "step_key").agg(F.max("users").alias("mx"), F.sum("users").alias("sm"))
    tot = f.where(F.col("is_total")).select("feature", "step_key", F.col("users").alias("t"))
    bad = day.join(tot, ["feature", "step_key"]).where((F.col("t") < F.col("mx")) | (F.col("t") > F.col("sm")))
    assert bad.count() == 0


def test_empty_log_keeps_total_rows(spark, spec):
    empty = events.event_log(frame(spark, []))
    f = funnels.feature_funnel(empty, spec).collect()
    assert len(f) == len(spec.steps)
    assert all(r["is_total"] and r["users"] == 0 and r["user_active"] == 0 for r in f)
    assert activity.date_coverage(empty).collect()[0] == (0, 0, 0)
    b = activity.date_bounds(empty).collect()[0]
    assert b["lo"] is None and b["hi"] is None
    assert activity.stream_totals(activity.stream_daily(empty)).collect()[0][:3] == (0, 0, 0)


def test_repeated_key_and_wrong_slot(spark):
    bag = [("feature_name", ("I2I", None)), ("feature_name", ("IMAGE", None)), ("ga_session_id", ("123", None))]
    lg = events.event_log(frame(spark, [event("20260101", "home_style_click", "a", bag)]))
    r = activity.event_params_flat(lg).collect()[0]
    assert r["feature_name"] == "I2I"
    assert r["ga_session_id"] is None and r["session_key"] is None
    assert activity.daily_totals(lg).collect()[0]["sessions"] == 0


def test_day_in_both_tiers_counts_final_only(spark):
    rows = [
        event("20260101", "home_view", "a", tier="final"),
        event("20260101", "home_view", "a", tier="intraday"),
        event("20260101", "home_view", "b", tier="intraday"),
        event("20260102", "home_view", "c", tier="intraday"),
    ]
    raw = frame(spark, rows)
    got = {(r["event_date"], r["user_pseudo_id"], r["tier"]) for r in events.tier_merge(raw).collect()}
    assert got == {("20260101", "a", "final"), ("20260102", "c", "intraday")}
    overlap = events.tier_overlap(raw).collect()
    assert [tuple(r) for r in overlap] == [("20260101", 1, 2)]


def test_repeated_rows_are_kept(spark):
    row = event("20260101", "home_view", "a")
    lg = events.event_log(frame(spark, [row, row, row]))
    assert activity.event_daily(lg).collect()[0]["events"] == 3


def test_referrer_outside_range_qualifies(spark, spec):
    rows = [
        event("20260101", "app_install_referrer", "a", params(utm_source="ads")),
        event("20260110", "home_view", "a"),
        event("20260110", "home_view", "b"),
    ]
    lg = events.event_log(frame(spark, rows))
    f = funnels.filtered_funnel(lg, spec, D(2026, 1, 5), D(2026, 1, 20), sources=["ads"])
    total = f.where(F.col("is_total") & (F.col("feature") == "enhance") & (F.col("step_key") == "home_view")).collect()[0]
    assert (total["users"], total["user_active"]) == (1, 1)
    empty = funnels.filtered_funnel(lg, spec, D(2027, 1, 1), D(2027, 1, 2)).collect()
    assert len(empty) == len(spec.steps) and all(r["is_total"] and r["user_active"] == 0 for r in empty)


def test_journey_with_pending_middle_step(spark):
    plan = spark.createDataFrame(
        [
            ("page_view", 1, "w", True, "usage", 1),
            ("model_select", 2, "w", False, "usage", 2),
            ("generate_start", 3, "w", True, "usage", 3),
            ("generate_success", 4, "w", True, "usage", 4),
        ],
        "event_name string, declared_order int, stream_id string, deployed boolean, journey string, journey_order int",
    )
    inventory = spark.createDataFrame(
        [("page_view", 10, 4), ("generate_start", 5, 3)], "event_name string, events bigint, users bigint"
    )
    got = {r["journey_order"]: (r["users"], r["pending"], r["pct_prev"]) for r in health.journey_funnel(inventory, plan).collect()}
    assert got == {1: (4, False, None), 2: (0, True, None), 3: (3, False, 75), 4: (0, False, 0)}


def test_failures_only_model_has_quantiles(spark):
    web = "4821907925"
    rows = [
        event("20260101", "generate_start", "a", params(model_id="m1"), stream=web),
        event("20260101", "generate_fail", "a", params(model_id="m1", duration_ms=1250), stream=web),
        event("20260101", "generate_fail", "a", params(model_id="m1", duration_ms=1249), stream=web),
        event("20260101", "generate_fail", "a", params(model_id="m1", duration_ms=3000), stream=web),
    ]
    lg = events.event_log(frame(spark, rows))
    r = health.generation_health_exact(lg).collect()[0]
    assert (r["model_id"], r["agent_id"], r["starts"], r["ok"], r["failed"]) == ("m1", "(unknown)", 1, 0, 3)
    assert (r["p50_s"], r["p95_s"]) == (1.3, 3.0)
    s = health.generation_success(health.generation_health_exact(lg)).collect()[0]
    assert (s["rate"], s["band"]) == (0, "bad")


def test_style_rank_ties(spark):
    rows = [
        event("20260101", "service_request", "a", params(style="B")),
        event("20260101", "service_request", "a", params(style="A")),
        event("20260102", "service_request", "a", params(style=" Style Name: A\t")),
        event("20260101", "home_style_click", "a", params(style="(none)")),
    ]
    lg = events.event_log(frame(spark, rows))
    usage = styles.style_usage(lg)
    ranked = styles.style_rank(usage, D(2026, 1, 1), D(2026, 1, 1)).collect()
    assert [(r["style"], r["rank"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [("A", 1), ("B", 2)]
    assert {r["style"] for r in styles.style_events(lg).collect()} == {"A", "B"}


def test_more_than_63_steps(spark):
    names = [f"ev_{i}" for i in range(70)]
    steps = spark.createDataFrame(
        [("big", i + 1, f"s{i}", n, None) for i, n in enumerate(names)],
        "feature string, step_order int, step_key string, event_name string, feature_names array<string>",
    )
    spec = specs.funnel_spec(steps)
    assert len(spec.mask_columns) == 2
    rows = [event("20260101", n, f"dev{i % 5}") for i, n in enumerate(names)]
    rows += [event("20260102", "ev_69", "dev0"), event("20260102", "ev_0", "dev1")]
    lg = events.event_log(frame(spark, rows))
    got = {(r["d"], r["step_key"]): r["users"] for r in funnels.feature_funnel(lg, spec).collect()}
    assert got[(D(2026, 1, 1), "s69")] == 1 and got[(D(2026, 1, 2), "s69")] == 1
    assert got[(D(2026, 1, 2), "s0")] == 1 and got[(None, "s0")] == 2 and got[(None, "s69")] == 2
    steps_by_day = {(r["d"], r["user_pseudo_id"]): r["steps"] for r in funnels.device_day_steps(lg, spec).collect()}
    assert steps_by_day[(D(2026, 1, 2), "dev0")] == ["big__s69"]


def test_live_request_validation(spark, spec):
    lg = events.event_log(frame(spark, [event("20260101", "home_view", "a")]))
    for bad in [("2026010", "20260102"), ("20260230", "20260301"), ("20260105", "20260101"), ("2026-01-01", "20260102")]:
        with pytest.raises(live.BadRequest):
            live.live_funnel_request(lg, spec, *bad)
    assert live.parse_list(" a , ,b,,  ") == (" a ", "b")
    assert live.parse_list("") == ()
    rows = live.live_funnel_request(lg, spec, "20260101", "20260101", versions="1.0, ").collect()
    total = [r for r in rows if r["is_total"] and r["step_key"] == "home_view" and r["feature"] == "enhance"][0]
    assert total["users"] == 1


def test_both_tiers_kept_when_not_preferring_final(spark):
    rows = [event("20260101", "home_view", "a", tier="final"), event("20260101", "home_view", "b", tier="intraday")]
    assert events.tier_merge(frame(spark, rows), prefer_final=False).count() == 2


def test_ordering_helpers(spark):
    from eventide.operators import ordering

    df = spark.createDataFrame(
        [(D(2026, 1, 1), False, 5), (D(2026, 1, 3), False, 7), (None, True, 9)], "d date, is_total boolean, users bigint"
    )
    assert [r["d"] for r in ordering.order_by_day(df).collect()] == [D(2026, 1, 3), D(2026, 1, 1), None]
    ex = spark.createDataFrame(
        [("b", 3, 1, None), ("a", 3, 2, 5.0), ("c", 1, 1, -2.0)], "event_name string, events bigint, users bigint, pct double"
    )
    assert [r["event_name"] for r in ordering.explorer_sort(ex).collect()] == ["a", "b", "c"]
    assert [r["event_name"] for r in ordering.explorer_sort(ex, "delta").collect()] == ["a", "c", "b"]
    assert [r["event_name"] for r in ordering.explorer_sort(ex, "delta", ascending=True).collect()] == ["b", "c", "a"]
    assert ordering.order_by_metric(ex, "events", "event_name").count() == 3


def test_explorer_places(spark):
    rows = [("b", "g", 5, 1, None), ("a", "g", 5, 2, -3.0), ("C", "g", 9, 1, 4.0)]
    ex = spark.createDataFrame(rows, "event_name string, grp string, events bigint, users bigint, pct double")
    places = {r[0]: tuple(r[5:]) for r in ordering_places(ex)}
    assert places == {"C": (1, 1, 2, 1), "a": (2, 2, 1, 2), "b": (3, 3, 3, 3)}


def ordering_places(ex):
    from eventide.operators import ordering

    return ordering.explorer_places(ex).collect()


def test_any_number_of_rules_and_steps(spark):
    rules = [(i, f"g{i}", "prefix" if i % 2 else "exact", f"event_{i}_") for i in range(4097)] + [(5000, "late", "prefix", "event")]
    parsed = specs.taxonomy_rules(spark.createDataFrame(rules, "rule_order int, grp string, match_kind string, pattern string"))
    names = {"event_3_x": "g3", "event_4_": "g4", "event_4_x": "late", "eventX4095_": "late", "Event_3_": "other", "event_4095_9": "g4095"}
    df = spark.createDataFrame([(n,) for n in names], "event_name string")
    assert {r[0]: r[1] for r in df.select("event_name", specs.classify_event(parsed, F.col("event_name"))).collect()} == names
    steps = [("f", i, f"s{i}", f"e{i}", None) for i in range(5000)]
    schema = "feature string, step_order int, step_key string, event_name string, feature_names array<string>"
    assert len(specs.funnel_spec(spark.createDataFrame(steps, schema)).steps) == 5000


def test_step_match_predicate(spark):
    step = specs.FunnelStep("i2i", 2, "click_style", "home_style_click", ("I2I", "IMAGE"))
    df = spark.createDataFrame(
        [("home_style_click", "IMAGE"), ("home_style_click", None), ("home_style_click", "image"), ("home_view", "I2I")],
        "event_name string, feature_name string",
    )
    got = [r[0] for r in df.select(specs.step_match(step, F.col("event_name"), F.col("feature_name"))).collect()]
    assert got == [True, False, False, False]


def test_filter_options_returns_spec_and_facets(spark):
    from eventide.plans import live as live_plan

    folder = data_dir("sf0.001")
    lg = events.event_log(tables.app_events(spark, folder))
    opts = live_plan.filter_options(lg, tables.funnel_steps(spark, folder))
    summary = opts.summary.collect()[0]
    assert summary["steps"] == opts.spec.count() == 60
    assert summary["facet_values"] == opts.facets.count()
    assert summary["features"] == 7


def test_facet_search_ranks_and_caps_per_type(spark):
    from eventide.operators import facets

    rows = [("version", f"1.{i}", 10 - i) for i in range(5)] + [("country", "India", 3), ("country", "Indonesia", 3), ("country", "Japan", 9)]
    df = spark.createDataFrame(rows, "typ string, val string, users bigint")
    got = {(r["typ"], r["val"]): r["rank"] for r in facets.facet_search(df, "IN", 1).collect()}
    assert got == {("country", "India"): 1}
    got = {(r["typ"], r["val"]): r["rank"] for r in facets.facet_search(df, "", 2).collect()}
    assert got == {("version", "1.0"): 1, ("version", "1.1"): 2, ("country", "Japan"): 1, ("country", "India"): 2}
