"""Ordered funnels, retention, sessions, persons and parameters on hand-made rows.

All ids, times and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventide import schema as S
from eventide.operators import ordered, parameters, persons, retention, sessions
from eventide.plans import console
from eventide.sources import events
from eventide.specs import FunnelSpec, FunnelStep, Rule
from tests.rows import event, frame, params

D = dt.date
RULES = (Rule(1, "auto", "exact", "screen_view"), Rule(2, "home", "prefix", "home_"))
STEPS = FunnelSpec(
    (
        FunnelStep("buy", 1, "open", "open"),
        FunnelStep("buy", 2, "look", "look"),
        FunnelStep("buy", 3, "pay", "pay"),
        FunnelStep("make", 1, "open", "open"),
        FunnelStep("make", 2, "image", "create", ("image", "IMAGE")),
        FunnelStep("make", 3, "again", "create"),
    )
)


def at(time: str, name: str, device: str | None = "a", bag=None, **more):
    """An event at ``MM-DD HH:MM`` of 2026."""
    ts = dt.datetime.strptime(f"2026-{time}", "%Y-%m-%d %H:%M")
    row = list(event(ts.strftime("%Y%m%d"), name, device, bag, **more))
    row[1] = ts
    return tuple(row)


def log(spark, rows):
    return events.event_log(frame(spark, rows))


def passed(spark, rows, spec=STEPS) -> dict:
    return {r["user_pseudo_id"]: tuple(r["passed"]) for r in ordered.device_progress(log(spark, rows), spec).collect()}


def test_steps_count_only_one_after_another(spark):
    rows = [
        *(at(t, n, "in order") for t, n in [("01-01 10:00", "open"), ("01-01 10:01", "look"), ("01-01 10:02", "pay")]),
        *(at(t, n, "reversed") for t, n in [("01-01 10:00", "pay"), ("01-01 10:01", "look"), ("01-01 10:02", "open")]),
        *(at(t, n, "same time") for t, n in [("01-01 10:00", "open"), ("01-01 10:00", "look"), ("01-01 10:00", "pay")]),
        *(at(t, n, "over days") for t, n in [("01-01 23:59", "open"), ("01-02 00:00", "other"), ("01-03 09:00", "look"), ("01-09 09:00", "pay")]),
        *(at(t, n, "second try") for t, n in [("01-01 10:00", "look"), ("01-01 10:01", "open"), ("01-01 12:00", "look")]),
        at("01-01 10:00", "look", "never opened"),
        at("01-01 10:00", "other", "no step"),
        at("01-01 10:00", "open", None),
    ]
    want = {"in order": 3, "reversed": 1, "same time": 1, "over days": 3, "second try": 2, "never opened": 0}
    assert {k: v[0] for k, v in passed(spark, rows).items()} == want
    assert passed(spark, rows + rows) == passed(spark, rows)


def test_an_event_of_two_steps_takes_a_device_one_step_at_a_time(spark):
    image = params(feature_name="image")
    rows = [
        at("01-01 10:00", "open", "once"), at("01-01 10:05", "create", "once", image),
        at("01-01 10:00", "open", "twice"), at("01-01 10:05", "create", "twice", image), at("01-01 11:05", "create", "twice"),
        at("01-01 10:00", "open", "unnamed"), at("01-01 10:05", "create", "unnamed"),
    ]
    assert {k: v[1] for k, v in passed(spark, rows).items()} == {"once": 2, "twice": 3, "unnamed": 1}


def test_ordered_funnel_shows_the_loss_at_each_step(spark):
    rows = [at("01-01 10:00", "open", d) for d in "abcd"] + [at("01-02 10:00", "look", "a")]
    got = {(r["feature"], r["step_order"]): (r["users"], r["drop_pct"]) for r in ordered.ordered_funnel(log(spark, rows), STEPS).collect()}
    assert got == {
        ("buy", 1): (4, None), ("buy", 2): (1, 75.0), ("buy", 3): (0, 100.0),
        ("make", 1): (4, None), ("make", 2): (0, 100.0), ("make", 3): (0, None),
    }
    empty = ordered.ordered_funnel(log(spark, []), STEPS).collect()
    assert {(r["users"], r["drop_pct"]) for r in empty} == {(0, None)} and len(empty) == 6


def test_more_steps_than_fit_one_mask(spark):
    spec = FunnelSpec(tuple(FunnelStep("long", i, f"s{i}", f"e{i}") for i in range(1, 131)))
    rows = [at(f"01-{1 + i // 24:02d} {i % 24:02d}:00", f"e{i + 1}", "all") for i in range(130)]
    assert passed(spark, rows, spec) == {"all": (130,)}
    assert passed(spark, rows[:64] + rows[65:], spec) == {"all": (64,)}


def test_no_task_orders_all_rows_of_a_device(spark):
    """Rows are shuffled by device and hour; by device alone only what is left of an hour."""
    some = log(spark, [at("01-01 10:00", "open")])
    for report in (ordered.ordered_funnel(some, STEPS), sessions.event_transitions(some, RULES)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_pseudo_id" in line]
        assert any("hour" in line.split("),")[0] for line in exchanges)
        assert "Python" not in plan and "Pandas" not in plan


def test_retention_leaves_out_days_that_cannot_be_judged(spark):
    rows = [
        at("01-01 10:00", "open", "a"), at("01-02 10:00", "open", "a"), at("01-08 10:00", "open", "a"),
        at("01-01 10:00", "open", "b"), at("01-01 11:00", "open", "b"),
        at("01-02 10:00", "open", "c"), at("01-10 10:00", "open", None),
    ]
    got = {(r["cohort_day"].day, r["horizon"]): tuple(r)[2:] for r in retention.device_retention(log(spark, rows)).collect()}
    assert got == {
        (1, 1): (2, 1, 0.5), (1, 7): (2, 1, 0.5), (1, 28): (2, None, None),
        (2, 1): (1, None, None),  # no rows at all on the 3rd
        (2, 7): (1, None, None), (2, 28): (1, None, None),
    }
    assert retention.device_retention(log(spark, [])).count() == 0


def test_sessions_end_on_their_latest_chosen_event(spark):
    s = params(ga_session_id=1)
    rows = [
        at("01-01 23:50", "home_view", "a", s), at("01-01 23:55", "pay", "a", s), at("01-02 00:10", "home_view", "a", s),
        at("01-02 00:20", "screen_view", "a", s),  # automatic
        at("01-01 10:00", "pay", "b", s), at("01-01 10:00", "home_view", "b", s),  # same time: last by name
        at("01-01 12:00", "home_view", "b", params(ga_session_id=2)),
        at("01-01 12:00", "home_view", "b"), at("01-01 12:00", "home_view", None, s), at("01-01 12:00", "screen_view", "c", s),
    ]
    for repeats in (1, 2):
        exits = {r["event_name"]: tuple(r)[1:] for r in sessions.session_exits(log(spark, rows * repeats), RULES).collect()}
        assert exits == {"home_view": (3, 2, 2 / 3 * 100), "pay": (2, 1, 50.0)}
        pairs = {(r[0], r[1]): tuple(r)[2:4] for r in sessions.event_transitions(log(spark, rows * repeats), RULES).collect()}
        assert pairs == {
            ("home_view", "pay"): (2, 2), ("pay", "home_view"): (1, 1), ("home_view", None): (2, 2), ("pay", None): (1, 1),
        }


def test_persons_follow_chains_of_accounts_and_subscribers(spark):
    rows = [
        at("01-01 10:00", "open", "d2", user_id="u1"), at("01-01 10:00", "open", "d3", user_id="u1", stream=S.WEB_APP_STREAM),
        at("01-01 10:00", "open", "d1"), at("01-01 10:00", "open", "d9", user_id=""), at("01-01 10:00", "open", "d8", user_id=""),
        at("01-01 10:00", "open", "u1"),  # a device that is named like an account
    ]
    links = [("s1", "d3", None), ("s1", "d1", None), ("s2", "d9", None), ("s2", "unseen", None), ("s3", "unseen", None), ("s3", "d8", None)]
    devices = spark.createDataFrame(links, S.SUBSCRIBER_DEVICES)
    got = {r[0]: tuple(r)[1:] for r in persons.person_map(log(spark, rows), devices).collect()}
    assert got == {"d1": ("d1", 3, 2), "d2": ("d1", 3, 2), "d3": ("d1", 3, 2), "d8": ("d8", 1, 1), "d9": ("d9", 1, 1), "u1": ("u1", 1, 1)}


def test_parameters_are_judged_by_their_first_entry(spark):
    def bag(*entries):
        return [(k, (s, i)) for k, s, i in entries]

    rows = [
        at("01-01 10:00", "open", "a", bag(("k", " \t", None), ("k", "later", None), ("k", "later", None), ("n", None, 7))),
        at("01-01 10:00", "open", "a", bag(("k", "x {{name}}", None), (None, "no key", None))),
        at("01-01 10:00", "open", "a", bag(("k", "x {{name}}", 1))),
        at("01-01 10:00", "open", "a"),
        at("01-01 10:00", "empty", "a"),
    ]
    got = {(r[0], r[1]): tuple(r)[2:] for r in parameters.param_inventory(log(spark, rows)).collect()}
    assert got == {("open", "k"): (3, 1, 3, 1, 1, 2, 2, 75.0), ("open", "n"): (1, 0, 0, 1, 0, 0, 1, 25.0)}


@pytest.fixture()
def built_at():
    return dt.datetime(2026, 2, 3, 4, 5, 6)


def test_console_document_replaces_the_last_one(spark, scratch_dir, built_at):
    rows = [
        at("01-01 10:00", "first_open", "a", params(ga_session_id=1)), at("01-03 10:00", "home_view", "a", params(ga_session_id=1)),
        at("01-03 10:00", "home_view", "b"), at("01-03 10:00", "Home_view", None),
    ]
    path = f"{scratch_dir}/console.json"
    for n, shown in enumerate((rows[:1], rows)):
        document = console.console_document(log(spark, shown), RULES, built_at)
        back = console.publish(spark, document, path, f"{scratch_dir}/staging{n}").collect()
        assert back == document.collect()
    (row,) = back
    assert row["generated_at"] == built_at and row["days"] == [D(2026, 1, 1), D(2026, 1, 3)]
    assert (row["dau"], row["new_users"], row["sessions"], row["total_events"]) == ([1, 2], [1, 0], [1, 1], [1, 3])
    assert row["groups"] == ["auto", "home", "other"]
    assert [tuple(s) for s in row["series"]] == [
        ("Home_view", "other", [0, 1], [0, 0]), ("first_open", "other", [1, 0], [1, 0]), ("home_view", "home", [0, 2], [0, 2]),
    ]
    (line,) = spark.read.text(path).collect()
    assert json.loads(line["value"])["series"][2]["event_name"] == "home_view"


def test_console_document_of_an_empty_log(spark, built_at):
    (row,) = console.console_document(log(spark, []), RULES, built_at).collect()
    assert [row[c] for c in ("days", "dau", "total_events", "series")] == [[]] * 4 and row["groups"] == ["auto", "home", "other"]


def test_console_series_sum_to_the_daily_totals(spark, built_at):
    rows = [at(f"01-0{1 + i % 3} 1{i % 10}:00", f"home_{i % 4}", f"d{i % 5}") for i in range(60)]
    (row,) = console.console_document(log(spark, rows), RULES, built_at).select(F.col("series.events").alias("e"), "total_events").collect()
    assert [sum(day) for day in zip(*row["e"])] == row["total_events"]
