"""One entry point per report: ``job(spark, data_dir, **params) -> DataFrame``.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Each job reads the tables it needs, builds the tier-merged log, and returns
the report lazily; nothing is collected. Parameterised reports take their
parameters as keyword arguments; the defaults below are the ones used when a
report is run without arguments.
"""

from __future__ import annotations

import datetime as dt
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventide import session, specs
from eventide.operators import (
    acquisition,
    activity,
    cohorts,
    facets,
    funnels,
    health,
    ordered,
    ordering,
    parameters,
    periods,
    persons,
    retention,
    sessions,
    styles,
    subscriptions,
    taxonomy,
)
from eventide.plans import bundle, console, live, refresh
from eventide.sources import events, stores, tables
from eventide.streaming import BATCH_BYTES, ConsoleStore, run_incremental_refresh

# Defaults for parameterised reports run without arguments: sample settings of
# the date, version, country, source and search pickers. The style range is
# given end first, as the picker allows; it is put in order before use.
DEFAULT_SCAN_RANGE = (date(2025, 11, 1), date(2025, 11, 30))
DEFAULT_SLICE = {
    "stream_id": "4821907733",
    "versions": ("4.3.0", "4.2.1"),
    "countries": ("Vietnam", "United States"),
    "names": (),
}
DEFAULT_FUNNEL_FILTER = {
    "start": date(2025, 10, 1),
    "end": date(2025, 11, 30),
    "versions": ("4.3.0", "4.2.1", "4.2.0"),
    "countries": (),
    "sources": ("facebook", "tiktok"),
}
DEFAULT_SOURCES = ("facebook", "Facebook", "tiktok")
DEFAULT_CALENDAR_DAYS = 14
DEFAULT_TREND_NAMES = ("home_view", "service_request", "iap_successful", "not_an_event")
DEFAULT_STYLE_RANGE = (date(2025, 11, 30), date(2025, 11, 1))
DEFAULT_EXPLORER_SEARCH = {"group": "home", "search": " Style "}
DEFAULT_FACET_SEARCH = {"text": "In", "k": 200}


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tier-merged event log with the parsed day ``d``."""
    return events.event_log(tables.app_events(spark, data_dir))


def funnel_spec(spark: SparkSession, data_dir: str) -> specs.FunnelSpec:
    """The funnel steps of ``funnel_steps``, read with a size bound."""
    return specs.funnel_spec(tables.funnel_steps(spark, data_dir))


# -- the log -------------------------------------------------------------------


def tier_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows after the tier rule, all columns unchanged."""
    return events.tier_merge(tables.app_events(spark, data_dir))


def tier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days present in both export tiers, with each tier's row count."""
    return events.tier_overlap(tables.app_events(spark, data_dir))


def date_range_scan(spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Log rows whose day lies in an inclusive range."""
    start = start or DEFAULT_SCAN_RANGE[0]
    end = end or DEFAULT_SCAN_RANGE[1]
    return events.date_range_scan(tier_merge(spark, data_dir), start, end)


def event_slice(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Log rows of one surface, versions, countries and event names."""
    p = {**DEFAULT_SLICE, **params}
    return events.event_slice(tier_merge(spark, data_dir), p["stream_id"], p["versions"], p["countries"], p["names"])


def event_params_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row with the report parameters flattened and its session key."""
    return activity.event_params_flat(log(spark, data_dir))


# -- activity ------------------------------------------------------------------


def event_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and event name: rows and distinct devices."""
    return activity.event_daily(log(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: active and new devices, sessions and rows."""
    return activity.daily_totals(log(spark, data_dir))


def stream_daily(spark: SparkSession, data_dir: str, stream_id: str | None = None) -> DataFrame:
    """Daily rows, devices and sessions of one surface (default: web app)."""
    lg = log(spark, data_dir)
    return activity.stream_daily(lg) if stream_id is None else activity.stream_daily(lg, stream_id)


def stream_daily_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, devices and sessions of every surface."""
    return activity.stream_daily_all(log(spark, data_dir))


def event_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web event name: rows, devices, first and last day."""
    return activity.event_inventory(log(spark, data_dir))


def stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of the web app stream."""
    return activity.stream_totals(activity.stream_daily(log(spark, data_dir)))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day with data."""
    return activity.date_bounds(log(spark, data_dir))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days between days with data."""
    return activity.date_gaps(log(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with data, days in the span, missing days."""
    return activity.date_coverage(log(spark, data_dir))


# -- funnels -------------------------------------------------------------------


def feature_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per feature funnel step, per day and for the period."""
    return funnels.feature_funnel(log(spark, data_dir), funnel_spec(spark, data_dir))


def device_day_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day, the funnel steps it reached."""
    return funnels.device_day_steps(log(spark, data_dir), funnel_spec(spark, data_dir))


def event_step_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which funnel steps each event and feature name combination satisfies."""
    return funnels.event_step_matches(log(spark, data_dir), funnel_spec(spark, data_dir))


def filtered_funnel(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The feature funnel for a date range, versions, countries and install sources."""
    p = {**DEFAULT_FUNNEL_FILTER, **params}
    return funnels.filtered_funnel(
        log(spark, data_dir),
        funnel_spec(spark, data_dir),
        p["start"],
        p["end"],
        p["versions"],
        p["countries"],
        p["sources"],
    )


def install_source_devices(spark: SparkSession, data_dir: str, sources=DEFAULT_SOURCES) -> DataFrame:
    """Devices attributed to chosen install sources by their referrer events."""
    return funnels.install_source_devices(log(spark, data_dir), sources)


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel step devices as a percentage of active devices."""
    return funnels.funnel_rates(feature_funnel(spark, data_dir))


def funnel_share_of_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's step devices relative to the step's largest day."""
    return funnels.funnel_share_of_max(feature_funnel(spark, data_dir))


def funnel_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period funnel per app version."""
    return funnels.funnel_by_version(log(spark, data_dir), funnel_spec(spark, data_dir))


def funnel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period funnel per country."""
    return funnels.funnel_by_country(log(spark, data_dir), funnel_spec(spark, data_dir))


def funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period funnel per install source."""
    return funnels.funnel_by_source(log(spark, data_dir), funnel_spec(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that pass each feature funnel's steps one after another, and the loss at each step."""
    return ordered.ordered_funnel(log(spark, data_dir), funnel_spec(spark, data_dir))


def rules(spark: SparkSession, data_dir: str) -> tuple[specs.Rule, ...]:
    """The taxonomy rules of ``event_rules``, read with a size bound."""
    return specs.taxonomy_rules(tables.event_rules(spark, data_dir))


# -- devices, sessions and persons ---------------------------------------------


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first day, the share of devices active again exactly 1, 7 and 28 days later."""
    return retention.device_retention(log(spark, data_dir))


def session_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events on which sessions end."""
    return sessions.session_exits(log(spark, data_dir), rules(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which events follow each event within a session."""
    return sessions.event_transitions(log(spark, data_dir), rules(spark, data_dir))


def person_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices joined into persons by shared accounts and subscribers."""
    return persons.person_map(log(spark, data_dir), tables.subscriber_devices(spark, data_dir))


def param_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parameters each event carries, and how well they are filled."""
    return parameters.param_inventory(log(spark, data_dir))


# -- taxonomy ------------------------------------------------------------------


def event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event name with its feature group."""
    return taxonomy.event_groups(log(spark, data_dir), rules(spark, data_dir))


def event_group_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and group: rows and exact distinct devices."""
    return taxonomy.event_group_daily(log(spark, data_dir), rules(spark, data_dir))


# -- periods -------------------------------------------------------------------


def period_windows(spark: SparkSession, data_dir: str, period: int = periods.DEFAULT_PERIOD) -> DataFrame:
    """Observed days numbered and tagged current, previous or neither."""
    return periods.period_windows(log(spark, data_dir), period)


def calendar_window(spark: SparkSession, data_dir: str, n: int = DEFAULT_CALENDAR_DAYS) -> DataFrame:
    """The last n calendar days up to the newest day with data."""
    return periods.calendar_window(log(spark, data_dir), n)


def kpi_summary(spark: SparkSession, data_dir: str, period: int = periods.DEFAULT_PERIOD) -> DataFrame:
    """Headline KPIs against the previous window."""
    return periods.kpi_summary(log(spark, data_dir), period)


def kpi_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs for every console period."""
    return periods.kpi_all_periods(log(spark, data_dir))


def window_devices(spark: SparkSession, data_dir: str, period: int = periods.DEFAULT_PERIOD) -> DataFrame:
    """Exact distinct devices of the current and previous windows."""
    return periods.window_devices(log(spark, data_dir), period)


def explorer_users_exact(spark: SparkSession, data_dir: str, period: int = periods.DEFAULT_PERIOD) -> DataFrame:
    """Per event name, exact distinct devices of the current and previous windows."""
    return periods.explorer_users_exact(log(spark, data_dir), period)


def daily_cvr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, purchases as a percentage of paywall views."""
    return periods.daily_cvr(log(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str, period: int = periods.DEFAULT_PERIOD) -> DataFrame:
    """The seven-step product funnel of event counts in the current window."""
    return periods.product_funnel(log(spark, data_dir), period)


def event_explorer(spark: SparkSession, data_dir: str, period: int = periods.DEFAULT_PERIOD) -> DataFrame:
    """Every event with its group, window counts, change and daily series."""
    return periods.event_explorer(log(spark, data_dir), rules(spark, data_dir), period)


def explorer_search(spark: SparkSession, data_dir: str, period: int = periods.DEFAULT_PERIOD, **params) -> DataFrame:
    """The event explorer filtered by group and name search, ranked."""
    p = {**DEFAULT_EXPLORER_SEARCH, **params}
    return periods.explorer_search(event_explorer(spark, data_dir, period), p["group"], p["search"])


def explorer_sort(
    spark: SparkSession,
    data_dir: str,
    period: int = periods.DEFAULT_PERIOD,
    group: str | None = None,
    search: str | None = None,
) -> DataFrame:
    """The event explorer with each event's place by name, events, devices and change."""
    return ordering.explorer_places(periods.explorer_search(event_explorer(spark, data_dir, period), group, search))


def event_series_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event on every observed day, zero-filled."""
    return periods.event_series_dense(log(spark, data_dir))


def trend_series(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = DEFAULT_TREND_NAMES, period: int = periods.DEFAULT_PERIOD
) -> DataFrame:
    """Chosen daily totals and events over the day axis, window marked."""
    return periods.trend_series(log(spark, data_dir), names, period)


# -- facets --------------------------------------------------------------------


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per version, country and install source."""
    return facets.filter_facets(log(spark, data_dir))


def facet_search(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per facet type, the most used values containing a text."""
    p = {**DEFAULT_FACET_SEARCH, **params}
    return facets.facet_search(filter_facets(spark, data_dir), p["text"], p["k"])


# -- styles --------------------------------------------------------------------


def style_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying a content style, with the cleaned style name."""
    return styles.style_events(log(spark, data_dir))


def style_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per style, per day and in total: usage counts and generating devices."""
    return styles.style_usage(log(spark, data_dir))


def style_range(spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Style usage over a date range, re-summed from day rows."""
    start, end = start or DEFAULT_STYLE_RANGE[0], end or DEFAULT_STYLE_RANGE[1]
    return styles.style_range(style_usage(spark, data_dir), start, end)


def style_range_exact(spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Style usage over a date range, devices counted exactly."""
    start, end = start or DEFAULT_STYLE_RANGE[0], end or DEFAULT_STYLE_RANGE[1]
    return styles.style_range_exact(log(spark, data_dir), start, end)


def style_totals(spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Footer totals of the style table for a date range."""
    return styles.style_totals(style_range(spark, data_dir, start, end))


def style_rank(spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Styles ranked by generations over a date range."""
    start, end = start or DEFAULT_STYLE_RANGE[0], end or DEFAULT_STYLE_RANGE[1]
    return styles.style_rank(style_usage(spark, data_dir), start, end)


# -- stream health -------------------------------------------------------------


def generation_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and agent: generation counts and approximate latency quantiles."""
    return health.generation_health(log(spark, data_dir))


def generation_health_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and agent: generation counts and exact latency quantiles."""
    return health.generation_health_exact(log(spark, data_dir))


def generation_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, model and agent: generation counts and exact median latency."""
    return health.generation_health_daily(log(spark, data_dir))


def generation_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and agent: success rate and health band."""
    return health.generation_success(generation_health_exact(spark, data_dir))


def session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web app devices, identified accounts and pages per session, with flags."""
    return health.session_quality(log(spark, data_dir))


def coverage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared and seen web events with their tracking status."""
    return health.coverage_status(event_inventory(spark, data_dir), tables.tracking_plan(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of declared web events by status, with pending names."""
    return health.coverage_summary(coverage_status(spark, data_dir))


def journey_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per web journey step, with conversion from the previous deployed step."""
    return health.journey_funnel(event_inventory(spark, data_dir), tables.tracking_plan(spark, data_dir))


# -- cohorts -------------------------------------------------------------------


def cohort_revenue(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Per first-payment cohort: size and matured cumulative revenue by horizon."""
    return cohorts.cohort_revenue(tables.payments(spark, data_dir), as_of)


def cohort_roas(spark: SparkSession, data_dir: str, as_of: date | None = None, fx: float = cohorts.VND_PER_USD) -> DataFrame:
    """Return on ad spend per cohort day and horizon."""
    return cohorts.cohort_roas(cohort_revenue(spark, data_dir, as_of), tables.ad_spend(spark, data_dir), fx)


def break_even(spark: SparkSession, data_dir: str, as_of: date | None = None, fx: float = cohorts.VND_PER_USD) -> DataFrame:
    """First horizon at which each cohort is paid back."""
    return cohorts.break_even(cohort_roas(spark, data_dir, as_of, fx))


def payback_forecast(spark: SparkSession, data_dir: str, as_of: date | None = None, fx: float = cohorts.VND_PER_USD) -> DataFrame:
    """Cohort revenue and return on ad spend, projected to horizons not reached yet."""
    return cohorts.payback_forecast(cohort_roas(spark, data_dir, as_of, fx))


# -- subscriptions and acquisition ---------------------------------------------


def cancel_revenue(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Per due day and plan: payments not renewed, and the revenue lost with them."""
    return subscriptions.cancel_revenue(tables.payments(spark, data_dir), as_of=as_of)


def subscription_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: how devices of paying, trial, lapsed and free users are used."""
    devices = tables.subscriber_devices(spark, data_dir)
    return subscriptions.subscription_usage(log(spark, data_dir), tables.payments(spark, data_dir), devices)


def network_acquisition(spark: SparkSession, data_dir: str, fx: float = cohorts.VND_PER_USD) -> DataFrame:
    """Per ad network: spend, devices and buyers, and the cost of each."""
    return acquisition.network_acquisition(log(spark, data_dir), tables.ad_spend(spark, data_dir), fx)


def install_attribution(
    spark: SparkSession, data_dir: str, window_days: int = acquisition.CLICK_WINDOW_DAYS
) -> DataFrame:
    """Every installed device with the last ad click before its install."""
    return acquisition.install_attribution(log(spark, data_dir), tables.ad_clicks(spark, data_dir), window_days)


def campaign_payback(
    spark: SparkSession, data_dir: str, out: str | None = None, as_of: date | None = None, fx: float = cohorts.VND_PER_USD
) -> DataFrame:
    """Store, per ad campaign and horizon, its spend and the revenue of the subscribers it brought."""
    report = acquisition.campaign_payback(
        install_attribution(spark, data_dir),
        tables.subscriber_devices(spark, data_dir),
        tables.payments(spark, data_dir),
        tables.ad_spend(spark, data_dir),
        fx,
        as_of,
    )
    return refresh.store_table(spark, report, _target(spark, out, "campaigns"), "campaign_payback").drop("built_at")


def paywall_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: paywall views, and the purchases made after seeing that paywall last."""
    return acquisition.paywall_purchases(log(spark, data_dir))


# -- loaders and stores --------------------------------------------------------
#
# Jobs that store tables write under ``out`` when given, else under a fresh
# folder below the session's ``spark.checkpoint.dir`` (a shared folder).


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or session.run_folder(spark, label)


def event_log_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the export into the day/tier-partitioned store with quarantine."""
    root = _out(spark, out, "event_log_load")
    return stores.event_log_load(spark, tables.table_path(data_dir, "app_events"), f"{root}/events")


def payments_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge payments into a store keyed by transaction."""
    root = _out(spark, out, "payments_upsert")
    return stores.payments_upsert(spark, tables.payments(spark, data_dir), f"{root}/payments", f"{root}/quarantine")


def ad_spend_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert daily ad spend into a store keyed by day and campaign."""
    root = _out(spark, out, "ad_spend_load")
    return stores.ad_spend_load(
        spark, tables.ad_spend(spark, data_dir), f"{root}/ad_spend", f"{root}/staging", f"{root}/quarantine"
    )


DAILY_TOTALS_TYPES = {"d": "date", "dau": "bigint", "new_users": "bigint", "sessions": "bigint", "total_events": "bigint"}


def aggregates_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Daily totals written as a JSON array of text values and read back."""
    path = f"{_out(spark, out, 'aggregates')}/daily_totals.json"
    stores.write_json_array(daily_totals(spark, data_dir), path)
    return stores.read_json_array(spark, path, DAILY_TOTALS_TYPES)


def report_bundle(spark: SparkSession, data_dir: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """The console report nested into one publishable document."""
    lg = log(spark, data_dir)
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tbls = {
        "daily_totals": activity.daily_totals(lg),
        "event_groups": taxonomy.event_groups(lg, rules(spark, data_dir)),
        "coverage_status": coverage_status(spark, data_dir),
        "kpis": periods.kpi_summary(lg),
    }
    return bundle.report_bundle(activity.date_bounds(lg), tbls, tables.funnel_steps(spark, data_dir), generated_at)


def console_document(
    spark: SparkSession, data_dir: str, out: str | None = None, generated_at: dt.datetime | None = None
) -> DataFrame:
    """Publish the event console's data as one JSON document, replacing the previous one."""
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    document = console.console_document(log(spark, data_dir), rules(spark, data_dir), generated_at)
    path = f"{_out(spark, out, 'console_document')}/console.json"
    return console.publish(spark, document, path, session.run_folder(spark, "console_staging"))


# -- refresh jobs --------------------------------------------------------------


def _target(spark: SparkSession, out: str | None, label: str, built_at: dt.datetime | None = None) -> refresh.Target:
    built_at = built_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return refresh.Target(_out(spark, out, label), built_at)


def console_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store per-event daily counts, daily totals and the feature funnel."""
    return refresh.console_refresh(spark, log(spark, data_dir), funnel_spec(spark, data_dir), _target(spark, out, "console"))


def drop_rate_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the drop-rate report and return its rows."""
    return refresh.drop_rate_refresh(spark, log(spark, data_dir), funnel_spec(spark, data_dir), _target(spark, out, "drop_rate"))


def stream_health_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the six web stream health tables."""
    return refresh.stream_health_refresh(
        spark, log(spark, data_dir), tables.tracking_plan(spark, data_dir), _target(spark, out, "stream_health")
    )


def style_report_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store style usage and the whole-period style ranking."""
    return refresh.style_report_refresh(spark, log(spark, data_dir), _target(spark, out, "styles"))


def payback_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store cohort revenue, return on ad spend and break-even horizons."""
    return refresh.payback_refresh(
        spark, tables.payments(spark, data_dir), tables.ad_spend(spark, data_dir), _target(spark, out, "payback")
    )


def daily_update(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Console, drop-rate and stream-health refreshes in order, one build time."""
    return refresh.daily_update(
        spark,
        log(spark, data_dir),
        funnel_spec(spark, data_dir),
        tables.tracking_plan(spark, data_dir),
        _target(spark, out, "daily_update"),
    )


# -- live funnel page ----------------------------------------------------------

DEFAULT_LIVE_REQUEST = {
    "date_from": "20251001",
    "date_to": "20251130",
    "versions": "4.3.0,4.2.1, ,4.2.0,",
    "countries": "",
    "sources": "facebook,,tiktok",
}


def live_funnel_request(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """One live filtered-funnel request given as text parameters."""
    p = {**DEFAULT_LIVE_REQUEST, **params}
    return live.live_funnel_request(log(spark, data_dir), funnel_spec(spark, data_dir), **p)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary row; ``live.filter_options`` also returns the spec and facet list."""
    return live.filter_options(log(spark, data_dir), tables.funnel_steps(spark, data_dir)).summary


# -- streaming -----------------------------------------------------------------


def _incremental(spark: SparkSession, landing: str, data_dir: str, out: str | None, bytes_per_batch: int) -> ConsoleStore:
    root = _out(spark, out, "incremental")
    store = ConsoleStore(f"{root}/store")
    run_incremental_refresh(spark, landing, store, f"{root}/checkpoint", funnel_spec(spark, data_dir), bytes_per_batch)
    return store


def incremental_refresh(
    spark: SparkSession, landing: str, data_dir: str, out: str | None = None, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Drain landed export files into the console store; returns the stored daily totals.

    ``landing`` holds the export files in arrival order; ``data_dir`` supplies
    the funnel spec.
    """
    return _incremental(spark, landing, data_dir, out, bytes_per_batch).daily_totals(spark)


def streaming_event_daily(
    spark: SparkSession, landing: str, data_dir: str, out: str | None = None, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Drain landed export files; returns the stored per-event daily counts."""
    return _incremental(spark, landing, data_dir, out, bytes_per_batch).event_daily(spark)


def streaming_feature_funnel(
    spark: SparkSession, landing: str, data_dir: str, out: str | None = None, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Drain landed export files; returns the stored feature funnel."""
    return _incremental(spark, landing, data_dir, out, bytes_per_batch).feature_funnel(spark)
