"""Feature funnels: distinct devices reaching each step, per day and for the period.

Plan (the same for every funnel variant):

1. Each event row gets one ``long`` mask per 63 steps with the bits of every
   step it matches, from a broadcast lookup keyed by event name.
2. ``bit_or`` the masks per (day, device). This is the compact device-day
   store: one row per active device and day, whatever the event volume.
3. Day rows: per day, ``count_if`` of each step bit among devices.
   Period rows: ``bit_or`` per device over its days, then ``count_if`` per bit.

Step 2's shuffle is shared by both branches (Spark reuses the exchange), and
the period total is exact because it re-aggregates per device rather than
summing daily counts. Written literally, 61 ``count(DISTINCT)`` columns with a
rollup would expand every event row over a hundred times.

Steps count independently and in no order: a later step may exceed an
earlier one, and one event may match several steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.params import param_string
from eventide.specs import FunnelSpec, has_step, step_lookup_rows
from eventide.sources.events import LOG_SQL

DEVICE = "user_pseudo_id"
REFERRER_EVENT = "app_install_referrer"
FUNNEL_COLUMNS = ["d", "is_total", "feature", "step_order", "step_key", "users", "user_active"]


def step_masks(log: DataFrame, spec: FunnelSpec, keys: tuple[str, ...] = ("d",)) -> DataFrame:
    """Narrow projection: keys, device and the step masks of each event row.

    Each row probes a broadcast lookup keyed by event name (one row per
    distinct step event, bounded by the spec limit) for its unconditional
    step bits; steps limited to some feature names add their bit when the
    row's ``feature_name`` is accepted. A hash probe per row replaces a
    comparison chain that would grow with the spec.
    """
    rows, ddl, slots = step_lookup_rows(spec)
    lookup = log.sparkSession.createDataFrame(rows, ddl)
    joined = log.join(F.broadcast(lookup), on="event_name", how="left")
    feature = param_string("feature_name")
    zero = F.lit(0).cast("long")
    masks = []
    for k, name in enumerate(spec.mask_columns):
        mask = F.coalesce(F.col(f"_base_{k}"), zero)
        for j in range(slots):
            accepted = (F.col(f"_fm_{j}") == k) & F.array_contains(F.col(f"_fnames_{j}"), feature)
            mask = mask.bitwiseOR(F.when(accepted, F.col(f"_fbit_{j}")).otherwise(zero))
        masks.append(mask.alias(name))
    return joined.select(*keys, DEVICE, *masks)


def device_masks(rows: DataFrame, spec: FunnelSpec, keys: tuple[str, ...]) -> DataFrame:
    """``bit_or`` of the masks per (keys, device); NULL devices form one group."""
    return rows.groupBy(*keys, DEVICE).agg(*[F.bit_or(c).alias(c) for c in spec.mask_columns])


def device_day_masks(log: DataFrame, spec: FunnelSpec) -> DataFrame:
    """One row per (day, device) present in the log, with its step masks."""
    return device_masks(step_masks(log, spec), spec, ("d",))


def _step_counts(grouped, spec: FunnelSpec) -> DataFrame:
    """Active devices and devices per step bit, one ``count_if`` each.

    The aggregates only involve mask columns and integer bits, so each is
    written as one expression string: building 61 nested Column trees through
    the Python bridge costs more than running the aggregation on small data.
    """
    dev = f"{DEVICE} IS NOT NULL"
    aggs = [F.expr(f"count_if({dev})").alias("user_active")]
    for i in range(len(spec.steps)):
        col_name, bit = spec.slot(i)
        aggs.append(F.expr(f"count_if({dev} AND ({col_name} & {bit}) != 0)").alias(f"s{i}"))
    return grouped.agg(*aggs)


def step_table(spark, spec: FunnelSpec) -> DataFrame:
    """The spec as a small DataFrame keyed by the wide column name of each step."""
    rows = [(f"s{i}", s.feature, s.step_order, s.step_key) for i, s in enumerate(spec.steps)]
    return spark.createDataFrame(rows, "_step string, feature string, step_order int, step_key string")


def _to_long(wide: DataFrame, spec: FunnelSpec, keys: list[Column]) -> DataFrame:
    """One row per step from one wide row of step counts.

    ``unpivot`` turns the step columns into rows; the step's feature, order
    and key come from a broadcast equi-join to the spec table, whose size is
    bounded by the spec limit.
    """
    values = [f"s{i}" for i in range(len(spec.steps))]
    keyed = wide.select(*keys, "user_active", *values)
    ids = [c for c in keyed.columns if c not in values]
    long = keyed.unpivot(ids, values, "_step", "users")
    steps = F.broadcast(step_table(wide.sparkSession, spec))
    return long.join(steps, on="_step", how="inner").drop("_step")


def funnel_days(dd: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Day rows from the device-day store."""
    day = [F.col("d"), F.lit(False).alias("is_total")]
    return _to_long(_step_counts(dd.groupBy("d"), spec), spec, day).select(*FUNNEL_COLUMNS)


def funnel_total(per_device: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Period-total rows from one row of step masks per device.

    They come from a global aggregate, so they are present (with zeros) even
    when there is no data.
    """
    period = [F.lit(None).cast("date").alias("d"), F.lit(True).alias("is_total")]
    return _to_long(_step_counts(per_device, spec), spec, period).select(*FUNNEL_COLUMNS)


def funnel_from_device_days(dd: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Day rows and period-total rows from the device-day store."""
    return funnel_days(dd, spec).unionByName(funnel_total(device_masks(dd, spec, ()), spec))


def feature_funnel(log: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Distinct devices per step and distinct active devices, per day and in total.

    The period total re-aggregates the merged device-day rows by device. A
    single aggregation over the grouping sets (day, device) and (device) was
    measured too: export files are day-aligned, so each map task emits about
    as many (device) rows as (day, device) rows, and the shuffle is no smaller
    while the map side does twice the hashing.
    """
    return funnel_from_device_days(device_day_masks(log, spec), spec)


def device_day_steps(log: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per (day, device): the sorted names ``feature__step_key`` of the steps reached."""
    dd = device_day_masks(log, spec).where(F.col(DEVICE).isNotNull())
    order = sorted(range(len(spec.steps)), key=lambda i: spec.steps[i].name)
    names = F.array(*[F.when(has_step(spec, i), F.lit(spec.steps[i].name)) for i in order])
    return dd.select("d", DEVICE, F.array_compact(names).alias("steps"))


def install_source_devices(log: DataFrame, sources: list[str] | tuple[str, ...]) -> DataFrame:
    """Devices with any install referrer event whose ``utm_source`` is listed."""
    return (
        log.where(
            (F.col("event_name") == REFERRER_EVENT)
            & F.coalesce(param_string("utm_source").isin(*sources), F.lit(False))
            & F.col(DEVICE).isNotNull()
        )
        .select(DEVICE)
        .distinct()
    )


def filtered_funnel(
    log: DataFrame,
    spec: FunnelSpec,
    start,
    end,
    versions: list[str] | tuple[str, ...] = (),
    countries: list[str] | tuple[str, ...] = (),
    sources: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """The feature funnel over a date range, versions, countries and install sources.

    Source membership looks at the whole log, ignoring the other filters: a
    device qualifies by any referrer event, whenever it happened. Active
    devices are filtered the same way as the steps. Membership is a property
    of the device, so it is applied to the device-day rows after they are
    combined rather than to event rows: the join never shuffles raw events,
    and a device with a tenth of all rows is a handful of rows by then.
    """
    from eventide.sources.events import date_range_scan, event_slice

    base = event_slice(date_range_scan(log, start, end), versions=versions, countries=countries)
    dd = device_day_masks(base, spec)
    if sources:
        dd = dd.join(install_source_devices(log, sources), on=DEVICE, how="left_semi")
    return funnel_from_device_days(dd, spec)


def funnel_rates(funnel: DataFrame) -> DataFrame:
    """Adds step devices as a percentage of active devices; 0 with no active devices."""
    pct = F.when(F.col("user_active") > 0, F.col("users") / F.col("user_active") * F.lit(100.0)).otherwise(
        F.lit(0.0)
    )
    return funnel.withColumn("pct_active", pct)


def funnel_share_of_max(funnel: DataFrame) -> DataFrame:
    """Day rows scaled by the step's largest day (floored at 1), for heat shading."""
    day = funnel.where(~F.col("is_total"))
    w = Window.partitionBy("feature", "step_key")
    top = F.greatest(F.max("users").over(w), F.lit(1))
    return day.select("d", "feature", "step_key", "users", (F.col("users") / top).alias("share"))


def _long_by_group(wide: DataFrame, spec: FunnelSpec, group: str) -> DataFrame:
    out = _to_long(wide, spec, [F.col(group)])
    return out.select(group, "feature", "step_order", "step_key", "users", "user_active")


def funnel_by_dimension(log: DataFrame, spec: FunnelSpec, dimension: Column, name: str) -> DataFrame:
    """Period funnel computed separately for each value of a dimension.

    A NULL value is its own group. A device seen under several values counts
    in each, which is why these cannot be summed from a single funnel.
    """
    rows = step_masks(log.withColumn(name, dimension), spec, (name,))
    per_device = device_masks(rows, spec, (name,))
    return _long_by_group(_step_counts(per_device.groupBy(name), spec), spec, name)


def funnel_by_version(log: DataFrame, spec: FunnelSpec) -> DataFrame:
    return funnel_by_dimension(log, spec, F.col("app_info.version"), "version")


def funnel_by_country(log: DataFrame, spec: FunnelSpec) -> DataFrame:
    return funnel_by_dimension(log, spec, F.col("geo.country"), "country")


def funnel_by_source(log: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Period funnel for the member devices of each install source.

    Events are combined per device and source first, so that only a device's
    distinct sources are collected, with the masks of all its rows. Then each
    device is counted once under each of its sources: one scan, and no join of
    two device-sized sides.
    """
    src = F.when(F.col("event_name") == REFERRER_EVENT, param_string("utm_source"))
    rows = step_masks(log.withColumn("_source", src), spec, keys=("_source",))
    per_source = device_masks(rows.where(F.col(DEVICE).isNotNull()), spec, ("_source",))
    per_device = per_source.groupBy(DEVICE).agg(
        *[F.bit_or(c).alias(c) for c in spec.mask_columns], F.collect_set("_source").alias("_sources")
    )
    members = per_device.select(DEVICE, *spec.mask_columns, F.explode("_sources").alias("source"))
    return _long_by_group(_step_counts(members.groupBy("source"), spec), spec, "source")


def event_step_matches(log: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Which steps each (event name, feature name) combination satisfies, with its rows.

    Rows are first reduced to distinct combinations (a few hundred), which are
    then equi-joined on the event name to the broadcast step table and kept
    where the feature name is accepted.
    """
    combos = log.groupBy("event_name", param_string("feature_name").alias("feature_name")).agg(
        F.count(F.lit(1)).alias("events")
    )
    rows = [(s.feature, s.step_key, s.event_name, None if s.feature_names is None else list(s.feature_names)) for s in spec.steps]
    steps = log.sparkSession.createDataFrame(
        rows, "feature string, step_key string, event_name string, feature_names array<string>"
    )
    joined = combos.join(F.broadcast(steps), on="event_name", how="inner")
    accepted = F.col("feature_names").isNull() | F.coalesce(
        F.array_contains(F.col("feature_names"), F.col("feature_name")), F.lit(False)
    )
    return joined.where(accepted).select("event_name", "feature_name", "feature", "step_key", "events")


def drop_rate_report(rates: DataFrame) -> DataFrame:
    """Funnel rates numbered newest day first, total row last, with the log's day range.

    Day rows carry every day of the log for every step, so the range comes
    from the rows themselves and needs no second scan.
    """
    w = Window.partitionBy("feature", "step_key").orderBy(F.col("is_total").asc(), F.col("d").desc())
    span = Window.partitionBy("feature", "step_key")
    return rates.select(
        "feature",
        "step_order",
        "step_key",
        "d",
        "is_total",
        F.row_number().over(w).cast("long").alias("row_no"),
        "users",
        "user_active",
        "pct_active",
        F.min("d").over(span).alias("first_day"),
        F.max("d").over(span).alias("last_day"),
    )


_MATCHES = """
, matches AS (
  SELECT l.d, l.user_pseudo_id, l.app_info, l.geo, s.feature, s.step_order, s.step_key
  FROM base l JOIN funnel_steps s ON l.event_name = s.event_name
   AND (s.feature_names IS NULL OR coalesce(list_contains(s.feature_names, l.feature_name), false))
)
"""

FUNNEL_CTES_SQL = _MATCHES + """
, days AS (SELECT d, count(DISTINCT user_pseudo_id) AS user_active FROM base GROUP BY d),
step_day AS (SELECT d, feature, step_key, count(DISTINCT user_pseudo_id) AS users FROM matches GROUP BY ALL),
step_tot AS (SELECT feature, step_key, count(DISTINCT user_pseudo_id) AS users FROM matches GROUP BY ALL),
funnel AS (
  SELECT dd.d, false AS is_total, s.feature, s.step_order, s.step_key,
         CAST(coalesce(sd.users, 0) AS BIGINT) AS users, CAST(dd.user_active AS BIGINT) AS user_active
  FROM days dd CROSS JOIN funnel_steps s
  LEFT JOIN step_day sd ON sd.d IS NOT DISTINCT FROM dd.d AND sd.feature = s.feature AND sd.step_key = s.step_key
  UNION ALL
  SELECT NULL::DATE, true, s.feature, s.step_order, s.step_key, CAST(coalesce(st.users, 0) AS BIGINT),
         CAST((SELECT count(DISTINCT user_pseudo_id) FROM base) AS BIGINT)
  FROM funnel_steps s LEFT JOIN step_tot st ON st.feature = s.feature AND st.step_key = s.step_key
)
"""

FEATURE_FUNNEL_SQL = LOG_SQL + ", base AS (SELECT * FROM log)" + FUNNEL_CTES_SQL + "SELECT * FROM funnel"

FUNNEL_RATES_SQL = (
    LOG_SQL
    + ", base AS (SELECT * FROM log)"
    + FUNNEL_CTES_SQL
    + "SELECT *, CASE WHEN user_active > 0 THEN users / user_active * 100 ELSE 0.0 END AS pct_active FROM funnel"
)

FUNNEL_SHARE_OF_MAX_SQL = (
    LOG_SQL
    + ", base AS (SELECT * FROM log)"
    + FUNNEL_CTES_SQL
    + """SELECT d, feature, step_key, users,
       users / greatest(max(users) OVER (PARTITION BY feature, step_key), 1) AS share
FROM funnel WHERE NOT is_total"""
)

DROP_RATE_REFRESH_SQL = (
    LOG_SQL
    + ", base AS (SELECT * FROM log)"
    + FUNNEL_CTES_SQL
    + """SELECT feature, step_order, step_key, d, is_total,
       CAST(row_number() OVER (PARTITION BY feature, step_key ORDER BY is_total, d DESC) AS BIGINT) AS row_no,
       users, user_active,
       CASE WHEN user_active > 0 THEN users / user_active * 100 ELSE 0.0 END AS pct_active,
       (SELECT min(d) FROM log) AS first_day, (SELECT max(d) FROM log) AS last_day
FROM funnel"""
)

FILTERED_FUNNEL_SQL = (
    LOG_SQL
    + """
, members AS (
  SELECT DISTINCT user_pseudo_id FROM log
  WHERE event_name = 'app_install_referrer' AND utm_source IN (${sources}) AND user_pseudo_id IS NOT NULL
),
base AS (
  SELECT * FROM log
  WHERE d BETWEEN DATE '${start}' AND DATE '${end}'
    AND app_info.version IN (${versions})
    AND user_pseudo_id IN (SELECT user_pseudo_id FROM members)
)"""
    + FUNNEL_CTES_SQL
    + "SELECT * FROM funnel"
)

INSTALL_SOURCE_DEVICES_SQL = LOG_SQL + """
SELECT DISTINCT user_pseudo_id FROM log
WHERE event_name = 'app_install_referrer' AND utm_source IN (${sources}) AND user_pseudo_id IS NOT NULL
"""

DEVICE_DAY_STEPS_SQL = LOG_SQL + ", base AS (SELECT * FROM log)" + _MATCHES + """
SELECT l.d, l.user_pseudo_id,
       coalesce((SELECT list_sort(list(DISTINCT m.feature || '__' || m.step_key)) FROM matches m
                 WHERE m.d IS NOT DISTINCT FROM l.d AND m.user_pseudo_id = l.user_pseudo_id), []) AS steps
FROM (SELECT DISTINCT d, user_pseudo_id FROM log WHERE user_pseudo_id IS NOT NULL) l
"""

EVENT_STEP_MATCHES_SQL = LOG_SQL + """
, combos AS (SELECT event_name, feature_name, count(*) AS events FROM log GROUP BY ALL)
SELECT c.event_name, c.feature_name, s.feature, s.step_key, CAST(c.events AS BIGINT) AS events
FROM combos c JOIN funnel_steps s ON c.event_name = s.event_name
 AND (s.feature_names IS NULL OR coalesce(list_contains(s.feature_names, c.feature_name), false))
"""


def _by_dimension_sql(expr: str, name: str) -> str:
    return LOG_SQL + f"""
, base AS (SELECT *, {expr} AS grp_value FROM log)
, matches AS (
  SELECT l.grp_value, l.user_pseudo_id, s.feature, s.step_key
  FROM base l JOIN funnel_steps s ON l.event_name = s.event_name
   AND (s.feature_names IS NULL OR coalesce(list_contains(s.feature_names, l.feature_name), false))
),
groups AS (SELECT grp_value, count(DISTINCT user_pseudo_id) AS user_active FROM base GROUP BY grp_value),
step_grp AS (SELECT grp_value, feature, step_key, count(DISTINCT user_pseudo_id) AS users FROM matches GROUP BY ALL)
SELECT g.grp_value AS {name}, s.feature, s.step_order, s.step_key,
       CAST(coalesce(sg.users, 0) AS BIGINT) AS users, CAST(g.user_active AS BIGINT) AS user_active
FROM groups g CROSS JOIN funnel_steps s
LEFT JOIN step_grp sg ON sg.grp_value IS NOT DISTINCT FROM g.grp_value AND sg.feature = s.feature AND sg.step_key = s.step_key
"""


FUNNEL_BY_VERSION_SQL = _by_dimension_sql("app_info.version", "version")
FUNNEL_BY_COUNTRY_SQL = _by_dimension_sql("geo.country", "country")

FUNNEL_BY_SOURCE_SQL = LOG_SQL + """
, members AS (
  SELECT DISTINCT user_pseudo_id, utm_source AS source FROM log
  WHERE event_name = 'app_install_referrer' AND utm_source IS NOT NULL AND user_pseudo_id IS NOT NULL
),
matches AS (
  SELECT DISTINCT l.user_pseudo_id, s.feature, s.step_key
  FROM log l JOIN funnel_steps s ON l.event_name = s.event_name
   AND (s.feature_names IS NULL OR coalesce(list_contains(s.feature_names, l.feature_name), false))
),
groups AS (SELECT source, count(DISTINCT user_pseudo_id) AS user_active FROM members GROUP BY source),
step_grp AS (
  SELECT m.source, x.feature, x.step_key, count(DISTINCT m.user_pseudo_id) AS users
  FROM members m JOIN matches x ON m.user_pseudo_id = x.user_pseudo_id GROUP BY ALL
)
SELECT g.source, s.feature, s.step_order, s.step_key,
       CAST(coalesce(sg.users, 0) AS BIGINT) AS users, CAST(g.user_active AS BIGINT) AS user_active
FROM groups g CROSS JOIN funnel_steps s
LEFT JOIN step_grp sg ON sg.source = g.source AND sg.feature = s.feature AND sg.step_key = s.step_key
"""
