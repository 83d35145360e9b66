"""Web stream health: generation latency and success, session quality, coverage, journeys.

Exact quantiles come from one pass over the log. Rows are counted per distinct
duration, and these counts are gathered into one-second buckets, which also
carry the generation counts. A running count over a group's buckets finds the
one that holds rank ``ceil(q * n)``, and the duration is looked up inside it. No
row holds more than a thousand durations, even for a model with a third of all
generations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.numeric import half_up_div, tenths_of_seconds
from eventide.functions.params import param_int, param_string
from eventide.schema import WEB_APP_STREAM
from eventide.sources.events import LOG_SQL

DEVICE = "user_pseudo_id"
START, SUCCESS, FAIL = "generate_start", "generate_success", "generate_fail"
COUNTED = {"starts": START, "ok": SUCCESS, "failed": FAIL}
UNKNOWN = "(unknown)"
PAGE_VIEW, SESSION_START = "page_view", "session_start"
GOOD_RATE, WARN_RATE = 90, 70
ABNORMAL_PAGES_PER_SESSION = 6
# Quantile accuracy of the approximate variant (relative rank error 1/accuracy).
APPROX_ACCURACY = 10000
# Width of the duration buckets of the exact quantiles, in milliseconds.
QUANTILE_BUCKET_MS = 1000


def generation_rows(log: DataFrame, stream_id: str = WEB_APP_STREAM, keys: tuple[str, ...] = ()) -> DataFrame:
    """Generation events of one surface with model, agent and duration."""
    return log.where(
        (F.col("stream_id") == F.lit(stream_id)) & F.col("event_name").isin(START, SUCCESS, FAIL)
    ).select(
        *keys,
        "event_name",
        F.coalesce(param_string("model_id"), F.lit(UNKNOWN)).alias("model_id"),
        F.coalesce(param_string("agent_id"), F.lit(UNKNOWN)).alias("agent_id"),
        param_int("duration_ms").alias("ms"),
    )


def _ceil_rank(n: Column, pct: int) -> Column:
    """``ceil(pct / 100 * n)`` in integer arithmetic."""
    top = n * pct + 99
    return ((top - top % 100) / 100).cast("long")


def duration_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and distinct duration (NULL included): starts, successes, failures and all rows (c)."""
    named = [F.count_if(F.col("event_name") == name).alias(n) for n, name in COUNTED.items()]
    return rows.groupBy(*keys, "ms").agg(*named, F.count(F.lit(1)).alias("c"))


def exact_quantiles(counts: DataFrame, keys: list[str], pcts: tuple[int, ...], sums: tuple[str, ...] = ()) -> DataFrame:
    """Per group: the duration at rank ``ceil(p/100 * n)`` for each percent ``p`` as ``q<p>``, and the sums of columns.

    ``counts`` holds (keys, ms, c): how many rows have a duration. Rows without
    a duration have no rank; a group with no other rows has NULL quantiles.
    """
    timed = F.col("ms").isNotNull()
    buckets = counts.groupBy(*keys, F.floor(F.col("ms") / F.lit(QUANTILE_BUCKET_MS)).alias("_b")).agg(
        F.coalesce(F.sum(F.when(timed, F.col("c"))), F.lit(0)).alias("_n"),
        F.collect_list(F.when(timed, F.struct("ms", "c"))).alias("_held"),
        *[F.sum(c).alias(c) for c in sums],
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = buckets.withColumn("_upto", F.sum("_n").over(running)).withColumn("_all", F.sum("_n").over(group))
    before = F.col("_upto") - F.col("_n")

    def at_rank(pct: int) -> Column:
        rank = _ceil_rank(F.col("_all"), pct)
        start = F.struct(before.alias("seen"), F.lit(None).cast("long").alias("ms"))

        def step(state: Column, held: Column) -> Column:
            reached = F.when(state["seen"] < rank, held["ms"].cast("long")).otherwise(state["ms"])
            return F.struct((state["seen"] + held["c"]).alias("seen"), reached.alias("ms"))

        found = F.aggregate(F.array_sort("_held"), start, step, lambda state: state["ms"])
        return F.max(F.when((before < rank) & (rank <= F.col("_upto")), found)).alias(f"q{pct}")

    return ranked.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], *[at_rank(p) for p in pcts])


def generation_health_exact(log: DataFrame, stream_id: str = WEB_APP_STREAM) -> DataFrame:
    """Per model and agent: starts, successes, failures, exact p50 and p95 seconds.

    Durations of successes and failures both count, so a model with no
    success can still have quantiles.
    """
    keys = ["model_id", "agent_id"]
    counts = duration_counts(generation_rows(log, stream_id), keys)
    return exact_quantiles(counts, keys, (50, 95), tuple(COUNTED)).select(
        *keys,
        *COUNTED,
        tenths_of_seconds(F.col("q50")).alias("p50_s"),
        tenths_of_seconds(F.col("q95")).alias("p95_s"),
    )


def generation_health(log: DataFrame, stream_id: str = WEB_APP_STREAM) -> DataFrame:
    """As the exact variant, with mergeable approximate quantiles (one pass, bounded memory)."""
    rows = generation_rows(log, stream_id)
    keys = ["model_id", "agent_id"]
    agg = rows.groupBy(*keys).agg(
        F.count_if(F.col("event_name") == START).alias("starts"),
        F.count_if(F.col("event_name") == SUCCESS).alias("ok"),
        F.count_if(F.col("event_name") == FAIL).alias("failed"),
        F.percentile_approx("ms", [0.5, 0.95], APPROX_ACCURACY).alias("q"),
    )
    return agg.select(
        *keys,
        "starts",
        "ok",
        "failed",
        tenths_of_seconds(F.col("q")[0]).alias("p50_s"),
        tenths_of_seconds(F.col("q")[1]).alias("p95_s"),
    )


def generation_health_daily(log: DataFrame, stream_id: str = WEB_APP_STREAM) -> DataFrame:
    """Per day, model and agent: counts and exact median seconds."""
    keys = ["d", "model_id", "agent_id"]
    counts = duration_counts(generation_rows(log, stream_id, ("d",)), keys)
    return exact_quantiles(counts, keys, (50,), tuple(COUNTED)).select(
        *keys, *COUNTED, tenths_of_seconds(F.col("q50")).alias("p50_s")
    )


def generation_success(health: DataFrame) -> DataFrame:
    """Rounded success rate (0 without starts, may exceed 100) and its band."""
    rate = F.coalesce(half_up_div(F.col("ok") * 100, F.col("starts")), F.lit(0)).cast("int")
    band = F.when(rate >= GOOD_RATE, "good").when(rate >= WARN_RATE, "warn").otherwise("bad")
    return health.select("model_id", "agent_id", "starts", "ok", rate.alias("rate"), band.alias("band"))


def session_quality(log: DataFrame, stream_id: str = WEB_APP_STREAM) -> DataFrame:
    """Devices, identified accounts, page views per session and their flags."""
    web = log.where(F.col("stream_id") == F.lit(stream_id))
    agg = web.agg(
        F.count_distinct(DEVICE).alias("devices"),
        F.count_distinct("user_id").alias("identified"),
        F.min(F.length("user_id")).cast("int").alias("user_id_len"),
        F.count_if(F.col("event_name") == PAGE_VIEW).alias("pv"),
        F.count_if(F.col("event_name") == SESSION_START).alias("ss"),
    )
    pv = (half_up_div(F.col("pv") * 10, F.col("ss")).cast("double") / F.lit(10.0)).alias("pv_per_session")
    pct = F.coalesce(half_up_div(F.col("identified") * 100, F.col("devices")), F.lit(0)).cast("int")
    out = agg.select("devices", "identified", "user_id_len", pv, pct.alias("identified_pct"))
    return out.withColumn(
        "pv_abnormal", F.coalesce(F.col("pv_per_session") > ABNORMAL_PAGES_PER_SESSION, F.lit(False))
    )


def coverage_status(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """Declared and seen events with their status.

    ``pending``: declared, not deployed, unseen. ``never_fired``: declared and
    unseen. ``live``: declared and seen. ``automatic``: seen but undeclared.
    """
    declared = plan.select("event_name", "deployed", F.lit(True).alias("declared"))
    seen = inventory.withColumn("seen", F.lit(True))
    j = declared.join(seen, on="event_name", how="full_outer")
    is_decl = F.coalesce(F.col("declared"), F.lit(False))
    is_seen = F.coalesce(F.col("seen"), F.lit(False))
    status = (
        F.when(is_decl & ~F.coalesce(F.col("deployed"), F.lit(True)) & ~is_seen, "pending")
        .when(is_decl & ~is_seen, "never_fired")
        .when(is_decl, "live")
        .otherwise("automatic")
    )
    return j.select(
        "event_name",
        status.alias("status"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        "first_seen",
        "last_seen",
    )


def coverage_summary(status: DataFrame) -> DataFrame:
    """Declared, fired, never fired and pending counts, with pending names sorted."""
    s = F.col("status")
    return status.agg(
        F.count_if(s != "automatic").alias("declared"),
        F.count_if(s == "live").alias("fired"),
        F.count_if(s == "never_fired").alias("never_fired"),
        F.count_if(s == "pending").alias("pending"),
        F.sort_array(F.collect_list(F.when(s == "pending", F.col("event_name")))).alias("pending_names"),
    )


def journey_funnel(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """Devices at each journey step and conversion from the nearest earlier deployed step.

    Steps are not sequenced per device. ``pct_prev`` is NULL for a pending
    step, when no earlier non-pending step exists, or when its devices are 0.
    """
    steps = plan.where(F.col("journey").isNotNull()).select("journey", "journey_order", "event_name", "deployed")
    j = steps.join(inventory.select("event_name", "users", F.lit(True).alias("seen")), on="event_name", how="left")
    seen = F.coalesce(F.col("seen"), F.lit(False))
    j = j.withColumn("users", F.coalesce("users", F.lit(0)).cast("long")).withColumn(
        "pending", ~F.coalesce(F.col("deployed"), F.lit(True)) & ~seen
    )
    w = Window.partitionBy("journey").orderBy("journey_order").rowsBetween(Window.unboundedPreceding, -1)
    base = F.last(F.when(~F.col("pending"), F.col("users")), ignorenulls=True).over(w)
    j = j.withColumn("base", base)
    pct = F.when(~F.col("pending") & (F.col("base") > 0), half_up_div(F.col("users") * 100, F.col("base")))
    return j.select(
        "journey", F.col("journey_order").cast("int").alias("journey_order"), "event_name", "users", "pending",
        pct.cast("int").alias("pct_prev"),
    )


_GEN = """
, gen AS (
  SELECT d, event_name, coalesce(model_id, '(unknown)') AS model_id, coalesce(agent_id, '(unknown)') AS agent_id,
         duration_ms AS ms
  FROM log WHERE stream_id = '4821907925' AND event_name IN ('generate_start', 'generate_success', 'generate_fail')
)
"""


def _half_up_tenths(expr: str) -> str:
    return f"CAST(sign({expr}) * ((2 * abs({expr}) + 100) // 200) AS DOUBLE) / 10"


def _exact_health_sql(keys: str, pcts: tuple[int, ...]) -> str:
    qcols = ", ".join(
        f"{_half_up_tenths(f'min(ms) FILTER (WHERE cum >= (n * {p} + 99) // 100)')} AS p{p}_s" for p in pcts
    )
    return LOG_SQL + _GEN + f"""
, counts AS (
  SELECT {keys},
         CAST(count(*) FILTER (WHERE event_name = 'generate_start') AS BIGINT) AS starts,
         CAST(count(*) FILTER (WHERE event_name = 'generate_success') AS BIGINT) AS ok,
         CAST(count(*) FILTER (WHERE event_name = 'generate_fail') AS BIGINT) AS failed
  FROM gen GROUP BY {keys}
),
ranked AS (
  SELECT {keys}, ms, row_number() OVER (PARTITION BY {keys} ORDER BY ms) AS cum, count(*) OVER (PARTITION BY {keys}) AS n
  FROM gen WHERE ms IS NOT NULL
),
q AS (SELECT {keys}, {qcols} FROM ranked GROUP BY {keys})
SELECT c.*, {", ".join(f"q.p{p}_s" for p in pcts)}
FROM counts c LEFT JOIN q USING ({keys})
"""


GENERATION_HEALTH_EXACT_SQL = _exact_health_sql("model_id, agent_id", (50, 95))
GENERATION_HEALTH_DAILY_SQL = _exact_health_sql("d, model_id, agent_id", (50,))

GENERATION_SUCCESS_SQL = (
    "WITH h AS ("
    + GENERATION_HEALTH_EXACT_SQL
    + """)
SELECT model_id, agent_id, starts, ok,
       CAST(CASE WHEN starts > 0 THEN (2 * ok * 100 + starts) // (2 * starts) ELSE 0 END AS INTEGER) AS rate,
       CASE WHEN (CASE WHEN starts > 0 THEN (2 * ok * 100 + starts) // (2 * starts) ELSE 0 END) >= 90 THEN 'good'
            WHEN (CASE WHEN starts > 0 THEN (2 * ok * 100 + starts) // (2 * starts) ELSE 0 END) >= 70 THEN 'warn'
            ELSE 'bad' END AS band
FROM h"""
)

SESSION_QUALITY_SQL = LOG_SQL + """
, a AS (
  SELECT count(DISTINCT user_pseudo_id) AS devices, count(DISTINCT user_id) AS identified,
         CAST(min(length(user_id)) AS INTEGER) AS user_id_len,
         count(*) FILTER (WHERE event_name = 'page_view') AS pv,
         count(*) FILTER (WHERE event_name = 'session_start') AS ss
  FROM log WHERE stream_id = '4821907925'
),
b AS (
  SELECT CAST(devices AS BIGINT) AS devices, CAST(identified AS BIGINT) AS identified, user_id_len,
         CASE WHEN ss > 0 THEN CAST((2 * pv * 10 + ss) // (2 * ss) AS DOUBLE) / 10 END AS pv_per_session,
         CAST(CASE WHEN devices > 0 THEN (2 * identified * 100 + devices) // (2 * devices) ELSE 0 END AS INTEGER) AS identified_pct
  FROM a
)
SELECT *, coalesce(pv_per_session > 6, false) AS pv_abnormal FROM b
"""

_INVENTORY = """
, inv AS (
  SELECT event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS users, min(d) AS first_seen, max(d) AS last_seen
  FROM log WHERE stream_id = '4821907925' GROUP BY event_name
),
status AS (
  SELECT coalesce(p.event_name, i.event_name) AS event_name,
         CASE WHEN p.event_name IS NOT NULL AND NOT p.deployed AND i.event_name IS NULL THEN 'pending'
              WHEN p.event_name IS NOT NULL AND i.event_name IS NULL THEN 'never_fired'
              WHEN p.event_name IS NOT NULL THEN 'live' ELSE 'automatic' END AS status,
         CAST(coalesce(i.events, 0) AS BIGINT) AS events, CAST(coalesce(i.users, 0) AS BIGINT) AS users,
         i.first_seen, i.last_seen
  FROM tracking_plan p FULL OUTER JOIN inv i ON p.event_name = i.event_name
)
"""

COVERAGE_STATUS_SQL = LOG_SQL + _INVENTORY + "SELECT * FROM status"

COVERAGE_SUMMARY_SQL = LOG_SQL + _INVENTORY + """
SELECT CAST(count(*) FILTER (WHERE status <> 'automatic') AS BIGINT) AS declared,
       CAST(count(*) FILTER (WHERE status = 'live') AS BIGINT) AS fired,
       CAST(count(*) FILTER (WHERE status = 'never_fired') AS BIGINT) AS never_fired,
       CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       coalesce(list_sort(list(event_name) FILTER (WHERE status = 'pending')), []) AS pending_names
FROM status
"""

JOURNEY_FUNNEL_SQL = LOG_SQL + _INVENTORY + """
, steps AS (
  SELECT p.journey, p.journey_order, p.event_name, CAST(coalesce(i.users, 0) AS BIGINT) AS users,
         (NOT p.deployed AND i.event_name IS NULL) AS pending
  FROM tracking_plan p LEFT JOIN inv i ON p.event_name = i.event_name
  WHERE p.journey IS NOT NULL
),
based AS (
  SELECT s.*,
         (SELECT t.users FROM steps t WHERE t.journey = s.journey AND t.journey_order < s.journey_order AND NOT t.pending
          ORDER BY t.journey_order DESC LIMIT 1) AS base
  FROM steps s
)
SELECT journey, CAST(journey_order AS INTEGER) AS journey_order, event_name, users, pending,
       CAST(CASE WHEN NOT pending AND base > 0 THEN (2 * users * 100 + base) // (2 * base) END AS INTEGER) AS pct_prev
FROM based
"""
