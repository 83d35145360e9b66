"""Subscriptions: which payments were renewed, and how subscribers use the app.

Payments carry no period, so the days until renewal come from the product. What
isn't listed, such as credit packs, is neither a subscription nor a renewal. A
subscriber's payments are summed per day before they are put in order, so even
a subscriber with very many payments has at most one row per day by then.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.sources.events import LOG_SQL

DEVICE = "user_pseudo_id"
#: Days until a subscription payment is due again, by product.
RENEWAL_DAYS = {"pro_weekly": 7, "pro_weekly_trial": 7, "pro_monthly": 30, "pro_yearly": 365}
#: Days that a renewal may be late, since months differ in length.
GRACE_DAYS = 3


def _charges(payments: DataFrame) -> DataFrame:
    """Payments that aren't refunds, each transaction once."""
    once = payments.where("amount >= 0").dropDuplicates(["subscriber_id", "transaction_id"])
    return once.select("subscriber_id", "product_id", "paid_on", "amount")


def _renewal_days(renewal_days: dict[str, int]) -> Column:
    """Days until the row's product is due again; NULL where it isn't a subscription."""
    return F.element_at(F.map_from_arrays(F.lit(list(renewal_days)), F.lit(list(renewal_days.values()))), F.col("product_id"))


def cancel_revenue(
    payments: DataFrame,
    renewal_days: dict[str, int] = RENEWAL_DAYS,
    grace: int = GRACE_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Per due day and product: payments due, those not renewed, and the amount lost with them.

    A payment is renewed by any later subscription payment of its subscriber, up
    to ``grace`` days after the due day. Payments whose grace isn't over on
    ``as_of`` (by default the newest payment day) are not judged yet.
    """
    now = F.lit(as_of) if as_of else payments.where("amount >= 0").agg(F.max("paid_on")).scalar()
    subscriptions = _charges(payments).withColumn("period", _renewal_days(renewal_days)).where("period IS NOT NULL")
    daily = subscriptions.groupBy("subscriber_id", "paid_on", "product_id", "period").agg(
        F.count("*").alias("due"), F.sum("amount").alias("amount")
    )
    days = daily.groupBy("subscriber_id", "paid_on").agg(F.collect_list(F.struct("product_id", "period", "due", "amount")).alias("plans"))
    following = F.lead("paid_on").over(Window.partitionBy("subscriber_id").orderBy("paid_on"))
    judged = days.withColumn("following", following).select("paid_on", "following", F.inline("plans"))
    judged = judged.withColumn("due_day", F.date_add("paid_on", F.col("period"))).withColumn("until", F.date_add("due_day", grace))
    lost = F.col("following").isNull() | (F.col("following") > F.col("until"))
    return judged.where(F.col("until") < now).groupBy("due_day", "product_id").agg(
        F.sum("due").alias("due"),
        F.sum(F.when(lost, F.col("due")).otherwise(0)).alias("cancelled"),
        F.sum(F.when(lost, F.col("amount")).otherwise(0)).cast("decimal(28,2)").alias("lost_revenue"),
    )


def subscription_usage(
    log: DataFrame, payments: DataFrame, devices: DataFrame, renewal_days: dict[str, int] = RENEWAL_DAYS
) -> DataFrame:
    """Per day and subscription status: active devices, generations and paywall views.

    A payment covers its day and the days until it is due again. A device is
    ``paying`` on a day that a payment of one of its subscribers covers,
    ``trial`` if only free ones do, ``lapsed`` after the last, and else
    ``free``. Each payment adds one to its device's running total where its
    cover starts and takes it off where it ends; days of use and such changes
    are one row per device and day before they are put in order.
    """
    paid, free = F.col("amount") > 0, F.col("amount") == 0
    charges = _charges(payments).withColumn("period", _renewal_days(renewal_days)).where("period IS NOT NULL")
    changes = charges.select(
        "subscriber_id",
        paid.cast("int").alias("paid"),
        free.cast("int").alias("free"),
        F.explode(F.array(F.struct(F.col("paid_on").alias("d"), F.lit(1).alias("by")),
                          F.struct(F.date_add("paid_on", F.col("period")).alias("d"), F.lit(-1).alias("by")))).alias("c"),
    )
    sums = [F.sum(F.col(c) * F.col("c.by")).alias(c) for c in ("paid", "free")]
    started = F.max((F.col("c.by") > 0).cast("int")).alias("started")
    per_day = changes.groupBy("subscriber_id", F.col("c.d").alias("d")).agg(*sums, started)
    links = devices.select("subscriber_id", DEVICE).distinct()
    cover = per_day.join(links, "subscriber_id").select(DEVICE, "d", "paid", "free", "started", *(F.lit(0).alias(c) for c in ("n", "generations", "views")))
    used = log.where(F.col(DEVICE).isNotNull() & F.col("d").isNotNull()).groupBy(DEVICE, "d").agg(
        *(F.lit(0).alias(c) for c in ("paid", "free", "started")),
        F.count("*").alias("n"),
        F.count_if(F.col("event_name") == "service_request").alias("generations"),
        F.count_if(F.col("event_name") == "iap_view").alias("views"),
    )
    columns = ["paid", "free", "n", "generations", "views"]
    days = used.unionByName(cover).groupBy(DEVICE, "d").agg(*[F.sum(c).alias(c) for c in columns], F.max("started").alias("started"))
    so_far = Window.partitionBy(DEVICE).orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    status = (
        F.when(F.sum("paid").over(so_far) > 0, "paying")
        .when(F.sum("free").over(so_far) > 0, "trial")
        .when(F.max("started").over(so_far) > 0, "lapsed")
        .otherwise("free")
    )
    return days.withColumn("status", status).where("n > 0").groupBy("d", "status").agg(
        F.count("*").alias("devices"), F.sum("generations").alias("generations"), F.sum("views").alias("paywall_views")
    )


_CHARGES = """
periods AS (
  SELECT unnest(['pro_weekly', 'pro_weekly_trial', 'pro_monthly', 'pro_yearly']) AS product_id, unnest([7, 7, 30, 365]) AS period
),
charges AS (
  SELECT p.*, i.period
  FROM (SELECT DISTINCT ON (transaction_id) * FROM payments WHERE amount >= 0) p JOIN periods i USING (product_id)
)
"""

CANCEL_REVENUE_SQL = "WITH " + _CHARGES + """
, judged AS (
  SELECT paid_on + c.period AS due_day, c.product_id, c.amount,
         EXISTS (SELECT 1 FROM charges n WHERE n.subscriber_id = c.subscriber_id AND n.paid_on > c.paid_on
                 AND n.paid_on <= c.paid_on + c.period + 3) AS renewed
  FROM charges c
  WHERE c.paid_on + c.period + 3 < (SELECT max(paid_on) FROM payments WHERE amount >= 0)
)
SELECT due_day, product_id, CAST(count(*) AS BIGINT) AS due, CAST(count(*) FILTER (WHERE NOT renewed) AS BIGINT) AS cancelled,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT renewed), 0) AS DECIMAL(28, 2)) AS lost_revenue
FROM judged GROUP BY due_day, product_id
"""

SUBSCRIPTION_USAGE_SQL = LOG_SQL + ", " + _CHARGES + """
, device_charges AS (
  SELECT DISTINCT l.user_pseudo_id, c.paid_on, c.period, c.amount
  FROM charges c JOIN subscriber_devices l USING (subscriber_id)
),
days AS (
  SELECT user_pseudo_id, d, count(*) FILTER (WHERE event_name = 'service_request') AS generations,
         count(*) FILTER (WHERE event_name = 'iap_view') AS paywall_views
  FROM log WHERE user_pseudo_id IS NOT NULL AND d IS NOT NULL GROUP BY ALL
),
cover AS (
  SELECT a.user_pseudo_id, a.d, bool_or(a.d < c.paid_on + c.period AND c.amount > 0) AS paid,
         bool_or(a.d < c.paid_on + c.period) AS covered, bool_or(c.paid_on < a.d) AS before
  FROM days a JOIN device_charges c ON c.user_pseudo_id = a.user_pseudo_id AND c.paid_on <= a.d GROUP BY ALL
)
SELECT a.d, CASE WHEN c.paid THEN 'paying' WHEN c.covered THEN 'trial' WHEN c.before THEN 'lapsed' ELSE 'free' END AS status,
       CAST(count(*) AS BIGINT) AS devices, CAST(sum(generations) AS BIGINT) AS generations,
       CAST(sum(paywall_views) AS BIGINT) AS paywall_views
FROM days a LEFT JOIN cover c ON c.user_pseudo_id = a.user_pseudo_id AND c.d = a.d GROUP BY ALL
"""
