"""Renewals, forecasts, networks, campaigns and paywalls on hand-made rows.

All ids, prices and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

from eventide import schema as S
from eventide.operators import  subscriptions
from tests.test_behaviour import at, log

D = dt.date


def payments(spark, rows):
    """Payments given as (transaction, subscriber, day of January 2026 or date, amount, product)."""
    full = [(t, s, D(2026, 1, d) if isinstance(d, int) else d, Dec(a), "app_store", p) for t, s, d, a, p in rows]
    return spark.createDataFrame(full, S.PAYMENTS)


def test_cancelled_revenue(spark):
    rows = [
        (1, "late", 1, "5.00", "pro_weekly"), (2, "late", 11, "5.00", "pro_weekly"),  # on the last day of grace
        (3, "too late", 1, "5.00", "pro_weekly"), (4, "too late", 12, "5.00", "pro_weekly"),
        (5, "same day", 1, "5.00", "pro_weekly"), (6, "same day", 1, "9.00", "pro_monthly"),
        (7, "credits", 1, "5.00", "pro_weekly"), (8, "credits", 5, "5.00", "credits_200"),
        (9, "switched", 1, "0.00", "pro_weekly_trial"), (10, "switched", 8, "60.00", "pro_yearly"),
        (11, "refund", 1, "5.00", "pro_weekly"), (12, "refund", 8, "-5.00", "pro_weekly"),
        (13, "newest", 20, "5.00", "pro_weekly"),
    ]
    paid = payments(spark, rows + rows[:5])
    got = {(r[0].day, r[1]): tuple(r)[2:] for r in subscriptions.cancel_revenue(paid).collect()}
    assert got == {(8, "pro_weekly"): (5, 4, Dec("20.00")), (8, "pro_weekly_trial"): (1, 0, Dec("0.00"))}
    assert subscriptions.cancel_revenue(paid, as_of=D(2026, 1, 11)).count() == 0  # grace ends that day
    assert subscriptions.cancel_revenue(payments(spark, [])).count() == 0


def clicks(spark, rows):
    return spark.createDataFrame([(i, dt.datetime(2026, 1, d, h), c, dev) for i, d, h, c, dev in rows], S.AD_CLICKS)


def test_status_follows_the_days_that_payments_cover(spark):
    rows = [at(f"01-{d:02d} 10:00", "service_request", "a") for d in (1, 2, 8, 9, 16, 17)] + [at("01-09 10:00", "iap_view", "b"), at("01-09 10:00", "open", None)]
    paid = payments(spark, [(1, "s1", 2, "0.00", "pro_weekly_trial"), (2, "s2", 9, "5.00", "pro_weekly"), (2, "s2", 9, "5.00", "pro_weekly"),
                            (3, "s3", 1, "5.00", "credits_200")])
    links = spark.createDataFrame([(s, "a", None) for s in ("s1", "s2", "s3", "s1")], S.SUBSCRIBER_DEVICES)
    got = {(r[0].day, r[1]): tuple(r)[2:] for r in subscriptions.subscription_usage(log(spark, rows), paid, links).collect()}
    assert got == {
        (1, "free"): (1, 1, 0), (2, "trial"): (1, 1, 0), (8, "trial"): (1, 1, 0), (9, "paying"): (1, 1, 0), (9, "free"): (1, 0, 1),
        (16, "lapsed"): (1, 1, 0), (17, "lapsed"): (1, 1, 0),
    }
