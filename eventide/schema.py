"""Declared schemas of the input tables.

The export is read under these schemas rather than inferred, so a shard with a
missing or retyped column fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType(), True),
        T.StructField("int_value", T.LongType(), True),
    ]
)

EVENT_PARAM = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", PARAM_VALUE, True),
    ]
)

APP_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType(), True),
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("event_name", T.StringType(), True),
        T.StructField("user_pseudo_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("stream_id", T.StringType(), True),
        T.StructField("app_info", T.StructType([T.StructField("version", T.StringType(), True)]), True),
        T.StructField("geo", T.StructType([T.StructField("country", T.StringType(), True)]), True),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM, True), True),
        T.StructField("tier", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), True),
        T.StructField("subscriber_id", T.StringType(), True),
        T.StructField("paid_on", T.DateType(), True),
        T.StructField("amount", T.DecimalType(18, 2), True),
        T.StructField("store", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
    ]
)

AD_SPEND = T.StructType(
    [
        T.StructField("spend_day", T.DateType(), True),
        T.StructField("campaign_id", T.LongType(), True),
        T.StructField("network", T.StringType(), True),
        T.StructField("cost", T.DecimalType(18, 2), True),
        T.StructField("impressions", T.LongType(), True),
        T.StructField("installs", T.LongType(), True),
    ]
)

FUNNEL_STEPS = T.StructType(
    [
        T.StructField("feature", T.StringType(), True),
        T.StructField("step_order", T.IntegerType(), True),
        T.StructField("step_key", T.StringType(), True),
        T.StructField("event_name", T.StringType(), True),
        T.StructField("feature_names", T.ArrayType(T.StringType(), True), True),
    ]
)

EVENT_RULES = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType(), True),
        T.StructField("grp", T.StringType(), True),
        T.StructField("match_kind", T.StringType(), True),
        T.StructField("pattern", T.StringType(), True),
    ]
)

TRACKING_PLAN = T.StructType(
    [
        T.StructField("event_name", T.StringType(), True),
        T.StructField("declared_order", T.IntegerType(), True),
        T.StructField("stream_id", T.StringType(), True),
        T.StructField("deployed", T.BooleanType(), True),
        T.StructField("journey", T.StringType(), True),
        T.StructField("journey_order", T.IntegerType(), True),
    ]
)

AD_CLICKS = T.StructType(
    [
        T.StructField("click_id", T.LongType(), True),
        T.StructField("clicked_at", T.TimestampType(), True),
        T.StructField("campaign_id", T.LongType(), True),
        T.StructField("user_pseudo_id", T.StringType(), True),
    ]
)

SUBSCRIBER_DEVICES = T.StructType(
    [
        T.StructField("subscriber_id", T.StringType(), True),
        T.StructField("user_pseudo_id", T.StringType(), True),
        T.StructField("linked_at", T.TimestampType(), True),
    ]
)

TABLES = {
    "app_events": APP_EVENTS,
    "payments": PAYMENTS,
    "ad_spend": AD_SPEND,
    "ad_clicks": AD_CLICKS,
    "subscriber_devices": SUBSCRIBER_DEVICES,
    "funnel_steps": FUNNEL_STEPS,
    "event_rules": EVENT_RULES,
    "tracking_plan": TRACKING_PLAN,
}

# Product surfaces that share the export.
IOS_APP_STREAM = "4821907733"
MARKETING_SITE_STREAM = "4821907801"
WEB_APP_STREAM = "4821907925"
