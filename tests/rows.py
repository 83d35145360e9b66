"""Builders for small hand-made event rows under the declared export schema."""

from __future__ import annotations

import datetime as dt

from eventide import schema as S

INT_KEYS = {"ga_session_id", "duration_ms", "ga_session_number", "engagement_time_msec"}


def params(**kv):
    """Parameter bag; integer keys go to the integer slot, others to the string slot."""
    out = []
    for k, v in kv.items():
        if v is None:
            continue
        if k in INT_KEYS and isinstance(v, int):
            out.append((k, (None, v)))
        else:
            out.append((k, (v, None)))
    return out


def event(
    day: str,
    name: str,
    device: str | None,
    bag=None,
    tier: str = "final",
    stream: str = S.IOS_APP_STREAM,
    version: str | None = "1.0",
    country: str | None = "VN",
    user_id: str | None = None,
    loaded_at: dt.datetime | None = None,
):
    try:
        ts = dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(hours=12)
    except ValueError:
        ts = dt.datetime(2026, 1, 1, 12)
    return (
        day,
        ts,
        name,
        device,
        user_id,
        stream,
        None if version is None else (version,),
        None if country is None else (country,),
        bag or [],
        tier,
        loaded_at or ts,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, S.APP_EVENTS)
