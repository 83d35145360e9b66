"""Typed access to the repeated ``event_params`` bag.

A parameter is found by the position of its key in ``event_params.key``; the
value is then read from the matching slot array. Both arrays come from
struct-field extraction and ``array_position``/``get``, which are code-generated,
so parameter access stays inside whole-stage codegen with no lambda. When a key
occurs twice, the first entry wins and the row is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _position(key: str, params: str) -> Column:
    return F.array_position(F.col(f"{params}.key"), F.lit(key))


def param_string(key: str, params: str = "event_params") -> Column:
    """String slot of the first entry with this key; NULL when absent."""
    return F.get(F.col(f"{params}.value.string_value"), _position(key, params) - 1)


def param_int(key: str, params: str = "event_params") -> Column:
    """Integer slot of the first entry with this key; NULL when absent.

    A value stored in the string slot is not converted: it reads as NULL.
    """
    return F.get(F.col(f"{params}.value.int_value"), _position(key, params) - 1)


def event_day(col: str = "event_date") -> Column:
    """The ``yyyyMMdd`` day shard as a date; NULL when malformed."""
    return F.try_to_date(F.col(col), "yyyyMMdd")


def session_key(device: str = "user_pseudo_id", session: str = "ga_session_id") -> Column:
    """Device id directly followed by the session number; NULL if either is NULL."""
    return F.concat(F.col(device), F.col(session).cast("string"))
