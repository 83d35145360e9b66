"""The live filtered-funnel request and the options the funnel page loads first."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import facets, funnels
from eventide.specs import FunnelSpec

_SHARD = re.compile(r"^[0-9]{8}$")


class BadRequest(ValueError):
    """A request parameter is malformed; no rows are returned."""


def parse_day(text: str, name: str) -> dt.date:
    """A ``yyyyMMdd`` day; anything else (including impossible dates) is rejected."""
    if text is None or not _SHARD.match(text):
        raise BadRequest(f"{name} must be yyyyMMdd, got {text!r}")
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError as exc:
        raise BadRequest(f"{name} is not a real date: {text!r}") from exc


def parse_list(text: str | None) -> tuple[str, ...]:
    """Comma-separated items; blank items are dropped, others are kept exactly."""
    if not text:
        return ()
    return tuple(item for item in text.split(",") if item.strip() != "")


def live_funnel_request(
    log: DataFrame,
    spec: FunnelSpec,
    date_from: str,
    date_to: str,
    versions: str = "",
    countries: str = "",
    sources: str = "",
) -> DataFrame:
    """Validate a text request and return its filtered funnel (day and total rows).

    Raises ``BadRequest`` for a malformed date or a reversed range.
    """
    start = parse_day(date_from, "from")
    end = parse_day(date_to, "to")
    if start > end:
        raise BadRequest(f"from {date_from} is after to {date_to}")
    return funnels.filtered_funnel(log, spec, start, end, parse_list(versions), parse_list(countries), parse_list(sources))


@dataclass(frozen=True)
class FilterOptions:
    """What the live funnel page loads before a request.

    ``summary`` is one row (first and last day, feature and step counts, facet
    count); ``spec`` is the funnel step table; ``facets`` is the facet list,
    rows as ``filter_facets``.
    """

    summary: DataFrame
    spec: DataFrame
    facets: DataFrame


def filter_options(log: DataFrame, steps: DataFrame) -> FilterOptions:
    """The log's day range, the funnel spec and its size, and the facet list.

    The summary's figures are independent aggregates combined as scalar
    subqueries on the bounds row, so no join is needed.
    """
    facet_list = facets.filter_facets(log)
    spec = steps.select("feature", "step_order", "step_key", "event_name", "feature_names")
    bounds = log.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    n_features = spec.agg(F.count_distinct("feature")).scalar()
    n_steps = spec.agg(F.count(F.lit(1))).scalar()
    n_facets = facet_list.agg(F.count(F.lit(1))).scalar()
    summary = bounds.select(
        "lo",
        "hi",
        n_features.cast("long").alias("features"),
        n_steps.cast("long").alias("steps"),
        n_facets.cast("long").alias("facet_values"),
    )
    return FilterOptions(summary, spec, facet_list)


FILTER_OPTIONS_SQL = """
WITH log AS (
  SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS d FROM app_events e
  WHERE e.tier = 'final'
     OR (e.tier = 'intraday'
         AND NOT EXISTS (SELECT 1 FROM app_events f WHERE f.tier = 'final' AND f.event_date = e.event_date))
)
SELECT (SELECT min(d) FROM log) AS lo, (SELECT max(d) FROM log) AS hi,
       (SELECT CAST(count(DISTINCT feature) AS BIGINT) FROM funnel_steps) AS features,
       (SELECT CAST(count(*) AS BIGINT) FROM funnel_steps) AS steps,
       (SELECT CAST(count(*) AS BIGINT) FROM (${facets})) AS facet_values
"""
