"""Declarative specs and their compilation into Column expressions.

Funnel steps and taxonomy rules are configuration tables, read whole on the
driver because their rows define the plan's columns. Funnel steps become a
lookup keyed by event name (one hash probe per event, never a join that
multiplies rows); taxonomy rules become one lookup for exact names and one per
length of prefix, however many rules there are.
(The tracking plan stays a DataFrame: it is only joined to aggregates.)
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits used per mask column; bit 63 (the sign bit) is left unused.
BITS_PER_MASK = 63


@dataclass(frozen=True)
class FunnelStep:
    """One funnel step: an event, optionally limited to some ``feature_name`` values."""

    feature: str
    step_order: int
    step_key: str
    event_name: str
    feature_names: tuple[str, ...] | None = None

    @property
    def name(self) -> str:
        return f"{self.feature}__{self.step_key}"


@dataclass(frozen=True)
class FunnelSpec:
    """Ordered steps; step ``i`` owns bit ``i % 63`` of mask column ``i // 63``."""

    steps: tuple[FunnelStep, ...]

    @property
    def mask_columns(self) -> list[str]:
        n = max(1, -(-len(self.steps) // BITS_PER_MASK))
        return [f"mask_{i}" for i in range(n)]

    def slot(self, i: int) -> tuple[str, int]:
        return f"mask_{i // BITS_PER_MASK}", 1 << (i % BITS_PER_MASK)

    @property
    def features(self) -> list[str]:
        return sorted({s.feature for s in self.steps})


def funnel_spec(steps: DataFrame) -> FunnelSpec:
    """Read a ``funnel_steps`` table into a spec, ordered by feature and step order."""
    rows = steps.select("feature", "step_order", "step_key", "event_name", "feature_names").collect()
    unique = {
        FunnelStep(
            r["feature"],
            int(r["step_order"]),
            r["step_key"],
            r["event_name"],
            None if r["feature_names"] is None else tuple(r["feature_names"]),
        )
        for r in rows
    }
    parsed = sorted(unique, key=lambda s: (s.feature, s.step_order, s.step_key))
    return FunnelSpec(tuple(parsed))


def step_match(step: FunnelStep, event_name: Column, feature_name: Column) -> Column:
    """True when an event satisfies the step; a NULL feature name never matches a list."""
    cond = event_name == F.lit(step.event_name)
    if step.feature_names is not None:
        cond = cond & F.coalesce(feature_name.isin(*step.feature_names), F.lit(False))
    return cond


def step_lookup_rows(spec: FunnelSpec) -> tuple[list[tuple], str, int]:
    """One row per distinct step event, for a small broadcast lookup table.

    Columns: the event name; ``_base_k``, its unconditional step bits in mask
    column ``k``; and ``slots`` groups (``_fm_j``, ``_fbit_j``, ``_fnames_j``)
    for the steps of that event limited to some feature names (mask column,
    bit, accepted names). ``slots`` is the largest number of such steps on one
    event. Returns the rows, their DDL schema and ``slots``.
    """
    n = len(spec.mask_columns)
    by_event: dict[str, tuple[list[int], list[tuple[int, int, list[str]]]]] = {}
    for i, s in enumerate(spec.steps):
        base, filtered = by_event.setdefault(s.event_name, ([0] * n, []))
        col_name, bit = spec.slot(i)
        k = spec.mask_columns.index(col_name)
        if s.feature_names is None:
            base[k] |= bit
        else:
            filtered.append((k, bit, list(s.feature_names)))
    slots = max((len(f) for _, f in by_event.values()), default=0)
    rows = []
    for ev, (base, filtered) in by_event.items():
        padded = filtered + [(None, None, None)] * (slots - len(filtered))
        rows.append((ev, *base, *[v for slot in padded for v in slot]))
    cols = [f"_base_{k} bigint" for k in range(n)]
    for j in range(slots):
        cols += [f"_fm_{j} int", f"_fbit_{j} bigint", f"_fnames_{j} array<string>"]
    return rows, "event_name string, " + ", ".join(cols), slots


def has_step(spec: FunnelSpec, i: int) -> Column:
    """True when the row's masks contain step ``i``."""
    col_name, bit = spec.slot(i)
    return F.col(col_name).bitwiseAND(F.lit(bit)) != 0


@dataclass(frozen=True)
class Rule:
    rule_order: int
    grp: str
    match_kind: str
    pattern: str


def taxonomy_rules(rules: DataFrame) -> tuple[Rule, ...]:
    rows = rules.select("rule_order", "grp", "match_kind", "pattern").collect()
    return tuple(sorted({Rule(int(r[0]), r[1], r[2], r[3]) for r in rows}, key=lambda r: r.rule_order))


def classify_event(rules: tuple[Rule, ...], name: Column, default: str = "other") -> Column:
    """Group of the first rule (by ``rule_order``) the name matches, else ``default``.

    ``exact`` compares whole names; ``prefix`` compares a name's beginning, so
    ``_`` and ``%`` in a pattern are ordinary characters, and case matters. Use
    it on distinct names, not on event rows.
    """
    tables: dict[int | None, dict[str, int]] = {}  # by prefix length, None for exact rules: pattern -> place of its first rule
    for place, r in enumerate(rules):
        if r.match_kind not in ("exact", "prefix"):
            raise ValueError(f"unknown match_kind {r.match_kind!r}")
        length = len(r.pattern) if r.match_kind == "prefix" else None
        tables.setdefault(length, {}).setdefault(r.pattern, place)
    if not tables:
        return F.lit(default)
    found = [F.lit(None).cast("int")] * 2
    for length, places in tables.items():
        key = name if length is None else F.when(F.length(name) >= length, F.left(name, F.lit(length)))
        found.append(F.element_at(F.map_from_arrays(F.lit(list(places)), F.lit(list(places.values()))), key))
    return F.coalesce(F.get(F.lit([r.grp for r in rules]), F.least(*found)), F.lit(default))
