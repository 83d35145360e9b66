"""A quality score from a sparse ensemble of rules.

Small decision trees are grown on text statistics of labelled documents. Every
path from a root is a rule, a conjunction of conditions on the statistics.
A logistic regression with an L1 penalty keeps the few rules that matter and
weighs them. The score is then one Spark column expression, so that scoring
needs no Python and no join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrow import free_name
from eventide.llm.labels import held_out, training_rows

#: Labelled documents of each class that the rules are fitted on, at most.
TRAINING_PER_CLASS = 10_000
TREES, DEPTH, MIN_LEAF, CUTS = 12, 3, 20, 24
PENALTY = 0.002


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    size = F.greatest(F.length(text), F.lit(1))
    n_words = F.size(words)

    def count(*characters: str) -> Column:
        return reduce(lambda a, b: a + b, (F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in characters))

    return {
        "characters": F.length(text).cast("double"),
        "word_length": size / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "symbols": count(*"#*$%&|<>") / n_words,
        "exclamations": count("!") / n_words,
        "stops": count(".", ",") / n_words,
        "capitals": F.regexp_count(text, F.lit("[A-Z]{2}")) / size,
    }


@dataclass(frozen=True)
class Condition:
    feature: int
    above: bool
    cut: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return (x[:, self.feature] > self.cut) == self.above


Rule = frozenset[Condition]


def grow(x: np.ndarray, y: np.ndarray, path: Rule, depth: int) -> set[Rule]:
    """The rules of a tree: the paths to all nodes below this one."""
    n, positive = len(y), y.sum()
    if not depth or n < 2 * MIN_LEAF or positive in (0, n):
        return set()
    best = (-1e-9 + positive * (n - positive) / n, None)
    for feature in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, feature], np.linspace(0.02, 0.98, CUTS))).tolist():
            above = x[:, feature] > cut
            m, p = above.sum(), y[above].sum()
            if min(m, n - m) >= MIN_LEAF:
                impurity = p * (m - p) / m + (positive - p) * (n - m - positive + p) / (n - m)
                best = min(best, (impurity, (feature, cut)), key=lambda b: b[0])
    if best[1] is None:
        return set()
    rules = set()
    for above in (False, True):
        condition = Condition(best[1][0], above, best[1][1])
        chosen = condition.holds(x)
        rules |= {path | {condition}} | grow(x[chosen], y[chosen], path | {condition}, depth - 1)
    return rules


def lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of an L1-penalised logistic regression, by accelerated proximal gradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        step = ahead - rate * x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(y)
        new = np.append(np.sign(step[:-1]) * np.maximum(np.abs(step[:-1]) - rate * penalty, 0), step[-1])
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit(x: np.ndarray, y: np.ndarray, seed: int = 7) -> tuple[list[tuple[Rule, float]], float]:
    """The weighted rules and the intercept. Without both classes there is only an intercept."""
    if not 0 < y.sum() < len(y):
        return [], float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    random = np.random.default_rng(seed)
    rules: set[Rule] = set()
    for _ in range(TREES):
        rows = random.integers(0, len(y), min(len(y), 4000))
        features = np.sort(random.permutation(x.shape[1])[: max(2, x.shape[1] * 2 // 3)])
        masked = np.where(np.isin(np.arange(x.shape[1]), features), x[rows], 0.0)
        rules |= grow(masked, y[rows], frozenset(), DEPTH)
    ordered = sorted(rules, key=lambda r: sorted((c.feature, c.above, c.cut) for c in r))
    if not ordered:
        return [], float(np.log(y.mean() / (1 - y.mean())))
    held = np.column_stack([np.logical_and.reduce([c.holds(x) for c in r]) for r in ordered]).astype(float)
    weights, intercept = lasso(held, y, PENALTY)
    return [(r, float(w)) for r, w in zip(ordered, weights) if w], intercept


def score_expression(rules: list[tuple[Rule, float]], intercept: float, names: list[str]) -> Column:
    """The probability of label 1 over columns with the statistics."""
    total = F.lit(intercept)
    for rule, weight in rules:
        tests = [F.col(names[c.feature]) > c.cut if c.above else F.col(names[c.feature]) <= c.cut for c in rule]
        total = total + F.when(reduce(lambda a, b: a & b, tests), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(
    docs: DataFrame, labelled: DataFrame, labels: DataFrame, column: str = "score", per_class: int = TRAINING_PER_CLASS
) -> DataFrame:
    """The documents with a score from 0 to 1 in ``column``: the higher, the likelier is quality label 1.

    Rules are fitted on a sample of ``labelled`` documents, at most
    ``per_class`` of each class; labels of held-out documents are never used.
    Every document gets a score, also with an empty or null text, and repeated
    rows get equal ones. Without labels all scores are equal. An empty table
    gives no rows. A column of the same name is replaced.
    """
    sample = training_rows(labelled, labels, "quality", per_class)
    rows = sample.select("y", *(c.alias(n) for n, c in statistics(F.col("text")).items())).toPandas()
    values = rows.drop(columns="y").to_numpy(float)
    prior = labels.where(~held_out() & F.col("quality").isin(0, 1)).agg(F.avg(F.col("quality"))).first()[0] if len(rows) else 0.5
    rules, intercept = fit(values, rows["y"].to_numpy(float))
    if rules:  # the sample may hold the classes in other shares than the labels do
        share = rows["y"].mean()
        intercept += float(np.log(prior / (1 - prior)) - np.log(share / (1 - share)))
    found = {free_name(f"_stat_{n}", docs.columns): c for n, c in statistics(F.col("text")).items()}
    # A generated row, so that a filter on the score doesn't compute the statistics anew for every rule.
    row = F.struct(*(c.alias(n) for n, c in found.items()))
    scored = docs.select("*", F.inline(F.array(row))).withColumn(column, score_expression(rules, intercept, list(found)))
    return scored.drop(*found)
