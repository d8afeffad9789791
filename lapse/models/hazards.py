"""Proportional-hazards models of survival data, fitted and ranked with distributed sums.

A model gives every record a risk ``b . x``; its hazard is proportional to the
exponential of that.  The partial likelihood compares each event with all records
that lasted at least as long, so all it needs of the data are sums per distinct
time, added up from the longest time down.  Times are cut into a fixed number of
blocks: running sums stay inside a block, and each block adds what the later ones
hold.  The Spark driver only sees one gradient and one matrix per model and step.

Several models, such as the folds of a backtest, are fitted in the same passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of time in which sums run, and blocks of time and risk in which pairs are counted.
TIME_BLOCKS, PAIR_BLOCKS = 64, 128
PRECISION, MOST_STEPS = 1e-10, 60


@dataclass(frozen=True)
class HazardModel:
    """Coefficients of standardised features, and the means and deviations that they were standardised with."""

    features: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    coefficients: np.ndarray
    standard_errors: np.ndarray


def _standardised(feature: str, mean: Column, deviation: Column) -> Column:
    """Deviations from the mean; 0 where the value is null or the feature constant."""
    return F.when(deviation > 0, F.coalesce((F.col(feature).cast("double") - mean) / deviation, F.lit(0.0))).otherwise(F.lit(0.0))


def _per_model(values: np.ndarray) -> Column:
    """The value that belongs to a row's ``model``."""
    return F.array(*[F.lit(float(v)) for v in values])[F.col("model")]


def _curves(rows: DataFrame, names: Sequence[str], coefficients: np.ndarray, penalty: float) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """The penalised log likelihood of each model with its gradient and negated second derivatives."""
    size = len(names)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    score = sum((_per_model(coefficients[:, i]) * F.col(n) for i, n in enumerate(names)), F.lit(0.0))
    rows = rows.withColumn("score", score).withColumn("weight", F.exp("score") * F.col("n"))
    died = F.when(F.col("event"), F.col("n")).otherwise(0)
    risks = {"s": F.col("weight")} | {f"s{i}": F.col("weight") * F.col(n) for i, n in enumerate(names)}
    risks |= {f"s{i}_{j}": F.col("weight") * F.col(names[i]) * F.col(names[j]) for i, j in upper}
    times = rows.groupBy("model", "block", "time").agg(
        F.sum(died).alias("died"), F.sum(died * F.col("score")).alias("won"),
        *[F.sum(died * F.col(n)).alias(f"won{i}") for i, n in enumerate(names)], *[F.sum(c).alias(k) for k, c in risks.items()],
    )
    totals = times.groupBy("model", "block").agg(*[F.sum(k).alias(k) for k in risks])
    after = Window.partitionBy("model").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = totals.select("model", "block", *[F.coalesce(F.sum(k).over(after), F.lit(0.0)).alias(f"later_{k}") for k in risks])
    down = Window.partitionBy("model", "block").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = times.select("model", "block", "died", "won", *[f"won{i}" for i in range(size)], *[F.sum(k).over(down).alias(k) for k in risks])
    at_risk = at_risk.join(F.broadcast(later), ["model", "block"]).where("died > 0")
    at_risk = at_risk.select("model", "died", "won", *[f"won{i}" for i in range(size)], *[(F.col(k) + F.col(f"later_{k}")).alias(k) for k in risks])
    mean = lambda i: F.col(f"s{i}") / F.col("s")
    sums = at_risk.groupBy("model").agg(
        F.sum(F.col("won") - F.col("died") * F.log("s")).alias("value"),
        *[F.sum(F.col(f"won{i}") - F.col("died") * mean(i)).alias(f"g{i}") for i in range(size)],
        *[F.sum(F.col("died") * (F.col(f"s{i}_{j}") / F.col("s") - mean(i) * mean(j))).alias(f"h{i}_{j}") for i, j in upper],
    )
    curves = [(0.0, np.zeros(size), np.zeros((size, size)))] * len(coefficients)
    for row in sums.collect():
        bend = np.zeros((size, size))
        for i, j in upper:
            bend[i, j] = bend[j, i] = row[f"h{i}_{j}"]
        curves[row["model"]] = (row["value"], np.array([row[f"g{i}"] for i in range(size)]), bend)
    return [
        (value - penalty * b @ b / 2, slope - penalty * b, bend + penalty * np.eye(size))
        for (value, slope, bend), b in zip(curves, coefficients)
    ]


def fit_hazards(records: DataFrame, features: Sequence[str], models: int = 1, penalty: float = 1.0) -> list[HazardModel]:
    """Fit ``models`` models, each to the records whose ``model`` is its number.

    ``records`` has ``model`` (from 0), ``time``, ``event`` (a boolean) and the
    features.  Features are standardised per model over their non-null values;
    nulls then count as the mean.  Maximises the partial likelihood, in which records
    of equal time are all at risk at that time, minus ``penalty`` times half the squared coefficients.
    """
    names = [f"z{i}" for i in range(len(features))]
    value = lambda f: F.col(f).cast("double")
    stats = records.groupBy("model").agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        *[e for i, f in enumerate(features) for e in (
            F.avg(value(f)).alias(f"m{i}"), F.when(F.max(value(f)) > F.min(value(f)), F.stddev_pop(value(f))).alias(f"d{i}"))],
    ).collect()
    means, deviations = np.zeros((models, len(features))), np.zeros((models, len(features)))
    for row in stats:
        means[row["model"]] = [row[f"m{i}"] or 0.0 for i in range(len(features))]
        deviations[row["model"]] = [row[f"d{i}"] or 0.0 for i in range(len(features))]
    first, last = min((r["first"] for r in stats), default=0.0), max((r["last"] for r in stats), default=0.0)
    width = (last - first) / TIME_BLOCKS or 1.0

    # Records that agree in everything count together.
    rows = records.select(
        "model", F.col("time").cast("double").alias("time"), "event",
        *[_standardised(f, _per_model(means[:, i]), _per_model(deviations[:, i])).alias(names[i]) for i, f in enumerate(features)],
    )
    rows = rows.groupBy("model", "time", "event", *names).agg(F.count("*").alias("n"))
    rows = rows.withColumn("block", F.floor((F.col("time") - first) / width)).checkpoint()

    best = np.zeros((models, len(features)))
    curves = _curves(rows, names, best, penalty)
    steps = np.array([np.linalg.solve(bend, slope) for _, slope, bend in curves])
    for _ in range(MOST_STEPS):
        if np.abs(steps).max(initial=0) < PRECISION:
            break
        tried = _curves(rows, names, best + steps, penalty)
        for i, (new, old) in enumerate(zip(tried, curves)):
            if math.isfinite(new[0]) and np.isfinite(new[2]).all() and new[0] >= old[0] - 1e-12 * abs(old[0]):
                best[i] += steps[i]
                curves[i] = new
                steps[i] = np.linalg.solve(new[2], new[1])
            else:
                steps[i] /= 2
    errors = [np.sqrt(np.diag(np.linalg.inv(bend))) for _, _, bend in curves]
    return [HazardModel(tuple(features), means[i], deviations[i], best[i], errors[i]) for i in range(models)]


def risk_scores(models: Sequence[HazardModel]) -> Column:
    """The risk that a record's own ``model`` gives it."""
    means, deviations, coefficients = (np.array([getattr(m, a) for m in models]) for a in ("means", "deviations", "coefficients"))
    return sum(
        (_per_model(coefficients[:, i]) * _standardised(f, _per_model(means[:, i]), _per_model(deviations[:, i])) for i, f in enumerate(models[0].features)),
        F.lit(0.0),
    )


def ordered_pairs(time: np.ndarray, risk: np.ndarray, events: np.ndarray, rows: np.ndarray) -> tuple[int, int]:
    """Pairs of an event and a row of later time, and twice those in which the event has the higher risk.

    Equal risks count once.  ``events`` and ``rows`` are the numbers of each entry.
    Times are compared bit by bit: each pair is counted at the first bit in which they differ.
    """
    if not len(time):
        return 0, 0
    rank = np.unique(time, return_inverse=True)[1]
    pairs, twice = 0, 0
    order = np.argsort(risk, kind="stable")
    rank, risk, events, rows = rank[order], risk[order], events[order], rows[order]
    for bit in range(int(rank.max()).bit_length()):
        at = np.argsort(rank >> (bit + 1), kind="stable")
        group, value, late = (rank >> (bit + 1))[at], risk[at], ((rank >> bit) & 1)[at]
        below = np.concatenate([[0], np.cumsum(rows[at] * late)])
        new_group = np.append(True, group[1:] != group[:-1])
        new_value = new_group | np.append(True, value[1:] != value[:-1])
        edges = np.append(np.flatnonzero(new_value), len(at))
        tie = np.cumsum(new_value) - 1
        groups = np.append(np.flatnonzero(new_group), len(at))
        own = np.cumsum(new_group) - 1
        early = events[at] * (1 - late)
        pairs += int((early * (below[groups[own + 1]] - below[groups[own]])).sum())
        twice += int((early * (below[edges[tie]] + below[edges[tie + 1]] - 2 * below[groups[own]])).sum())
    return pairs, twice


def concordance(scored: DataFrame, blocks: int = PAIR_BLOCKS) -> DataFrame:
    """How well risks rank records by survival: ``pairs`` and ``concordance`` per ``model``.

    ``scored`` has ``model``, ``time``, ``event`` and ``risk``.  An event and a record
    of longer time form a pair; ``concordance`` is the share of pairs in which the
    event has the higher risk, equal risks counting half, and null without pairs.

    Times and risks are cut into blocks at their quantiles.  Pairs that differ in
    both blocks follow from the number of records per pair of blocks; the others are
    counted inside one block of time or of risk.  No pairs are ever made.
    """
    steps = [i / blocks for i in range(1, blocks)]
    rows = scored.groupBy("model", "time", "risk").agg(F.count_if("event").alias("events"), F.count("*").alias("rows"))
    cuts = rows.groupBy("model").agg(*[F.array_distinct(F.percentile_approx(c, steps, 10_000)).alias(f"{c}_cuts") for c in ("time", "risk")])
    block = lambda c: F.size(F.filter(f"{c}_cuts", lambda x: x < F.col(c))).alias(f"{c}_block")
    placed = rows.join(F.broadcast(cuts), "model").select("model", "time", "risk", "events", "rows", block("time"), block("risk")).checkpoint()

    def count(part: pd.DataFrame) -> pd.DataFrame:
        time = part["time"] if part["inside"].iloc[0] == "time" else part["time_block"]
        pairs, twice = ordered_pairs(*(c.to_numpy() for c in (time, part["risk"], part["events"], part["rows"])))
        return pd.DataFrame({"model": part["model"].iloc[:1], "pairs": [pairs], "twice": [twice]})

    inside = F.explode(F.array(*[F.struct(F.lit(c).alias("inside"), F.col(f"{c}_block").alias("block")) for c in ("time", "risk")])).alias("side")
    near = placed.select("*", inside).select("model", "time", "risk", "events", "rows", "time_block", "side.*")
    near = near.groupBy("model", "inside", "block").applyInPandas(count, "model int, pairs long, twice long")

    # One row per pair of blocks, against the blocks of later time.
    grid = placed.groupBy("model", "time_block", "risk_block").agg(F.sum("events").alias("events"), F.sum("rows").alias("rows"))

    def count_grid(part: pd.DataFrame) -> pd.DataFrame:
        shape = (part["time_block"].max() + 1, part["risk_block"].max() + 1)
        events, rows = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        at = part["time_block"], part["risk_block"]
        events[at], rows[at] = part["events"], part["rows"]
        later = rows[::-1].cumsum(axis=0)[::-1] - rows
        lower = later.cumsum(axis=1) - later
        pairs, ahead = (events * (later.sum(axis=1, keepdims=True) - later)).sum(), (events * lower).sum()
        return pd.DataFrame({"model": part["model"].iloc[:1], "pairs": [pairs], "twice": [2 * ahead]})

    far = grid.groupBy("model").applyInPandas(count_grid, "model int, pairs long, twice long")
    total = near.union(far).groupBy("model").agg(F.sum("pairs").alias("pairs"), F.sum("twice").alias("twice"))
    return total.select("model", "pairs", F.when(F.col("pairs") > 0, F.col("twice") / (2 * F.col("pairs"))).alias("concordance"))
