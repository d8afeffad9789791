"""Proportional-hazards models against small dense solutions, and pair counts against loops."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.models.hazards import concordance, fit_hazards, ordered_pairs
from lapse.plans.hazards import HAZARD_FEATURES, churn_hazard_ratios, hazard_backtest
from lapse.plans.survival import survival_records
from lapse.plans.sessions import load_sessions


def dense_fit(x, time, event):
    """Coefficients and standard errors from explicit risk sets."""
    x = x.astype(float)
    deviation = np.nanstd(x, axis=0)
    z = np.where(deviation > 1e-12, (x - np.nanmean(x, axis=0)) / np.where(deviation > 1e-12, deviation, 1), 0)
    z = np.where(np.isnan(z), 0, z)
    at_risk = time[None, :] >= time[event][:, None]
    b = np.zeros(x.shape[1])
    for _ in range(100):
        share = at_risk * np.exp(z @ b)
        share /= share.sum(axis=1, keepdims=True)
        mean = share @ z
        slope = (z[event] - mean).sum(axis=0) - b
        bend = np.einsum("tk,ki,kj->ij", share, z, z) - mean.T @ mean + np.eye(len(b))
        b = b + np.linalg.solve(bend, slope)
    return b, np.sqrt(np.diag(np.linalg.inv(bend)))


def test_fits_equal_dense_solutions(spark):
    rng = np.random.default_rng(1)
    frames, want = [], []
    for model in range(2):
        n = 150
        x = np.column_stack([rng.standard_normal(n), rng.integers(0, 3, n), np.full(n, 7.0), rng.exponential(50, n)])
        time = np.ceil(rng.exponential(np.exp(-0.8 * x[:, 0]) * 9))
        event = rng.random(n) < 0.7
        x[:10, 1] = np.nan
        want.append(dense_fit(x, time, event))
        frames += [(model, float(t), bool(e), *[None if np.isnan(v) else float(v) for v in row]) for t, e, row in zip(time, event, x)]
    table = spark.createDataFrame(frames, "model int, time double, event boolean, a double, b double, c double, d double")
    for found, (b, errors) in zip(fit_hazards(table.repartition(3), ["a", "b", "c", "d"], 2), want):
        assert np.allclose(found.coefficients, b, atol=1e-8) and np.allclose(found.standard_errors, errors, atol=1e-8)
        assert found.coefficients[2] == 0 and found.standard_errors[2] == 1


def test_fit_without_events_or_records(spark):
    rows = [(0, 3.0, False, 1.0), (0, 4.0, False, 2.0)]
    table = spark.createDataFrame(rows, "model int, time double, event boolean, a double")
    for some in (table, table.limit(0)):
        (found,) = fit_hazards(some, ["a"])
        assert found.coefficients.tolist() == [0] and found.standard_errors.tolist() == [1]


def pairs_by_loop(rows):
    pairs = [(r, s) for t, r, e in rows if e for u, s, _ in rows if t < u]
    return len(pairs), sum(1.0 if r > s else 0.5 if r == s else 0.0 for r, s in pairs)


@pytest.mark.parametrize("blocks", [2, 7, 128])
def test_concordance_equals_a_loop_over_pairs(spark, blocks):
    rng = np.random.default_rng(blocks)
    rows = {m: [(int(t), float(r), bool(e)) for t, r, e in zip(rng.integers(1, 25, 180), rng.integers(0, 12, 180) / 4, rng.random(180) < 0.5)] for m in (0, 1)}
    rows[2] = [(5, 1.0, True), (5, 2.0, True)]
    table = spark.createDataFrame([(m, *r) for m, own in rows.items() for r in own], "model int, time int, risk double, event boolean")
    found = {r.model: (r.pairs, r.concordance) for r in concordance(table, blocks).collect()}
    for model, own in rows.items():
        pairs, good = pairs_by_loop(own)
        assert found[model] == (pairs, pytest.approx(good / pairs) if pairs else None)
    assert ordered_pairs(*(np.array(c) for c in ([1, 2, 2], [1.0, 1.0, 0.0], [1, 0, 1], [1, 2, 1]))) == (3, 4)


def test_hazard_ratios_of_sessions(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = f"{data_dir}/{folder}"
        found = {r.feature: r for r in churn_hazard_ratios(spark, path).collect()}
        rows = load_sessions(spark, path).where("duration > 0").select("duration", "churn", *[F.col(c).cast("double") for c in HAZARD_FEATURES]).toPandas()
        b, errors = dense_fit(rows[list(HAZARD_FEATURES)].to_numpy(), rows["duration"].to_numpy(), rows["churn"].to_numpy().astype(bool))
        assert np.allclose([found[f].coefficient for f in HAZARD_FEATURES], b, atol=1e-7)
        assert np.allclose([found[f].standard_error for f in HAZARD_FEATURES], errors, atol=1e-7)
        assert all(r.hazard_ratio == pytest.approx(np.exp(r.coefficient)) for r in found.values())


def test_hazard_backtest_learns_only_from_the_past(spark, data_dir):
    found = hazard_backtest(spark, f"{data_dir}/sf0.001").orderBy("fold").collect()
    sessions = survival_records(load_sessions(spark, f"{data_dir}/sf0.001")).count()
    assert [r.fold for r in found] == [0, 1, 2, 3, 4]
    assert all(r.n_train + r.n_test == sessions and (r.concordance is None) == (r.pairs == 0) for r in found)
    assert [r.cutoff for r in found] == sorted(r.cutoff for r in found)
