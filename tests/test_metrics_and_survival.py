import pytest

from lapse.models.metrics import binary_metrics
from lapse.plans.survival import aalen_johansen, predict_incidence


def test_metric_golden(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (1, 0.4), (0, 0.7)]
    df = spark.createDataFrame([(0, y, s) for y, s in rows], "fold int, label int, score double")
    r = binary_metrics(df, ["fold"], decimals=None).first()
    assert r.brier == pytest.approx(0.247083, abs=1e-6)
    assert r.roc_auc == pytest.approx(0.611111, abs=1e-6)
    assert r.average_precision == pytest.approx(0.7, abs=1e-9)


def test_constant_score_gives_half_auc(spark):
    df = spark.createDataFrame([(0, y, 0.3) for y in (0, 1, 1, 0, 0)], "fold int, label int, score double")
    r = binary_metrics(df, ["fold"]).first()
    assert r.roc_auc == 0.5 and r.average_precision == 0.4


def test_metrics_match_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(300)]
    df = spark.createDataFrame([(0, y, s) for y, s in rows], "fold int, label int, score double")
    r = binary_metrics(df, ["fold"], buckets=7, decimals=None).first()
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert r.roc_auc == pytest.approx(auc, rel=1e-12)
    ap = 0.0
    for s in sorted(set(x for _, x in rows), reverse=True):
        tp = sum(1 for y, x in rows if x >= s and y == 1)
        fp = sum(1 for y, x in rows if x >= s and y == 0)
        ap += sum(1 for y, x in rows if x == s and y == 1) * tp / (tp + fp)
    assert r.average_precision == pytest.approx(ap / len(pos), rel=1e-12)


def test_cumulative_incidence_golden(spark):
    recs = spark.createDataFrame(
        [(1, 1.0, 1), (1, 2.0, 0), (1, 3.0, 2), (1, 3.0, 1), (1, 4.0, 0), (1, 5.0, 1)],
        "stratum int, duration double, event int",
    )
    # All event types together: survival of any event.
    got = {r.time: r for r in aalen_johansen(recs, ["stratum"]).collect()}
    assert sorted(got) == [1.0, 3.0, 5.0]
    assert [got[t].at_risk for t in (1.0, 3.0, 5.0)] == [6, 4, 1]
    assert got[1.0].survival == pytest.approx(0.833333, abs=1e-6)
    assert got[3.0].survival == pytest.approx(0.416667, abs=1e-6)
    assert got[5.0].survival == pytest.approx(0.0, abs=1e-12)
    for t in (1.0, 3.0, 5.0):
        assert got[t].incidence == pytest.approx(1 - got[t].survival, abs=1e-12)


def test_incidence_prediction_steps(spark):
    fitted = spark.createDataFrame(
        [(1, 10.0, 0.1), (1, 100.0, 0.3), (None, 50.0, 0.2)], "is_auto_renew bigint, time double, incidence double"
    )
    rows = spark.createDataFrame([("s", 1), ("t", None), ("u", 7)], "session_id string, is_auto_renew bigint")
    out = predict_incidence(fitted, rows, keys=["session_id"])
    got = {(r.session_id, r.time): r.incidence for r in out.collect()}
    assert got[("s", 30.0)] == 0.1 and got[("s", 90.0)] == 0.1 and got[("s", 180.0)] == 0.3
    assert got[("t", 30.0)] == 0.0 and got[("t", 90.0)] == 0.2
    assert got[("u", 365.0)] == 0.0
