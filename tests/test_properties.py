"""Randomised checks of the as-of join and point-in-time aggregates against brute force."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lapse.operators.asof import asof_backward
from lapse.operators.temporal import running_point_in_time

BASE = dt.date(2016, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

days = st.integers(min_value=0, max_value=120)
keys = st.sampled_from(["a", "b", "c"])
values = st.one_of(st.none(), st.integers(min_value=-5, max_value=50))


def _d(n):
    return BASE + dt.timedelta(days=n)


@SETTINGS
@given(
    left=st.lists(st.tuples(st.one_of(st.none(), keys), st.one_of(st.none(), days)), min_size=1, max_size=25),
    right=st.lists(st.tuples(keys, days, st.integers(0, 9)), max_size=15),
)
def test_asof_matches_brute_force(spark, left, right):
    ldf = spark.createDataFrame([(i, k, None if t is None else _d(t)) for i, (k, t) in enumerate(left)], "id int, k string, t date")
    rdf = spark.createDataFrame([(k, _d(t), p) for k, t, p in right], "k string, rt date, p int")
    out = asof_backward(ldf, rdf, "k", "t", "rt", ["p"], tie_columns=["p"], bucket="month")
    got = {r.id: (None if r._match is None else (r._match.rt, r._match.p)) for r in out.collect()}
    assert len(got) == len(left) == out.count()
    for i, (k, t) in enumerate(left):
        cands = [(rt, p) for kk, rt, p in right if k is not None and t is not None and kk == k and rt <= t]
        want = None
        if cands:
            best_t = max(rt for rt, _ in cands)
            want = (_d(best_t), max(p for rt, p in cands if rt == best_t))
        assert got[i] == want


@SETTINGS
@given(
    aux=st.lists(st.tuples(keys, days, values), max_size=30),
    main=st.lists(st.tuples(keys, days), min_size=1, max_size=10),
)
def test_running_aggregates_match_brute_force(spark, aux, main):
    adf = spark.createDataFrame([(k, _d(t), v) for k, t, v in aux], "k string, d date, x bigint")
    mdf = spark.createDataFrame([(i, k, _d(t)) for i, (k, t) in enumerate(main)], "id int, k string, o date")
    ops = ["sum", "mean", "count", "len", "min", "max", "ewm"]
    got = {r.id: r for r in running_point_in_time(mdf, adf, "k", "o", "d", ["x"], ops, [2.0]).collect()}
    for i, (k, t) in enumerate(main):
        hist = [(tt, v) for kk, tt, v in aux if kk == k and tt < t]
        vals = [v for _, v in hist if v is not None]
        r = got[i]
        if not hist:
            assert (r.x_sum, r.x_len, r.x_count, r.x_mean, r.x_2d) == (None, None, None, None, None)
            continue
        assert r.x_len == len(hist) and r.x_count == len(vals) and r.x_sum == sum(vals)
        assert r.x_min == (min(vals) if vals else None) and r.x_max == (max(vals) if vals else None)
        assert r.x_mean == (pytest.approx(sum(vals) / len(vals)) if vals else None)
        # Decayed mean over days holding a value, using the smallest value of each day.
        per_day = {}
        for tt, v in hist:
            if v is not None:
                per_day[tt] = min(v, per_day.get(tt, v))
        y, prev = None, None
        for tt in sorted(per_day):
            y = per_day[tt] if y is None else (1 - 2 ** (-(tt - prev) / 2.0)) * per_day[tt] + 2 ** (-(tt - prev) / 2.0) * y
            prev = tt
        assert r.x_2d == (pytest.approx(y, rel=1e-9, abs=1e-9) if y is not None else None)
    # Rows dated on or after an observation never change it.
    last = {}
    for k, t in main:
        last[k] = max(t, last.get(k, t))
    extra = [(k, _d(t + s), 999) for k, t in last.items() for s in (0, 3)]
    later = adf.union(spark.createDataFrame(extra, "k string, d date, x bigint"))
    again = {r.id: r for r in running_point_in_time(mdf, later, "k", "o", "d", ["x"], ops, [2.0]).collect()}
    assert {i: tuple(r) for i, r in got.items()} == {i: tuple(r) for i, r in again.items()}
