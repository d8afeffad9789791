"""Totals of strictly earlier rows against a loop, with one key holding a third of the rows."""

import datetime as dt
import random
import re

import pytest

from lapse.operators.histories import earlier_totals
from lapse.plans.events import event_features_by_hour_bucket

START = dt.datetime(2017, 1, 1)


def by_loop(history, half_life):
    """Count, sum, mean and decayed mean of (time, value) pairs."""
    if not history:
        return None, None, None, None
    values = [v for _, v in history if v is not None]
    if not values:
        return len(history), None, None, None
    mean, last = None, None
    for t in sorted({t for t, v in history if v is not None}):
        x = min(v for u, v in history if u == t and v is not None)
        mean = x if mean is None else x + (mean - x) * 2 ** (-(t - last).total_seconds() / half_life)
        last = t
    return len(history), sum(values), sum(values) / len(values), mean


@pytest.mark.parametrize("half_life", [3600.0, 1800.0])
def test_earlier_totals_equal_a_loop(spark, half_life):
    rng = random.Random(3)
    rows = []
    for i in range(420):
        user = "busy" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        # Short sittings, long breaks, equal moments and clocks of whole seconds.
        gap = rng.choice([0, 0, 1, 0.000001, 50, 3599, 3600, 90_000, 4_000_000])
        time = START + dt.timedelta(seconds=rng.choice([0, 3600, 7200, 600_000]) + gap + rng.randrange(40))
        rows.append((i, user, time if rng.random() > 0.03 else None, round(rng.uniform(0, 300), 3) if rng.random() > 0.1 else None))
    rows += rows[:20]
    table = spark.createDataFrame(rows, "id long, user string, time timestamp, value double")
    found = earlier_totals(table.repartition(5), "user", "time", "value", half_life).collect()
    assert len(found) == len(rows)
    for r in found:
        known = r.user is not None and r.time is not None
        history = [(t, v) for _, u, t, v in rows if known and u == r.user and t is not None and t < r.time]
        want = by_loop(history, half_life)
        got = (r.n_earlier, r.sum_earlier, r.mean_earlier, r.decayed_earlier)
        assert all(g is None if w is None else g == pytest.approx(w, rel=1e-9, abs=1e-9) for g, w in zip(got, want)), (r, want)
    assert earlier_totals(table.limit(0), "user", "time", "value", half_life).count() == 0


def test_no_window_runs_over_all_rows_of_a_user(spark, data_dir):
    table = event_features_by_hour_bucket(spark, f"{data_dir}/odd")
    plan = [line.strip(" :+-") for line in table._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    over_users = [i for i, line in enumerate(plan) if line.startswith("Window") and re.search(r"\], \[msno#\d+\], \[", line)]
    assert over_users
    for i in over_users:
        # Below such a window there is one row per user and hour, not plays.
        below = next(line for line in plan[i:] if not line.startswith(("Window", "Project")))
        assert below.startswith("Aggregate [msno"), below
    assert table.count() == spark.read.parquet(f"{data_dir}/odd/plays.parquet").count()
