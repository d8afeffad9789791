import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lapse.operators.attribution import SHARE, Spread, attribute_logs, measure_spread, parse_logs, write_user_files
from lapse.operators.sessions import clean_transactions, sessionize
from lapse.operators.temporal import explode_lists, point_in_time, running_point_in_time
from lapse.plans.features import session_features, user_history_stats
from lapse.plans.observations import labelled_grid
from lapse.plans.reports import activity_bins
from tests.fixtures import logs, transactions

D = dt.date


@pytest.fixture(scope="module")
def sessions(spark):
    return sessionize(clean_transactions(transactions(spark)).kept).cache()


@pytest.fixture(scope="module")
def attributed(spark, sessions):
    return attribute_logs(parse_logs(logs(spark)).valid, sessions).cache()


def test_attribution_golden(attributed):
    got = {(r.msno, r.date): r.session_id for r in attributed.collect()}
    assert got == {
        ("a", D(2015, 12, 31)): None,
        ("a", D(2016, 1, 1)): "a_0",
        ("a", D(2016, 1, 4)): "a_0",
        ("a", D(2016, 1, 10)): "a_0",
        ("a", D(2016, 2, 1)): "a_0",
        ("a", D(2016, 5, 1)): "a_1",
        ("a", D(2016, 10, 1)): "a_1",
    }


def test_grid_rows_and_labels(sessions):
    g = labelled_grid(sessions).groupBy("session_id").agg(F.count("*").alias("n"), F.count_if("churn").alias("p"))
    got = {r.session_id: (r.n, r.p) for r in g.collect()}
    assert got == {"a_0": (3, 1), "a_1": (1, 1), "b_0": (1, 0), "c_0": (12, 1), "c_1": (1, 0), "f_0": (7, 1)}


def test_feature_golden(sessions, attributed):
    grid = labelled_grid(sessions).select("session_id", "observation_date", "churn", "age_days_at_obs")
    f = session_features(grid, attributed, ["num_100"])
    got = {(r.session_id, r.observation_date): r for r in f.collect()}
    r = got[("a_0", D(2016, 2, 1))]
    assert (r.num_100_sum, r.churn, r.age_days_at_obs) == (70, False, 31)
    assert r.num_100_mean == pytest.approx(70 / 3)
    assert r.num_100_3d == pytest.approx(33.75)
    r = got[("a_0", D(2016, 3, 1))]
    assert r.num_100_sum == 150 and r.num_100_3d == pytest.approx(79.713214, abs=1e-6)
    assert got[("a_0", D(2016, 4, 1))].churn is True
    r = got[("a_1", D(2016, 6, 1))]
    assert (r.num_100_sum, r.num_100_mean, r.num_100_3d) == (7, 7.0, 7.0)
    r = got[("b_0", D(2017, 2, 1))]
    assert (r.num_100_sum, r.num_100_mean, r.num_100_3d) == (None, None, None)


def _recurrence(points, h):
    y, t_prev = None, None
    for t, x in points:
        if y is None:
            y = x
        else:
            a = 1 - 2 ** (-(t - t_prev) / h)
            y = a * x + (1 - a) * y
        t_prev = t
    return y


def test_decay_matches_recurrence_over_long_spans(spark):
    # Spans far beyond 1,024 half-lives would overflow a fixed anchor.
    days = [0, 1, 2, 5, 400, 401, 1500, 3000, 3001, 3003]
    vals = [3.0, 5.0, 1.0, 8.0, 2.0, 9.0, 4.0, 6.0, 7.0, 1.0]
    base = D(2000, 1, 1)
    aux = spark.createDataFrame(
        [("k", base + dt.timedelta(days=d), v) for d, v in zip(days, vals)], "key string, date date, x double"
    )
    obs_days = [1, 3, 401, 2000, 3002, 3010]
    main = spark.createDataFrame([("k", base + dt.timedelta(days=d)) for d in obs_days], "key string, obs date")
    out = running_point_in_time(main, aux, "key", "obs", "date", ["x"], ["ewm"], [1.0])
    got = {r.obs: r.x_1d for r in out.collect()}
    for d in obs_days:
        hist = [(t, v) for t, v in zip(days, vals) if t < d]
        assert got[base + dt.timedelta(days=d)] == pytest.approx(_recurrence(hist, 1.0), rel=1e-12)


def test_constant_series_and_future_logs(spark):
    aux = spark.createDataFrame(
        [("k", D(2016, 1, d), 4.0) for d in (1, 3, 9, 20)] + [("k", D(2016, 2, 1), 100.0)],
        "key string, date date, x double",
    )
    main = spark.createDataFrame([("k", D(2016, 2, 1)), ("k", D(2016, 2, 1))], "key string, obs date")
    out = running_point_in_time(main, aux, "key", "obs", "date", ["x"], ["mean", "ewm"], [3.0]).collect()
    assert len(out) == 2  # two main rows with the same key and date stay two rows
    for r in out:
        assert r.x_mean == pytest.approx(4.0) and r.x_3d == pytest.approx(4.0)


def test_plan_has_no_python_udf_or_cartesian_product(sessions, attributed):
    grid = labelled_grid(sessions).select("session_id", "observation_date")
    plan = session_features(grid, attributed)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_any_mix_of_operations_in_one_join(spark):
    rows = [(1, 4.0), (1, None), (3, None), (4, 2.0), (4, 6.0), (9, 1.0)]
    aux = spark.createDataFrame([("k", D(2016, 1, d), v) for d, v in rows], "key string, date date, x double")
    main = spark.createDataFrame([(k, D(2016, 1, d)) for k, d in [("k", 1), ("k", 4), ("k", 4), ("k", 20), ("z", 5), (None, 5)]], "key string, obs date")
    spread = ("spread", lambda c: F.max(c) - F.min(c))
    out = point_in_time(main, aux, "key", "obs", "date", ["x"], ["last", "median", "first", "ewm", spread, "sum"], [2.0])
    assert out.columns == ["key", "obs", "x_last", "x_median", "x_first", "x_2d", "x_spread", "x_sum"]
    got = sorted((r.key or "", r.obs.day, *r[2:]) for r in out.collect())
    none = (None,) * 6
    full = (1.0, 3.0, 4.0, pytest.approx(_recurrence([(1, 4.0), (4, 2.0), (9, 1.0)], 2.0)), 5.0, 13.0)
    assert got == [("", 5, *none), ("k", 1, *none), ("k", 4, None, 4.0, 4.0, 4.0, 0.0, 4.0), ("k", 4, None, 4.0, 4.0, 4.0, 0.0, 4.0), ("k", 20, *full), ("z", 5, *none)]


def test_list_features_are_found_by_type_and_exploded_together(spark):
    aux = spark.createDataFrame([("k", D(2016, 1, d), v) for d, v in [(1, 4.0), (2, 2.0), (3, 4.0)]], "key string, date date, x double")
    main = spark.createDataFrame([("k", D(2016, 1, 9), ["own"]), ("z", D(2016, 1, 9), None)], "key string, obs date, tags array<string>")
    out = explode_lists(point_in_time(main, aux, "key", "obs", "date", ["x"], ["sort", "unique", "sum"]), keep=["tags"])
    got = [tuple(r) for r in out.orderBy("key", "x_sort").drop("obs").collect()]
    assert got == [("k", ["own"], 2.0, 2.0, 10.0), ("k", ["own"], 4.0, 4.0, 10.0), ("k", ["own"], 4.0, None, 10.0), ("z", None, None, None, None)]
    assert explode_lists(aux) is aux


def test_user_statistics_are_carried_forward_without_a_join(spark):
    days = [(1, 5), (1, 5), (2, None), (2, 3), (8, 9), (9, 1)]
    listened = spark.createDataFrame([("u", D(2016, 1, d), v) for d, v in days], "msno string, date date, num_100 long")
    seen = spark.createDataFrame([("u", D(2016, 1, 1)), ("u", D(2016, 1, 9)), ("u", D(2016, 1, 9)), ("u", None), (None, D(2016, 1, 9))], "msno string, observation_date date")
    out = user_history_stats(seen, listened)
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    got = sorted((tuple(r) for r in out.collect()), key=str)
    none, var = (None,) * 10, pytest.approx(19 / 3)
    full = ("u", D(2016, 1, 9), 4, 5, 1, 4, 3, 9, 5.0, pytest.approx((19 / 3) ** 0.5), var, 9)
    assert got == sorted([("u", D(2016, 1, 1), *none), full, full, ("u", None, *none), (None, D(2016, 1, 9), *none)], key=str)


@pytest.fixture
def without_broadcast(spark):
    """Plans as for tables that are too large to broadcast, with all shuffle partitions kept."""
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    for name, value in plain.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_activity_looks_subscribers_up_by_day_totals(spark, without_broadcast):
    days = [("u", 1), ("u", 1), ("u", 5), ("once", 1), ("guest", 1), ("guest", 2)]
    listened = spark.createDataFrame([(u, D(2016, 1, d), 2) for u, d in days], "msno string, date date, num_unq long")
    subscribed = spark.createDataFrame([("u",), ("u",), ("once",)], "msno string")
    bins = activity_bins(listened, subscribed)
    plan = bins._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [msno" in plan[plan.index("Join LeftSemi") :]
    assert plan.count("Join") == 1
    assert sorted(tuple(r) for r in bins.collect()) == [("u", D(2016, 1, 1), 4, 2), ("u", D(2016, 1, 4), 2, 1)]


def test_windows_of_the_decayed_mean_share_one_sort(spark, without_broadcast):
    aux = spark.createDataFrame([("k", D(2016, 1, 1), 1.0)], "key string, date date, x double")
    main = spark.createDataFrame([("k", D(2016, 1, 9))], "key string, obs date")
    out = running_point_in_time(main, aux, "key", "obs", "date", ["x"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") > 1 and plan.count("Sort [") == 1
    assert out.columns == ["key", "obs", "x_sum", "x_mean", "x_3d"] and out.first()[2:] == (1.0, 1.0, 1.0)


def test_logs_of_one_account_are_dealt_over_tasks(spark, without_broadcast):
    listened = spark.createDataFrame([("u", D(2016, 1, d)) for d in range(1, 29)] + [("u", None)], "msno string, date date")
    started = spark.createDataFrame([("u", "u_0", D(2016, 1, 3))], "msno string, session_id string, session_start_date date")
    out = attribute_logs(listened, started).withColumn("task", F.spark_partition_id()).collect()
    assert len(out) == 29 and sum(r.session_id is None for r in out) == 3
    assert len({r.task for r in out}) > 1


def test_logs_meet_their_sessions_without_the_name_of_their_user(spark, without_broadcast):
    days = [(u, D(2016, 1, d)) for u in ("u", "v", None) for d in (2, 3, 12, 21)]
    listened = spark.createDataFrame(days, "msno string, date date")
    started = spark.createDataFrame([(u, f"{u}_0", D(2016, 1, 3)) for u in "uv"], "msno string, session_id string, session_start_date date")
    out = attribute_logs(listened, started, spread=Spread(3, ["u"]))
    shuffled = [line for line in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RepartitionByExpression" in line]
    assert len(shuffled) == 1 and "msno" not in shuffled[0]
    rows = out.collect()
    assert sorted((r.msno, r.date.day, r.session_id) for r in rows if r.session_id) == [(u, d, f"{u}_0") for u in "uv" for d in (3, 12, 21)]
    assert sorted(r.msno for r in rows if not r.session_id) == ["u", "v"]
    assert len({bytes(r[SHARE]) for r in rows if r.msno == "v"}) == 1 < len({bytes(r[SHARE]) for r in rows if r.msno == "u"})
    assert len({(r.msno, bytes(r[SHARE])) for r in rows}) == len({bytes(r[SHARE]) for r in rows})


def test_large_accounts_are_found_and_tasks_follow_the_number_of_logs(spark):
    listened = spark.createDataFrame([("u",)] * 40 + [(f"v{i}",) for i in range(60)], "msno string")
    assert measure_spread(listened, most=10) == Spread(int(spark.conf.get("spark.sql.shuffle.partitions")) + 2, ["u"])
    assert measure_spread(listened, most=50) == Spread(None, [])
    assert measure_spread(listened.limit(0)) == measure_spread(spark.createDataFrame([(None,)], "msno string")) == Spread(None, [])


def test_a_large_account_is_written_to_one_file_by_date_from_packed_days(spark, tmp_path, without_broadcast):
    days = [D(2016, 1, 1) + dt.timedelta(days=i % 90) for i in range(900)]
    rows = [("u", day, i if i % 7 else None) for i, day in enumerate(days)] + [(f"v{i}", D(2016, 2, 1), i) for i in range(50)]
    listened = spark.createDataFrame(rows, "msno string, date date, n long")
    started = spark.createDataFrame([(u, f"{u}_0", D(2016, 1, 3)) for u in {r[0] for r in rows}], "msno string, session_id string, session_start_date date")
    spread = Spread(12, ["u"])
    attributed = attribute_logs(listened, started, spread=spread).drop(SHARE)
    write_user_files(attributed, str(tmp_path / "logs"), spread=spread)
    written = spark.read.parquet(str(tmp_path / "logs"))
    assert sorted(map(str, written.collect())) == sorted(map(str, attribute_logs(listened, started).collect()))
    own = written.where("msno = 'u'").withColumn("file", F.input_file_name()).collect()
    assert len({r.file for r in own}) == 1
    in_file = [r.date for r in spark.read.parquet(own[0].file).collect()]
    assert len(in_file) == 900 and in_file == sorted(in_file)


def test_attributed_logs_are_totalled_by_day_without_another_shuffle(spark, sessions, without_broadcast):
    shared = attribute_logs(parse_logs(logs(spark)).valid, sessions, spread=Spread(12, ["a"]))
    grid = labelled_grid(sessions).select("session_id", "observation_date", "churn")
    features = session_features(grid, shared, tasks=12)
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(session_id#\d+, 12\)", plan) and not re.search(r"hashpartitioning\(session_id#\d+, \w*date", plan)
    plain = session_features(grid, shared.drop(SHARE))
    assert sorted(map(str, features.collect())) == sorted(map(str, plain.collect()))


@pytest.mark.parametrize("operations", [("sum", "mean", "ewm"), ("first", "last", "min", "max", "len", "null_count", "sum_values")])
def test_totals_by_month_equal_totals_by_day(spark, operations):
    day = F.date_add(F.lit(D(2014, 1, 1)), (F.col("id") * 37 % 1100).cast("int"))
    value = lambda n: F.when(F.col("id") % n != 0, F.col("id") * 7919 % 101)
    listened = spark.range(900).select((F.col("id") % 3).alias("k"), day.alias("date"), value(4).alias("x"), value(3).alias("y"))
    listened = listened.withColumn("week", F.floor(F.datediff("date", F.lit(D(1970, 1, 1))) / 7) % 64)
    months = F.explode(F.sequence(F.lit(D(2013, 12, 1)), F.lit(D(2017, 3, 1)), F.expr("INTERVAL 1 MONTH")))
    seen = spark.range(4).select(F.col("id").alias("k"), months.alias("observed"))
    features = lambda **how: running_point_in_time(
        seen, listened, "k", "observed", "date", ["x", "y"], operations, (1.0, 30.0), aux_parts=["week"], **how
    ).orderBy("k", "observed").toPandas()
    by_day, by_month = features(), features(monthly=True)
    assert by_day.notna().any().all()
    for name in by_day.columns[2:]:
        assert by_month[name].astype(float).tolist() == pytest.approx(by_day[name].astype(float).tolist(), nan_ok=True)


def test_logs_without_large_accounts_are_shuffled_once(spark, sessions, without_broadcast):
    plan = attribute_logs(parse_logs(logs(spark)).valid, sessions, spread=Spread(12, []))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("REPARTITION_BY_NUM") == 1
    logs_side = text[: text.index("REPARTITION_BY_NUM")]
    assert logs_side.count("Exchange") == 1
