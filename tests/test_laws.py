"""Laws of jobs whose exact output is not fixed: approximations, profiles, models."""

import os

import pandas as pd
import pytest

from lapse.compare import duckdb_rows
from lapse.functions.hashing import hash60, lowest_hashes
from lapse.plans import features, profiling, reports, sessions, survival
from lapse.plans.sessions import SESSION_TABLE_COLUMNS
from lapse.plans.reference import LOGS_CTE, SESSIONS_CTE
from lapse.sources.raw import SchemaMismatch, convert_raw_tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_monthly_active_users_within_five_percent(spark, folder):
    got = {r.month: r.active_users for r in reports.approx_monthly_active_users(spark, folder).collect()}
    _, exact = duckdb_rows(folder, f"WITH {LOGS_CTE} SELECT CAST(date_trunc('month', date) AS DATE), count(DISTINCT msno) FROM logs GROUP BY 1")
    assert set(got) == {m for m, _ in exact}
    for m, n in exact:
        assert abs(got[m] - n) <= 0.05 * n


def _rank_ok(values, q, v, rows):
    le = sum(1 for x in values if x <= v)
    ge = sum(1 for x in values if x >= v)
    return le >= (q - 0.01) * rows and ge >= (1 - q - 0.01) * rows and v in values


def test_usage_quantiles_within_rank_error(spark, folder):
    got = reports.approx_usage_quantiles(spark, folder).collect()
    _, rows = duckdb_rows(folder, f"WITH {LOGS_CTE} SELECT CAST(date_trunc('month', date) AS DATE), num_100 FROM logs WHERE num_100 IS NOT NULL")
    by_month = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    assert {r.month for r in got} == set(by_month)
    for r in got:
        vals = by_month[r.month]
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50_num_100), (0.9, r.p90_num_100), (0.99, r.p99_num_100)):
            assert _rank_ok(vals, q, v, len(vals))


def test_heavy_listeners(spark, folder):
    got = {r.msno: r.plays_estimate for r in reports.approx_heavy_listeners(spark, folder).collect()}
    _, totals = duckdb_rows(folder, "SELECT msno, COALESCE(sum(num_100), 0) FROM user_logs GROUP BY msno")
    true = dict(totals)
    t100 = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    assert len(got) == min(100, len(true))
    assert all(true[u] >= 0.99 * t100 for u in got)
    assert all(u in got for u, v in true.items() if v > 1.01 * t100)
    assert all(abs(got[u] - true[u]) <= 0.01 * max(true[u], 1) for u in got)


def test_session_duration_quantiles(spark, folder):
    got = reports.approx_session_duration_quantiles(spark, folder).collect()
    _, rows = duckdb_rows(folder, f"WITH {SESSIONS_CTE} SELECT is_auto_renew, duration FROM sessions WHERE duration > 0")
    by = {}
    for k, d in rows:
        by.setdefault(k, []).append(d)
    for r in got:
        vals = by[r.is_auto_renew]
        assert r.sessions == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_duration, len(vals)) and _rank_ok(vals, 0.9, r.p90_duration, len(vals))


def test_table_profile_matches_pandas(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    s = sessions.load_sessions(spark, folder)
    pdf = s.toPandas()
    prof = {r.column_name: r for r in profiling.table_profile(spark, folder).collect()}
    assert list(prof) == s.columns
    for c in s.columns:
        col = pdf[c]
        r = prof[c]
        assert r.rows == len(col) and r.nulls == int(col.isna().sum())
        non_null = col.dropna()
        assert r.distinct_values == non_null.nunique()
        if r.spark_type == "bigint":
            assert r.mean == pytest.approx(non_null.astype(float).mean())
            assert int(r.min_value) == int(non_null.min()) and int(r.max_value) == int(non_null.max())
        counts = non_null.value_counts()
        top = counts.max()
        assert r.most_frequent_count == top
        if r.spark_type == "bigint":
            assert r.most_frequent == str(int(min(v for v, k in counts.items() if k == top)))


def test_column_associations_bounded(spark, data_dir):
    rows = profiling.column_associations(spark, os.path.join(data_dir, "sf0.001")).collect()
    n = len(SESSION_TABLE_COLUMNS)
    assert len(rows) == n * (n - 1) // 2
    assert all(0.0 <= r.cramers_v <= 1.0 + 1e-9 for r in rows)


def test_association_of_a_known_table(spark):
    # Chi-square of 30, 10, 10, 30 is 20 over 80 rows: V = 0.5.
    rows = [("a", True)] * 30 + [("a", False)] * 10 + [("b", True)] * 10 + [("b", False)] * 30
    found = profiling.cramers_v(spark.createDataFrame(rows, "x string, y boolean"), ["x", "y"]).first()
    assert found.cramers_v == pytest.approx(0.5)


def test_lowest_hashes_hold_the_first_rows(spark):
    rows = spark.range(1000).withColumn("h", hash60(1, "id"))
    first = [r.id for r in rows.orderBy("h").limit(40).collect()]
    near = lowest_hashes(rows, "h", 40)
    assert near.count() < 200
    assert [r.id for r in near.orderBy("h").limit(40).collect()] == first


def test_totals_above_three_billion(spark):
    logs = spark.sql("SELECT 'u' msno, DATE'2016-01-01' + CAST(id AS INT) date, 4000000000 + id num_100 FROM range(3)")
    seen = spark.sql("SELECT 'u' msno, DATE'2016-02-01' observation_date")
    for monthly in (True, False):
        row = features.user_history_stats(seen, logs, monthly=monthly).first()
        assert (row.num_100_count, row.num_100_last, row.num_100_median) == (3, 4000000002, 4000000001.0)


def test_incidence_laws(spark, folder):
    rows = survival.cumulative_incidence(spark, folder).orderBy("is_auto_renew", "time").collect()
    last = {}
    for r in rows:
        assert 0.0 <= r.survival <= 1.0 and 0.0 <= r.incidence <= 1.0
        assert r.incidence == pytest.approx(1 - r.survival, abs=1e-9)
        if r.is_auto_renew in last:
            ps, pi = last[r.is_auto_renew]
            assert r.survival <= ps + 1e-12 and r.incidence >= pi - 1e-12
        last[r.is_auto_renew] = (r.survival, r.incidence)
    assert survival.survival_event_types(spark, folder).first()[0] <= 1


def test_convert_raw_tables_round_trip_and_schema_check(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    inputs = {t: os.path.join(folder, f"{t}.parquet") for t in ("transactions", "members_v3")}
    out = convert_raw_tables(spark, inputs, str(tmp_path / "raw"))
    counts = {r.table_name: r.row_count for r in out.collect()}
    for t, p in inputs.items():
        assert counts[t] == pd.read_parquet(p).shape[0]
        a = spark.read.parquet(p).exceptAll(spark.read.parquet(str(tmp_path / "raw" / f"{t}.parquet")))
        assert a.count() == 0
    bad = tmp_path / "bad.parquet"
    spark.read.parquet(inputs["transactions"]).drop("is_cancel").write.parquet(str(bad))
    with pytest.raises(SchemaMismatch):
        convert_raw_tables(spark, {"transactions": str(bad)}, str(tmp_path / "raw2"))


def test_csv_conversion_round_trip_and_bad_value(spark, data_dir, tmp_path):
    src = pd.read_parquet(os.path.join(data_dir, "odd", "transactions.parquet"))
    csv = tmp_path / "transactions.csv"
    for c in src.columns:
        if c != "msno":
            src[c] = src[c].astype("Int64")
    src.to_csv(csv, index=False)
    out = convert_raw_tables(spark, {"transactions": str(csv)}, str(tmp_path / "raw"), input_format="csv")
    assert out.first().row_count == len(src)
    back = spark.read.parquet(str(tmp_path / "raw" / "transactions.parquet"))
    assert back.exceptAll(spark.read.parquet(os.path.join(data_dir, "odd", "transactions.parquet"))).count() == 0
    # A made-up row with text in a numeric column.
    bad = tmp_path / "bad.csv"
    bad.write_text(csv.read_text().replace("\n", "\nmade-up-user,not_a_number,30,1,1,1,0,20160101,20160201\n", 1))
    with pytest.raises(Exception):
        convert_raw_tables(spark, {"transactions": str(bad)}, str(tmp_path / "raw3"), input_format="csv")


def test_feature_drift_covers_every_feature_and_row(spark, data_dir):
    from lapse.plans import features, observations

    folder = os.path.join(data_dir, "sf0.001")
    drift = features.feature_drift_by_month(spark, folder).collect()
    per_date = observations.observation_dates(spark, folder).collect()
    rows = {r.observation_date: r.rows for r in per_date}
    assert len(drift) == 18 * len(rows)
    for r in drift:
        assert r.rows == rows[r.observation_date] and 0 <= r.nulls <= r.rows
        if r.median is not None:
            assert r.q1 <= r.median <= r.q3
