"""Stream jobs over tables split into several files that arrive in shuffled order."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapse.operators.attribution import parse_logs
from lapse.plans import incremental, streams
from lapse.operators.sessions import clean_transactions, sessionize
from lapse.plans.incremental import incremental_sessions
from lapse.plans.sessions import load_sessions, sessionize_logs_job
from tests.fixtures import TX_SCHEMA
from lapse.sources.raw import read_raw
from lapse.streaming import jobs


def _split(data_dir, table, parts, folder):
    t = pq.read_table(os.path.join(data_dir, "odd", f"{table}.parquet"))
    n = t.num_rows
    # Reverse the row order so late and early rows arrive in unusual batches.
    t = t.take(list(range(n - 1, -1, -1)))
    step = -(-n // parts)
    os.mkdir(os.path.join(folder, f"{table}.parquet"))
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"{table}.parquet", f"part-{i:02d}.parquet"))


@pytest.fixture(scope="module")
def split_folder(data_dir):
    folder = tempfile.mkdtemp(prefix="lapse-stream-src-")
    _split(data_dir, "user_logs", 4, folder)
    _split(data_dir, "transactions", 3, folder)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_user_totals_equal_batch_aggregate(spark, split_folder, data_dir):
    got = jobs.stream_user_usage_totals(spark, split_folder, files_per_batch=1)
    logs = parse_logs(read_raw(spark, os.path.join(data_dir, "odd"), "user_logs")).valid
    want = logs.groupBy("msno").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.sum("num_100"), F.lit(0)).alias("num_100_total"),
        F.coalesce(F.sum("num_unq"), F.lit(0)).alias("num_unq_total"),
    )
    assert _rows(got) == _rows(want)
    # A restart finds no new input and leaves the result unchanged.
    assert _rows(jobs.stream_user_usage_totals(spark, split_folder)) == _rows(want)


def test_dedup_passes_each_distinct_row_once(spark, split_folder, data_dir):
    got = jobs.stream_log_dedup(spark, split_folder, files_per_batch=2)
    raw = read_raw(spark, os.path.join(data_dir, "odd"), "user_logs")
    assert got.count() == raw.distinct().count()
    assert _rows(got) == _rows(raw.distinct())


def test_latest_session_equals_batch_sessions(spark, split_folder, data_dir):
    got = jobs.stream_latest_session_per_user(spark, split_folder, files_per_batch=1)
    s = load_sessions(spark, os.path.join(data_dir, "odd"))
    want = jobs.latest_sessions(s)
    assert _rows(got) == _rows(want)


def test_attributed_logs_of_a_folder_table_equal_the_batch_job(spark, split_folder, data_dir):
    got = streams.stream_attribute_logs(spark, split_folder)
    want = sessionize_logs_job(spark, os.path.join(data_dir, "odd"))
    assert got.count() > 0
    assert _rows(got) == _rows(want.select(*got.columns))


def test_single_files_stream_too(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    assert jobs.stream_log_dedup(spark, folder).count() == read_raw(spark, folder, "user_logs").distinct().count()


def test_late_payments_of_a_merged_month_reach_the_sessions(spark, data_dir):
    payments = read_raw(spark, os.path.join(data_dir, "odd"), "transactions")
    late = payments.where("msno IS NOT NULL").limit(1).withColumn("msno", F.lit("a late user"))
    late = late.withColumns({"transaction_date": F.lit(20160110), "membership_expire_date": F.lit(20160210)})
    root = tempfile.mkdtemp(prefix="lapse-incremental-")
    before = incremental_sessions(spark, payments, root).count()
    after = incremental_sessions(spark, payments.unionByName(late), root)
    assert after.where("msno = 'a late user'").count() == 1
    assert after.count() == before + 1


def test_withdrawn_payments_leave_the_sessions(spark):
    months = [("a", 20160101, 20160201), ("a", 20160201, 20160301), ("a", 20160301, 20160401), ("b", 20160115, 20160215)]
    row = lambda m, day, end: (m, 41, 30, 100, 100, 1, 0, day, end)
    table = lambda rows: spark.createDataFrame([row(*r) for r in rows], TX_SCHEMA)
    root = tempfile.mkdtemp(prefix="lapse-incremental-")
    # A payment is added and taken back, a month vanishes, and all of it returns.
    for rows in (months, [*months, ("late", 20160210, 20160310)], months, months[:1] + months[2:], months[:2], months):
        found = incremental_sessions(spark, table(rows), root)
        want = sessionize(clean_transactions(table(rows)).kept).select(*found.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def test_a_month_is_merged_without_reading_the_others(spark, data_dir, monkeypatch):
    payments = read_raw(spark, os.path.join(data_dir, "odd"), "transactions")
    read, merge = [], incremental.merge_batch

    def note_files(spark, raw_batch, *rest):
        read.append(set(raw_batch.inputFiles()))
        return merge(spark, raw_batch, *rest)

    monkeypatch.setattr(incremental, "merge_batch", note_files)
    incremental_sessions(spark, payments.where("transaction_date < 20150400"), tempfile.mkdtemp(prefix="lapse-incremental-"))
    assert len(read) > 1 and all(read)
    assert sum(map(len, read)) == len(set.union(*read))
