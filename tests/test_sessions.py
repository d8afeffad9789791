import datetime as dt

from pyspark.sql import functions as F

from lapse.functions.dates import parse_yyyymmdd
from lapse.operators.sessions import churn_flags, clean_transactions, sessionize
from tests.fixtures import transactions

D = dt.date


def by_id(rows, key="session_id"):
    return {r[key]: r for r in rows}


def test_parse_rejects_impossible_days(spark):
    df = spark.createDataFrame([(20160230,), (20161301,), (2016011,), (201601011,), (0,), (None,), (20160229,)], "d bigint")
    got = [r[0] for r in df.select(parse_yyyymmdd("d")).collect()]
    assert got == [None, None, None, None, None, None, D(2016, 2, 29)]


def test_clean_drops_and_quarantines(spark):
    tx = transactions(spark).union(
        spark.createDataFrame([("g", 99, 30, 1, 1, 1, 0, 20161301, 20170101)], transactions(spark).schema)
    )
    kept, quarantined = clean_transactions(tx)
    ids = sorted(r.payment_method_id for r in kept.collect())
    assert 8 not in ids and 9 not in ids  # expiry on the floor; expiry before payment
    assert [r.payment_method_id for r in quarantined.collect()] == [99]
    assert kept.count() + quarantined.count() + 2 == tx.count()


def test_golden_sessions(spark):
    s = by_id(sessionize(clean_transactions(transactions(spark)).kept).collect())
    expected = {
        # session_id: first tx, start, end, churn, duration, days_between_subs, days_from_initial_start, prev expiry, dwm
        "a_0": (1, D(2016, 1, 1), D(2016, 4, 30), True, 120, None, 0, None, 30),
        "a_1": (3, D(2016, 5, 1), D(2016, 6, 30), True, 60, 1, 121, D(2016, 3, 31), 274),
        "b_0": (4, D(2017, 1, 15), D(2017, 3, 1), False, 45, None, 0, None, 14),
        "c_0": (5, D(2016, 1, 1), D(2017, 1, 30), True, 395, None, 0, None, -334),
        "c_1": (7, D(2016, 6, 1), D(2016, 7, 31), True, 60, -243, 152, D(2016, 2, 1), 243),
        "e_0": (10, D(2017, 3, 1), D(2017, 3, 1), False, 0, None, 0, None, -31),
        "f_0": (12, D(2016, 1, 1), D(2016, 8, 9), True, 221, None, 0, None, 0),
    }
    assert set(s) == set(expected)
    for sid, (tx, start, end, churn, dur, gap, init, prev, dwm) in expected.items():
        r = s[sid]
        got = (r.payment_method_id, r.session_start_date, r.session_end_date, r.churn, r.duration,
               r.days_between_subs, r.days_from_initial_start, r.prev_expire_date, r.days_without_membership)
        assert got == (tx, start, end, churn, dur, gap, init, prev, dwm), sid


def test_exact_threshold_is_not_churn(spark):
    flags = churn_flags(clean_transactions(transactions(spark)).kept)
    rows = {r.payment_method_id: r for r in flags.collect()}
    assert rows[1].days_without_membership == 30 and rows[1].churn is False
    assert rows[2].days_without_membership == 31 and rows[2].churn is True
    assert rows[3].session == 1


def test_copies_of_the_last_payment_of_a_day(spark):
    # Three identical payments on one day: only one of them looks ahead to the next day.
    rows = [(1, "u", 20160101, 20160110)] * 3 + [(2, "u", 20160301, 20160330)]
    flags = churn_flags(clean_transactions(transactions(spark, rows)).kept).collect()
    day = [r for r in flags if r.transaction_date == D(2016, 1, 1)]
    assert sorted(r.next for r in day) == [D(2016, 1, 1), D(2016, 1, 1), D(2016, 3, 1)]
    assert sum(r.churn for r in day) == 1
    s = sessionize(clean_transactions(transactions(spark, rows)).kept).collect()
    assert len(s) == 2


def test_result_ignores_input_order_and_partitions(spark):
    tx = clean_transactions(transactions(spark)).kept
    a = sorted(map(tuple, sessionize(tx).collect()))
    b = sorted(map(tuple, sessionize(tx.repartition(5).orderBy(F.rand(7))).collect()))
    assert a == b
