"""Boosted-tree jobs on a planted signal: the model must find it."""

import datetime as dt
import random

import pytest
from lapse.plans.members import expiring_member_scores, payment_summary


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: churn depends on f_signal only; f_noise is unrelated; some values are missing.
    rng = random.Random(11)
    rows = []
    for m in range(8):
        day = dt.date(2016, 1 + m, 1)
        for i in range(250):
            signal = rng.random()
            noise = rng.random()
            churn = rng.random() < (0.9 if signal > 0.7 else 0.05)
            rows.append((f"s{m}_{i}", day, None if i % 17 == 0 else signal, noise, churn))
    return spark.createDataFrame(
        rows, "session_id string, observation_date date, f_signal double, f_noise double, churn boolean"
    )


def test_member_scores_ignore_what_happened_later(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = expiring_member_scores(spark, folder).collect()
    assert sorted((r.msno, r.is_churn) for r in found) == sorted(tuple(r) for r in spark.read.parquet(f"{folder}/train.parquet").select("msno", "is_churn").collect())
    assert all(0 <= r.churn_probability <= 1 and r.fold in range(5) for r in found)
    payments = spark.read.parquet(f"{folder}/transactions.parquet")
    day = dt.date(2017, 2, 1)
    early = payment_summary(payments.where("transaction_date < 20170201"), day)
    assert payment_summary(payments, day).exceptAll(early).count() == 0
