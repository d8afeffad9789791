"""Which members will not renew an expiring membership, from everything known beforehand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.dates import parse_yyyymmdd
from lapse.models.gbt import cross_fit
from lapse.plans.observations import load_members
from lapse.plans.sessions import load_valid_logs
from lapse.settings import MAX_SECONDS_PER_DAY
from lapse.sources.raw import read_raw

#: The labels are about memberships that expire in this month.
EXPIRY_MONTH = dt.date(2017, 2, 1)


def payment_summary(payments: DataFrame, day: dt.date) -> DataFrame:
    """Per user, how often and how they had paid before ``day``; ``payments`` are raw."""
    paid, expires = parse_yyyymmdd("transaction_date"), parse_yyyymmdd("membership_expire_date")
    rows = payments.withColumns({"_paid": paid, "_expires": expires}).where(F.col("_expires").isNotNull() & (F.col("_paid") < F.lit(day)))
    last = F.max(F.struct("_paid", "_expires", "payment_plan_days", "actual_amount_paid", "is_auto_renew", "is_cancel", "payment_method_id"))
    summary = rows.groupBy("msno").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("actual_amount_paid").alias("paid_in_all"),
        F.count_if(F.col("is_cancel") == 1).alias("cancellations"),
        F.min("_paid").alias("_first"),
        last.alias("_last"),
    )
    return summary.select(
        "msno", "payments", "paid_in_all", "cancellations",
        F.datediff(F.lit(day), "_first").alias("days_since_first_payment"),
        F.datediff(F.lit(day), "_last._paid").alias("days_since_last_payment"),
        F.datediff("_last._expires", F.lit(day)).alias("days_to_expiry"),
        "_last.payment_plan_days", "_last.actual_amount_paid", "_last.is_auto_renew", "_last.is_cancel", "_last.payment_method_id",
    )


def listening_summary(logs: DataFrame, day: dt.date) -> DataFrame:
    """Per user, how much they had listened before ``day``, in all and in the last 30 days."""
    rows = logs.where(F.col("date") < F.lit(day))
    recent = F.col("date") >= F.lit(day - dt.timedelta(days=30))
    seconds = F.when(F.col("total_secs").between(0, MAX_SECONDS_PER_DAY), F.col("total_secs"))
    return rows.groupBy("msno").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(recent).alias("recent_log_rows"),
        F.sum("num_100").alias("full_plays"),
        F.sum(F.when(recent, F.col("num_100"))).alias("recent_full_plays"),
        F.avg(seconds).alias("mean_seconds"),
        F.datediff(F.lit(day), F.max("date")).alias("days_since_last_log"),
    )


def expiring_member_scores(spark: SparkSession, folder: str, day: dt.date = EXPIRY_MONTH) -> DataFrame:
    """Each labelled user's probability of not renewing, from a model that never saw their label.

    Models use profile, payments and listening before ``day``; users without any of them stay.
    """
    table = read_raw(spark, folder, "train").select("msno", "is_churn")
    sources = (
        load_members(spark, folder).withColumn("days_registered", F.datediff(F.lit(day), "registration_init_time")).drop("registration_init_time"),
        payment_summary(read_raw(spark, folder, "transactions"), day),
        listening_summary(load_valid_logs(spark, folder), day),
    )
    for source in sources:
        table = table.join(source, "msno", "left")
    features = [c for c in table.columns if c not in ("msno", "is_churn")]
    return cross_fit(table, features, "is_churn", "msno").select("msno", "is_churn", "fold", "churn_probability")
