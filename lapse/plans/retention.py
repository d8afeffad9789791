"""Who is still subscribed, month by month, among users who first subscribed together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.plans.sessions import load_sessions
from lapse.settings import DEFAULT_SETTINGS, StudySettings


def _month(day: Column) -> Column:
    """Months since year 0, so that consecutive months are consecutive numbers."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("long")


def retention_by_cohort(sessions: DataFrame, end: dt.date) -> DataFrame:
    """Cohort sizes and users still subscribed on each later first of a month before ``end``.

    A session covers the months whose first day lies in it.  Of overlapping sessions
    of a user, each only counts for the months that no earlier one covers.  What is
    left is counted where it starts and taken off where it ends, so no session is
    repeated per month.
    """
    s = sessions.where(F.col("duration") > 0)
    user = Window.partitionBy("msno")
    s = s.select(
        "msno",
        _month(F.min("session_start_date").over(user)).alias("cohort"),
        _month(F.date_add("session_start_date", -1)).alias("before"),
        _month(F.date_add("session_end_date", -1)).alias("last"),
    )
    # A session that starts on the 2nd or later covers the next month first.
    so_far = user.orderBy("before", "last").rowsBetween(Window.unboundedPreceding, -1)
    known = F.greatest("before", "cohort", F.coalesce(F.max("last").over(so_far), F.lit(0)))
    spans = s.select("cohort", (known + 1).alias("first"), "last").where("first <= last")
    steps = F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("month"), F.lit(-1).alias("change")))
    changes = spans.select("cohort", F.explode(steps).alias("s")).groupBy("cohort", "s.month").agg(F.sum("s.change").alias("change"))

    cohorts = s.groupBy("cohort").agg(F.count_distinct("msno").alias("cohort_users"))
    latest = _month(F.lit(end) - F.expr("INTERVAL 1 DAY"))
    months = cohorts.where(F.col("cohort") < latest).select("*", F.explode(F.sequence(F.col("cohort") + 1, latest)).alias("month"))
    running = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    counted = months.join(changes, ["cohort", "month"], "left").withColumn("retained_users", F.sum(F.coalesce("change", F.lit(0))).over(running))
    return counted.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_users",
        "retained_users",
        (F.col("retained_users") / F.col("cohort_users")).alias("retention"),
    )


def cohort_retention(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of each month's new subscribers who are subscribed in every later month."""
    return retention_by_cohort(load_sessions(spark, folder, settings), settings.end_of_study)
