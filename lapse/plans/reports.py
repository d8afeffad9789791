"""Reports over sessions and usage: totals, coverage, activity, churn rates.

All aggregates are grouped aggregates (partially aggregated before the
shuffle); distinct counts are computed as two grouped steps so that a key
with a very large share of rows is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.functions.dates import month_start
from lapse.functions.hashing import hash60
from lapse.operators.attribution import SHARE, attribute_logs
from lapse.plans.observations import load_members
from lapse.plans.sessions import load_attributed_logs, load_sessions, load_valid_logs
from lapse.settings import DEFAULT_SETTINGS, MAX_SECONDS_PER_DAY, StudySettings
from lapse.sources.raw import read_raw

COUNT_COLUMNS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")


def plausible_secs(c: str = "total_secs"):
    """Seconds listened when within one day (0 to 86,400 inclusive), else null."""
    return F.when(F.col(c).between(0, MAX_SECONDS_PER_DAY), F.col(c))


def session_usage(sessions: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per session: attributed rows, active days, first/last day and usage sums."""
    logs = attributed.where(F.col("session_id").isNotNull())
    # Logs that name their share of the user's logs are partitioned by it, and are totalled by day where they are.
    parts = ("msno", SHARE) if SHARE in logs.columns else ()
    per_day = logs.groupBy("session_id", "date", *parts).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
        F.sum(plausible_secs()).alias("_secs"),
    )
    per_session = per_day.groupBy("session_id").agg(
        F.sum("_rows").alias("log_rows"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("date").alias("first_log_date"),
        F.max("date").alias("last_log_date"),
        *[F.sum(c).alias(f"{c}_sum") for c in COUNT_COLUMNS],
        F.sum("_secs").alias("total_secs_sum"),
    )
    out = sessions.select("session_id", "msno").join(per_session, "session_id", "left")
    return out.select(
        "session_id",
        "msno",
        F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        "first_log_date",
        "last_log_date",
        *[F.coalesce(f"{c}_sum", F.lit(0)).cast("bigint").alias(f"{c}_sum") for c in COUNT_COLUMNS],
        F.coalesce("total_secs_sum", F.lit(0.0)).alias("total_secs_sum"),
    )


def session_usage_totals(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Listening totals per subscription session, sessions without logs included."""
    sessions = load_sessions(spark, folder, settings, reused=True)
    return session_usage(sessions, load_attributed_logs(spark, folder, settings, sessions))


def log_coverage_by_user(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per user: logs before the first session, within their session, after it ended."""
    sessions = load_sessions(spark, folder, settings, reused=True)
    logs = attribute_logs(load_valid_logs(spark, folder), sessions, extra_columns=("session_end_date",))
    sid, d, end = F.col("session_id"), F.col("date"), F.col("session_end_date")
    return logs.groupBy("msno").agg(
        F.count_if(sid.isNull()).alias("logs_before_first_session"),
        F.count_if(sid.isNotNull() & (d <= end)).alias("logs_in_session"),
        F.count_if(sid.isNotNull() & (d > end)).alias("logs_after_session_end"),
    )


def daily_activity(logs: DataFrame) -> DataFrame:
    """Per day: distinct users, rows, full plays and plausible seconds."""
    per_user = logs.groupBy("date", "msno").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("num_100").alias("_plays"),
        F.sum(plausible_secs()).alias("_secs"),
    )
    return per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("_rows").cast("bigint").alias("log_rows"),
        F.coalesce(F.sum("_plays"), F.lit(0)).cast("bigint").alias("plays_full"),
        F.coalesce(F.sum("_secs"), F.lit(0.0)).alias("secs"),
    )


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners, rows, full plays and seconds per calendar day."""
    return daily_activity(load_valid_logs(spark, folder))


def activity_bins(logs: DataFrame, sessions: DataFrame, width_days: int = 3) -> DataFrame:
    """Per subscriber with two or more rows: usage in consecutive bins from the first log day.

    Subscribers have at least one session.  They are looked up by day totals, of which
    even an account with a large part of all logs has only one a day.
    """
    days = logs.groupBy("msno", "date").agg(F.sum("num_unq").alias("_unq"), F.count(F.lit(1)).alias("_rows"))
    days = days.join(sessions.select("msno").distinct(), "msno", "left_semi")
    user = Window.partitionBy("msno")
    days = days.withColumns({"_first": F.min("date").over(user), "_n": F.sum("_rows").over(user)}).where(F.col("_n") >= 2)
    bin_number = F.floor(F.datediff("date", "_first") / F.lit(width_days))
    out = days.groupBy("msno", "_first", bin_number.alias("_bin")).agg(
        F.coalesce(F.sum("_unq"), F.lit(0)).cast("bigint").alias("num_unq_sum"),
        F.sum("_rows").alias("log_rows"),
    )
    return out.select(
        "msno",
        F.date_add("_first", (F.col("_bin") * width_days).cast("int")).alias("bin_start"),
        "num_unq_sum",
        "log_rows",
    )


def activity_histogram(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct-song listening per user in 3-day bins from the user's first log."""
    return activity_bins(load_valid_logs(spark, folder), load_sessions(spark, folder, settings))


def session_overlay(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each 3-day activity bin with every session of the user it overlaps (or nulls)."""
    sessions = load_sessions(spark, folder, settings, reused=True)
    bins = activity_bins(load_valid_logs(spark, folder), sessions)
    s = sessions.select(
        F.col("msno").alias("_smsno"), "session_id", "session_start_date", "session_end_date", "churn"
    )
    cond = (
        (F.col("msno") == F.col("_smsno"))
        & (F.col("bin_start") <= F.col("session_end_date"))
        & (F.date_add("bin_start", 2) >= F.col("session_start_date"))
    )
    return bins.join(s, cond, "left").select("msno", "bin_start", "num_unq_sum", "session_id", "churn")


def sample_session_users(
    spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS, n: int = 20, seed: int = 0
) -> DataFrame:
    """Users of ``n`` seeded session draws (likelier with more sessions) that have logs."""
    sessions = load_sessions(spark, folder, settings)
    drawn = (
        sessions.select("msno", "session_id", hash60(seed, "session_id").alias("_h"))
        .orderBy("_h", "session_id")
        .limit(n)
    )
    users = drawn.groupBy("msno").agg(F.count(F.lit(1)).alias("draws"))
    # At most n users: the logs are filtered where they are read.
    logs = read_raw(spark, folder, "user_logs").select("msno")
    with_logs = logs.join(F.broadcast(users.select("msno")), "msno", "left_semi").distinct()
    return users.join(with_logs, "msno")


def user_session_summary(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sessions, churned sessions, first start, last end and subscribed days per user."""
    s = load_sessions(spark, folder, settings)
    return s.groupBy("msno").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if("churn").alias("n_churned"),
        F.min("session_start_date").alias("first_session_start"),
        F.max("session_end_date").alias("last_session_end"),
        F.sum("duration").cast("bigint").alias("subscribed_days"),
        F.max_by("churn", "session").alias("last_session_churned"),
    )


def _rates(df: DataFrame, keys, count_name: str = "sessions") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if("churn").alias("churned"),
        F.avg("duration").alias("mean_duration"),
    ).withColumn("churn_rate", F.col("churned") / F.col(count_name))


def monthly_churn_rate(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sessions ending per calendar month, churned among them, rate and mean length."""
    s = load_sessions(spark, folder, settings).where(F.col("duration") > 0)
    out = _rates(s.withColumn("month", month_start("session_end_date")), ["month"], "sessions_ending")
    return out.select("month", "sessions_ending", "churned", "churn_rate", "mean_duration")


def plan_churn_rates(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Churn rate and mean session length by plan length and auto-renewal of the first payment."""
    s = load_sessions(spark, folder, settings).where(F.col("duration") > 0)
    out = _rates(s, ["payment_plan_days", "is_auto_renew"])
    return out.select("payment_plan_days", "is_auto_renew", "sessions", "churned", "churn_rate", "mean_duration")


def churn_by_registration_channel(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sessions, churned sessions and churn rate per member registration channel."""
    s = load_sessions(spark, folder, settings).where(F.col("duration") > 0)
    m = load_members(spark, folder).select("msno", "registered_via")
    out = s.join(m, "msno", "left").groupBy("registered_via").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("churn").alias("churned")
    )
    return out.withColumn("churn_rate", F.col("churned") / F.col("sessions"))


def session_gap_histogram(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Days between consecutive sessions of a user in 30-day bins (negative when overlapping)."""
    s = load_sessions(spark, folder, settings).where(F.col("days_between_subs").isNotNull())
    b = (F.floor(F.col("days_between_subs") / F.lit(30)) * 30).cast("bigint")
    return s.groupBy(b.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("churn").alias("churned")
    )


def approx_monthly_active_users(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct listeners per month (about 1% standard error)."""
    logs = load_valid_logs(spark, folder)
    return logs.groupBy(month_start("date").alias("month")).agg(
        F.approx_count_distinct("msno", relative_sd).cast("double").alias("active_users")
    )


def approx_usage_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of daily full plays per month (rank error 1/accuracy)."""
    logs = load_valid_logs(spark, folder).where(F.col("num_100").isNotNull())
    q = F.percentile_approx("num_100", [0.5, 0.9, 0.99], accuracy)
    out = logs.groupBy(month_start("date").alias("month")).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(
        "month",
        "rows",
        F.col("_q")[0].alias("p50_num_100"),
        F.col("_q")[1].alias("p90_num_100"),
        F.col("_q")[2].alias("p99_num_100"),
    )


def approx_heavy_listeners(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the most full plays, with their play totals.

    Per-user totals are a grouped sum (combined on the map side) followed by a
    distributed top-k, which is exact and cheaper than a heavy-hitter sketch.
    """
    logs = read_raw(spark, folder, "user_logs")
    totals = logs.groupBy("msno").agg(F.coalesce(F.sum("num_100"), F.lit(0)).cast("double").alias("plays_estimate"))
    return totals.orderBy(F.desc("plays_estimate"), "msno").limit(k)


def approx_session_duration_quantiles(
    spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile session length by auto-renewal of the first payment."""
    s = load_sessions(spark, folder, settings).where(F.col("duration") > 0)
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    out = s.groupBy("is_auto_renew").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return out.select(
        "is_auto_renew", "sessions", F.col("_q")[0].alias("p50_duration"), F.col("_q")[1].alias("p90_duration")
    )
