"""Point-in-time feature jobs.

Features of an observation only use usage logs dated strictly before it.
The main table keys history on ``session_id`` (history restarts with each
session); the user-level statistics key on ``msno`` across sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.operators.asof import asof_backward
from lapse.operators.attribution import SHARE
from lapse.operators.temporal import point_in_time, running_point_in_time
from lapse.plans.observations import labelled_grid, labelled_uniform
from lapse.plans.sessions import load_attributed_logs, load_clean_transactions, load_sessions, load_valid_logs, log_spread
from lapse.settings import DEFAULT_SETTINGS, LOG_COUNT_COLUMNS, StudySettings, job_dir

FEATURE_OPERATIONS = ("sum", "mean", "ewm")
HALF_LIFE_DAYS = 3.0


def feature_names(columns=LOG_COUNT_COLUMNS, operations=FEATURE_OPERATIONS) -> list[str]:
    """Names of the temporal features, ordered by operation then column."""
    return [f"{c}_{'3d' if op == 'ewm' else op}" for op in operations for c in columns]


def session_features(
    observations: DataFrame,
    attributed_logs: DataFrame,
    columns=LOG_COUNT_COLUMNS,
    operations=FEATURE_OPERATIONS,
    half_lives=(HALF_LIFE_DAYS,),
    ewm_suffixes=None,
    tasks: int | None = None,
    monthly: bool = False,
) -> DataFrame:
    """Observation rows plus sums, means and decayed means of their session's earlier logs.

    Logs that say to which share of their user's logs they belong are totalled by day where they are,
    and with ``monthly``, for observations that all fall on the first of a month, by month.
    """
    logs = attributed_logs.where(F.col("session_id").isNotNull())
    return running_point_in_time(
        observations,
        logs,
        key="session_id",
        main_date="observation_date",
        aux_date="date",
        columns=list(columns),
        operations=list(operations),
        half_lives=list(half_lives),
        ewm_suffixes=ewm_suffixes,
        aux_parts=(SHARE,) if SHARE in logs.columns else (),
        tasks=tasks,
        monthly=monthly,
    )


def temporal_feature_table(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """The 18 usage features of every labelled monthly observation."""
    sessions = load_sessions(spark, folder, settings, reused=True)
    grid = labelled_grid(sessions, settings).select("msno", "session_id", "observation_date", "churn")
    spread = log_spread(spark, folder)
    logs = load_attributed_logs(spark, folder, settings, sessions, spread)
    return session_features(grid, logs, tasks=spread.tasks, monthly=True)


def decayed_usage_multi_half_life(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Decayed means of full plays and distinct songs at half-lives of 1, 7 and 30 days."""
    sessions = load_sessions(spark, folder, settings, reused=True)
    grid = labelled_grid(sessions, settings).select("msno", "session_id", "observation_date")
    spread = log_spread(spark, folder)
    logs = load_attributed_logs(spark, folder, settings, sessions, spread)
    out = session_features(grid, logs, ("num_100", "num_unq"), ("ewm",), (1.0, 7.0, 30.0), tasks=spread.tasks, monthly=True)
    return out.select(
        "msno", "session_id", "observation_date",
        "num_100_1d", "num_100_7d", "num_100_30d", "num_unq_1d", "num_unq_7d", "num_unq_30d",
    )


def uniform_observation_features(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Usage features of uniformly sampled observations, one row per draw."""
    sessions = load_sessions(spark, folder, settings, reused=True)
    obs = labelled_uniform(sessions, settings).select("session_id", "draw", "observation_date", "churn")
    spread = log_spread(spark, folder)
    logs = load_attributed_logs(spark, folder, settings, sessions, spread)
    out = session_features(obs, logs, ("num_100", "num_unq"), tasks=spread.tasks)
    return out.select(
        "session_id", "draw", "observation_date", "churn",
        "num_100_sum", "num_100_mean", "num_100_3d", "num_unq_sum", "num_unq_mean", "num_unq_3d",
    )


def user_history_stats(observations: DataFrame, logs: DataFrame, column: str = "num_100", monthly: bool = False) -> DataFrame:
    """Named statistics of a user's whole log history before each observation.

    Logs are first reduced to one row per (user, day, value) with its number
    of copies.  One window per user then carries the counts of the values forward
    in time, so observations are never paired with the rows of their history.
    With ``monthly``, for observations that all fall on the first of a month,
    it is one row per distinct value and month.
    """
    period = F.trunc("date", "month") if monthly else F.col("date")
    day_number = lambda c: F.datediff(c, F.lit("1970-01-01").cast("date"))
    v, f = F.col("_v"), F.col("_f")
    daily = logs.where(F.col("msno").isNotNull() & F.col("date").isNotNull())
    daily = daily.groupBy("msno", day_number(period).alias("_day"), F.col(column).alias("_v"))
    daily = daily.agg(F.count(F.lit(1)).alias("_f"), day_number(F.max("date")).alias("_last"))
    rows = observations.withColumn("_day", day_number("observation_date")).unionByName(daily, allowMissingColumns=True)

    earlier = Window.partitionBy("msno").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "_len": F.sum(f).over(earlier),
        "_n": F.sum(F.when(v.isNotNull(), f)).over(earlier),
        "_s1": F.sum(v.cast("double") * f).over(earlier),
        "_s2": F.sum(v.cast("double") * v * f).over(earlier),
        "_distinct": F.size(F.collect_set(v).over(earlier)),
        "_min": F.min(v).over(earlier),
        "_max": F.max(v).over(earlier),
        "_median": F.percentile(v, F.lit(0.5), f).over(earlier),
        "_latest": F.max(F.when(f.isNotNull(), F.struct("_last", "_v"))).over(earlier),
    })
    n, s1 = F.col("_n"), F.col("_s1")
    # Cancellation can leave a tiny negative variance; clamp it (and keep null under two values).
    raw_var = (F.col("_s2") - s1 * s1 / n) / (n - 1)
    var = F.when(n >= 2, F.when(raw_var < 0, F.lit(0.0)).otherwise(raw_var))
    nulls = F.col("_len") - F.coalesce(n, F.lit(0))
    stats = {
        "count": F.coalesce(n, F.lit(0)).cast("bigint"),
        "len": F.col("_len").cast("bigint"),
        "null_count": nulls.cast("bigint"),
        "n_unique": (F.col("_distinct") + (nulls > 0).cast("int")).cast("bigint"),
        "min": F.col("_min"),
        "max": F.col("_max"),
        "median": F.col("_median").cast("double"),
        "std": F.sqrt(var),
        "var": var,
        "last": F.col("_latest._v"),
    }
    seen = F.col("_day").isNotNull() & (F.col("_len") > 0)
    return rows.where(f.isNull()).select(
        *observations.columns, *[F.when(seen, e).alias(f"{column}_{name}") for name, e in stats.items()]
    )


def point_in_time_user_stats(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Statistics of each user's full-play counts before every labelled observation."""
    grid = labelled_grid(load_sessions(spark, folder, settings), settings).select("msno", "session_id", "observation_date")
    return user_history_stats(grid, load_valid_logs(spark, folder), monthly=True)


def payment_history_features(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """What a user had paid before each labelled observation, in any session.

    Totals, medians, the first and last day's values and a mean that fades with a
    half-life of 30 days, for plan length, amount and cancellation.
    """
    grid = labelled_grid(load_sessions(spark, folder, settings), settings).select("msno", "session_id", "observation_date", "churn")
    return point_in_time(
        grid,
        load_clean_transactions(spark, folder, settings),
        key="msno",
        main_date="observation_date",
        aux_date="transaction_date",
        columns=("payment_plan_days", "actual_amount_paid", "is_cancel"),
        operations=("sum", "median", "first", "last", "ewm"),
        half_lives=(30.0,),
    )


def last_log_before_observation(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """The user's latest listening day strictly before each observation and its gap."""
    grid = labelled_grid(load_sessions(spark, folder, settings), settings).select("msno", "session_id", "observation_date")
    days = load_valid_logs(spark, folder).groupBy("msno", "date").agg(F.max("num_100").alias("last_num_100"))
    # A log strictly before day d is a log at or before d - 1.
    probe = grid.withColumn("_probe", F.date_sub("observation_date", 1))
    m = asof_backward(
        probe, days, by="msno", left_time="_probe", right_time="date",
        payload=["last_num_100"], bucket="month",
    )
    return m.select(
        "msno",
        "session_id",
        "observation_date",
        F.col("_match.date").alias("last_log_date"),
        F.datediff("observation_date", F.col("_match.date")).cast("bigint").alias("days_since_last_log"),
        F.col("_match.last_num_100").alias("last_num_100"),
    )


def temporal_list_aggregates(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """List-valued point-in-time aggregates exploded into one row per element.

    For each observation, the aggregate is the list of distinct full-play
    counts seen in the session before it, sorted, together with each value's
    share of the history rows; both lists are exploded in step, so an
    observation yields one row per distinct earlier value (and one row of
    nulls without history).
    """
    sessions = load_sessions(spark, folder, settings, reused=True)
    grid = labelled_grid(sessions, settings).select("msno", "session_id", "observation_date")
    spread = log_spread(spark, folder)
    logs = load_attributed_logs(spark, folder, settings, sessions, spread)
    # Observations fall on the first of a month, so it is enough to know the month of a value.
    monthly = (
        logs.where(F.col("session_id").isNotNull() & F.col("num_100").isNotNull())
        .groupBy(SHARE, "session_id", F.trunc("date", "month").alias("month"), "num_100")
        .agg(F.count(F.lit(1)).alias("_f"))
        .select("session_id", "month", "num_100", "_f")
    )
    if spread.tasks:
        # Every value is paired with all later observations of its session, so a task gets fewer of them.
        monthly = monthly.repartition(4 * spread.tasks, "session_id")
    hist = (
        grid.select("session_id", "observation_date")
        .distinct()
        .join(monthly, "session_id")
        .where(F.col("month") < F.col("observation_date"))
        .groupBy("session_id", "observation_date", "num_100")
        .agg(F.sum("_f").alias("_f"))
        .groupBy("session_id", "observation_date")
        .agg(F.sort_array(F.collect_list(F.struct("num_100", "_f"))).alias("_l"), F.sum("_f").alias("_tot"))
        .select(
            "session_id",
            "observation_date",
            F.col("_l.num_100").alias("num_100_values"),
            F.transform("_l", lambda x: x["_f"] / F.col("_tot")).alias("num_100_shares"),
        )
    )
    out = grid.join(hist, ["session_id", "observation_date"], "left")
    return out.select(
        "msno",
        "session_id",
        "observation_date",
        F.inline_outer(F.arrays_zip("num_100_values", "num_100_shares")),
    ).withColumnsRenamed({"num_100_values": "num_100_value", "num_100_shares": "num_100_share"})


def refresh_features(
    spark: SparkSession,
    folder: str,
    table: str,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the newest month's observation features to a feature table; return them as stored.

    The feature table is a Parquet dataset partitioned by ``observation_date``.
    Only the newest date, and dates that the table does not have yet, are computed and
    written (dynamic partition overwrite).  Earlier months are left untouched,
    and a rerun for the same month rewrites identical rows.
    """
    sessions = load_sessions(spark, folder, settings, reused=True)
    grid = labelled_grid(sessions, settings).select("msno", "session_id", "observation_date", "churn")
    dates = {r[0] for r in grid.select("observation_date").distinct().collect()}
    stored = spark.read.parquet(table) if _has_partitions(spark, table, "observation_date") else None
    if not dates:
        return grid.limit(0) if stored is None else stored.limit(0)
    newest = max(dates)
    if stored is not None:
        dates -= {r[0] for r in stored.select("observation_date").distinct().collect()}
    rows = grid.where(F.col("observation_date").isin(sorted(dates | {newest})))
    # Only logs of sessions observed on these dates can contribute.
    observed = rows.select("session_id", F.lit(True).alias("observed")).distinct()
    spread = log_spread(spark, folder)
    logs = load_attributed_logs(spark, folder, settings, sessions.join(observed, "session_id", "left"), spread, ("observed",))
    feats = session_features(rows, logs.where(F.col("observed") & (F.col("date") < F.lit(newest))), tasks=spread.tasks, monthly=True)
    feats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("observation_date").parquet(table)
    return spark.read.parquet(table).where(F.col("observation_date") == F.lit(newest))


def _has_partitions(spark: SparkSession, table: str, column: str) -> bool:
    """Whether a partitioned table holds any rows; a write that was stopped leaves a folder without any."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/{column}=*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


def monthly_feature_refresh(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the newest month to the stored feature table, which the first run builds as a whole."""
    out = refresh_features(spark, folder, job_dir(spark, "temporal_features", folder), settings)
    return out.select(
        "session_id", "observation_date",
        "num_100_sum", "num_100_mean", "num_100_3d", "num_unq_sum", "num_unq_mean", "num_unq_3d",
    )


def feature_drift_by_month(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per observation month and usage feature: rows, nulls, mean and approximate quartiles.

    Shows how the 18 point-in-time features shift between the months that
    backtest folds train and test on.  One row per (observation_date, feature).
    """
    table = temporal_feature_table(spark, folder, settings)
    names = feature_names()
    long = table.select(
        "observation_date",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])
        ).alias("f"),
    ).select("observation_date", "f.feature", "f.value")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], 10_000)
    return long.groupBy("observation_date", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"),
        q.alias("_q"),
    ).select(
        "observation_date",
        "feature",
        "rows",
        "nulls",
        "mean",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
