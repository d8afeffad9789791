"""Survival view of sessions: targets, cumulative incidence of churn, prediction.

A session is a survival record: churn is the event (code 1) and a session
still running at the end of study is censored (code 0); its duration is the
time.  Cumulative incidence is the Aalen-Johansen estimator per stratum:

    S(t_j)   = prod over event times t_i <= t_j of (1 - d_i / n_i)
    CIF(t_j) = sum over t_i <= t_j of S(t_(i-1)) * d_i / n_i

with ``n_i`` sessions at risk (duration >= t_i) and ``d_i`` events at t_i.
The estimate is built per (stratum, duration) with grouped aggregates; the
running sums and products run over the distinct durations of one stratum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.plans.observations import training_table
from lapse.plans.sessions import load_clean_transactions, load_sessions
from lapse.settings import DEFAULT_SETTINGS, StudySettings

PREDICTION_TIMES = (30.0, 90.0, 180.0, 365.0)

#: How a churned session ends: by a cancellation on its last payment day, or without one.
CHURN_CAUSES = ("cancelled", "lapsed")


def survival_records(sessions: DataFrame) -> DataFrame:
    """Positive-length sessions as (event, duration) with the packed target struct."""
    s = sessions.where(F.col("duration") > 0)
    event = F.when(F.col("churn"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    duration = F.col("duration").cast("double")
    return s.select(
        "msno",
        "session_id",
        event.alias("event"),
        duration.alias("duration"),
        F.struct((event != 0).alias("e"), duration.alias("t")).alias("target"),
        "is_auto_renew",
    )


def survival_targets(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Event code, duration and (e, t) target of every positive-length session."""
    return survival_records(load_sessions(spark, folder, settings)).drop("is_auto_renew")


def event_type_count(records: DataFrame, event: str = "event") -> DataFrame:
    """Number of distinct non-zero event codes (0 is censoring)."""
    return records.agg(F.count_distinct(F.when(F.col(event) != 0, F.col(event))).alias("n_event_types"))


def aalen_johansen(records: DataFrame, strata: Sequence[str] = ("is_auto_renew",)) -> DataFrame:
    """Survival and churn incidence at every event time of each stratum."""
    keys = list(strata)
    per_time = records.groupBy(*keys, F.col("duration").alias("time")).agg(
        F.count(F.lit(1)).alias("_leaving"), F.count_if(F.col("event") != 0).alias("events")
    )
    later_first = Window.partitionBy(*keys).orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    per_time = per_time.withColumn("at_risk", F.sum("_leaving").over(later_first).cast("bigint"))
    ev = per_time.where(F.col("events") > 0)
    factor = 1.0 - F.col("events") / F.col("at_risk")
    upto = Window.partitionBy(*keys).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumns(
        {
            "_zeros": F.sum((factor <= 0).cast("int")).over(upto),
            "_logs": F.sum(F.when(factor > 0, F.log(factor))).over(upto),
        }
    )
    ev = ev.withColumn("survival", F.when(F.col("_zeros") > 0, F.lit(0.0)).otherwise(F.exp(F.coalesce("_logs", F.lit(0.0)))))
    prev_s = F.coalesce(F.lag("survival").over(Window.partitionBy(*keys).orderBy("time")), F.lit(1.0))
    ev = ev.withColumn("_jump", prev_s * F.col("events") / F.col("at_risk"))
    ev = ev.withColumn("incidence", F.least(F.sum("_jump").over(upto), F.lit(1.0)))
    return ev.select(*keys, "time", "at_risk", F.col("events").cast("bigint").alias("events"), "survival", "incidence")


def competing_incidence(records: DataFrame, causes: Sequence[str], strata: Sequence[str] = ()) -> DataFrame:
    """Incidence of each cause over time, where any of them ends a record.

    ``records`` has ``duration`` and ``cause``, null for censored ones.  All causes
    share one survival curve, so at each time survival and incidences add up to 1.
    One row per stratum, event time and cause, also where that cause has no events.
    """
    keys = list(strata)
    ended = records.withColumn("event", F.col("cause").isNotNull().cast("int"))
    # The curve runs over distinct durations, at most one row per day of the study and stratum.
    curve = aalen_johansen(ended.withColumn("_all", F.lit(1)), ["_all", *keys])
    before = Window.partitionBy("_all", *keys).orderBy("time")
    curve = curve.withColumn("_free", F.coalesce(F.lag("survival").over(before), F.lit(1.0)))
    each = records.where("cause IS NOT NULL").groupBy(*keys, F.col("duration").alias("time")).pivot("cause", list(causes)).count()
    same = (F.col("c.time") == F.col("e.time")) if not keys else (F.col("c.time") == F.col("e.time")) & F.expr(
        " AND ".join(f"c.`{k}` <=> e.`{k}`" for k in keys)
    )
    joined = curve.alias("c").join(each.alias("e"), same)
    per_cause = F.explode(F.array(*[F.struct(F.lit(c).alias("cause"), F.coalesce(F.col(f"e.`{c}`"), F.lit(0)).alias("n")) for c in causes]))
    rows = joined.select("c.*", per_cause.alias("k"))
    upto = Window.partitionBy("_all", *keys, "k.cause").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    incidence = F.sum(F.col("_free") * F.col("k.n") / F.col("at_risk")).over(upto)
    return rows.select(*keys, "time", "k.cause", "at_risk", F.col("k.n").alias("events"), "survival", incidence.alias("incidence"))


def churn_causes(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Positive-length sessions as ``duration`` and ``cause`` of churn (null if they did not churn)."""
    cancelled = payments.where("is_cancel = 1").select("msno", F.col("transaction_date").alias("max_transaction_date"), F.lit(True).alias("_cancelled")).distinct()
    cause = F.when(F.col("churn"), F.when(F.col("_cancelled"), CHURN_CAUSES[0]).otherwise(CHURN_CAUSES[1]))
    joined = sessions.where(F.col("duration") > 0).join(cancelled, ["msno", "max_transaction_date"], "left")
    return joined.select(F.col("duration").cast("double").alias("duration"), cause.alias("cause"))


def incidence_by_churn_cause(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """How many subscribers had left by cancelling, and how many by letting membership lapse, over session time."""
    payments = load_clean_transactions(spark, folder, settings)
    return competing_incidence(churn_causes(load_sessions(spark, folder, settings), payments), CHURN_CAUSES)


def cumulative_incidence(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Churn incidence and survival over session time, by auto-renewal of the first payment."""
    return aalen_johansen(survival_records(load_sessions(spark, folder, settings)))


def time_grid(fitted: DataFrame, strata: Sequence[str] = ("is_auto_renew",)) -> DataFrame:
    """Distinct event times of a fitted incidence table, per stratum."""
    return fitted.select(*strata, "time").distinct()


def predict_incidence(
    fitted: DataFrame,
    rows: DataFrame,
    times: Sequence[float] = PREDICTION_TIMES,
    stratum: str = "is_auto_renew",
    keys: Sequence[str] = ("session_id", "observation_date"),
) -> DataFrame:
    """Per row and time: incidence of the row's stratum at its latest event time <= time (else 0)."""
    grid = F.array(*[F.lit(float(t)) for t in times])
    steps = (
        fitted.select(stratum, "time", "incidence")
        .select("*", F.explode(grid).alias("_at"))
        .where(F.col("time") <= F.col("_at"))
        .groupBy(stratum, "_at")
        .agg(F.max_by("incidence", "time").alias("_inc"))
        .withColumnRenamed(stratum, "_stratum")
    )
    expanded = rows.select(*keys, stratum, F.explode(grid).alias("time"))
    joined = expanded.join(
        steps,
        expanded[stratum].eqNullSafe(steps["_stratum"]) & (expanded["time"] == steps["_at"]),
        "left",
    )
    return joined.select(*keys, "time", F.coalesce("_inc", F.lit(0.0)).alias("incidence"))


def cumulative_incidence_predict(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Churn incidence at 30, 90, 180 and 365 days for every training row's stratum."""
    fitted = aalen_johansen(survival_records(load_sessions(spark, folder, settings)))
    return predict_incidence(fitted, training_table(spark, folder, settings))


def survival_event_types(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Number of event types other than censoring among the session survival targets."""
    return event_type_count(survival_records(load_sessions(spark, folder, settings)))


def incidence_time_grid(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct event times of the fitted cumulative-incidence table, per auto-renewal stratum."""
    return time_grid(aalen_johansen(survival_records(load_sessions(spark, folder, settings))))


def session_survival_by_plan(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Kaplan-Meier survival of positive-length sessions by plan length of the first payment.

    With one event type (churn) the Aalen-Johansen survival is the
    Kaplan-Meier estimate; one row per plan length and churn time.
    """
    s = load_sessions(spark, folder, settings).where(F.col("duration") > 0)
    records = s.select(
        "payment_plan_days",
        F.col("churn").cast("int").alias("event"),
        F.col("duration").cast("double").alias("duration"),
    )
    return aalen_johansen(records, ["payment_plan_days"]).select(
        "payment_plan_days", "time", "at_risk", "events", "survival"
    )
