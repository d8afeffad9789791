"""Survival models of sessions: what raises the risk of churn, and how well that ranks later sessions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.models.backtest import fold_cutoffs
from lapse.models.hazards import concordance, fit_hazards, risk_scores
from lapse.operators.observations import grid_observations
from lapse.plans.sessions import load_sessions
from lapse.settings import DEFAULT_SETTINGS, StudySettings

#: What is known of a session at its first payment.
HAZARD_FEATURES = (
    "session",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "is_cancel",
    "days_from_initial_start",
)


def churn_hazard_ratios(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """How each feature of a session's first payment raises or lowers the hazard of churn.

    One row per feature: the coefficient of the standardised feature, the factor by
    which one standard deviation multiplies the hazard, and the coefficient's standard error.
    """
    sessions = load_sessions(spark, folder, settings).where(F.col("duration") > 0)
    records = sessions.select(F.lit(0).alias("model"), F.col("duration").alias("time"), F.col("churn").alias("event"), *HAZARD_FEATURES)
    (model,) = fit_hazards(records, HAZARD_FEATURES)
    rows = [(f, float(b), math.exp(b), float(e)) for f, b, e in zip(model.features, model.coefficients, model.standard_errors)]
    return spark.createDataFrame(rows, "feature string, coefficient double, hazard_ratio double, standard_error double")


def hazard_backtest(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS, n_folds: int = 5) -> DataFrame:
    """Per fold of the expanding-window backtest: how well risks fitted before the cutoff rank later sessions.

    A fold learns from sessions that started before its cutoff, as they looked then:
    whoever had not churned by that day is censored there.
    """
    sessions = load_sessions(spark, folder, settings, reused=True).where(F.col("duration") > 0)
    cutoffs = fold_cutoffs(grid_observations(sessions), n_folds)
    schema = "fold long, cutoff date, n_train long, n_test long, pairs long, concordance double"
    if not cutoffs:
        return spark.createDataFrame([], schema)
    folds = F.explode(F.array(*[F.struct(F.lit(i).alias("model"), F.lit(c).alias("cutoff")) for i, c in enumerate(cutoffs)])).alias("fold")
    folded = sessions.select("*", folds).select("*", "fold.model", "fold.cutoff")
    before, over = F.col("session_start_date") < F.col("cutoff"), F.col("session_end_date") < F.col("cutoff")
    known = F.datediff(F.least("session_end_date", "cutoff"), "session_start_date")
    train = folded.where(before).select("model", known.alias("time"), (F.col("churn") & over).alias("event"), *HAZARD_FEATURES)
    models = fit_hazards(train, HAZARD_FEATURES, len(cutoffs))
    test = folded.where(~before).select("model", F.col("duration").alias("time"), F.col("churn").alias("event"), risk_scores(models).alias("risk"))
    sizes = folded.groupBy("model", "cutoff").agg(F.count_if(before).alias("n_train"), F.count_if(~before).alias("n_test"))
    found = sizes.join(concordance(test), "model", "left")
    return found.select(
        F.col("model").cast("long").alias("fold"), "cutoff", "n_train", "n_test", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "concordance"
    )
