"""Expanding-window backtests of churn scores over time-ordered folds.

The cutoffs are the distinct observation dates just before the latest one
(five by default): fold ``i`` trains on rows dated on or before its cutoff and
tests on every later row.  The only values brought to the Spark driver are the
distinct observation dates (one per month) and fitted models.

Instead of filtering the table once per fold, each row is expanded into the
folds it belongs to (at most one row per fold), so counts, prevalences and
metrics of all folds are computed in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.models.metrics import METRICS, binary_metrics


def fold_cutoffs(table: DataFrame, n_folds: int = 5, date_column: str = "observation_date") -> list[dt.date]:
    """The ``n_folds`` distinct dates immediately before the latest one, ascending."""
    dates = sorted(r[0] for r in table.select(date_column).where(F.col(date_column).isNotNull()).distinct().collect())
    return dates[-(n_folds + 1) : -1] if len(dates) > 1 else []


def _cutoff_array(cutoffs: Sequence[dt.date]) -> Column:
    return F.array(*[F.struct(F.lit(i).cast("bigint").alias("fold"), F.lit(c).alias("cutoff")) for i, c in enumerate(cutoffs)])


def assign_folds(table: DataFrame, cutoffs: Sequence[dt.date], date_column: str = "observation_date") -> DataFrame:
    """Each row once per fold, with ``fold``, ``cutoff`` and ``is_train``."""
    if not cutoffs:
        return table.select("*", F.lit(None).cast("bigint").alias("fold"), F.lit(None).cast("date").alias("cutoff"),
                            F.lit(None).cast("boolean").alias("is_train")).limit(0)
    out = table.select("*", F.explode(_cutoff_array(cutoffs)).alias("_f"))
    return out.select(
        *table.columns,
        F.col("_f.fold").alias("fold"),
        F.col("_f.cutoff").alias("cutoff"),
        (F.col(date_column) <= F.col("_f.cutoff")).alias("is_train"),
    )


def fold_sizes(folded: DataFrame, label: str = "churn") -> DataFrame:
    """Per fold: cutoff, training and test sizes and their positive labels."""
    return folded.groupBy("fold", "cutoff").agg(
        F.count_if("is_train").alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
        F.count_if(F.col("is_train") & F.col(label)).alias("train_positives"),
        F.count_if(~F.col("is_train") & F.col(label)).alias("test_positives"),
    )


def backtest_folds(table: DataFrame, n_folds: int = 5, label: str = "churn") -> DataFrame:
    """Fold plan: cutoff, sizes and positives of every fold."""
    return fold_sizes(assign_folds(table, fold_cutoffs(table, n_folds)), label).orderBy("fold")


def _score_and_report(folded: DataFrame, scored_test: DataFrame, label: str, extra: Sequence[str] = ()) -> DataFrame:
    sizes = fold_sizes(folded, label)
    metrics = binary_metrics(scored_test.withColumn("label", F.col(label).cast("int")), ["fold"])
    out = sizes.join(metrics, "fold", "left")
    return out.select("fold", "cutoff", "n_train", "n_test", *extra, *METRICS).orderBy("fold")


def baseline_backtest(table: DataFrame, n_folds: int = 5, label: str = "churn") -> DataFrame:
    """No-feature baseline: every test row scores the training prevalence."""
    folded = assign_folds(table, fold_cutoffs(table, n_folds))
    prev = folded.where("is_train").groupBy("fold").agg(F.avg(F.col(label).cast("double")).alias("train_prevalence"))
    test = folded.where(~F.col("is_train")).join(F.broadcast(prev), "fold")
    scored = test.withColumn("score", F.col("train_prevalence"))
    sizes = fold_sizes(folded, label)
    metrics = binary_metrics(scored.withColumn("label", F.col(label).cast("int")), ["fold"])
    out = sizes.join(prev, "fold", "left").join(metrics, "fold", "left")
    return out.select("fold", "cutoff", "n_train", "n_test", "train_prevalence", *METRICS).orderBy("fold")


def plan_rate_backtest(table: DataFrame, n_folds: int = 5, label: str = "churn", plan: str = "payment_plan_days") -> DataFrame:
    """Score = churn share of training rows with the same plan (overall share when unseen)."""
    folded = assign_folds(table, fold_cutoffs(table, n_folds))
    train = folded.where("is_train")
    y = F.col(label).cast("double")
    overall = train.groupBy("fold").agg(F.avg(y).alias("_overall"))
    per_plan = train.groupBy(F.col("fold").alias("_pfold"), F.col(plan).alias("_plan")).agg(F.avg(y).alias("_rate"))
    test = folded.where(~F.col("is_train"))
    cond = (F.col("fold") == F.col("_pfold")) & F.col(plan).eqNullSafe(F.col("_plan"))
    scored = (
        test.join(per_plan, cond, "left")
        .join(F.broadcast(overall), "fold", "left")
        .withColumn("score", F.coalesce("_rate", "_overall"))
    )
    return _score_and_report(folded, scored, label)


def summarize_metrics(folds: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per metric: mean and population deviation over folds, and 'mean ± std' text."""
    long = folds.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("x")
    ).select("x.*")
    agg = long.groupBy("metric").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))
    summary = F.when(
        F.col("mean").isNotNull(), F.format_string("%.4f ± %.4f", F.col("mean"), F.col("std"))
    )
    order = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    return agg.select("metric", "mean", "std", summary.alias("summary")).orderBy(order)
