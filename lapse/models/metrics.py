"""Exact Brier score, ROC AUC and average precision as distributed aggregates.

Scored rows are grouped by distinct score (descending), with counts of
positives and negatives per score.  AUC and average precision need running
totals over the sorted scores; one global window would put every distinct
score into a single task.  Instead scores are cut into fixed buckets: bucket
totals (a small table of at most ``buckets`` rows per group) give each
bucket's offset, and running totals are taken within each bucket only.

    AUC = sum(neg * (tp - pos / 2)) / (P * N)
    AP  = sum(pos * tp / (tp + fp)) / P

Tied scores form one group, so the result does not depend on row order.  A
zero denominator gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("brier", "roc_auc", "average_precision")


def binary_metrics(
    scored: DataFrame,
    group_columns: Sequence[str] = ("fold",),
    score: str = "score",
    label: str = "label",
    buckets: int = 4096,
    decimals: int | None = 4,
) -> DataFrame:
    """One row per group with ``brier``, ``roc_auc`` and ``average_precision``.

    ``label`` is 1 for a positive, 0 otherwise; ``score`` is a probability.
    Metrics are rounded half-to-even to ``decimals`` unless it is None.
    """
    keys = list(group_columns)
    y = F.col(label).cast("double")
    s = F.col(score).cast("double")
    per_score = scored.groupBy(*keys, s.alias("_s")).agg(
        F.sum(y).alias("_pos"),
        F.sum(1.0 - y).alias("_neg"),
        F.sum((s - y) * (s - y)).alias("_sq"),
        F.count(F.lit(1)).alias("_n"),
    )
    per_score = per_score.withColumn(
        "_b", F.least(F.greatest(F.floor(F.col("_s") * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    )
    per_bucket = per_score.groupBy(*keys, "_b").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"))
    higher = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0.0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0.0)).alias("_on"),
    )
    within = Window.partitionBy(*keys, "_b").orderBy(F.desc("_s")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = per_score.join(offsets, [*keys, "_b"]).withColumns(
        {
            "_tp": F.col("_op") + F.sum("_pos").over(within),
            "_fp": F.col("_on") + F.sum("_neg").over(within),
        }
    )
    agg = cum.groupBy(*keys).agg(
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
        (F.sum("_sq") / F.sum("_n")).alias("_brier"),
        F.sum(F.col("_neg") * (F.col("_tp") - F.col("_pos") / 2)).alias("_auc"),
        F.sum(F.when(F.col("_pos") > 0, F.col("_pos") * F.col("_tp") / (F.col("_tp") + F.col("_fp")))).alias("_ap"),
    )
    brier = F.col("_brier")
    auc = F.when(F.col("_P") * F.col("_N") > 0, F.col("_auc") / (F.col("_P") * F.col("_N")))
    ap = F.when(F.col("_P") > 0, F.coalesce(F.col("_ap"), F.lit(0.0)) / F.col("_P"))
    if decimals is not None:
        brier, auc, ap = (F.bround(c, decimals) for c in (brier, auc, ap))
    return agg.select(*keys, brier.alias("brier"), auc.alias("roc_auc"), ap.alias("average_precision"))


def brier_score(scored: DataFrame, group_columns: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Mean squared difference between score and label, per group (unrounded)."""
    d = F.col(score).cast("double") - F.col(label).cast("double")
    return scored.groupBy(*group_columns).agg(F.avg(d * d).alias("brier"))
