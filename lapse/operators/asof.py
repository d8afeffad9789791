"""Backward as-of join: attach to each row the latest right-hand row at or before it.

Spark has no public as-of join, and the textbook rewrite (union both sides and
carry the last right-hand row forward in a per-key window) puts every row of a
key into one task, which breaks on a key holding a large share of the rows.
This module instead turns the right-hand side into validity intervals and
joins on equal keys:

1. Right rows are reduced to one per (key, time), the largest by the
   tie-breaking columns.
2. Per key, each right time is valid until the next one.  The last one is
   valid forever; times before the first one have no match.
3. Left rows are joined on the key to the key's first and last right time
   (one row per key, so a hot key on the left is split by adaptive skew-join
   handling or broadcast when the measured side is small).  Rows before the
   first time get nulls, rows at or after the last time get the last match.
4. Rows in between are joined on (key, time bucket) to the closed intervals
   exploded over the buckets they span, with a range residual.  Each row
   matches exactly one interval, so the join never multiplies rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(c: Column, unit: str) -> Column:
    if unit == "month":
        return F.trunc(c, "MM")
    return F.date_trunc(unit, c)


def _bucket_sequence(start: Column, next_: Column, unit: str) -> Column:
    """Buckets covering [start, next_) ."""
    if unit == "month":
        last = F.trunc(F.date_sub(next_, 1), "MM")
        return F.sequence(F.trunc(start, "MM"), last, F.expr("INTERVAL 1 MONTH"))
    last = F.date_trunc(unit, next_ - F.expr("INTERVAL 1 MICROSECOND"))
    return F.sequence(F.date_trunc(unit, start), last, F.expr(f"INTERVAL 1 {unit.upper()}"))


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    payload: Sequence[str],
    tie_columns: Sequence[str] = (),
    bucket: str = "month",
    keep_unmatched_keys: bool = True,
    match_column: str = "_match",
) -> DataFrame:
    """Left rows with a struct ``match_column`` holding the matched right row.

    The match is the right row with the same ``by`` and the latest
    ``right_time`` on or before ``left_time``; among right rows sharing that
    time, the largest by ``tie_columns`` then ``payload``.  The struct holds
    ``right_time`` followed by the payload columns, and is null without a
    match.  With ``keep_unmatched_keys=False``, left rows whose key has no
    right row at all are dropped (rows of known keys before the first right
    time stay, with a null match).  ``bucket`` is ``"month"`` for DATE times or
    ``"day"``/``"hour"`` for TIMESTAMP times.
    """
    ties = list(tie_columns)
    pay = [c for c in payload if c != right_time]
    r = right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull())
    r = r.groupBy(by, right_time).agg(
        F.max(F.struct(*[F.col(c).alias(f"_tie{i}") for i, c in enumerate(ties)], *[F.col(c) for c in pay])).alias(
            "_best"
        )
    )
    r = r.select(
        by,
        F.col(right_time).alias("_rt"),
        F.struct(F.col(right_time).alias(right_time), *[F.col(f"_best.{c}").alias(c) for c in pay]).alias("_m"),
    )
    r = r.withColumn("_next", F.lead("_rt").over(Window.partitionBy(by).orderBy("_rt")))
    keys = r.groupBy(by).agg(
        F.min("_rt").alias("_first"),
        F.max(F.struct(F.col("_rt").alias("t"), F.col("_m").alias("m"))).alias("_last"),
    )
    middle = r.where(F.col("_next").isNotNull()).select(
        F.col(by).alias("_mby"),
        F.explode(_bucket_sequence(F.col("_rt"), F.col("_next"), bucket)).alias("_mbucket"),
        F.col("_rt").alias("_mstart"),
        F.col("_next").alias("_mend"),
        F.col("_m").alias("_mm"),
    )
    lt = F.col(left_time)
    with_keys = left.join(keys, by, "left" if keep_unmatched_keys else "inner")
    needs_interval = lt.isNotNull() & (lt >= F.col("_first")) & (lt < F.col("_last.t"))
    with_keys = with_keys.withColumn("_lbucket", F.when(needs_interval, _bucket(lt, bucket)))
    cond = (
        (F.col(by) == F.col("_mby"))
        & (F.col("_lbucket") == F.col("_mbucket"))
        & (lt >= F.col("_mstart"))
        & (lt < F.col("_mend"))
    )
    joined = with_keys.join(middle, cond, "left")
    match = (
        F.when(lt.isNull() | F.col("_first").isNull() | (lt < F.col("_first")), F.lit(None))
        .when(lt >= F.col("_last.t"), F.col("_last.m"))
        .otherwise(F.col("_mm"))
    )
    return joined.select(*left.columns, match.alias(match_column))
