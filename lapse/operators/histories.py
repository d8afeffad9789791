"""Aggregates of everything a key did strictly earlier, for keys with any number of rows.

A running total over all rows of a key puts them into one task, which does not
work for an account that holds a large share of all rows.  Here totals run on two
levels: inside blocks of time, such as hours, and over one summary row per block.
A row then adds what its block holds before it to what the earlier blocks hold.

The time-decayed mean is carried over in the same way.  With half-life ``h``, the
values ``x`` at the times ``t`` give ``y(t) = x(t) + (y(t') - x(t)) * 2**(-(t - t')/h)``,
``t'`` being the time before.  So of all earlier blocks, a block only needs the last
time and the mean at that time.  Several values at one time count as the smallest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Half-lives after which an earlier value no longer changes a double.
_SPAN = 128


def _decay(seconds: Column, half_life: float) -> Column:
    return F.pow(F.lit(2.0), -seconds / half_life)


def earlier_totals(rows: DataFrame, key: str, time: str, value: str, half_life: float, block_seconds: float = 3600.0) -> DataFrame:
    """All ``rows`` with ``n_earlier``, ``sum_earlier``, ``mean_earlier`` and ``decayed_earlier``.

    They cover the rows of the same ``key`` with a strictly earlier ``time`` (a
    timestamp, compared to the microsecond).  Null values count in ``n_earlier``
    only.  Without earlier rows, or where the key or time is null, all four are null; without
    earlier values the last three are.  Repeated rows count as often as they occur.
    ``half_life`` is in seconds and not much shorter than a block.
    """
    moment, at, x = F.unix_micros(F.col(time).cast("timestamp")), F.col("_at"), F.col("_x")
    second = F.col("_at") / 1e6 - F.col("_block") * block_seconds
    rows = rows.withColumns({"_at": moment, "_x": F.col(value).cast("double")})
    rows = rows.withColumn("_block", F.floor(at / (1e6 * block_seconds)))

    block = Window.partitionBy(key, "_block")
    before, line = block.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1), block.orderBy("_at", F.col("_x").asc_nulls_last())
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    # The smallest value of a moment stands for it; the others do not count in the decayed mean.
    previous = F.max(F.when(x.isNotNull(), at)).over(before)
    counts = x.isNotNull() & ((F.lag("_at").over(line) != at) | F.lag("_at").over(line).isNull())
    rows = rows.withColumns({
        "_n": F.count(F.lit(1)).over(before), "_sum": F.sum("_x").over(before), "_values": F.count("_x").over(before),
        "_second": second, "_previous": previous / 1e6 - F.col("_block") * block_seconds, "_counts": counts,
    })
    # Weights are anchored on the start of the block, so their exponents stay small.
    grown = lambda s: F.pow(F.lit(2.0), s / half_life)
    term = x * (grown(F.col("_second")) - F.coalesce(grown(F.col("_previous")), F.lit(0.0)))
    rows = rows.withColumn("_own", F.sum(F.when(F.col("_counts"), term)).over(so_far) * _decay(F.col("_second"), half_life))
    first = F.first(F.when(F.col("_counts"), F.struct(F.col("_at").alias("at"), F.col("_x").alias("x"))), ignorenulls=True).over(so_far)
    rows = rows.withColumn("_first", first)
    # The mean as of each moment, as far as this block knows it.
    state = F.when(F.col("_counts"), F.struct(F.col("_at").alias("at"), F.col("_own").alias("own"), F.col("_first.x").alias("x"), F.col("_first.at").alias("since")))
    rows = rows.withColumn("_state", state)

    blocks = rows.where(F.col(key).isNotNull() & F.col("_block").isNotNull()).groupBy(key, "_block").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_x").alias("sum"), F.count("_x").alias("values"), F.max("_state").alias("last")
    )
    carried = _carry(blocks, key, half_life)
    rows = rows.withColumn("_known", F.last("_state", ignorenulls=True).over(before))
    rows = rows.join(carried, [key, "_block"], "left")

    n = F.col("_n") + F.coalesce("n_before", F.lit(0))
    values = F.col("_values") + F.coalesce("values_before", F.lit(0))
    total = F.coalesce("_sum", F.lit(0.0)) + F.coalesce("sum_before", F.lit(0.0))
    inside = F.col("_known.own") + F.coalesce(
        _decay((F.col("_known.at") - F.col("at_before")) / 1e6, half_life) * (F.col("mean_before") - F.col("_known.x")), F.lit(0.0)
    )
    known = F.col(key).isNotNull() & at.isNotNull() & (n > 0)
    return rows.select(
        *[c for c in rows.columns if not c.startswith("_") and not c.endswith("_before")],
        F.when(known, n).alias("n_earlier"),
        F.when(known & (values > 0), total).alias("sum_earlier"),
        F.when(known & (values > 0), total / values).alias("mean_earlier"),
        F.when(known & (values > 0), F.coalesce(inside, F.col("mean_before"))).alias("decayed_earlier"),
    )


def _carry(blocks: DataFrame, key: str, half_life: float) -> DataFrame:
    """What is known at the start of each block: totals, the last time with a value, and the mean at that time."""
    line = Window.partitionBy(key).orderBy("_block")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    at_before = F.last("last.at", ignorenulls=True).over(before)
    blocks = blocks.withColumns({
        "n_before": F.sum("n").over(before), "sum_before": F.sum("sum").over(before), "values_before": F.sum("values").over(before), "at_before": at_before,
    })
    # What a block adds to the mean at its last time; older blocks fade by the time in between.
    faded = F.coalesce(F.col("last.x") * _decay((F.col("last.at") - F.col("at_before")) / 1e6, half_life), F.lit(0.0))
    blocks = blocks.withColumns({"_adds": F.col("last.own") - faded, "_span": F.floor(F.col("last.at") / (1e6 * half_life * _SPAN))})
    since = lambda span: F.col("last.at") / 1e6 - span * half_life * _SPAN
    blocks = blocks.withColumn("_grown", F.col("_adds") * F.pow(F.lit(2.0), since(F.col("_span")) / half_life))
    own = F.sum("_grown").over(Window.partitionBy(key, "_span").orderBy("_block").rowsBetween(Window.unboundedPreceding, 0))
    older = F.sum("_grown").over(Window.partitionBy(key).orderBy("_span").rangeBetween(-1, -1))
    mean = own * _decay(since(F.col("_span")), half_life) + F.coalesce(older * _decay(since(F.col("_span") - 1), half_life), F.lit(0.0))
    blocks = blocks.withColumn("_mean", F.when(F.col("last").isNotNull(), mean))
    blocks = blocks.withColumn("mean_before", F.last("_mean", ignorenulls=True).over(before))
    return blocks.select(key, "_block", "n_before", "sum_before", "values_before", "at_before", "mean_before")
