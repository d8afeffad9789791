"""Repeatable pseudo-random numbers that do not depend on partitioning.

``rand(seed)`` changes with the partition layout, so draws and samples are
keyed on data instead: the first 15 hexadecimal digits of the MD5 of
``seed:part1:part2...`` read as a 60-bit integer.  Any engine with MD5 gives
the same number, which makes samples reproducible and checkable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash60(seed: int | str, *parts: str | Column) -> Column:
    """60-bit non-negative integer from the MD5 of ``seed:part...``."""
    cols = [F.lit(str(seed))] + [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def lowest_hashes(rows: DataFrame, column: str, n: int) -> DataFrame:
    """Rows that hold the ``n`` smallest values of a :func:`hash60` column, and few others.

    Ordering these instead of all rows keeps the work of the last task small,
    however many partitions there are.  Should too few rows pass, all are returned.
    """
    total = rows.count()
    if total <= 2 * n:
        return rows
    near = rows.where(F.col(column) < int(2**60 * 2 * n / total))
    return near if near.count() >= n else rows
