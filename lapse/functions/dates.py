"""Raw ``yyyyMMdd`` numbers to dates.

Raw exports store days as eight-digit numbers.  A value is a date only when
it has exactly eight digits and names a real calendar day; everything else
(month 13, 30 February, seven or nine digits, 0) parses to null so callers can
quarantine the row instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c: str | Column) -> Column:
    """DATE for a valid ``yyyyMMdd`` number or string, else null."""
    n = _col(c).cast("bigint")
    year, month, day = ((n / 10_000).cast("int"), (n / 100 % 100).cast("int"), (n % 100).cast("int"))
    in_range = n.between(10_000_101, 99_991_231) & month.between(1, 12) & (day >= 1)
    first = F.when(in_range, F.make_date(year, month, F.lit(1)))
    # Beyond the end of its month, a day is not real.
    return F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, day - 1))


def is_valid_yyyymmdd(c: str | Column) -> Column:
    """True when the value is a real ``yyyyMMdd`` day (false for null)."""
    return parse_yyyymmdd(c).isNotNull()


def month_start(c: str | Column) -> Column:
    """First day of the month of a DATE column."""
    return F.trunc(_col(c), "MM")
