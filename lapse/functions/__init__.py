"""Column expressions used across the operators."""

from lapse.functions.dates import parse_yyyymmdd, is_valid_yyyymmdd, month_start
from lapse.functions.hashing import hash60

__all__ = ["parse_yyyymmdd", "is_valid_yyyymmdd", "month_start", "hash60"]
