"""Transactions to subscription sessions.

A user's payments, in order, form one session until a payment is followed by
more than ``churn_threshold_days`` without membership; that payment churns and
closes its session, and the next payment opens a new one.

Ordering is by transaction day, then expiry, then tie-breaking columns (the
payment columns by default), ascending with nulls first.  Only the last
payment of a day can churn: every earlier payment of the day is followed by a
payment on the same day, which is on or before its expiry.  The whole
computation therefore runs on one row per (user, day):

* a grouped aggregate collapses each day to its first and last payment
  (partial aggregation happens before the shuffle, so an account with a huge
  number of payments is combined on the map side), and
* per-user windows then run over days, whose count per user is bounded by the
  calendar rather than by the number of payments.
"""

from __future__ import annotations

from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.dates import parse_yyyymmdd
from lapse.settings import DEFAULT_SETTINGS, StudySettings

TX_DATE = "transaction_date"
EXPIRY = "membership_expire_date"

# Column order of the sessions table.
SESSION_COLUMNS = (
    "msno",
    "session",
    "session_id",
    "session_start_date",
    "session_end_date",
    "churn",
    "duration",
    "days_between_subs",
    "days_from_initial_start",
    "prev_expire_date",
    "max_transaction_date",
    "next",
    "days_without_membership",
)


class CleanResult(NamedTuple):
    kept: DataFrame
    quarantined: DataFrame


def clean_transactions(
    tx: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
    parse_dates: bool = True,
) -> CleanResult:
    """Parse both raw dates and apply the study's date rules.

    Rows whose transaction or expiry date is null or not a real ``yyyyMMdd``
    day go to ``quarantined`` unchanged, with a ``quarantine_reason``.  Of the
    rest, rows with expiry after ``settings.expiry_floor`` and a payment day on
    or before expiry are kept with both dates as DATE; others are dropped.
    With ``parse_dates=False`` the two columns are already DATE.
    """
    if parse_dates:
        td, ed = parse_yyyymmdd(TX_DATE), parse_yyyymmdd(EXPIRY)
    else:
        td, ed = F.col(TX_DATE).cast("date"), F.col(EXPIRY).cast("date")
    cols = tx.columns
    parsed = tx.withColumns({"_td": td, "_ed": ed})
    bad = F.col("_td").isNull() | F.col("_ed").isNull()
    quarantined = parsed.where(bad).select(
        *cols,
        F.when(F.col("_td").isNull(), F.lit("invalid_transaction_date"))
        .otherwise(F.lit("invalid_expire_date"))
        .alias("quarantine_reason"),
    )
    kept = (
        parsed.where(~bad)
        .where((F.col("_ed") > F.lit(settings.expiry_floor)) & (F.col("_td") <= F.col("_ed")))
        .select(
            *[
                F.col("_td").alias(c) if c == TX_DATE else F.col("_ed").alias(c) if c == EXPIRY else F.col(c)
                for c in cols
            ]
        )
    )
    return CleanResult(kept, quarantined)


def _payment_key(tie_columns: Sequence[str], carry_columns: Sequence[str]) -> Column:
    """Struct ordering the payments of one day: expiry, ties, then the rest."""
    rest = [c for c in carry_columns if c not in tie_columns and c != EXPIRY]
    return F.struct(F.col(EXPIRY).alias(EXPIRY), *[F.col(c) for c in tie_columns], *[F.col(c) for c in rest])


def day_rows(
    clean: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
    user: str = "msno",
    tie_columns: Sequence[str] | None = None,
    carry_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (user, transaction day): first and last payment, payment count.

    ``first_row`` and ``last_row`` are structs of the day's first and last
    payment in payment order.  Day rows of several batches merge with
    :func:`merge_day_rows`.
    """
    ties = list(settings.payment_columns if tie_columns is None else tie_columns)
    carry = list(settings.payment_columns if carry_columns is None else carry_columns)
    return clean.groupBy(user, TX_DATE).agg(
        F.min(_payment_key(ties, carry)).alias("first_row"),
        F.max(_payment_key(ties, carry)).alias("last_row"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def merge_day_rows(days: DataFrame, user: str = "msno") -> DataFrame:
    """Combine day rows of the same (user, day) coming from different batches."""
    return days.groupBy(user, TX_DATE).agg(
        F.min("first_row").alias("first_row"),
        F.max("last_row").alias("last_row"),
        F.sum("n_rows").alias("n_rows"),
    )


def day_windows(days: DataFrame, settings: StudySettings = DEFAULT_SETTINGS, user: str = "msno") -> DataFrame:
    """Add churn and session numbers to day rows with per-user windows over days.

    Adds ``next`` and ``days_without_membership`` of the day's last payment,
    ``day_churn``, ``session`` and ``prev_last_expiry`` (expiry of the previous
    day's last payment).
    """
    w = Window.partitionBy(user).orderBy(TX_DATE)
    end = F.lit(settings.end_of_study)
    nxt = F.coalesce(F.lead(TX_DATE).over(w), end)
    days = days.withColumn("next", nxt).withColumn(
        "days_without_membership",
        F.datediff(F.col("next"), F.col(f"last_row.{EXPIRY}")).cast("bigint"),
    )
    days = days.withColumn(
        "day_churn", F.col("days_without_membership") > F.lit(settings.churn_threshold_days)
    )
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumns(
        {
            "session": F.coalesce(F.sum(F.col("day_churn").cast("bigint")).over(before), F.lit(0)).cast(
                "bigint"
            ),
            "prev_last_expiry": F.lag(F.col(f"last_row.{EXPIRY}")).over(w),
        }
    )


def transaction_days(
    clean: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
    user: str = "msno",
    tie_columns: Sequence[str] | None = None,
    carry_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (user, transaction day) with churn and session numbers.

    See :func:`day_rows` and :func:`day_windows`.
    """
    return day_windows(day_rows(clean, settings, user, tie_columns, carry_columns), settings, user)


def churn_flags(
    clean: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
    user: str = "msno",
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per cleaned payment: ``next``, ``days_without_membership``, ``churn``, ``session``.

    ``next`` is the following payment's day (or the end of study for the
    user's last payment); identical payments are interchangeable, so exactly
    one copy of a day's last payment takes the next day and the others take
    their own day.
    """
    ties = list(settings.payment_columns if tie_columns is None else tie_columns)
    carry = [c for c in clean.columns if c not in (user, TX_DATE, EXPIRY)]
    days = transaction_days(clean, settings, user, ties, carry).select(user, TX_DATE, "last_row", F.col("next").alias("_last_next"), "session")
    joined = clean.join(days, [user, TX_DATE])
    # Copies of the day's last payment are equal in everything, so any one of them may be the last.
    copy = F.row_number().over(Window.partitionBy(user, TX_DATE, EXPIRY, *carry).orderBy(F.lit(1)))
    joined = joined.withColumn("_copy", copy)
    is_last = F.col("_copy") == 1
    for c in (EXPIRY, *carry):
        is_last = is_last & F.col(c).eqNullSafe(F.col("last_row")[c])
    nxt = F.when(is_last, F.col("_last_next")).otherwise(F.col(TX_DATE))
    dwm = F.datediff(nxt, F.col(EXPIRY)).cast("bigint")
    return joined.select(
        *clean.columns,
        nxt.alias("next"),
        dwm.alias("days_without_membership"),
        (dwm > F.lit(settings.churn_threshold_days)).alias("churn"),
        F.col("session"),
    )


def sessions_from_days(
    days: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
    user: str = "msno",
    carry_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Reduce the day table of :func:`transaction_days` to one row per session.

    The session's payment columns, ``next`` and ``days_without_membership``
    come from its first payment; ``session_end_date`` is the latest expiry
    plus the threshold, clipped to the end of study; ``churn`` is true when
    any payment churned.  Adds ``duration``, ``days_between_subs`` (null for a
    user's first session) and ``days_from_initial_start``.
    """
    carry = list(settings.payment_columns if carry_columns is None else carry_columns)
    first_day = F.struct(
        F.col(TX_DATE).alias("td"),
        F.col("first_row").alias("row"),
        F.col("prev_last_expiry").alias("prev"),
        F.col("n_rows").alias("n"),
        F.col("next").alias("last_next"),
        F.col("days_without_membership").alias("last_dwm"),
    )
    per_session = days.groupBy(user, "session").agg(
        F.min(first_day).alias("f"),
        F.max(F.col(f"last_row.{EXPIRY}")).alias("_max_expiry"),
        F.bool_or("day_churn").alias("churn"),
        F.max(TX_DATE).alias("max_transaction_date"),
    )
    alone = F.col("f.n") == 1
    first_next = F.when(alone, F.col("f.last_next")).otherwise(F.col("f.td"))
    first_dwm = F.when(alone, F.col("f.last_dwm")).otherwise(
        F.datediff(F.col("f.td"), F.col(f"f.row.{EXPIRY}")).cast("bigint")
    )
    end = F.least(F.date_add("_max_expiry", settings.churn_threshold_days), F.lit(settings.end_of_study))
    s = per_session.select(
        F.col(user),
        F.col("session"),
        F.concat(F.col(user), F.lit("_"), F.col("session").cast("string")).alias("session_id"),
        F.col("f.td").alias("session_start_date"),
        end.alias("session_end_date"),
        F.col("churn"),
        F.col("f.prev").alias("prev_expire_date"),
        F.col("max_transaction_date"),
        first_next.alias("next"),
        first_dwm.alias("days_without_membership"),
        F.col("f.td").alias(TX_DATE),
        F.col(f"f.row.{EXPIRY}").alias(EXPIRY),
        *[F.col(f"f.row.{c}").alias(c) for c in carry if c != EXPIRY],
    )
    w = Window.partitionBy(user).orderBy("session")
    s = s.withColumns(
        {
            "duration": F.datediff("session_end_date", "session_start_date").cast("bigint"),
            "days_between_subs": F.datediff(
                F.col("session_start_date"), F.lag("session_end_date").over(w)
            ).cast("bigint"),
            "days_from_initial_start": F.datediff(
                F.col("session_start_date"),
                F.min("session_start_date").over(Window.partitionBy(user)),
            ).cast("bigint"),
        }
    )
    ordered = [c if c != "msno" else user for c in SESSION_COLUMNS]
    return s.select(*ordered, TX_DATE, EXPIRY, *[c for c in carry if c != EXPIRY])


def sessionize(
    clean: DataFrame,
    settings: StudySettings = DEFAULT_SETTINGS,
    user: str = "msno",
    tie_columns: Sequence[str] | None = None,
    carry_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Cleaned payments to the sessions table (see module docstring)."""
    ties = list(settings.payment_columns if tie_columns is None else tie_columns)
    carry = list(settings.payment_columns if carry_columns is None else carry_columns)
    days = transaction_days(clean, settings, user, ties, carry)
    return sessions_from_days(days, settings, user, carry)


def sessionize_raw(tx: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> CleanResult:
    """Raw transactions to (sessions, quarantined rows)."""
    kept, quarantined = clean_transactions(tx, settings)
    return CleanResult(sessionize(kept, settings), quarantined)
