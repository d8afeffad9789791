"""Sessionization jobs over the raw tables in a folder.

Each function takes a SparkSession and the folder holding the raw Parquet
tables.  ``load_*`` functions build a DataFrame without writing anything;
``*_job`` functions also write their outputs (tables replaced on every run)
under the shared folder named by :func:`lapse.settings.shared_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.operators.attribution import SHARE, Spread, attribute_logs, measure_spread, parse_logs, write_user_files
from lapse.operators.sessions import churn_flags, clean_transactions, sessionize
from lapse.settings import DEFAULT_SETTINGS, StudySettings, job_dir
from lapse.sources.raw import read_raw

SESSION_TABLE_COLUMNS = (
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
    "transaction_date",
    "membership_expire_date",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "is_cancel",
)

ATTRIBUTED_LOG_COLUMNS = (
    "msno",
    "date",
    "num_25",
    "num_50",
    "num_75",
    "num_985",
    "num_100",
    "num_unq",
    "total_secs",
    "session_id",
    "session_start_date",
)


def load_clean_transactions(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned payments: both dates parsed, study date rules applied."""
    return clean_transactions(read_raw(spark, folder, "transactions"), settings).kept


def load_sessions(
    spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS, reused: bool = False
) -> DataFrame:
    """The sessions table, computed from the raw transactions.

    With ``reused=True`` the table is written once to the checkpoint folder and
    read back, for jobs that use it in several branches (grid, attribution):
    sessions are small next to the logs, and Spark would otherwise recompute
    them once per branch.
    """
    s = sessionize(load_clean_transactions(spark, folder, settings), settings).select(*SESSION_TABLE_COLUMNS)
    return s.checkpoint(eager=True) if reused else s


def load_valid_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Usage logs with a real day, date as DATE."""
    return parse_logs(read_raw(spark, folder, "user_logs")).valid


def log_spread(spark: SparkSession, folder: str) -> Spread:
    """How to spread the usage logs of a folder over tasks."""
    return measure_spread(read_raw(spark, folder, "user_logs"))


def load_attributed_logs(
    spark: SparkSession,
    folder: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    sessions: DataFrame | None = None,
    spread: Spread | None = None,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Usage logs attributed to the latest started session of their user, with their share of the user's logs."""
    s = load_sessions(spark, folder, settings, reused=True) if sessions is None else sessions
    logs = attribute_logs(load_valid_logs(spark, folder), s, extra_columns=extra_columns, spread=spread or log_spread(spark, folder))
    return logs.select(*ATTRIBUTED_LOG_COLUMNS, *extra_columns, SHARE)


def clean_transactions_job(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned payments; rows with a null or impossible date are written to quarantine."""
    kept, quarantined = clean_transactions(read_raw(spark, folder, "transactions"), settings)
    quarantined.write.mode("overwrite").parquet(job_dir(spark, "quarantine_transactions", folder))
    return kept


def transaction_churn_flags(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every cleaned payment with next, days_without_membership, churn and session."""
    return churn_flags(load_clean_transactions(spark, folder, settings), settings)


def sessionize_transactions_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the sessions table (and the quarantined payments) and return it.

    The sessions table is replaced on every run; the result is read back from
    what was written.
    """
    out = output or job_dir(spark, "sessions", folder)
    kept, quarantined = clean_transactions(read_raw(spark, folder, "transactions"), settings)
    quarantined.write.mode("overwrite").parquet(out + "_quarantine")
    sessionize(kept, settings).select(*SESSION_TABLE_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sessionize_logs_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: StudySettings = DEFAULT_SETTINGS,
    files: int | None = None,
) -> DataFrame:
    """Sessionize transactions, then attribute every usage log and write the dataset.

    The attributed logs are written as a Parquet dataset where each user's
    rows are in one file, sorted by date; logs with an impossible date are
    written to a quarantine dataset.  Both are replaced on every run, so a
    rerun after a stop yields the same dataset.
    """
    out = output or job_dir(spark, "user_logs", folder)
    sessions = sessionize_transactions_job(spark, folder, out + "_sessions", settings)
    valid, quarantined = parse_logs(read_raw(spark, folder, "user_logs"))
    quarantined.write.mode("overwrite").parquet(out + "_quarantine")
    spread = log_spread(spark, folder)
    attributed = attribute_logs(valid, sessions, spread=spread).select(*ATTRIBUTED_LOG_COLUMNS)
    write_user_files(attributed, out, files=files, spread=spread)
    return spark.read.parquet(out)
