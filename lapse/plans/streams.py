"""Stream jobs over the raw tables of a folder, run until the available input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.plans.sessions import ATTRIBUTED_LOG_COLUMNS, sessionize_transactions_job
from lapse.settings import DEFAULT_SETTINGS, StudySettings, job_dir
from lapse.streaming import jobs


def stream_attribute_logs(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the sessions table, then attribute the streamed usage logs to it."""
    sessions = sessionize_transactions_job(spark, folder, job_dir(spark, "stream_sessions", folder), settings)
    return jobs.stream_attribute_logs(spark, folder, sessions).select(*ATTRIBUTED_LOG_COLUMNS)


def stream_user_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-user usage totals over the streamed logs."""
    return jobs.stream_user_usage_totals(spark, folder)


def stream_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw usage-log rows, each passed once by the stream."""
    return jobs.stream_log_dedup(spark, folder)


def stream_latest_session_per_user(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each user's current session, maintained from streamed payments."""
    return jobs.stream_latest_session_per_user(spark, folder, settings)
