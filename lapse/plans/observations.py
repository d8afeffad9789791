"""Observation, label and training-table jobs.

A labelled observation is a session seen on one date, labelled positive when
the session churns within the horizon after that date.  The training table
adds, for each monthly observation, the payment features of the session's
first payment and the user's member profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.dates import parse_yyyymmdd
from lapse.functions.hashing import hash60, lowest_hashes
from lapse.operators.observations import (
    first_observations,
    grid_observations,
    label_observations,
    uniform_observations,
)
from lapse.plans.sessions import load_sessions
from lapse.settings import DEFAULT_SETTINGS, StudySettings
from lapse.sources.raw import read_raw

GRID_COLUMNS = (
    "msno",
    "session_id",
    "session",
    "observation_date",
    "session_start_date",
    "session_end_date",
    "churn_session",
    "churn",
    "age_days_at_obs",
)

SESSION_FEATURES = (
    "session",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "is_cancel",
    "days_between_subs",
    "days_from_initial_start",
)

MEMBER_FEATURES = ("city", "bd", "gender", "registered_via", "registration_init_time")

TRAINING_COLUMNS = ("msno", "session_id", "observation_date", *SESSION_FEATURES, *MEMBER_FEATURES, "churn")


def labelled_grid(sessions: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly grid observations of positive-length sessions, labelled.

    Keeps every session column next to the grid columns so the training
    table needs no join back to the sessions.
    """
    return label_observations(grid_observations(sessions.where(F.col("duration") > 0)), settings)


def labelled_grid_observations(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """One labelled row per session and month start strictly inside it."""
    return labelled_grid(load_sessions(spark, folder, settings), settings).select(*GRID_COLUMNS)


def load_members(spark: SparkSession, folder: str) -> DataFrame:
    """Member profiles with the registration day parsed (null when not a real day)."""
    m = read_raw(spark, folder, "members_v3")
    return m.select(
        "msno",
        "city",
        "bd",
        "gender",
        "registered_via",
        parse_yyyymmdd("registration_init_time").alias("registration_init_time"),
    )


def build_training_table(grid: DataFrame, members: DataFrame) -> DataFrame:
    """Labelled grid rows with session payment features and member profile."""
    return grid.join(members, "msno", "left").select(*TRAINING_COLUMNS)


def training_table(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """The model-ready table: one row per session and monthly observation date."""
    grid = labelled_grid(load_sessions(spark, folder, settings), settings)
    return build_training_table(grid, load_members(spark, folder))


def observations_uniform(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Up to three repeatable random observation days per positive-length session."""
    obs = uniform_observations(load_sessions(spark, folder, settings))
    return obs.select("msno", "session_id", "draw", "duration", "n_draw", "sampled_duration", "observation_date")


def observations_first(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every session observed on its start day with its full length."""
    obs = first_observations(load_sessions(spark, folder, settings))
    return obs.select("msno", "session_id", "observation_date", "sampled_duration", "duration")


def labelled_uniform(sessions: DataFrame, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    return label_observations(uniform_observations(sessions), settings)


def uniform_labelled_observations(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Uniform observations labelled with churn within the horizon."""
    obs = labelled_uniform(load_sessions(spark, folder, settings), settings)
    return obs.select("msno", "session_id", "draw", "observation_date", "churn_session", "churn", "age_days_at_obs")


def label_prevalence(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Size of the training table and its share of positive labels (4 decimals, half to even)."""
    t = training_table(spark, folder, settings)
    return t.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("churn").alias("positives"),
        F.count_distinct("msno").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    ).select(
        "rows",
        "positives",
        "users",
        "sessions",
        F.when(F.col("rows") > 0, F.bround(F.col("positives") / F.col("rows"), 4)).alias("prevalence"),
    )


def cohort(training: DataFrame, n_users: int = 50_000, seed: int = 0) -> DataFrame:
    """Rows of the ``n_users`` users with the smallest seeded hash (ties by msno).

    The top-n selection is a distributed top-k over distinct users; only the
    cohort keys are joined back.
    """
    users = training.select("msno").distinct().withColumn("_h", hash60(seed, "msno")).checkpoint()
    chosen = lowest_hashes(users, "_h", n_users).orderBy("_h", "msno").limit(n_users).select("msno")
    return training.join(chosen, "msno", "left_semi")


def cohort_sample(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Training rows of a repeatable cohort of 50,000 users."""
    t = training_table(spark, folder, settings)
    return cohort(t).select("msno", "session_id", "observation_date", "churn")


def observation_dates(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows, positives and users per monthly observation date of the training table."""
    t = training_table(spark, folder, settings)
    return t.groupBy("observation_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("churn").alias("positives"),
        F.count_distinct("msno").alias("users"),
    )
