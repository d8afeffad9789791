"""Point-in-time jobs over timestamped events and single plays.

Everything is compared to the microsecond: backward as-of matching of purchases,
and strictly earlier aggregates with a decayed mean of one hour's half-life.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.asof import asof_backward
from lapse.operators.histories import earlier_totals

EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value")


def load_events(spark: SparkSession, folder: str) -> DataFrame:
    events = spark.read.parquet(f"{folder.rstrip('/')}/events.parquet")
    return events.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("ts").cast("timestamp").alias("ts"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("event_type").cast("string").alias("event_type"),
        F.col("value").cast("double").alias("value"),
    )


def last_purchase(events: DataFrame) -> DataFrame:
    """Every event with the same user's latest purchase at or before its time."""
    purchases = events.where(F.col("event_type") == F.lit("purchase")).select("user_id", "ts", "event_id", "value")
    m = asof_backward(
        events.select("event_id", "user_id", "ts"),
        purchases,
        by="user_id",
        left_time="ts",
        right_time="ts",
        payload=["event_id", "value"],
        tie_columns=["event_id", "value"],
        bucket="day",
    )
    return m.select(
        "event_id",
        "user_id",
        "ts",
        F.col("_match.event_id").alias("purchase_event_id"),
        F.col("_match.ts").alias("purchase_ts"),
        F.col("_match.value").alias("purchase_value"),
    )


def event_asof_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Backward as-of join of events to the user's most recent purchase."""
    return last_purchase(load_events(spark, folder))


def prior_event_features(events: DataFrame, half_life_seconds: float = 3600.0) -> DataFrame:
    """Per event: count, sum, mean and decayed mean of the user's strictly earlier events."""
    out = earlier_totals(events.select("event_id", "user_id", "ts", "value"), "user_id", "ts", "value", half_life_seconds)
    return out.select(
        "event_id",
        "user_id",
        "ts",
        F.col("n_earlier").alias("prior_events"),
        F.col("sum_earlier").alias("prior_value_sum"),
        F.col("mean_earlier").alias("prior_value_mean"),
        F.col("decayed_earlier").alias("prior_value_decay_1h"),
    )


def event_point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly-earlier aggregates of each event's user, with a one-hour decayed mean."""
    return prior_event_features(load_events(spark, folder))


def event_features_by_hour_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """For every song playback: number, seconds and decayed mean of the user's strictly earlier ones.

    Totals run inside hours and over one row per user and hour, so an account
    with a large share of all playbacks is spread over many tasks.
    """
    plays = spark.read.parquet(f"{folder.rstrip('/')}/plays.parquet").select(
        F.col("play_id").cast("bigint").alias("play_id"),
        F.col("msno").cast("string").alias("msno"),
        F.col("played_at").cast("timestamp").alias("played_at"),
        F.col("secs_played").cast("double").alias("secs_played"),
    )
    return earlier_totals(plays, "msno", "played_at", "secs_played", half_life=3600.0).select(
        "play_id",
        "msno",
        "played_at",
        F.col("n_earlier").alias("prior_plays"),
        F.col("sum_earlier").alias("prior_secs_sum"),
        F.col("mean_earlier").alias("prior_secs_mean"),
        F.col("decayed_earlier").alias("prior_secs_decay_1h"),
    )
