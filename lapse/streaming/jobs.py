"""Structured Streaming jobs over usage logs and transactions.

Sources are Parquet folders read with their declared schema; every job keeps
its progress in a checkpoint under the shared folder, so a restarted job
resumes after the last committed micro-batch.  Outputs are written per
micro-batch into ``batch_id=N`` folders and each batch replaces its own
folder, so a batch that is re-run after a failure never duplicates rows.
Tables that are upserted (one current row per key) keep every batch's changed
rows; at the end of a run each key's row of the highest batch is published as a
table of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.attribution import attribute_logs, parse_logs
from lapse.operators.sessions import (
    clean_transactions,
    day_rows,
    day_windows,
    merge_day_rows,
    sessions_from_days,
)
from lapse.settings import DEFAULT_SETTINGS, StudySettings, job_dir
from lapse.sources.paths import exists
from lapse.sources.raw import RAW_SCHEMAS, table_path


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Checkpoint and output folder of one stream job reading one source."""
    return job_dir(spark, f"stream_{name}", source)


def read_table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream one raw table, stored as a single Parquet file or as a folder of part files.

    ``files_per_batch`` limits the new files of a micro-batch; by default Spark decides.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark only streams a single file when its path is a pattern.
    return reader.parquet(f"{table_path(folder, table)[:-1]}[t]")


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_key(table: DataFrame, key: str) -> DataFrame:
    """Each key's row from its highest ``batch_id``."""
    cols = [c for c in table.columns if c not in (key, "batch_id")]
    best = table.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def publish_latest(spark: SparkSession, root: str, key: str, schema: str) -> DataFrame:
    """Write and return the table of current rows, one per key, from all batches under ``root``."""
    out = f"{root}/output"
    if not exists(spark, out):
        return spark.createDataFrame([], schema)
    path = f"{root}/current/{uuid.uuid4().hex}"
    latest_per_key(spark.read.schema(f"{schema}, batch_id int").parquet(out), key).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def stream_attribute_logs(
    spark: SparkSession,
    folder: str,
    sessions: DataFrame,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Attribute streamed usage logs to the (fixed) sessions table; return all rows so far.

    Impossible dates are quarantined; logs of users without sessions are
    dropped; each other row is appended once with its session columns.
    """
    root = stream_root(spark, "attribute_logs", folder)
    out, quarantine = f"{root}/output", f"{root}/quarantine"
    fixed = sessions.select("msno", "session_id", "session_start_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, bad = parse_logs(batch)
        bad.write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        attribute_logs(valid, fixed).write.mode("overwrite").parquet(_batch_path(out, batch_id))

    _run(read_table_stream(spark, folder, "user_logs", files_per_batch), f"{root}/checkpoint", handle)
    return spark.read.parquet(out).drop("batch_id")


def stream_user_usage_totals(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Running per-user totals of streamed logs, upserted per micro-batch.

    The per-user state lives in Spark's state store (a streaming grouped
    aggregate in update mode); each micro-batch's changed users are written
    to the output table.  Logs with impossible dates go to a quarantine sink.
    """
    root = stream_root(spark, "user_usage_totals", folder)
    out = f"{root}/output"
    logs = read_table_stream(spark, folder, "user_logs", files_per_batch)
    parsed = parse_logs(logs)
    q = (
        parsed.quarantined.writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/quarantine_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    totals = parsed.valid.groupBy("msno").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("num_100").alias("num_100_total"),
        F.sum("num_unq").alias("num_unq_total"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out, batch_id))

    _run(totals, f"{root}/checkpoint", handle, mode="update")
    q.awaitTermination()
    current = publish_latest(
        spark,
        root,
        "msno",
        "msno string, log_rows bigint, first_date date, last_date date, num_100_total bigint, num_unq_total bigint",
    )
    return current.select(
        "msno",
        "log_rows",
        "first_date",
        "last_date",
        F.coalesce("num_100_total", F.lit(0)).cast("bigint").alias("num_100_total"),
        F.coalesce("num_unq_total", F.lit(0)).cast("bigint").alias("num_unq_total"),
    )


def stream_log_dedup(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Pass each distinct raw log row once, whenever its copies arrive.

    Copies are found by the streaming de-duplication operator keyed on all
    nine columns (``total_secs`` compared by its exact text, so 0.0 and -0.0
    differ).  The set of rows seen is the operator's checkpointed state; it
    is unbounded because a copy may arrive at any time.  Rows go to a
    Parquet file sink, which commits each micro-batch exactly once.
    """
    root = stream_root(spark, "log_dedup", folder)
    logs = read_table_stream(spark, folder, "user_logs", files_per_batch)
    keyed = logs.withColumn("_secs_text", F.col("total_secs").cast("string"))
    keys = [c for c in logs.columns if c != "total_secs"] + ["_secs_text"]
    q = (
        keyed.dropDuplicates(keys)
        .drop("_secs_text")
        .writeStream.format("parquet")
        .option("path", f"{root}/output")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(RAW_SCHEMAS["user_logs"]).parquet(f"{root}/output")


LATEST_SESSION_SCHEMA = (
    "msno string, n_sessions bigint, session_id string, session_start_date date, "
    "session_end_date date, churn boolean"
)


def latest_sessions(sessions: DataFrame) -> DataFrame:
    """Per user: number of sessions and the last session's id, bounds and churn."""
    best = sessions.groupBy("msno").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.max_by(F.struct("session_id", "session_start_date", "session_end_date", "churn"), "session").alias("_s"),
    )
    return best.select("msno", "n_sessions", "_s.*")


def stream_latest_session_per_user(
    spark: SparkSession,
    folder: str,
    settings: StudySettings = DEFAULT_SETTINGS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each user's current session up to date as payments stream in, in any order.

    The per-user state is the user's day rows (first and last payment of each
    payment day), stored per micro-batch under the checkpoint folder.  A
    micro-batch adds its day rows, then re-sessionizes only the users it
    touched from all their day rows so far, so late payments renumber
    sessions correctly; their new current session is upserted.
    """
    root = stream_root(spark, "latest_session", folder)
    days_store, out, quarantine = f"{root}/days", f"{root}/output", f"{root}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept, bad = clean_transactions(batch, settings)
        bad.write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        day_rows(kept, settings).write.mode("overwrite").parquet(_batch_path(days_store, batch_id))
        stored = spark.read.parquet(days_store).where(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = kept.select("msno").distinct()
        days = merge_day_rows(stored.join(touched, "msno", "left_semi"))
        sessions = sessions_from_days(day_windows(days, settings), settings)
        latest_sessions(sessions).write.mode("overwrite").parquet(_batch_path(out, batch_id))

    _run(read_table_stream(spark, folder, "transactions", files_per_batch), f"{root}/checkpoint", handle)
    return publish_latest(spark, root, "msno", LATEST_SESSION_SCHEMA)
