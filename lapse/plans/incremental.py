"""Incremental jobs: monthly session upserts.

The sessions table is kept current as monthly batches of raw payments arrive.
Each batch adds its day rows (first and last payment per user and day) to a
day store; only users touched by the batch are re-sessionized from all their
day rows so far, and their sessions replace the old ones (new sessions are
inserted, changed ones updated, vanished ones deleted).  Each merged batch
writes a new version of the table and then a commit marker, so a stopped run
resumes at the first batch without a marker, and re-merging a committed batch
changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.sessions import clean_transactions, day_rows, day_windows, merge_day_rows, sessions_from_days
from lapse.plans.sessions import SESSION_TABLE_COLUMNS
from lapse.settings import DEFAULT_SETTINGS, StudySettings, job_dir
from lapse.sources.paths import exists, touch
from lapse.sources.raw import read_raw


def merge_batch(
    spark: SparkSession,
    raw_batch: DataFrame,
    name: str,
    root: str,
    earlier: list[str],
    settings: StudySettings = DEFAULT_SETTINGS,
) -> str:
    """Merge one batch of raw payments into those named ``earlier``; return the path of the new table version.

    A name stands for a batch and all that came before it, so what belongs to
    other payments than the current ones is never read.
    """
    kept, bad = clean_transactions(raw_batch, settings)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
    days = day_rows(kept, settings)
    days.write.mode("overwrite").parquet(f"{root}/days/{name}")
    stored = spark.read.schema(days.schema)
    touched = stored.parquet(f"{root}/days/{name}").select("msno").distinct()
    stored = stored.parquet(*[f"{root}/days/{n}" for n in [*earlier, name]])
    fresh = sessions_from_days(day_windows(merge_day_rows(stored.join(touched, "msno", "left_semi")), settings), settings)
    table = fresh.select(*SESSION_TABLE_COLUMNS)
    if earlier:
        table = spark.read.schema(table.schema).parquet(f"{root}/versions/{earlier[-1]}").join(touched, "msno", "left_anti").unionByName(table)
    version = f"{root}/versions/{name}"
    table.write.mode("overwrite").parquet(version)
    return version


def incremental_sessions(
    spark: SparkSession,
    transactions: DataFrame,
    root: str,
    settings: StudySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge monthly batches (``transaction_date div 100``) in order; return the final table.

    A batch is named by its month and a hash of its rows and of all earlier
    batches.  So a month that has changed since it was merged, or whose earlier
    months have changed or vanished, is merged again under another name, and
    payments that come back find their old version.

    Payments to merge are first divided by month in one pass, so each batch
    reads only its own.
    """
    month = F.col("transaction_date") - F.pmod("transaction_date", F.lit(100))
    hashes = F.sum(F.xxhash64(*transactions.columns).cast("decimal(38,0)"))
    batches = transactions.where("transaction_date IS NOT NULL").groupBy(month.alias("first"))
    batches = batches.agg(F.count("*").alias("rows"), hashes.alias("sum")).orderBy("first").collect()
    names, chain = [], ""
    for batch in batches:
        b = batch["first"] // 100
        chain = hashlib.sha1(f"{chain}/{b}/{batch['rows']}/{batch['sum']}".encode()).hexdigest()
        names.append(f"{b}-{chain}")
    waiting = [i for i, name in enumerate(names) if not exists(spark, f"{root}/committed/{name}")]
    if waiting:
        divided = f"{root}/batches/{names[-1]}"
        new = transactions.withColumn("first", month).where(F.col("first").isin([batches[i]["first"] for i in waiting]))
        new.write.mode("overwrite").partitionBy("first").parquet(divided)
    for i in waiting:
        raw = spark.read.schema(transactions.schema).parquet(f"{divided}/first={batches[i]['first']}")
        merge_batch(spark, raw, names[i], root, names[:i], settings)
        touch(spark, f"{root}/committed/{names[i]}")
    if not names:
        empty = clean_transactions(transactions.limit(0), settings).kept
        return sessions_from_days(day_windows(day_rows(empty, settings), settings), settings).select(*SESSION_TABLE_COLUMNS)
    return spark.read.parquet(f"{root}/versions/{names[-1]}")


def incremental_session_upsert(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sessions table built by merging monthly batches of the raw payments."""
    root = job_dir(spark, "incremental_sessions", folder)
    return incremental_sessions(spark, read_raw(spark, folder, "transactions"), root, settings)
