"""Data-quality reports over the raw tables.

Every raw row is assigned the first rule it breaks; counts per reason always
list every reason, and sum to the input row count.  Exact copies are found by
grouping on all columns (nulls equal), so a group of identical rows, however
large, is combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.dates import parse_yyyymmdd
from lapse.settings import DEFAULT_SETTINGS, MAX_SECONDS_PER_DAY, StudySettings, job_dir
from lapse.sources.raw import RAW_TABLES, convert_raw_tables, read_raw, table_path

# Reasons of the usage-log check, in the order they are tested.
LOG_REASONS = (
    "invalid_date",
    "missing_value",
    "negative_count",
    "secs_out_of_range",
    "unique_exceeds_plays",
    "exact_copy",
    "valid",
)

# Reasons of the transaction check, in the order they are tested.
TRANSACTION_REASONS = (
    "missing_msno",
    "invalid_transaction_date",
    "invalid_expire_date",
    "expire_before_floor",
    "expire_before_transaction",
    "exact_copy",
    "valid",
)

_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")


def _first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _count_by_reason(df: DataFrame, reason: Column, reasons: Sequence[str]) -> DataFrame:
    """Counts per reason; identical rows beyond the first of a valid group are copies."""
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k")).withColumn("_r", reason)
    per = groups.select(
        F.explode(
            F.when(
                F.col("_r").isNull(),
                F.array(
                    F.struct(F.lit("valid").alias("reason"), F.lit(1).cast("bigint").alias("rows")),
                    F.struct(F.lit("exact_copy").alias("reason"), (F.col("_k") - 1).alias("rows")),
                ),
            ).otherwise(F.array(F.struct(F.col("_r").alias("reason"), F.col("_k").alias("rows"))))
        ).alias("x")
    ).select("x.*")
    totals = per.groupBy("reason").agg(F.sum("rows").alias("rows"))
    spark = df.sparkSession
    listed = spark.createDataFrame([(r, i) for i, r in enumerate(reasons)], "reason string, _order int")
    return (
        listed.join(totals, "reason", "left")
        .select("reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def log_reason_rules() -> list[tuple[str, Column]]:
    c = {n: F.col(n) for n in (*_COUNTS, "total_secs")}
    plays = c["num_25"] + c["num_50"] + c["num_75"] + c["num_985"] + c["num_100"]
    return [
        ("invalid_date", parse_yyyymmdd("date").isNull()),
        ("missing_value", F.greatest(*[v.isNull().cast("int") for v in c.values()]) == 1),
        ("negative_count", F.least(*[c[n] for n in _COUNTS]) < 0),
        ("secs_out_of_range", (c["total_secs"] < 0) | (c["total_secs"] > MAX_SECONDS_PER_DAY)),
        ("unique_exceeds_plays", c["num_unq"] > plays),
    ]


def validate_user_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Usage-log rows per first broken plausibility rule; implausible rows are quarantined."""
    logs = read_raw(spark, folder, "user_logs")
    rules = log_reason_rules()
    reason = _first_reason(rules)
    quarantine = logs.withColumn("reason", reason).where(F.col("reason").isin("invalid_date", "secs_out_of_range"))
    quarantine.write.mode("overwrite").parquet(job_dir(spark, "quarantine_user_log_checks", folder))
    return _count_by_reason(logs, reason, LOG_REASONS)


def transaction_reason_rules(settings: StudySettings = DEFAULT_SETTINGS) -> list[tuple[str, Column]]:
    td, ed = parse_yyyymmdd("transaction_date"), parse_yyyymmdd("membership_expire_date")
    return [
        ("missing_msno", F.col("msno").isNull()),
        ("invalid_transaction_date", td.isNull()),
        ("invalid_expire_date", ed.isNull()),
        ("expire_before_floor", ed <= F.lit(settings.expiry_floor)),
        ("expire_before_transaction", ed < td),
    ]


def transaction_quality_report(spark: SparkSession, folder: str, settings: StudySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw payments per first broken data-quality rule."""
    tx = read_raw(spark, folder, "transactions")
    return _count_by_reason(tx, _first_reason(transaction_reason_rules(settings)), TRANSACTION_REASONS)


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payment rows occurring more than once, with their number of copies."""
    tx = read_raw(spark, folder, "transactions")
    return tx.groupBy(*tx.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


# Main date of each raw table (train has none).
MAIN_DATES = {
    "transactions": "transaction_date",
    "user_logs": "date",
    "members_v3": "registration_init_time",
    "train": None,
}


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Size, distinct users and main-date range of each raw table, with unparseable dates."""
    parts = []
    for name in RAW_TABLES:
        df = read_raw(spark, folder, name)
        date_col = MAIN_DATES[name]
        if date_col is None:
            d = F.lit(None).cast("date")
            invalid = F.lit(None).cast("bigint")
        else:
            d = parse_yyyymmdd(date_col)
            invalid = F.count_if(F.col(date_col).isNotNull() & d.isNull())
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("msno").alias("distinct_msno"),
                F.min(d).alias("min_date"),
                F.max(d).alias("max_date"),
                invalid.alias("invalid_dates"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def convert_raw_tables_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate the four raw tables and store each as its own Parquet table."""
    out = output or job_dir(spark, "raw", folder)
    return convert_raw_tables(spark, {n: table_path(folder, n) for n in RAW_TABLES}, out)
