"""Raw tables of the subscription service: declared schemas, readers, conversion.

The raw exports arrive as CSV or Parquet.  Each table has a declared schema;
reading validates the columns against it and fails on a missing or mistyped
column instead of guessing.  Conversion stores each table as Parquet with its
rows and values unchanged (raw dates stay ``yyyyMMdd`` numbers).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the four raw exports, column order as exported.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "transactions": T.StructType(
        [
            T.StructField("msno", T.StringType()),
            T.StructField("payment_method_id", T.LongType()),
            T.StructField("payment_plan_days", T.LongType()),
            T.StructField("plan_list_price", T.LongType()),
            T.StructField("actual_amount_paid", T.LongType()),
            T.StructField("is_auto_renew", T.LongType()),
            T.StructField("is_cancel", T.LongType()),
            T.StructField("transaction_date", T.LongType()),
            T.StructField("membership_expire_date", T.LongType()),
        ]
    ),
    "user_logs": T.StructType(
        [
            T.StructField("msno", T.StringType()),
            T.StructField("date", T.LongType()),
            T.StructField("num_25", T.LongType()),
            T.StructField("num_50", T.LongType()),
            T.StructField("num_75", T.LongType()),
            T.StructField("num_985", T.LongType()),
            T.StructField("num_100", T.LongType()),
            T.StructField("num_unq", T.LongType()),
            T.StructField("total_secs", T.DoubleType()),
        ]
    ),
    "members_v3": T.StructType(
        [
            T.StructField("msno", T.StringType()),
            T.StructField("city", T.LongType()),
            T.StructField("bd", T.LongType()),
            T.StructField("gender", T.StringType()),
            T.StructField("registered_via", T.LongType()),
            T.StructField("registration_init_time", T.LongType()),
        ]
    ),
    "train": T.StructType(
        [
            T.StructField("msno", T.StringType()),
            T.StructField("is_churn", T.LongType()),
        ]
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Integer types that widen to BIGINT without loss.
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in order, checking presence and type.

    Integral columns narrower than BIGINT are widened; any other difference
    raises :class:`SchemaMismatch`.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in fields:
            raise SchemaMismatch(f"{name}: missing column {f.name!r}")
        have = fields[f.name]
        if have == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.LongType) and isinstance(have, _INTEGRAL):
            cols.append(F.col(f.name).cast(T.LongType()).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType) and isinstance(have, (T.FloatType, *_INTEGRAL)):
            cols.append(F.col(f.name).cast(T.DoubleType()).alias(f.name))
        else:
            raise SchemaMismatch(
                f"{name}: column {f.name!r} is {have.simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    return df.select(*cols)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw Parquet table from a folder, validated against its schema."""
    return conform(spark.read.parquet(table_path(folder, name)), RAW_SCHEMAS[name], name)


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV export with its declared schema; bad values fail the job."""
    header = spark.read.option("header", True).csv(path).columns
    missing = [f.name for f in RAW_SCHEMAS[name].fields if f.name not in header]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {missing}")
    schema = T.StructType(
        [
            next((f for f in RAW_SCHEMAS[name].fields if f.name == c), T.StructField(c, T.StringType()))
            for c in header
        ]
    )
    df = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return conform(df, RAW_SCHEMAS[name], name)


def convert_raw_tables(
    spark: SparkSession,
    inputs: Mapping[str, str],
    output_folder: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Store each raw export as its own Parquet table under ``output_folder``.

    ``inputs`` maps a table name (one of :data:`RAW_TABLES`) to its path.
    Each table is validated, written with overwrite, and counted again after
    writing; a count that differs from the rows read fails the job.  Returns
    one row per table with ``table_name``, ``row_count`` and ``column_count``.
    """
    rows = []
    for name, path in inputs.items():
        if input_format == "csv":
            df = read_csv(spark, path, name)
        else:
            df = conform(spark.read.parquet(path), RAW_SCHEMAS[name], name)
        read_count = df.count()
        out = table_path(output_folder, name)
        df.write.mode("overwrite").parquet(out)
        written = spark.read.parquet(out)
        written_count = written.count()
        if written_count != read_count:
            raise RuntimeError(f"{name}: wrote {written_count} rows, read {read_count}")
        rows.append((name, written_count, len(written.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count bigint")
