"""Checks and marks on paths of any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _open(spark, path)
    return fs.exists(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _open(spark, path)
    fs.create(p, True).close()
