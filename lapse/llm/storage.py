"""Tables and files that a job keeps in the cluster's shared folder while it works.

The folder comes from ``spark.checkpoint.dir``; every executor sees it, so work
that a lost executor had finished is still there.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lapse.settings import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder in the shared folder that nothing else uses."""
    return shared_dir(spark, f"{name}-{uuid.uuid4().hex}")


def keep(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and return what was written, cutting its lineage."""
    spark = table.sparkSession
    path = new_folder(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; for use inside tasks."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), path
    system, inside = fs.FileSystem.from_uri(path)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), inside


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
