"""Existence checks and marker files on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _resolved(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _resolved(spark, path)
    return fs.exists(where)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, or leave the one that is there."""
    fs, where = _resolved(spark, path)
    fs.createNewFile(where)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether the folder ``path`` exists and holds more than marker and hidden files."""
    fs, where = _resolved(spark, path)
    return fs.exists(where) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(where))


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet table at ``path``; empty only if there is none yet."""
    return spark.read.parquet(path) if has_data(spark, path) else spark.createDataFrame([], schema)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, where = _resolved(spark, path)
    fs.mkdirs(where)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Only for folders that the caller made itself in this run."""
    fs, where = _resolved(spark, path)
    fs.delete(where, True)
