"""Intermediate tables in the shared folder, and what they leave behind on disk."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from ..sources.files import remove_folder

_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    before = spark.conf.get(_FREE, "false")
    # Once the table is written, nothing reads its shuffle files again.
    spark.conf.set(_FREE, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_FREE, before)
    return spark.read.schema(frame.schema).parquet(path)


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a table in the shared folder.

    Unlike a checkpoint it has the size of its files. In a loop of joins, sizes that Spark estimates
    from one round to the next would grow into numbers of millions of digits.
    """
    return _write(frame, new_run_dir(frame.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Saves tables that are deleted at the end of the block."""
    folder, n = new_run_dir(spark, name), iter(range(1 << 30))
    try:
        yield lambda frame: _write(frame, f"{folder}/{next(n)}")
    finally:
        remove_folder(spark, folder)
