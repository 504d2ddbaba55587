"""Stream sources and sinks: folders of Parquet files that arrive in order.

A file stream source reads a table's own files and takes new ones oldest first,
``max_files`` per micro-batch. Sinks keep each micro-batch under its id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crawlframe.sources.files import has_data


def table_files(base: str, name: str) -> str:
    """The files of table ``name`` under ``base`` as a stream source, be it one file or a folder.

    A stream takes a single file only by a pattern, so the last letter is written as one.
    """
    return os.path.join(base, f"{name}.parque[t]")


def read_stream(spark: SparkSession, schema: T.StructType, folder: str,
                max_files: int = 1) -> DataFrame:
    """Stream the Parquet files of ``folder`` with ``schema``, ``max_files`` per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(folder))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to disk, for state that grows."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def batch_writer(out_dir: str):
    """foreachBatch function writing each micro-batch under ``batch=<id>``.

    A batch that runs again after a restart overwrites its own folder, so the sink
    holds every batch exactly once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))
    return write


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All batches written by ``batch_writer`` (with a ``batch`` column)."""
    if not has_data(spark, out_dir):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    return spark.read.option("basePath", out_dir).parquet(out_dir)
