"""Typed scans of the crawl tables.

Every table is read with an explicit schema, so a changed file never changes a type and
Parquet column pruning and filter pushdown apply to the declared columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "seed_lists": T.StructType([
        T.StructField("list_id", T.LongType()),
        T.StructField("seeds", T.StringType()),
        T.StructField("cross_domain", T.BooleanType()),
        T.StructField("submitted_at", _TS),
    ]),
    "crawl_targets": T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("enqueued_at", _TS),
    ]),
    "fetch_attempts": T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("ts", _TS),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body_bytes", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("duration_us", T.LongType()),
        T.StructField("worker", T.StringType()),
    ]),
    "page_archive": T.StructType([
        T.StructField("storage_key", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("saved_at", _TS),
    ]),
    "crawl_manifest": T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("storage_key", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("saved_at", _TS),
    ]),
    "robots_files": T.StructType([
        T.StructField("host", T.StringType()),
        T.StructField("scheme", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", _TS),
    ]),
    "robots_responses": T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "crawl_log": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", _TS),
        T.StructField("op", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("duration_us", T.LongType()),
        T.StructField("n_links", T.IntegerType()),
        T.StructField("host", T.StringType()),
        T.StructField("url", T.StringType()),
    ]),
    "queue_events": T.StructType([
        T.StructField("ts", _TS),
        T.StructField("queue_name", T.StringType()),
        T.StructField("delta", T.IntegerType()),
    ]),
    "queue_messages": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("queue_name", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("pushed_at", _TS),
    ]),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: a Parquet file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class CrawlTables:
    """Lazy access to the crawl tables of one folder: ``CrawlTables(spark, base).crawl_targets``."""

    def __init__(self, spark: SparkSession, base: str):
        from crawlframe.session import ship_package

        self.spark = spark
        self.base = base
        ship_package(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
