"""URL hosts, validity and storage keys of target URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.urls import storage_key, url_host


def with_host(df: DataFrame, url_col: str = "url", host_col: str = "host") -> DataFrame:
    """Add the host of ``url_col`` (NULL when the URL does not parse)."""
    return df.withColumn(host_col, url_host(F.col(url_col)))


def distinct_urls(targets: DataFrame) -> DataFrame:
    return targets.select("url").distinct()


def url_hosts(targets: DataFrame) -> DataFrame:
    """One row per distinct target URL with its host and whether it parses."""
    return with_host(distinct_urls(targets)).select(
        "url", "host", F.col("host").isNotNull().alias("valid"))


def split_invalid(hosts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows) of a ``url_hosts`` table."""
    return hosts.where("valid"), hosts.where("NOT valid")


def storage_keys(targets: DataFrame) -> DataFrame:
    """One row per distinct target URL with the archive key derived from it."""
    return distinct_urls(targets).select("url", storage_key(F.col("url")).alias("storage_key"))


# Expected-result SQL (DuckDB, tables as views).
STORAGE_KEYS_SQL = """
WITH u AS (SELECT DISTINCT url FROM crawl_targets),
k AS (SELECT url, CASE WHEN starts_with(url, 'http://') THEN substr(url, 8) ELSE url END AS k1 FROM u),
k2 AS (SELECT url, CASE WHEN starts_with(k1, 'https://') THEN substr(k1, 9) ELSE k1 END AS k2 FROM k)
SELECT url, CASE WHEN ends_with(k2, '/') THEN k2 || 'index.html'
                 WHEN NOT contains(k2, '.') THEN k2 || '/index.html' ELSE k2 END AS storage_key
FROM k2"""
