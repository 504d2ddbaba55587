"""Jobs that write the crawl's tables: each reads inputs, writes its outputs, and can be
rerun without adding anything twice.

Folders are Parquet; a job overwrites the outputs it owns and appends only to the
visited table, and only URLs not in it yet.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import archive as arc
from crawlframe.operators import extract as ext
from crawlframe.operators import frontier as fr
from crawlframe.operators import hosts
from crawlframe.session import new_run_dir
from crawlframe.sources.files import exists, read_or_empty

VISITED_SCHEMA = "url string, depth int"


def read_visited(spark: SparkSession, path: str) -> DataFrame:
    """The visited table at ``path`` (url, depth); empty when it does not exist yet."""
    return read_or_empty(spark, path, VISITED_SCHEMA)


def append_visited(spark: SparkSession, rows: DataFrame, path: str) -> int:
    """Append the URLs of ``rows`` (url, depth) not yet in the visited table; returns how many."""
    new = rows.select("url", F.col("depth").cast("int")).join(
        read_visited(spark, path).select("url"), "url", "left_anti")
    staged = new_run_dir(spark, "visited_append")
    new.write.parquet(staged)
    staged_rows = spark.read.parquet(staged)
    n = staged_rows.count()
    if n:
        staged_rows.write.mode("append").parquet(path)
    return n


@dataclass
class SeedResult:
    frontier_path: str
    new_targets: int


def run_seed_crawl(spark: SparkSession, seed_lists: DataFrame, visited_path: str, out_dir: str,
                   workers: int | None = None) -> SeedResult:
    """Write the round-0 frontier of ``seed_lists`` and append it to the visited table.

    ``workers`` sets the number of frontier files (the parallelism of the first fetch
    round). A finished round is final: a rerun leaves it as it is, and only adds those of
    its URLs to the visited table that a run stopped in between has left out.
    """
    path = os.path.join(out_dir, "frontier", "round=0")
    if not exists(spark, f"{path}/_SUCCESS"):
        rows = fr.seed_crawl(seed_lists, read_visited(spark, visited_path))
        if workers:
            rows = rows.repartition(workers, "url")
        rows.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    append_visited(spark, written, visited_path)
    return SeedResult(path, written.count())


def run_frontier_admit(spark: SparkSession, candidates: DataFrame, visited_path: str,
                       out_dir: str, round_no: int) -> int:
    """Admit ``candidates`` (url, depth, enqueued_at) against the visited table: write the
    admitted targets as round ``round_no`` and grow the visited table. Returns the number of
    URLs added to that table. A rerun leaves a finished round as it is."""
    path = os.path.join(out_dir, "frontier", f"round={round_no}")
    if not exists(spark, f"{path}/_SUCCESS"):
        fr.admit(candidates, read_visited(spark, visited_path)).write.mode("overwrite").parquet(path)
    return append_visited(spark, spark.read.parquet(path), visited_path)


def run_text_corpus(archive: DataFrame, out_dir: str) -> None:
    """Write the text dataset of the archive's current pages."""
    ext.text_corpus(archive).write.mode("overwrite").parquet(out_dir)


def run_url_hosts(targets: DataFrame, out_dir: str) -> None:
    """Write target hosts to ``valid`` and URLs that do not parse to ``invalid``."""
    valid, invalid = hosts.split_invalid(hosts.url_hosts(targets))
    valid.write.mode("overwrite").parquet(os.path.join(out_dir, "valid"))
    invalid.write.mode("overwrite").parquet(os.path.join(out_dir, "invalid"))


def run_load_pages(manifest: DataFrame, archive: DataFrame, out_dir: str) -> None:
    """Write loaded pages to ``pages`` and manifest rows whose key is missing to
    ``download_errors``."""
    arc.load_pages(manifest, archive).write.mode("overwrite").parquet(os.path.join(out_dir, "pages"))
    arc.missing_archive_pages(manifest, archive).withColumn("error", F.lit("download error")) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "download_errors"))


def run_parse_manifest(attempts: DataFrame, targets: DataFrame, out_dir: str, round_no: int) -> None:
    """Append the round's hand-off rows (one per successfully fetched URL) to the manifest
    table under ``round=<n>``; rerunning the round replaces it."""
    from crawlframe.operators.fetch import parse_manifest

    _write_round(parse_manifest(attempts, targets), out_dir, round_no)


def run_dead_letters(attempts: DataFrame, targets: DataFrame, out_dir: str, round_no: int) -> None:
    """Append the round's failed targets to the dead-letter table under ``round=<n>``."""
    from crawlframe.operators.fetch import dead_letters

    _write_round(dead_letters(attempts, targets), out_dir, round_no)


def _write_round(rows: DataFrame, out_dir: str, round_no: int) -> None:
    (rows.withColumn("round", F.lit(round_no)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("round").parquet(out_dir))
