"""Link discovery: stored pages become the next frontier round.

For every distinct parse request (url, storage_key, depth) the body stored under the
key is parsed, its links are resolved against the requested URL and filtered by scope,
and URLs never queued before become targets at depth + 1, one per URL at its minimum
depth.

The plan keeps bodies out of shuffles: pages are parsed where they are stored and the raw
links are joined to the manifest on ``storage_key``. A round's manifest names few pages of
a large archive, so its keys go to the archive first if they fit a broadcast, and only
those pages are parsed. Only the minimum depth of a
(url, storage_key) pair can reach the result, so the manifest is reduced to that first.
Candidates are aggregated per URL (map-side partial aggregation absorbs hot URLs such
as a site's home page) and the anti-join against the visited set reuses the
aggregation's hash partitioning on the URL.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.html import html_links
from crawlframe.operators.archive import VERSION_COLS, only_current
from crawlframe.operators.links import in_scope, resolve_rows, with_page_facts
from crawlframe.operators.sized import measured
from crawlframe.sources.files import exists, read_or_empty


def archive_hrefs(archive: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """(storage_key, pos, href) of every link of each key's current write.

    With ``requests`` (storage_key), pages of other keys may be left out.
    """
    pages = only_current(archive, archive)
    if requests is not None:
        keys, few = measured(requests.select("storage_key").distinct())
        pages = pages.join(keys, "storage_key", "left_semi") if few else pages
    return (pages.select("storage_key", html_links(F.col("body")).alias("links"))
            .select("storage_key", F.posexplode_outer("links").alias("pos", "href"))
            .where(F.col("pos").isNotNull())
            .select("storage_key", F.col("pos").cast("int").alias("pos"), "href"))


def write_link_round(archive_writes: DataFrame, out_dir: str, round_no: int) -> None:
    """Parse one round of archive writes into the link table under ``round=<n>``.

    Every write is parsed once, when it is archived; the table keeps
    (storage_key, saved_at, url, pos, href) so readers can pick current versions
    without touching bodies again. Rerunning a round replaces it.
    """
    parsed = archive_writes.select(*VERSION_COLS, html_links(F.col("body")).alias("links"))
    rows = (parsed.select(*VERSION_COLS, F.posexplode_outer("links").alias("pos", "href"))
            .withColumn("pos", F.col("pos").cast("int")))
    (rows.withColumn("round", F.lit(round_no)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("round").parquet(out_dir))


def current_hrefs(link_table: DataFrame, archive: DataFrame) -> DataFrame:
    """(storage_key, pos, href) of the current write of every key, from a link table
    written by ``write_link_round`` and the archive's narrow version columns."""
    cur = only_current(link_table.select(*VERSION_COLS, "pos", "href"), archive.select(*VERSION_COLS), ("storage_key", "pos"))
    return cur.where(F.col("pos").isNotNull()).select("storage_key", "pos", "href")


def parse_requests(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """Distinct (url, storage_key) parse requests with their minimum depth whose key was
    written to the archive."""
    keys = archive.select("storage_key")
    return (manifest.select("url", "storage_key", "depth").distinct()
            .groupBy("url", "storage_key").agg(F.min("depth").alias("depth"))
            .join(keys, "storage_key", "left_semi"))


def scoped_links(requests: DataFrame, hrefs: DataFrame, cross_host: bool = False) -> DataFrame:
    """In-scope resolved links of parse requests: (src_url, storage_key, depth, pos, dst_url)."""
    pages = with_page_facts(requests.withColumnRenamed("url", "src_url"), "src_url")
    res = resolve_rows(pages.join(hrefs, "storage_key"), "src_url")
    return (res.where(F.col("dst_url").isNotNull())
            .where(in_scope(cross_host))
            .select("src_url", "storage_key", "depth", "pos", "dst_url"))


def new_targets(links: DataFrame, visited: DataFrame) -> DataFrame:
    """Distinct destinations not in ``visited`` (a table with ``url``), at minimum depth + 1."""
    cand = links.groupBy(F.col("dst_url").alias("url")).agg(
        (F.min("depth") + 1).cast("int").alias("depth"))
    return cand.join(visited.select("url"), "url", "left_anti")


def discover_links(manifest: DataFrame, archive: DataFrame, visited: DataFrame,
                   cross_host: bool = False) -> DataFrame:
    """New frontier rows (url, depth) discovered on the pages of ``manifest``."""
    requests = parse_requests(manifest, archive)
    hrefs = archive_hrefs(archive, manifest)
    return new_targets(scoped_links(requests, hrefs, cross_host), visited)


@dataclass
class DiscoverResult:
    frontier_path: str
    new_targets: int
    links_found: int
    pages_parsed: int


def run_discover_round(spark: SparkSession, manifest: DataFrame, archive: DataFrame,
                       visited_path: str, out_dir: str, round_no: int,
                       cross_host: bool = False) -> DiscoverResult:
    """Write the next frontier round and grow the visited table.

    ``visited_path`` is a Parquet folder of ``url, depth`` rows (created when absent,
    appended to here). Output: ``<out_dir>/links/round=<n>`` holds the in-scope links,
    ``<out_dir>/frontier/round=<n>`` the new targets. Links found count in-scope links
    before deduplication; pages parsed counts parse requests whose body was found.
    A finished round is final: a rerun leaves its folders as they are, and only adds those of
    its targets to the visited table that a run stopped in between has left out.
    """
    requests = parse_requests(manifest, archive)
    links_dir = os.path.join(out_dir, "links", f"round={round_no}")
    frontier_dir = os.path.join(out_dir, "frontier", f"round={round_no}")
    visited = read_or_empty(spark, visited_path, "url string, depth int")
    if not exists(spark, f"{frontier_dir}/_SUCCESS"):
        scoped_links(requests, archive_hrefs(archive, manifest), cross_host).write.mode("overwrite").parquet(links_dir)
        new_targets(spark.read.parquet(links_dir), visited).write.mode("overwrite").parquet(frontier_dir)
    links = spark.read.parquet(links_dir)
    frontier = spark.read.parquet(frontier_dir)
    frontier.join(visited.select("url"), "url", "left_anti").write.mode("append").parquet(visited_path)
    return DiscoverResult(frontier_dir, frontier.count(), links.count(),
                          requests.count())
