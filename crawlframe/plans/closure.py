"""Breadth-first crawl over recorded responses, and host reachability.

The crawl from a seed list runs in rounds. Each round gives every new URL an outcome
as a fetch round does; only stored pages are expanded: the links of their key's
current archive write are resolved against the URL, filtered by scope, and URLs never
seen before form the next round at depth + 1. Blocked, failed, pending and invalid
URLs are visited but not expanded. The loop stops when a round adds nothing or the
next depth would pass ``max_depth``.

Each round is one distributed job writing the round's new URLs with their outcomes;
Spark's driver only checks whether the last round is empty. Rounds are written under
the run folder, which cuts lineage, makes the visited set a table (an anti-join per
round, exact), and lets a stopped crawl resume from its last finished round. The
archive's links are parsed once per run into a table keyed by storage key, so rounds
join small link rows rather than page bodies. Tables that grow with the crawl are joined
by shuffles: as broadcasts, they would go through Spark's driver anew in every round.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import storage_key, url_host
from crawlframe.operators.fetch import attempt_outcomes
from crawlframe.operators.frontier import seed_items
from crawlframe.operators.links import in_scope, resolve_rows, with_page_facts
from crawlframe.operators.robots import rule_sets_of
from crawlframe.operators.sized import measured
from crawlframe.plans.discover import archive_hrefs
from crawlframe.plans.fetch_round import round_outcomes
from crawlframe.session import new_run_dir
from crawlframe.sources.files import exists, touch

_DONE = "_ROUND_DONE"
#: Bytes of stored pages' URLs that a round sends to the link table, which otherwise is shuffled.
STORED_BYTES = 4 << 20


def _round_dir(run_dir: str, r: int) -> str:
    return os.path.join(run_dir, "rounds", f"round={r}")


def _finished_rounds(spark: SparkSession, run_dir: str) -> int:
    """Number of rounds fully written under ``run_dir`` (0 when none)."""
    r = 0
    while exists(spark, os.path.join(_round_dir(run_dir, r), _DONE)):
        r += 1
    return r


def list_seeds(seed_lists: DataFrame, list_id: int) -> tuple[DataFrame, bool]:
    """Distinct items of one seed list at depth 0, and the list's cross-domain flag."""
    lst = seed_lists.where(F.col("list_id") == list_id)
    flags = lst.select("cross_domain").limit(1).collect()
    cross = bool(flags[0][0]) if flags else False
    seeds = seed_items(lst).select("url").distinct().select(
        "url", F.lit(0).cast("int").alias("depth"))
    return seeds, cross


def expand(stored: DataFrame, hrefs: DataFrame, cross_host: bool) -> DataFrame:
    """Candidate (url, depth) of the links on stored pages (url, depth)."""
    keyed, few = measured(stored.select(F.col("url").alias("src_url"), "depth",
                                        storage_key(F.col("url")).alias("storage_key")), STORED_BYTES)
    pages = with_page_facts(keyed, "src_url")
    links = resolve_rows(pages.join(hrefs if few else hrefs.hint("merge"), "storage_key"), "src_url")
    kept = links.where(F.col("dst_url").isNotNull()).where(in_scope(cross_host))
    return kept.groupBy(F.col("dst_url").alias("url")).agg(
        (F.min("depth") + 1).cast("int").alias("depth"))


@dataclass
class RecordedWeb:
    """What rounds are crawled against: robots rules by host, fetch outcomes by URL, links by storage key."""

    rules: DataFrame
    outcomes: DataFrame
    hrefs: DataFrame


def recorded_web(spark: SparkSession, robots_files: DataFrame, attempts: DataFrame, archive: DataFrame,
                 run_dir: str, hrefs: DataFrame | None = None) -> RecordedWeb:
    """The recorded web as tables under ``run_dir``, written once.

    ``hrefs`` is the archive's current link table (see ``discover.current_hrefs``) when
    one is maintained; otherwise the archive is parsed here.
    """
    support = os.path.join(run_dir, "support")
    if not exists(spark, os.path.join(support, _DONE)):
        rule_sets_of(robots_files).write.mode("overwrite").parquet(os.path.join(support, "rules"))
        attempt_outcomes(attempts).write.mode("overwrite").parquet(os.path.join(support, "outcomes"))
        (hrefs if hrefs is not None else archive_hrefs(archive)).write.mode("overwrite") \
            .parquet(os.path.join(support, "hrefs"))
        touch(spark, os.path.join(support, _DONE))
    return RecordedWeb(*[spark.read.parquet(os.path.join(support, name)) for name in ("rules", "outcomes", "hrefs")])


def crawl_rounds(seeds: DataFrame, cross_host: bool, web: RecordedWeb, run_dir: str,
                 max_depth: int | None = None, seen: DataFrame | None = None) -> DataFrame:
    """Crawl breadth-first from ``seeds`` (url, depth 0), writing rounds under ``run_dir``.

    Resumes after the last finished round when ``run_dir`` already holds rounds. URLs in
    ``seen`` (url) are left alone. Returns (url, depth, outcome), one row per reached URL.
    """
    spark = seeds.sparkSession

    def unseen(rows: DataFrame) -> DataFrame:
        return rows if seen is None else rows.join(seen.hint("merge"), "url", "left_anti")

    def judged(rows: DataFrame) -> DataFrame:
        return round_outcomes(rows, web.rules.hint("merge"), web.outcomes.hint("merge"))

    r = _finished_rounds(spark, run_dir)
    if r == 0:
        _write_round(judged(unseen(seeds.select("url", "depth"))), run_dir, 0)
        r = 1
    while max_depth is None or r <= max_depth:
        last = spark.read.parquet(_round_dir(run_dir, r - 1))
        if last.limit(1).count() == 0:
            break
        stored = last.where(F.col("outcome") == "stored").select("url", "depth")
        visited = spark.read.parquet(*[_round_dir(run_dir, i) for i in range(r)]).select("url")
        new = unseen(expand(stored, web.hrefs, cross_host).join(visited.hint("merge"), "url", "left_anti"))
        _write_round(judged(new), run_dir, r)
        r += 1
    return spark.read.parquet(*[_round_dir(run_dir, i) for i in range(r)])


def _write_round(rows: DataFrame, run_dir: str, r: int) -> None:
    """Write round ``r`` (url, depth, outcome) and mark it finished."""
    out = _round_dir(run_dir, r)
    rows.select("url", "depth", "outcome").write.mode("overwrite").parquet(out)
    touch(rows.sparkSession, os.path.join(out, _DONE))


def crawl_closure(spark: SparkSession, seed_lists: DataFrame, robots_files: DataFrame,
                  attempts: DataFrame, archive: DataFrame, list_id: int,
                  max_depth: int | None = None, run_dir: str | None = None,
                  hrefs: DataFrame | None = None) -> DataFrame:
    """Every URL reachable from seed list ``list_id`` with its depth and outcome."""
    seeds, cross = list_seeds(seed_lists, list_id)
    run_dir = run_dir or new_run_dir(spark, "crawl_closure")
    web = recorded_web(spark, robots_files, attempts, archive, run_dir, hrefs)
    return crawl_rounds(seeds, cross, web, run_dir, max_depth)


def crawl_levels(closure: DataFrame) -> DataFrame:
    """Size of each breadth-first level: URLs and stored URLs per depth."""
    return closure.groupBy("depth").agg(F.count(F.lit(1)).alias("urls"),
                                        F.count_if(F.col("outcome") == "stored").alias("stored"))


def host_reachability(spark: SparkSession, seed_lists: DataFrame, site_edges: DataFrame,
                      list_id: int, run_dir: str | None = None) -> DataFrame:
    """Hosts reachable from a seed list's hosts over the host graph, with fewest hops.

    ``site_edges`` is a ``site_graph`` table; self-loops and empty destinations are
    ignored. Levels are written under the run folder, one per hop.
    """
    run_dir = run_dir or new_run_dir(spark, "host_reachability")
    items = seed_items(seed_lists.where(F.col("list_id") == list_id))
    start = (items.select(url_host(F.col("url")).alias("host"))
             .where(F.col("host").isNotNull() & (F.col("host") != "")).distinct()
             .select("host", F.lit(0).cast("int").alias("hops")))
    edges_path = os.path.join(run_dir, "edges")
    (site_edges.where((F.col("src_host") != F.col("dst_host")) & (F.col("dst_host") != ""))
     .select("src_host", "dst_host").distinct().write.mode("overwrite").parquet(edges_path))
    edges = spark.read.parquet(edges_path)
    levels = []
    level = start
    hop = 0
    while True:
        path = os.path.join(run_dir, "levels", f"hops={hop}")
        level.write.mode("overwrite").parquet(path)
        levels.append(path)
        level = spark.read.parquet(path)
        if level.limit(1).count() == 0:
            break
        seen = spark.read.parquet(*levels).select("host")
        hop += 1
        level = (level.join(edges, level["host"] == edges["src_host"])
                 .select(F.col("dst_host").alias("host")).distinct()
                 .join(seen, "host", "left_anti")
                 .select("host", F.lit(hop).cast("int").alias("hops")))
    return spark.read.parquet(*levels)


def closure_rounds(closure: DataFrame) -> DataFrame:
    """How a crawl spreads: for each breadth-first round its URLs by outcome, and hosts first reached in it."""
    hosted = closure.withColumn("host", url_host(F.col("url")))
    new_hosts = (hosted.where(F.col("host") != "").groupBy("host").agg(F.min("depth").alias("depth"))
                 .groupBy("depth").agg(F.count(F.lit(1)).alias("new_hosts")))
    rounds = closure.groupBy("depth").agg(F.count(F.lit(1)).alias("urls"), *[
        F.count_if(F.col("outcome") == o).alias(o) for o in ("stored", "failed", "blocked", "pending", "invalid")])
    return rounds.join(new_hosts, "depth", "left").withColumn("new_hosts", F.coalesce("new_hosts", F.lit(0)))
