"""Named crawl queries over a folder of crawl tables.

Each function takes a session and the folder holding the tables (``<name>.parquet``)
and returns the query's DataFrame. They are the entry points a scheduler or notebook
calls; the DataFrame-level functions they wrap live in ``operators``, ``plans``,
``sources`` and ``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe import USER_AGENT
from crawlframe.operators import archive as arc
from crawlframe.operators import extract as ext
from crawlframe.operators import hosts
from crawlframe.operators import links as lnk
from crawlframe.plans import discover as disc
from crawlframe.plans import live_fetch as live
from crawlframe.plans import page_rank as pr
from crawlframe.plans import recovery as rv
from crawlframe.plans import robots_fetch as rf
from crawlframe.sources import warc
from crawlframe.sources.tables import CrawlTables


def discover_links(spark: SparkSession, base: str, cross_host: bool = False) -> DataFrame:
    t = CrawlTables(spark, base)
    return disc.discover_links(t.crawl_manifest, t.page_archive, t.crawl_targets, cross_host)


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    return ext.extract_links(CrawlTables(spark, base).page_archive)


def extract_text(spark: SparkSession, base: str) -> DataFrame:
    return ext.extract_text(CrawlTables(spark, base).page_archive)


def text_corpus(spark: SparkSession, base: str) -> DataFrame:
    return ext.text_corpus(CrawlTables(spark, base).page_archive)


def resolve_links(spark: SparkSession, base: str) -> DataFrame:
    return lnk.resolve_links(CrawlTables(spark, base).page_archive)


def scope_links(spark: SparkSession, base: str, cross_host: bool = False) -> DataFrame:
    return lnk.scope_links(CrawlTables(spark, base).page_archive, cross_host)


def link_graph(spark: SparkSession, base: str) -> DataFrame:
    return lnk.link_graph(CrawlTables(spark, base).page_archive)


def page_rank(spark: SparkSession, base: str, damping: float = 0.85) -> DataFrame:
    """Every stored page ranked by the links from other stored pages."""
    archive = CrawlTables(spark, base).page_archive
    return pr.page_rank(arc.current_versions(archive), lnk.link_graph(archive), damping)


def export_warc(spark: SparkSession, base: str) -> DataFrame:
    """Every archive write as a WARC record; ``sources.warc.write_warc`` puts them into files."""
    return warc.warc_records(CrawlTables(spark, base).page_archive)


def site_graph(spark: SparkSession, base: str) -> DataFrame:
    return lnk.site_graph(lnk.link_graph(CrawlTables(spark, base).page_archive))


def url_hosts(spark: SparkSession, base: str) -> DataFrame:
    return hosts.url_hosts(CrawlTables(spark, base).crawl_targets)


def storage_keys(spark: SparkSession, base: str) -> DataFrame:
    return hosts.storage_keys(CrawlTables(spark, base).crawl_targets)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    return arc.archive_pages(CrawlTables(spark, base).page_archive)


def load_pages(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return arc.load_pages(t.crawl_manifest, t.page_archive)


def missing_archive_pages(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return arc.missing_archive_pages(t.crawl_manifest, t.page_archive)


def storage_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    return arc.storage_key_collisions(CrawlTables(spark, base).page_archive)


def page_changes(spark: SparkSession, base: str) -> DataFrame:
    return arc.page_changes(CrawlTables(spark, base).page_archive)


# --- fetch outcomes --------------------------------------------------------

from crawlframe.operators import fetch as fe
from crawlframe.operators import robots as rb


def classify_responses(spark: SparkSession, base: str) -> DataFrame:
    return fe.classify_responses(CrawlTables(spark, base).fetch_attempts)


def attempt_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return fe.attempt_outcomes(CrawlTables(spark, base).fetch_attempts)


def retry_times(spark: SparkSession, base: str) -> DataFrame:
    return fe.retry_times(CrawlTables(spark, base).fetch_attempts)


def parse_manifest(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return fe.parse_manifest(t.fetch_attempts, t.crawl_targets)


def dead_letters(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return fe.dead_letters(t.fetch_attempts, t.crawl_targets)


def dead_letter_summary(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return fe.dead_letter_summary(fe.dead_letters(t.fetch_attempts, t.crawl_targets),
                                  fe.attempt_outcomes(t.fetch_attempts))


def storage_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return fe.storage_dead_letters(t.crawl_log, t.crawl_targets)


def replay_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return rv.replay_dead_letters(rv.open_letters(t.queue_messages, t.page_archive))


def recover_queues(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return rv.recover_queues(t.crawl_targets, t.robots_files, t.fetch_attempts, t.page_archive, t.crawl_log)


def attempt_success_by_try(spark: SparkSession, base: str) -> DataFrame:
    return fe.attempt_success_by_try(fe.attempt_outcomes(CrawlTables(spark, base).fetch_attempts))


def broken_links(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return lnk.broken_links(lnk.link_graph(t.page_archive), fe.attempt_outcomes(t.fetch_attempts))


# --- robots.txt ------------------------------------------------------------

def robots_rules(spark: SparkSession, base: str) -> DataFrame:
    return rb.robots_rules(CrawlTables(spark, base).robots_files)


def robots_groups(spark: SparkSession, base: str) -> DataFrame:
    return rb.robots_groups(rb.robots_rules(CrawlTables(spark, base).robots_files))


def robots_filter(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return rb.robots_filter(t.crawl_targets, t.robots_files)


def host_delays(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return rb.host_delays(t.crawl_targets, t.robots_files)


def robots_targets(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return rb.robots_targets(t.crawl_targets, t.robots_files)


# --- frontier --------------------------------------------------------------

from crawlframe.operators import frontier as fr


def seed_frontier(spark: SparkSession, base: str) -> DataFrame:
    return fr.seed_frontier(CrawlTables(spark, base).seed_lists)


def seed_crawl(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return fr.seed_crawl(t.seed_lists, t.crawl_targets)


def frontier_admit(spark: SparkSession, base: str) -> DataFrame:
    return fr.frontier_admit(CrawlTables(spark, base).crawl_targets)


def frontier_batch(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    t = CrawlTables(spark, base)
    return fr.frontier_batch(t.crawl_targets, t.fetch_attempts, n)


def frontier_backlog_by_host(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return fr.frontier_backlog_by_host(t.crawl_targets, t.fetch_attempts)


def host_slots(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return fr.host_slots(t.crawl_targets, t.robots_files)


def politeness_violations(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    starts = fe.classify_attempts(t.fetch_attempts).select("url", "attempt", "ts")
    return fr.politeness_violations(starts, t.robots_files)


def fetch_pages(spark: SparkSession, base: str) -> DataFrame:
    from crawlframe.operators.fetching import replay_fetch

    t = CrawlTables(spark, base)
    return replay_fetch(fr.host_slots(t.crawl_targets, t.robots_files), t.fetch_attempts)


def fetch_robots(spark: SparkSession, base: str) -> DataFrame:
    """The robots.txt response of every target host after redirects, from recorded responses."""
    t = CrawlTables(spark, base)
    return rf.fetch_robots(rf.robots_lookups(t.crawl_targets), rf.recorded(t.robots_responses))


def live_fetch_round(spark: SparkSession, base: str, user_agent: str = USER_AGENT) -> DataFrame:
    """Every try of a round that fetches all allowed targets until they are settled, answered from the attempt log."""
    t = CrawlTables(spark, base)
    return live.replay_fetches(live.allowed_targets(t.crawl_targets, t.robots_files, user_agent), t.fetch_attempts)


def duplicate_pushes(spark: SparkSession, base: str) -> DataFrame:
    return fr.duplicate_pushes(CrawlTables(spark, base).crawl_targets)


# --- metrics ---------------------------------------------------------------

from crawlframe.operators import metrics as mt


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return mt.crawl_facts(CrawlTables(spark, base).crawl_log)


def pages_fetched(spark: SparkSession, base: str) -> DataFrame:
    return mt.pages_fetched(_facts(spark, base))


def fetch_errors(spark: SparkSession, base: str) -> DataFrame:
    return mt.fetch_errors(_facts(spark, base))


def robots_blocked(spark: SparkSession, base: str) -> DataFrame:
    return mt.robots_blocked(_facts(spark, base))


def pages_parsed(spark: SparkSession, base: str) -> DataFrame:
    return mt.pages_parsed(_facts(spark, base))


def links_found(spark: SparkSession, base: str) -> DataFrame:
    return mt.links_found(_facts(spark, base))


def storage_errors(spark: SparkSession, base: str) -> DataFrame:
    return mt.storage_errors(_facts(spark, base))


def fetch_latency(spark: SparkSession, base: str) -> DataFrame:
    return mt.fetch_latency(_facts(spark, base))


def parse_latency(spark: SparkSession, base: str) -> DataFrame:
    return mt.parse_latency(_facts(spark, base))


def storage_latency(spark: SparkSession, base: str) -> DataFrame:
    return mt.storage_latency(_facts(spark, base))


def queue_backlog(spark: SparkSession, base: str) -> DataFrame:
    return mt.queue_backlog(CrawlTables(spark, base).queue_events)


def crawl_health_report(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return mt.crawl_health_report(t.crawl_log, t.queue_events)


def fetch_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return mt.fetch_latency_quantiles(CrawlTables(spark, base).crawl_log)


def distinct_urls_per_host_approx(spark: SparkSession, base: str) -> DataFrame:
    return mt.distinct_urls_per_host_approx(CrawlTables(spark, base).crawl_log)


# --- pipelines -------------------------------------------------------------

from crawlframe.plans import closure as cl
from crawlframe.plans import fetch_round as fround

DEFAULT_LIST_ID = 0


def fetch_round(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return fround.fetch_round(t.crawl_targets, t.robots_files, t.fetch_attempts)


def host_crawl_summary(spark: SparkSession, base: str) -> DataFrame:
    return fround.host_crawl_summary(fetch_round(spark, base))


def depth_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return fround.depth_outcomes(fetch_round(spark, base))


def robots_refresh(spark: SparkSession, base: str, max_age_days: int = 7) -> DataFrame:
    t = CrawlTables(spark, base)
    return rb.robots_refresh(t.robots_files, t.crawl_targets, max_age_days)


def crawl_closure(spark: SparkSession, base: str, list_id: int = DEFAULT_LIST_ID,
                  max_depth: int | None = None) -> DataFrame:
    t = CrawlTables(spark, base)
    return cl.crawl_closure(spark, t.seed_lists, t.robots_files, t.fetch_attempts,
                            t.page_archive, list_id, max_depth)


def crawl_levels(spark: SparkSession, base: str, list_id: int = DEFAULT_LIST_ID,
                 max_depth: int | None = None) -> DataFrame:
    return cl.crawl_levels(crawl_closure(spark, base, list_id, max_depth))


def closure_rounds(spark: SparkSession, base: str, list_id: int = DEFAULT_LIST_ID,
                   max_depth: int | None = None) -> DataFrame:
    return cl.closure_rounds(crawl_closure(spark, base, list_id, max_depth))


def host_reachability(spark: SparkSession, base: str, list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    t = CrawlTables(spark, base)
    edges = lnk.site_graph(lnk.link_graph(t.page_archive))
    return cl.host_reachability(spark, t.seed_lists, edges, list_id)


# --- JSON records ----------------------------------------------------------

from crawlframe.sources import records as rec


def crawl_records_json(spark: SparkSession, base: str) -> DataFrame:
    return rec.crawl_records_json(CrawlTables(spark, base).queue_messages)


def export_crawl_records(spark: SparkSession, base: str) -> DataFrame:
    t = CrawlTables(spark, base)
    return rec.export_crawl_records(t.crawl_targets, t.crawl_manifest)


# --- streams ---------------------------------------------------------------
# Each stream query reads the table's own files, some at a time, and returns the sink.

import os as _os

from crawlframe.session import new_run_dir, ship_package
from crawlframe.streaming import crawl as sc
from crawlframe.streaming import jobs as sj
from crawlframe.streaming.source import table_files

#: Files of a table in one micro-batch.
STREAM_FILES = 200


def _stream(spark: SparkSession, base: str, name: str, job, *sides: DataFrame, **options):
    """Run a streaming job of ``streaming.jobs`` over table ``name`` in a folder of its own."""
    ship_package(spark)
    return job(spark, table_files(base, name), *sides, new_run_dir(spark, job.__name__), max_files=STREAM_FILES, **options)


def stream_frontier(spark: SparkSession, base: str) -> DataFrame:
    return _stream(spark, base, "crawl_targets", sj.stream_frontier)


def stream_crawl(spark: SparkSession, base: str, cross_host: bool = False) -> DataFrame:
    """Every URL reachable from any seed list with its outcome, as the lists arrive."""
    t, run_dir = CrawlTables(spark, base), new_run_dir(spark, "stream_crawl")
    web = cl.recorded_web(spark, t.robots_files, t.fetch_attempts, t.page_archive, run_dir)
    return sc.stream_crawl(spark, table_files(base, "seed_lists"), web, run_dir, cross_host)


def stream_parse(spark: SparkSession, base: str, cross_host: bool = False) -> DataFrame:
    hrefs_dir = _os.path.join(new_run_dir(spark, "stream_parse"), "hrefs")
    disc.archive_hrefs(CrawlTables(spark, base).page_archive).write.parquet(hrefs_dir)
    return _stream(spark, base, "crawl_manifest", sj.stream_parse, spark.read.parquet(hrefs_dir), cross_host=cross_host)


def stream_host_slots(spark: SparkSession, base: str) -> DataFrame:
    delays_dir = _os.path.join(new_run_dir(spark, "stream_host_slots"), "delays")
    rb.delays_of(CrawlTables(spark, base).robots_files).select(
        "host", F.greatest(F.col("robots_ms"), F.lit(1000)).alias("delay_ms")).write.parquet(delays_dir)
    return _stream(spark, base, "crawl_targets", sj.stream_host_slots, spark.read.parquet(delays_dir))


def stream_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _stream(spark, base, "crawl_log", sj.stream_metrics)[0]


def stream_event_rates(spark: SparkSession, base: str) -> DataFrame:
    return _stream(spark, base, "crawl_log", sj.stream_event_rates)


def stream_queue_backlog(spark: SparkSession, base: str) -> DataFrame:
    return _stream(spark, base, "queue_events", sj.stream_queue_backlog)


def stream_attempt_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return _stream(spark, base, "fetch_attempts", sj.stream_attempt_outcomes)[0]


def stream_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """The dead letters that stand once all attempt rows have arrived."""
    return _stream(spark, base, "fetch_attempts", sj.stream_attempt_outcomes)[1].select("target.url", "error", "time")
