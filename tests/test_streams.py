"""Streams equal their batch jobs, across several micro-batches and a restart."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlframe import queries as Q
from crawlframe.operators import robots as rb
from crawlframe.plans.discover import archive_hrefs
from crawlframe.sources.tables import read_table
from crawlframe.streaming import jobs as sj
from conftest import rows_of


def _two_phase(spark, base, table, tmp_dir, run, shuffled=False):
    """Cut ``table`` into 5 files in row order; stream the first 2, stop, add the rest, resume.

    ``shuffled`` rows arrive in random order, and some of them a second time.
    """
    rows = pq.read_table(os.path.join(base, f"{table}.parquet"))
    if shuffled:
        order = np.random.default_rng(3).permutation(len(rows))
        rows = rows.take(np.concatenate((order, order[::7])))
    live, run_dir = os.path.join(tmp_dir, "live"), os.path.join(tmp_dir, "run")
    os.makedirs(live)
    size = len(rows) // 5 + 1
    for n in range(5):
        if n == 2:
            run(live, run_dir)
        path = os.path.join(live, f"{n}.parquet")
        pq.write_table(rows.slice(n * size, size), path)
        # The source takes the oldest file first.
        os.utime(path, (time.time() - 100 + 10 * n,) * 2)
    return run(live, run_dir)


def test_stream_frontier(spark, sf001, tmp_dir):
    out = _two_phase(spark, sf001, "crawl_targets", tmp_dir,
                     lambda src, rd: sj.stream_frontier(spark, src, rd))
    targets = read_table(spark, sf001, "crawl_targets")
    assert out.count() == out.select("url").distinct().count()
    assert rows_of(out.select("url")) == rows_of(targets.select("url").distinct())
    assert out.join(targets, ["url", "depth"], "left_anti").count() == 0


def test_stream_parse(spark, sf001, tmp_dir):
    hrefs_dir = os.path.join(tmp_dir, "hrefs")
    archive_hrefs(read_table(spark, sf001, "page_archive")).write.parquet(hrefs_dir)
    hrefs = spark.read.parquet(hrefs_dir)
    out = _two_phase(spark, sf001, "crawl_manifest", tmp_dir,
                     lambda src, rd: sj.stream_parse(spark, src, hrefs, rd))
    from crawlframe.plans.discover import scoped_links
    manifest = read_table(spark, sf001, "crawl_manifest").select("url", "storage_key", "depth").distinct()
    batch = scoped_links(manifest, hrefs).withColumn("child_depth", (F.col("depth") + 1).cast("int"))
    assert rows_of(out) == rows_of(batch.select(*out.columns))


def test_stream_host_slots(spark, sf001, tmp_dir):
    robots = read_table(spark, sf001, "robots_files")
    delays = rb.delays_of(robots).select("host", F.greatest("robots_ms", F.lit(1000)).alias("delay_ms"))
    out = _two_phase(spark, sf001, "crawl_targets", tmp_dir,
                     lambda src, rd: sj.stream_host_slots(spark, src, delays, rd))
    batch = Q.host_slots(spark, sf001)
    assert rows_of(out.select(*batch.columns)) == rows_of(batch)


def test_stream_metrics(spark, sf001, tmp_dir):
    out = _two_phase(spark, sf001, "crawl_log", tmp_dir,
                     lambda src, rd: sj.stream_metrics(spark, src, rd)[0])
    batch = Q.crawl_health_report(spark, sf001).where(F.col("metric") != "queue_backlog")
    assert rows_of(out) == rows_of(batch)


def test_stream_queue_backlog(spark, sf001, tmp_dir):
    out = _two_phase(spark, sf001, "queue_events", tmp_dir,
                     lambda src, rd: sj.stream_queue_backlog(spark, src, rd))
    assert rows_of(out) == rows_of(Q.queue_backlog(spark, sf001))


def test_stream_event_rates(spark, sf001, tmp_dir):
    out = _two_phase(spark, sf001, "crawl_log", tmp_dir, lambda src, rd: sj.stream_event_rates(spark, src, rd))
    events = read_table(spark, sf001, "crawl_log").dropDuplicates(["event_id"])
    batch = events.groupBy(F.date_trunc("minute", "ts").alias("minute_start"), "op").agg(F.count("*").alias("events"))
    assert rows_of(out) == rows_of(batch) == rows_of(Q.stream_event_rates(spark, sf001))


@pytest.mark.parametrize("shuffled", [False, True])
def test_stream_dead_letters(spark, sf001, tmp_dir, shuffled):
    out = _two_phase(spark, sf001, "fetch_attempts", tmp_dir, lambda src, rd: sj.stream_attempt_outcomes(spark, src, rd)[1], shuffled)
    batch = Q.dead_letters(spark, sf001).select("target.url", "error", "time")
    assert rows_of(out.select("target.url", "error", "time")) == rows_of(batch)


def test_stream_attempt_outcomes(spark, sf001, tmp_dir):
    holder = {}

    def run(src, rd):
        holder["out"] = sj.stream_attempt_outcomes(spark, src, rd)
        return holder["out"][0]

    out = _two_phase(spark, sf001, "fetch_attempts", tmp_dir, run)
    assert rows_of(out) == rows_of(Q.attempt_outcomes(spark, sf001))
    letters = holder["out"][1]
    failed = Q.attempt_outcomes(spark, sf001).where("outcome = 'failed'")
    assert letters.count() == failed.count() == letters.select("target.url").distinct().count()


@pytest.mark.parametrize("name", ["stream_frontier", "stream_queue_backlog", "stream_dead_letters"])
def test_registered_stream_queries_run(spark, sf0001, name):
    assert getattr(Q, name)(spark, sf0001).count() > 0


def test_stream_slot_laws_on_shuffled_input(spark, data_root):
    import pandas as pd
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd tables")
    out = Q.stream_host_slots(spark, base).toPandas().sort_values(["host", "seq"])
    assert (out.slot_at >= out.ready_at).all()
    gaps = out.groupby("host").slot_at.diff().dropna()
    assert (gaps >= pd.to_timedelta(out.loc[gaps.index, "delay_ms"], unit="ms")).all()
    assert all(list(g.seq) == list(range(1, len(g) + 1)) for _, g in out.groupby("host"))
