"""The crawl service equals the crawls of all its seed lists, whatever order these arrive in."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from crawlframe import queries as Q
from crawlframe.plans import closure
from crawlframe.sources.tables import SCHEMAS, CrawlTables
from crawlframe.streaming.crawl import stream_crawl


@pytest.mark.parametrize("cross_host", [False, True])
def test_any_arrival_order(spark, sf0001, tmp_dir, cross_host):
    t = CrawlTables(spark, sf0001)
    web = closure.recorded_web(spark, t.robots_files, t.fetch_attempts, t.page_archive, tmp_dir)
    seeds = closure.seed_items(t.seed_lists).select("url").distinct().withColumn("depth", F.lit(0))
    every = closure.crawl_rounds(seeds, cross_host, web, f"{tmp_dir}/every").select("url", "outcome")
    files = f"{tmp_dir}/lists"
    lists = t.seed_lists.orderBy(F.desc(F.xxhash64("list_id"))).collect()
    third = max(1, len(lists) // 3)

    def arrive(rows):
        spark.createDataFrame(rows, t.seed_lists.schema).coalesce(1).write.mode("append").parquet(files)

    arrive(lists[:third])
    run = f"{tmp_dir}/run"
    first = stream_crawl(spark, files, web, run, cross_host, max_files=1)
    assert 0 < first.count() <= every.count()
    arrive(lists[third:2 * third])
    arrive(lists[2 * third:])
    found = stream_crawl(spark, files, web, run, cross_host, max_files=1)
    assert rows_of(found) == rows_of(every)
    assert rows_of(stream_crawl(spark, files, web, run, cross_host)) == rows_of(every)


def test_a_batch_continues_after_a_stop(spark, sf0001, tmp_dir, monkeypatch):
    t = CrawlTables(spark, sf0001)
    web = closure.recorded_web(spark, t.robots_files, t.fetch_attempts, t.page_archive, tmp_dir)
    whole = rows_of(Q.stream_crawl(spark, sf0001))
    write, rounds = closure._write_round, []

    def stopping(rows, run_dir, r):
        if r == 2 and len(rounds) == 2:
            rounds.append(-1)
            raise RuntimeError("stopped")
        rounds.append(r)
        write(rows, run_dir, r)

    monkeypatch.setattr(closure, "_write_round", stopping)
    source = os.path.join(sf0001, "seed_lists.parque[t]")
    with pytest.raises(Exception, match="stopped"):
        stream_crawl(spark, source, web, tmp_dir)
    assert rows_of(stream_crawl(spark, source, web, tmp_dir)) == whole and rounds[:4] == [0, 1, -1, 2]


def test_rounds_broadcast_only_their_pages(spark, tmp_dir, monkeypatch):
    at, urls = dt.datetime(2026, 1, 1), [f"http://a.test/{n}.html" for n in range(4)]
    tables = {
        "robots_files": [("a.test", "http", 200, "User-agent: *\nDisallow: /3", at)],
        "fetch_attempts": [(url, 0, at, 200, "text/html", 9, None, 5, "w") for url in urls],
        "page_archive": [(url[7:], url, f"<a href='/{n + 1}.html'>x</a>".encode(), "text/html", at) for n, url in enumerate(urls)]}
    web = closure.recorded_web(spark, *[spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()], tmp_dir)
    write, joins = closure._write_round, []

    def noted(rows, run_dir, r):
        joins.append(rows._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin"))
        write(rows, run_dir, r)

    monkeypatch.setattr(closure, "_write_round", noted)
    seeds = spark.createDataFrame([(urls[0], 0)], "url string, depth int")
    seen = spark.createDataFrame([("http://b.test/",)], "url string")
    found = closure.crawl_rounds(seeds, False, web, tmp_dir, seen=seen).collect()
    assert sorted(tuple(r) for r in found) == [(url, n, "blocked" if n == 3 else "stored") for n, url in enumerate(urls)]
    assert joins == [0, 1, 1, 1, 1]


def test_closure_rounds(spark, sf0001):
    rounds = {r.depth: r for r in Q.closure_rounds(spark, sf0001).collect()}
    crawl = Q.crawl_closure(spark, sf0001).collect()
    assert {d: r.urls for d, r in rounds.items()} == {d: sum(r.depth == d for r in crawl) for d in {r.depth for r in crawl}}
    assert all(r.urls == r.stored + r.failed + r.blocked + r.pending + r.invalid for r in rounds.values())
