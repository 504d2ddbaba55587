"""Fetching with retries: start-time laws on replayed answers, and a live round that is stopped (made-up web)."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import defaultdict

import pytest

from crawlframe import queries as Q
from crawlframe.plans import live_fetch

SECOND = dt.timedelta(seconds=1)


def _gaps(starts):
    return [b - a for a, b in zip(sorted(starts), sorted(starts)[1:])]


def test_replayed_tries_keep_all_laws(spark, sf001):
    targets = spark.read.parquet(f"{sf001}/crawl_targets.parquet")
    queued = dict(targets.groupBy("url").agg({"enqueued_at": "min"}).collect())
    verdict = {r.url: r.outcome for r in Q.fetch_round(spark, sf001).collect()}
    hosts = {r.url: r.host for r in Q.url_hosts(spark, sf001).collect()}
    delays = {r.host: r.delay_ms for r in Q.host_delays(spark, sf001).collect()}
    answers = {(r.url, r.attempt): r for r in Q.classify_responses(spark, sf001).collect()}
    took = defaultdict(int)
    for r in spark.read.parquet(f"{sf001}/fetch_attempts.parquet").orderBy("ts", "duration_us").collect():
        took[r.url, r.attempt] = r.duration_us
    tries, starts = defaultdict(list), defaultdict(list)
    for r in Q.live_fetch_round(spark, sf001).collect():
        tries[r.url].append(r)
        starts[hosts[r.url]].append(r.started_at)
        known = answers.get((r.url, r.attempt))
        assert (r.status_code, r.outcome) == ((known.status_code, known.outcome) if known else (0, "network_error"))
    assert set(tries) == {url for url, outcome in verdict.items() if outcome not in ("invalid", "blocked")}
    for url, made in tries.items():
        made.sort(key=lambda r: r.attempt)
        assert [r.attempt for r in made] == list(range(len(made))) and made[0].started_at >= queued[url]
        assert all(r.status_code != 200 for r in made[:-1]) and (made[-1].status_code == 200 or len(made) == 3)
        for one, other in zip(made, made[1:]):
            ended = one.started_at + dt.timedelta(microseconds=took[url, one.attempt])
            assert other.started_at >= ended + SECOND * 2 ** one.attempt
    for host, times in starts.items():
        assert all(gap >= dt.timedelta(milliseconds=delays[host]) for gap in _gaps(times))


def test_live_round_goes_on_after_a_stop(spark, tmp_dir):
    asked = os.path.join(tmp_dir, "asked")

    def fetch(url):
        # Each request leaves a line, so that the test sees requests of all tasks.
        with open(asked, "a") as f:
            f.write(f"{url} {time.time()}\n")
        if "flaky" in url and open(asked).read().count(url + " ") == 1:
            return 0, "", None, "timed out"
        return (503, "", None, None) if "down" in url else (200, "text/html", url.encode(), None)

    at = dt.datetime(2026, 3, 2)
    urls = ["http://a.test/1", "http://a.test/flaky", "http://a.test/2", "http://b.test/down", "ftp:x", "http://c.test/no"]
    targets = spark.createDataFrame([(u, 2, at) for u in urls] + [(urls[0], 1, at)], "url string, depth int, enqueued_at timestamp")
    robots = spark.createDataFrame([("c.test", "http", 200, "User-agent: *\nDisallow: /", at)],
                                   "host string, scheme string, status_code int, body string, fetched_at timestamp")
    out = os.path.join(tmp_dir, "out")

    class Stop(Exception):
        pass

    def stop(wave):
        raise Stop

    with pytest.raises(Stop):
        live_fetch.run_live_fetches(spark, targets, robots, out, fetch, wave_s=1.5, after_wave=stop)
    before = open(asked).read().split("\n")[:-1]
    log = live_fetch.run_live_fetches(spark, targets, robots, out, fetch, wave_s=1.5).collect()
    lines = open(asked).read().split("\n")[:-1]
    assert 0 < len(before) < len(lines) == len(log) == len({(r.url, r.attempt) for r in log})
    counts = {u: sum(r.url == u for r in log) for u in urls}
    assert counts == dict(zip(urls, [1, 2, 1, 3, 0, 0]))
    for host in ("a.test", "b.test"):
        assert all(gap >= SECOND for gap in _gaps(r.ts for r in log if r.host == host))
    pages = spark.read.parquet(f"{out}/archive").collect()
    assert {(r.url, bytes(r.body)) for r in pages} == {(u, u.encode()) for u in urls[:3]} and len(pages) == 3
    assert {(r.url, r.depth) for r in spark.read.parquet(f"{out}/manifest").collect()} == {(urls[0], 1), (urls[1], 2), (urls[2], 2)}
    letters = spark.read.parquet(f"{out}/dead_letters").collect()
    assert [(r.target.url, r.error) for r in letters] == [("http://b.test/down", "non-200 status code: 503")]


def test_a_failing_fetcher_ends_the_wave(spark, tmp_dir):
    def broken(url):
        raise RuntimeError("fetcher is broken")

    at = dt.datetime(2026, 3, 2)
    targets = spark.createDataFrame([("http://a.test/", 0, at)], "url string, depth int, enqueued_at timestamp")
    robots = spark.createDataFrame([], "host string, scheme string, status_code int, body string, fetched_at timestamp")
    with pytest.raises(Exception, match="fetcher is broken"):
        live_fetch.run_live_fetches(spark, targets, robots, tmp_dir, broken, wave_s=1)
