"""robots.txt lookups against a plain loop over recorded responses, and on a made-up web."""

from __future__ import annotations

import datetime as dt
import re

from crawlframe import queries as Q
from crawlframe.functions.urls import resolve_reference
from crawlframe.operators.robots import robots_rules
from crawlframe.plans import robots_fetch as rf

REDIRECTS = (301, 302, 303, 307, 308)


def _look_up(url, web):
    for n in range(1, 11):
        status, location, body = web.get(url, (0, None, None))
        if status not in REDIRECTS or not location:
            return status, body if status else None, url, n
        target = resolve_reference(url, location)
        if target is None or not re.match("https?:", target) or n == 10:
            return 0, None, url, n
        url = target


def test_recorded_lookups(spark, sf001):
    web = {r.url: (r.status_code, r.location, r.body) for r in spark.read.parquet(f"{sf001}/robots_responses.parquet").collect()}
    first = {}
    hosts = {r.url: r.host for r in Q.url_hosts(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/crawl_targets.parquet").orderBy("enqueued_at", "url").collect():
        if hosts.get(r.url) and re.match("(?i)https?:", r.url):
            first.setdefault(hosts[r.url], r.url.split(":")[0].lower())
    found = Q.fetch_robots(spark, sf001).collect()
    assert {r.host: r.scheme for r in found} == first and len(found) == len(first)
    for r in found:
        assert (r.status_code, r.body, r.final_url, r.requests) == _look_up(f"{r.scheme}://{r.host}/robots.txt", web), r.host


def test_requested_lookups(spark, tmp_dir):
    web = {"http://loop.test/robots.txt": (301, "/robots.txt", None), "http://ok.test/robots.txt": (302, "//www.ok.test/r", ""),
           "http://www.ok.test/r": (200, None, "User-agent: *\nDisallow: /x"), "https://file.test/robots.txt": (302, "file:///etc/passwd", None),
           "http://bad.test/robots.txt": (307, "http://%zz/", None), "http://empty.test/robots.txt": (301, "", "moved"),
           "http://down.test/robots.txt": (503, None, "busy")}
    asked = rf.requested(fetch=lambda url: web.get(url, (0, None, None)))
    at = dt.datetime(2026, 3, 2)
    urls = [f"http://{h}.test/a" for h in ("loop", "ok", "bad", "empty", "down", "gone")] + ["HTTPS://file.test/", "ftp://ok.test/", "mailto:x", "//ok.test/"]
    targets = spark.createDataFrame([(u, at) for u in urls], "url string, enqueued_at timestamp")
    found = {r.host: (r.status_code, r.body, r.requests) for r in rf.fetch_robots(rf.robots_lookups(targets), asked).collect()}
    assert found == {"loop.test": (0, None, 10), "ok.test": (200, web["http://www.ok.test/r"][2], 2), "bad.test": (0, None, 1),
                     "empty.test": (301, "moved", 1), "down.test": (503, "busy", 1), "gone.test": (0, None, 1), "file.test": (0, None, 1)}
    for _ in range(2):
        rows = rf.run_fetch_robots(targets, tmp_dir, 0, asked)
        assert rows.count() == 7 and [r.value for r in robots_rules(rows).collect()] == ["/x"]
    assert spark.read.parquet(tmp_dir).count() == 7


def test_web_requests_read_no_local_files():
    assert rf.single_request(1.0, "test")("file:///etc/hostname") == (0, None, None)
