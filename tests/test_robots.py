"""robots.txt parsing, group choice, verdicts and delays on hand-built responses."""

from __future__ import annotations

import datetime as dt

from crawlframe.operators import robots as rb
from crawlframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
BODIES = {
    "h0.test": (404, ""),
    "h1.test": (503, "User-agent: *\nDisallow: /"),
    "h2.test": (200, "User-agent: *\nDisallow: /en/\nAllow: /en/1\nCrawl-delay: 2"),
    "h3.test": (200, "User-agent: *\nDisallow: /\n\nUser-agent: other\nUser-agent: CrawlFrame\n"
                     "Disallow: /en/4\nCrawl-delay: 0.5"),
    "h4.test": (200, "User-agent: * # all\nDisallow: /*.html$\nDisallow:"),
    "h5.test": (200, "User-agent: other\nDisallow: /"),
    "h6.test": (200, "﻿user-agent: *\r\ndisallow: /search\r\nALLOW: /search?q=ka\r\n"
                     "crawl-delay: fast\r\nSitemap: https://h6.test/sitemap.xml\r\n"),
    "h7.test": (200, "Disallow: /early\nUser-agent: crawlframe/1.0\nDisallow: /tag/\nCrawl-delay: 10\n\n"
                     "User-agent: *\nDisallow: /products/"),
    "h9.test": (200, "User-agent: *\nCrawl-delay: 99999999999999999999999\n"),
}
EXPECTED = {
    "http://h0.test/en/2": (True, None, 1000),
    "http://h1.test/x": (True, None, 1000),
    "http://h2.test/en/2": (False, "/en/", 2000),
    "http://h2.test/en/12": (True, "/en/1", 2000),
    "http://h2.test/fr/": (True, None, 2000),
    "http://h3.test/en/42": (False, "/en/4", 1000),
    "http://h3.test/en/5": (True, None, 1000),
    "http://h4.test/a/b.html": (False, "/*.html$", 1000),
    "http://h4.test/a/b.html?x=1": (False, "/*.html$", 1000),
    "http://h4.test/a/b.htmlx": (True, None, 1000),
    "http://h5.test/x": (True, None, 1000),
    "http://h6.test/search?q=kat": (False, "/search", 1000),
    "http://h6.test/searching": (False, "/search", 1000),
    "http://h7.test/tag/x": (False, "/tag/", 10000),
    "http://h7.test/products/x": (True, None, 10000),
    "http://h7.test/early": (True, None, 10000),
    "http://h8.test/%2Fa+b": (True, None, 1000),
    "http://h9.test/x": (True, None, 2**63 - 1),
}


def _tables(spark):
    robots = [(h, "http", s, b, T0) for h, (s, b) in BODIES.items()]
    # A later fetch of h2 with the same body, and an earlier one that must not count.
    robots.append(("h2.test", "http", 200, "User-agent: *\nDisallow: /", T0 - dt.timedelta(days=1)))
    targets = [(u, u, 0, T0) for u in EXPECTED]
    return (spark.createDataFrame(targets, SCHEMAS["crawl_targets"]),
            spark.createDataFrame(robots, SCHEMAS["robots_files"]))


def test_verdicts_and_delays(spark):
    targets, robots = _tables(spark)
    verdicts = {r.url: (r.allowed, r.rule) for r in rb.robots_filter(targets, robots).collect()}
    delays = {r.host: r.delay_ms for r in rb.host_delays(targets, robots).collect()}
    for url, (allowed, rule, delay) in EXPECTED.items():
        assert verdicts[url] == (allowed, rule), url
        assert delays[url.split("/")[2]] == delay, url


def test_groups(spark):
    _, robots = _tables(spark)
    groups = {r.host: (r.agent, r.n_rules) for r in rb.robots_groups(rb.robots_rules(robots)).collect()}
    assert groups["h3.test"] == ("crawlframe", 1)
    assert groups["h7.test"] == ("crawlframe/1.0", 1)
    assert groups["h2.test"] == ("*", 2)
    assert "h5.test" not in groups and "h0.test" not in groups and "h1.test" not in groups


def test_rules_skip_early_lines(spark):
    _, robots = _tables(spark)
    rules = rb.robots_rules(robots).where("host = 'h7.test'").orderBy("rule_no", "agent").collect()
    assert [(r.agent, r.rule_no, r.directive, r.value) for r in rules] == [
        ("crawlframe/1.0", 0, "disallow", "/tag/"), ("crawlframe/1.0", 1, "crawl-delay", "10"),
        ("*", 2, "disallow", "/products/")]


def test_robots_targets_only_unknown_hosts(spark):
    targets, robots = _tables(spark)
    extra = spark.createDataFrame([("HTTPS://new.test:81/a", None, 0, T0), ("http://new.test:81/b", None, 0,
                                   T0 + dt.timedelta(seconds=1))], SCHEMAS["crawl_targets"])
    rows = rb.robots_targets(targets.unionByName(extra), robots).collect()
    assert {(r.host, r.scheme, r.robots_url) for r in rows} == {
        ("h8.test", "http", "http://h8.test/robots.txt"),
        ("new.test:81", "https", "https://new.test:81/robots.txt")}


def test_robots_refresh(spark):
    targets, robots = _tables(spark)
    later = robots.unionByName(spark.createDataFrame(
        [("h3.test", "HTTP", 200, "User-agent: *", T0 + dt.timedelta(days=30))], SCHEMAS["robots_files"]))
    got = {r.host: (r.reason, r.robots_url) for r in rb.robots_refresh(later, targets).collect()}
    assert got["h0.test"] == ("failed", "http://h0.test/robots.txt")
    assert got["h1.test"][0] == "failed"
    assert got["h2.test"] == ("stale", "http://h2.test/robots.txt")
    assert "h3.test" not in got


def test_depth_outcomes_add_up(spark, sf001):
    from crawlframe import queries as Q
    rows = Q.depth_outcomes(spark, sf001).collect()
    assert all(r.targets == r.stored + r.failed + r.blocked + r.pending + r.invalid for r in rows)
    assert sum(r.targets for r in rows) == Q.fetch_round(spark, sf001).count()


import re

from hypothesis import given, settings
from hypothesis import strategies as st


def _brute_match(rule: str, path: str) -> bool:
    anchored = rule.endswith("$")
    body = rule[:-1] if anchored else rule
    pattern = "^" + ".*".join(re.escape(p) for p in body.split("*")) + ("$" if anchored else "")
    return re.match(pattern, path, re.S) is not None


_rule = st.lists(st.sampled_from(["/", "a", "b", "*", ".", "$", "\\E", "(", "?", "+"]), min_size=1,
                 max_size=7).map("".join)
_path = st.lists(st.sampled_from(["/", "a", "b", ".", "$", "\\E", "(", "?", "+"]), max_size=10).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(_rule, _path), min_size=1, max_size=30))
def test_rule_matching_matches_brute_force(spark, cases):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(r, p) for r, p in cases], "value string, path string")
    rx = rb._rule_regex(F.col("value"))
    got = df.select("value", "path", F.when(rx.isNull(), F.col("path").startswith(F.col("value")))
                    .otherwise(F.regexp_like(F.col("path"), rx)).alias("m")).collect()
    for r in got:
        assert r.m == _brute_match(r.value, r.path), (r.value, r.path)


def test_hostile_wildcards_stay_fast(spark):
    import time
    from pyspark.sql import functions as F
    rule = "/" + "*a" * 30 + "*b"
    df = spark.createDataFrame([(rule, "/" + "a" * 20000)], "value string, path string")
    t = time.perf_counter()
    (r,) = df.select(F.regexp_like(F.col("path"), rb._rule_regex(F.col("value"))).alias("m")).collect()
    assert r.m is False and time.perf_counter() - t < 30


def test_line_breaks_in_paths_and_comments(spark):
    body = ("User-agent: *\nDisallow: /a*b\nDisallow: /*.html$\nDisallow: /kept # a\u2028comment\n")
    robots = spark.createDataFrame([("h.test", "http", 200, body, T0)], SCHEMAS["robots_files"])
    urls = {"http://h.test/a%0Ab": False, "http://h.test/x.html%0A": True, "http://h.test/kept": False}
    targets = spark.createDataFrame([(u, u, 0, T0) for u in urls], SCHEMAS["crawl_targets"])
    assert {r.url: r.allowed for r in rb.robots_filter(targets, robots).collect()} == urls
