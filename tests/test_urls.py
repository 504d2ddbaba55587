"""URL resolution, hosts, validity and storage keys, on hand-built rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlframe.functions.urls import (resolve, resolve_fast, resolve_reference, split_url, storage_key,
                                       url_host, url_valid)

PAGE = "http://a.test/b/c?q=1"
RESOLVE_CASES = [
    ("d", "http://a.test/b/d"),
    ("../../../g", "http://a.test/g"),
    ("#top", PAGE),
    ("", PAGE),
    ("?p=2", "http://a.test/b/c?p=2"),
    ("/é,", "http://a.test/%C3%A9,"),
    ("x y", "http://a.test/b/x%20y"),
    ("x//y", "http://a.test/b/x//y"),
    ("HTTPS://a.test/x/../y#f", "https://a.test/y"),
    ("http://u:p@a.test/", "http://u:p@a.test/"),
    ("//www.a.test/", "http://www.a.test/"),
    ("http://A.test/", "http://A.test/"),
    ("http://a.test:80/", "http://a.test:80/"),
    ("mailto:x@a.test", "mailto:x@a.test"),
    ("/%zz", None),
    ("/a(b) c", "http://a.test/a(b)%20c"),
    ("/x%2Fy é", "http://a.test/x%2Fy%20%C3%A9"),
    ("/a%41 b", "http://a.test/a%41%20b"),
    ("http://münchen.test/x", "http://münchen.test/x"),
    ("http://u!x@a.test/é", "http://u!x@a.test/%C3%A9"),
    ("/a/./b/..", "http://a.test/a/"),
    ("?", "http://a.test/b/c?"),
    ("javascript:void(0)", "javascript:void(0)"),
    ("http://a b/", None),
    ("/x?q=é z", "http://a.test/x?q=é z"),
]


@pytest.mark.parametrize("href,expected", RESOLVE_CASES)
def test_resolve_reference(href, expected):
    assert resolve_reference(PAGE, href) == expected


def test_resolve_column_matches_helper(spark):
    df = spark.createDataFrame([(PAGE, h) for h, _ in RESOLVE_CASES], "src string, href string")
    got = {r.href: r.dst for r in df.select("href", resolve(F.col("src"), F.col("href")).alias("dst")).collect()}
    assert got == {h: e for h, e in RESOLVE_CASES}


HOST_CASES = [
    ("http://A.test:80/", "A.test:80"),
    ("http://u:p@a.test/x", "a.test"),
    ("mailto:x@a.test", ""),
    ("javascript:void(0)", ""),
    ("", ""),
    ("//cdn.a.test/x", "cdn.a.test"),
    ("http://a b/", None),
    ("http://[::1/", None),
    ("http://a<b>.test/", None),
    ("http://a.test:8x/", None),
    ("http://a.test/%zz", None),
    ("http://a.test/\x01", None),
    ("http://a.test/x y", "a.test"),
    ("ftp://a.test/x", "a.test"),
    ("http://[::1]:80/", "[::1]:80"),
    ("1a:b", None),
    (":x", None),
]


def test_url_host(spark):
    df = spark.createDataFrame([(u,) for u, _ in HOST_CASES], "url string")
    got = {r.url: r.h for r in df.select("url", url_host(F.col("url")).alias("h")).collect()}
    assert got == dict(HOST_CASES)


STORAGE_CASES = [
    ("https://a.test/docs/", "a.test/docs/index.html"),
    ("http://a.test/docs/index.html", "a.test/docs/index.html"),
    ("https://a.test/docs", "a.test/docs"),
    ("https://a.test", "a.test"),
    ("http://localhost/docs", "localhost/docs/index.html"),
    ("https://a.test/x?to=/", "a.test/x?to=/index.html"),
    ("http://https://a.test/x", "a.test/x"),
    ("ftp://a.test/x", "ftp://a.test/x"),
    ("HTTPS://a.test/", "HTTPS://a.test/index.html"),
]


def test_storage_keys(spark):
    df = spark.createDataFrame([(u,) for u, _ in STORAGE_CASES], "url string")
    got = {r.url: r.k for r in df.select("url", storage_key(F.col("url")).alias("k")).collect()}
    assert got == dict(STORAGE_CASES)


_url_text = st.lists(st.sampled_from(list("ab:/?#@%.[]-_ 0é~+!") + ["%4", "%41", "http://", "//", ".."]),
                     max_size=12).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(_url_text, min_size=1, max_size=3).map("".join), min_size=1, max_size=40))
def test_column_validity_agrees_with_parser(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.v for r in df.select("url", url_valid(F.col("url")).alias("v")).collect()}
    assert got == {u: split_url(u) is not None for u in urls}


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["http://a.test/b/c", "https://A.test:8080/x/", "http://a.test",
                                           "http://u@a.test/p?q#f", "mailto:x"]),
                          st.lists(_url_text, min_size=1, max_size=3).map("".join)),
                min_size=1, max_size=40))
def test_fast_path_agrees_with_helper(spark, pairs):
    df = spark.createDataFrame(pairs, "src string, href string")
    for r in df.select("src", "href", resolve_fast(F.col("src"), F.col("href"))["url"].alias("f")).collect():
        if r.f is not None:
            assert r.f == resolve_reference(r.src, r.href)


def test_very_long_urls(spark):
    long_path = "http://a.test/" + "x%41" * 30000
    many_users = "http://" + "u@" * 20000 + "a.test/"
    many_colons = "http://" + "a:" * 20000 + "1/"
    df = spark.createDataFrame([(u,) for u in (long_path, many_users, many_colons)], "url string")
    got = [(r.v, r.h) for r in df.select(url_valid(F.col("url")).alias("v"),
                                          url_host(F.col("url")).alias("h")).collect()]
    assert got == [(True, "a.test"), (True, "a.test"), (True, "a:" * 19999 + "a:1")]
