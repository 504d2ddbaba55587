"""Retry outcomes, backoff times, hand-off rows and dead letters on hand-built attempts."""

from __future__ import annotations

import datetime as dt

from crawlframe.operators import fetch as fe
from crawlframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2)
TIMEOUT = 'Get "http://a.test/7": context deadline exceeded'  # made-up error text for the test


def _attempts(spark):
    rows = []

    def add(url, n, status, body=100, err=None, dur=1000):
        rows.append((url, n, T0 + dt.timedelta(seconds=10 * n), status, "text/html", body, err, dur, "w"))

    add("http://a.test/0", 0, 200)
    add("http://a.test/6", 0, 503, None, "non-200 status code: 503")
    add("http://a.test/6", 1, 200)
    add("http://a.test/7", 0, 0, None, TIMEOUT)
    add("http://a.test/7", 1, 503, None, "non-200 status code: 503")
    add("http://a.test/7", 2, 200)
    add("http://a.test/8", 2, 404, None, "non-200 status code: 404")
    add("http://a.test/8", 0, 500, None, "non-200 status code: 500")
    add("http://a.test/8", 1, 503, None, "non-200 status code: 503")
    add("http://a.test/9", 0, 500, None, "non-200 status code: 500")
    add("http://a.test/n", 0, 200, None)
    add("http://a.test/e", 0, 200, 0)
    add("http://a.test/e", 0, 200, 0)  # logged twice
    return spark.createDataFrame(rows, SCHEMAS["fetch_attempts"])


def test_outcomes(spark):
    got = {r.url: (r.outcome, r.n_attempts, r.final_attempt, r.status_code, r.error)
           for r in fe.attempt_outcomes(_attempts(spark)).collect()}
    assert got == {
        "http://a.test/0": ("success", 1, 0, 200, None),
        "http://a.test/6": ("success", 2, 1, 200, None),
        "http://a.test/7": ("success", 3, 2, 200, None),
        "http://a.test/8": ("failed", 3, 2, 404, "non-200 status code: 404"),
        "http://a.test/9": ("pending", 1, 0, 500, "non-200 status code: 500"),
        "http://a.test/n": ("failed", 1, 0, 200, "Nil Body Response"),
        "http://a.test/e": ("success", 1, 0, 200, None),
    }


def test_retry_window_and_repeatability(spark):
    a = _attempts(spark)
    first = fe.retry_times(a).collect()
    again = fe.retry_times(a).collect()
    assert first == again
    (r,) = first
    end = T0 + dt.timedelta(microseconds=1000)
    assert r.attempt == 1
    assert end + dt.timedelta(seconds=1) <= r.next_at < end + dt.timedelta(seconds=1.5)


def test_backoff_cap(spark):
    rows = [("http://a.test/x", i, T0, 500, None, None, "non-200 status code: 500", 0, "w") for i in range(7)]
    a = spark.createDataFrame(rows, SCHEMAS["fetch_attempts"])
    (r,) = fe.retry_times(a, max_attempts=10).collect()
    assert r.attempt == 7
    assert T0 + dt.timedelta(seconds=32) <= r.next_at < T0 + dt.timedelta(seconds=48)


def test_dead_letters_and_manifest(spark):
    a = _attempts(spark)
    targets = spark.createDataFrame([("http://a.test/8", None, 3, T0), ("http://a.test/8", None, 1, T0),
                                     ("http://a.test/6", None, 2, T0)], SCHEMAS["crawl_targets"])
    letters = {r.target.url: (r.target.depth, r.error) for r in fe.dead_letters(a, targets).collect()}
    assert letters == {"http://a.test/8": (1, "non-200 status code: 404"),
                       "http://a.test/n": (None, "Nil Body Response")}
    manifest = {r.url: (r.storage_key, r.depth) for r in fe.parse_manifest(a, targets).collect()}
    assert manifest["http://a.test/6"] == ("a.test/6", 2)
    assert manifest["http://a.test/0"] == ("a.test/0", None)
