"""Live fetching: GET each scheduled target at its polite slot.

Targets are hash-partitioned by host (each host's requests run in one task, one at a
time) and sorted by slot time within the partition. A task sleeps until a target's slot
before fetching it. When it is late, the host still gets the pause that its slots plan.
The fetcher is a callable, so tests and other transports can be injected; the default
one uses the standard library with the crawler's user agent and timeout.

A retried task repeats its requests, so write the result once before reading it, keep
speculation off, and overwrite by round.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe import USER_AGENT

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("ts", T.TimestampType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()), T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()), T.StructField("duration_us", T.LongType())])

#: Bodies that a task holds before it passes them on.
HELD_BYTES = 16 << 20

Fetcher = Callable[[str], tuple]  # url -> (status_code, content_type, body bytes or None, error or None)


def _now() -> pd.Timestamp:
    return pd.Timestamp.now("UTC").tz_localize(None)


def http_fetcher(timeout_s: float = 5.0, user_agent: str = USER_AGENT) -> Fetcher:
    """A fetcher using urllib: status 0 and the error text when there is no response.

    It speaks http and https only, also after redirects, so no page can make it read local files.
    """
    opener = urllib.request.OpenerDirector()
    for handler in (urllib.request.HTTPHandler, urllib.request.HTTPSHandler, urllib.request.HTTPRedirectHandler,
                    urllib.request.HTTPErrorProcessor, urllib.request.HTTPDefaultErrorHandler,
                    urllib.request.UnknownHandler):
        opener.add_handler(handler())

    def fetch(url: str):
        try:
            req = urllib.request.Request(url, headers={"User-Agent": user_agent})
            with opener.open(req, timeout=timeout_s) as resp:
                return resp.status, resp.headers.get("Content-Type", ""), resp.read(), None
        except urllib.error.HTTPError as e:
            return e.code, e.headers.get("Content-Type", "") if e.headers else "", None, \
                f"non-200 status code: {e.code}"
        except Exception as e:  # any transport failure is a network error of this attempt
            return 0, "", None, f'Get "{url}": {e}'
    return fetch


def fetch_pages(slots: DataFrame, attempt: int = 0, fetcher: Fetcher | None = None,
                wait_for_slots: bool = True) -> DataFrame:
    """One attempt row per scheduled target (url, host, slot_at).

    A 200 without a body gives body NULL; any other status gives its reason in error.
    A target without a slot is never due and gets no row.
    """

    def run(batches):
        fetch = fetcher or http_fetcher()
        last = {}  # host -> slot and start of its latest request
        for pdf in batches:
            rows, held = [], 0
            for url, host, slot in zip(pdf["url"], pdf["host"], pdf["slot_at"]):
                if wait_for_slots:
                    planned, started = last.get(host, (slot, slot))
                    pause = (max(slot, started + (slot - planned)) - _now()).total_seconds()
                    time.sleep(max(pause, 0))
                start = _now()
                last[host] = slot, start
                t0 = time.perf_counter_ns()
                status, ctype, body, error = fetch(url)
                rows.append((url, attempt, start, int(status or 0), ctype, body, error,
                             (time.perf_counter_ns() - t0) // 1000))
                held += len(body or b"")
                if held > HELD_BYTES:
                    yield pd.DataFrame(rows, columns=ATTEMPT_SCHEMA.names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=ATTEMPT_SCHEMA.names)

    ordered = slots.where(F.col("slot_at").isNotNull()).repartition("host").sortWithinPartitions("slot_at", "host")
    return ordered.select("url", "host", "slot_at").mapInPandas(run, ATTEMPT_SCHEMA)


def replay_fetch(slots: DataFrame, attempts: DataFrame, attempt: int = 0) -> DataFrame:
    """The recorded form of ``fetch_pages``: for each scheduled target (url, host, seq,
    slot_at), the logged response of try ``attempt`` (latest copy), NULL when the target
    was never tried. Body lengths stand in for bodies, which the attempt log does not hold.
    """
    tried = (attempts.where(F.col("attempt") == attempt).groupBy("url")
             .agg(F.max(F.struct("ts", "duration_us", "status_code", "content_type", "body_bytes",
                                 "error")).alias("r"))
             .select("url", "r.*"))
    return (slots.select("url", "host", "seq", "slot_at").join(tried, "url", "left")
            .select("url", "host", "seq", "slot_at", F.lit(attempt).alias("attempt"),
                    F.col("ts").alias("started_at"), "status_code", "content_type", "body_bytes",
                    "error", "duration_us"))
