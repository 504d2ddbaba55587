"""Frontier jobs: admission laws, polite slots and gap audits against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from crawlframe import queries as Q
from crawlframe.operators import fetch as fe
from crawlframe.operators import frontier as fr
from crawlframe.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2026, 3, 2)


def _slot_rows(spark, rows):
    return spark.createDataFrame(rows, "url string, host string, ready_at timestamp, delay_ms long")


def test_slot_example(spark):
    rows = [(f"u{i}", "h", T0 + dt.timedelta(seconds=s), 2000) for i, s in enumerate([0, 0, 1, 10])]
    got = fr.schedule_slots(_slot_rows(spark, rows)).orderBy("seq").collect()
    assert [(r.slot_at - T0).total_seconds() for r in got] == [0, 2, 4, 10]
    assert [r.seq for r in got] == [1, 2, 3, 4]


def _brute_slots(pdf: pd.DataFrame) -> dict:
    out = {}
    for host, g in pdf.groupby("host"):
        g = g.sort_values(["ready_at", "url"])
        last = None
        for seq, r in enumerate(g.itertuples(), start=1):
            slot = r.ready_at if last is None else max(r.ready_at, last + pd.Timedelta(milliseconds=r.delay_ms))
            out[r.url] = (seq, slot.to_pydatetime())
            last = slot
    return out


def test_slots_hot_host_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(900):  # one host holds most rows, so it spans every partition
        host = "hot.test" if i % 10 < 8 else f"h{i % 7}.test"
        rows.append((f"http://{host}/{i:04d}", host, T0 + dt.timedelta(seconds=rnd.randint(0, 600)),
                     rnd.choice([1000, 2500]) if host != "hot.test" else 1500))
    # Same delay within a host.
    delay = {}
    rows = [(u, h, t, delay.setdefault(h, d)) for u, h, t, d in rows]
    got = {r.url: (r.seq, r.slot_at) for r in fr.schedule_slots(_slot_rows(spark, rows)).collect()}
    pdf = pd.DataFrame(rows, columns=["url", "host", "ready_at", "delay_ms"])
    assert got == _brute_slots(pdf)


def test_host_slots_table_matches_brute_force(spark, sf001):
    got = Q.host_slots(spark, sf001).toPandas()
    brute = _brute_slots(got[["url", "host", "ready_at", "delay_ms"]])
    assert {r.url: (r.seq, r.slot_at.to_pydatetime()) for r in got.itertuples()} == brute
    law = got.sort_values(["host", "seq"])
    gaps = law.groupby("host")["slot_at"].diff().dropna()
    delays = law.loc[gaps.index, "delay_ms"]
    assert (gaps >= pd.to_timedelta(delays, unit="ms")).all()


def test_politeness_matches_brute_force(spark, sf001):
    got = {(r.url, r.attempt): (r.prev_ts, r.gap_ms) for r in Q.politeness_violations(spark, sf001).collect()}
    starts = Q.classify_responses(spark, sf001).join(
        fe.classify_attempts(read_table(spark, sf001, "fetch_attempts")).select("url", "attempt", "ts"),
        ["url", "attempt"]).toPandas()
    delays = {r.host: r.delay_ms for r in Q.host_delays(spark, sf001).collect()}
    hosts = {r.url: r.host for r in Q.url_hosts(spark, sf001).collect()}
    attempt_hosts = dict(zip(starts.url, [None] * len(starts)))
    fetched = spark.createDataFrame([(u,) for u in attempt_hosts], "url string")
    from crawlframe.functions.urls import url_host
    hosts.update({r.url: r.h for r in fetched.select("url", url_host(F.col("url")).alias("h")).collect()})
    starts["host"] = starts.url.map(hosts)
    starts = starts[starts.host.notna() & (starts.host != "")]
    expected = {}
    for host, g in starts.groupby("host"):
        g = g.sort_values(["ts", "url", "attempt"])
        prev = None
        for r in g.itertuples():
            if prev is not None:
                gap = r.ts - prev
                if gap < pd.Timedelta(milliseconds=delays.get(host, 1000)):
                    expected[(r.url, r.attempt)] = (prev.to_pydatetime(), gap // pd.Timedelta(milliseconds=1))
            prev = r.ts
    assert got == expected


def test_admission_laws(spark, sf001):
    targets = read_table(spark, sf001, "crawl_targets")
    admitted = fr.frontier_admit(targets)
    cut = fr.DEFAULT_CUT
    visited = targets.where(F.col("enqueued_at") < F.lit(cut)).select("url")
    grown = fr.grow_visited(visited, admitted)
    cands = targets.where(F.col("enqueued_at") >= F.lit(cut))
    assert fr.admit(cands, grown).count() == 0
    assert admitted.join(visited, "url").count() == 0
    assert admitted.count() == admitted.select("url").distinct().count()


def test_seed_crawl_rerun_adds_nothing(spark, sf001):
    lists = read_table(spark, sf001, "seed_lists")
    visited = read_table(spark, sf001, "crawl_targets").select("url")
    first = fr.seed_crawl(lists, visited)
    assert fr.seed_crawl(lists, visited.unionByName(first.select("url"))).count() == 0


def test_seed_items_taken_as_written(spark):
    lists = spark.createDataFrame(
        [(1, " https://a.test/ ,https://a.test/,https://a.test/,", False, T0),
         (2, "", True, T0), (3, "HTTPS://a.test/,/x#top", False, T0)], SCHEMAS["seed_lists"])
    got = {r.url: r.first_list_id for r in fr.seed_crawl(lists, spark.createDataFrame([], "url string")).collect()}
    assert got == {" https://a.test/ ": 1, "https://a.test/": 1, "": 1, "HTTPS://a.test/": 3, "/x#top": 3}


def test_batch_paths_agree(spark, sf001, monkeypatch):
    small = [tuple(r) for r in Q.frontier_batch(spark, sf001, n=7).collect()]
    monkeypatch.setattr(fr, "TOP_K_LIMIT", 0)
    large = [tuple(r) for r in Q.frontier_batch(spark, sf001, n=7).orderBy("rank").collect()]
    assert sorted(small) == large
    assert [r[0] for r in large] == list(range(1, 8))


def test_huge_delays_do_not_fail(spark):
    rows = [(f"u{i:04d}", "slow.test", T0 + dt.timedelta(seconds=i), 10**12) for i in range(400)]
    got = (fr.schedule_slots(_slot_rows(spark, rows)).orderBy("seq")
           .select("seq", F.unix_micros("slot_at").alias("us")).collect())
    t0 = int((T0 - dt.datetime(1970, 1, 1)).total_seconds()) * 10**6
    assert [r.us for r in got[:3]] == [t0, t0 + 10**15, t0 + 2 * 10**15]
    assert len(got) == 400
