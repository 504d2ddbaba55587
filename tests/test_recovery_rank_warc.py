"""Replayed letters, recovered queues, page ranks and WARC files against plain versions (small inputs are made up)."""

from __future__ import annotations

import base64
import datetime as dt
import glob
import gzip
import hashlib
import json

import numpy as np
import pytest

from conftest import rows_of
from crawlframe import queries as Q
from crawlframe.plans import recovery
from crawlframe.plans.page_rank import page_rank
from crawlframe.sources import warc
from crawlframe.sources.tables import CrawlTables


def _letter(url, depth, error, time):
    return json.dumps({"target": {"ID": url, "URL": url, "Depth": depth}, "error": error, "time": time})


def test_replayed_letters(spark, tmp_dir):
    at = dt.datetime(2026, 3, 2)
    rows = [(1, "dlq", _letter("http://a.test/", 3, "old", "2026-03-02T00:00:00Z")), (2, "dlq", _letter("http://a.test/", None, None, "2026-03-03T00:00:00Z")),
            (3, "dlq", _letter("http://a.test/", 2, "undated", "")), (4, "dlq", _letter("http://stored.test/", 0, "x", "")),
            (5, "dlq", "{"), (6, "dlq", "{}"), (7, "frontier", '{"URL": "http://f.test/"}'), (8, "dlq", _letter("http://b.test/", None, "e", ""))]
    messages = spark.createDataFrame([(*r, at) for r in rows], "message_id long, queue_name string, payload string, pushed_at timestamp")
    archive = spark.createDataFrame([("http://stored.test/",)], "url string")
    found = recovery.replay_dead_letters(recovery.open_letters(messages, archive)).collect()
    assert {tuple(r) for r in found} == {("http://a.test/", 2, 3, None), ("http://b.test/", None, 1, "e")}
    some = messages.where("message_id < 8")
    assert [recovery.run_replay(spark, some, archive, tmp_dir, 0) for _ in range(2)] == [1, 1]
    assert recovery.run_replay(spark, some, archive, tmp_dir, 1) == 0
    assert recovery.run_replay(spark, messages, archive, tmp_dir, 2) == 1


def test_recovered_queues(spark, sf001, tmp_dir):
    t = CrawlTables(spark, sf001)
    saved, parsed = {}, {}
    for r in t.page_archive.select("url", "saved_at").collect():
        saved[r.url] = max(saved.get(r.url, r.saved_at), r.saved_at)
    for r in t.crawl_log.where("op = 'parse' AND ok").select("url", "ts").collect():
        parsed[r.url] = max(parsed.get(r.url, r.ts), r.ts)
    expected = {}
    for r in Q.fetch_round(spark, sf001).collect():
        lost = r.outcome == "stored" and r.url not in saved
        if r.outcome == "failed":
            expected[r.url] = ("dlq", r.depth, None, r.error)
        elif r.outcome == "pending" or lost:
            expected[r.url] = ("frontier", r.depth, None, None)
        elif r.outcome == "stored" and not (r.url in parsed and parsed[r.url] >= saved[r.url]):
            expected[r.url] = ("parser_queue", r.depth, r.storage_key, None)
    queues = Q.recover_queues(spark, sf001)
    assert {r.url: tuple(r)[1:] for r in queues.collect()} == expected and {v[0] for v in expected.values()} == {"dlq", "frontier", "parser_queue"}
    for _ in range(2):
        recovery.run_recovery(spark, queues, t.crawl_targets, tmp_dir)
        sizes = {name: spark.read.parquet(f"{tmp_dir}/{name}").count() for name in ("frontier", "manifest", "dead_letters", "visited")}
        assert sum(sizes.values()) - sizes["visited"] == len(expected)
        assert sizes["visited"] == t.crawl_targets.select("url").distinct().count()


def test_storage_dead_letters(spark, sf001):
    letters = Q.storage_dead_letters(spark, sf001)
    errors = {r.operation if "operation" in r else r[0]: r.errors for r in Q.storage_errors(spark, sf001).collect()}
    assert letters.count() == errors["upload"] == letters.select("event_id").distinct().count()


def _exact_ranks(pages, links, d=0.85):
    at = {p: i for i, p in enumerate(pages)}
    links = {(at[a], at[b]) for a, b in links if a in at and b in at and a != b}
    out = np.bincount([a for a, _ in links], minlength=len(pages))
    moves = np.zeros((len(pages),) * 2)
    for a, b in links:
        moves[b, a] = 1 / out[a]
    moves[:, out == 0] = 1 / len(pages)
    ranks = np.linalg.solve(np.eye(len(pages)) - d * moves, np.full(len(pages), (1 - d) / len(pages)))
    return dict(zip(pages, ranks))


@pytest.mark.parametrize("pages, links", [
    ("abcdef", ["ab", "ba", "ac", "bc", "cc", "cx", "xa", "de"]), ("abc", ["ab", "bc", "ca"]), ("ab", []), ("a", ["aa"])])
def test_page_rank(spark, pages, links):
    edges = spark.createDataFrame([(*link, 2) for link in links], "src_url string, dst_url string, n_links long")
    found = page_rank(spark.createDataFrame([(p,) for p in pages], "url string"), edges).collect()
    exact = _exact_ranks(pages, [tuple(link) for link in links])
    assert len(found) == len(pages) and all(abs(r.rank / exact[r.url] - 1) < 0.001 for r in found)
    assert {r.url: r.in_links for r in found} == {p: sum(a != b == p and a in pages for a, b in links) for p in pages}


def test_page_rank_of_the_archive(spark, sf0001):
    pages = [r.url for r in Q.archive_pages(spark, sf0001).select("url").distinct().collect()]
    exact = _exact_ranks(pages, {(r.src_url, r.dst_url) for r in Q.link_graph(spark, sf0001).collect()})
    found = {r.url: r.rank for r in Q.page_rank(spark, sf0001).collect()}
    assert set(found) == set(exact) and all(abs(found[p] / exact[p] - 1) < 0.001 for p in exact)


def test_warc_files_give_bodies_back(spark, sf0001, tmp_dir):
    odd = spark.createDataFrame([("k", "http://a.test/\r\nX: y", b"", "a\nb", dt.datetime(2026, 3, 2, 1, 2, 3, 45))] * 2,
                                "storage_key string, url string, body binary, content_type string, saved_at timestamp")
    archive = CrawlTables(spark, sf0001).page_archive.unionByName(odd)
    records = warc.warc_records(archive)
    files = warc.write_warc(records, f"{tmp_dir}/warc")
    assert files.groupBy().sum("records").first()[0] == archive.count()
    found, ids = [], set()
    for path in glob.glob(f"{tmp_dir}/warc/*"):
        data = gzip.open(path).read()
        assert path.endswith(".warc.gz")
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            body, end, data = data[:(n := int(fields["Content-Length"]))], data[n:n + 4], data[n + 4:]
            digest = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
            assert version == "WARC/1.1" and end == b"\r\n\r\n" and fields["WARC-Block-Digest"] == digest
            ids.add(fields["WARC-Record-ID"])
            found.append((fields["WARC-Target-URI"], fields["WARC-Date"], fields["Content-Type"], body))
    expected = [(r.url.replace("\r", "%0D").replace("\n", "%0A"), r.saved_at.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
                 (r.content_type or "application/octet-stream").replace("\n", "%0A"), bytes(r.body)) for r in archive.collect()]
    assert sorted(found) == sorted(expected) and len(ids) == len(found)
    assert rows_of(records.select("storage_key", "url", "saved_at")) == rows_of(archive.select("storage_key", "url", "saved_at"))
