"""The archive's current view, and what is parsed and moved to get it (all pages are made up)."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from conftest import rows_of
from crawlframe.functions.urls import split_url, url_valid
from crawlframe.operators import archive as arc
from crawlframe.operators import extract, sized
from crawlframe.plans import discover
from crawlframe.sources import records
from pyspark.sql import functions as F

SCHEMA = "storage_key string, url string, body binary, content_type string, saved_at timestamp"


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, hour)


@pytest.fixture(scope="module")
def writes(spark):
    return spark.createDataFrame([
        ("a", "http://a.test/", b"<a href=/old>", None, _at(1)), ("a", "http://a.test/", b"<a href=/1 href=/2>", None, _at(2)),
        ("b", "http://b.test/", b"<a href=/b>", "t", _at(1)), ("b", "http://b.test/", b"<a href=/b>", "t", _at(1)),
        ("c", "http://c.test/", b"x", None, None),
        ("d", "http://d.test/", b"low", None, _at(3)), ("d", "https://d.test/", b"high", None, _at(3))], SCHEMA).repartition(3)


@pytest.mark.parametrize("most", [sized.MOST_BYTES, -1])
def test_one_row_per_key(writes, monkeypatch, most):
    monkeypatch.setattr(sized.measured, "__defaults__", (most,))
    pages = arc.archive_pages(writes)
    assert {(r.storage_key, bytes(r.body)) for r in pages.collect()} == {
        ("a", b"<a href=/1 href=/2>"), ("b", b"<a href=/b>"), ("c", b"x"), ("d", b"high")}
    assert pages.count() == 4 and rows_of(arc.archive_pages(pages)) == rows_of(pages)
    links = {(r.storage_key, r.pos, r.href) for r in extract.extract_links(writes).collect()}
    assert links == {("a", 0, "/1"), ("a", 1, "/2"), ("b", 0, "/b")} and extract.extract_links(writes).count() == 3


def test_bodies_stay_where_they_are_stored(spark, sf0001, capsys):
    archive = spark.read.parquet(f"{sf0001}/page_archive.parquet")
    manifest = spark.read.parquet(f"{sf0001}/crawl_manifest.parquet")
    for frame in (arc.archive_pages(archive), arc.load_pages(manifest, archive), discover.archive_hrefs(archive, manifest.limit(10))):
        frame.explain("formatted")
        plan = capsys.readouterr().out
        moved = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan)
        assert "Scan parquet" in plan and not [columns for columns in moved if "body" in columns]


def test_only_requested_pages_are_parsed(spark, sf0001):
    archive = spark.read.parquet(f"{sf0001}/page_archive.parquet")
    requests = archive.select("storage_key").distinct().orderBy("storage_key").limit(10)
    found = discover.archive_hrefs(archive, requests)
    assert found.join(requests, "storage_key", "left_anti").isEmpty()
    assert rows_of(found) == rows_of(discover.archive_hrefs(archive).join(requests, "storage_key", "left_semi"))


@pytest.mark.parametrize("url", ["http://a.test/x\n", "http://a.test\n", "/x\r", "http://a.test/\r\n", "a "])
def test_line_ends_are_part_of_urls(spark, url):
    valid = url.endswith(" ")
    frame = spark.createDataFrame([(url,)], "url string")
    assert frame.select(url_valid(F.col("url"))).first()[0] == valid == (split_url(url) is not None)


@pytest.mark.parametrize("time, valid", [
    ("2026-03-02T01:02:03Z", True), ("2026-03-02T01:02:03.123456789+05:30", True), ("2026-13-02T01:02:03Z", False),
    ("2026-02-30T01:02:03Z", False), ("2026-03-02T24:00:00Z", False), ("2026-03-02T01:02:03+99:00", False), ("2026-03-02T01:02:03Z\n", False)])
def test_times_of_records_exist(time, valid):
    payload = f'{{"target": null, "error": "x", "time": {time!r}}}'.replace("'", '"')
    assert (records.normalize_payload("dlq", payload) is not None) == valid
