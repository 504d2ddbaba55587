"""Pipeline laws: discovery, fetch rounds, the crawl closure, records and reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crawlframe import queries as Q
from crawlframe.functions.urls import url_host
from crawlframe.operators import metrics as mt
from crawlframe.plans import closure as cl
from crawlframe.plans import discover as disc
from crawlframe.plans import fetch_round as fround
from crawlframe.sources import records as rec
from crawlframe.sources.tables import CrawlTables
from conftest import rows_of


def test_discover_laws(spark, sf001):
    t = CrawlTables(spark, sf001)
    new = Q.discover_links(spark, sf001)
    assert new.join(t.crawl_targets, "url").count() == 0
    assert new.count() == new.select("url").distinct().count()
    parents = t.crawl_manifest.select(url_host(F.col("url")).alias("host")).distinct()
    assert new.select(url_host(F.col("url")).alias("host")).join(parents, "host", "left_anti").count() == 0


def test_discover_round_job(spark, sf001, tmp_dir):
    t = CrawlTables(spark, sf001)
    visited = os.path.join(tmp_dir, "visited")
    t.crawl_targets.select("url", "depth").write.parquet(visited)
    out = os.path.join(tmp_dir, "out")
    first = disc.run_discover_round(spark, t.crawl_manifest, t.page_archive, visited, out, 1)
    assert first.new_targets == Q.discover_links(spark, sf001).count()
    again = disc.run_discover_round(spark, t.crawl_manifest, t.page_archive, visited, out, 1)
    assert again == first  # the round is kept
    assert first.links_found >= first.new_targets
    assert spark.read.parquet(visited).count() == t.crawl_targets.count() + first.new_targets


def test_fetch_round_one_outcome_each(spark, sf001, tmp_dir):
    t = CrawlTables(spark, sf001)
    rows = Q.fetch_round(spark, sf001)
    assert rows.count() == t.crawl_targets.select("url").distinct().count() == rows.select("url").distinct().count()
    assert {r.outcome for r in rows.select("outcome").distinct().collect()} <= {
        "invalid", "blocked", "failed", "stored", "pending"}
    summary = Q.host_crawl_summary(spark, sf001)
    assert summary.where("targets != stored + failed + blocked + pending").count() == 0
    res = fround.run_fetch_round(spark, t.crawl_targets, t.robots_files, t.fetch_attempts, t.page_archive,
                                 os.path.join(tmp_dir, "r"), 0)
    n = spark.read.parquet(res.outcomes_path).count()
    fround.run_fetch_round(spark, t.crawl_targets, t.robots_files, t.fetch_attempts, t.page_archive,
                           os.path.join(tmp_dir, "r"), 0)
    assert spark.read.parquet(res.outcomes_path).count() == n
    stored = rows.where("outcome = 'stored'").count()
    assert spark.read.parquet(res.manifest_path).count() == stored
    latest = {}
    for r in t.page_archive.select("url", "saved_at", F.md5("body").alias("digest")).collect():
        latest[r.url] = max(latest.get(r.url, (r.saved_at, r.digest)), (r.saved_at, r.digest))
    urls = {r.url for r in rows.where("outcome = 'stored'").collect()}
    saved = {r.url: r.digest for r in spark.read.parquet(res.archive_path).select("url", F.md5("body").alias("digest")).collect()}
    assert saved == {url: digest for url, (_, digest) in latest.items() if url in urls}


def test_closure_levels_and_resume(spark, sf001, tmp_dir):
    t = CrawlTables(spark, sf001)
    full = cl.crawl_closure(spark, t.seed_lists, t.robots_files, t.fetch_attempts, t.page_archive, 0,
                            run_dir=os.path.join(tmp_dir, "a"))
    levels = cl.crawl_levels(full).orderBy("depth").collect()
    assert [r.depth for r in levels] == list(range(len(levels)))
    assert sum(r.urls for r in levels) == full.count() == full.select("url").distinct().count()
    resumed_dir = os.path.join(tmp_dir, "b")
    part = cl.crawl_closure(spark, t.seed_lists, t.robots_files, t.fetch_attempts, t.page_archive, 0,
                            max_depth=1, run_dir=resumed_dir)
    assert part.agg(F.max("depth")).first()[0] <= 1
    resumed = cl.crawl_closure(spark, t.seed_lists, t.robots_files, t.fetch_attempts, t.page_archive, 0,
                               run_dir=resumed_dir)
    assert rows_of(resumed) == rows_of(full)


def test_export_import_round_trip(spark, sf001):
    t = CrawlTables(spark, sf001)
    lines = rec.export_crawl_records(t.crawl_targets, t.crawl_manifest)
    msgs = lines.select(F.monotonically_increasing_id().alias("message_id"),
                        F.when(F.col("kind") == "target", "frontier").otherwise("parser_queue").alias("queue_name"),
                        F.col("line").alias("payload"))
    back = rec.crawl_records_json(msgs)
    assert back.where("NOT valid").count() == 0
    want = (t.crawl_targets.select("url", "depth", F.lit(None).cast("string").alias("storage_key"))
            .unionByName(t.crawl_manifest.select("url", "depth", "storage_key")))
    assert rows_of(back.select("url", "depth", "storage_key")) == rows_of(want)


def test_health_report_equals_jobs(spark, sf001):
    report = {(r.metric, r.label): r.value for r in Q.crawl_health_report(spark, sf001).collect()}
    for r in Q.pages_fetched(spark, sf001).collect():
        assert report[("pages_fetched", f"status_code={r.status_code}")] == r.pages
    for r in Q.fetch_latency(spark, sf001).collect():
        label = "le=" + mt.BUCKET_LABELS[[None if u is None else u / 1e6 for u in mt.BUCKET_US].index(
            None if r.le == float("inf") else r.le)]
        assert report[("fetch_latency_bucket", label)] == r.cumulative
    assert report[("links_found", "")] == Q.links_found(spark, sf001).first().links
    last = {r.queue_name: r.length for r in Q.queue_backlog(spark, sf001).groupBy("queue_name").agg(
        F.max(F.struct("tick_start", "length")).alias("x")).select("queue_name", "x.length").collect()}
    for q, v in last.items():
        assert report[("queue_backlog", f"queue_name={q}")] == v


def test_approximate_reports_within_bounds(spark, sf001):
    t = CrawlTables(spark, sf001)
    ev = t.crawl_log.dropDuplicates(["event_id"]).toPandas()
    obs = ev[(ev.op == "fetch") & ev.duration_us.notna()]
    for r in Q.fetch_latency_quantiles(spark, sf001).collect():
        xs = sorted(obs[obs.host == r.host].duration_us / 1e6)
        n = len(xs)
        assert n == r.n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            import math
            lo = max(1, math.ceil((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert xs[lo - 1] <= v <= xs[hi - 1]
    exact = ev.groupby("host").url.nunique()
    for r in Q.distinct_urls_per_host_approx(spark, sf001).collect():
        assert abs(r.urls_est - exact[r.host]) <= 0.05 * exact[r.host]


def test_write_jobs(spark, sf001, tmp_dir):
    from crawlframe.plans import jobs
    t = CrawlTables(spark, sf001)
    visited = os.path.join(tmp_dir, "visited")
    first = jobs.run_seed_crawl(spark, t.seed_lists, visited, tmp_dir, workers=2)
    assert first.new_targets == Q.seed_frontier(spark, sf001).count()
    seeds = rows_of(spark.read.parquet(first.frontier_path))
    again = jobs.run_seed_crawl(spark, t.seed_lists, visited, tmp_dir)
    assert again == first and rows_of(spark.read.parquet(first.frontier_path)) == seeds
    # A run stopped after writing the round, before the visited table, is completed by the next.
    late = os.path.join(tmp_dir, "visited-late")
    assert jobs.run_seed_crawl(spark, t.seed_lists, late, tmp_dir) == first
    assert jobs.read_visited(spark, f"file://{late}").count() == first.new_targets
    added = jobs.run_frontier_admit(spark, t.crawl_targets, visited, tmp_dir, 1)
    assert jobs.run_frontier_admit(spark, t.crawl_targets, visited, tmp_dir, 2) == 0
    assert jobs.read_visited(spark, visited).count() == first.new_targets + added
    jobs.run_url_hosts(t.crawl_targets, os.path.join(tmp_dir, "hosts"))
    invalid = spark.read.parquet(os.path.join(tmp_dir, "hosts", "invalid"))
    assert invalid.where("valid").count() == 0 and invalid.count() > 0
    jobs.run_load_pages(t.crawl_manifest, t.page_archive, os.path.join(tmp_dir, "load"))
    loaded = spark.read.parquet(os.path.join(tmp_dir, "load", "pages")).count()
    missing = spark.read.parquet(os.path.join(tmp_dir, "load", "download_errors")).count()
    assert loaded + missing == t.crawl_manifest.select("url", "storage_key", "depth").distinct().count()


def test_live_fetch_with_injected_fetcher(spark):
    import datetime as dt
    from crawlframe.operators.fetching import fetch_pages

    def fake(url):  # made-up responses for the test; no network is used
        return (200, "text/html", b"<a href=/x>", None) if url.endswith("/ok") else \
            (503, "", None, "non-200 status code: 503")

    now = dt.datetime(2026, 3, 2)
    slots = spark.createDataFrame([("http://a.test/ok", "a.test", now), ("http://b.test/no", "b.test", now)],
                                  "url string, host string, slot_at timestamp")
    got = {r.url: (r.status_code, r.body, r.error) for r in
           fetch_pages(slots, fetcher=fake, wait_for_slots=False).collect()}
    assert got == {"http://a.test/ok": (200, bytearray(b"<a href=/x>"), None),
                   "http://b.test/no": (503, None, "non-200 status code: 503")}


def test_late_live_fetches_keep_each_hosts_delay(spark):
    import datetime as dt
    from crawlframe.operators.fetching import fetch_pages

    start = dt.datetime(2026, 3, 2)
    rows = [(f"http://{host}/{k}", host, start + dt.timedelta(milliseconds=300 * k))
            for host in ("a.test", "b.test") for k in range(4)]
    slots = spark.createDataFrame(rows, "url string, host string, slot_at timestamp").coalesce(1)
    got = fetch_pages(slots, fetcher=lambda url: (None, "", None, "no response")).collect()
    for host in ("a.test", "b.test"):
        times = sorted(r.ts for r in got if host in r.url)
        assert len(times) == 4 and all(b - a >= dt.timedelta(milliseconds=299) for a, b in zip(times, times[1:]))


def test_live_fetches_read_no_local_files():
    from crawlframe.operators.fetching import http_fetcher

    for url in (f"file://localhost{os.path.abspath(__file__)}", "ftp://a.test/x", "no url"):
        status, _, body, error = http_fetcher()(url)
        assert status == 0 and body is None and error


def test_record_types_are_checked(spark):
    import datetime as dt
    rows = [(1, "frontier", '{"ID":"a","URL":"a","Depth":1}'), (2, "frontier", '{"id":"a","url":"a","depth":"2"}'),
            (3, "frontier", '{"URL":"a","Depth":4294967296}'), (4, "frontier", '{"URL":"a","Depth":2.0}'),
            (5, "dlq", '{"target":{"URL":"a","Depth":1},"error":"e","time":"yesterday"}'),
            (6, "dlq", '{"target":{"url":"a","depth":1},"error":"e","time":"2026-03-02T01:02:03Z"}'),
            (7, "parser_queue", '{"url":"a","s3_key":"k","depth":0,"saved_at":""}'), (8, "frontier", "{"),
            (9, "frontier", "null"), (10, "frontier", "[1]"), (11, "frontier", "")]
    msgs = spark.createDataFrame([(i, q, p, dt.datetime(2026, 3, 2)) for i, q, p in rows],
                                 "message_id long, queue_name string, payload string, pushed_at timestamp")
    got = {r.message_id: (r.valid, r.url, r.depth, r.event_time) for r in rec.crawl_records_json(msgs).collect()}
    assert got[1] == (True, "a", 1, None)
    assert [got[i][0] for i in (2, 3, 4, 5, 8, 9, 10, 11)] == [False] * 8
    assert got[6] == (True, "a", 1, dt.datetime(2026, 3, 2, 1, 2, 3))
    assert got[7][:3] == (True, "a", 0)


def test_export_escaping(spark):
    import datetime as dt
    url = 'http://a.test/x?a=1&b=<2>\n"q"\\n\x01é\b\f\r\t\u2028\u2029'
    targets = spark.createDataFrame([(url, None, 3, dt.datetime(2026, 3, 2))],
                                    "url string, id string, depth int, enqueued_at timestamp")
    manifest = spark.createDataFrame([("http://a.test/", "a.test/index.html", 0, None)],
                                     "url string, storage_key string, depth int, saved_at timestamp")
    lines = [r.line for r in rec.export_crawl_records(targets, manifest).orderBy("kind").collect()]
    enc = 'http://a.test/x?a=1\\u0026b=\\u003c2\\u003e\\n\\"q\\"\\\\n\\u0001é\\b\\f\\r\\t\\u2028\\u2029'
    assert lines[1] == '{"ID":"' + enc + '","URL":"' + enc + '","Depth":3}'
    assert lines[0] == '{"url":"http://a.test/","s3_key":"a.test/index.html","depth":0,"saved_at":""}'


def test_export_times_are_utc_in_any_session_zone(spark):
    import datetime as dt
    manifest = spark.createDataFrame([("http://a.test/", "a.test/index.html", 0,
                                       dt.datetime(2026, 3, 2, 1, 2, 3, 999, tzinfo=dt.timezone.utc))],
                                     "url string, storage_key string, depth int, saved_at timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            (line,) = [r.line for r in rec.manifest_lines(manifest).collect()]
            assert line.endswith('"saved_at":"2026-03-02T01:02:03Z"}'), (tz, line)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fetch_pages_replay(spark, sf001):
    rows = Q.fetch_pages(spark, sf001)
    slots = Q.host_slots(spark, sf001)
    assert rows.count() == slots.count() == rows.select("url").distinct().count()
    tried = spark.read.parquet(os.path.join(sf001, "fetch_attempts.parquet")).where("attempt = 0")
    assert rows.where("status_code IS NOT NULL").count() == \
        rows.join(tried.select("url").distinct(), "url").count()


def test_export_long_backslash_runs(spark):
    import datetime as dt
    url = "http://a.test/" + "\\" * 20000 + "\n"
    targets = spark.createDataFrame([(url, None, 1, dt.datetime(2026, 3, 2))],
                                    "url string, id string, depth int, enqueued_at timestamp")
    (line,) = [r.line for r in rec.target_lines(targets).collect()]
    assert line.count("\\n") == 2 and "\\\\" * 20000 in line


def test_link_table_rounds_match_parsing(spark, sf001, tmp_dir):
    t = CrawlTables(spark, sf001)
    archive = t.page_archive.withColumn("r", F.when(F.hash("storage_key") % 2 == 0, 0).otherwise(1))
    table = os.path.join(tmp_dir, "links")
    for r in (0, 1):
        disc.write_link_round(archive.where(F.col("r") == r).drop("r"), table, r)
    disc.write_link_round(archive.where(F.col("r") == 1).drop("r"), table, 1)  # a rerun replaces its round
    maintained = disc.current_hrefs(spark.read.parquet(table), t.page_archive)
    assert rows_of(maintained) == rows_of(disc.archive_hrefs(t.page_archive))
    full = cl.crawl_closure(spark, t.seed_lists, t.robots_files, t.fetch_attempts, t.page_archive, 0,
                            run_dir=os.path.join(tmp_dir, "c1"))
    with_table = cl.crawl_closure(spark, t.seed_lists, t.robots_files, t.fetch_attempts, t.page_archive, 0,
                                  run_dir=os.path.join(tmp_dir, "c2"), hrefs=maintained)
    assert rows_of(with_table) == rows_of(full)


def test_table_writers(spark, sf001, tmp_dir):
    from crawlframe.operators import archive as arc
    from crawlframe.plans import jobs
    t = CrawlTables(spark, sf001)
    # Archive rounds: the current view over all rounds equals the view of all writes.
    arch = os.path.join(tmp_dir, "archive")
    half = t.page_archive.withColumn("h", F.hash("url") % 2 == 0)
    arc.write_archive_round(half.where("h").drop("h"), arch, 0)
    arc.write_archive_round(half.where("NOT h").drop("h"), arch, 1)
    arc.write_archive_round(half.where("NOT h").drop("h"), arch, 1)
    stored = spark.read.parquet(arch).drop("round")
    assert rows_of(arc.archive_pages(stored)) == rows_of(arc.archive_pages(t.page_archive))
    # Manifest and dead letters appended by round; a rerun replaces its round.
    man, dl = os.path.join(tmp_dir, "manifest"), os.path.join(tmp_dir, "dead")
    for _ in range(2):
        jobs.run_parse_manifest(t.fetch_attempts, t.crawl_targets, man, 3)
        jobs.run_dead_letters(t.fetch_attempts, t.crawl_targets, dl, 3)
    assert spark.read.parquet(man).count() == Q.parse_manifest(spark, sf001).count()
    assert spark.read.parquet(dl).count() == Q.dead_letters(spark, sf001).count()
    # JSON lines, one folder per kind, and the import split with a quarantine.
    lines_dir = os.path.join(tmp_dir, "lines")
    rec.write_json_lines(Q.export_crawl_records(spark, sf001), lines_dir)
    assert {"kind=manifest", "kind=target"} <= set(os.listdir(lines_dir))
    back = spark.read.text(os.path.join(lines_dir, "kind=target"))
    assert back.count() == t.crawl_targets.count()
    imported = os.path.join(tmp_dir, "imported")
    rec.run_import_records(t.queue_messages, imported)
    parts = {k: spark.read.parquet(os.path.join(imported, k)).count()
             for k in ("targets", "manifest", "dead_letters", "quarantine")}
    assert sum(parts.values()) == t.queue_messages.count()
    assert parts["quarantine"] == Q.crawl_records_json(spark, sf001).where("NOT valid").count()


def test_lone_surrogates_in_payloads(spark):
    # Made-up payload: a JSON escape that stands for half of a character.
    row = ("frontier", '{"ID":"a","URL":"http://a.test/\\ud800","Depth":1}')
    messages = spark.createDataFrame([(1, *row)], "message_id long, queue_name string, payload string")
    assert rec.crawl_records_json(messages).count() == len(rec.crawl_records_json(messages).collect()) == 1


def test_control_characters_are_written_in_lower_case(spark):
    # Made-up URL: a control character, and text that only looks like its escape.
    url = "http://a.test/\x1f<\\u001F"
    line = rec.target_lines(spark.createDataFrame([(url, 0)], "url string, depth int")).first().line
    assert r'"URL":"http://a.test/\u001f\u003c\\u001F"' in line
