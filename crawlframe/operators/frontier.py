"""The frontier: seeds, admission against the visited set, fetch batches, polite slots.

Visited-set checks are anti-joins on the exact URL string; candidates are reduced to
one row per URL (minimum depth) with a partial aggregation before that shuffle.
Per-host ordering (polite slots, gap audits) and global ordering (large batches) use
``ordered_scan``, which stays parallel inside a hot host.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.urls import url_host
from crawlframe.operators.fetch import attempt_outcomes
from crawlframe.operators.ordered import ordered_scan
from crawlframe.operators.robots import target_hosts, with_delays

DEFAULT_CUT = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
# Batches up to this size are ranked with a distributed top-k (each partition keeps its
# best n rows); larger ones with a range-partitioned scan.
TOP_K_LIMIT = 100_000
# Slots add up delays in microseconds. From about 31 years a step counts as that long, so
# the sums of long queues stay within 64 bits; reported delays aren't affected.
MAX_STEP_MS = 10**12


def seed_items(seed_lists: DataFrame) -> DataFrame:
    """(list_id, cross_domain, url): every item of every list, taken as written.

    An empty list gives no items; otherwise splitting on ',' keeps empty items.
    """
    items = F.when(F.col("seeds") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("seeds"), ",", -1))
    return seed_lists.select("list_id", "cross_domain", F.explode(items).alias("url"))


def seed_frontier(seed_lists: DataFrame) -> DataFrame:
    """Distinct seed items at depth 0."""
    return seed_items(seed_lists).select("url").distinct().select(
        "url", F.lit(0).cast("int").alias("depth"))


def seed_crawl(seed_lists: DataFrame, visited: DataFrame) -> DataFrame:
    """Round-0 targets: distinct seed items not yet visited, with the first list naming them."""
    items = seed_items(seed_lists).groupBy("url").agg(F.min("list_id").alias("first_list_id"))
    return items.join(visited.select("url"), "url", "left_anti").select(
        "url", F.lit(0).cast("int").alias("depth"), "first_list_id")


def admit(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """One row per unseen candidate URL: minimum depth and earliest enqueue time."""
    cand = candidates.groupBy("url").agg(F.min("depth").alias("depth"),
                                         F.min("enqueued_at").alias("first_enqueued_at"))
    return cand.join(visited.select("url"), "url", "left_anti")


def frontier_admit(targets: DataFrame, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Admit the pushes at or after ``cut`` against the URLs pushed before it."""
    cut_lit = F.lit(cut).cast("timestamp")
    visited = targets.where(F.col("enqueued_at") < cut_lit).select("url")
    cands = targets.where(F.col("enqueued_at") >= cut_lit)
    return admit(cands, visited).select("url", "depth", "first_enqueued_at")


def grow_visited(visited: DataFrame, admitted: DataFrame) -> DataFrame:
    """The visited set after admitting ``admitted``: (url) rows, one per URL."""
    return visited.select("url").unionByName(admitted.select("url")).distinct()


def pending_targets(targets: DataFrame, attempts: DataFrame) -> DataFrame:
    """Distinct targets with no attempt yet or a pending outcome: url, depth, enqueued_at."""
    agg = targets.groupBy("url").agg(F.min("depth").alias("depth"),
                                     F.min("enqueued_at").alias("enqueued_at"))
    settled = attempt_outcomes(attempts).where(F.col("outcome") != "pending").select("url")
    return agg.join(settled, "url", "left_anti")


def frontier_batch(targets: DataFrame, attempts: DataFrame, n: int = 1000) -> DataFrame:
    """The oldest ``n`` pending targets in queue order (enqueued_at, depth, url), ranked."""
    pend = pending_targets(targets, attempts)
    if n <= TOP_K_LIMIT:
        top = pend.orderBy("enqueued_at", "depth", "url").limit(n)
        w = Window.orderBy("enqueued_at", "depth", "url")
        return top.select(F.row_number().over(w).cast("long").alias("rank"),
                          "url", "depth", "enqueued_at")
    ranked = ordered_scan(pend.withColumn("_all", F.lit(0)), "_all", ["enqueued_at", "depth", "url"])
    return (ranked.where(F.col("seq") <= n)
            .select(F.col("seq").alias("rank"), "url", "depth", "enqueued_at"))


def frontier_backlog_by_host(targets: DataFrame, attempts: DataFrame) -> DataFrame:
    """Pending targets per host with the oldest enqueue time."""
    pend = pending_targets(targets, attempts)
    return (pend.select(url_host(F.col("url")).alias("host"), "enqueued_at")
            .groupBy("host").agg(F.count(F.lit(1)).alias("pending"),
                                 F.min("enqueued_at").alias("oldest_enqueued_at")))


def schedule_slots(rows: DataFrame) -> DataFrame:
    """Polite slots for rows (url, host, ready_at, delay_ms).

    Within a host, in (ready_at, url) order, slot[i] = max(ready[i], slot[i-1] + delay),
    whose closed form is slot[i] = i*delay + max over j <= i of (ready[j] - j*delay):
    a running maximum, computed by ``ordered_scan`` in microseconds.
    """
    prepared = rows.select("url", "host", "ready_at", "delay_ms",
                           F.unix_micros("ready_at").alias("_ready_us"),
                           (F.least("delay_ms", F.lit(MAX_STEP_MS)) * 1000).cast("long").alias("_delay_us"))
    scanned = ordered_scan(prepared, "host", ["_ready_us", "url"],
                           value_col="_ready_us", step_col="_delay_us")
    # Slots past the representable time range (absurd delays on long queues) are NULL.
    slot_us = F.try_add(F.try_multiply(F.col("seq") - 1, F.col("_delay_us")), F.col("run_max"))
    return scanned.select("url", "host", "seq", "ready_at",
                          F.timestamp_micros(slot_us).alias("slot_at"), "delay_ms")


def host_slots(targets: DataFrame, robots_files: DataFrame) -> DataFrame:
    """Earliest polite fetch time of every distinct target with a valid host."""
    ready = targets.groupBy("url").agg(F.min("enqueued_at").alias("ready_at"))
    rows = target_hosts(targets).join(ready, "url")
    return schedule_slots(with_delays(rows, robots_files))


def politeness_violations(starts: DataFrame, robots_files: DataFrame) -> DataFrame:
    """Fetch starts (url, attempt, ts) closer to the previous start on their host than the
    host's delay. The first start of a host never appears; equal times count."""
    hosted = (starts.select("url", "attempt", "ts", url_host(F.col("url")).alias("host"))
              .where(F.col("host").isNotNull() & (F.col("host") != "")))
    hosted = hosted.withColumn("_ts_us", F.unix_micros("ts"))
    scanned = ordered_scan(hosted, "host", ["_ts_us", "url", "attempt"], prev_col="_ts_us")
    with_gap = with_delays(scanned.where(F.col("prev").isNotNull()), robots_files)
    gap_us = F.col("_ts_us") - F.col("prev")
    return (with_gap.where(gap_us / 1000 < F.col("delay_ms"))
            .select("host", "url", "attempt", "ts", F.timestamp_micros("prev").alias("prev_ts"),
                    F.floor(gap_us / 1000).cast("long").alias("gap_ms"), "delay_ms"))


def duplicate_pushes(targets: DataFrame) -> DataFrame:
    """URLs pushed to the frontier more than once, with their depths and push times."""
    return (targets.groupBy("url")
            .agg(F.count(F.lit(1)).alias("pushes"),
                 F.array_sort(F.collect_set("depth")).alias("depths"),
                 F.min("enqueued_at").alias("first_enqueued_at"),
                 F.max("enqueued_at").alias("last_enqueued_at"))
            .where(F.col("pushes") >= 2))


# --- expected-result SQL (DuckDB, tables as views) ---------------------------

_ITEMS_SQL = """items AS (
  SELECT list_id, unnest(CASE WHEN seeds = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(seeds, ',') END) AS url
  FROM seed_lists)"""

SEED_FRONTIER_SQL = "WITH " + _ITEMS_SQL + """
SELECT DISTINCT url, CAST(0 AS INT) AS depth FROM items"""

SEED_CRAWL_SQL = "WITH " + _ITEMS_SQL + """
SELECT url, CAST(0 AS INT) AS depth, min(list_id) AS first_list_id FROM items i
WHERE NOT EXISTS (SELECT 1 FROM crawl_targets t WHERE t.url = i.url)
GROUP BY url"""

FRONTIER_ADMIT_SQL = """
WITH v AS (SELECT DISTINCT url FROM crawl_targets WHERE enqueued_at < TIMESTAMPTZ '2026-03-09 00:00:00+00'),
c AS (SELECT url, min(depth) AS depth, min(enqueued_at) AS first_enqueued_at FROM crawl_targets
      WHERE enqueued_at >= TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY url)
SELECT url, depth, timezone('UTC', first_enqueued_at) AS first_enqueued_at FROM c
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.url = c.url)"""

DUPLICATE_PUSHES_SQL = """
SELECT url, count(*) AS pushes, list_sort(list(DISTINCT depth)) AS depths,
  timezone('UTC', min(enqueued_at)) AS first_enqueued_at, timezone('UTC', max(enqueued_at)) AS last_enqueued_at
FROM crawl_targets GROUP BY url HAVING count(*) >= 2"""
