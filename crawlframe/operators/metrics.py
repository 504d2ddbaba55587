"""Crawl health metrics over the service log and queue events.

Counters and latency histograms are reports over ``crawl_log``. A logged event may be
shipped twice as an identical row, so events are first made distinct (one shuffle of the
narrow columns, by hash; a report on one ``op`` filters its rows in the scan). They are then reduced, with a partial hash aggregation, to a small
*facts* table: one row per (op, ok, status_code, error_type) with event counts, link
sums, and per-bucket duration counts. Every counter and histogram is read off that
table, so the whole health report costs one pass over the log.

Histogram buckets are the default latency buckets, upper bounds in seconds:
0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10 and +Inf, cumulative.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.session import work_dir

# Default latency bucket upper bounds, as written in exposition text, and in microseconds.
BUCKET_LABELS = ["0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10", "+Inf"]
BUCKET_US = [5_000, 10_000, 25_000, 50_000, 100_000, 250_000, 500_000, 1_000_000, 2_500_000,
             5_000_000, 10_000_000, None]
FACT_KEYS = ["op", "ok", "status_code", "error_type"]
TICK_SECONDS = 5


def events(crawl_log: DataFrame) -> DataFrame:
    """Service events, one row per ``event_id`` (shipped copies are identical rows)."""
    return crawl_log.dropDuplicates(["event_id"])


def _bucket_col(i: int) -> str:
    return f"b{i}"


def facts_from_events(ev: DataFrame) -> DataFrame:
    """Aggregate deduplicated events to (op, ok, status_code, error_type) facts."""
    dur = F.col("duration_us")
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum(F.coalesce(F.col("n_links").cast("long"), F.lit(0))).alias("links"),
            F.count(dur).alias("obs"),
            F.sum(dur).alias("dur_sum")]
    for i, us in enumerate(BUCKET_US[:-1]):
        aggs.append(F.count_if(dur <= us).alias(_bucket_col(i)))
    return ev.groupBy(*FACT_KEYS).agg(*aggs)


def crawl_facts(crawl_log: DataFrame) -> DataFrame:
    return facts_from_events(crawl_log.select("event_id", *FACT_KEYS, "duration_us", "n_links").distinct())


def pages_fetched(facts: DataFrame) -> DataFrame:
    """Successful fetches by HTTP status."""
    return (facts.where((F.col("op") == "fetch") & F.col("ok"))
            .groupBy("status_code").agg(F.sum("n").alias("pages")))


def fetch_errors(facts: DataFrame) -> DataFrame:
    """Final fetch failures by status and error type."""
    return (facts.where((F.col("op") == "fetch") & ~F.col("ok"))
            .groupBy("status_code", "error_type").agg(F.sum("n").alias("errors")))


def robots_blocked(facts: DataFrame) -> DataFrame:
    """Number of targets refused by robots rules (one row)."""
    return facts.where(F.col("op") == "robots_block").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("blocked"))


def pages_parsed(facts: DataFrame) -> DataFrame:
    """Pages parsed successfully, with or without links (one row)."""
    ok_parse = (F.col("op") == "parse") & F.col("ok")
    return facts.agg(F.coalesce(F.sum(F.when(ok_parse, F.col("n"))), F.lit(0))
                     .cast("long").alias("pages"))


def links_found(facts: DataFrame) -> DataFrame:
    """Links found by successful parses, after scope and before deduplication (one row)."""
    ok_parse = (F.col("op") == "parse") & F.col("ok")
    return facts.agg(F.coalesce(F.sum(F.when(ok_parse, F.col("links"))), F.lit(0))
                     .cast("long").alias("links"))


def storage_errors(facts: DataFrame) -> DataFrame:
    """Archive store failures by operation; operations without failures have no row."""
    return (facts.where(F.col("op").isin("upload", "download") & ~F.col("ok"))
            .groupBy("op").agg(F.sum("n").alias("errors")))


def _histogram(facts: DataFrame, group_cols: list[str]) -> DataFrame:
    sums = [F.sum(_bucket_col(i)).alias(_bucket_col(i)) for i in range(len(BUCKET_US) - 1)]
    agg = facts.groupBy(*group_cols).agg(F.sum("obs").alias("count"),
                                         F.sum("dur_sum").alias("dur_sum"), *sums)
    le = F.explode(F.array(*[
        F.struct(F.lit(float("inf") if us is None else us / 1_000_000).alias("le"),
                 (F.col("count") if us is None else F.col(_bucket_col(i))).alias("cumulative"))
        for i, us in enumerate(BUCKET_US)]))
    return agg.select(*group_cols, le.alias("e"), "count", "dur_sum").select(
        *group_cols, F.col("e.le").alias("le"),
        F.coalesce(F.col("e.cumulative"), F.lit(0)).cast("long").alias("cumulative"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        (F.coalesce(F.col("dur_sum"), F.lit(0)) / 1_000_000.0).alias("sum_seconds"))


def fetch_latency(facts: DataFrame) -> DataFrame:
    """Cumulative histogram of fetch durations, successes and failures together."""
    return _histogram(facts.where(F.col("op") == "fetch"), [])


def parse_latency(facts: DataFrame) -> DataFrame:
    """Cumulative histogram of successful parse durations."""
    return _histogram(facts.where((F.col("op") == "parse") & F.col("ok")), [])


def storage_latency(facts: DataFrame) -> DataFrame:
    """Cumulative histograms of upload and download durations, failures included."""
    obs = facts.where(F.col("op").isin("upload", "download") & (F.col("obs") > 0))
    return _histogram(obs, ["op"])


def queue_ticks(queue_events: DataFrame) -> DataFrame:
    """(queue_name, tick_start, delta): summed deltas per queue and 5-second tick."""
    tick = F.timestamp_seconds(F.floor(F.unix_micros("ts") / (TICK_SECONDS * 1_000_000)) * TICK_SECONDS)
    return (queue_events.groupBy("queue_name", tick.alias("tick_start"))
            .agg(F.sum("delta").alias("delta")))


def queue_backlog(queue_events: DataFrame) -> DataFrame:
    """Queue length at the end of every 5-second tick that had events for the queue.

    Deltas are summed per (queue, tick) first, so the running sum per queue runs over
    at most one row per tick, however many events there were.
    """
    return tick_lengths(queue_ticks(queue_events))


def tick_lengths(ticks: DataFrame) -> DataFrame:
    """Queue length at the end of every tick from its summed deltas (queue_name, tick_start, delta)."""
    w = Window.partitionBy("queue_name").orderBy("tick_start").rowsBetween(
        Window.unboundedPreceding, 0)
    return ticks.select(
        "queue_name", "tick_start", F.sum("delta").over(w).cast("long").alias("length"))


def _label(*pairs) -> F.Column:
    """name=value pairs joined by ','; NULL values written as empty."""
    parts = []
    for name, col in pairs:
        parts.append(F.concat(F.lit(name + "="), F.coalesce(col.cast("string"), F.lit(""))))
    return F.concat_ws(",", *parts) if parts else F.lit("")


def _long_rows(metric: str, df: DataFrame, label: F.Column, value: str) -> DataFrame:
    return df.select(F.lit(metric).alias("metric"), label.alias("label"),
                     F.col(value).cast("double").alias("value"))


def _le_label(le: F.Column) -> F.Column:
    labels = F.create_map(*[x for lab, us in zip(BUCKET_LABELS, BUCKET_US)
                            for x in (F.lit(float("inf") if us is None else us / 1_000_000), F.lit(lab))])
    return labels[le]


def _histogram_rows(metric: str, hist: DataFrame, group_cols: list[str]) -> DataFrame:
    groups = [(c, F.col(c)) for c in group_cols]
    buckets = _long_rows(metric + "_bucket", hist, _label(*groups, ("le", _le_label(F.col("le")))),
                         "cumulative")
    once = hist.where(F.col("le") == float("inf"))
    return (buckets.unionByName(_long_rows(metric + "_sum", once, _label(*groups), "sum_seconds"))
            .unionByName(_long_rows(metric + "_count", once, _label(*groups), "count")))


def counter_rows(facts: DataFrame) -> DataFrame:
    """All counters and histograms as (metric, label, value) rows."""
    parts = [
        _long_rows("pages_fetched", pages_fetched(facts), _label(("status_code", F.col("status_code"))), "pages"),
        _long_rows("fetch_errors", fetch_errors(facts),
                   _label(("status_code", F.col("status_code")), ("error_type", F.col("error_type"))), "errors"),
        _long_rows("robots_blocked", robots_blocked(facts), F.lit(""), "blocked"),
        _long_rows("pages_parsed", pages_parsed(facts), F.lit(""), "pages"),
        _long_rows("links_found", links_found(facts), F.lit(""), "links"),
        _long_rows("storage_errors", storage_errors(facts), _label(("op", F.col("op"))), "errors"),
        _histogram_rows("fetch_latency", fetch_latency(facts), []),
        _histogram_rows("parse_latency", parse_latency(facts), []),
        _histogram_rows("storage_latency", storage_latency(facts), ["op"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def latest_backlog_rows(queue_events: DataFrame) -> DataFrame:
    """Per queue, the length at its last active tick, as (metric, label, value) rows."""
    last = (queue_backlog(queue_events).groupBy("queue_name")
            .agg(F.max(F.struct("tick_start", "length")).alias("x"))
            .select("queue_name", F.col("x.length").alias("length")))
    return _long_rows("queue_backlog", last, _label(("queue_name", F.col("queue_name"))), "length")


def crawl_health_report(crawl_log: DataFrame, queue_events: DataFrame) -> DataFrame:
    """Every health metric in one long table (metric, label, value).

    The facts are checkpointed once (a table of a few dozen rows, bounded by the
    operation, status and error-type domains), so the log is read and shuffled once for
    all the report's branches instead of once per branch.
    """
    work_dir(crawl_log.sparkSession)
    facts = crawl_facts(crawl_log).checkpoint(eager=True)
    return counter_rows(facts).unionByName(latest_backlog_rows(queue_events))


def fetch_latency_quantiles(crawl_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile fetch latency (seconds) per host.

    Quantile sketches are merged across partitions, so a hot host is aggregated in
    parallel; the rank error is at most 1/``accuracy`` of the host's count.
    """
    ev = events(crawl_log.select("event_id", "op", "duration_us", "host"))
    obs = ev.where((F.col("op") == "fetch") & F.col("duration_us").isNotNull())
    q = F.percentile_approx(F.col("duration_us") / 1_000_000.0, [0.5, 0.9, 0.99], accuracy)
    return (obs.groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("host", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99")))


def distinct_urls_per_host_approx(crawl_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and an estimate of distinct URLs per host (HyperLogLog++ sketches, merged
    across partitions; relative standard deviation ``rsd``)."""
    ev = events(crawl_log.select("event_id", "host", "url"))
    return ev.groupBy("host").agg(F.count(F.lit(1)).alias("events"),
                                  F.approx_count_distinct("url", rsd).alias("urls_est"))


# --- expected-result SQL (DuckDB, tables as views) ---------------------------

_EVENTS_CTE = "WITH ev AS (SELECT DISTINCT * FROM crawl_log)"
_BUCKETS_CTE = ("b(le, us) AS (VALUES " + ", ".join(
    f"({'''CAST('Infinity' AS DOUBLE)''' if us is None else lab}::DOUBLE, {'NULL' if us is None else us}::BIGINT)"
    for lab, us in zip(BUCKET_LABELS, BUCKET_US)) + ")")

PAGES_FETCHED_SQL = _EVENTS_CTE + """
SELECT status_code, count(*) AS pages FROM ev WHERE op = 'fetch' AND ok GROUP BY status_code"""

FETCH_ERRORS_SQL = _EVENTS_CTE + """
SELECT status_code, error_type, count(*) AS errors FROM ev
WHERE op = 'fetch' AND NOT ok GROUP BY status_code, error_type"""

ROBOTS_BLOCKED_SQL = _EVENTS_CTE + """
SELECT count(*) FILTER (WHERE op = 'robots_block') AS blocked FROM ev"""

PAGES_PARSED_SQL = _EVENTS_CTE + """
SELECT count(*) FILTER (WHERE op = 'parse' AND ok) AS pages FROM ev"""

LINKS_FOUND_SQL = _EVENTS_CTE + """
SELECT CAST(coalesce(sum(coalesce(n_links, 0)) FILTER (WHERE op = 'parse' AND ok), 0) AS BIGINT) AS links FROM ev"""

STORAGE_ERRORS_SQL = _EVENTS_CTE + """
SELECT op, count(*) AS errors FROM ev WHERE op IN ('upload', 'download') AND NOT ok GROUP BY op"""


def _histogram_sql(where: str, by_op: bool) -> str:
    g = "op, " if by_op else ""
    join = "obs.op = s.op AND " if by_op else ""
    return (_EVENTS_CTE + ", " + _BUCKETS_CTE + f""",
obs AS (SELECT {g}duration_us FROM ev WHERE {where} AND duration_us IS NOT NULL),
s AS (SELECT {g}count(*) AS n, coalesce(sum(duration_us), 0) AS total FROM obs {"GROUP BY op" if by_op else ""})
SELECT {"s.op, " if by_op else ""}b.le,
  (SELECT count(*) FROM obs WHERE {join}(b.us IS NULL OR obs.duration_us <= b.us)) AS cumulative,
  s.n AS count, s.total / 1000000.0 AS sum_seconds
FROM s CROSS JOIN b""")


FETCH_LATENCY_SQL = _histogram_sql("op = 'fetch'", False)
PARSE_LATENCY_SQL = _histogram_sql("op = 'parse' AND ok", False)
STORAGE_LATENCY_SQL = _histogram_sql("op IN ('upload', 'download')", True)

QUEUE_BACKLOG_SQL = """
WITH t AS (
  SELECT queue_name, CAST(floor(epoch_us(ts) / 5000000) AS BIGINT) * 5000000 AS tick_us, sum(delta) AS d
  FROM queue_events GROUP BY ALL)
SELECT queue_name, make_timestamp(tick_us) AS tick_start,
  CAST(sum(d) OVER (PARTITION BY queue_name ORDER BY tick_us ROWS UNBOUNDED PRECEDING) AS BIGINT) AS length
FROM t"""
