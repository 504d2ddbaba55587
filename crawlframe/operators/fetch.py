"""Fetch attempts: response labels, retry outcomes, backoff, hand-off rows, dead letters.

The attempt log holds one row per HTTP try, possibly logged twice and out of time
order. A URL is tried at most ``max_attempts`` times; the first success (or a 200 with
no body, which is not retried) decides it, a last failed try fails it, and otherwise
it is pending. All of this is a hash aggregation by URL: the groups are at most
``max_attempts`` rows, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.urls import storage_key, url_host

MAX_ATTEMPTS = 3
BACKOFF_BASE_S = 1
BACKOFF_CAP_S = 32


def _plus_us(ts: F.Column, us: F.Column) -> F.Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.coalesce(us, F.lit(0)))


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """One row per (url, attempt), the latest logged copy, labelled.

    outcome: 'success' (200 with a body, even empty), 'nil_body' (200 without one),
    'network_error' (status 0, no response) or 'http_error'. reason: NULL on success,
    'Nil Body Response', 'non-200 status code: N', or the logged error text.
    Also keeps ts and duration_us for the jobs built on it.
    """
    latest = (attempts.groupBy("url", "attempt")
              .agg(F.max(F.struct("ts", "duration_us", "status_code", "body_bytes",
                                  "error")).alias("r"))
              .select("url", "attempt", "r.*"))
    outcome = (F.when((F.col("status_code") == 200) & F.col("body_bytes").isNotNull(), "success")
               .when(F.col("status_code") == 200, "nil_body")
               .when(F.col("status_code") == 0, "network_error")
               .otherwise("http_error"))
    reason = (F.when(outcome == "success", F.lit(None).cast("string"))
              .when(outcome == "nil_body", F.lit("Nil Body Response"))
              .when(outcome == "network_error", F.col("error"))
              .otherwise(F.format_string("non-200 status code: %d", F.col("status_code"))))
    return latest.select("url", "attempt", "status_code", outcome.alias("outcome"),
                         reason.alias("reason"), "ts", "duration_us", "error")


def classify_responses(attempts: DataFrame) -> DataFrame:
    """Label every distinct fetch attempt (see ``classify_attempts``)."""
    return classify_attempts(attempts).select("url", "attempt", "status_code", "outcome", "reason")


def attempt_outcomes_detail(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """``attempt_outcomes`` plus ``decided_at`` (end of the deciding attempt) and
    ``decided_error`` (its logged error text)."""
    counted = classify_attempts(attempts).where(F.col("attempt").between(0, max_attempts - 1))
    tries = (counted.groupBy("url")
             .agg(F.collect_list(F.struct("attempt", "status_code", "outcome", "reason", "ts",
                                          "duration_us", "error")).alias("tries")))
    done = F.filter("tries", lambda x: x["outcome"].isin("success", "nil_body"))
    last_try = F.filter("tries", lambda x: x["attempt"] == max_attempts - 1)
    by_attempt = F.array_sort("tries")
    decider = (F.when(F.size(done) > 0, F.array_min(done))
               .when(F.size(last_try) > 0, F.element_at(last_try, 1))
               .otherwise(F.element_at(by_attempt, -1)))
    d = tries.select("url", "tries", decider.alias("d"))
    outcome = (F.when(F.col("d.outcome") == "success", "success")
               .when(F.col("d.outcome") == "nil_body", "failed")
               .when(F.col("d.attempt") == max_attempts - 1, "failed")
               .otherwise("pending"))
    n_attempts = F.size(F.filter("tries", lambda x: x["attempt"] <= F.col("d.attempt")))
    return d.select(
        "url", outcome.alias("outcome"), n_attempts.cast("int").alias("n_attempts"),
        F.col("d.attempt").alias("final_attempt"), F.col("d.status_code").alias("status_code"),
        F.col("d.reason").alias("error"),
        _plus_us(F.col("d.ts"), F.col("d.duration_us")).alias("decided_at"),
        F.col("d.ts").alias("decided_ts"), F.col("d.error").alias("decided_error"))


def attempt_outcomes(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One outcome per URL: first success within the attempt limit, else the last
    error, or pending while attempts remain."""
    return attempt_outcomes_detail(attempts, max_attempts).select(
        "url", "outcome", "n_attempts", "final_attempt", "status_code", "error")


def retry_times(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Next attempt time of pending URLs.

    After 0-based attempt ``i`` ending at ``e`` the wait is ``b = min(2^i, 32)`` seconds
    plus a jitter in [0, b/2) that is a hash of (url, attempt), so reruns agree.
    """
    pend = attempt_outcomes_detail(attempts, max_attempts).where(F.col("outcome") == "pending")
    i = F.col("final_attempt")
    base_us = F.least(F.pow(F.lit(2), i), F.lit(BACKOFF_CAP_S)).cast("long") * 1_000_000 * BACKOFF_BASE_S
    attempt = (i + 1).cast("int")
    u = F.pmod(F.xxhash64(F.col("url"), attempt), F.lit(1_000_000)) / 1_000_000.0
    jitter = F.floor(base_us * u / 2).cast("long")
    next_at = F.timestamp_micros(F.unix_micros("decided_at") + base_us + jitter)
    return pend.select("url", attempt.alias("attempt"), next_at.alias("next_at"))


def min_target_depth(targets: DataFrame) -> DataFrame:
    """(url, depth): the minimum depth each exact URL was queued at."""
    return targets.groupBy("url").agg(F.min("depth").alias("depth"))


def parse_manifest(attempts: DataFrame, targets: DataFrame) -> DataFrame:
    """Hand-off rows for the parse side: one per successfully fetched URL."""
    ok = attempt_outcomes_detail(attempts).where(F.col("outcome") == "success")
    return (ok.join(min_target_depth(targets), "url", "left")
            .select("url", storage_key(F.col("url")).alias("storage_key"), "depth",
                    F.col("decided_at").alias("saved_at")))


def dead_letters(attempts: DataFrame, targets: DataFrame) -> DataFrame:
    """Failed targets as nested records: target {url, depth}, error and time."""
    failed = attempt_outcomes_detail(attempts).where(F.col("outcome") == "failed")
    return (failed.join(min_target_depth(targets), "url", "left")
            .select(F.struct("url", "depth").alias("target"), F.col("error"),
                    F.col("decided_at").alias("time")))


def storage_dead_letters(log: DataFrame, targets: DataFrame) -> DataFrame:
    """A letter for every failed upload of the service log, so that no fetched page is lost unseen."""
    failed = log.where("op = 'upload' AND NOT ok").select("event_id", "url", "ts").dropDuplicates(["event_id"])
    return failed.join(min_target_depth(targets), "url", "left").select(
        "event_id", F.struct("url", "depth").alias("target"), F.lit("Storage Upload Failed").alias("error"), F.col("ts").alias("time"))


def dead_letter_summary(letters: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Dead letters by target host and final status."""
    status = outcomes.select("url", "status_code")
    return (letters.select(F.col("target.url").alias("url"))
            .join(status, "url", "left")
            .select(url_host(F.col("url")).alias("host"), "status_code")
            .groupBy("host", "status_code").agg(F.count(F.lit(1)).alias("letters")))


def attempt_success_by_try(outcomes: DataFrame) -> DataFrame:
    """URLs by outcome and the attempt number that decided it."""
    return outcomes.groupBy("outcome", "final_attempt").agg(F.count(F.lit(1)).alias("urls"))


# --- expected-result SQL (DuckDB, tables as views) ---------------------------

_LABELLED_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url, attempt ORDER BY ts DESC, duration_us DESC,
      status_code DESC, body_bytes DESC NULLS LAST, error DESC NULLS LAST) AS rn
    FROM fetch_attempts) WHERE rn = 1),
labelled AS (
  SELECT url, attempt, status_code, ts, duration_us,
    CASE WHEN status_code = 200 AND body_bytes IS NOT NULL THEN 'success'
         WHEN status_code = 200 THEN 'nil_body'
         WHEN status_code = 0 THEN 'network_error' ELSE 'http_error' END AS outcome,
    CASE WHEN status_code = 200 AND body_bytes IS NOT NULL THEN NULL
         WHEN status_code = 200 THEN 'Nil Body Response'
         WHEN status_code = 0 THEN error
         ELSE 'non-200 status code: ' || status_code END AS reason
  FROM latest)"""

_OUTCOMES_CTE = _LABELLED_CTE + """,
counted AS (SELECT * FROM labelled WHERE attempt BETWEEN 0 AND 2),
decider AS (
  SELECT url, coalesce(min(attempt) FILTER (WHERE outcome IN ('success', 'nil_body')),
                       max(attempt) FILTER (WHERE attempt = 2), max(attempt)) AS dec
  FROM counted GROUP BY url),
outcomes AS (
  SELECT c.url,
    CASE WHEN c.outcome = 'success' THEN 'success' WHEN c.outcome = 'nil_body' THEN 'failed'
         WHEN c.attempt = 2 THEN 'failed' ELSE 'pending' END AS outcome,
    CAST((SELECT count(*) FROM counted k WHERE k.url = c.url AND k.attempt <= c.attempt) AS INT) AS n_attempts,
    c.attempt AS final_attempt, c.status_code, c.reason AS error,
    timezone('UTC', c.ts) + to_microseconds(c.duration_us) AS decided_at
  FROM counted c JOIN decider d ON c.url = d.url AND c.attempt = d.dec)"""

CLASSIFY_RESPONSES_SQL = "WITH " + _LABELLED_CTE + """
SELECT url, attempt, status_code, outcome, reason FROM labelled"""

ATTEMPT_OUTCOMES_SQL = "WITH " + _OUTCOMES_CTE + """
SELECT url, outcome, n_attempts, final_attempt, status_code, error FROM outcomes"""

ATTEMPT_SUCCESS_BY_TRY_SQL = "WITH " + _OUTCOMES_CTE + """
SELECT outcome, final_attempt, count(*) AS urls FROM outcomes GROUP BY outcome, final_attempt"""

_STORAGE_KEY_SQL = """CASE WHEN ends_with(k2, '/') THEN k2 || 'index.html'
         WHEN NOT contains(k2, '.') THEN k2 || '/index.html' ELSE k2 END"""

PARSE_MANIFEST_SQL = "WITH " + _OUTCOMES_CTE + """,
depths AS (SELECT url, min(depth) AS depth FROM crawl_targets GROUP BY url),
k AS (SELECT o.url, o.decided_at, CASE WHEN starts_with(o.url, 'http://') THEN substr(o.url, 8) ELSE o.url END AS k1
      FROM outcomes o WHERE o.outcome = 'success'),
k2 AS (SELECT *, CASE WHEN starts_with(k1, 'https://') THEN substr(k1, 9) ELSE k1 END AS k2 FROM k)
SELECT k2.url, """ + _STORAGE_KEY_SQL + """ AS storage_key, d.depth, k2.decided_at AS saved_at
FROM k2 LEFT JOIN depths d ON k2.url = d.url"""
