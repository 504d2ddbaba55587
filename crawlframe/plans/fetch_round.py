"""One fetch round: every queued target gets exactly one outcome.

Checks run in the crawler's order: a URL that does not parse or has no host is
``invalid``; one its host's robots rules refuse is ``blocked``; otherwise the attempt
log decides: ``stored`` (fetched successfully), ``failed`` or ``pending`` (attempts
left, or not tried yet). Stored pages go to the archive and the parse manifest, failed
ones to the dead letters, all written per round so a rerun overwrites its own round.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import storage_key, url_host
from crawlframe.operators.archive import only_current
from crawlframe.operators.fetch import MAX_ATTEMPTS, attempt_outcomes_detail
from crawlframe.operators.robots import apply_robots, rule_sets_of
from crawlframe.operators.sized import measured


def round_outcomes(frontier: DataFrame, rule_sets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcome of each row of ``frontier`` (url, depth): url, depth, outcome, error,
    storage_key. ``outcomes`` is an ``attempt_outcomes`` table."""
    hosted = frontier.withColumn("host", url_host(F.col("url")))
    judged = apply_robots(hosted, rule_sets)
    o = outcomes.select("url", F.col("outcome").alias("_o"), F.col("error").alias("_e"))
    joined = judged.join(o, "url", "left")
    outcome = (F.when(F.col("host").isNull() | (F.col("host") == ""), "invalid")
               .when(~F.col("allowed"), "blocked")
               .when(F.col("_o") == "success", "stored")
               .when(F.col("_o") == "failed", "failed")
               .otherwise("pending"))
    return joined.select(
        "url", "depth", outcome.alias("outcome"),
        F.when(outcome == "failed", F.col("_e")).alias("error"),
        F.when(outcome == "stored", storage_key(F.col("url"))).alias("storage_key"))


def distinct_targets(targets: DataFrame) -> DataFrame:
    """Distinct target URLs at their minimum depth."""
    return targets.groupBy("url").agg(F.min("depth").alias("depth"))


def fetch_round(targets: DataFrame, robots_files: DataFrame, attempts: DataFrame,
                max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One outcome per distinct target URL."""
    outcomes = attempt_outcomes_detail(attempts, max_attempts)
    return round_outcomes(distinct_targets(targets), rule_sets_of(robots_files), outcomes)


def host_crawl_summary(round_rows: DataFrame) -> DataFrame:
    """Per-host counts of stored, failed, blocked and pending targets of a round."""
    hosted = (round_rows.withColumn("host", url_host(F.col("url")))
              .where(F.col("host").isNotNull() & (F.col("host") != "")))
    return hosted.groupBy("host").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(F.col("outcome") == "stored").alias("stored"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "blocked").alias("blocked"),
        F.count_if(F.col("outcome") == "pending").alias("pending"))


@dataclass
class FetchRoundResult:
    outcomes_path: str
    archive_path: str
    manifest_path: str
    dead_letters_path: str


def _overwrite_round(df: DataFrame, path: str, round_no: int) -> None:
    (df.withColumn("round", F.lit(round_no)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("round").parquet(path))


def run_fetch_round(spark: SparkSession, targets: DataFrame, robots_files: DataFrame,
                    attempts: DataFrame, responses: DataFrame, out_dir: str, round_no: int,
                    max_attempts: int = MAX_ATTEMPTS, timeout_s: int = 5) -> FetchRoundResult:
    """Run a round over recorded responses and write its tables under ``out_dir``.

    ``responses`` holds the recorded bodies (url, saved_at, body, content_type); the latest one of
    a URL counts. Writes
    ``outcomes``, ``archive`` (stored pages under their key; the current view keeps the
    latest write of a key), ``manifest`` and ``dead_letters``, each partitioned by
    round. ``timeout_s`` is the per-request limit the recorded attempts were made with;
    attempts that ran longer count as failed network attempts.
    """
    timed = attempts.withColumn(
        "status_code", F.when(F.col("duration_us") > timeout_s * 1_000_000, F.lit(0))
        .otherwise(F.col("status_code")))
    detail = attempt_outcomes_detail(timed, max_attempts)
    outcomes_dir = os.path.join(out_dir, "outcomes")
    rows = round_outcomes(distinct_targets(targets), rule_sets_of(robots_files), detail)
    _overwrite_round(rows, outcomes_dir, round_no)
    done = spark.read.parquet(outcomes_dir).where(F.col("round") == round_no).drop("round")
    stored = done.where(F.col("outcome") == "stored").join(
        detail.select("url", "decided_at"), "url")
    # The latest response of a URL is chosen on narrow columns, and a round's targets go to the
    # bodies if they fit a broadcast, so these stay where they are stored.
    keyed = responses.select("url", "saved_at", "body", "content_type", F.col("url").alias("storage_key"))
    latest_body = only_current(keyed, keyed).select("url", "body", "content_type")
    wanted, _ = measured(stored.select("url", "storage_key", "decided_at"))
    pages = latest_body.join(wanted, "url").select(
        "storage_key", "url", "body", "content_type", F.col("decided_at").alias("saved_at"))
    paths = {k: os.path.join(out_dir, k) for k in ("archive", "manifest", "dead_letters")}
    _overwrite_round(pages, paths["archive"], round_no)
    _overwrite_round(stored.select("url", "storage_key", "depth", F.col("decided_at").alias("saved_at")),
                     paths["manifest"], round_no)
    failed = done.where(F.col("outcome") == "failed").join(detail.select("url", "decided_at"), "url")
    _overwrite_round(failed.select(F.struct("url", "depth").alias("target"), "error",
                                   F.col("decided_at").alias("time")),
                     paths["dead_letters"], round_no)
    return FetchRoundResult(outcomes_dir, paths["archive"], paths["manifest"], paths["dead_letters"])


def depth_outcomes(round_rows: DataFrame) -> DataFrame:
    """Outcomes of a round's targets by link depth: how far from the seeds pages are
    still stored, and where failures, robots blocks and invalid links accumulate."""
    return round_rows.groupBy("depth").agg(
        F.count(F.lit(1)).alias("targets"),
        *[F.count_if(F.col("outcome") == o).alias(o)
          for o in ("stored", "failed", "blocked", "pending", "invalid")])
