"""Puts targets back into queues: dead letters to try again, and whole queues after a crash."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.plans.fetch_round import fetch_round
from crawlframe.plans.jobs import append_visited
from crawlframe.sources.files import exists, read_or_empty
from crawlframe.sources.records import crawl_records_json

_LEDGER = "message_id long"


def open_letters(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Dead letters among queue messages whose page has not been stored since: (message_id, url, depth, error, event_time)."""
    letters = crawl_records_json(messages.where(F.col("queue_name") == "dlq")).where("valid AND url IS NOT NULL")
    return letters.join(archive.select("url"), "url", "left_anti").select("message_id", "url", "depth", "error", "event_time")


def replay_dead_letters(letters: DataFrame) -> DataFrame:
    """One target for all ``open_letters`` of a URL: its smallest depth, their number and the latest error."""
    return letters.groupBy("url").agg(
        F.min("depth").alias("depth"), F.count(F.lit(1)).alias("letters"),
        F.max(F.struct("event_time", "message_id", "error")).alias("last")).select("url", "depth", "letters", F.col("last.error").alias("last_error"))


def run_replay(spark: SparkSession, messages: DataFrame, archive: DataFrame, out_dir: str, round_no: int) -> int:
    """Write the replayed targets to ``frontier/round=<n>``, and their letters to the ledger of replayed ones.

    The visited set isn't asked, as it holds these URLs. A letter in the ledger of an earlier round is
    not replayed again, so a second run queues nothing; a finished round is final. Returns the number of targets.
    """
    ledger, frontier = os.path.join(out_dir, "replayed"), os.path.join(out_dir, "frontier", f"round={round_no}")
    mine = os.path.join(ledger, f"round={round_no}")
    if not exists(spark, f"{frontier}/_SUCCESS"):
        done = read_or_empty(spark, ledger, f"{_LEDGER}, round int").where(F.col("round") != round_no)
        letters = open_letters(messages, archive).join(done.select("message_id"), "message_id", "left_anti")
        # The ledger first: if the run stops here, the same round is written again from all its letters.
        letters.write.mode("overwrite").parquet(mine)
        replay_dead_letters(spark.read.parquet(mine)).write.mode("overwrite").parquet(frontier)
    return spark.read.parquet(frontier).count()


def recover_queues(targets: DataFrame, robots_files: DataFrame, attempts: DataFrame, archive: DataFrame, log: DataFrame) -> DataFrame:
    """The queue in which each target belongs by what the tables say: (url, queue_name, depth, storage_key, error).

    Failed targets are dead letters. Pending ones, and stored ones whose body is lost, are to be fetched; other
    stored ones are to be parsed, unless they have been since they were last saved.
    """
    saved = archive.groupBy("url").agg(F.max("saved_at").alias("saved_at"), F.lit(True).alias("has_body"))
    parsed = log.where("op = 'parse' AND ok").groupBy("url").agg(F.max("ts").alias("parsed_at"))
    rows = fetch_round(targets, robots_files, attempts).join(saved, "url", "left").join(parsed, "url", "left")
    outcome, kept = F.col("outcome"), F.coalesce("has_body", F.lit(False))
    name = (F.when(outcome == "failed", "dlq").when((outcome == "pending") | ((outcome == "stored") & ~kept), "frontier")
            .when((outcome == "stored") & ~F.coalesce(F.col("parsed_at") >= F.col("saved_at"), F.lit(False)), "parser_queue"))
    return rows.withColumn("queue_name", name).where(F.col("queue_name").isNotNull()).select(
        "url", "queue_name", "depth", F.when(F.col("queue_name") == "parser_queue", F.col("storage_key")).alias("storage_key"),
        F.when(F.col("queue_name") == "dlq", F.col("error")).alias("error"))


def run_recovery(spark: SparkSession, queues: DataFrame, targets: DataFrame, out_dir: str) -> None:
    """Write ``recover_queues`` rows as the frontier, manifest and dead-letter tables, and every target URL to
    the visited set. A second run replaces the queues and adds nothing to the visited set."""
    rows = queues.select("url", "queue_name", "depth", "storage_key", "error")
    staged = os.path.join(out_dir, "queues")
    rows.write.mode("overwrite").partitionBy("queue_name").parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    for name, queue, columns in (("frontier", "frontier", ["url", "depth"]), ("manifest", "parser_queue", ["url", "storage_key", "depth"]),
                                 ("dead_letters", "dlq", [F.struct("url", "depth").alias("target"), "error"])):
        rows.where(F.col("queue_name") == queue).select(*columns).write.mode("overwrite").parquet(os.path.join(out_dir, name))
    append_visited(spark, targets.groupBy("url").agg(F.min("depth").alias("depth")), os.path.join(out_dir, "visited"))
