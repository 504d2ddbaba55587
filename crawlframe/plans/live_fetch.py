"""Fetches every allowed target until it succeeds or has used its attempts.

Each host has one queue, worked off in one task (see ``operators.host_queue``). A live round
runs in waves: a wave makes the tries that can start within its time, and appends them to the
attempt log. What is still to do follows from the targets and the log alone, so a round that was
stopped goes on with the next wave, and no logged try is made again. After each wave its pages are
stored and handed on, and targets that failed for good become dead letters.
"""

from __future__ import annotations

import itertools
import os
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe import USER_AGENT
from crawlframe.functions.urls import storage_key
from crawlframe.operators.archive import write_archive_round
from crawlframe.operators.fetch import MAX_ATTEMPTS, attempt_outcomes_detail, classify_attempts, retry_times
from crawlframe.operators.fetching import HELD_BYTES, Fetcher, http_fetcher
from crawlframe.operators.host_queue import SECOND, Answer, Try, by_host, in_parallel, work_off
from crawlframe.operators.robots import apply_robots, host_rule_sets, robots_rules, target_hosts, with_delays
from crawlframe.sources.files import exists

_TRIES = ("url string, host string, attempt int, ts timestamp, status_code int, content_type string, body binary, "
          "error string, duration_us long")
_ARROW = pa.schema([("url", pa.string()), ("host", pa.string()), ("attempt", pa.int32()), ("ts", pa.timestamp("us", "UTC")),
                    ("status_code", pa.int32()), ("content_type", pa.string()), ("body", pa.binary()), ("error", pa.string()),
                    ("duration_us", pa.int64())])


def allowed_targets(targets: DataFrame, robots_files: DataFrame, user_agent: str = USER_AGENT) -> DataFrame:
    """Valid targets that robots rules allow: (url, host, depth, due, delay), times in microseconds."""
    rules = host_rule_sets(robots_rules(robots_files), user_agent)
    allowed = apply_robots(target_hosts(targets), rules).where("allowed").select("url", "host")
    queued = targets.groupBy("url").agg(F.min("depth").alias("depth"), F.min("enqueued_at").alias("at"))
    return with_delays(allowed.join(queued, "url"), robots_files, user_agent).select(
        "url", "host", "depth", F.unix_micros("at").alias("due"), (F.col("delay_ms") * 1000).alias("delay"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _written(tries: Iterator[tuple[Try, int, Answer]]) -> Iterator[pa.RecordBatch]:
    """Tries as batches that hold few bodies at a time."""
    rows, held = [], 0
    for made, start, a in tries:
        rows.append((made.url, made.row["host"], made.attempt, start, a.status, a.content_type, a.body, a.error, a.duration_us))
        held += 200 + len(a.body or b"")
        if held > HELD_BYTES:
            yield _batch(rows)
            rows, held = [], 0
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _ARROW.types)], schema=_ARROW)


def _in_queue_order(tries: DataFrame) -> DataFrame:
    return tries.repartition("host").sortWithinPartitions("host", "due", "url")


def replay_fetches(targets: DataFrame, attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The tries that a round over ``allowed_targets`` makes if the web answers as the attempt log has it.

    A try without a logged answer gets none. Time passes as requests and pauses need it.
    """
    logged = (classify_attempts(attempts).where(F.col("attempt").between(0, max_attempts - 1)).groupBy("url")
              .agg(F.collect_list(F.struct("attempt", "status_code", "duration_us", "outcome")).alias("answers")))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ask(made: Try) -> Answer:
            for a in made.row["answers"] or ():
                if a["attempt"] == made.attempt:
                    return Answer(a["status_code"], error=a["outcome"], duration_us=a["duration_us"] or 0)
            return Answer(error="network_error")

        for head, tries in by_host(_rows(batches)):
            yield from _written(work_off(tries, head["due"], head["delay"], ask, lambda start: start, max_attempts))

    rows = targets.join(logged, "url", "left").withColumn("attempt", F.lit(0))
    return _in_queue_order(rows).mapInArrow(replay, _TRIES).select(
        "url", "attempt", F.col("ts").alias("started_at"), "status_code", F.col("error").alias("outcome"))


def _wave(tries: DataFrame, fetcher: Fetcher, max_attempts: int, wave_s: float, threads: int) -> DataFrame:
    """Makes the tries that can start within ``wave_s`` seconds, several hosts at a time."""
    def wait(start: int) -> int:
        while (now := time.time_ns() // 1000) < start:
            time.sleep((start - now) / SECOND)
        return now

    def ask(made: Try) -> Answer:
        began = time.perf_counter_ns()
        status, content_type, body, error = fetcher(made.url)
        return Answer(int(status or 0), content_type, body, error, (time.perf_counter_ns() - began) // 1000)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        until = time.time_ns() // 1000 + int(wave_s * SECOND)

        def hosts() -> Iterator[Iterator]:
            for head, waiting in by_host(_rows(batches)):
                # A host gets no further than this within the wave.
                some = list(itertools.islice(waiting, int(wave_s * SECOND / head["delay"]) + 1))
                yield work_off(iter(some), head["free"], head["delay"], ask, wait, max_attempts, until)

        yield from _written(in_parallel(hosts(), threads))

    return _in_queue_order(tries).mapInArrow(fetch, _TRIES)


def _log(spark: SparkSession, out_dir: str, waves: int) -> DataFrame:
    """The attempt log of the first ``waves`` waves; column ``body`` has the pages."""
    paths = [os.path.join(out_dir, "attempts", f"wave={n}") for n in range(waves)]
    log = spark.read.schema(_TRIES).parquet(*paths) if paths else spark.createDataFrame([], _TRIES)
    return log.withColumn("body_bytes", F.length("body").cast("long"))


def _still_to_do(targets: DataFrame, log: DataFrame, max_attempts: int) -> DataFrame:
    """The next try of each target that isn't settled, and when its host is ``free`` again."""
    settled = attempt_outcomes_detail(log, max_attempts).where("outcome != 'pending'").select("url")
    again = retry_times(log, max_attempts).select("url", "attempt", F.unix_micros("next_at").alias("next"))
    last = log.groupBy("host").agg(F.max(F.unix_micros("ts")).alias("last"))
    return (targets.join(settled, "url", "left_anti").join(again, "url", "left").join(last, "host", "left")
            .select("url", "host", "delay", F.coalesce("attempt", F.lit(0)).alias("attempt"), F.coalesce("next", "due").alias("due"),
                    F.coalesce(F.col("last") + F.col("delay"), F.lit(0)).alias("free")))


def _hand_on(targets: DataFrame, log: DataFrame, wave: DataFrame, out_dir: str, n: int, max_attempts: int) -> None:
    """Stores the pages of wave ``n``, and writes its manifest rows and dead letters; a rerun replaces them."""
    pages = wave.where("status_code = 200 AND body IS NOT NULL").join(targets.select("url", "depth"), "url").select(
        "url", "depth", "body", "content_type", storage_key(F.col("url")).alias("storage_key"),
        F.timestamp_micros(F.unix_micros("ts") + F.col("duration_us")).alias("saved_at"))
    write_archive_round(pages, os.path.join(out_dir, "archive"), n)
    pages.select("url", "storage_key", "depth", "saved_at").write.mode("overwrite").parquet(os.path.join(out_dir, "manifest", f"round={n}"))
    ended = attempt_outcomes_detail(log, max_attempts).where("outcome = 'failed'").join(wave.select("url").distinct(), "url", "left_semi")
    letters = ended.join(targets.select("url", "depth"), "url").select(
        F.struct("url", "depth").alias("target"), "error", F.col("decided_at").alias("time"))
    letters.write.mode("overwrite").parquet(os.path.join(out_dir, "dead_letters", f"round={n}"))


def run_live_fetches(spark: SparkSession, targets: DataFrame, robots_files: DataFrame, out_dir: str,
                     fetcher: Fetcher | None = None, user_agent: str = USER_AGENT, max_attempts: int = MAX_ATTEMPTS,
                     timeout_s: float = 5.0, wave_s: float = 600.0, threads: int = 16,
                     after_wave: Callable[[int], None] | None = None) -> DataFrame:
    """Fetches ``targets`` (url, depth, enqueued_at) until all are settled, and returns the attempt log.

    Writes ``attempts``, ``archive``, ``manifest`` and ``dead_letters`` under ``out_dir``. Called
    again with the same folder, it goes on where it stopped, with the targets it began with.
    ``threads`` hosts are asked at a time in each task. The default ``fetcher`` requests http and
    https URLs only, also after redirects. ``after_wave`` is called with each wave's number.
    """
    fetcher = fetcher or http_fetcher(timeout_s, user_agent)
    queued = os.path.join(out_dir, "targets")
    if not exists(spark, f"{queued}/_SUCCESS"):
        allowed_targets(targets, robots_files, user_agent).write.mode("overwrite").parquet(queued)
    todo = spark.read.parquet(queued)
    n = 0
    while exists(spark, os.path.join(out_dir, "attempts", f"wave={n}", "_SUCCESS")):
        n += 1
    while True:
        log = _log(spark, out_dir, n)
        if n and not exists(spark, os.path.join(out_dir, "dead_letters", f"round={n - 1}", "_SUCCESS")):
            last = spark.read.schema(_TRIES).parquet(os.path.join(out_dir, "attempts", f"wave={n - 1}"))
            _hand_on(todo, log, last, out_dir, n - 1, max_attempts)
        tries = _still_to_do(todo, log, max_attempts)
        if tries.isEmpty():
            return log
        _wave(tries, fetcher, max_attempts, wave_s, threads).write.mode("overwrite").parquet(os.path.join(out_dir, "attempts", f"wave={n}"))
        n += 1
        if after_wave:
            after_wave(n - 1)
