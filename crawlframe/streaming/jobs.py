"""Continuous forms of the crawl jobs, as Structured Streaming queries.

Every job reads a folder of Parquet files as they arrive, keeps its state in the
query's checkpoint (so a restart continues where the last finished micro-batch left
off), and writes to a sink that holds each batch exactly once. Run with
``availableNow`` they process what has arrived and stop; the same code runs with a
processing-time trigger as a service.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from crawlframe.functions.urls import url_host
from crawlframe.operators import metrics as mt
from crawlframe.operators.fetch import MAX_ATTEMPTS
from crawlframe.operators.frontier import MAX_STEP_MS
from crawlframe.operators.links import in_scope, resolve_rows, with_page_facts
from crawlframe.operators.ordered import ordered_scan
from crawlframe.sources.tables import SCHEMAS
from crawlframe.streaming.source import (batch_writer, read_batches, read_stream, run_to_end,
                                         use_rocksdb_state)


def _start(stream: DataFrame, run_dir: str, name: str, sink, mode: str = "append"):
    writer = (stream.writeStream.outputMode(mode)
              .option("checkpointLocation", os.path.join(run_dir, "checkpoints", name)))
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", sink)
    return writer.trigger(availableNow=True).start()


# --- frontier dedup ------------------------------------------------------------

def stream_frontier(spark: SparkSession, source_dir: str, run_dir: str, max_files: int = 1) -> DataFrame:
    """Emit each URL of the push stream once for all time; append to the frontier table.

    The seen-set is the deduplication state (RocksDB, no expiry: a watermark would
    let a URL be fetched twice). Returns the frontier table (url, depth).
    """
    use_rocksdb_state(spark)
    pushes = read_stream(spark, SCHEMAS["crawl_targets"], source_dir, max_files)
    out = os.path.join(run_dir, "frontier")
    run_to_end(_start(pushes.dropDuplicates(["url"]).select("url", "depth", "enqueued_at"),
                      run_dir, "frontier", out))
    return spark.read.parquet(out).select("url", "depth")


# --- parse service -------------------------------------------------------------

def stream_parse(spark: SparkSession, source_dir: str, hrefs: DataFrame, run_dir: str,
                 cross_host: bool = False, max_files: int = 1) -> DataFrame:
    """Turn arriving manifest rows into in-scope resolved links at depth + 1.

    ``hrefs`` is the archive's link table (storage_key, pos, href), a static side.
    A manifest row sent twice is dropped by the stream's deduplication state.
    """
    use_rocksdb_state(spark)
    rows = (read_stream(spark, SCHEMAS["crawl_manifest"], source_dir, max_files)
            .select("url", "storage_key", "depth").dropDuplicates(["url", "storage_key", "depth"]))
    out = os.path.join(run_dir, "links")
    write = batch_writer(out)

    def parse_batch(batch: DataFrame, batch_id: int) -> None:
        pages = with_page_facts(batch.withColumnRenamed("url", "src_url"), "src_url")
        res = resolve_rows(pages.join(hrefs, "storage_key"), "src_url")
        kept = (res.where(F.col("dst_url").isNotNull())
                .where(in_scope(cross_host))
                .select("src_url", "storage_key", "depth", "pos", "dst_url",
                        (F.col("depth") + 1).cast("int").alias("child_depth")))
        write(kept, batch_id)

    run_to_end(_start(rows, run_dir, "parse", parse_batch))
    schema = T.StructType([T.StructField("src_url", T.StringType()), T.StructField("storage_key", T.StringType()),
                           T.StructField("depth", T.IntegerType()), T.StructField("pos", T.IntegerType()),
                           T.StructField("dst_url", T.StringType()), T.StructField("child_depth", T.IntegerType())])
    return read_batches(spark, out, schema).drop("batch")


# --- polite slots ----------------------------------------------------------------

_SLOTS = "url string, host string, seq long, ready_us long, slot_us long, delay_ms long"
_HOSTS = "host string, last_slot long, last_seq long"


def stream_host_slots(spark: SparkSession, source_dir: str, delays: DataFrame, run_dir: str,
                      max_files: int = 1) -> DataFrame:
    """Polite slots with each host's last slot and position carried from batch to batch.

    ``delays`` is a static (host, delay_ms) table; other hosts wait 1 s. Only a URL's
    first arriving push counts. Within a micro-batch a host's rows are taken by
    enqueued_at, then url, in a scan that splits large hosts across tasks.
    """
    pushes = (read_stream(spark, SCHEMAS["crawl_targets"], source_dir, max_files)
              .select("url", url_host(F.col("url")).alias("host"), F.unix_micros("enqueued_at").alias("ready_us"))
              .where(F.col("host").isNotNull() & (F.col("host") != "")))
    slots_dir, hosts_dir = os.path.join(run_dir, "slots"), os.path.join(run_dir, "hosts")
    write_slots, write_hosts = batch_writer(slots_dir), batch_writer(hosts_dir)

    def earlier(folder: str, schema: str, batch_id: int) -> DataFrame:
        return read_batches(spark, folder, T.StructType.fromDDL(schema)).where(F.col("batch") < batch_id)

    def schedule(batch: DataFrame, batch_id: int) -> None:
        hosts = earlier(hosts_dir, _HOSTS, batch_id).where(F.col("batch") == batch_id - 1).drop("batch")
        delay_us = F.least("delay_ms", F.lit(MAX_STEP_MS)) * 1000
        # No slot of a host lies before its last one and the delay, so times to start from can say so.
        rows = (batch.groupBy("url", "host").agg(F.min("ready_us").alias("ready_us"))
                .join(earlier(slots_dir, _SLOTS, batch_id).select("url"), "url", "left_anti")
                .join(delays, "host", "left").join(hosts, "host", "left")
                .withColumn("delay_ms", F.coalesce(F.col("delay_ms"), F.lit(1000)).cast("long"))
                .withColumn("_delay", delay_us.cast("long"))
                .withColumn("_from", F.greatest(F.col("ready_us"), F.col("last_slot") + F.col("_delay"))))
        scanned = ordered_scan(rows, "host", ["ready_us", "url"], value_col="_from", step_col="_delay")
        slot = F.try_add(F.try_multiply(F.col("seq") - 1, F.col("_delay")), F.col("run_max"))
        write_slots(scanned.select("url", "host", (F.col("seq") + F.coalesce("last_seq", F.lit(0))).alias("seq"), "ready_us",
                                   slot.alias("slot_us"), "delay_ms"), batch_id)
        done = spark.read.schema(_SLOTS).parquet(os.path.join(slots_dir, f"batch={batch_id}"))
        write_hosts(done.select("host", F.col("slot_us").alias("last_slot"), F.col("seq").alias("last_seq")).unionByName(hosts)
                    .groupBy("host").agg(F.max("last_slot").alias("last_slot"), F.max("last_seq").alias("last_seq")), batch_id)

    run_to_end(_start(pushes, run_dir, "slots", schedule))
    return read_batches(spark, slots_dir, T.StructType.fromDDL(_SLOTS)).select(
        "url", "host", "seq", F.timestamp_micros("ready_us").alias("ready_at"),
        F.timestamp_micros("slot_us").alias("slot_at"), "delay_ms")


# --- metrics -----------------------------------------------------------------------

def stream_metrics(spark: SparkSession, source_dir: str, run_dir: str, max_files: int = 1,
                   late_minutes: int = 15) -> tuple[DataFrame, DataFrame]:
    """Keep counters and histograms current as log rows arrive.

    Events are deduplicated on ``event_id`` in stream state, so copies in different
    batches count once; the facts aggregate is rewritten after every micro-batch.
    A second query counts events per minute and op by event time, dropping rows more
    than ``late_minutes`` behind the newest event. Returns (metric rows, per-minute counts).
    """
    use_rocksdb_state(spark)
    log = read_stream(spark, SCHEMAS["crawl_log"], source_dir, max_files)
    ev = log.select("event_id", *mt.FACT_KEYS, "duration_us", "n_links", "ts").dropDuplicates(["event_id"])
    facts_dir = os.path.join(run_dir, "facts")

    def keep_facts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(facts_dir)

    run_to_end(_start_complete(mt.facts_from_events(ev), run_dir, "facts", keep_facts))
    per_minute = (log.withWatermark("ts", f"{late_minutes} minutes")
                  .dropDuplicatesWithinWatermark(["event_id"])
                  .groupBy(F.window("ts", "1 minute"), "op").agg(F.count(F.lit(1)).alias("events"))
                  .select(F.col("window.start").alias("minute"), "op", "events"))
    minutes_dir = os.path.join(run_dir, "per_minute")
    run_to_end(_start(per_minute, run_dir, "per_minute", minutes_dir))
    facts = spark.read.parquet(facts_dir)
    return mt.counter_rows(facts), spark.read.parquet(minutes_dir)


def _start_complete(stream: DataFrame, run_dir: str, name: str, sink):
    return (stream.writeStream.outputMode("complete")
            .option("checkpointLocation", os.path.join(run_dir, "checkpoints", name))
            .foreachBatch(sink).trigger(availableNow=True).start())


# --- event rates --------------------------------------------------------------------

_RATES = "minute_start timestamp, op string, events long"


def stream_event_rates(spark: SparkSession, source_dir: str, run_dir: str, max_files: int = 1,
                       late_minutes: int = 15) -> DataFrame:
    """Events per minute and op by event time, kept current while their minute is still open.

    Copies of an event count once. Each micro-batch adds its counts to the table; state holds only
    the event ids of the last ``late_minutes``, and rows further behind are dropped.
    """
    use_rocksdb_state(spark)
    events = (read_stream(spark, SCHEMAS["crawl_log"], source_dir, max_files).select("event_id", "ts", "op")
              .withWatermark("ts", f"{late_minutes} minutes").dropDuplicatesWithinWatermark(["event_id"]))
    minute = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 60_000_000) * 60)
    out = os.path.join(run_dir, "rates")
    write = batch_writer(out)

    def add(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(minute.alias("minute_start"), "op").agg(F.count(F.lit(1)).alias("events")), batch_id)

    run_to_end(_start(events, run_dir, "rates", add))
    return (read_batches(spark, out, T.StructType.fromDDL(_RATES)).groupBy("minute_start", "op")
            .agg(F.sum("events").alias("events")))


# --- queue backlog ------------------------------------------------------------------

_TICKS = "queue_name string, tick_start timestamp, delta long"


def stream_queue_backlog(spark: SparkSession, source_dir: str, run_dir: str, max_files: int = 1) -> DataFrame:
    """Queue length per 5-second tick, however late its events arrive.

    Each micro-batch adds one sum per queue and tick to the table of changes, so many events
    take little work beyond their batch; lengths are running sums over these changes.
    """
    events = read_stream(spark, SCHEMAS["queue_events"], source_dir, max_files)
    out = os.path.join(run_dir, "ticks")
    write = batch_writer(out)
    run_to_end(_start(events, run_dir, "backlog", lambda batch, batch_id: write(mt.queue_ticks(batch), batch_id)))
    ticks = (read_batches(spark, out, T.StructType.fromDDL(_TICKS)).groupBy("queue_name", "tick_start")
             .agg(F.sum("delta").alias("delta")))
    return mt.tick_lengths(ticks)


# --- retry tracking -----------------------------------------------------------------

_OUTCOME_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("n_attempts", T.IntegerType()),
    T.StructField("final_attempt", T.IntegerType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("error", T.StringType()), T.StructField("time_us", T.LongType())])
_ATTEMPT_STATE = T.StructType([
    T.StructField("attempts", T.ArrayType(T.IntegerType())), T.StructField("ts_us", T.ArrayType(T.LongType())),
    T.StructField("dur_us", T.ArrayType(T.LongType())), T.StructField("status", T.ArrayType(T.IntegerType())),
    T.StructField("has_body", T.ArrayType(T.BooleanType())), T.StructField("error", T.ArrayType(T.StringType())),
    T.StructField("letter", T.BooleanType()), T.StructField("letter_error", T.StringType()), T.StructField("letter_us", T.LongType())])


def decide(tries: dict, max_attempts: int = MAX_ATTEMPTS):
    """Outcome of one URL from {attempt: (ts_us, dur_us, status, has_body, error)}:
    (outcome, n_attempts, final_attempt, status_code, error, decided_at_us)."""
    counted = {a: v for a, v in tries.items() if 0 <= a < max_attempts}
    if not counted:
        return None

    def label(v):
        ts, dur, status, has_body, error = v
        if status == 200 and has_body:
            return "success", None
        if status == 200:
            return "nil_body", "Nil Body Response"
        if status == 0:
            return "network_error", error
        return "http_error", f"non-200 status code: {status}"

    done = [a for a in sorted(counted) if label(counted[a])[0] in ("success", "nil_body")]
    if done:
        a = done[0]
        outcome = "success" if label(counted[a])[0] == "success" else "failed"
    elif max_attempts - 1 in counted:
        a, outcome = max_attempts - 1, "failed"
    else:
        a, outcome = max(counted), "pending"
    ts, dur, status, _, _ = counted[a]
    return (outcome, sum(1 for x in counted if x <= a), a, status, label(counted[a])[1],
            ts + (dur or 0))


def _copy_rank(row: tuple) -> tuple:
    """Of an attempt's logged copies the latest counts, then the longest; missing values rank lowest."""
    ts, duration, status, has_body, error = row
    return ts, -1 if duration is None else duration, status, has_body, error is not None, error or ""


def _outcomes_for_url(key, batches, state):
    if state.exists:
        attempts, ts_us, dur_us, status, has_body, error, *sent = state.get
        tries = {a: (t, d, s, b, e) for a, t, d, s, b, e in zip(attempts, ts_us, dur_us, status, has_body, error)}
    else:
        tries, sent = {}, [False, None, None]
    for pdf in batches:
        ts = pdf["ts_us"].tolist()
        for a, t, d, s, bb, e in zip(pdf["attempt"].tolist(), ts, pdf["duration_us"].tolist(),
                                     pdf["status_code"].tolist(), pdf["body_bytes"].tolist(),
                                     pdf["error"].tolist()):
            d = None if d is None or d != d else int(d)
            row = (int(t), d, int(s), bb is not None and bb == bb, e if isinstance(e, str) else None)
            tries[int(a)] = max(tries.get(int(a), row), row, key=_copy_rank)
    result = decide(tries)
    keys = sorted(tries)
    out = []
    if result is not None:
        outcome, n, final, status_code, err, at = result
        out.append(("outcome", key[0], outcome, n, final, status_code, err, at))
        letter = [True, err, at] if outcome == "failed" else [False, None, None]
        if letter != list(sent):
            out.append(("dead_letter" if letter[0] else "withdrawn", key[0], outcome, n, final, status_code, err, at))
            sent = letter
    state.update(([int(k) for k in keys], [tries[k][0] for k in keys], [tries[k][1] for k in keys],
                  [tries[k][2] for k in keys], [tries[k][3] for k in keys], [tries[k][4] for k in keys],
                  *sent))
    if out:
        yield pd.DataFrame(out, columns=[f.name for f in _OUTCOME_SCHEMA.fields])


def stream_attempt_outcomes(spark: SparkSession, source_dir: str, run_dir: str,
                            max_files: int = 1) -> tuple[DataFrame, DataFrame]:
    """Revise each URL's outcome as its attempt rows arrive, in any order.

    Per-URL attempt state lives in the checkpoint. A URL's dead letter is emitted when it
    first fails; later rows that change it send a correction or withdraw it. Returns the
    latest outcome per URL, and the dead letters that stand: (target, error, time).
    """
    attempts = (read_stream(spark, SCHEMAS["fetch_attempts"], source_dir, max_files)
                .select("url", "attempt", F.unix_micros("ts").alias("ts_us"), "status_code", "body_bytes",
                        "error", "duration_us"))
    revised = attempts.groupBy("url").applyInPandasWithState(
        _outcomes_for_url, _OUTCOME_SCHEMA, _ATTEMPT_STATE, "update", GroupStateTimeout.NoTimeout)
    out = os.path.join(run_dir, "outcomes")
    run_to_end(_start(revised, run_dir, "outcomes", batch_writer(out), "update"))
    emitted = read_batches(spark, out, _OUTCOME_SCHEMA)
    latest = (emitted.where(F.col("kind") == "outcome").groupBy("url")
              .agg(F.max(F.struct("batch", "outcome", "n_attempts", "final_attempt", "status_code",
                                  "error")).alias("x"))
              .select("url", "x.outcome", "x.n_attempts", "x.final_attempt", "x.status_code", "x.error"))
    letter = F.max(F.struct("batch", "kind", "error", "time_us")).alias("x")
    letters = (emitted.where(F.col("kind") != "outcome").groupBy("url").agg(letter).where("x.kind = 'dead_letter'")
               .select(F.struct("url").alias("target"), "x.error", F.timestamp_micros("x.time_us").alias("time")))
    return latest, letters
