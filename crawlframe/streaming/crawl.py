"""The crawl as a service: seed lists arrive at any time, and all that they lead to is crawled once.

Each micro-batch of seed lists is one crawl. Its rounds feed on each other until nothing new is
found: the links of the pages stored in one round are the frontier of the next. Rounds are
tables under the micro-batch's folder and together make up the visited set, so a batch that runs
again after a stop continues its own rounds and sees the URLs of all batches before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.frontier import seed_items
from crawlframe.plans.closure import RecordedWeb, crawl_rounds
from crawlframe.sources.files import exists
from crawlframe.sources.tables import SCHEMAS
from crawlframe.streaming.source import read_stream, run_to_end

_ROUNDS = "url string, depth int, outcome string"


def _crawled(spark: SparkSession, run_dir: str, batches: int) -> DataFrame:
    """All URLs that the first ``batches`` micro-batches have reached."""
    folders = [os.path.join(run_dir, "batches", str(n), "rounds") for n in range(batches)]
    found = [folder for folder in folders if exists(spark, folder)]
    if not found:
        return spark.createDataFrame([], _ROUNDS)
    return spark.read.schema(_ROUNDS).option("recursiveFileLookup", "true").parquet(*found)


def stream_crawl(spark: SparkSession, source_dir: str, web: RecordedWeb, run_dir: str,
                 cross_host: bool = False, max_files: int = 1000) -> DataFrame:
    """Crawl everything reachable from the arriving seed lists; (url, outcome), one row per URL.

    The visited set serves all lists and never expires. ``cross_host`` holds for all of them.
    """
    lists = read_stream(spark, SCHEMAS["seed_lists"], source_dir, max_files)

    def crawl(batch: DataFrame, batch_id: int) -> None:
        seeds = seed_items(batch).select("url").distinct().select("url", F.lit(0).cast("int").alias("depth"))
        seen = _crawled(spark, run_dir, batch_id).select("url") if batch_id else None
        crawl_rounds(seeds, cross_host, web, os.path.join(run_dir, "batches", str(batch_id)), seen=seen)

    query = (lists.writeStream.option("checkpointLocation", os.path.join(run_dir, "checkpoints", "crawl"))
             .foreachBatch(crawl).trigger(availableNow=True).start())
    run_to_end(query)
    batches = 0
    while exists(spark, os.path.join(run_dir, "batches", str(batches))):
        batches += 1
    return _crawled(spark, run_dir, batches).select("url", "outcome")
