"""The page archive: current versions, loading bodies for the parse side, and audits.

A key may be written many times; the current version of a key is its write with the
latest ``saved_at``, ties going to the greater ``url``. Most keys are written once, so
only those written again are looked up, on the narrow columns (key, time, url). While
these few fit a broadcast, bodies are filtered where they are stored and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.sized import measured

VERSION_COLS = ["storage_key", "saved_at", "url"]


def current_versions(archive: DataFrame) -> DataFrame:
    """(storage_key, saved_at, url) of the current write of every key."""
    return (archive.groupBy("storage_key")
            .agg(F.max(F.struct("saved_at", "url")).alias("w"))
            .select("storage_key", F.col("w.saved_at").alias("saved_at"),
                    F.col("w.url").alias("url")))


def rewritten_keys(archive: DataFrame) -> DataFrame:
    """The current write of every key that has more than one: (key, at, by, repeated).

    ``repeated`` is true if that write itself was logged more than once.
    """
    writes = archive.groupBy(*VERSION_COLS).agg(F.count(F.lit(1)).alias("n"))
    keys = writes.groupBy("storage_key").agg(F.max(F.struct("saved_at", "url", "n")).alias("w"), F.sum("n").alias("n"))
    return keys.where("n > 1").select(F.col("storage_key").alias("key"), F.col("w.saved_at").alias("at"),
                                      F.col("w.url").alias("by"), (F.col("w.n") > 1).alias("repeated"))


def only_current(rows: DataFrame, archive: DataFrame, one_per: tuple[str, ...] = ("storage_key",)) -> DataFrame:
    """Rows derived from archive writes (carrying storage_key, saved_at, url), limited to the
    current write of each key, and to one row for each value of ``one_per``."""
    latest, _ = measured(rewritten_keys(archive))
    joined = rows.join(latest, F.col("storage_key").eqNullSafe(F.col("key")), "left")
    once = F.col("repeated").isNull()
    won = F.col("saved_at").eqNullSafe(F.col("at")) & F.col("url").eqNullSafe(F.col("by"))
    if latest.where("repeated").isEmpty():
        return joined.where(once | won).select(rows.columns)
    again = joined.where(F.col("repeated") & won).select(rows.columns).dropDuplicates(list(one_per))
    return joined.where(once | (~F.col("repeated") & won)).select(rows.columns).unionByName(again)


def archive_pages(archive: DataFrame) -> DataFrame:
    """Current view of the archive: one row per key, the latest write replacing others."""
    cur = only_current(archive, archive)
    return cur.select("storage_key", "url", "body",
                      F.length("body").cast("bigint").alias("body_bytes"),
                      "content_type", "saved_at")


def manifest_rows(manifest: DataFrame) -> DataFrame:
    """Distinct parse requests (url, storage_key, depth); repeated hand-offs count once."""
    return manifest.select("url", "storage_key", "depth").distinct()


def load_pages(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """Attach to each distinct manifest row the body of its key's current write.

    The lookup is by key alone, so a page can receive the body another URL stored
    under the same key; ``archive_url`` names that write. Rows whose key was never
    written are left out (see ``missing_archive_pages``). The manifest of a round goes to
    the bodies if it fits a broadcast.
    """
    requests, _ = measured(manifest_rows(manifest))
    cur = archive_pages(archive).select("storage_key", "body", F.col("url").alias("archive_url"))
    return cur.join(requests, "storage_key").select(
        "url", "storage_key", "depth", "body", "archive_url")


def missing_archive_pages(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """Distinct manifest rows whose key has no archive write: the download errors."""
    keys = archive.select("storage_key")
    return manifest_rows(manifest).join(keys, "storage_key", "left_anti").select(
        "url", "storage_key", "depth")


def storage_key_collisions(archive: DataFrame) -> DataFrame:
    """Keys written under two or more distinct URLs, so one page's body replaces another's."""
    urls = (archive.select("storage_key", "url").distinct()
            .groupBy("storage_key")
            .agg(F.sort_array(F.collect_list("url")).alias("urls"))
            .where(F.size("urls") >= 2))
    cur = current_versions(archive).select("storage_key", F.col("url").alias("current_url"))
    return urls.join(cur, "storage_key").select(
        "storage_key", "urls", F.size("urls").alias("n_urls"), "current_url")


def page_changes(archive: DataFrame) -> DataFrame:
    """Keys written more than once, and whether the stored bytes changed between writes.

    Bodies are compared by their SHA-256 digest, computed where they are stored, so only
    digests travel to the aggregation.
    """
    rows = archive.select("storage_key", "url", "saved_at",
                          F.sha2("body", 256).alias("digest"))
    return (rows.groupBy("storage_key")
            .agg(F.count(F.lit(1)).alias("n_writes"),
                 F.countDistinct("digest").alias("n_bodies"),
                 F.countDistinct("url").alias("n_urls"),
                 F.min("saved_at").alias("first_saved_at"),
                 F.max("saved_at").alias("last_saved_at"))
            .where(F.col("n_writes") >= 2)
            .select("storage_key", "n_writes", "n_bodies",
                    (F.col("n_bodies") > 1).alias("changed"), "n_urls",
                    "first_saved_at", "last_saved_at"))


def write_archive_round(pages: DataFrame, out_dir: str, round_no: int) -> None:
    """Append the writes of one round under ``round=<n>``; rerunning the round replaces it.

    The current view over all rounds is ``archive_pages`` of the whole folder.
    """
    (pages.select("storage_key", "url", "body", "content_type", "saved_at")
     .withColumn("round", F.lit(round_no))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("round").parquet(out_dir))


# --- expected-result SQL (DuckDB, tables as views) ---------------------------

_CURRENT_CTE = """cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY storage_key ORDER BY saved_at DESC, url DESC) AS rn
                 FROM page_archive) WHERE rn = 1)"""

ARCHIVE_PAGES_SQL = "WITH " + _CURRENT_CTE + """
SELECT storage_key, url, body, CAST(octet_length(body) AS BIGINT) AS body_bytes, content_type,
  timezone('UTC', saved_at) AS saved_at FROM cur"""

LOAD_PAGES_SQL = "WITH " + _CURRENT_CTE + """,
m AS (SELECT DISTINCT url, storage_key, depth FROM crawl_manifest)
SELECT m.url, m.storage_key, m.depth, cur.body, cur.url AS archive_url FROM m JOIN cur USING (storage_key)"""

MISSING_ARCHIVE_PAGES_SQL = """
SELECT DISTINCT url, storage_key, depth FROM crawl_manifest m
WHERE NOT EXISTS (SELECT 1 FROM page_archive a WHERE a.storage_key = m.storage_key)"""

STORAGE_KEY_COLLISIONS_SQL = "WITH " + _CURRENT_CTE + """,
k AS (SELECT storage_key, list_sort(list(DISTINCT url)) AS urls, CAST(count(DISTINCT url) AS INT) AS n_urls
      FROM page_archive GROUP BY storage_key HAVING count(DISTINCT url) >= 2)
SELECT k.storage_key, k.urls, k.n_urls, cur.url AS current_url FROM k JOIN cur USING (storage_key)"""

PAGE_CHANGES_SQL = """
SELECT storage_key, count(*) AS n_writes, count(DISTINCT body) AS n_bodies, count(DISTINCT body) > 1 AS changed,
  count(DISTINCT url) AS n_urls, timezone('UTC', min(saved_at)) AS first_saved_at,
  timezone('UTC', max(saved_at)) AS last_saved_at
FROM page_archive GROUP BY storage_key HAVING count(*) >= 2"""
