"""Resolved links, scope filtering and link graphs of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.urls import base_facts, resolve_with_host, url_host
from crawlframe.operators.extract import page_link_arrays


_FACTS = ["_b_ok", "_b_host", "_b_root"]


def with_page_facts(pages: DataFrame, src_col: str) -> DataFrame:
    """Add the page-URL facts links reuse (see ``base_facts``); do it before exploding links."""
    f = base_facts(F.col(src_col))
    return pages.select("*", f["ok"].alias("_b_ok"), f["host"].alias("_b_host"),
                        f["root"].alias("_b_root"))


def resolve_rows(links: DataFrame, src_col: str, href_col: str = "href",
                 out_col: str = "dst_url") -> DataFrame:
    """Add ``out_col``, the absolute URL of ``href_col`` on page ``src_col`` with the fragment
    removed, plus ``src_host`` and ``dst_host``. Page facts are computed here unless the
    rows already carry them from ``with_page_facts``."""
    if "_b_ok" not in links.columns:
        links = with_page_facts(links, src_col)
    facts = {"ok": F.col("_b_ok"), "host": F.col("_b_host"), "root": F.col("_b_root")}
    res = resolve_with_host(F.col(src_col), F.col(href_col), facts)
    return (links.withColumn("_res", F.struct(res["url"].alias("url"), res["host"].alias("host")))
            .withColumn(out_col, F.col("_res.url"))
            .withColumn("dst_host", F.col("_res.host"))
            .withColumnRenamed("_b_host", "src_host")
            .drop("_res", "_b_ok", "_b_root"))


def in_scope(cross_host: bool) -> F.Column:
    """Scope test on resolved rows: the same host string (scheme ignored), or anything
    in cross-host mode."""
    if cross_host:
        return F.lit(True)
    return F.col("src_host") == F.col("dst_host")


def _resolved(archive: DataFrame) -> DataFrame:
    pages = with_page_facts(page_link_arrays(archive).withColumnRenamed("url", "src_url"), "src_url")
    links = (pages.select("storage_key", "src_url", *_FACTS,
                          F.posexplode_outer("links").alias("pos", "href"))
             .where(F.col("pos").isNotNull())
             .withColumn("pos", F.col("pos").cast("int")))
    return resolve_rows(links, "src_url")


def resolve_links(archive: DataFrame) -> DataFrame:
    """Every link of every current page with its resolved destination (NULL if unparsable)."""
    return _resolved(archive).select("storage_key", "src_url", "pos", "href", "dst_url")


def scope_links(archive: DataFrame, cross_host: bool = False) -> DataFrame:
    """Resolved links kept by the scope filter; duplicates stay."""
    res = _resolved(archive).where(F.col("dst_url").isNotNull())
    return res.where(in_scope(cross_host)).select("storage_key", "src_url", "pos", "dst_url")


def link_graph(archive: DataFrame) -> DataFrame:
    """Distinct (src_url, dst_url) edges of the current archive with their anchor counts."""
    res = _resolved(archive).where(F.col("dst_url").isNotNull())
    return res.groupBy("src_url", "dst_url").agg(F.count(F.lit(1)).alias("n_links"))


def site_graph(edges: DataFrame) -> DataFrame:
    """Host-level graph from a ``link_graph`` table: links and linking pages per host pair."""
    hosted = edges.select("src_url", "n_links",
                          url_host(F.col("src_url")).alias("src_host"),
                          url_host(F.col("dst_url")).alias("dst_host"))
    return (hosted.where(F.col("dst_host").isNotNull() & F.col("src_host").isNotNull())
            .groupBy("src_host", "dst_host")
            .agg(F.sum("n_links").alias("n_links"),
                 F.countDistinct("src_url").alias("n_pages")))


def broken_links(edges: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Edges of a ``link_graph`` whose destination was fetched and finally failed."""
    failed = outcomes.where(F.col("outcome") == "failed").select(
        F.col("url").alias("dst_url"), "status_code", "error")
    return edges.join(failed, "dst_url").select(
        "src_url", "dst_url", "n_links", "status_code", "error")
