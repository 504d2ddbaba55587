"""Ranks pages by the links between them.

A page's rank solves a linear system in which pages without links spread theirs over all pages. That
spread and the base rank are the same for every page, so ranks are in proportion to the sum of
``(d A)^k 1`` over k, where A moves a page's value along its links in equal parts. The sum is built
term by term. What is still missing after a term is at most a known multiple of that term, so the
loop stops by a bound, not by a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import work_dir

#: Terms that are computed between two checkpoints.
TERMS = 4


def page_rank(pages: DataFrame, edges: DataFrame, damping: float = 0.85, precision: float = 0.001) -> DataFrame:
    """The rank of every page: (url, in_links, rank), each within ``precision`` of the exact one.

    ``pages`` has a ``url`` column, ``edges`` are those of ``link_graph``. Links to other URLs or to
    the page itself don't count, and parallel links count once.
    """
    work_dir(pages.sparkSession)
    pages = pages.select("url").distinct().withColumn("page", F.monotonically_increasing_id()).checkpoint()
    ids = [pages.select(F.col("url").alias(f"{end}_url"), F.col("page").alias(end)) for end in ("src", "dst")]
    links = edges.where("src_url != dst_url").join(ids[0], "src_url").join(ids[1], "dst_url").select("src", "dst").distinct().checkpoint()
    shares = links.join(links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share")), "src").checkpoint()
    term = pages.select("page", F.lit(1.0).alias("value"))
    total = term
    while True:
        terms = []
        for _ in range(TERMS):
            term = (shares.join(term, shares["src"] == term["page"]).groupBy(F.col("dst").alias("page"))
                    .agg(F.sum(F.col("value") * F.col("share")).alias("value")))
            terms.append(term)
        new = terms[0].withColumn("k", F.lit(0))
        for k, t in enumerate(terms[1:], 1):
            new = new.unionByName(t.withColumn("k", F.lit(k)))
        new = new.checkpoint()
        total = total.unionByName(new.drop("k")).groupBy("page").agg(F.sum("value").alias("value")).checkpoint()
        term = new.where(F.col("k") == TERMS - 1).drop("k")
        # Terms shrink by the damping at least, and every page's sum is 1 or more.
        missing = (term.agg(F.sum("value")).first()[0] or 0.0) * damping / (1 - damping)
        if missing <= precision / 4:
            break
    whole = total.agg(F.sum("value")).first()[0]
    incoming = links.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("in_links"))
    return pages.join(total, "page").join(incoming, "page", "left").select(
        "url", F.coalesce("in_links", F.lit(0)).alias("in_links"), (F.col("value") / F.lit(whole)).alias("rank"))
