"""Link discovery over the generic pages table, whose link and new-URL counts are known.

Every page's <a href> links are resolved against the page URL, kept on the same host,
and deduplicated against the page URLs themselves.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crawlframe.functions.html import html_links
from crawlframe.operators.links import in_scope, resolve_rows

EXPECTED = {"sf0.001": (281, 279), "sf0.01": (1413, 1327)}


@pytest.mark.parametrize("folder", sorted(EXPECTED))
def test_pages_slice_counts(spark, data_root, folder):
    pages = spark.read.parquet(os.path.join(data_root, folder, "pages.parquet"))
    links = pages.select(F.col("url").alias("src_url"),
                         F.posexplode(html_links(F.encode("html", "UTF-8"))).alias("pos", "href"))
    res = resolve_rows(links, "src_url").where(F.col("dst_url").isNotNull()).where(in_scope(False))
    new = res.select(F.col("dst_url").alias("url")).distinct().join(pages.select("url"), "url", "left_anti")
    assert (links.count(), new.count()) == EXPECTED[folder]
