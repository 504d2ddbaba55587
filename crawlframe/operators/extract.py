"""Links and text of stored pages.

Bodies are parsed where they are stored (no shuffle of bodies); the results are then
limited to each key's current write with a semi-join on narrow columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.html import html_links, html_text
from crawlframe.operators.archive import only_current


def page_link_arrays(archive: DataFrame) -> DataFrame:
    """(storage_key, url, links) for the current write of every key."""
    return only_current(archive, archive).select("storage_key", "url", html_links(F.col("body")).alias("links"))


def extract_links(archive: DataFrame) -> DataFrame:
    """One row per ``<a href>`` of every current page, in document order, duplicates kept."""
    # The outer form keeps the optimizer from re-evaluating the parser in an inferred
    # "array is not empty" filter; pages without links give one NULL row, dropped here.
    return (page_link_arrays(archive)
            .select("storage_key", "url", F.posexplode_outer("links").alias("pos", "href"))
            .where(F.col("pos").isNotNull())
            .select("storage_key", "url", F.col("pos").cast("int").alias("pos"), "href"))


def extract_text(archive: DataFrame) -> DataFrame:
    """The text of every current page: trimmed text tokens, each followed by one space."""
    return only_current(archive, archive).select("storage_key", "url", html_text(F.col("body")).alias("text"))


def text_corpus(archive: DataFrame) -> DataFrame:
    """A text dataset of the archive: text and its length in code points per current page."""
    return extract_text(archive).select(
        "storage_key", "url", "text", F.char_length("text").cast("int").alias("n_chars"))
