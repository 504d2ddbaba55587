"""Shards that all match the mixture of a corpus, by proportional stratified interleaving.

Rows are shuffled within their stratum (a source) by a seeded hash, and the k-th of n rows
gets the fractional rank (k - 1/2) / n. Sorted by fractional rank, every stretch of the
corpus holds each stratum in proportion, so equal cuts give shards of one mixture.

Both rankings are global, yet no task sees a whole stratum: rows are numbered within bins of
the sort key, and small tables of bin counts give the offset at which each bin begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

#: Bins per ranking; each holds about one part in so many of a stratum, or of all rows.
BINS = 4096


def _numbered(rows: DataFrame, keys: list[str], bin_: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their 1-based number within ``keys``, in the order of bin and ``order``.

    Adds ``name`` and ``name``_of, the number of rows with the same keys.
    """
    counts = rows.groupBy(*keys, bin_).agg(F.count("*").alias("_in_bin"))
    all_bins = Window.partitionBy(*keys)
    before = all_bins.orderBy(bin_).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_k_{k}") for k in [*keys, bin_]],
        F.coalesce(F.sum("_in_bin").over(before), F.lit(0)).alias("_before"),
        F.sum("_in_bin").over(all_bins).alias(f"{name}_of"))
    same = F.lit(True)
    for k in [*keys, bin_]:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    within = F.row_number().over(Window.partitionBy(*keys, bin_).orderBy(*order))
    return (rows.withColumn("_within", within).join(offsets, same)
            .withColumn(name, F.col("_within") + F.col("_before"))
            .drop("_within", "_before", *[f"_k_{k}" for k in [*keys, bin_]]))


def interleaved_shards(rows: DataFrame, shards: int, stratum: str | Column = "source",
                       row_key: str | Column = "doc_id", seed: int = 0) -> DataFrame:
    """Put every row into one of ``shards`` shards; sizes differ by one row at most.

    Returns the rows with ``shard`` (from 0) and ``slot`` (the place within the shard, from 0
    without gaps). Every shard holds each stratum in its share of the corpus, up to rounding.

    ``rows`` should be narrow: it is shuffled twice and saved once in the shared folder. A null
    stratum is a stratum of its own. Repeated rows each get a place. Rows with equal ``row_key``
    are ordered by their other values, so the result does not depend on partitions. An empty
    table gives an empty result. Existing columns named ``shard`` or ``slot`` are replaced.
    """
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    level = F.col(stratum) if isinstance(stratum, str) else stratum
    work_dir(rows.sparkSession)
    given = [c for c in rows.columns if c not in ("shard", "slot")]
    draw = F.xxhash64(F.lit(seed), key)
    # One struct holds the given columns, so none can clash with the names used here.
    base = rows.select(F.struct(*[F.col(f"`{c}`") for c in given]).alias("_row"),
                       level.alias("_stratum"), draw.alias("_draw"),
                       F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in given]).alias("_tie"),
                       F.pmod(draw, F.lit(BINS)).alias("_draw_bin")).checkpoint()
    ranked = _numbered(base, ["_stratum"], "_draw_bin", ["_draw", "_tie"], "_rank")
    share = (F.col("_rank") - 0.5) / F.col("_rank_of")
    ranked = (ranked.withColumn("_share", share)
              .withColumn("_share_bin", F.floor(share * BINS)).withColumn("_all", F.lit(0)).checkpoint())
    placed = _numbered(ranked, ["_all"], "_share_bin", ["_share", "_stratum", "_tie"], "_place")
    place = F.col("_place") - 1
    shard = F.expr(f"((_place - 1) * {shards}) div _place_of")
    first = F.expr(f"(shard * _place_of + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", (place - first).cast("long"))
            .select("_row.*", "shard", "slot"))
