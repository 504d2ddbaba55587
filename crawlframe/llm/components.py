"""Connected components of a link table by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .saving import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns ``a`` and ``b``, long) as (node, component).

    A component is named by its smallest node. In each round every node joins the neighbour of
    the lowest random priority, and links are rewritten between the joined nodes; about half of
    the nodes go per round, whatever the shape of a component. Rounds are saved in the shared
    folder, so nothing is gathered and a lost executor costs one round at most.
    """
    links = saved(links.where(F.col("a") != F.col("b")).distinct(), "links")
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).select("col.*")
        rank = F.xxhash64(F.lit(turn), "b")
        lowest = both.groupBy("a").agg(F.min(rank).alias("rank"), F.min_by("b", rank).alias("b"))
        joined = saved(lowest.select("a", F.when(F.col("rank") < F.xxhash64(F.lit(turn), "a"), F.col("b"))
                                     .otherwise(F.col("a")).alias("to")), "joined")
        roots = (roots.join(joined, roots["root"] == joined["a"], "left")
                 .select("node", F.coalesce("to", "root").alias("root")))
        of_b = joined.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = saved(links.join(joined, "a").join(of_b, "b").where(F.col("to") != F.col("to_b"))
                      .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b")).distinct(), "links")
        turn += 1
    roots = saved(roots, "roots")
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(names, "root").select("node", "component")
