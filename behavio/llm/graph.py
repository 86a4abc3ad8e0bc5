"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behavio.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every node of the links ``a``, ``b``.

    Every node takes the smallest root among its neighbours, then that root's
    own root, until nothing changes.  Each round is stored.  Links of a node
    with very many neighbours are joined from stored tables, which Spark can
    split, and pre-aggregated before they are shuffled.  Nodes without a link
    are not returned.
    """
    sides = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("next")),
                    F.struct(F.col("b").alias("node"), F.col("a").alias("next")),
                    F.struct(F.col("a").alias("node"), F.col("a").alias("next")),
                    F.struct(F.col("b").alias("node"), F.col("b").alias("next")))
    edges = stored(links.select(F.explode(sides).alias("edge")).select("edge.*").distinct())
    roots = stored(edges.groupBy("node").agg(F.min("next").alias("root"), F.lit(True).alias("changed")))
    while roots.where("changed").limit(1).count():
        nearest = (
            edges.join(roots.select(F.col("node").alias("next"), "root"), "next")
            .groupBy("node")
            .agg(F.min("root").alias("near"), F.max(F.when(F.col("node") == F.col("next"), F.col("root"))).alias("old"))
        )
        jump = roots.select(F.col("node").alias("near"), F.col("root").alias("far"))
        roots = stored(
            nearest.join(jump, "near")
            .select("node", F.least("near", "far").alias("root"), (F.least("near", "far") != F.col("old")).alias("changed"))
        )
    return roots.select("node", "root")
