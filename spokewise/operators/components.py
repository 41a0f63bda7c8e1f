"""Connected components of a link table, by repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.sources.intermediate import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links ``(a, b)``: ``node, component``, the component's smallest node.

    Alternating star operations shorten every path until each node points at its component's
    minimum, in a number of passes that grows with the logarithm of the longest path. Neighbourhoods
    are only reduced to minima and joined, never gathered, so a node with very many links is no
    special case. Nodes without a link to another node have no row.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").where("b > a")
        star = larger.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest = star.groupBy("a").agg(F.min("b").alias("low"))
        hung = star.join(lowest, "a")
        links = stored(
            hung.select("a", F.col("low").alias("b"))
            .unionByName(hung.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a > b")
            .distinct(),
            "components",
        )
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
            links.select(F.col("b").alias("node"), F.lit(0).alias("up"))
        )
        ups = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("below"))
        if not ups.where("ups > 1 or (ups = 1 and below = 0)").limit(1).count():
            minima = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(minima)
