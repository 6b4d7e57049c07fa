"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a long, b long): the smallest node reachable.

    Alternates two steps until nothing moves. First every node hangs its larger
    neighbours under its own smallest neighbour; then all smaller neighbours
    of a node meet under the smallest of them. Both only join links with
    one row per node, so a node with very many links is just a skewed join,
    which Spark splits. Links from a node to itself and links with a null end
    are ignored.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("a is not null and b is not null and hi > lo")
        .distinct()
    )
    while True:
        smallest = stored(edges.groupBy("hi").agg(F.min("lo").alias("top"), F.count("*").alias("n")))
        above = smallest.select(F.col("hi").alias("lo"), F.col("top").alias("next"))
        lifted = stored(edges.join(above, "lo", "left").select("hi", F.coalesce("next", "lo").alias("lo"), F.col("next").isNotNull().alias("moved")))
        moved = lifted.where("moved").limit(1).count()
        if not moved and not smallest.where("n > 1").limit(1).count():
            roots = smallest.select(F.col("top").alias("node")).distinct().select("node", F.col("node").alias("component"))
            return smallest.select(F.col("hi").alias("node"), F.col("top").alias("component")).union(roots)
        lifted = lifted.select("hi", "lo")
        smallest = stored(lifted.groupBy("hi").agg(F.min("lo").alias("top")))
        met = lifted.join(smallest, "hi").where("lo > top").select(F.col("lo").alias("hi"), F.col("top").alias("lo"))
        edges = stored(smallest.select("hi", F.col("top").alias("lo")).union(met).distinct())
