"""Connected components of a graph of any size, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.tables import small_side, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Each pass links all neighbours of a node to the smallest one, first the
    larger neighbours, then the smaller ones, until every component is a star.
    The number of passes grows with the logarithm of the component size.  The
    smallest neighbour comes from a combined aggregate, so a node with very
    many links is no burden.  The same aggregate shows whether a node is still
    out of place: it has two smaller neighbours, or both smaller and larger ones.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        edges = stored(edges, "links")
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Stored, so that Spark can split the join at a node with very many links.
        found = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count_if(F.col("v") < F.col("u")).alias("below"), F.count("*").alias("all"))
        smallest = stored(found.select("u", "m", ((F.col("below") > 0) & (F.col("all") > 1)).alias("astray")), "smallest")
        if smallest.filter("astray").isEmpty():
            return smallest.select(F.col("u").alias("node"), F.col("m").alias("component"))
        large = both.filter("v > u").join(small_side(smallest.select("u", "m")), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v").distinct()
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        edges = small.select("u", F.col("m").alias("v")).unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v"))).filter("u != v").distinct()
