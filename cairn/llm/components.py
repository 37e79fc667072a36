"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cairn.llm.storage import stored


def _toward_smallest(pairs: DataFrame) -> DataFrame:
    """Link every neighbour in (node, near) to the smallest of the node and its neighbours."""
    smallest = pairs.groupBy("node").agg(F.min(F.least("node", "near")).alias("smallest"))
    return pairs.join(smallest, "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a table of links; a component is named by its smallest node.

    Links may repeat and run either way. Every step is a grouping with partial aggregation and an
    equi-join, so that a node with very many links is spread over tasks. The table is written once per
    step; only a count and a checksum of it reach the driver.
    """
    stars = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
                   .where("node > near").distinct(), "stars")
    seen = None
    while (sign := stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, near))")).first()) != seen:
        seen = sign
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = (_toward_smallest(both).where("near > node")
                 .select(F.col("near").alias("node"), F.col("smallest").alias("near")).distinct())
        small = _toward_smallest(large)
        stars = stored(small.select("node", F.col("smallest").alias("near"))
                       .unionByName(small.select(F.col("near").alias("node"), F.col("smallest").alias("near")))
                       .where("node > near").distinct(), "stars")
    centres = stars.select(F.col("near").alias("node")).distinct()
    return stars.withColumnRenamed("near", "component").unionByName(centres.withColumn("component", F.col("node")))
