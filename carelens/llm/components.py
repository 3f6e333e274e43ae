"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from carelens.sources.checkpoints import saved



def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node it knows."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "neighbour")
    smallest = both.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    return (
        both.join(smallest, "node")
        .where("neighbour > node")
        .select(F.col("neighbour").alias("high"), F.least("node", "smallest").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    return (
        links.join(smallest, "high")
        .select(F.explode(F.array("high", "low")).alias("high"), F.col("smallest").alias("low"))
        .where("high > low")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node that has a link; the id is the smallest node reachable.

    ``links`` has two long columns, in either direction; self-links and nulls
    count for nothing. Each round joins the links with one aggregated row per
    node, so a node with very many links is split like any skewed join, and
    the number of rounds grows with the logarithm of the longest chain.
    """
    first, second = links.columns
    current = saved(
        links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
        .where("high > low")
        .distinct()
    )
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component_id")).union(
                current.select("low", "low").distinct()
            )
        state = found
        current = saved(_small_star(_large_star(current)))
