"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_least(links: DataFrame) -> DataFrame:
    """Replace every node's links to ``low`` by links to the least of them.

    ``links`` has rows (node, low). The minimum is combined before the shuffle,
    and the join back is one whose large partitions Spark can split.
    """
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    return links.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node that has an edge to another one.

    ``edges`` has two columns of node ids. ``component`` is the least node id
    that can be reached. Each pass links every node's larger neighbours, then
    its smaller ones, to the least node among them, until only stars are left;
    the number of passes grows with the logarithm of the longest path. Each
    pass is saved with ``checkpoint()``. Null ids and loops are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
             .where((a != b)).distinct().checkpoint())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return links.select("node", F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = found
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        larger = (_point_to_least(both).where(F.col("low") > F.col("node"))
                  .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct())
        smaller = _point_to_least(larger)
        links = (smaller.where(F.col("low") != F.col("least")).select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .unionByName(smaller.select("node", F.col("least").alias("low"))).distinct().checkpoint())
