"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node of ``edges`` (src, dst), as (node, component).

    A component is named by its smallest node. In each round every node merges into the node of
    its neighbourhood that comes first in an order of the round, and the edges between merged nodes
    are carried on. Even rounds put the nodes with most edges first, so a star of any size merges
    at once; odd rounds take a fresh random order, which removes a constant share of the nodes
    whatever the shape of the graph. So the rounds grow with the logarithm of the largest
    component at most. A node with very many edges is reduced by partial minima before each
    shuffle; its neighbours are never gathered. Self loops and repeated edges are allowed; an
    empty table gives an empty table.
    """
    pairs = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    links = stored(edges.select(pairs.alias("e")).select("e.*").distinct(), "links")
    labels = links.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()
    links = links.where("src != dst")
    turn = 0
    while not links.isEmpty():
        # Every edge is there both ways, so a node's edges can be counted on either end.
        degrees = links.groupBy("dst").agg((-F.count("*")).alias("dst_order")) if turn % 2 == 0 else None
        ordered = links.join(degrees, "dst") if degrees else links.withColumn("dst_order", F.lit(0).cast("long"))
        own = -F.count("*") if degrees else F.lit(0).cast("long")
        target = ordered.groupBy("src").agg(F.min(_ranked("dst", F.col("dst_order"), turn)).alias("best"), own.alias("src_order"))
        target = stored(
            target.select("src", F.least("best", _ranked("src", F.col("src_order"), turn))["to"].alias("to")), "targets"
        )
        ends = links.join(target.withColumnRenamed("to", "a"), "src").join(
            target.select(F.col("src").alias("dst"), F.col("to").alias("b")), "dst"
        )
        links = stored(ends.where("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "links")
        moved = target.withColumnRenamed("src", "component")
        labels = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        turn += 1
    labels = stored(labels, "labels")
    names = labels.groupBy("component").agg(F.min("node").alias("name"))
    return labels.join(names, "component").select("node", F.col("name").alias("component"))


def _ranked(node: str, order: Column, turn: int) -> Column:
    """``node`` behind its place in the order of one round."""
    return F.struct(order.alias("order"), F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("to"))
