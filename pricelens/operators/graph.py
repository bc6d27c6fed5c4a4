"""Connected components of listings linked through shared keys.

Rows that share a key (a product id, or a normalized title within a country) are
linked. Instead of emitting every pair of rows per key, each row is linked to a *hub*
for the key, so a key held by a third of all rows still costs one edge per row. Each hub
is contracted to its smallest row, and the components of these representatives are found
by large-star/small-star rounds; every round is checkpointed, so lineage stays short and
a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component label (smallest node id) and size of every node.

    ``nodes`` has a long ``node`` column; ``edges`` links ``node`` to a string ``hub``.
    Each hub is first contracted to its smallest node (one partial aggregation); labels
    then propagate only over these representatives, linked through the nodes that reach
    two or more of them. Listings collected many times share their hubs, so this graph
    is far smaller than the node graph. Returns (node, component, size).
    """
    edges = materialize(edges.select("node", "hub").dropDuplicates())
    hub_rep = edges.groupBy("hub").agg(F.min("node").alias("rep"))
    node_rep = materialize(edges.join(hub_rep, "hub").select("node", "rep").dropDuplicates())
    multi = node_rep.groupBy("node").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    links = node_rep.join(multi, "node").select(F.col("rep").alias("node"),
                                                F.col("node").cast("string").alias("hub"))
    reps = node_rep.select(F.col("rep").alias("node")).distinct()
    anchors = links.groupBy("hub").agg(F.min("node").alias("anchor"))
    rep_edges = links.join(anchors, "hub").select(F.col("node").alias("u"), F.col("anchor").alias("v"))
    rep_comp = star_components(reps, rep_edges, max_rounds).select(F.col("node").alias("rep"), "component")
    node_comp = node_rep.join(rep_comp, "rep").groupBy("node").agg(F.min("component").alias("component"))
    labels = (nodes.select("node").join(node_comp, "node", "left")
              .select("node", F.coalesce("component", "node").alias("label")))
    labels = materialize(labels)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).dropDuplicates(["u", "v"])


def _star_center(edges: DataFrame) -> DataFrame:
    """Per node u: the smallest of u and its neighbours in ``edges``."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def star_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component (smallest node id) of every node by alternating large-star and small-star.

    Edges are long pairs (u, v). Large-star links every larger neighbour of u to the
    smallest node around u; small-star links u and its smaller neighbours to the smallest
    of them. The edge set shrinks to one star per component in a logarithmic number of
    rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
    Minima are partial aggregates, so a node with a third of all edges is no hot spot.
    """
    current = materialize(_undirected(edges))
    for _ in range(max_rounds):
        center = _star_center(current)
        large = (current.join(center, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = _undirected(large)
        lower = large.where(F.col("v") < F.col("u"))
        low_center = _star_center(lower)
        small = (lower.join(low_center, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low_center.select("u", F.col("m").alias("v"))))
        updated = materialize(_undirected(small))
        diff = (updated.withColumn("_new", F.lit(1))
                .join(current.withColumn("_old", F.lit(1)), ["u", "v"], "full")
                .where(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count())
        current = updated
        if diff == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    centers = _star_center(current)
    return (nodes.select("node").join(centers.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("m", "node").alias("component")))
