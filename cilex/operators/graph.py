"""Connected components of a word graph, labelled by their smallest word.

Large-star / small-star alternation (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014): every round is two aggregations and two
joins over the edge list, and the number of rounds grows with the logarithm
of the component size rather than its diameter.  Edges are cut from their
lineage with a reliable checkpoint every round, so a lost executor never
forces a replay of earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cilex.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    # For each node u: connect every strictly larger neighbour to the smallest
    # node of u's closed neighbourhood.
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = (both.where(F.col("v") > F.col("u")).join(m, "u")
           .select(F.col("v").alias("a"), F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # For each node u: connect u and its smaller-or-equal neighbours to the
    # smallest of them.
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    joined = down.join(m, "u")
    out = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
        joined.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes``: column ``node``; ``edges``: columns ``a, b`` (undirected).
    Returns ``node, component, size``.  Isolated nodes are their own component.
    """
    checkpoint_dir(nodes.sparkSession)
    current = (edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
               .where(F.col("a") != F.col("b")).distinct().checkpoint())
    while True:
        after = _small_star(_large_star(current)).checkpoint()
        # Converged when the edge set no longer changes.
        norm_prev = current.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        norm_next = after.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        changed = (norm_prev.exceptAll(norm_next).union(norm_next.exceptAll(norm_prev))
                   .limit(1).count())
        current = after
        if changed == 0:
            break
    # After convergence every edge joins a node to its component's minimum.
    star = current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    labels = star.groupBy("node").agg(F.min("component").alias("component"))
    labelled = (nodes.select("node").distinct().join(labels, "node", "left")
                .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")
