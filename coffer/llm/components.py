"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coffer.sinks.workspace import materialize


def _ranked(node: str, turn: int) -> Column:
    """A node with its place in the order of this round."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Group the nodes of ``edges`` (columns a and b, not null) that links connect.

    Returns node and root, where root is one of the component's own nodes.

    Every round, each node merges into the one of itself and its neighbours that
    comes first in an order drawn anew for the round.  That removes a constant
    share of the nodes at any shape of the graph, so the rounds grow with the
    logarithm of its size.  Each round's tables are stored, so lost executors
    cost one round at most.  A node with very many neighbours is only ever
    aggregated (with partial sums) or joined, never gathered.
    """
    spark = edges.sparkSession
    roots = None
    edges = materialize(spark, edges.where("a <> b").distinct(), "component-edges")
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy("a").agg(F.min(_ranked("b", turn)).alias("near"))
        first = F.least(_ranked("a", turn), F.col("near"))
        hooks = hooks.select(F.col("a").alias("node"), first["node"].alias("into"))
        hooks = materialize(spark, hooks, "component-hooks")
        if roots is None:
            roots = hooks.withColumnRenamed("into", "root")
        else:
            moved = hooks.select(F.col("node").alias("root"), "into")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
            roots = materialize(spark, roots, "component-roots")
        into_a, into_b = (hooks.select(F.col("node").alias(c), F.col("into").alias(f"into_{c}")) for c in "ab")
        edges = (
            edges.join(into_a, "a").join(into_b, "b")
            .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b"))
            .where("a <> b").distinct()
        )
        edges = materialize(spark, edges, "component-edges")
        turn += 1
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
