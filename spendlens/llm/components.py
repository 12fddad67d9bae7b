"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.store import settle, shuffled


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that edges ``a, b`` reach.

    Only nodes that occur in an edge between different nodes are returned.

    Each round lets every node follow its first neighbour and replaces the
    ends of all edges by the nodes they follow, so the graph shrinks until no
    edge is left.  Odd rounds order nodes by themselves, which settles stars
    around their smallest node at once; even rounds order them by a hash,
    which halves long chains.  A star's centre is only ever aggregated with
    partial sums or joined to a table with one row per node, which Spark can
    split.
    """
    edges = settle(_tidy(edges.select("a", "b")))
    follows = None
    turn = 0
    while not edges.isEmpty():
        rank = F.lit(0).cast("long") if turn % 2 == 0 else F.xxhash64(F.col("v"), F.lit(turn))
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        own = F.lit(0).cast("long") if turn % 2 == 0 else F.xxhash64(F.col("u"), F.lit(turn))
        first = settle(
            both.groupBy("u")
            .agg(F.min(F.struct(rank.alias("r"), F.col("v").alias("n"))).alias("m"))
            .select("u", F.least("m", F.struct(own.alias("r"), F.col("u").alias("n")))["n"].alias("to"))
        )
        if follows is None:
            follows = first.select(F.col("u").alias("node"), F.col("to").alias("root"))
        else:
            follows = follows.join(shuffled(first), follows["root"] == first["u"], "left").select(
                "node", F.coalesce("to", "root").alias("root")
            )
        follows = settle(follows)
        to_a = first.select(F.col("u").alias("a"), F.col("to").alias("x"))
        to_b = first.select(F.col("u").alias("b"), F.col("to").alias("y"))
        edges = settle(
            _tidy(edges.join(shuffled(to_a), "a").join(shuffled(to_b), "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
        )
        turn += 1
    if follows is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = settle(follows.groupBy("root").agg(F.min("node").alias("component")))
    return follows.join(shuffled(smallest), "root").select("node", "component")


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge between different nodes once, its larger end first."""
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
