"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved


def _in_order(node: str, step: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(step)).alias("order"), F.col(node).alias("node"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a`` and ``b``, undirected, repeats allowed).

    Nodes have the same root exactly if a chain of edges joins them; the root is one of them, not
    necessarily the smallest. In each step every node moves to the neighbour, or itself, that comes first
    in a random order drawn anew for the step, and edges follow. The number of nodes shrinks by a constant
    factor, so even a long chain takes few steps. No edges give an empty result.
    """
    link = edges.where("a <> b")
    link = saved(link.select("a", "b").union(link.select("b", "a")).distinct(), "links")
    moves: list[DataFrame] = []
    while not link.isEmpty():
        step = len(moves)
        nearest = link.groupBy("a").agg(F.min(_in_order("b", step)).alias("first"))
        move = saved(nearest.select(
            F.col("a").alias("node"), F.least("first", _in_order("a", step))["node"].alias("root")), "moves")
        moves.append(move)
        from_a = move.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        from_b = move.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        link = saved(link.join(from_a, "a").join(from_b, "b").where("root_a <> root_b")
                     .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    if not moves:
        return link.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves.pop()
    for move in reversed(moves):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("later"))
        found = move.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return saved(found, "components")
