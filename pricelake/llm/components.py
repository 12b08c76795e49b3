"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.scratch import Turns, split_join


def _with_minimum(pairs: DataFrame) -> DataFrame:
    """Every row (node, near) of ``pairs`` with ``low``, the node's least neighbour."""
    return split_join(pairs, pairs.groupBy("node").agg(F.min("near").alias("low")), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its least neighbour or itself."""
    both = edges.union(edges.select("near", "node"))
    rows = _with_minimum(both).where("near > node")
    return rows.select(F.col("near").alias("node"), F.least("node", "low").alias("near")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node's smaller neighbours, and itself, to the least of them."""
    rows = _with_minimum(edges)
    return (
        rows.select("node", F.col("low").alias("near"))
        .union(rows.where("near > low").select(F.col("near").alias("node"), F.col("low").alias("near")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node with an edge, by alternating star contractions.

    ``edges`` has two long columns. Returns ``node`` and ``component``, the
    least node of its component. Rows that hold a null or link a node to itself
    add nothing. Only a count and a checksum reach the driver.
    """
    a, b = (F.col(name) for name in edges.columns)
    turns = Turns(edges.sparkSession, "edges")
    current = turns.written(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = turns.written(_small_star(_large_star(current)))
    return (
        current.select("node", F.col("near").alias("component"))
        .union(current.select("near", "near").distinct())
    )
