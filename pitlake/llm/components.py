"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake import store


def beside_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``m``, the smallest b of each a.

    These are written before they are joined back: only if both sides come straight from a shuffle can the
    adaptive planner split a node with very many links over several tasks."""
    least = store.write_table(edges.groupBy("a").agg(F.min("b").alias("m")), "smallest_neighbours")
    return edges.join(least, "a")


def connect(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b: bigint); root is the smallest node of its
    component.

    Alternating star contraction: each round first ties a node's larger neighbours to its
    smallest neighbour, then the node and its smaller neighbours. The number of rounds grows with
    the logarithm of the longest chain. Each round's links are written to the shared folder, from where
    a lost executor's successor reads them."""
    edges = store.write_table(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component_links")
    state = _checksum(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = store.write_table(
            beside_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct(),
            "component_links")
        small = (beside_smallest(large)
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a != b").distinct())
        edges = store.write_table(small, "component_links")
        before, state = state, _checksum(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
