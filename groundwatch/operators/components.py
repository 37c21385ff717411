"""Connected components of a link table.

Alternating large-star / small-star rounds (Kiveris et al., 2014): each round is
a grouped minimum and a join over the links, and the number of rounds grows with
the logarithm of a component's size, not with its diameter.  A hub's links are
grouped with map-side partial minimums, and its join with the one-row-per-node
minimum table is split by adaptive skew handling.  Each round's links are written
to the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwatch.session import checkpoint_root


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo")).filter(F.col("hi") != F.col("lo")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("n"), F.col("lo").alias("m")).unionByName(e.select(F.col("lo").alias("n"), F.col("hi").alias("m")))
    mins = both.groupBy("n").agg(F.least(F.min("m"), F.col("n")).alias("mn"))
    # Every larger neighbour of n is linked to the minimum of n's neighbourhood.
    return _canonical(both.filter(F.col("m") > F.col("n")).join(mins, "n").select(F.col("m").alias("u"), F.col("mn").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("hi").agg(F.min("lo").alias("mn"))
    linked = e.join(mins, "hi")
    # n and all its smaller neighbours are linked to the smallest of them.
    spokes = linked.select(F.col("lo").alias("u"), F.col("mn").alias("v"))
    hub = mins.select(F.col("hi").alias("u"), F.col("mn").alias("v"))
    return _canonical(spokes.unionByName(hub))


def _digest(e: DataFrame) -> tuple:
    """Count and order-free hashes of the distinct links; equal digests mean equal link sets."""
    h = F.xxhash64("hi", "lo")
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(h), F.bit_xor(F.xxhash64("lo", "hi"))).first())


def linked_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has a link: the smallest node id it can reach.

    ``edges`` has ``u`` and ``v`` (undirected; loops, repeats and nulls add
    nothing).  Output: ``node``, ``component``; the smallest node of a component
    has no row, as it is its own component.
    """
    checkpoint_root(edges.sparkSession)
    e = _canonical(edges).checkpoint()
    seen = _digest(e)
    while seen[0]:
        e = _small_star(_large_star(e)).checkpoint()
        now = _digest(e)
        if now == seen:
            break
        seen = now
    # Once nothing changes, every other node has one link, to its component's minimum.
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id in its component.

    ``nodes`` has column ``node``; ``edges`` has ``u`` and ``v`` (undirected).
    Edges touching unknown nodes are ignored.  Output: ``node``, ``component``.
    """
    ids = nodes.select("node").distinct()
    known = edges.join(ids.withColumnRenamed("node", "u"), "u", "left_semi").join(ids.withColumnRenamed("node", "v"), "v", "left_semi")
    return ids.join(linked_components(known), "node", "left").select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
