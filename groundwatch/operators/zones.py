"""Risk zones: connected groups of raised-risk points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwatch.operators.components import connected_components

# Risk levels whose points form zones.
RAISED = ("medium", "high")


def raised_points(levels: DataFrame, raised=RAISED) -> DataFrame:
    """Names of the points whose risk level takes part in zones."""
    return levels.filter(F.col("risk_level").isin(list(raised))).select("point_name")


def risk_zones(levels: DataFrame, pairs: DataFrame, raised=RAISED) -> DataFrame:
    """Zones of raised-risk points: connected sets linked by ``pairs`` (see ``spatial.linking_pairs``).

    ``zone_id`` is the smallest point name of the zone and ``zone_size`` its
    number of points; links through low-risk points do not count.
    """
    nodes = levels.filter(F.col("risk_level").isin(list(raised))).select(F.col("point_name").alias("node"), "risk_level")
    edges = pairs.select(F.col("point_name").alias("u"), F.col("nearby_point").alias("v"))
    comp = connected_components(nodes.select("node"), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("zone_size"))
    return (
        nodes.join(comp, "node")
        .join(sizes, "component")
        .select(F.col("node").alias("point_name"), "risk_level", F.col("component").alias("zone_id"), "zone_size")
    )
