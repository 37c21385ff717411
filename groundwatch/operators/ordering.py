"""Global positions in a sort order without funnelling rows through one task.

``row_number()`` over an un-partitioned window moves every row into a single
partition.  Instead the rows are range-partitioned on the full sort key (ties
must be broken by a unique column, so a hot value still spreads across
partitions), each row takes its index within its partition, and a small table
of per-partition row counts (one row per partition, not per data row) turns
local indexes into global positions.  This is ``zipWithIndex`` expressed with
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundwatch.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``name`` column numbering rows in ``order``.

    ``order`` must be a total order (end it with a unique column).  The sorted
    frame is computed once and reused for the counts and the numbering.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        # Within a partition this id is (partition << 33) + row index in sorted order.
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    )
    checkpoint_root(df.sparkSession)
    sorted_df = sorted_df.checkpoint()
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to number with a single window and broadcast.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def with_next(df: DataFrame, group: list[str], order: list[str], values: list[str], prefix: str = "next_", partitions: int | None = None) -> DataFrame:
    """Add, for each row, ``values`` of the next row of its group in ``order`` (null for the last).

    A window per group would put a hot group (a road holding a third of all
    points) into one task.  Instead rows are range-partitioned on the full key
    (group, order), so a large group spans several partitions; each row finds
    its successor within its partition, and the last row of a partition takes
    the first row of the next non-empty partition when it belongs to the same
    group.  That table of partition heads has one row per partition.
    ``order`` must make the key unique within a group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = group + order
    checkpoint_root(df.sparkSession)
    part = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint()
    )
    # Within a partition rows are already in key order; the window only needs the partition id.
    local = Window.partitionBy("_part").orderBy("_idx")
    inner = part.select(
        "*",
        *[F.lead(c).over(local).alias(f"_n_{c}") for c in group + values],
    )
    # The partition's first row: its key first (so the minimum is that row), then the values.
    fields = keys + [v for v in values if v not in keys]
    heads = part.groupBy("_part").agg(F.min(F.struct(*fields)).alias("_head"))
    # For each partition, the head of the next non-empty partition (one row per partition).
    following = heads.select(
        F.col("_part").alias("_from"),
        F.min(F.struct(F.col("_part").alias("p"), F.col("_head").alias("h"))).over(
            Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
        ).alias("_next"),
    ).select("_from", F.col("_next.h").alias("_succ"))
    joined = inner.join(F.broadcast(following), inner["_part"] == following["_from"], "left")
    last_in_part = F.col(f"_n_{group[0]}").isNull() & F.col("_succ").isNotNull()
    same_group = F.lit(True)
    for g in group:
        same_group = same_group & F.col(f"_succ.{g}").eqNullSafe(F.col(g))
    inner_same = F.lit(True)
    for g in group:
        inner_same = inner_same & F.col(f"_n_{g}").eqNullSafe(F.col(g))
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col(f"_n_{group[0]}").isNotNull() & inner_same, F.col(f"_n_{v}"))
            .when(last_in_part & same_group, F.col(f"_succ.{v}"))
            .alias(f"{prefix}{v}")
            for v in values
        ],
    )
    return out
