"""Sharding by weighted rendezvous hashing.

Every shard draws a score for a key from a hash of the two, stretched by the
shard's weight, and the highest score wins.  A key's scores for the other shards
do not change when a shard is added, so the new shard takes only the keys that it
wins and nothing else moves.  The same key always gets the same shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundwatch.llm.text import kept


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; shard ``i`` gets keys in proportion to ``weights[i]``.

    A null key is a key like any other.  A shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")

    def score(shard: int, weight: float) -> Column:
        # 53 bits of the hash as a number between 0 and 1, both excluded.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        return F.lit(-float(weight)) / F.log(unit)

    drawn = [F.struct(score(i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    return F.array_max(F.array(*drawn))["shard"]


def number_within(df: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as a long column ``name``.

    Rows are numbered within the tasks that made them, and each task starts after
    the rows of the tasks before it, so no task sees a whole group.  The rows are
    first written to the checkpoint folder; pass the columns you need, not texts.
    """
    rows = kept(df.drop(name).withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_at")) - 1
    return rows.withColumn("_place", place).join(starts, [group, "_part"]).select(*df.drop(name).columns, (F.col("_start") + F.col("_place")).alias(name))


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``df`` with the ``shard`` of each row and its ``slot`` there (gapless from 0).

    Repeated keys share a shard; input columns named ``shard`` or ``slot`` are replaced.
    """
    return number_within(df.withColumn("shard", rendezvous_shard(F.col(key), weights)), "shard")
