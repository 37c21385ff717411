"""Mixing sources to target weights.

The mix has as many words as the input.  Each source is to make up a share of it
in proportion to its weight, but may not be repeated more than ``most`` times;
what it cannot take goes to the others by weight.  A source's repetition rate is
its target over its size.  Each document is taken floor(rate) times, and once
more with the remaining fraction as probability, drawn from a hash of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundwatch.llm.text import WORD, kept

# Up to so many sources, their rates are sent to every task; more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for each source: ``weights`` in turn, sources in code-point order and null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*map(F.lit, weights))
    return docs.select("source").distinct().select("source", F.get(listed, F.pmod(place, F.lit(len(weights)))).alias("weight"))


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Add the ``target`` size of each source.

    ``sizes`` has one row per source with ``source_size`` and ``weight`` (0 or more).
    With sources in order of size per weight, the first ones stop at ``most``
    times their size, and the rest share what is left by weight: the level at
    which that balances is found with two running sums.  Without any positive
    weight all targets are 0.
    """
    size, weight = F.col("source_size").cast("double"), F.col("weight").cast("double")
    everything = Window.partitionBy()
    # One row per source, so a window over all of them is small.
    order = Window.orderBy(F.col("_need"), F.col("_size").desc(), F.col("_weight"))
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.withColumns({"_size": size, "_weight": F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(0.0))}).withColumn(
        # The level (target per unit of weight) from which this source is full.
        "_need", F.when(F.col("_weight") > 0, F.col("_size") * most / F.col("_weight")).otherwise(F.lit(float("inf")))
    )
    rows = rows.withColumns({
        "_left": F.sum("_size").over(everything) - most * F.coalesce(F.sum(F.when(F.col("_weight") > 0, F.col("_size"))).over(above), F.lit(0.0)),
        "_open": F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(above), F.lit(0.0)),
    }).withColumn("_level", F.when((F.col("_open") > 0) & (F.col("_weight") > 0), F.col("_left") / F.col("_open")))
    # The first source that the level does not fill sets the level for all after it.
    level = F.min(F.when(F.col("_level") <= F.col("_need"), F.struct("_need", "_level"))).over(everything)["_level"]
    target = F.when(F.col("_weight") > 0, F.least(F.col("_size") * most, F.coalesce(level, F.lit(float("inf"))) * F.col("_weight"))).otherwise(F.lit(0.0))
    return rows.withColumn("target", target).drop("_size", "_weight", "_need", "_left", "_open", "_level")


def mix_sources(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", most: float = 3.0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (both of the row's source) and ``copies`` to take.

    ``weights`` has one row per source (null is a source of its own) with its
    ``weight``; sources without a row get none.  Rows of size 0 or null add
    nothing to a mix but are taken at their source's rate.  Equal rows draw
    alike.  Input columns named like the new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    sums = docs.groupBy(source).agg(F.coalesce(F.sum(size), F.lit(0)).alias("source_size"))
    rates = weights.select(F.col(source).alias("_source"), "weight")
    rates = sums.join(rates, sums[source].eqNullSafe(rates["_source"]), "left").select(F.col(source).alias("_source"), "source_size", "weight")
    rates = kept(source_targets(rates, most).drop("weight"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    mixed = docs.join(rates, docs[source].eqNullSafe(rates["_source"])).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 11).cast("double") / float(1 << 53)
    # A rate at the limit may miss it by rounding; 9 places tell the two apart.
    return mixed.withColumn("copies", (F.floor(F.round(rate, 9)) + (draw < F.round(rate, 9) - F.floor(F.round(rate, 9))).cast("int")).cast("int"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Emit each row as often as ``copies`` says, without that column."""
    return mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy", "copies")
