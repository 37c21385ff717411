"""Where patterns match in texts, with expressions that Spark runs itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pieces(text: Column, pattern: str, hint: str, around: int) -> Column:
    """The text between matches and the matches, in turn: lengths, matches, and the edges of what lies between."""
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    pieces = F.transform(
        zipped,
        lambda p: F.struct(
            F.length(p["gap"]).alias("gap"),
            p["match"].alias("match"),
            F.substring(p["gap"], 1, around).alias("opens"),
            F.substring(p["gap"], -around, around).alias("closes"),
        ),
    )
    return F.when(text.rlike(hint), pieces)


def pattern_matches(docs: DataFrame, patterns: dict[str, tuple[str, str]], key: str, text: str, around: int = 40, also: tuple[str, ...] = ()) -> DataFrame:
    """The leftmost non-overlapping matches of each pattern in whole texts.

    ``patterns`` maps a kind to a Java regular expression and a quick one that
    any text with a match has to match.  Output: ``row``, a number for the input
    row; the key and the columns ``also``; and for each match ``kind``, ``start``,
    ``end`` (characters, end excluded), ``match``, and up to ``around`` characters
    ``before`` and ``after`` it.  A row without matches gives one row without a kind.
    """
    kinds = F.filter(
        F.array(*[F.struct(F.lit(kind).alias("kind"), _pieces(F.col("_text"), *how, around).alias("pieces")) for kind, how in patterns.items()]),
        lambda k: F.size(k["pieces"]) > 1,
    )
    found = (
        docs.select(F.monotonically_increasing_id().alias("row"), key, *also, F.col(text).alias("_text"))
        .select("row", key, *also, F.explode_outer(kinds).alias("of"))
        .select("row", key, *also, "of.kind", F.posexplode_outer("of.pieces").alias("place", "piece"))
    )
    order = Window.partitionBy("row", "kind").orderBy("place")
    size = F.length("piece.match")
    end = F.sum(F.col("piece.gap") + F.coalesce(size, F.lit(0))).over(order)
    return (
        found.withColumns({"end": end, "after": F.lead("piece.opens").over(order)})
        .filter(F.col("kind").isNull() | F.col("piece.match").isNotNull())
        .select("row", key, *also, "kind", (F.col("end") - size).alias("start"), F.when(size > 0, F.col("end")).alias("end"), F.col("piece.match").alias("match"), F.col("piece.closes").alias("before"), "after")
    )
