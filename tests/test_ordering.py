"""Global ordering helpers equal their single-window definitions, also with a hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from groundwatch.operators.ordering import with_next, with_position


def _frame(spark):
    # One hot group holding most rows, a few small groups, and a group of one.
    rows = [(1, i, f"h{i:04d}", float(i)) for i in range(900)]
    rows += [(g, i, f"s{g}{i}", float(i)) for g in (2, 3, 4) for i in range(7)]
    rows += [(5, 0, "lone", 0.0), (None, 1, "nogroup", 1.0)]
    return spark.createDataFrame(rows, "g int, pos int, name string, v double")


def test_with_next_matches_window_lead(spark):
    df = _frame(spark)
    got = with_next(df, ["g"], ["pos", "name"], ["name", "v"], partitions=8)
    w = Window.partitionBy("g").orderBy("pos", "name")
    want = df.select("*", F.lead("name").over(w).alias("next_name"), F.lead("v").over(w).alias("next_v"))
    key = ["g", "pos", "name", "v", "next_name", "next_v"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == sorted(map(tuple, want.select(*key).collect()), key=str)


def test_with_position_matches_row_number(spark):
    df = _frame(spark)
    order = [F.col("v").asc_nulls_last(), F.col("name").asc()]
    got = {r.name: r.position for r in with_position(df, order, partitions=8).collect()}
    want = {r.name: r.p - 1 for r in df.select("name", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want
