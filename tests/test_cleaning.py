"""Cleaning and profiling on small hand-written feeds (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from groundwatch.functions import normalize_key, parse_integer, parse_number, parse_obs_date
from groundwatch.operators import cleaning, quality

T0 = dt.datetime(2024, 1, 1)
POINT_FEED = "batch_id long, line_no long, received_at timestamp_ntz, point_name string, chainage string, x_coord string, y_coord string, h_initial string, point_type string"
READING_FEED = "batch_id long, line_no long, received_at timestamp_ntz, point_name string, obs_date string, period string, settlement_rate string, cumulative_settlement string, remark string, instrument string"


def test_normalize_key_rules(spark):
    cells = ["A", " A ", "\tA　", "sp-1", "SP 1", "", "   ", "nan", "NA", None, "#N/A", " nan "]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.k for r in df.select(normalize_key(F.col("c")).alias("k")).collect()]
    assert got == ["A", "A", "A", "sp-1", "SP 1", None, None, None, None, None, None, None]
    again = df.select(normalize_key(normalize_key(F.col("c"))).alias("k")).collect()
    assert [r.k for r in again] == got


def test_parse_numbers(spark):
    cells = ["6.19", " 6.19 ", "-0.5", "1e1", "3.0", "2.5", "3.5", "", "NA", "nan", "NaN", "abc", "—", "#VALUE!", None, "1.5d", "Infinity"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select(parse_number(F.col("c")).alias("v"), parse_integer(F.col("c")).alias("p")).collect()
    assert [r.v for r in rows] == [6.19, 6.19, -0.5, 10.0, 3.0, 2.5, 3.5] + [None] * 10
    assert [r.p for r in rows][:7] == [6, 6, 0, 10, 3, 2, 4]


def test_parse_dates(spark):
    cells = {
        "2024-01-05": dt.date(2024, 1, 5),
        " 2024-01-05 ": dt.date(2024, 1, 5),
        "2024-01-05 10:00:00": dt.date(2024, 1, 5),
        "2024-01-05T10:00": dt.date(2024, 1, 5),
        "2024/1/5": dt.date(2024, 1, 5),
        "2024/01/31": dt.date(2024, 1, 31),
        "2024-02-30": None,
        "2025-13-01": None,
        "2024.01.05": None,
        "yesterday": None,
        "NA": None,
        "2024-1-5": None,
    }
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.d for r in df.select(parse_obs_date(F.col("c")).alias("d")).collect()]
    assert got == list(cells.values())


def test_clean_points_keeps_last_valid_row(spark):
    rows = [
        (1, 1, T0, "A", "K0+000", "108.5", "36.1", "100", "p"),
        (1, 2, T0, "A\t　", "K0+001", "108.6", "36.2", "100", "p"),
        (1, 3, T0, "A", "K0+002", None, "36.3", "100", "p"),
        (1, 4, T0, " ", "K0+003", "108.5", "36.1", "100", "p"),
        (1, 5, T0, None, "K0+004", "108.5", "36.1", "100", "p"),
        (1, 6, T0, "D", "K0+005", "abc", "36.1", "NA", "p"),
    ]
    cleaned = cleaning.clean_points(spark.createDataFrame(rows, POINT_FEED))
    got = {r.point_name: r for r in cleaned.rows.collect()}
    assert set(got) == {"A", "D"}
    assert got["A"].x_coord == 108.6 and got["A"].chainage == "K0+001"
    assert got["D"].x_coord is None and got["D"].h_initial is None
    notes = cleaned.notes.first()
    assert (notes.input_rows, notes.blank_key_rows, notes.dropped_rows, notes.deduped_rows, notes.output_rows) == (6, 2, 3, 1, 2)


def test_clean_observations_counts(spark):
    rows = [
        (1, 1, T0, "A", "2024-01-01", "1", "1.0", "1.0", "正常", None),
        (1, 2, T0, "A", "2024-01-01 10:00:00", "1.0", "2.0", "2.0", "正常", "x"),
        (1, 3, T0, "A", "2024/01/31", "2", "1.0", "x", None, None),
        (1, 4, T0, "A", "2024-02-30", "3", "1.0", "3.0", None, None),
        (1, 5, T0, " ", "2024-03-01", "1", "1.0", "1.0", None, None),
    ]
    cleaned = cleaning.clean_observations(spark.createDataFrame(rows, READING_FEED))
    got = sorted((r.obs_date, r.period, r.cumulative_settlement) for r in cleaned.rows.collect())
    assert got == [(dt.date(2024, 1, 1), 1, 2.0), (dt.date(2024, 1, 31), 2, None)]
    n = cleaned.notes.first()
    assert (n.blank_key_rows, n.dropped_rows, n.deduped_rows, n.output_rows) == (1, 1, 1, 2)


def test_later_file_wins_regardless_of_line_order(spark):
    rows = [
        (2, 1, T0 + dt.timedelta(days=2), "A", "2024-01-01", "1", "9.0", "9.0", None, None),
        (1, 9, T0, "A", "2024-01-01", "1", "1.0", "1.0", None, None),
    ]
    out = cleaning.clean_observations(spark.createDataFrame(rows, READING_FEED)).rows.collect()
    assert [r.settlement_rate for r in out] == [9.0]


def test_missing_required_columns_fail(spark):
    df = spark.createDataFrame([(1, "A")], "batch_id long, point_name string")
    with pytest.raises(ValueError, match="chainage, x_coord, y_coord, h_initial, point_type"):
        cleaning.clean_points(df)
    with pytest.raises(ValueError, match="obs_date"):
        cleaning.clean_observations(df)


def test_empty_feed(spark):
    cleaned = cleaning.clean_observations(spark.createDataFrame([], READING_FEED))
    assert cleaned.rows.count() == 0
    assert cleaned.notes.first().input_rows == 0


def test_quality_report_empty_and_nan(spark):
    empty = spark.createDataFrame([], "a string, b double")
    rep = quality.quality_report(empty, "t", "2024-01-01T00:00:00", None, ["a"]).first()
    assert rep.metrics.missing_rate == 0.0 and rep.metrics.duplicate_rate == 0.0
    df = spark.createDataFrame([("x", float("nan")), ("x", None), (None, 1.0)], "a string, b double")
    rep = quality.quality_report(df, "t", "now", "in", ["a"]).first()
    assert rep.metrics.missing_cells == 3
    assert rep.column_missing == {"a": 1, "b": 2}
    assert rep.metrics.duplicate_rows == 1
    assert abs(rep.metrics.missing_rate - 3 / 6) < 1e-12
    nokey = quality.quality_report(df, "t", "now", "in").first()
    assert nokey.metrics.duplicate_rows == 0 and nokey.primary_key == []


def test_duplicate_profile_nulls_equal(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 2), ("a", 3)], "k string, v int")
    rows = {tuple(r.key_columns): r for r in quality.duplicate_profile(df, "t", ["k"]).collect()}
    assert rows[("k",)].duplicate_rows == 2
    assert rows[()].duplicate_rows == 1


def test_schema_check_statuses():
    rows = cleaning.schema_check({"reading_feed": ["batch_id", "point_name", "obs_date", "instrument"]})
    status = {c: s for _, c, s in rows}
    assert status["batch_id"] == "lineage" and status["instrument"] == "extra"
    assert status["point_name"] == "present" and status["remark"] == "absent"
