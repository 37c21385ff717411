"""Files written by exports and reports read back to the same values (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from groundwatch.plans import jobs, reports
from groundwatch.sources.tables import read_table


def test_export_tables_csv_reads_back_stored_points(spark, tables_small):
    back = jobs.export_tables_csv(spark, tables_small)
    stored = read_table(spark, tables_small, "monitor_points").select(*back.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, stored.collect()), key=str)


def test_survey_layout_writes_points_and_plan(spark, tables_small):
    folder = tempfile.mkdtemp(prefix="layout-")
    layout = reports.survey_layout(read_table(spark, tables_small, "road_network"), folder)
    n_points = layout.select("point_name").distinct().count()
    assert layout.count() == n_points * 12
    pts = spark.read.option("header", True).csv(f"{folder}/survey_points")
    assert pts.columns == ["point_name", "chainage", "x_coord", "y_coord", "h_initial", "point_type"]
    assert pts.count() == n_points
    plan = spark.read.option("header", True).csv(f"{folder}/planned_observations")
    assert plan.count() == n_points * 12


def test_worst_point_report_side_outputs(spark, tables_small):
    points = read_table(spark, tables_small, "monitor_points")
    history = read_table(spark, tables_small, "settlement_history")
    rep = reports.worst_point_report(points, history, distance_m=5000.0)
    top = rep.top.collect()
    worst = top[0].point_name
    trend = rep.trend.collect()
    assert len(trend) == history.filter(F.col("point_name") == worst).count()
    assert [r.obs_date for r in trend] == sorted(r.obs_date for r in trend)
    near = rep.nearby.collect()
    assert all(r.distance_m <= 5000.0 for r in near) and worst not in {r.point_name for r in near}


def test_top_points_by_sql(spark, tables_small):
    points = {r.point_name: r.chainage for r in read_table(spark, tables_small, "monitor_points").collect()}
    peaks = {}
    for r in read_table(spark, tables_small, "settlement_history").collect():
        if r.point_name in points and r.cumulative_settlement is not None:
            peaks[r.point_name] = max(peaks.get(r.point_name, r.cumulative_settlement), r.cumulative_settlement)
    want = sorted(peaks.items(), key=lambda p: (-p[1], p[0]))[:7]
    assert [tuple(r) for r in jobs.table_query(spark, tables_small, 7).collect()] == [(n, points[n], v) for n, v in want]
