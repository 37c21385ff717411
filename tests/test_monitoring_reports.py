"""Gauge series, forecasts, differential settlement and the monthly report against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from statistics import median

from geo_reference import vincenty
from groundwatch.operators import series, spatial
from groundwatch.plans import jobs
from groundwatch.schemas import HISTORY_SCHEMA, POINTS_SCHEMA

FEED = "received_at timestamp_ntz, batch_id long, line_no long, point_name string, obs_date string, cumulative_settlement string"
T = dt.datetime(2025, 1, 1)


def _history(spark, rows):
    """Made-up readings: (point, date, cumulative)."""
    return spark.createDataFrame([(i, p, d, None, None, c, None, T) for i, (p, d, c) in enumerate(rows)], HISTORY_SCHEMA)


def _points(spark, rows):
    """Made-up points: (name, road, chainage, longitude, latitude)."""
    return spark.createDataFrame([(i, n, r, c, x, y, None, None, T) for i, (n, r, c, x, y) in enumerate(rows)], POINTS_SCHEMA)


def test_forecast_follows_the_curve(spark):
    start = dt.date(2024, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    curve = lambda t: 2.0 + t / (3.0 + 0.02 * t)
    readings = [("slows", day(t), curve(t)) for t in (0, 30, 60, 120, 240)]
    readings += [("speeds", day(t), s) for t, s in ((0, 1.0), (10, 2.0), (20, 4.0), (30, 8.0))]
    readings += [("heaves", day(t), s) for t, s in ((0, 5.0), (10, 4.0), (20, 5.0), (30, 6.0), (40, 7.0))]
    readings += [("empty", day(0), None), ("empty", day(3), float("nan"))]
    names = ["slows", "speeds", "heaves", "empty", "unread"]
    found = {r.point_name: r for r in series.settlement_forecast(_points(spark, [(n, 1, None, None, None) for n in names]), _history(spark, readings)).collect()}
    assert abs(found["slows"].forecast_mm - curve(330)) < 1e-6 and found["slows"].fitted_readings == 4
    straight = (10 / 1 + 20 / 3 + 30 / 7) / 3
    assert abs(found["speeds"].forecast_mm - (1 + 120 / straight)) < 1e-9 and found["speeds"].forecast_level == "low"
    assert (found["heaves"].fitted_readings, found["heaves"].forecast_mm, found["heaves"].latest_mm) == (2, None, 7.0)
    assert [tuple(found[n])[1:] for n in ("empty", "unread")] == [(None, 0, None, None)] * 2


def test_differential_settlement_equals_plain_python(spark, tables_small):
    points = {r.point_name: r for r in spark.read.parquet(f"{tables_small}/monitor_points.parquet").collect()}
    latest: dict = {}
    for r in sorted(spark.read.parquet(f"{tables_small}/settlement_history.parquet").collect(), key=lambda r: (r.obs_date, r.id)):
        p = points.get(r.point_name)
        if p and p.road_id is not None and p.chainage and r.cumulative_settlement is not None and r.cumulative_settlement == r.cumulative_settlement:
            latest[p.road_id, f"{r.obs_date:%Y-%m}", r.point_name] = r.cumulative_settlement
    along = defaultdict(list)
    for (road, month, name), value in latest.items():
        km, m = points[name].chainage[1:].split("+")
        along[road, month].append((1000 * int(km) + int(m), name, value))
    expected = {}
    for (road, month), read in along.items():
        read.sort()
        for (_, a, x), (_, b, y) in zip(read, read[1:]):
            ends = [points[n][c] for n in (a, b) for c in ("x_coord", "y_coord")]
            expected[road, month, a] = b, float(Decimal(str(y)) - Decimal(str(x))), None if None in ends else vincenty(*ends)
    found = {(r.road_id, r.month, r.point_name): r for r in jobs.differential_settlement(spark, tables_small).collect()}
    assert found.keys() == expected.keys() and found
    for key, (name, difference, distance) in expected.items():
        r = found[key]
        assert (r.next_point, r.difference_mm) == (name, difference)
        assert (r.distance_m is None) == (distance is None) and (distance is None or abs(r.distance_m - distance) < 1e-3)
        if distance is None or distance < 0.998:
            assert r.gradient is None
        elif distance > 1.002:
            assert abs(r.gradient - abs(difference) / distance) < 1e-4


def test_points_not_read_are_passed_over(spark):
    day = dt.date(2024, 3, 5)
    points = _points(spark, [("A", 1, "K0+10", 108.0, 36.0), ("B", 1, "K0+20", None, 36.0), ("C", 1, "K1+5", 108.001, 36.0), ("D", 1, None, 108.0, 36.0)])
    readings = [("A", day, 1.0), ("C", day, 4.5), ("D", day, 9.0), ("A", day.replace(month=4), 1.5), ("B", day.replace(month=4), 1.0)]
    rows = {r.month: r for r in spatial.differential_settlement(points, _history(spark, readings)).collect()}
    assert (rows["2024-03"].next_point, rows["2024-03"].difference_mm) == ("C", 3.5) and rows["2024-03"].gradient > 0
    assert (rows["2024-04"].next_point, rows["2024-04"].distance_m, rows["2024-04"].gradient) == ("B", None, None)


def test_monthly_report_adds_up_to_the_risk_summary(spark, tables_medium):
    totals = defaultdict(lambda: [0, 0])
    for r in jobs.monthly_report(spark, tables_medium).filter("road_id is not null").collect():
        totals[r.road_id][0] += r.newly_medium
        totals[r.road_id][1] += r.newly_high
    risks = {r.road_id: [r.medium_points + r.high_points, r.high_points] for r in jobs.road_risk_summary(spark, tables_medium).collect()}
    assert {k: v for k, v in risks.items() if v != [0, 0]} == {k: v for k, v in totals.items() if v != [0, 0]}
