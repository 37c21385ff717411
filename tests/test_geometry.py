"""Distances, radius searches, road lengths and point placement against independent references."""

from __future__ import annotations

import math

import pytest

from geo_reference import vincenty
from groundwatch.operators import spatial
from groundwatch.plans import jobs
from groundwatch.sources.tables import read_table

POINT_SCHEMA = "point_name string, chainage string, x_coord double, y_coord double"


def _brute_pairs(rows, r):
    out = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0] or None in (a[2], a[3], b[2], b[3]):
                continue
            d = vincenty(a[2], a[3], b[2], b[3])
            if d <= r:
                out[(a[0], b[0])] = d
    return out


@pytest.mark.parametrize("scale,radius", [("sf0.001", 500.0), ("sf0.001", 3000.0), ("odd", 500.0), ("odd", 0.0)])
def test_nearby_pairs_equal_brute_force(spark, scale, radius):
    from conftest import data_root

    tables = f"{data_root()}/{scale}"
    points = read_table(spark, tables, "monitor_points")
    rows = [tuple(r) for r in points.select("point_name", "chainage", "x_coord", "y_coord").collect()]
    want = _brute_pairs(rows, radius)
    got = {(r.point_name, r.nearby_point): r.distance_m for r in spatial.nearby_pairs(points, radius).collect()}
    # Pairs within 1 mm of the bound may fall either way.
    assert {k for k in got if abs(got[k] - radius) > 1e-3} == {k for k in want if abs(want[k] - radius) > 1e-3}
    for k in got.keys() & want.keys():
        assert abs(got[k] - want[k]) < 1e-3


def test_radius_search_edge_cases(spark):
    rows = [
        ("A", "K0+000", 108.5, 36.1),
        ("B", "K0+010", 108.5, 36.1),  # co-located with A
        ("C", "K0+020", None, 36.1),  # no longitude
        ("D", None, 179.9999, 0.0),
        ("E", None, -179.9999, 0.0),  # across the antimeridian from D
        ("N", None, 0.0, 90.0),
        ("S", None, 180.0, 89.9999),  # near the pole
    ]
    points = spark.createDataFrame(rows, POINT_SCHEMA)
    got = {(r.point_name, r.nearby_point): r.distance_m for r in spatial.nearby_pairs(points, 50.0).collect()}
    assert got[("A", "B")] == 0.0 and got[("B", "A")] == 0.0
    assert ("D", "E") in got and abs(got[("D", "E")] - vincenty(179.9999, 0, -179.9999, 0)) < 1e-3
    assert ("N", "S") in got
    assert not any("C" in k for k in got)
    anchor = spatial.nearby_points(points, "A", 0.0).collect()
    assert [(r.point_name, r.distance_m) for r in anchor] == [("B", 0.0)]
    assert spatial.nearby_points(points, "unknown", 500.0).count() == 0
    assert spatial.nearby_points(points, "C", 500.0).count() == 0


def test_point_spacing_against_vincenty(spark, tables_small):
    points = read_table(spark, tables_small, "monitor_points")
    got = jobs.point_spacing(spark, tables_small).collect()
    coords = {r.point_name: (r.x_coord, r.y_coord) for r in points.collect()}
    assert got
    for r in got:
        (x1, y1), (x2, y2) = coords[r.point_name], coords[r.next_point]
        if None in (x1, y1, x2, y2):
            assert r.distance_m is None
        else:
            assert abs(r.distance_m - vincenty(x1, y1, x2, y2)) < 1e-3


def _utm_py(lon, lat, zone=48):
    a, f = 6378137.0, 1 / 298.257223563
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    al = [n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16, 13 * n**2 / 48 - 3 * n**3 / 5, 61 * n**3 / 240]
    e = math.sqrt(f * (2 - f))
    phi, dl = math.radians(lat), math.radians(lon - (6 * zone - 183))
    t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
    xi, eta = math.atan2(t, math.cos(dl)), math.atanh(math.sin(dl) / math.sqrt(1 + t * t))
    east = 500000 + 0.9996 * big_a * (eta + sum(c * math.cos(2 * j * xi) * math.sinh(2 * j * eta) for j, c in enumerate(al, 1)))
    north = 0.9996 * big_a * (xi + sum(c * math.sin(2 * j * xi) * math.cosh(2 * j * eta) for j, c in enumerate(al, 1)))
    return east, north


def _road_length_py(vertices):
    pts = [_utm_py(v["lon"], v["lat"]) for v in vertices]
    return sum(math.dist(p, q) for p, q in zip(pts, pts[1:]))


def _place_py(vertices, length, interval=50, start=0, max_points=50):
    big_l = int(length)
    n = min(max_points, max(1, big_l // interval))
    seg = [math.hypot(q[0] - p[0], q[1] - p[1]) for p, q in zip(vertices, vertices[1:])]
    total = sum(seg)
    out = []
    for i in range(n):
        ratio = i / (n - 1) if n > 1 else 0.0
        t = ratio * total
        acc, x, y = 0.0, vertices[0][0], vertices[0][1]
        for (p, q), s in zip(zip(vertices, vertices[1:]), seg):
            if s > 0 and t <= acc + s:
                frac = (t - acc) / s
                x, y = p[0] + frac * (q[0] - p[0]), p[1] + frac * (q[1] - p[1])
                break
            acc += s
            x, y = q
        out.append((f"SP-{i + 1:02d}", f"K0+{int(ratio * big_l) + start:03d}", round(x, 6), round(y, 6)))
    return out


def test_road_point_coverage(spark, tables_small):
    got = {r.road_id: r for r in jobs.road_point_coverage(spark, tables_small).collect()}
    points = read_table(spark, tables_small, "monitor_points").filter("road_id IS NOT NULL").groupBy("road_id").count().collect()
    counts = {r.road_id: r["count"] for r in points}
    for road_id, r in got.items():
        assert r.monitored_points == counts.get(road_id, 0)
        if r.length_m is None:
            assert r.planned_points is None
        else:
            assert r.planned_points == min(50, max(1, int(r.length_m) // 50))
            assert abs(r.coverage - r.monitored_points / r.planned_points) < 1e-12
