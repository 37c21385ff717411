"""Risk zones against a union-find over brute-force pairs; learned scores on held-out points."""

from __future__ import annotations

import math
import random

import pytest

from groundwatch.operators import scoring, spatial, zones
from groundwatch.plans import jobs
from groundwatch.sources.tables import read_table


def test_connected_components_chain_and_hub(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefgxyz"], "node string")
    # A long chain a-b-c-d-e-f-g, a hub x-y, x-z, and an edge to an unknown node.
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("c", "d"), ("e", "d"), ("e", "f"), ("g", "f"), ("x", "y"), ("z", "x"), ("q", "a")], "u string, v string")
    got = {r.node: r.component for r in zones.connected_components(nodes, edges).collect()}
    assert all(got[n] == "a" for n in "abcdefg")
    assert got["x"] == got["y"] == got["z"] == "x"


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in pairs:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("tables", ["tables_medium", "tables_odd"])
def test_risk_zones_match_union_find(spark, tables, request):
    # The union-find links over pairs among all points; the job searches raised points only.
    folder = request.getfixturevalue(tables)
    levels = jobs.risk_level(spark, folder)
    raised = [r.point_name for r in levels.collect() if r.risk_level in ("medium", "high")]
    pairs = [(r.point_name, r.nearby_point) for r in spatial.nearby_pairs(read_table(spark, folder, "monitor_points"), 500.0).collect()]
    want = _union_find(raised, pairs)
    got = {r.point_name: (r.zone_id, r.zone_size) for r in jobs.risk_zones(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("distance_m", [0.0, 40.0, 500.0, 12_000.0])
def test_few_links_connect_what_all_pairs_connect(spark, distance_m):
    # Made-up places: a dense cluster, pairs of loose clusters about the distance apart, and copies of one place.
    rng = random.Random(5)
    degree = 111_000.0
    places = [(104.0 + rng.gauss(0, 60) / degree, 30.0 + rng.gauss(0, 60) / degree) for _ in range(300)]
    for i in range(60):
        x, y = 104.2 + i % 8 * 0.3, 30.1 + i // 8 * 0.3
        turn = rng.uniform(0, 2 * math.pi)
        for step in (0, rng.uniform(0.8, 1.3) * distance_m / degree):
            places += [(x + step * math.cos(turn) + rng.gauss(0, 0.05) * distance_m / degree, y + step * math.sin(turn)) for _ in range(3)]
    places += [(104.1, 30.05)] * 5 + [(None, 30.0), (104.0, None)]
    points = spark.createDataFrame([(f"P{i:04d}", *place) for i, place in enumerate(places)], "point_name string, x_coord double, y_coord double")
    names = [f"P{i:04d}" for i in range(len(places))]
    links, pairs = ([(r.point_name, r.nearby_point) for r in f(points, distance_m).collect()] for f in (spatial.linking_pairs, spatial.nearby_pairs))
    assert _union_find(names, links) == _union_find(names, pairs)
    if distance_m == 500.0:
        assert len(links) < 5 * len(places) < len(pairs) / 20


def test_learned_scores_beat_chance_on_held_out_points(spark, tables_medium):
    from groundwatch.sources.tables import read_table as rt

    result = scoring.learned_risk_scores(rt(spark, tables_medium, "monitor_points"), rt(spark, tables_medium, "settlement_history"))
    rows = result.scores.collect()
    assert len(rows) == rt(spark, tables_medium, "monitor_points").count()
    assert result.holdout_auc is not None and result.holdout_auc > 0.7
    assert all(r.risk_score is None or 0.0 <= r.risk_score <= 1.0 for r in rows)
