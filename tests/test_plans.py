"""Plan checks: every job stays in JVM expressions, and the radius search is an equi-join."""

from __future__ import annotations

import io
import contextlib

import pytest

from groundwatch.plans import jobs

# Jobs whose returned frame is built without running writes or streams first.
PLAN_ONLY = [
    "point_observations", "settlement_summary", "point_summary", "latest_observation", "settlement_trend",
    "top_settlement", "settlement_distribution", "settlement_curves", "normalize_point_names",
    "coerce_numbers", "parse_obs_dates", "clean_points", "clean_observations", "point_constraint_violations",
    "reading_constraint_violations", "orphan_observations", "rebuild_cumulative", "delivery_lateness",
    "monthly_active_points", "point_geometry", "point_spacing", "nearby_points", "nearby_pairs", "road_lengths",
    "place_survey_points", "observation_schedule", "reading_gaps", "neighbour_risk", "batch_quality",
    "table_counts", "remark_mismatch", "cumulative_drift", "settlement_rebounds", "period_continuity",
    "rate_remark", "risk_level", "risk_counts", "summary_text", "road_risk_summary", "upsert_observations",
    "point_refresh_impact", "missing_profile", "daily_gauge_series", "settlement_forecast", "differential_settlement", "monthly_report",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_no_python_in_plan(spark, tables_small, name):
    plan = _plan(getattr(jobs, name)(spark, tables_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, f"{name} runs Python rows: {marker}"


@pytest.mark.parametrize("name", ["nearby_pairs", "nearby_points", "neighbour_risk"])
def test_radius_search_is_an_equi_join(spark, tables_small, name):
    plan = _plan(getattr(jobs, name)(spark, tables_small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_keep_last_trims_before_the_shuffle(spark, tables_small):
    plan = _plan(jobs.clean_observations(spark, tables_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name, trimmed", [("clean_observations", 5), ("delivery_lateness", 2), ("batch_quality", 5), ("daily_gauge_series", 3)])
def test_each_cell_is_parsed_once(spark, tables_small, name, trimmed):
    plan = getattr(jobs, name)(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    scans = plan.count("FileScan")
    # Trimming each cell, and rewriting the date.
    assert plan.count("regexp_replace(") <= scans * (trimmed + 1)


def test_each_day_is_sorted_once_by_value_and_once_by_distance(spark, tables_small):
    plan = jobs.daily_gauge_series(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("sort_array(") == 2 * plan.count("FileScan")


def test_scans_prune_columns_and_push_filters(spark, tables_small):
    plan = _plan(jobs.settlement_trend(spark, tables_small))
    assert "PushedFilters: [IsNotNull(point_name), EqualTo(point_name,GNSS-01)]" in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "remark" not in schema and "created_at" not in schema and "period" not in schema


def test_roads_are_not_read_whole_for_their_names(spark, tables_small):
    scans = [line for line in _plan(jobs.road_risk_summary(spark, tables_small)).splitlines() if line.startswith("ReadSchema")]
    assert any("fclass" in scan for scan in scans) and not any("vertices" in scan for scan in scans)


def test_point_summary_hashes_the_history_without_sorting(spark, tables_small):
    plan = _plan(jobs.summary_text(spark, tables_small))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_one_anchor_is_broadcast_whatever_the_table_size(spark, tables_small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(jobs.nearby_points(spark, tables_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
