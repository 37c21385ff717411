"""Reports, chart data, training exports, survey layout and the whole run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwatch.operators import risk, roads, spatial, summary
from groundwatch.plans.loads import daily_import, run_stamp
from groundwatch.schemas import HISTORY, POINTS
from groundwatch.session import checkpoint_root
from groundwatch.sources.files import write_csv, write_json
from groundwatch.sources.store import TableStore


@dataclass
class WorstPointReport:
    """The top points by maximum settlement, with the worst point's trend and neighbours."""

    top: DataFrame
    trend: DataFrame
    nearby: DataFrame


def worst_point_report(points: DataFrame, history: DataFrame, k: int = 10, distance_m: float = 500.0) -> WorstPointReport:
    """Top k points, then the rank-1 point's readings and its neighbours within ``distance_m``.

    The worst point stays a one-row DataFrame broadcast into both side queries,
    so nothing passes through the Spark driver.  With no observed point all three are empty.
    """
    checkpoint_root(points.sparkSession)
    top = summary.top_settlement(summary.point_stats(points, history, "min"), k).checkpoint()
    worst = top.filter(F.col("rank") == 1).select("point_name")
    trend = (
        history.join(F.broadcast(worst), "point_name")
        .select("obs_date", "cumulative_settlement", "settlement_rate")
        .orderBy("obs_date")
    )
    anchor = points.join(F.broadcast(worst), "point_name")
    nearby = (
        spatial.radius_pairs(F.broadcast(anchor), points, distance_m)
        .select(F.col("nearby_point").alias("point_name"), "chainage", F.round("distance_m", 2).alias("distance_m"), F.col("distance_m").alias("_d"))
        .orderBy("_d", "point_name")
        .drop("_d")
    )
    return WorstPointReport(top, trend, nearby)


def chart_data(points: DataFrame, history: DataFrame, n_curves: int = 6) -> dict[str, DataFrame]:
    """The data behind the two charts: the distribution of per-point maxima and the curves."""
    checkpoint_root(points.sparkSession)
    stats = summary.point_stats(points, history, "min").checkpoint()
    return {
        "settlement_histogram": summary.settlement_histogram(stats),
        "settlement_ranking": summary.settlement_ranking(stats),
        "settlement_curves": summary.settlement_curves(points, history, n_curves),
    }


def chart_data_export(points: DataFrame, history: DataFrame, out_dir: str, n_curves: int = 6) -> DataFrame:
    """Write each chart's data as a headed CSV folder; returns (chart, rows, path) per chart."""
    spark = points.sparkSession
    rows = []
    for name, df in chart_data(points, history, n_curves).items():
        path = write_csv(df, f"{out_dir.rstrip('/')}/{name}")
        rows.append((name, spark.read.option("header", True).csv(path).count(), path))
    return spark.createDataFrame(rows, "chart string, rows bigint, path string")


def training_export(
    points: DataFrame,
    history: DataFrame,
    out_dir: str,
    run_time: dt.datetime,
    dataset: str = "settlement_monitoring",
    figure_paths: list[str] | None = None,
    limit_points: int | None = None,
) -> tuple[str, str, DataFrame, DataFrame]:
    """Write the supervised and evaluation JSONL folders; returns both paths and frames."""
    generated_at, _ = run_stamp(run_time)
    base = summary.point_summary(points, history, limit_points)
    sft, evals = risk.training_records(base, generated_at, dataset, figure_paths=figure_paths)
    sft_path = write_json(sft, f"{out_dir.rstrip('/')}/settlement_sft.jsonl")
    eval_path = write_json(evals, f"{out_dir.rstrip('/')}/settlement_eval.jsonl")
    return sft_path, eval_path, sft, evals


def survey_layout(road_table: DataFrame, out_dir: str, interval: int = 50, start_chainage: int = 0, max_points: int = 50,
                  start_date: str = "2024-01-01", periods: int = 12) -> DataFrame:
    """Main road -> its survey points -> their planned readings, both written as CSV.

    Fails (writing nothing) when no road is of a main class.  Returns one row
    per placed point and period.
    """
    main = roads.select_main_road(roads.road_lengths(roads.main_roads(road_table))).select("road_id")
    road = road_table.join(F.broadcast(main), "road_id", "left_semi")
    placed = roads.place_survey_points(road, interval, start_chainage, max_points).checkpoint()
    plan = roads.observation_schedule(placed.select("road_id", "point_name", "chainage", "x_coord", "y_coord"), start_date, periods)
    write_csv(
        placed.select("point_name", "chainage", "x_coord", "y_coord", F.lit(None).cast("double").alias("h_initial"), "point_type"),
        f"{out_dir.rstrip('/')}/survey_points",
    )
    write_csv(plan.select("point_name", "obs_date", "period"), f"{out_dir.rstrip('/')}/planned_observations")
    return plan.select("road_id", "point_name", "chainage", "x_coord", "y_coord", "period", "obs_date")


def full_run(
    store: TableStore,
    point_feed: DataFrame,
    reading_feed: DataFrame,
    run_time: dt.datetime,
    out_dir: str,
) -> list[tuple[str, str, int | None]]:
    """Import both files, verify counts, then report, build chart data and export records.

    Later steps run on the tables as they stand after the imports, and only when
    both imports succeed; otherwise they are 'skipped'.
    """
    out = out_dir.rstrip("/")
    steps = daily_import(store, point_feed, reading_feed, run_time, f"{out}/reports")
    ok = all(status != "rejected" and status != "skipped" for _, status, _ in steps)
    if ok:
        points, history = store.read(POINTS), store.read(HISTORY)
        report = worst_point_report(points, history)
        write_csv(report.top, f"{out}/report/top_settlement")
        write_csv(report.trend, f"{out}/report/worst_point_trend")
        write_csv(report.nearby, f"{out}/report/worst_point_nearby")
        steps.append(("report", "done", report.top.count()))
        charts = chart_data_export(points, history, f"{out}/charts")
        steps.append(("charts", "done", int(charts.agg(F.sum("rows")).first()[0] or 0)))
        _, eval_path, _, _ = training_export(points, history, f"{out}/training", run_time)
        steps.append(("export", "done", store.spark.read.json(eval_path).count()))
    else:
        steps.extend((name, "skipped", None) for name in ("report", "charts", "export"))
    return steps
