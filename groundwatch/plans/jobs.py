"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``monitor_points``, ``settlement_history``, ``point_feed``,
``reading_feed`` and ``road_network`` as Parquet.  Each job reads only the
tables it needs and returns its result as a DataFrame; jobs that write (loads,
exports, streams) write under a new folder inside ``spark.checkpoint.dir`` and
never into the tables folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwatch.operators import cleaning, gauges, merge, quality, risk, roads, series, spatial, summary, zones
from groundwatch.operators import scoring
from groundwatch.plans import loads, reports
from groundwatch.schemas import HISTORY, POINT_FEED, POINT_FIELDS, POINTS, READING_EXTRA, READING_FEED, READING_FIELDS, ROADS
from groundwatch.session import checkpoint_root, run_folder
from groundwatch.sources.files import read_csv_typed, write_csv
from groundwatch.sources.store import TableStore
from groundwatch.sources import tables as sql_tables
from groundwatch.sources.tables import read_table, table_path
from groundwatch.streaming import readings as streams


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _stats(spark: SparkSession, tables_dir: str, final_rule: str = "min") -> DataFrame:
    points, history = _tables(spark, tables_dir, POINTS, HISTORY)
    return summary.point_stats(points, history, final_rule)


def _levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_level(_stats(spark, tables_dir, "latest"))


# Stored-table analysis ------------------------------------------------------

# The points that have settled most, by unrounded maximum.  Readings shrink to one
# row per point before they meet the points; a point without a value is left out.
TOP_POINTS_SQL = """
WITH peaks AS (
    SELECT point_name, max(cumulative_settlement) AS max_settlement
    FROM settlement_history
    WHERE cumulative_settlement IS NOT NULL
    GROUP BY point_name
)
SELECT point_name, monitor_points.chainage, peaks.max_settlement
FROM peaks INNER JOIN monitor_points USING (point_name)
ORDER BY peaks.max_settlement DESC, point_name ASC
LIMIT :k
"""


def table_query(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """SQL with named parameters over the stored tables: the top k points by maximum settlement."""
    return sql_tables.table_query(spark, tables_dir, [POINTS, HISTORY], TOP_POINTS_SQL, {"k": int(k)})


def point_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored point joined to its readings (points without readings kept)."""
    return summary.point_observations(*_tables(spark, tables_dir, POINTS, HISTORY))


def settlement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-point reading count and rounded average, maximum and minimum settlement."""
    return summary.settlement_summary(*_tables(spark, tables_dir, POINTS, HISTORY))


def point_summary(spark: SparkSession, tables_dir: str, limit_points: int | None = None) -> DataFrame:
    """Per-point summary for export, with the latest reading as final settlement."""
    points, history = _tables(spark, tables_dir, POINTS, HISTORY)
    return summary.point_summary(points, history, limit_points)


def latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's most recent stored reading."""
    return summary.latest_observation(read_table(spark, tables_dir, HISTORY))


def settlement_trend(spark: SparkSession, tables_dir: str, point_name: str = "GNSS-01") -> DataFrame:
    """One point's reading series by date."""
    return summary.settlement_trend(read_table(spark, tables_dir, HISTORY), point_name)


def top_settlement(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k points with the greatest maximum settlement."""
    return summary.top_settlement(_stats(spark, tables_dir), k)


def settlement_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per bin of maximum settlement (distribution chart data)."""
    return summary.settlement_histogram(_stats(spark, tables_dir))


def settlement_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, extremes, range and band shares of per-point maxima."""
    return summary.settlement_distribution(_stats(spark, tables_dir))


def settlement_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point by ascending maximum, with position and label (bar chart data)."""
    return summary.settlement_ranking(_stats(spark, tables_dir))


def settlement_curves(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """Cumulative series of the first n points by name (curve chart data)."""
    points, history = _tables(spark, tables_dir, POINTS, HISTORY)
    return summary.settlement_curves(points, history, n)


def settlement_quantiles(spark: SparkSession, tables_dir: str, probabilities=(0.5, 0.9, 0.95, 0.99)) -> DataFrame:
    """Approximate quantiles of all stored cumulative settlement."""
    return summary.settlement_quantiles(read_table(spark, tables_dir, HISTORY), probabilities)


def monthly_active_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct points read per month."""
    return summary.monthly_active_points(read_table(spark, tables_dir, HISTORY))


def settlement_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted settlement rate (mm per day) and straightness of each point's series."""
    return summary.settlement_velocity(read_table(spark, tables_dir, HISTORY))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both stored tables."""
    points, history = _tables(spark, tables_dir, POINTS, HISTORY)
    return quality.table_counts({POINTS: points, HISTORY: history})


# Series checks ---------------------------------------------------------------


def rebuild_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods and cumulative settlement rebuilt from floored stored rates."""
    return series.rebuild_cumulative(read_table(spark, tables_dir, HISTORY))


def cumulative_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cumulative against the running sum of stored rates."""
    return series.cumulative_drift(read_table(spark, tables_dir, HISTORY))


def settlement_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 90) -> DataFrame:
    """Each point's settlement horizon_days after its last reading, from its slowing curve, with its risk level."""
    return series.settlement_forecast(*_tables(spark, tables_dir, POINTS, HISTORY), horizon_days)


def settlement_rebounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings where cumulative settlement falls below the previous reading."""
    return series.settlement_rebounds(read_table(spark, tables_dir, HISTORY))


def period_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose period number is off its date-order position."""
    return series.period_continuity(read_table(spark, tables_dir, HISTORY))


def reading_gaps(spark: SparkSession, tables_dir: str, max_gap_days: int = 45) -> DataFrame:
    """Breaks in each point's readings longer than max_gap_days."""
    return series.reading_gaps(read_table(spark, tables_dir, HISTORY), max_gap_days)


def rate_remark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored reading labelled by its rate."""
    return risk.rate_remark(read_table(spark, tables_dir, HISTORY))


def remark_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings whose remark disagrees with the rate rule."""
    return risk.remark_mismatch(read_table(spark, tables_dir, HISTORY))


# Risk --------------------------------------------------------------------------


def risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based risk level per stored point."""
    return _levels(spark, tables_dir)


def risk_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored points per risk level."""
    return risk.risk_counts(_levels(spark, tables_dir))


def summary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's one-sentence summary."""
    return risk.summary_text(_stats(spark, tables_dir, "latest"))


def road_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk per road: points, observed points, worst maximum, medium and high counts."""
    points, history, road_table = _tables(spark, tables_dir, POINTS, HISTORY, ROADS)
    stats = summary.point_stats(points, history, "latest")
    return risk.road_risk_summary(points, stats, road_table)


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road and month: readings, greatest settlement, and points newly at medium or high risk."""
    return risk.monthly_report(*_tables(spark, tables_dir, POINTS, HISTORY, ROADS))


def neighbour_risk(spark: SparkSession, tables_dir: str, distance_m: float = 500.0) -> DataFrame:
    """Neighbours of each high-risk point within distance_m, with their levels."""
    points = read_table(spark, tables_dir, POINTS)
    checkpoint_root(spark)
    levels = _levels(spark, tables_dir).checkpoint()
    high = points.join(levels.filter(F.col("risk_level") == "high"), "point_name", "left_semi")
    return risk.neighbour_risk(levels, spatial.radius_pairs(high, points, distance_m))


def risk_zones(spark: SparkSession, tables_dir: str, distance_m: float = 500.0) -> DataFrame:
    """Connected zones of medium- and high-risk points linked within distance_m."""
    points = read_table(spark, tables_dir, POINTS)
    checkpoint_root(spark)
    levels = _levels(spark, tables_dir).checkpoint()
    # Links through low-risk points do not count, so links are searched among raised points only.
    pairs = spatial.linking_pairs(points.join(zones.raised_points(levels), "point_name", "left_semi"), distance_m)
    return zones.risk_zones(levels, pairs)


def learned_risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk scores from a model trained on early readings to predict raised final settlement."""
    points, history = _tables(spark, tables_dir, POINTS, HISTORY)
    return scoring.learned_risk_scores(points, history, evaluate=False).scores


def sft_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supervised records (instruction, input, output, meta), one per point."""
    sft, _ = risk.training_records(_stats(spark, tables_dir, "latest"), _now().strftime("%Y-%m-%dT%H:%M:%S"))
    return sft


def eval_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation records (question, answer, label_risk, meta), one per point."""
    _, evals = risk.training_records(_stats(spark, tables_dir, "latest"), _now().strftime("%Y-%m-%dT%H:%M:%S"))
    return evals


# Geometry ----------------------------------------------------------------------


def point_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WGS84 point geometry per stored point."""
    return spatial.point_geometry(read_table(spark, tables_dir, POINTS))


def point_spacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between consecutive points along each road."""
    return spatial.point_spacing(read_table(spark, tables_dir, POINTS))


def differential_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road and month, how far each point and the next one read have settled apart."""
    return spatial.differential_settlement(*_tables(spark, tables_dir, POINTS, HISTORY))


def nearby_points(spark: SparkSession, tables_dir: str, point_name: str = "GNSS-01", distance_m: float = 500.0) -> DataFrame:
    """Points within distance_m of one named point."""
    return spatial.nearby_points(read_table(spark, tables_dir, POINTS), point_name, distance_m)


def nearby_pairs(spark: SparkSession, tables_dir: str, distance_m: float = 500.0) -> DataFrame:
    """All ordered pairs of points within distance_m."""
    return spatial.nearby_pairs(read_table(spark, tables_dir, POINTS), distance_m)


def road_lengths(spark: SparkSession, tables_dir: str, zone: int = 48) -> DataFrame:
    """UTM length and vertex count per road."""
    return roads.road_lengths(read_table(spark, tables_dir, ROADS), zone)


def road_point_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitored points per road against the points a survey layout would place."""
    road_table, points = _tables(spark, tables_dir, ROADS, POINTS)
    return roads.road_point_coverage(roads.road_lengths(road_table), points)


def select_main_road(spark: SparkSession, tables_dir: str, min_length: float = 100.0) -> DataFrame:
    """The longest main-class road."""
    return roads.select_main_road(roads.road_lengths(roads.main_roads(read_table(spark, tables_dir, ROADS))), min_length)


def place_survey_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evenly spaced survey points along every road."""
    return roads.place_survey_points(read_table(spark, tables_dir, ROADS))


def observation_schedule(spark: SparkSession, tables_dir: str, start_date: str = "2024-01-01", periods: int = 12) -> DataFrame:
    """Planned reading dates per stored point."""
    points = read_table(spark, tables_dir, POINTS).select("point_name")
    return roads.observation_schedule(points, start_date, periods)


# Delivered feeds -----------------------------------------------------------------


def normalize_point_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalised point keys of both feeds."""
    return cleaning.normalize_point_names(*_tables(spark, tables_dir, POINT_FEED, READING_FEED))


def coerce_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed numeric cells of every delivered reading line."""
    return cleaning.coerce_reading_numbers(read_table(spark, tables_dir, READING_FEED))


def parse_obs_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed date of every delivered reading line."""
    return cleaning.parse_reading_dates(read_table(spark, tables_dir, READING_FEED))


def clean_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned delivered points, one per point name."""
    return cleaning.clean_points(read_table(spark, tables_dir, POINT_FEED)).rows.select(*POINT_FIELDS)


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned delivered readings, one per point and date."""
    return cleaning.clean_observations(read_table(spark, tables_dir, READING_FEED)).rows.select(*READING_FIELDS)


def cleaning_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of what cleaning did to each feed."""
    return cleaning.cleaning_notes(*_tables(spark, tables_dir, POINT_FEED, READING_FEED))


def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present, absent, extra and lineage columns of each feed."""
    point_feed, reading_feed = _tables(spark, tables_dir, POINT_FEED, READING_FEED)
    rows = cleaning.schema_check({POINT_FEED: point_feed.columns, READING_FEED: reading_feed.columns})
    return spark.createDataFrame(rows, "dataset string, column_name string, status string")


def point_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned points breaking the point table's rules."""
    rows = cleaning.clean_points(read_table(spark, tables_dir, POINT_FEED)).rows
    return quality.point_constraint_violations(rows)


def reading_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings breaking the history table's rules."""
    # The row rules and the repeated-key check each read the rows, so they are cleaned once.
    checkpoint_root(spark)
    rows = cleaning.clean_observations(read_table(spark, tables_dir, READING_FEED)).rows.select(*READING_FIELDS).checkpoint()
    return quality.reading_constraint_violations(rows)


def orphan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of unknown points, in the history and in the cleaned batch."""
    history, feed, points = _tables(spark, tables_dir, HISTORY, READING_FEED, POINTS)
    return quality.orphan_observations(history, cleaning.clean_observations(feed).rows, points)


def daily_gauge_series(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """One value per point and day from all readings delivered for it, without outliers."""
    return gauges.daily_gauge_series(read_table(spark, tables_dir, READING_FEED), factor)


def delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each delivered reading file arrives relative to its readings."""
    return quality.delivery_lateness(read_table(spark, tables_dir, READING_FEED))


def batch_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, blank keys, bad dates, bad numbers and duplicate keys per delivered file."""
    return quality.batch_quality(read_table(spark, tables_dir, READING_FEED))


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of every table."""
    parts = [
        quality.missing_profile(read_table(spark, tables_dir, name), name, tokens=name in (POINT_FEED, READING_FEED))
        for name in (ROADS, POINTS, HISTORY, POINT_FEED, READING_FEED)
    ]
    return reduce(DataFrame.unionByName, parts)


# Business key of each table, for duplicate counts.
TABLE_KEYS = {
    ROADS: ["road_id"],
    POINTS: ["point_name"],
    HISTORY: ["point_name", "obs_date"],
    POINT_FEED: ["point_name"],
    READING_FEED: ["point_name", "obs_date"],
}


def duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicates by business key and by whole row, per table."""
    parts = [quality.duplicate_profile(read_table(spark, tables_dir, name), name, key) for name, key in TABLE_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def quality_report_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report of a point load over the cleaned points, also written as a JSON file."""
    now = _now()
    cleaned = cleaning.clean_points(read_table(spark, tables_dir, POINT_FEED)).materialize()
    report = quality.quality_report(
        cleaned.rows.select(*POINT_FIELDS), "survey_points", loads.run_stamp(now)[0], table_path(tables_dir, POINT_FEED),
        ["point_name"], cleaned.notes.select("dropped_rows", "deduped_rows"),
    ).checkpoint()
    loads.write_report(report, run_folder(spark, "reports"), "survey_points", now)
    return report


def quality_report_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report of a reading load over the cleaned readings, also written as a JSON file."""
    now = _now()
    cleaned = cleaning.clean_observations(read_table(spark, tables_dir, READING_FEED)).materialize()
    report = quality.quality_report(
        cleaned.rows.select(*READING_FIELDS, READING_EXTRA), "settlement_observations", loads.run_stamp(now)[0],
        table_path(tables_dir, READING_FEED), ["point_name", "obs_date"],
        cleaned.notes.select("dropped_rows", "deduped_rows", "blank_key_rows"),
    ).checkpoint()
    loads.write_report(report, run_folder(spark, "reports"), "settlement_observations", now)
    return report


def feed_quality_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report of each raw feed before cleaning."""
    generated_at = _now().strftime("%Y-%m-%dT%H:%M:%S")
    point_feed, reading_feed = _tables(spark, tables_dir, POINT_FEED, READING_FEED)
    return quality.quality_report(
        point_feed.select(*POINT_FIELDS), POINT_FEED, generated_at, table_path(tables_dir, POINT_FEED), ["point_name"], tokens=True
    ).unionByName(
        quality.quality_report(
            reading_feed.select(*READING_FIELDS, READING_EXTRA), READING_FEED, generated_at,
            table_path(tables_dir, READING_FEED), ["point_name", "obs_date"], tokens=True,
        )
    )


def upsert_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned batch merged into the history, with each row's outcome."""
    history, feed = _tables(spark, tables_dir, HISTORY, READING_FEED)
    # The merge reads the batch twice (its months, then its rows), so it is cleaned once.
    checkpoint_root(spark)
    batch = cleaning.clean_observations(feed).rows.select(*READING_FIELDS).checkpoint()
    return merge.upsert_observations(history, batch, _now())


def point_refresh_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a full point refresh would add, remove, move or change."""
    feed, points, history = _tables(spark, tables_dir, POINT_FEED, POINTS, HISTORY)
    return merge.point_refresh_impact(cleaning.clean_points(feed).rows, points, history)


# Loads and pipelines -------------------------------------------------------------


def _store(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[TableStore, str]:
    folder = run_folder(spark, purpose)
    return TableStore(spark, f"{folder}/tables", base_dir=tables_dir), folder


def import_points(spark: SparkSession, tables_dir: str, cascade: bool = True) -> DataFrame:
    """Full refresh of the points from the point feed; returns the stored points."""
    store, folder = _store(spark, tables_dir, "import-points")
    feed = read_table(spark, tables_dir, POINT_FEED)
    loads.import_points(store, feed, _now(), f"{folder}/reports", cascade, table_path(tables_dir, POINT_FEED))
    return loads.with_geometry(store.read(POINTS))


def import_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated upsert of the reading feed into the history; returns the stored history."""
    store, folder = _store(spark, tables_dir, "import-observations")
    feed = read_table(spark, tables_dir, READING_FEED)
    loads.import_observations(store, feed, _now(), f"{folder}/reports", table_path(tables_dir, READING_FEED))
    return store.read(HISTORY)


def _steps_frame(spark: SparkSession, steps) -> DataFrame:
    return spark.createDataFrame(steps, "step string, status string, row_count bigint")


def daily_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points refresh, readings upsert and table counts, stopping at a rejection."""
    store, folder = _store(spark, tables_dir, "daily-import")
    point_feed, reading_feed = _tables(spark, tables_dir, POINT_FEED, READING_FEED)
    return _steps_frame(spark, loads.daily_import(store, point_feed, reading_feed, _now(), f"{folder}/reports"))


def full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imports, counts, report, chart data and training export in one run."""
    store, folder = _store(spark, tables_dir, "full-run")
    point_feed, reading_feed = _tables(spark, tables_dir, POINT_FEED, READING_FEED)
    return _steps_frame(spark, reports.full_run(store, point_feed, reading_feed, _now(), f"{folder}/output"))


def worst_point_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten points; the worst point's trend and neighbours are written alongside."""
    points, history = _tables(spark, tables_dir, POINTS, HISTORY)
    report = reports.worst_point_report(points, history)
    folder = run_folder(spark, "worst-point-report")
    write_csv(report.trend, f"{folder}/worst_point_trend")
    write_csv(report.nearby, f"{folder}/worst_point_nearby")
    return report.top


def chart_data_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data files (histogram, ranking, curves); returns one row per written chart."""
    points, history = _tables(spark, tables_dir, POINTS, HISTORY)
    return reports.chart_data_export(points, history, run_folder(spark, "charts"))


def survey_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main road, its survey points and their schedule, written as CSV."""
    return reports.survey_layout(read_table(spark, tables_dir, ROADS), run_folder(spark, "survey-layout"))


def jsonl_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supervised and evaluation JSONL files of every point; returns the evaluation file read back."""
    points, history = _tables(spark, tables_dir, POINTS, HISTORY)
    _, eval_path, _, evals = reports.training_export(points, history, run_folder(spark, "training"), _now())
    return spark.read.schema(evals.schema).json(eval_path)


def export_tables_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored points and readings as headed CSV; returns the points read back."""
    points, history = _tables(spark, tables_dir, POINTS, HISTORY)
    folder = run_folder(spark, "export-csv")
    cols = POINT_FIELDS
    path = write_csv(points.select(*cols), f"{folder}/survey_points")
    write_csv(history.select(*READING_FIELDS), f"{folder}/settlement_observations")
    schema = points.select(*cols).schema
    return read_csv_typed(spark, path, schema)


# Streams ---------------------------------------------------------------------------


def _drain(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stream_rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts (rate of 5 mm or more) on the latest delivered version of each reading."""
    folder = run_folder(spark, "stream-alerts")
    stream = streams.reading_table_stream(spark, table_path(tables_dir, READING_FEED))
    versions = streams.latest_versions(stream)
    _drain(streams.start_latest_versions(versions, f"{folder}/log", f"{folder}/checkpoint"))
    return streams.rate_alerts(spark, f"{folder}/log")


def stream_point_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-point summary over the latest delivered version of each reading."""
    folder = run_folder(spark, "stream-summary")
    stream = streams.reading_table_stream(spark, table_path(tables_dir, READING_FEED))
    versions = streams.latest_versions(stream)
    _drain(streams.start_latest_versions(versions, f"{folder}/log", f"{folder}/checkpoint"))
    return streams.point_summary(spark, f"{folder}/log")


def stream_observation_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after ingesting each accepted delivered file exactly once, in order."""
    store, folder = _store(spark, tables_dir, "stream-ingest")
    stream = streams.reading_table_stream(spark, table_path(tables_dir, READING_FEED))
    _drain(streams.start_staging(stream, f"{folder}/log", f"{folder}/checkpoint"))
    streams.apply_deliveries(store, f"{folder}/log", _now())
    return store.read(HISTORY)
