"""Loads, upserts and streams: idempotence, rejection and restarts (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from groundwatch.operators.cleaning import clean_observations
from groundwatch.plans import jobs
from groundwatch.schemas import HISTORY_SCHEMA
from groundwatch.streaming import readings as streams

RUN = dt.datetime(2025, 1, 1, 8, 0, 0)
D = dt.date(2024, 1, 1)
POINT_FEED = "batch_id long, line_no long, received_at timestamp_ntz, point_name string, chainage string, x_coord string, y_coord string, h_initial string, point_type string"
READING_FEED = "batch_id long, line_no long, received_at timestamp_ntz, point_name string, obs_date string, period string, settlement_rate string, cumulative_settlement string, remark string, instrument string"


def _history(spark):
    rows = [
        (1, "A", D, 1, 1.0, 1.0, "正常", dt.datetime(2024, 1, 2)),
        (2, "A", D + dt.timedelta(days=1), 2, 2.0, 3.0, "正常", dt.datetime(2024, 1, 3)),
        (3, "B", D, 1, 6.0, 6.0, "需关注", dt.datetime(2024, 1, 2)),
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _batch(spark):
    rows = [("A", D + dt.timedelta(days=1), 2, None, None, None), ("C", D, 1, 0.5, 0.5, "正常")]
    return spark.createDataFrame(rows, "point_name string, obs_date date, period int, settlement_rate double, cumulative_settlement double, remark string")


def _points_rows():
    t = dt.datetime(2023, 12, 1)
    return [(1, "A", None, "K0+1", 108.5, 36.1, 100.0, "p", t), (2, "B", None, "K0+2", 108.6, 36.2, 100.0, "p", t), (3, "C", None, "K0+3", 108.7, 36.3, 100.0, "p", t)]


def _feed_files(spark, folder):
    """Two delivered files: the second corrects one reading of the first and retracts its alert."""
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 5)
    f1 = [(1, 1, t1, "A", "2024-01-01", "1", "6.0", "6.0", "需关注", None), (1, 2, t1, "B", "2024-01-01", "1", "7.0", "7.0", "需关注", None)]
    f2 = [(2, 1, t2, "A", "2024-01-01", "1", "4.0", "4.0", "正常", None), (2, 2, t2, "ZZ", "2024-01-02", "1", "9.0", "9.0", None, None)]
    spark.createDataFrame(f1, READING_FEED).coalesce(1).write.parquet(f"{folder}/f1")
    spark.createDataFrame(f2, READING_FEED).coalesce(1).write.parquet(f"{folder}/f2")


def test_stream_alerts_retract_and_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _feed_files(spark, f"{work}/files")
    import shutil

    def land(name):
        src = f"{work}/files/{name}"
        part = [p for p in os.listdir(src) if p.endswith(".parquet")][0]
        shutil.copy(f"{src}/{part}", f"{landing}/{name}.parquet")

    land("f1")
    q = streams.start_latest_versions(streams.latest_versions(streams.reading_file_stream(spark, landing)), f"{work}/log", f"{work}/ck")
    q.processAllAvailable()
    q.stop()
    assert {r.point_name for r in streams.rate_alerts(spark, f"{work}/log").collect()} == {"A", "B"}
    land("f2")
    # A new query on the same checkpoint resumes after the first file.
    q = streams.start_latest_versions(streams.latest_versions(streams.reading_file_stream(spark, landing)), f"{work}/log", f"{work}/ck")
    q.processAllAvailable()
    q.stop()
    alerts = {r.point_name: r for r in streams.rate_alerts(spark, f"{work}/log").collect()}
    assert set(alerts) == {"B", "ZZ"} and alerts["ZZ"].batch_id == 2
    summary = {r.point_name: r for r in streams.point_summary(spark, f"{work}/log").collect()}
    assert summary["A"].readings == 1 and summary["A"].max_cumulative == 4.0


def _line(batch, line, day, point, date, rate, remark=None):
    return (batch, line, dt.datetime(2024, 2, day), point, date, "1", rate, rate, remark, None)


FIRST = [_line(1, 1, 1, "A", "2024-01-01", "6.0"), _line(1, 2, 1, "B", "2024-01-05", "7.0")]
ORPHAN = [_line(2, 1, 5, "A", "2024-01-01", "4.0"), _line(2, 2, 5, "ZZ", "2024-01-02", "9.0")]
LATER = [_line(3, 1, 6, "A", "2024-01-01", None), _line(3, 2, 6, "C", "2024-01-09", "2.0")]


def test_streams_read_one_file_and_a_folder_alike(spark, tables_small):
    feed = spark.read.parquet(f"{tables_small}/reading_feed.parquet")
    work = tempfile.mkdtemp(prefix="parts-")
    feed.repartition(3).write.parquet(f"{work}/reading_feed.parquet")
    one, many = (jobs.stream_point_summary(spark, folder).collect() for folder in (tables_small, work))
    assert one and sorted(map(tuple, one)) == sorted(map(tuple, many))
