"""The streaming jobs end in the same rows as their batch definitions over the whole feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from groundwatch.operators import cleaning
from groundwatch.plans import jobs
from groundwatch.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streams_equal_batch(spark, scale):
    from conftest import data_root

    tables = f"{data_root()}/{scale}"
    rows = cleaning.clean_observations(read_table(spark, tables, "reading_feed")).rows
    alerts = rows.filter("settlement_rate >= 5").select(
        "point_name", "obs_date", "settlement_rate", "cumulative_settlement", "batch_id", "received_at"
    )
    assert sorted(map(tuple, jobs.stream_rate_alerts(spark, tables).collect()), key=str) == sorted(map(tuple, alerts.collect()), key=str)
    summary = rows.groupBy("point_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("obs_date").alias("last_obs_date"),
        F.max_by("cumulative_settlement", "obs_date").alias("last_cumulative"),
        F.max("cumulative_settlement").alias("max_cumulative"),
    )
    got = jobs.stream_point_summary(spark, tables).select(*summary.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, summary.collect()), key=str)
