"""Checks along each point's reading series (windows partitioned by point, ordered by date).

A point's series is bounded by the calendar (at most one stored reading per
point and day), so one window partition never holds more than a few thousand
rows however large the table grows.  Sums run on exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundwatch.functions import exact, round2, round_half_up
from groundwatch.operators.risk import risk_level_column

# Readings that a forecast needs at least.
MIN_FITTED = 3


def _by_date():
    # Stored ids break ties between readings of the same point and date.
    return Window.partitionBy("point_name").orderBy("obs_date", "id")


def _up_to_row():
    return _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _named(history: DataFrame) -> DataFrame:
    return history.filter(F.col("point_name").isNotNull())


def rebuild_cumulative(history: DataFrame, floor_mm: float = 0.1) -> DataFrame:
    """Period numbers and cumulative settlement rebuilt from stored rates floored at ``floor_mm``.

    A null rate stays null and adds nothing; both values are rounded to 2
    decimals after the exact decimal sum.
    """
    rate = exact(F.col("settlement_rate"))
    floored = F.when(rate < F.lit(floor_mm), F.lit(floor_mm).cast("decimal(28,10)")).otherwise(rate)
    return (
        _named(history)
        .select("point_name", "obs_date", "id", floored.alias("_rate"))
        .select(
            "point_name",
            "obs_date",
            F.row_number().over(_by_date()).cast("int").alias("period"),
            round_half_up(F.col("_rate"), 2).alias("settlement_rate"),
            round_half_up(F.sum("_rate").over(_up_to_row()), 2).alias("cumulative_settlement"),
        )
    )


def cumulative_drift(history: DataFrame) -> DataFrame:
    """Stored cumulative against the running sum of stored rates (null rates count as 0)."""
    rate = F.coalesce(exact(F.col("settlement_rate")), F.lit(0).cast("decimal(28,10)"))
    return (
        _named(history)
        .select("point_name", "obs_date", "cumulative_settlement", F.sum(rate).over(_up_to_row()).alias("_sum"))
        .select(
            "point_name",
            "obs_date",
            "cumulative_settlement",
            F.col("_sum").cast("double").alias("rate_sum"),
            (exact(F.col("cumulative_settlement")) - F.col("_sum")).cast("double").alias("drift"),
        )
    )


def settlement_rebounds(history: DataFrame) -> DataFrame:
    """Readings whose cumulative falls strictly below the previous non-null reading's."""
    valued = _named(history).filter(F.col("cumulative_settlement").isNotNull() & ~F.isnan("cumulative_settlement"))
    prev = valued.select(
        "point_name",
        "obs_date",
        "cumulative_settlement",
        F.lag("obs_date").over(_by_date()).alias("previous_date"),
        F.lag("cumulative_settlement").over(_by_date()).alias("previous_cumulative"),
    )
    return prev.filter(F.col("cumulative_settlement") < F.col("previous_cumulative")).select(
        "point_name",
        "obs_date",
        "previous_date",
        "previous_cumulative",
        "cumulative_settlement",
        (exact(F.col("previous_cumulative")) - exact(F.col("cumulative_settlement"))).cast("double").alias("drop_mm"),
    )


def period_continuity(history: DataFrame) -> DataFrame:
    """Readings whose period is null or not their position (1, 2, 3, ...) in date order."""
    numbered = _named(history).select(
        "point_name", "obs_date", "period", F.row_number().over(_by_date()).cast("int").alias("expected_period")
    )
    return numbered.filter(F.col("period").isNull() | (F.col("period") != F.col("expected_period")))


def reading_gaps(history: DataFrame, max_gap_days: int = 45) -> DataFrame:
    """Consecutive reading dates of a point more than ``max_gap_days`` apart."""
    dated = _named(history).filter(F.col("obs_date").isNotNull()).select(
        "point_name", F.col("obs_date").alias("gap_end"), F.lag("obs_date").over(_by_date()).alias("gap_start")
    )
    return (
        dated.filter(F.col("gap_start").isNotNull())
        .select("point_name", "gap_start", "gap_end", F.datediff("gap_end", "gap_start").cast("int").alias("gap_days"))
        .filter(F.col("gap_days") > F.lit(int(max_gap_days)))
    )


def settlement_forecast(points: DataFrame, history: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Each stored point's settlement ``horizon_days`` after its last reading, from its slowing curve.

    Settlement since the first reading follows s = t / (a + b t), t in days: fast at
    first, towards a final 1 / b.  As t / s = a + b t is a straight line, least squares
    needs only sums.  Readings at or below the first one have no such form and are not
    fitted.  A curve that would speed up (b < 0) is taken as a straight one.  Fewer than
    ``MIN_FITTED`` fitted readings give no forecast; points without values stay.
    """
    valued = _named(history).filter(F.col("cumulative_settlement").isNotNull() & ~F.isnan("cumulative_settlement"))
    day = F.unix_date("obs_date")
    # The same reading first and last however rows are dealt: by date, then id.
    place = day.cast("decimal(10,0)") * F.lit(Decimal(10) ** 19) + F.col("id")
    ends = valued.groupBy("point_name").agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.min_by("cumulative_settlement", place).alias("start_mm"),
        F.max_by("cumulative_settlement", place).alias("latest_mm"),
    )
    t = (day - F.col("first_day")).cast("double")
    s = (exact(F.col("cumulative_settlement")) - exact(F.col("start_mm"))).cast("double")
    later = valued.select("point_name", "obs_date", "cumulative_settlement").join(ends.select("point_name", "first_day", "start_mm"), "point_name")
    fitted = later.select("point_name", t.alias("t"), s.alias("s")).filter("t > 0 and s > 0").withColumn("y", F.col("t") / F.col("s"))
    lines = fitted.groupBy("point_name").agg(
        F.count(F.lit(1)).alias("fitted_readings"), F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept"), F.avg("y").alias("mean")
    )
    horizon = (F.col("last_day") - F.col("first_day") + F.lit(int(horizon_days))).cast("double")
    bends = F.col("slope") >= 0
    rate = F.when(bends, F.col("intercept") + F.col("slope") * horizon).otherwise(F.col("mean"))
    forecast = F.when(F.col("fitted_readings") >= MIN_FITTED, F.col("start_mm") + F.try_divide(horizon, rate))
    rows = points.select("point_name").join(ends, "point_name", "left").join(lines, "point_name", "left").withColumn("forecast_mm", forecast)
    level = F.when(F.col("forecast_mm").isNotNull(), risk_level_column(round2(F.col("forecast_mm"))))
    return rows.select("point_name", "latest_mm", F.coalesce("fitted_readings", F.lit(0)).cast("bigint").alias("fitted_readings"), "forecast_mm", level.alias("forecast_level"))
