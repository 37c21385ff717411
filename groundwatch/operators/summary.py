"""Per-point settlement summaries, rankings and the data behind the charts.

Readings are aggregated per point *before* the join to points (point names are
unique among points), so the join sees one row per point on each side and the
aggregation gets map-side partial combining however hot a point is.  Averages
and rounding run on exact decimals: stored values carry at most two decimals,
and results round half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundwatch.functions import exact, exact_mean, one_decimal_label, round2, round_half_up, safe_rate
from groundwatch.operators.ordering import with_position

POINT_COLUMNS = ["point_name", "chainage", "x_coord", "y_coord"]
READING_COLUMNS = ["obs_date", "period", "settlement_rate", "cumulative_settlement", "remark"]


def point_observations(points: DataFrame, history: DataFrame) -> DataFrame:
    """Every point with each of its readings; a point without readings gives one null row.

    Written as an inner join plus the points without readings rather than a left
    join: adaptive execution can split a hot point's readings across tasks in an
    inner join, and the points without readings come from an anti join against
    the distinct names read (one row per point).
    """
    readings = history.filter(F.col("point_name").isNotNull()).select("point_name", *READING_COLUMNS)
    pts = points.select(*POINT_COLUMNS)
    matched = pts.join(readings, "point_name")
    read_names = readings.select("point_name").distinct()
    unread = pts.join(read_names, "point_name", "left_anti").select(
        *POINT_COLUMNS, *[F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in READING_COLUMNS]
    )
    return matched.unionByName(unread)


def _reading_stats(history: DataFrame, final_rule: str) -> DataFrame:
    value = F.col("cumulative_settlement")
    aggs = [
        F.count(F.lit(1)).alias("obs_count"),
        exact_mean(value).alias("avg_settlement"),
        round_half_up(F.max(exact(value)), 2).alias("max_settlement"),
    ]
    if final_rule == "min":
        aggs.append(round_half_up(F.min(exact(value)), 2).alias("final_settlement"))
    elif final_rule == "latest":
        # The value of the reading with the greatest (date, id), even if null.  Both in one
        # number, since an aggregate that orders by a struct has to sort the whole history.
        latest = F.unix_date("obs_date").cast("decimal(10,0)") * F.lit(Decimal(10) ** 19) + F.col("id")
        aggs.append(round2(F.max_by(value, latest)).alias("final_settlement"))
    else:
        raise ValueError("final_rule must be 'min' or 'latest'")
    return history.filter(F.col("point_name").isNotNull()).groupBy("point_name").agg(*aggs)


def point_stats(points: DataFrame, history: DataFrame, final_rule: str = "min") -> DataFrame:
    """One row per point: count, average, maximum and final cumulative settlement.

    ``final_rule='min'`` takes the minimum (the report's definition, which on a
    rising series is the first reading); ``'latest'`` takes the latest reading.
    Points without readings get ``obs_count`` 0 and null measures.
    """
    stats = _reading_stats(history, final_rule)
    return points.select("point_name", "chainage").join(stats, "point_name", "left").select(
        "point_name",
        "chainage",
        F.coalesce(F.col("obs_count"), F.lit(0)).cast("bigint").alias("obs_count"),
        "avg_settlement",
        "max_settlement",
        "final_settlement",
    )


def settlement_summary(points: DataFrame, history: DataFrame) -> DataFrame:
    """The monitoring summary: final settlement is the minimum; worst (and unobserved) first."""
    return point_stats(points, history, "min").orderBy(F.col("max_settlement").desc_nulls_first(), "point_name")


def point_summary(points: DataFrame, history: DataFrame, limit_points: int | None = None) -> DataFrame:
    """The export summary: final settlement is the latest reading; ordered by name.

    ``limit_points`` keeps the first that many points by name; None or 0 keeps all.
    """
    out = point_stats(points, history, "latest").orderBy("point_name")
    if limit_points:
        out = out.limit(int(limit_points))
    return out


def latest_observation(history: DataFrame) -> DataFrame:
    """Each point's reading with the greatest date, values as stored (nulls stay)."""
    w = Window.partitionBy("point_name").orderBy(F.col("obs_date").desc(), F.col("id").desc())
    return (
        history.filter(F.col("point_name").isNotNull())
        .select("point_name", "id", *READING_COLUMNS)
        .withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .drop("_rank", "id")
    )


def settlement_trend(history: DataFrame, point_name: str = "GNSS-01") -> DataFrame:
    """One point's readings by date (exact name match); no trend is fitted."""
    return (
        history.filter(F.col("point_name") == F.lit(point_name))
        .orderBy("obs_date", "id")
        .select("obs_date", "cumulative_settlement", "settlement_rate")
    )


def top_settlement(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k points with the greatest maximum (nulls skipped), ranked 1..k; ties by name."""
    top = summary.filter(F.col("max_settlement").isNotNull()).orderBy(F.col("max_settlement").desc(), "point_name").limit(k)
    w = Window.orderBy(F.col("max_settlement").desc(), "point_name")
    # At most k rows remain, so this window is over a bounded set.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "point_name",
        "chainage",
        "max_settlement",
        "avg_settlement",
        "final_settlement",
        "obs_count",
    )


def settlement_histogram(summary: DataFrame, bins: int = 10) -> DataFrame:
    """Points per equal-width bin of their maximum settlement (two-decimal values).

    Bins are half-open except the last, empty bins are kept, and all-equal
    values use [v - 0.5, v + 0.5].  Membership is decided in integer hundredths.
    """
    spark = summary.sparkSession
    cents = summary.filter(F.col("max_settlement").isNotNull()).select(
        F.round(exact(F.col("max_settlement")) * 100).cast("bigint").alias("c")
    )
    stats = cents.agg(F.min("c").alias("lo"), F.max("c").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo_c = F.when(F.col("lo") == F.col("hi"), F.col("lo") - 50).otherwise(F.col("lo"))
    hi_c = F.when(F.col("lo") == F.col("hi"), F.col("hi") + 50).otherwise(F.col("hi"))
    bounds = stats.filter(F.col("n") > 0).select(lo_c.alias("lo_c"), hi_c.alias("hi_c"))
    lo_s = bounds.select("lo_c").scalar()
    hi_s = bounds.select("hi_c").scalar()
    span = hi_s - lo_s
    counts = cents.select(
        F.least(F.floor((F.col("c") - lo_s) * F.lit(bins) / span), F.lit(bins - 1)).cast("int").alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("points"))
    lo = lo_s.cast("double") / F.lit(100.0)
    hi = hi_s.cast("double") / F.lit(100.0)
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin")).filter(lo_s.isNotNull())
    return (
        edges.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * (hi - lo) / F.lit(float(bins))).alias("lower"),
            (lo + (F.col("bin") + 1) * (hi - lo) / F.lit(float(bins))).alias("upper"),
            F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
        )
        .orderBy("bin")
    )


def settlement_distribution(summary: DataFrame, band=(35.0, 42.0), above: float = 45.0) -> DataFrame:
    """Count, mean, extremes and range of per-point maxima, with two band counts and shares."""
    v = exact(F.col("max_settlement"))
    values = summary.filter(F.col("max_settlement").isNotNull())
    return values.agg(
        F.count(F.lit(1)).alias("points"),
        round_half_up(F.avg(v), 2).alias("mean_max"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        F.count_if((v >= F.lit(band[0])) & (v <= F.lit(band[1]))).alias("band_35_42"),
        F.count_if(v > F.lit(above)).alias("above_45"),
    ).select(
        "points",
        "mean_max",
        F.col("_min").cast("double").alias("min_max"),
        F.col("_max").cast("double").alias("max_max"),
        (F.col("_max") - F.col("_min")).cast("double").alias("range_mm"),
        "band_35_42",
        F.when(F.col("points") > 0, safe_rate(F.col("band_35_42"), F.col("points"))).alias("share_35_42"),
        "above_45",
        F.when(F.col("points") > 0, safe_rate(F.col("above_45"), F.col("points"))).alias("share_above_45"),
    )


def settlement_ranking(summary: DataFrame) -> DataFrame:
    """Every point in ascending maximum order (nulls last, then name) with a 0-based position."""
    ordered = summary.select("point_name", "max_settlement")
    ranked = with_position(ordered, [F.col("max_settlement").asc_nulls_last(), F.col("point_name").asc()], "position")
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "point_name",
        "max_settlement",
        one_decimal_label(F.col("max_settlement")).alias("label"),
    )


def settlement_curves(points: DataFrame, history: DataFrame, n: int = 6) -> DataFrame:
    """Dated cumulative series of the first n points by name, with chart titles and labels."""
    chosen = points.select("point_name", "chainage").orderBy("point_name").limit(n)
    series = history.join(F.broadcast(chosen), "point_name")
    w = Window.partitionBy("point_name")
    return series.select(
        "point_name",
        F.concat(F.col("point_name"), F.lit(" ("), F.coalesce(F.col("chainage"), F.lit("None")), F.lit(")")).alias("title"),
        "obs_date",
        F.date_format("obs_date", "yyyy-MM").alias("month_label"),
        "cumulative_settlement",
        F.max_by(F.col("cumulative_settlement"), F.struct("obs_date", "id")).over(w).alias("final_settlement"),
    ).orderBy("point_name", "obs_date")


def settlement_quantiles(history: DataFrame, probabilities=(0.5, 0.9, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of all stored cumulative values (one mergeable sketch per task)."""
    spark = history.sparkSession
    values = history.select(F.col("cumulative_settlement").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    probs = [float(p) for p in probabilities]
    sketch = values.agg(F.percentile_approx("v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("qs"))
    qs = sketch.select("qs").scalar()
    grid = spark.createDataFrame([(i, p) for i, p in enumerate(probs)], "i int, q double")
    return grid.select("q", F.element_at(qs, F.col("i") + 1).alias("value")).orderBy("q")


def monthly_active_points(history: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct points read per calendar month, in one scan.

    Each task keeps a sketch of 2 ** ``precision`` registers per month, and the
    sketches are merged: exact for some hundreds of points, within 1% or so beyond.
    """
    named = history.filter(F.col("point_name").isNotNull() & F.col("obs_date").isNotNull()).select(
        F.date_format("obs_date", "yyyy-MM").alias("month"), "point_name"
    )
    sketches = named.groupBy("month").agg(F.hll_sketch_agg("point_name", precision).alias("_names"))
    return sketches.select("month", F.hll_sketch_estimate("_names").alias("active_points")).orderBy("month")


def settlement_velocity(history: DataFrame, min_readings: int = 2) -> DataFrame:
    """Fitted settlement rate per point: least-squares slope of cumulative settlement over time.

    ``slope_mm_per_day`` is the slope of cumulative settlement against the
    reading date in days, over the point's readings with a value; ``r2`` says
    how straight the series is.  Both are null below ``min_readings`` readings
    or when all readings share one date.  One grouped aggregate with partial
    merging (Spark's regression aggregates), so a long series never meets in one task.
    """
    days = F.datediff(F.col("obs_date"), F.lit("1970-01-01").cast("date")).cast("double")
    valued = history.filter(
        F.col("point_name").isNotNull() & F.col("obs_date").isNotNull() & F.col("cumulative_settlement").isNotNull()
        & ~F.isnan("cumulative_settlement")
    ).select("point_name", days.alias("_d"), F.col("cumulative_settlement").alias("_v"), "obs_date")
    fitted = valued.groupBy("point_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.regr_slope("_v", "_d").alias("_slope"),
        F.regr_r2("_v", "_d").alias("_r2"),
    )
    enough = F.col("readings") >= F.lit(min_readings)
    return fitted.select(
        "point_name",
        "readings",
        "first_date",
        "last_date",
        F.when(enough, F.col("_slope")).alias("slope_mm_per_day"),
        F.when(enough, F.col("_r2")).alias("r2"),
    )
