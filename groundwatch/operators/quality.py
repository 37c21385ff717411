"""Data-quality profiles, the load quality report and the stored-table rules.

Profiles are single aggregates: every column's missing count, and the row and
distinct-key counts, come out of one pass with map-side partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundwatch.functions import date_of, integer_of, is_missing_token, key_of, number_of, safe_rate
from groundwatch.operators.cleaning import with_parsed
from groundwatch.schemas import MAX_CHAINAGE, MAX_POINT_NAME, MAX_POINT_TYPE, MAX_REMARK


def missing_cell(df: DataFrame, column: str, tokens: bool = False) -> Column:
    """True when a cell is missing: null, a NaN double, or (with ``tokens``) an exact missing token."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if tokens and isinstance(dtype, T.StringType):
        return is_missing_token(c)
    return c.isNull()


def missing_profile(df: DataFrame, table_name: str, tokens: bool = False) -> DataFrame:
    """One row per column: the table's row count and the column's missing count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing_cell(df, c, tokens)).alias(f"_m{i}") for i, c in enumerate(df.columns)],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(df.columns)])
    return counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(pairs)).select(
        "table_name", "column_name", "rows", F.col("missing").cast("bigint").alias("missing")
    )


def duplicate_profile(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Two rows: duplicates by business key and by whole row, with their rate.

    Distinct values are counted over structs, so a null inside a key is a value
    like any other (nulls equal each other) and arrays compare element by element.

    Whole rows can be wide, such as a road with thousands of vertices.  So only a hash
    of each row is shuffled first, and the rows themselves where hashes meet.
    """
    hashed = df.select(F.struct(*df.columns).alias("_row"), F.xxhash64(*df.columns).alias("_hash"))
    meeting = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash")
    alike = hashed.join(meeting, "_hash", "left_semi").groupBy("_row").agg((F.count(F.lit(1)) - 1).alias("_again"))
    again = alike.select(F.coalesce(F.sum("_again"), F.lit(0))).scalar()
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*key)).alias("_by_key")).withColumn("_by_row", F.col("rows") - again)
    pairs = F.array(
        F.struct(F.array(*[F.lit(c) for c in key]).cast("array<string>").alias("key_columns"), F.col("_by_key").alias("_d")),
        F.struct(F.array().cast("array<string>").alias("key_columns"), F.col("_by_row").alias("_d")),
    )
    return counts.select(F.lit(table_name).alias("table_name"), "rows", F.inline(pairs)).select(
        "table_name",
        "key_columns",
        "rows",
        (F.col("rows") - F.col("_d")).alias("duplicate_rows"),
        safe_rate(F.col("rows") - F.col("_d"), F.col("rows")).alias("duplicate_rate"),
    )


def quality_report(
    df: DataFrame,
    dataset: str,
    generated_at: str,
    input_path: str | None,
    primary_key: list[str] | None = None,
    notes: DataFrame | None = None,
    tokens: bool = False,
) -> DataFrame:
    """The one-row quality report of a table: rows, duplicates, missing cells and rates.

    ``missing_rate`` = missing cells / (rows x columns) and ``duplicate_rate`` =
    duplicates / rows, both 0.0 on empty input.  ``notes`` (a one-row frame of
    cleaning counters) is attached as a struct when given.
    """
    columns = df.columns
    key = primary_key or []
    missing = [F.count_if(missing_cell(df, c, tokens)).alias(f"_m{i}") for i, c in enumerate(columns)]
    base = df.agg(F.count(F.lit(1)).alias("_rows"), *missing)
    distinct = df.select(*(key or columns)).distinct().select(F.count(F.lit(1))).scalar()
    cells = reduce(lambda a, b: a + b, [F.col(f"_m{i}") for i in range(len(columns))], F.lit(0).cast("bigint"))
    total_cells = F.col("_rows") * F.lit(max(len(columns), 1))
    fields = [
        F.lit(dataset).alias("dataset"),
        F.lit(generated_at).alias("generated_at"),
        F.lit(input_path).cast("string").alias("input_path"),
        F.array(*[F.lit(k) for k in key]).cast("array<string>").alias("primary_key"),
        F.struct(
            F.col("_rows").alias("total_rows"),
            (F.col("_rows") - distinct).alias("duplicate_rows"),
            cells.cast("bigint").alias("missing_cells"),
            safe_rate(cells, total_cells).alias("missing_rate"),
            safe_rate(F.col("_rows") - distinct, F.col("_rows")).alias("duplicate_rate"),
        ).alias("metrics"),
        F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.col(f"_m{i}").cast("bigint"))]).alias(
            "column_missing"
        ),
    ]
    report = base.select(*fields)
    if notes is not None:
        note_struct = notes.select(F.struct(*[F.col(c) for c in notes.columns]).alias("notes"))
        report = report.withColumn("notes", note_struct.select("notes").scalar())
    return report


def _row_rules(df: DataFrame, keys: list[str], rules: list[tuple[str, Column, Column]]) -> DataFrame:
    """One row per (row, broken rule) from per-row rule tests, in a single pass over ``df``."""
    broken = F.filter(
        F.array(*[F.when(test, F.struct(F.lit(name).alias("rule"), value.cast("string").alias("value"))) for name, test, value in rules]),
        lambda x: x.isNotNull(),
    )
    return df.select(*keys, F.explode(broken).alias("_v")).select(*keys, "_v.rule", "_v.value")


def _repeated(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """One 'unique' violation per key value that occurs more than once (null keys excluded)."""
    named = df.filter(F.col(keys[0]).isNotNull())
    return (
        named.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1")
        .select(*keys, F.lit("unique").alias("rule"), value.alias("value"))
    )


def point_constraint_violations(points: DataFrame) -> DataFrame:
    """Cleaned points breaking the stored point table's rules; any row rejects the load.

    Per-row rules (null name, lengths in characters) come from one pass; the
    uniqueness rule is a grouped count on the name.
    """
    name = F.col("point_name")
    rules = [
        ("not_null", name.isNull(), F.lit(None)),
        ("length_point_name", F.char_length(name) > MAX_POINT_NAME, name),
        ("length_chainage", F.char_length("chainage") > MAX_CHAINAGE, F.col("chainage")),
        ("length_point_type", F.char_length("point_type") > MAX_POINT_TYPE, F.col("point_type")),
    ]
    return _row_rules(points, ["point_name"], rules).unionByName(_repeated(points, ["point_name"], name))


def reading_constraint_violations(readings: DataFrame) -> DataFrame:
    """Cleaned readings breaking the stored history table's rules; any row rejects the batch."""
    name, date = F.col("point_name"), F.col("obs_date")
    rules = [
        ("not_null", date.isNull(), F.lit(None)),
        ("length_point_name", F.char_length(name) > MAX_POINT_NAME, name),
        ("length_remark", F.char_length("remark") > MAX_REMARK, F.col("remark")),
    ]
    keys = ["point_name", "obs_date"]
    repeated = _repeated(readings, keys, F.concat_ws(" ", name, date.cast("string")))
    return _row_rules(readings, keys, rules).unionByName(repeated)


def orphans(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Readings whose non-null point name matches no stored point exactly."""
    names = points.select("point_name").filter(F.col("point_name").isNotNull())
    return readings.filter(F.col("point_name").isNotNull()).join(names, "point_name", "left_anti")


def rejected_files(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Delivered files that break a reading-load rule, from rows that are cleaned file by file.

    Output: ``batch_id``, the ``rules`` broken (a name over 20 characters, a remark over
    50, or a name that is no stored point) and ``rows_broken``.
    """
    rules = [
        readings.filter(F.char_length("point_name") > MAX_POINT_NAME).select("batch_id", F.lit("length_point_name").alias("rule")),
        readings.filter(F.char_length("remark") > MAX_REMARK).select("batch_id", F.lit("length_remark").alias("rule")),
        orphans(readings.select("batch_id", "point_name"), points).select("batch_id", F.lit("orphan").alias("rule")),
    ]
    broken = reduce(DataFrame.unionByName, rules)
    return broken.groupBy("batch_id").agg(F.array_sort(F.collect_set("rule")).alias("rules"), F.count(F.lit(1)).alias("rows_broken"))


def file_quality_reports(tagged: DataFrame, rows: DataFrame, columns: list[str], dataset: str, generated_at: str) -> DataFrame:
    """One quality report for each delivered file, in the form of :func:`quality_report`.

    ``tagged`` holds every delivered row with the flags of cleaning, ``rows`` the cleaned
    ones; both have ``batch_id``.  Cleaning keeps one row per key, so no file has duplicates.
    """
    notes = tagged.groupBy("batch_id").agg(F.count_if("_blank").alias("blank"), F.count_if("_dropped").alias("dropped"), F.count_if("_usable").alias("usable"))
    missing = [F.count_if(missing_cell(rows, c)).alias(f"_m{i}") for i, c in enumerate(columns)]
    files = notes.join(rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_rows"), *missing), "batch_id", "left").fillna(0)
    cells = reduce(Column.__add__, [F.col(f"_m{i}") for i in range(len(columns))])
    metrics = F.struct(
        F.col("_rows").alias("total_rows"),
        F.lit(0).cast("bigint").alias("duplicate_rows"),
        cells.alias("missing_cells"),
        safe_rate(cells, F.col("_rows") * len(columns)).alias("missing_rate"),
        F.lit(0.0).alias("duplicate_rate"),
    )
    return files.select(
        "batch_id",
        F.lit(dataset).alias("dataset"),
        F.lit(generated_at).alias("generated_at"),
        metrics.alias("metrics"),
        F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.col(f"_m{i}"))]).alias("column_missing"),
        F.struct(F.col("dropped").alias("dropped_rows"), (F.col("usable") - F.col("_rows")).alias("deduped_rows"), F.col("blank").alias("blank_key_rows")).alias("notes"),
    )


def orphan_observations(history: DataFrame, batch: DataFrame, points: DataFrame) -> DataFrame:
    """Orphan readings of the stored history ('history') and of a cleaned batch ('batch')."""
    cols = ["point_name", "obs_date", "cumulative_settlement"]
    hist = orphans(history.select(*cols), points).select(F.lit("history").alias("dataset"), *cols)
    new = orphans(batch.select(*cols), points).select(F.lit("batch").alias("dataset"), *cols)
    return hist.unionByName(new)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as (table_name, row_count)."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def delivery_lateness(reading_feed: DataFrame) -> DataFrame:
    """Per delivered file: usable rows, their date range and whole days late on arrival."""
    rows = reading_feed.select("batch_id", "received_at", "point_name", "obs_date")
    rows = with_parsed(rows, {"point_name": (key_of, "point_name"), "obs_date": (date_of, "obs_date")})
    date = F.col("obs_date")
    usable = F.col("point_name").isNotNull() & date.isNotNull()
    per_file = rows.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.count_if(usable).alias("rows"),
        F.min(F.when(usable, date)).alias("min_obs_date"),
        F.max(F.when(usable, date)).alias("max_obs_date"),
    )
    return per_file.withColumn(
        "max_lateness_days", F.datediff(F.to_date("received_at"), F.col("min_obs_date")).cast("int")
    )


def batch_quality(reading_feed: DataFrame) -> DataFrame:
    """Per delivered file: rows, blank keys, unreadable dates, unparseable numbers, duplicate keys."""
    numbers = {"period": integer_of, "settlement_rate": number_of, "cumulative_settlement": number_of}
    columns = {"_key": (key_of, "point_name"), "_date": (date_of, "obs_date")} | {f"_{c}": (parse, c) for c, parse in numbers.items()}
    bad = [(~is_missing_token(F.col(c)) & F.col(f"_{c}").isNull()).cast("int") for c in numbers]
    rows = with_parsed(reading_feed.select("batch_id", "received_at", "point_name", "obs_date", *numbers), columns)
    rows = rows.select("batch_id", "received_at", "_key", "_date", reduce(Column.__add__, bad).alias("_bad"))
    per_file = rows.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_key").isNull()).alias("blank_key_rows"),
        F.count_if(F.col("_date").isNull()).alias("bad_date_rows"),
        F.sum("_bad").cast("bigint").alias("bad_number_cells"),
    )
    # Rows beyond the first per key within a file, from per-(file, key) counts.
    dups = (
        rows.filter(F.col("_key").isNotNull() & F.col("_date").isNotNull())
        .groupBy("batch_id", "_key", "_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("batch_id")
        .agg(F.sum(F.col("_n") - 1).alias("duplicate_rows"))
    )
    return per_file.join(dups, "batch_id", "left").select(
        "batch_id",
        "received_at",
        "total_rows",
        "blank_key_rows",
        "bad_date_rows",
        "bad_number_cells",
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )
