"""Cleaning of delivered point and reading files.

Delivered cells arrive as text.  Cleaning runs in a fixed order: check the
required columns, normalise keys and drop blank ones, drop rows that cannot be
used, parse values leniently (a bad number becomes null, the row stays) and
keep the last row per key in input order.  Each step's counts are collected in
one aggregate over the same rows, so the notes never disagree with the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundwatch.functions import date_of, integer_of, is_missing_token, key_of, normalize_key, number_of, parse_integer, parse_number, parse_obs_date, strip_space
from groundwatch.schemas import INPUT_ORDER, LINEAGE_FIELDS, POINT_FIELDS, READING_FIELDS
from groundwatch.session import checkpoint_root


@dataclass
class Cleaned:
    """A delivered feed tagged row by row, from which cleaned rows and notes derive.

    ``tagged`` holds every delivered row after the row-wise steps, with ``_usable``
    (kept for keep-last) and the flags that count as blank or dropped.  Call
    :meth:`materialize` when both rows and notes are needed: the tagged rows are
    then checkpointed once and both read that copy instead of parsing twice.
    """

    tagged: DataFrame
    keys: list[str]
    order: list
    dataset: str

    @property
    def rows(self) -> DataFrame:
        """The cleaned rows: the last usable row per key in input order."""
        usable = self.tagged.filter("_usable").drop("_blank", "_dropped", "_usable")
        return keep_last(usable, self.keys, self.order)

    @property
    def notes(self) -> DataFrame:
        """One row of counts: input, blank keys, dropped, deduplicated and output rows."""
        counts = self.tagged.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if("_blank").alias("blank_key_rows"),
            F.count_if("_dropped").alias("dropped_rows"),
            F.count_if("_usable").alias("usable_rows"),
        )
        output_rows = self.rows.select(F.count(F.lit(1))).scalar()
        return counts.select(
            F.lit(self.dataset).alias("dataset"),
            "input_rows",
            "blank_key_rows",
            "dropped_rows",
            (F.col("usable_rows") - output_rows).alias("deduped_rows"),
            output_rows.alias("output_rows"),
        )

    def materialize(self) -> "Cleaned":
        """The same cleaning over a reliable checkpoint of the tagged rows."""
        checkpoint_root(self.tagged.sparkSession)
        return Cleaned(self.tagged.checkpoint(), self.keys, self.order, self.dataset)


def with_parsed(feed: DataFrame, parsed: dict[str, tuple[Callable[[Column], Column], str]]) -> DataFrame:
    """``feed`` with columns parsed from text cells: a name to a parser of trimmed text and its cell.

    The values come out of a generator, past which Spark moves no filter.  Otherwise it
    would copy the patterns into every filter and aggregate that uses a parsed value.
    """
    cells = {cell: f"_text_of_{cell}" for _, cell in parsed.values()}
    trimmed = feed.withColumns({text: strip_space(F.col(cell)) for cell, text in cells.items()})
    values = F.struct(*[parse(F.col(cells[cell])).alias(name) for name, (parse, cell) in parsed.items()])
    others = [c for c in feed.columns if c not in parsed]
    return trimmed.select(*others, F.inline(F.array(values))).select(*feed.columns, *[c for c in parsed if c not in feed.columns])


def require_columns(df: DataFrame, required: list[str], dataset: str) -> None:
    """Fail, naming the absent columns, when a delivered table lacks required ones."""
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise ValueError(f"{dataset}: missing required columns: {', '.join(absent)}")


def input_order(feed: DataFrame) -> list[str]:
    """What orders a feed's lines: its delivery columns or, for a scanned CSV file, their place in it."""
    return INPUT_ORDER if set(INPUT_ORDER) <= set(feed.columns) else ["input_order"]


def _order(order: list[str] | list[Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def keep_last(df: DataFrame, keys: list[str], order: list[str] | list[Column]) -> DataFrame:
    """Keep the last row per key in input order (greatest ``order``).

    Planned as ``row_number() == 1``, which Spark turns into a window group
    limit: each map task first keeps only its own last row per key, so a hot key
    reaches the shuffle as one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in _order(order)])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def normalize_feed_names(feed: DataFrame, dataset: str) -> DataFrame:
    """One row per distinct raw key cell with its normalised key and row count."""
    return (
        feed.groupBy(F.col("point_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(dataset).alias("dataset"),
            "raw_name",
            normalize_key(F.col("raw_name")).alias("point_name"),
            "rows",
        )
    )


def normalize_point_names(point_feed: DataFrame, reading_feed: DataFrame) -> DataFrame:
    """Raw and normalised point keys of both feeds, with their row counts."""
    return normalize_feed_names(point_feed, "point_feed").unionByName(normalize_feed_names(reading_feed, "reading_feed"))


def coerce_reading_numbers(reading_feed: DataFrame) -> DataFrame:
    """Every delivered reading line with its numeric cells parsed; no row is removed."""
    return reading_feed.select(
        "batch_id",
        "line_no",
        parse_integer(F.col("period")).alias("period"),
        parse_number(F.col("settlement_rate")).alias("settlement_rate"),
        parse_number(F.col("cumulative_settlement")).alias("cumulative_settlement"),
    )


def parse_reading_dates(reading_feed: DataFrame) -> DataFrame:
    """Every delivered reading line with its date cell parsed (null when unreadable)."""
    return reading_feed.select(
        "batch_id",
        "line_no",
        F.col("obs_date").alias("raw_date"),
        parse_obs_date(F.col("obs_date")).alias("obs_date"),
    )


def clean_points(feed: DataFrame, order: list[str] | list[Column] | None = None) -> Cleaned:
    """Clean delivered points; one row per point, the last in input order.

    Steps: require the six point columns; normalise the key and drop blank keys;
    drop rows whose x or y cell is null or a missing token (tested before parsing,
    so 'abc' survives as a null value); parse x, y and elevation; keep the last
    row per point.  ``dropped_rows`` counts blank keys plus missing coordinates.
    Columns other than the six (and the input order) are carried along.
    """
    require_columns(feed, POINT_FIELDS, "points")
    marked = feed.withColumn("_no_coord", is_missing_token(F.col("x_coord")) | is_missing_token(F.col("y_coord")))
    numbers = {c: (number_of, c) for c in ("x_coord", "y_coord", "h_initial")}
    blank, no_coord = F.col("point_name").isNull(), F.col("_no_coord")
    tagged = (
        with_parsed(marked, {"point_name": (key_of, "point_name")} | numbers)
        .withColumns({"_blank": blank, "_dropped": blank | no_coord, "_usable": ~blank & ~no_coord})
        .drop("_no_coord")
    )
    return Cleaned(tagged, ["point_name"], order or input_order(feed), "point_feed")


def prepare_readings(feed: DataFrame) -> DataFrame:
    """Row-wise part of reading cleaning: normalised key, parsed date and numbers.

    Adds ``_blank`` (null key), ``_bad_date`` (non-blank row whose date does not
    parse) and ``_usable`` (neither).  Nothing is removed, so it also serves
    streaming and profiling.
    """
    require_columns(feed, READING_FIELDS, "observations")
    parsers = {"point_name": key_of, "obs_date": date_of, "period": integer_of, "settlement_rate": number_of, "cumulative_settlement": number_of}
    blank, undated = F.col("point_name").isNull(), F.col("obs_date").isNull()
    return with_parsed(feed, {c: (parse, c) for c, parse in parsers.items()}).withColumns(
        {"_blank": blank, "_bad_date": ~blank & undated, "_usable": ~blank & ~undated}
    )


def clean_observations(feed: DataFrame, order: list[str] | list[Column] | None = None, within: list[str] | None = None) -> Cleaned:
    """Clean delivered readings; one row per (point_name, obs_date), the last in input order.

    Steps: require the six reading columns; normalise the key and drop blank keys
    (``blank_key_rows``); parse the date and drop failures (``dropped_rows``);
    parse period, rate and cumulative, keeping the row; keep the last row per
    point and date (``deduped_rows``).  ``remark`` stays as delivered; extra and
    lineage columns are carried along.  ``within`` adds grouping columns, such as
    ``batch_id`` to clean each delivered file on its own.
    """
    tagged = prepare_readings(feed).withColumnRenamed("_bad_date", "_dropped")
    return Cleaned(tagged, list(within or []) + ["point_name", "obs_date"], order or input_order(feed), "reading_feed")


def cleaning_notes(point_feed: DataFrame, reading_feed: DataFrame) -> DataFrame:
    """What cleaning did to each feed: rows in, blank keys, dropped, deduplicated, out."""
    return clean_points(point_feed).materialize().notes.unionByName(clean_observations(reading_feed).materialize().notes)


def schema_check(feed_columns: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """Status of every column of each feed against the columns its load requires.

    ``feed_columns`` maps a feed name to its column names.  Status is 'present',
    'absent', 'lineage' or 'extra'.  A load proceeds only without 'absent' rows.
    """
    required = {"point_feed": POINT_FIELDS, "reading_feed": READING_FIELDS}
    out = []
    for dataset, columns in feed_columns.items():
        need = required[dataset]
        for c in columns:
            if c in LINEAGE_FIELDS:
                out.append((dataset, c, "lineage"))
            elif c in need:
                out.append((dataset, c, "present"))
            else:
                out.append((dataset, c, "extra"))
        out.extend((dataset, c, "absent") for c in need if c not in columns)
    return out
