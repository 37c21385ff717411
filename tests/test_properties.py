"""Properties: results ignore partitioning, cleaning is idempotent, parsing matches its definition."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from groundwatch.functions import parse_number
from groundwatch.operators import cleaning
from groundwatch.sources.tables import read_table

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHITE = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def _reference_number(cell):
    if cell is None:
        return None
    text = cell.strip(WHITE)
    if not DECIMAL.fullmatch(text):
        return None
    return float(text)


cells = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t　]?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ 　]?\Z"),
    st.sampled_from(["NA", "nan", "NaN", "abc", "—", "", "1.5d", "inf", "1,5", "1e", ".", "-.5", "5."]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(cells, min_size=1, max_size=40))
def test_parse_number_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.v for r in df.select(parse_number(F.col("c")).alias("v")).collect()]
    assert got == [_reference_number(v) for v in values]


def test_cleaning_ignores_partitioning(spark, tables_odd):
    feed = read_table(spark, tables_odd, "reading_feed")
    cols = ["point_name", "obs_date", "period", "settlement_rate", "cumulative_settlement", "remark"]
    one = cleaning.clean_observations(feed.coalesce(1)).rows.select(*cols)
    many = cleaning.clean_observations(feed.repartition(13)).rows.select(*cols)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_cleaning_is_idempotent(spark, tables_odd):
    feed = read_table(spark, tables_odd, "reading_feed")
    cleaned = cleaning.clean_observations(feed).rows
    again_input = cleaned.select(
        "batch_id", "line_no", "received_at",
        *[F.col(c).cast("string").alias(c) for c in ["point_name", "obs_date", "period", "settlement_rate", "cumulative_settlement", "remark"]],
        "instrument",
    )
    again = cleaning.clean_observations(again_input).rows
    cols = ["point_name", "obs_date", "period", "settlement_rate", "cumulative_settlement", "remark"]
    assert sorted(map(tuple, cleaned.select(*cols).collect()), key=str) == sorted(map(tuple, again.select(*cols).collect()), key=str)
