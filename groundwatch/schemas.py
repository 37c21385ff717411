"""Table names, column lists and Spark schemas of the stored and delivered tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored tables (current state) and delivered feeds, by table name.
POINTS = "monitor_points"
HISTORY = "settlement_history"
POINT_FEED = "point_feed"
READING_FEED = "reading_feed"
ROADS = "road_network"

# The six point columns a point load requires, in file order.
POINT_FIELDS = ["point_name", "chainage", "x_coord", "y_coord", "h_initial", "point_type"]
# The six reading columns a reading load requires, in file order.
READING_FIELDS = [
    "point_name",
    "obs_date",
    "period",
    "settlement_rate",
    "cumulative_settlement",
    "remark",
]
# Columns a delivery adds to every line: which file, which line, when it arrived.
LINEAGE_FIELDS = ["batch_id", "line_no", "received_at"]
# Delivered reading files carry this column beyond the six reading fields.
READING_EXTRA = "instrument"

# Order in which delivered lines were written: later files supersede earlier ones.
INPUT_ORDER = ["received_at", "batch_id", "line_no"]

# Stored-table rules (column width limits of the point and history tables).
MAX_POINT_NAME = 20
MAX_CHAINAGE = 10
MAX_POINT_TYPE = 20
MAX_REMARK = 50

# Text cells that a CSV reader treats as missing, matched exactly.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Remark labels: normal, needs attention.
REMARK_NORMAL = "正常"
REMARK_ATTENTION = "需关注"
# Point type of a placed settlement point.
SETTLEMENT_POINT_TYPE = "沉降观测点"

GEOM_TYPE = T.StructType(
    [
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
    ]
)

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("point_name", T.StringType()),
        T.StructField("road_id", T.LongType()),
        T.StructField("chainage", T.StringType()),
        T.StructField("x_coord", T.DoubleType()),
        T.StructField("y_coord", T.DoubleType()),
        T.StructField("h_initial", T.DoubleType()),
        T.StructField("point_type", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("point_name", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("settlement_rate", T.DoubleType()),
        T.StructField("cumulative_settlement", T.DoubleType()),
        T.StructField("remark", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

READING_FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in READING_FIELDS + [READING_EXTRA]]
)

POINT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in POINT_FIELDS]
)
