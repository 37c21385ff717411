"""Structured Streaming over delivered reading files.

Delivered files land in a folder and are read as a file stream.  Progress
(which files were taken, which micro-batches finished) lives in the query's
checkpoint folder, so a restarted query neither skips nor repeats a file.
Every micro-batch is written to a folder named by its batch id with overwrite,
so replaying an unfinished micro-batch after a failure rewrites the same folder
instead of duplicating rows.

* :func:`start_latest_versions` keeps the latest delivered version of every
  (point_name, obs_date) in Spark's state store (a streaming aggregation with
  map-side partial merging) and logs each micro-batch's changed keys.
  :func:`rate_alerts` and :func:`point_summary` read that log back.
* :func:`start_staging` takes delivered lines into a log, and :func:`apply_deliveries`
  cleans each delivered file on its own, quarantines files that break a load rule,
  and merges the others into the stored history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groundwatch.operators.cleaning import clean_observations, keep_last, prepare_readings
from groundwatch.operators.merge import KEY, upsert_observations
from groundwatch.operators.quality import rejected_files
from groundwatch.session import checkpoint_root, hadoop_path
from groundwatch.schemas import HISTORY, HISTORY_COLUMNS, POINTS, READING_FEED_SCHEMA, READING_FIELDS
from groundwatch.sources.store import TableStore


def reading_file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered reading lines from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(READING_FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def reading_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream of the reading lines at ``path``: a folder of part files, or one file."""
    fs, where = hadoop_path(spark, path)
    if fs.getFileStatus(where).isDirectory():
        return reading_file_stream(spark, path)
    return reading_file_stream(spark, where.getParent().toString(), where.getName())


def _write_epoch(df: DataFrame, log_dir: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/epoch={epoch_id:012d}")


def latest_versions(stream: DataFrame) -> DataFrame:
    """Per key, the delivered version latest in input order (received_at, batch_id, line_no).

    Rows are cleaned row by row first (key, date and numbers), and rows with a
    blank key or an unreadable date are left out, as batch cleaning does.
    """
    rows = prepare_readings(stream).filter("_usable")
    version = F.struct(
        "received_at", "batch_id", "line_no", "period", "settlement_rate", "cumulative_settlement", "remark"
    )
    return rows.groupBy(*KEY).agg(F.max(version).alias("v"))


def start_latest_versions(stream: DataFrame, log_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that logs, per micro-batch, every key whose latest version changed."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch.select(*KEY, "v"), log_dir, epoch_id)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_versions(spark: SparkSession, log_dir: str) -> DataFrame:
    """The latest version of every key across the logged micro-batches."""
    log = spark.read.parquet(log_dir)
    return log.groupBy(*KEY).agg(F.max("v").alias("v")).select(*KEY, "v.*")


def rate_alerts(spark: SparkSession, log_dir: str, threshold: float = 5.0) -> DataFrame:
    """Keys whose latest delivered rate is at least ``threshold``; later versions below it retract."""
    return current_versions(spark, log_dir).filter(F.col("settlement_rate") >= F.lit(threshold)).select(
        *KEY, "settlement_rate", "cumulative_settlement", "batch_id", "received_at"
    )


def point_summary(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per point over the latest versions: readings, latest date and value, maximum value."""
    versions = current_versions(spark, log_dir)
    return versions.groupBy("point_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("obs_date").alias("last_obs_date"),
        F.max_by("cumulative_settlement", "obs_date").alias("last_cumulative"),
        F.max(F.when(~F.isnan("cumulative_settlement"), F.col("cumulative_settlement"))).alias("max_cumulative"),
    )


# What the ingest stores besides the history: the latest accepted delivery of each key, and every file's outcome.
DELIVERED = "delivered_readings"
FILES = "delivered_files"
DELIVERED_SCHEMA = "received_at timestamp_ntz, batch_id long, point_name string, obs_date date, period int, settlement_rate double, cumulative_settlement double, remark string"
FILES_SCHEMA = "batch_id long, status string, rules array<string>, rows_broken long, epoch int"


def start_staging(stream: DataFrame, log_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that takes delivered lines, as they are, into a log of micro-batches."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(lambda batch, epoch_id: _write_epoch(batch, log_dir, epoch_id))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def apply_deliveries(store: TableStore, log_dir: str, run_time: dt.datetime) -> DataFrame:
    """Store what was staged since the last call; returns the outcome of every file so far.

    Each delivered file is cleaned alone and judged whole, however many micro-batches its
    lines came in.  A file that breaks a load rule is quarantined: its number and the rules
    go to the table of files, and lines of it that arrive later are refused too.  The rows of
    accepted files are merged into the stored history in order of (received_at, batch_id).
    The latest delivery of each key is stored as well, so a late file, however late, does not
    displace a later one, and earlier micro-batches are never read again.

    The table of files is written last.  After a stop the same files are applied again,
    which changes no value, id or load time.
    """
    spark = store.spark
    checkpoint_root(spark)
    files = store.read(FILES, FILES_SCHEMA)
    if not hadoop_path(spark, log_dir)[0].exists(hadoop_path(spark, log_dir)[1]):
        return files
    applied = files.agg(F.coalesce(F.max("epoch"), F.lit(-1))).first()[0]
    lines = spark.read.parquet(log_dir).filter(F.col("epoch") > applied)
    if lines.isEmpty():
        return files
    cleaned = clean_observations(lines, within=["batch_id"]).rows.select("received_at", "batch_id", *READING_FIELDS).checkpoint()
    broken = rejected_files(cleaned, store.read(POINTS))
    taken = lines.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
    refused = files.filter("status = 'rejected'").select("batch_id", F.col("rules").alias("_rules"), F.col("rows_broken").alias("_broken"))
    judged = taken.join(broken, "batch_id", "left").join(refused, "batch_id", "left").select(
        "batch_id",
        F.when(F.coalesce("rules", "_rules").isNotNull(), "rejected").otherwise("accepted").alias("status"),
        F.coalesce("rules", "_rules").alias("rules"),
        F.coalesce("rows_broken", "_broken", F.lit(0)).alias("rows_broken"),
        "epoch",
    ).checkpoint()
    new = cleaned.join(judged.filter("status = 'accepted'"), "batch_id", "left_semi")
    version = ["received_at", "batch_id"]
    delivered = keep_last(store.read(DELIVERED, DELIVERED_SCHEMA).unionByName(new), KEY, version).checkpoint()
    changed = delivered.join(new.select(*KEY).distinct(), KEY, "left_semi")
    store.commit(HISTORY, upsert_observations(store.read(HISTORY), changed.checkpoint(), run_time).select(*HISTORY_COLUMNS))
    store.commit(DELIVERED, delivered)
    store.commit(FILES, files.join(judged, "batch_id", "left_anti").unionByName(judged))
    return store.read(FILES)
