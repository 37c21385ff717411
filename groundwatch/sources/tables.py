"""Reading the stored tables and delivered feeds from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    sep = "" if base_dir.endswith("/") else "/"
    return f"{base_dir}{sep}{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Register each named table as a temporary view, for SQL with named parameters."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def table_query(spark: SparkSession, base_dir: str, names: list[str], query: str, params: dict | None = None) -> DataFrame:
    """Run SQL over named tables; ``:name`` markers in the query bind to ``params``."""
    register_views(spark, base_dir, names)
    return spark.sql(query, args=params or None)
