"""Ground-settlement monitoring on Spark.

Survey points sit on roads; readings of settlement (millimetres, positive is
sinking) are taken at them over time.  The package cleans delivered point and
reading files, profiles their quality, loads them into stored tables with
idempotent upserts, summarises and ranks settlement per point, searches
neighbouring points by ellipsoidal distance, lays out survey points along road
geometries, labels risk by rule, and exports chart data and JSONL records.

Every operator is a function from DataFrames to DataFrames built from Spark's
native column expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
