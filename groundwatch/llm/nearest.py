"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are scaled to length one and turned by pseudo-random rotations: signs
flipped at random and a fast Hadamard transform, three times over.  A vector's
bucket in a table is the signed axis that its turned image is nearest to (or one
such axis for each of several rotations).  A query looks into its own bucket and
those of its next nearest axes, and what it finds there is ranked by the exact
distance of the original vectors.  A query that finds too few there is compared
with all vectors.

Equal vectors are searched for once, however many rows share them, and buckets
are compared in blocks, so that no task holds more than a block of vectors and
the queries that look into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundwatch.llm.text import kept


@dataclass(frozen=True)
class Tables:
    """``tables`` hash tables of ``hashes`` rotations each; a query looks into ``probes`` buckets of each table.

    With more vectors, more ``hashes`` keep buckets small: one for millions of
    vectors, two for billions.  ``block`` vectors of a bucket are compared at a time.
    """

    tables: int = 12
    hashes: int = 1
    probes: int = 6
    block: int = 4_000
    seed: int = 17


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row (its length a power of two), lengths kept."""
    n = x.shape[1]
    step = 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def buckets(vectors: np.ndarray, conf: Tables, probes: int) -> np.ndarray:
    """The ``probes`` nearest buckets of each vector in each table, nearest first: (vectors, tables, probes)."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    unit = np.pad(unit, ((0, 0), (0, width - vectors.shape[1])))
    rng = np.random.default_rng(conf.seed)
    out = []
    for _ in range(conf.tables):
        nearness, bucket = np.zeros((len(unit), 1)), np.zeros((len(unit), 1), np.int64)
        for _ in range(conf.hashes):
            turned = unit
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
            axes = np.concatenate([turned, -turned], axis=1)
            # The best sums of one axis of each rotation so far hold the best of all.
            total = (nearness[:, :, None] + axes[:, None, :]).reshape(len(unit), -1)
            best = np.argsort(-total, axis=1, kind="stable")[:, :probes]
            nearness = np.take_along_axis(total, best, 1)
            bucket = np.take_along_axis(bucket, best // (2 * width), 1) * (2 * width) + best % (2 * width)
        out.append(bucket)
    return np.stack(out, axis=1)


def usable(vector: Column) -> Column:
    """True for a vector without null or non-finite components that is not zero or empty."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hashed(vectors: DataFrame, conf: Tables, probes: int) -> DataFrame:
    """A row per vector, table and probe: ``node``, ``vector``, ``table``, ``bucket``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = buckets(np.stack(batch.column(1).to_numpy(zero_copy_only=False)).astype(np.float64), conf, probes)
                n, tables, width = found.shape
                places = pa.array(np.repeat(np.arange(n), tables * width))
                columns = [*(c.take(places) for c in batch.columns), pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), width), n)), pa.array(found.reshape(-1))]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "vector", "table", "bucket"])

    return vectors.select("node", "vector").mapInArrow(rows, f"node long, vector {vectors.schema['vector'].dataType.simpleString()}, table int, bucket long")


def _nearest_in_block(k: int):
    def ranked(queries: pa.Table, index: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if queries.num_rows and index.num_rows:
            ids = index.column("node").to_numpy()
            stored = np.stack(index.column("vector").to_numpy()).astype(np.float64)
            parts = []
            for q, vector in zip(queries.column("node").to_pylist(), queries.column("vector").to_numpy()):
                distance = np.sqrt(((stored - np.asarray(vector, np.float64)) ** 2).sum(axis=1))
                best = np.lexsort((ids, distance))[:k]
                parts.append((np.full(len(best), q), ids[best], distance[best]))
            found = [np.concatenate(c) for c in zip(*parts)]
        return pa.table(found, names=["query", "node", "score"])

    return ranked


def _compared(asked: DataFrame, stored: DataFrame, place: list[str], k: int) -> DataFrame:
    """The ``k`` nearest nodes for each ``query`` among those that share a place with it."""
    found = asked.groupBy(*place).cogroup(stored.groupBy(*place)).applyInArrow(_nearest_in_block(k), "query long, node long, score double")
    # A node can be found in several places with the same distance.
    near = found.groupBy("query", "node").agg(F.min("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("query").orderBy("score", "node"))
    return near.withColumn("place", best).filter(F.col("place") <= k).drop("place")


def _compared_with_all(asked: DataFrame, nodes: DataFrame, block: int, k: int) -> DataFrame:
    """The ``k`` nearest of all ``nodes`` for each node ``asked``, in pairs of blocks of about ``block`` vectors."""
    mine, theirs = (F.lit(-(-df.count() // block)) for df in (asked, nodes))
    dealt = lambda blocks: F.pmod(F.xxhash64("node"), blocks)
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1))
    asked = asked.select("node", "vector", dealt(mine).alias("part"), each(theirs).alias("block"))
    stored = nodes.select("node", "vector", each(mine).alias("part"), dealt(theirs).alias("block"))
    return _compared(asked, stored, ["part", "block"], k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, conf: Tables = Tables(), key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query row, by Euclidean distance, ties to the smaller key.

    A query gets fewer rows only if there are no more.  ``is_query`` picks the query
    rows; a row is never its own neighbour.  Keys are unique integers.  Rows with a
    null key and vectors that are null, zero, or hold null or non-finite components
    take no part, nor do vectors whose length is not the commonest one.  Output:
    ``query_id``, ``rank`` (from 1), the key, ``score``.
    """
    rows = vectors.filter(F.col(key).isNotNull() & usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (length["n"] if length else 0))
    # Rows of one vector are one node; no answer needs more than its k + 1 smallest keys.
    nodes = kept(rows.groupBy("vector").agg(F.min("id").alias("node"), F.max("asks").alias("asks")))
    members = (
        rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
        .filter(F.col("place") <= k + 1)
        .join(nodes.select("vector", "node"), "vector")
        .select("node", "id")
    )
    stored = _hashed(nodes, conf, 1)
    blocks = stored.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / conf.block).alias("blocks"))
    asked = _hashed(nodes.filter("asks"), conf, conf.probes)
    place = ["table", "bucket", "block"]

    def dealt(hashed: DataFrame, block: Column) -> DataFrame:
        return hashed.join(blocks, ["table", "bucket"]).select("table", "bucket", block.alias("block"), "node", "vector")

    stored = dealt(stored, F.pmod(F.xxhash64("node"), "blocks"))
    asked = dealt(asked, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    near = kept(_compared(asked, stored, place, k + 1))
    # Whoever found k rows besides its own needs no more.
    served = near.join(members, "node").groupBy("query").count().filter(F.col("count") > k).select(F.col("query").alias("node"))
    short = kept(nodes.filter("asks").join(served, "node", "left_anti").select("node", "vector"))
    if not short.isEmpty():
        others = near.join(short.select(F.col("node").alias("query")), "query", "left_anti")
        near = others.unionByName(_compared_with_all(short, nodes, conf.block, k + 1))
    asking = rows.filter("asks").join(nodes.select("vector", F.col("node").alias("query")), "vector").select(F.col("id").alias("query_id"), "query")
    answers = asking.join(near.join(members, "node").select("query", "id", "score"), "query").filter(F.col("id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
