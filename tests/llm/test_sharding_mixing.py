import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from groundwatch.llm import mixing, queries, sharding


def test_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    both = keys.select(sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("old"), sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("new")).collect()
    assert all(r.new in (r.old, 3) for r in both)
    share = Counter(r.old for r in both)
    assert abs(share[2] - 10_000) < 400 and abs(share[0] - 5_000) < 400
    assert abs(sum(r.new == 3 for r in both) - 4_000) < 300


def test_slots_are_gapless_with_repeated_and_null_keys(spark):
    rows = spark.createDataFrame([(None,)] * 5 + [(7,)] * 300 + [(i,) for i in range(200)], "id long").repartition(7)
    slots = defaultdict(list)
    shard_of = defaultdict(set)
    for r in sharding.assign_shards(rows, "id", [1.0] * 3).collect():
        slots[r.shard].append(r.slot)
        shard_of[r.id].add(r.shard)
    assert sum(map(len, slots.values())) == 505
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert sharding.assign_shards(rows.limit(0), "id", [1.0]).count() == 0


def test_document_shards_digest_columns(spark, tables_odd):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{tables_odd}/documents.parquet").collect()}
    for r in queries.document_shards(spark, tables_odd).collect():
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        assert r.grown_shard in (r.shard, 8)


def shared_by_weight(sizes, weights, most=3.0):
    """Targets by handing the excess on again and again."""
    total, full = sum(sizes.values()), set()
    while True:
        free = {s: weights[s] for s in sizes if s not in full and weights[s] > 0}
        left = total - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else left * free[s] / sum(free.values()) if s in free else 0.0 for s in sizes}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_match_repeated_sharing(spark):
    cases = [
        {"a": (10, 5), "b": (1000, 2), "c": (30, 1), "d": (0, 5)},
        {"a": (1, 5), "b": (2, 5), "c": (3, 5), "d": (500, 1), None: (60, 2)},
        {"a": (100, 0), "b": (90, 1)},
        {"a": (7, 3)},
    ]
    for case in cases:
        frame = spark.createDataFrame([(s, n, float(w)) for s, (n, w) in case.items()], "source string, source_size long, weight double")
        want = shared_by_weight({s: n for s, (n, _) in case.items()}, {s: w for s, (_, w) in case.items()})
        got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
        assert all(abs(got[s] - want[s]) < 1e-6 for s in want), (got, want)


def test_mix_comes_near_targets_and_repeats_itself(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"), (F.col("id") % 90).alias("size")
    )
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs))
    assert sorted(mixed.collect()) == sorted(mixed.collect())
    for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) < 0.05 * r.target and r.most <= 3
    assert mixing.repeat_rows(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_mixing_null_sizes_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", 0), (2, "a", 0), (None, None, 3)], "doc_id long, source string, size long")
    assert mixing.mix_sources(rows, mixing.cycled_weights(rows)).count() == 4
    assert mixing.mix_sources(rows.limit(0), mixing.cycled_weights(rows)).count() == 0
