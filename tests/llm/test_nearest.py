import numpy as np
from pyspark.sql import functions as F

from groundwatch.llm import nearest
from groundwatch.llm.nearest import Tables


def exact(vectors, k):
    ids = np.array(sorted(vectors))
    stored = np.array([vectors[i] for i in ids], np.float64)
    out = {}
    for q in ids[ids % 10 == 0]:
        d = np.sqrt(((stored - vectors[q]) ** 2).sum(axis=1))
        out[q] = [(int(ids[j]), float(d[j])) for j in np.lexsort((ids, d)) if ids[j] != q][:k]
    return out


def frame(spark, vectors, odd=()):
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in vectors.items()] + list(odd), "vec_id long, embedding array<float>")


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


def test_recall_against_all_distances(spark):
    rng = np.random.default_rng(0)
    data = dict(enumerate(rng.normal(size=(3000, 48)).astype(np.float32)))
    got, want = found(nearest.nearest_neighbours(frame(spark, data), F.col("vec_id") % 10 == 0)), exact(data, 10)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)


def test_equal_vectors_and_unusable_ones(spark):
    rng = np.random.default_rng(1)
    data = {i: v for i, v in enumerate(rng.normal(size=(60, 8)).astype(np.float32))} | {i: np.ones(8, np.float32) for i in range(100, 160)}
    odd = [(170, None), (180, [0.0] * 8), (190, [float("nan")] * 8), (200, [1.0, None] * 4), (210, [1.0]), (220, []), (None, [1.0] * 8)]
    all_buckets = Tables(tables=2, probes=16, block=7)
    got = found(nearest.nearest_neighbours(frame(spark, data, odd), F.col("vec_id") % 10 == 0, conf=all_buckets))
    want = exact(data, 10)
    assert {q: [i for i, _ in r] for q, r in got.items()} == {q: [i for i, _ in r] for q, r in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-12 for q in want for a, b in zip(got[q], want[q]))
    few = found(nearest.nearest_neighbours(frame(spark, {0: np.ones(4), 1: np.ones(4) * 2}), F.col("vec_id") == 0, conf=Tables(probes=8)))
    assert few == {0: [(1, 2.0)]}
    assert nearest.nearest_neighbours(frame(spark, data).limit(0), F.col("vec_id") == 0).count() == 0


def test_more_rotations_find_the_same_buckets_for_near_vectors():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 20))
    conf = Tables(tables=3, hashes=2)
    own = nearest.buckets(x, conf, 1)
    probed = nearest.buckets(x + 0.05 * rng.normal(size=x.shape), conf, 8)
    assert (probed == own).any(axis=2).mean() > 0.95


def test_every_query_gets_k_rows_or_all_there_are(spark):
    rng = np.random.default_rng(4)
    few = dict(enumerate(rng.normal(size=(9, 64)).astype(np.float32)))
    # One dense cluster, and queries far from it.
    centre = rng.normal(size=64)
    dense = {i: (centre + 0.01 * rng.normal(size=64) if i % 10 else rng.normal(size=64)).astype(np.float32) for i in range(300)}
    for data, conf in ((few, Tables()), (dense, Tables(block=20))):
        got, want = found(nearest.nearest_neighbours(frame(spark, data), F.col("vec_id") % 10 == 0, conf=conf)), exact(data, 10)
        assert {q: len(r) for q, r in got.items()} == {q: len(r) for q, r in want.items()}
    assert [i for i, _ in found(nearest.nearest_neighbours(frame(spark, few), F.col("vec_id") == 0))[0]] == [i for i, _ in exact(few, 10)[0]]
