import random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from groundwatch.llm import simhash


def plain_fingerprint(text, k):
    words = text.lower().encode().split() if text and text.isascii() else (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, items):
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in items}


def test_fingerprints_of_odd_texts():
    for text in ["", None, "one", "Two words", "a b c", "A a a a a a a", "é É ß x y\x1cz \x0b t", "w " * 700]:
        assert simhash.fingerprint((text or "").encode(), 3) % (1 << 64) == plain_fingerprint(text, 3)


def test_long_text_is_counted_in_steps(monkeypatch):
    text = " ".join(random.Random(1).choices("abcdefgh", k=500))
    monkeypatch.setattr(simhash, "STEP", 7)
    assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == plain_fingerprint(text, 3)


def test_links_join_what_all_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 25)
    rng = random.Random(5)
    for distance in (1, 3, 6):
        centres = [rng.getrandbits(64) for _ in range(6)]
        values = set()
        while len(values) < 400:
            v = rng.choice(centres)
            for _ in range(rng.randrange(9)):
                v ^= 1 << rng.randrange(64)
            values.add(v)
        nodes = dict(enumerate(values))
        near = [(a, b) for a in nodes for b in nodes if a < b and (nodes[a] ^ nodes[b]).bit_count() <= distance]
        frame = spark.createDataFrame([(n, v - (v >> 63 << 64)) for n, v in nodes.items()], "node long, fingerprint long")
        found = [(r.u, r.v) for r in simhash.fingerprint_links(frame, distance).collect()]
        assert groups(found, nodes) == groups(near, nodes)


def test_near_duplicates_with_copies_nulls_and_repeats(spark):
    base = " ".join(random.Random(2).choices(["alpha", "beta", "gamma", "delta", "eps"], k=300))
    rows = [(5, base), (3, base.upper()), (9, base), (4, None), (8, ""), (8, ""), (None, base), (7, "other words here"), (6, "other  words\there")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(3, 3), (4, 4), (5, 3), (6, 6), (7, 6), (8, 4), (8, 4), (9, 3)]
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [3, 4, 6]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_a_key_of_their_own_are_dropped_for_their_text_only(spark):
    one, two, three = ("".join(f" {w}{i}" for i in range(40)) for w in ("red", "green", "blue"))
    docs = spark.createDataFrame([(None, one, 1), (None, two, 2), (5, two, 3), (5, three, 4), (6, three, 5), (5, three, 6)], "doc_id long, text string, own int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, one), (5, two), (5, three)])
