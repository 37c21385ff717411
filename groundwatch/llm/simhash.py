"""Near-duplicate texts by SimHash, found with the pigeonring filter.

A text's fingerprint has 64 bits, each set if it is set in more than half of the
hashes of its shingles.  Two fingerprints link if they differ in at most
``distance`` bits.  With one segment more than that, laid out in a ring, some
segment begins a chain along which the differences add up to no more than the
chain's share of the distance: none in the first segment, one in the first two,
and so on.  So such pairs agree in one whole segment and in half of the next, by
which they are grouped, and most other pairs of a group fall out of the chain
before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from groundwatch.llm.text import kept, text_batches, utf8
from groundwatch.operators.components import linked_components

BITS = 64
# Shingles of a text that are counted at a time.
STEP = 200_000
# A group with more fingerprints is compared in pairs of blocks of about this many.
BLOCK = 1_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of a text, A-Z lower-cased, as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    total = max(1, len(words) - shingle + 1) if words else 0
    counts = np.zeros(BITS, np.int64)
    for i in range(0, total, STEP):
        part = words[i : i + STEP + shingle - 1] if total > 1 else words
        runs = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if total > 1 else [b" ".join(part)]
        hashes = np.frombuffer(b"".join([xxh64_digest(run, 42) for run in runs]), np.uint8).reshape(-1, 8)
        counts += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``fingerprint`` (long) of every document; a null text has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "_text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([fingerprint(t, shingle) for t in texts], pa.int64())], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), utf8(text).alias("_text")).mapInArrow(hashed, f"`{key}` {kind}, fingerprint long")


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and length of each segment of the ring."""
    edges = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(first: int, length: int) -> int:
    return ((1 << length) - 1) << first


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _group_keys(bits: Column, distance: int) -> Column:
    """For each segment, the group of its value with either half of the next one."""
    ring = _segments(distance)
    keys = []
    for i, (first, length) in enumerate(ring):
        at, size = ring[(i + 1) % len(ring)]
        for half, part in enumerate(((at, size // 2), (at + size // 2, size - size // 2))):
            value = bits.bitwiseAND(F.lit(_signed(_mask(first, length) | _mask(*part))))
            keys.append(F.struct(F.lit(2 * i + half).alias("chain"), value.alias("value")))
    return F.array(*keys)


def _linked(values: np.ndarray, chain: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions whose values pass every step of the chain, and so differ in at most ``distance`` bits."""
    a, b = np.triu_indices(len(values), 1)
    differing = values[a] ^ values[b]
    ring = _segments(distance)
    mask = 0
    for step in range(len(ring)):
        mask |= _mask(*ring[(chain // 2 + step) % len(ring)])
        near = np.bitwise_count(differing & np.uint64(mask)) <= step
        a, b, differing = a[near], b[near], differing[near]
    return a, b


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest one that it is linked to through the pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == label).all():
            return label
        label = new


def fingerprint_links(classes: DataFrame, distance: int) -> DataFrame:
    """Links ``u``, ``v`` that join the same fingerprints as all pairs within ``distance`` bits do.

    ``classes`` has one row per distinct ``fingerprint`` with its ``node``.  Of
    the pairs found in a group only those that join its parts are returned.
    """
    if distance == 0:
        return classes.select(F.col("node").alias("u"), F.col("node").alias("v")).limit(0)
    if not 0 < distance < BITS // 4:
        raise ValueError("distance must be from 0 to 15")
    members = classes.select("node", "fingerprint", F.explode(_group_keys(F.col("fingerprint"), distance)).alias("group"))
    sizes = members.groupBy("group").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    mine = F.pmod(F.xxhash64("fingerprint"), blocks)
    met = members.join(sizes, "group").select("group", "node", "fingerprint", mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    groups = met.groupBy("group", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")).agg(
        F.collect_list(F.struct("node", "fingerprint")).alias("members")
    )

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            us, vs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for chain, met in zip(batch.column(0).to_pylist(), batch.column(1)):
                node, value = (met.values.field(i).to_numpy() for i in range(2))
                order = np.argsort(node)
                node = node[order]
                label = _spanning(len(node), *_linked(value[order].view(np.uint64), chain, distance))
                joined = label < np.arange(len(node))
                us.append(node[label[joined]])
                vs.append(node[joined])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(us)), pa.array(np.concatenate(vs))], names=["u", "v"])

    return groups.select("group.chain", "members").mapInArrow(join_parts, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (long) and ``component_id``, the smallest key it reaches over links.

    Keys are integers; rows with a null key take no part.  Repeated rows give
    equal results.  Documents with one fingerprint are one node of the search,
    however many they are.
    """
    prints = kept(fingerprints(docs.filter(F.col(key).isNotNull()), shingle, key, text))
    classes = kept(prints.groupBy("fingerprint").agg(F.min(key).cast("long").alias("node")))
    components = linked_components(fingerprint_links(classes, distance))
    reached = classes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(reached, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest key, once.

    Rows take part by their key and text together, so those with a null or repeated key
    are only dropped for a text near theirs.  A null key counts as the largest.
    """
    own = F.xxhash64(key, text)
    rows = docs.select(own.alias("own"), F.col(key).alias("key"), F.col(text).alias("text"))
    groups = near_duplicates(rows, shingle, distance, "own", "text").distinct()
    ranked = F.struct(F.col("key").isNull().alias("unknown"), "key", "own")
    first = rows.select("own", "key").distinct().join(groups, "own").groupBy("component_id").agg(F.min(ranked)["own"].alias("own"))
    chosen = docs.select(F.struct(*docs.columns).alias("row"), own.alias("own")).join(first, "own", "left_semi")
    return chosen.dropDuplicates(["own"]).select("row.*")
