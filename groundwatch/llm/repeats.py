"""Passages that repeat across documents, found from fixed-block anchors.

A repeat of at least ``width`` words holds a whole block of (width + 1) / 2 words
that starts at a multiple of that length in the document it was first in.  So
only these non-overlapping blocks are indexed, and every run of as many words of
every document is looked up.  Around each hit the match is extended by comparing
whole windows of ``width`` words: the words covered by windows that an earlier
document has make up the maximal exact repeats.

Documents are dealt into groups by a hash of their key.  A group sends its hashes
to the index in one row for each part of it, and gets back a bit for each hash, so
that no step has a row per word, and a passage in very many documents is one hash
from each group.  The texts are shuffled once and read from there three times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwatch.llm.text import kept, utf8, window_hashes, word_hashes

ANSWER = "group int, step int, part int, bits binary"


class _Group:
    """The documents of one group in a fixed order, with the hashes of their words end to end."""

    def __init__(self, table: pa.Table, width: int, parts: int):
        self.width, self.block, self.parts = width, (width + 1) // 2, parts
        keys, texts = table.column("_key").to_numpy(), table.column("_text").to_pylist()
        order = sorted(range(len(keys)), key=lambda i: (keys[i], texts[i]))
        self.keys = keys[order]
        self.texts = [texts[i] for i in order]
        hashes = [word_hashes(t.split()) for t in self.texts]
        self.sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
        self.ends = np.cumsum(self.sizes)
        self.hashes = np.concatenate([*hashes, np.empty(0, np.uint64)])
        self.doc = np.repeat(np.arange(len(hashes)), self.sizes)
        self.place = np.arange(len(self.hashes)) - np.repeat(self.ends - self.sizes, self.sizes)
        self.left = np.repeat(self.sizes, self.sizes) - self.place
        # A run that would reach into the next document is never looked up.
        self.runs = np.zeros(len(self.hashes), np.uint64)
        found = window_hashes(self.hashes, self.block)
        self.runs[: len(found)] = found

    def _dealt(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct ``hashes`` ordered by their part of the index, where each part begins, and the place of each hash among them."""
        distinct, at = np.unique(hashes, return_inverse=True)
        part = (distinct >> np.uint64(33)) % np.uint64(self.parts)
        order = np.argsort(part.astype(np.uint32), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return distinct[order], np.searchsorted(part[order], np.arange(self.parts + 1, dtype=np.uint64)), place[at]

    def _dealt_windows(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As ``_dealt`` for the windows at ``starts``, and the smallest key that has each distinct one."""
        distinct, bounds, at = self._dealt(window_hashes(self.hashes, self.width)[starts])
        first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, at, self.keys[self.doc[starts]])
        return distinct, bounds, at, first

    @staticmethod
    def _answered(bounds: np.ndarray, bits: dict[int, bytes]) -> np.ndarray:
        """For each distinct hash, whether the index answered yes."""
        return np.concatenate([
            np.unpackbits(np.frombuffer(bits[p], np.uint8), count=b - a).view(bool) if p in bits else np.zeros(b - a, bool)
            for p, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ])

    def probes(self) -> Iterator[tuple[int, bytes]]:
        """For each part: 30 bits of every distinct run's hash, whether it occurs again here, and whether it is an indexed block."""
        starts = np.flatnonzero(self.left >= self.block)
        runs, bounds, at = self._dealt(self.runs[starts])
        codes = ((runs & np.uint64(0x3FFFFFFF)) << np.uint64(2)).astype(np.uint32)
        codes[np.bincount(at, minlength=len(runs)) > 1] |= np.uint32(2)
        codes[np.unique(at[self.place[starts] % self.block == 0])] |= np.uint32(1)
        for p, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b > a:
                yield p, codes[a:b].tobytes()

    def candidates(self, bits: dict[int, bytes]) -> np.ndarray:
        """Starts of the windows that hold a run found in the index."""
        hit = np.zeros(len(self.hashes) + self.width + 1, np.int64)
        starts = np.flatnonzero(self.left >= self.block)
        _, bounds, at = self._dealt(self.runs[starts])
        hit[starts[self._answered(bounds, bits)[at]] + 1] = 1
        seen = np.cumsum(hit)
        at = np.arange(len(self.hashes))
        return np.flatnonzero((self.left >= self.width) & (seen[at + self.width - self.block + 1] > seen[at]))

    def windows(self, starts: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        """For each part: the distinct hashes of the windows, and the smallest key that has each."""
        distinct, bounds, _, first = self._dealt_windows(starts)
        for p, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b > a:
                yield p, distinct[a:b].tobytes(), first[a:b].tobytes()

    def repeated(self, starts: np.ndarray, bits: dict[int, bytes]) -> np.ndarray:
        """Which words are covered by windows that an earlier document has, in this group or another."""
        _, bounds, at, first = self._dealt_windows(starts)
        found = starts[self._answered(bounds, bits)[at] | (self.keys[self.doc[starts]] > first[at])]
        edge = np.zeros(len(self.hashes) + 1, np.int64)
        edge[found] += 1
        edge[found + self.width] -= 1
        return np.cumsum(edge)[:-1] > 0


def _binary(rows: list[tuple], schema: list[tuple[str, pa.DataType]]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, schema)], names=[name for name, _ in schema])


def _bits(flags: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    return [np.packbits(f).tobytes() for f in np.split(flags, np.cumsum(sizes)[:-1])]


def _runs_of_equals(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``values``, and where each run of equal ones begins in it."""
    order = np.argsort(values)
    ordered = values[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])


def _look_up_runs(table: pa.Table) -> pa.Table:
    """Answer yes for each run that is an indexed block and occurs more than once."""
    payloads = [np.frombuffer(b, np.uint32) for b in table.column("codes").to_pylist()]
    codes = np.concatenate(payloads)
    order, begins = _runs_of_equals(codes >> np.uint32(2))
    counts = np.diff(np.r_[begins, len(codes)])
    again = (counts > 1) | (np.maximum.reduceat(codes[order] & np.uint32(2), begins) > 0)
    indexed = np.maximum.reduceat(codes[order] & np.uint32(1), begins) > 0
    yes = np.empty(len(codes), bool)
    yes[order] = np.repeat(indexed & again, counts)
    return _answer(table, 1, yes, payloads)


def _look_up_windows(table: pa.Table) -> pa.Table:
    """Answer yes for each window that another group has in a document with a smaller key."""
    payloads = [np.frombuffer(b, np.uint64) for b in table.column("codes").to_pylist()]
    codes = np.concatenate(payloads)
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.int64)
    order, begins = _runs_of_equals(codes)
    first = np.minimum.reduceat(keys[order], begins)
    yes = np.empty(len(codes), bool)
    yes[order] = keys[order] > np.repeat(first, np.diff(np.r_[begins, len(codes)]))
    return _answer(table, 2, yes, payloads)


def _answer(table: pa.Table, step: int, yes: np.ndarray, payloads: list[np.ndarray]) -> pa.Table:
    bits = _bits(yes, np.fromiter(map(len, payloads), np.int64, len(payloads)))
    n = table.num_rows
    return pa.table([table.column("group"), pa.array([step] * n, pa.int32()), table.column("part"), pa.array(bits, pa.binary())], names=["group", "step", "part", "bits"])


def _answers(table: pa.Table, step: int) -> dict[int, bytes]:
    return {r["part"]: r["bits"] for r in table.select(["step", "part", "bits"]).to_pylist() if r["step"] == step}


def remove_repeats(docs: DataFrame, width: int = 13, key: str = "doc_id", text: str = "text", group_bytes: int = 8_000_000) -> DataFrame:
    """Every document without the passages that a document with a smaller key has.

    Output: the key, ``n_words``, ``n_removed`` and ``text``, the words that stay,
    joined by one space.  A word goes if one of the windows of ``width`` words that
    cover it occurs in such a document; a shorter document loses nothing.  Keys
    are integers; rows with a null key take no part, a null text is empty, and
    rows that repeat a key do not remove each other's words.

    ``group_bytes`` is the text that a task handles at a time.  Each group sends a
    row to each part of the index, so let it grow with the corpus: 8 MB suits
    some 100 GB, 128 MB suits 100 TB.
    """
    rows = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("_key"), utf8(text).alias("_text"))
    size = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    parts = max(1, -(-size // group_bytes))
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("_key"), F.lit(parts)).cast("int")).repartition("group")

    def group_number(table: pa.Table) -> int:
        return table.column("group")[0].as_py()

    def send_runs(table: pa.Table) -> pa.Table:
        g = group_number(table)
        found = [(g, p, codes) for p, codes in _Group(table, width, parts).probes()]
        return _binary(found, [("group", pa.int32()), ("part", pa.int32()), ("codes", pa.binary())])

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = []
        if table.num_rows and answers.num_rows:
            group = _Group(table, width, parts)
            found = [(group_number(table), *row) for row in group.windows(group.candidates(_answers(answers, 1)))]
        return _binary(found, [("group", pa.int32()), ("part", pa.int32()), ("codes", pa.binary()), ("keys", pa.binary())])

    def rest(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _binary([], out)
        group = _Group(table, width, parts)
        gone = group.repeated(group.candidates(_answers(answers, 1)), _answers(answers, 2))
        found = []
        for k, t, lost in zip(group.keys, group.texts, np.split(gone, group.ends[:-1])):
            words = t.split()
            found.append((k, len(words), int(lost.sum()), b" ".join([w for w, x in zip(words, lost.tolist()) if not x] if lost.any() else words).decode()))
        return _binary(found, out)

    out = [(key, pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]
    runs = grouped.groupBy("group").applyInArrow(send_runs, "group int, part int, codes binary")
    hits = runs.groupBy("part").applyInArrow(_look_up_runs, ANSWER)
    windows = grouped.groupBy("group").cogroup(hits.groupBy("group")).applyInArrow(send_windows, "group int, part int, codes binary, keys binary")
    earlier = windows.groupBy("part").applyInArrow(_look_up_windows, ANSWER)
    return grouped.groupBy("group").cogroup(hits.unionByName(earlier).groupBy("group")).applyInArrow(rest, f"`{key}` long, n_words long, n_removed long, text string")
