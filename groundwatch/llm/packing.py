"""Documents packed into token sequences of a fixed length by the sum-of-squares rule.

A document's tokens stay together; only one that is longer than a sequence is
cut.  Each piece is placed where the squared counts of open sequences per
remaining gap then add up to least.  That keeps sequences with every gap at hand,
so that later pieces fill them exactly.  At the end the pieces of sequences that
are still open are packed again, largest first, each where it fits best.

Each task packs the documents that it reads, so texts are neither shuffled nor
gathered; that costs about one sequence per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwatch.llm.tokens import token_encoder

# Tokens that a task holds before it closes its sequences and starts new ones.
HELD_TOKENS = 32_000_000


def sum_of_squares(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each size (1 to ``capacity``), in the order given."""
    counts = np.zeros(capacity + 1, np.int64)  # open bins by remaining gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins = np.empty(len(sizes), np.int64)
    used = 0
    for i, size in enumerate(sizes):
        # Moving a bin from gap g to g - size changes the sum of squares by twice
        # (count there - count here + 1); a filled bin or a new one has one term only.
        change = 2 * (counts[: capacity - size + 1] - counts[size:]) + 2
        change[0] = 1 - 2 * counts[size]
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * counts[capacity - size] + 1 if size < capacity else 0
        left = int(change.argmin())
        if left + size == capacity:
            bins[i], used = used, used + 1
        else:
            counts[left + size] -= 1
            bins[i] = waiting[left + size].pop()
        if left:
            counts[left] += 1
            waiting[left].append(bins[i])
    return bins


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each size, placed largest first into the smallest gap that holds it."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = np.zeros(capacity + 1, bool)
    some[capacity] = True
    bins = np.empty(len(sizes), np.int64)
    used = 0
    for i in np.argsort(-sizes, kind="stable"):
        gap = int(sizes[i] + some[sizes[i] :].argmax())
        if waiting[gap]:
            bins[i] = waiting[gap].pop()
        else:
            bins[i], used = used, used + 1
        some[gap] = gap == capacity or bool(waiting[gap])
        left = gap - sizes[i]
        if left:
            waiting[left].append(bins[i])
            some[left] = True
    return bins


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each size: sum of squares, then bins left open are packed anew."""
    bins = sum_of_squares(sizes, capacity)
    filled = np.bincount(bins, sizes, len(sizes))
    rest = filled[bins] < capacity
    bins[rest] = len(sizes) + best_fit(sizes[rest], capacity)
    return np.unique(bins, return_inverse=True)[1]


def pack_documents(docs: DataFrame, ranks: str, capacity: int = 2048, key: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Token sequences of all ``docs``: one row per piece of a document.

    A document is the ids of its text (see ``tokens``; ``ranks`` is the path of
    the ranks file, with the tokenizer file beside it) and ``end_id``; a null text is empty.  The pieces after the
    first of a cut document are ``capacity`` long.  Output: the key, ``piece``
    (from 0), ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``, its
    place in the sequence.  Repeated rows are packed as often as they occur.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    end = np.array([end_id], "<u4").tobytes()

    def packed(keys: pa.Array, ids: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        total = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pieces = -(-total // capacity)
        doc = np.repeat(np.arange(len(ids)), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        head = total - (pieces - 1) * capacity
        start = np.where(piece > 0, head[doc] + (piece - 1) * capacity, 0)
        length = np.where(piece > 0, capacity, head[doc])
        sequence = pack(length, capacity)
        order = np.lexsort((np.arange(len(doc)), sequence))
        before = np.cumsum(length[order]) - length[order]
        opens = np.r_[True, np.diff(sequence[order]) > 0]
        offset = np.empty(len(doc), np.int64)
        offset[order] = before - np.repeat(before[opens], np.diff(np.r_[np.flatnonzero(opens), len(doc)]))
        cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)]
        columns = [keys.take(pa.array(doc)), pa.array(piece, pa.int32()), start, length, pa.array(cut, pa.binary()), first + sequence, offset]
        names = [key, "piece", "start", "length", "ids", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names), first + int(sequence.max()) + 1

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(ranks)
        next_id = TaskContext.get().partitionId() << 40
        keys: list[pa.Array] = []
        ids: list[bytes] = []
        held = 0
        for batch in batches:
            new = [encode(t or "") + end for t in batch.column(1).to_pylist()]
            keys.append(batch.column(0))
            ids += new
            held += sum(map(len, new)) // 4
            if held >= HELD_TOKENS:
                out, next_id = packed(pa.concat_arrays(keys), ids, next_id)
                yield from _by_size(out)
                keys, ids, held = [], [], 0
        if ids:
            yield from _by_size(packed(pa.concat_arrays(keys), ids, next_id)[0])

    return docs.select(F.col(key), F.col(text)).mapInArrow(sequences, schema)


def _by_size(rows: pa.RecordBatch, most: int = 5_000) -> Iterator[pa.RecordBatch]:
    for i in range(0, rows.num_rows, most):
        yield rows.slice(i, most)
