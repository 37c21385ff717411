"""What the text operators share: the definition of a word, word hashes and kept intermediate results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from groundwatch.session import checkpoint_root

# A word is a run of anything but ASCII white space; bytes.split() cuts at the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of every run of ``width`` consecutive words, from the words' hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # One odd multiplier per place, so that the order of the words counts.
    places = np.random.default_rng(width).integers(1 << 63, size=width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(n, np.uint64)
    for i, place in enumerate(places):
        total += hashes[i : i + n] * place
    return total ^ (total >> np.uint64(32))


def text_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch with its texts as UTF-8 bytes; a null text is empty."""
    for batch in batches:
        yield batch, [t or b"" for t in batch.column(column).to_pylist()]


def utf8(column: str):
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def kept(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
