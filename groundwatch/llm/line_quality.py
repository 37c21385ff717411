"""Quality rules: statistics of each text, and lines that too many documents of a host share.

Lines are compared by a hash of their normalised form, and a line's distinct documents
are counted per host; equal texts are one document.  Lines above the limits are removed,
and a document that has lost most of its words to this is rejected.  That holds for
near copies too: where a host repeats one article in many slightly different versions,
its lines are shared lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from groundwatch.llm.text import kept, text_batches, utf8, window_hashes, word_hashes

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
LINE = "array<struct<hash:long,words:int>>"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Limits:
    """What a document and its lines may have.

    A line goes if more documents of its host than ``line_documents``, and than
    ``line_share`` of them, carry it.  A document is rejected with fewer words
    than ``words``, with more than ``repeated`` of them in repeated three-word
    windows, or if less than ``stay`` of them stay when shared lines go.
    """

    words: int = 50
    repeated: float = 0.5
    line_documents: int = 20
    line_share: float = 0.005
    stay: float = 0.3


def repeated_words(hashes: np.ndarray, width: int = 3) -> int:
    """Words covered by windows of ``width`` words that occur more than once."""
    windows = window_hashes(hashes, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    covered = np.zeros(len(hashes) + 1, np.int64)
    starts = order[np.r_[same, False] | np.r_[False, same]]
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + width, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows."""
    words = text.split()
    visible = text.translate(None, SPACE)
    # Bytes 0x80 to 0xBF continue a character.
    chars = int((np.frombuffer(visible, np.int8) >= -64).sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    symbols = len(visible) - len(visible.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(word_hashes(words))


def line_hash(line: bytes) -> int | None:
    """Hash of a line's words in lower case (A-Z); none for a line without words."""
    words = line.lower().split()
    return xxh3_64_intdigest(b" ".join(words)) - (1 << 63) if words else None


def distinct_lines(text: bytes) -> list[tuple[int, int]]:
    """Each distinct normalised line: its hash, and the words in all its copies."""
    found: dict[int, int] = {}
    for line in text.split(b"\n"):
        key = line_hash(line)
        if key is not None:
            found[key] = found.get(key, 0) + len(line.split())
    return list(found.items())


def _judged(docs: DataFrame, limits: Limits, key: str, text: str, host: str) -> DataFrame:
    """The verdict of every row, with its host and a hash of its text."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            columns = [pa.array(c, pa.int64()) for c in zip(*map(text_statistics, texts))] or [pa.array([], pa.int64())] * 5
            lines = [[{"hash": h, "words": n} for h, n in distinct_lines(t)] for t in texts]
            kind = pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int32())]))
            names = [*batch.schema.names[:3], *(s.split()[0] for s in STATISTICS.split(", ")), "same", "lines"]
            same = pa.array([line_hash(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns, same, pa.array(lines, kind)], names=names)

    rows = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.xxhash64(text).alias("text_hash"), utf8(text).alias("text"))
    kinds = dict(rows.dtypes)
    schema = f"key {kinds['key']}, host {kinds['host']}, text_hash long, {STATISTICS}, same long, lines {LINE}"
    rows = kept(rows.mapInArrow(scanned, schema).withColumn("row", F.monotonically_increasing_id()))
    of_host = F.coalesce(F.xxhash64("host"), F.lit(0)).alias("of_host")
    lines = rows.select("row", of_host, "same", F.explode("lines").alias("line")).select("row", "of_host", "same", "line.*")
    sizes = rows.groupBy(of_host).agg(F.count(F.lit(1)).alias("documents"))
    carriers = lines.select("of_host", "hash", "same").distinct().groupBy("of_host", "hash").agg(F.count(F.lit(1)).alias("carriers"))
    above = carriers.filter(F.col("carriers") > limits.line_documents).join(sizes, "of_host")
    shared = above.filter(F.col("carriers") > limits.line_share * F.col("documents")).select("of_host", "hash")
    removed = lines.join(shared, ["of_host", "hash"], "left_semi").groupBy("row").agg(F.sum("words").alias("n_removed"), F.collect_list("hash").alias("removed"))
    n_words, n_removed = F.col("n_words"), F.coalesce("n_removed", F.lit(0))
    failed = (n_words < limits.words) | (F.col("n_repeat_words") > limits.repeated * n_words)
    return rows.drop("lines", "same").join(removed, "row", "left").select(
        "key",
        "host",
        "text_hash",
        *(s.split()[0] for s in STATISTICS.split(", ")),
        failed.alias("base_failed"),
        n_removed.alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<long>")).alias("removed"),
        (~failed & (n_words - n_removed >= limits.stay * n_words)).alias("kept"),
    )


def quality_verdicts(docs: DataFrame, limits: Limits = Limits(), key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Statistics and verdict of every document, one row for each input row.

    Besides the statistics: ``base_failed`` (too short or too repetitive),
    ``n_removed`` words in shared lines, the hashes ``removed`` of these lines, and
    ``kept``.  A null text is empty, and a null host is a host of its own.
    """
    return _judged(docs, limits, key, text, host).drop("host", "text_hash").withColumnRenamed("key", key)


def without_lines(text: bytes, hashes: set[int]) -> bytes:
    """The text without the lines whose normalised form has one of the hashes."""
    return b"\n".join(line for line in text.split(b"\n") if line_hash(line) not in hashes)


def keep_quality(docs: DataFrame, limits: Limits = Limits(), key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, all columns kept, their texts without shared lines.

    Each row has the verdict of its own text, also where keys are null or repeated.
    """
    passed = _judged(docs, limits, key, text, host).filter("kept").select("key", "host", "text_hash", "removed").dropDuplicates(["key", "host", "text_hash"])
    passed = passed.select(F.struct("key", "host", "text_hash").alias("of"), "removed").alias("verdict")
    same = F.xxhash64(docs[text]) == F.col("verdict.of.text_hash")
    for column, name in ((key, "key"), (host, "host")):
        same = same & docs[column].eqNullSafe(F.col(f"verdict.of.{name}"))
    joined = docs.join(passed, same).select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("verdict.removed").alias("removed"))
    docs_columns = docs.columns
    at = docs_columns.index(text)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, removed = batch.column("row").flatten(), batch.column("removed")
            texts = [
                without_lines(t.encode(), set(hashes)).decode() if t and hashes else t
                for t, hashes in zip(columns[at].to_pylist(), removed.to_pylist())
            ]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=docs_columns)

    return joined.mapInArrow(cleaned, docs.schema)
