"""Which tokens of two tokenizers stand for the same characters, over whole documents.

Tokens of both sides end before a space that a visible character follows, so a text is
cut there.  Its words repeat, and each one is encoded and aligned once per task.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwatch.llm.tokens import token_encoder
from groundwatch.llm.word_table import ROWS, token_pieces
from groundwatch.session import run_folder

# Words that are remembered per Python worker, some 200 MB; longer ones are aligned anew.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 100
# Pairs whose counts are sent to every task, some 100 MB; more are joined by a shuffle.
SENT_PAIRS = 4_000_000
# Marks the second tokenizer's ids.
SECOND = 1 << 31
# Between words: a space after anything but a space, before a visible character.
BETWEEN = re.compile(r"(?<! ) (?=\S)")
# Where a word's letters end, as in "word," or in the last word of a line.
LETTERS_END = re.compile(r"(?<=[A-Za-z])(?=[^\w])")


class Aligned(NamedTuple):
    """Numbers of tokens of both sides, the groups as text, and the linked id pairs as 64-bit numbers.

    A group is what lies between two places where tokens of both sides end.
    """

    n_first: int
    n_second: int
    groups: str
    links: bytes


class PieceWords:
    """Ids of a SentencePiece model for words that follow a space, marked as the second side's."""

    def __init__(self, model):
        self.model = model
        written = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(written)]
        # Without such pieces no token spans the border before a space.
        self.apart = not any("▁" in p.lstrip("▁") for p in written)
        # Without such pieces no token spans the end of a word's letters.
        self.letters_apart = not any(LETTERS_END.search(p) for i, p in enumerate(written) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))

    def encode(self, text: str) -> bytes:
        """Ids of a space and the text."""
        words = text.split(" ")
        parts = words if self.apart and "" not in words else [text]
        return array("I", [i | SECOND for part in parts for i in self.model.encode(part)]).tobytes()


class Aligner:
    """Aligns the tokens of a byte-level BPE (``ranks`` file) with those of a SentencePiece ``model``."""

    def __init__(self, ranks: str, model: str):
        from sentencepiece import SentencePieceProcessor

        self.first = token_encoder(ranks).whole
        self.second = PieceWords(SentencePieceProcessor(model_file=model))
        self.first_sizes = list(map(len, token_pieces(ranks).to_pylist()))
        self.pieces = self.second.pieces
        self.remembered = lru_cache(REMEMBERED)(self.word)
        self.remembered_end = lru_cache(REMEMBERED // 4)(self.word_end)

    def align(self, first: list[int], second: list[int], text: str) -> Aligned | None:
        """The alignment of both sides' ids, or None if they are not what the text is."""
        sizes, pieces = self.first_sizes, self.pieces
        written = text.encode()
        if b"".join([pieces[y] for y in second]) != written or sum([sizes[x] for x in first]) != len(written):
            return None
        groups, links = [], []
        others = iter(second)
        a, b, ahead = [], [], 0
        for x in first:
            a.append(x)
            ahead += sizes[x]
            while ahead > 0:
                b.append(y := next(others))
                ahead -= len(pieces[y])
            if ahead == 0:
                if len(a) == len(b) == 1:
                    groups.append(f"{x}|{y}")
                    links.append(x << 32 | y)
                else:
                    groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
                    links += [x << 32 | y for x in a for y in b]
                a, b = [], []
        return Aligned(len(first), len(second), ";".join(groups), array("q", links).tobytes())

    def word(self, word: str) -> Aligned | None:
        """The alignment of a space and the word."""
        end = LETTERS_END.search(word) if self.second.letters_apart else None
        if end:
            letters, rest = self.remembered(word[: end.start()]), self.remembered_end(word[end.start() :])
            return letters and rest and Aligned(letters[0] + rest[0], letters[1] + rest[1], f"{letters[2]};{rest[2]}", letters[3] + rest[3])
        return self.align(self.first(" " + word), self.second.model.encode(word), " " + word)

    def word_end(self, end: str) -> Aligned | None:
        """The alignment of what follows the letters of a word."""
        model = self.second.model
        return self.align(self.first(end), model.encode("a" + end)[len(model.encode("a")) :], end)

    def __call__(self, text: str) -> tuple[int, int, str, np.ndarray]:
        """The number of tokens of each side, the groups as text, and the linked pairs of all groups."""
        nothing = 0, 0, "", np.empty(0, np.int64)
        if not text:
            return nothing
        start, *words = BETWEEN.split(" " + text) if self.second.apart else [" " + text]
        if start:
            words.insert(0, start[1:])
        found = [self.remembered(w) if len(w) <= REMEMBERED_LENGTH else self.word(w) for w in words]
        if None in found:
            return nothing
        first, second, groups, links = zip(*found)
        return sum(first), sum(second), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=1)
def aligner(ranks: str, model: str) -> Aligner:
    """The aligner of two tokenizers, made once per Python worker."""
    return Aligner(ranks, model)


def align_documents(docs: DataFrame, ranks: str, model: str, key: str = "doc_id", text: str = "text", hashed: bool = False) -> DataFrame:
    """The token alignment of every document, one row for each input row.

    ``ranks`` and ``model`` are paths on every machine, with the tokenizer's ``.json``
    file beside the ranks.  Both sides encode a space and the text; the strings of
    special tokens are plain text.  Output: the key; ``n_a`` and ``n_b`` tokens in
    ``n_groups`` groups; ``groups``, such as ``a1,a2|b1;a3|b2,b3``, which takes several
    times the room of the text, or its SHA-256 in hexadecimal if ``hashed``; and the
    distinct linked ids, as ``pairs`` (a * 2^32 + b) and how many ``times`` each is
    linked.  A text that is null, empty, or not what its tokens stand for has no tokens,
    and an empty ``groups``.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "n_a", "n_b", "n_groups", "groups", "pairs", "times"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(ranks, model)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                n_a, n_b, groups, links = zip(*(align(t or "") for t in part.column(1).to_pylist()))
                pairs, times = zip(*(np.unique(x, return_counts=True) for x in links))
                n_groups = [g.count(";") + 1 if g else 0 for g in groups]
                if hashed:
                    groups = [sha256(g.encode()).hexdigest() if g else "" for g in groups]
                columns = [*(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)), pa.array(groups, pa.string()), pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)

    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(aligned, f"key {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")
    return found.withColumnRenamed("key", key)


def score_links(aligned: DataFrame) -> DataFrame:
    """How common each document's links are in the whole corpus.

    A pair's count is how many rows hold it.  ``aligned`` (see ``align_documents``) is
    written once; its ``pairs`` and ``times`` give way to ``n_links``, ``n_best``
    (links whose count is the highest that their first id has with any other) and
    ``count_sum`` (the counts of all links).
    """
    spark = aligned.sparkSession
    path = f"{run_folder(spark, 'alignment')}/rows"
    others = [c for c in aligned.columns if c not in ("pairs", "times")]
    aligned.select(F.struct(*others).alias("out"), "pairs", "times", F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("count")).withColumn("first", F.shiftright("pair", 32))
    highest = counts.groupBy("first").agg(F.max("count").alias("highest"))
    counts.join(highest, "first").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")).write.parquet(f"{path}-counts")
    counts = spark.read.parquet(f"{path}-counts")
    scored = links.join(F.broadcast(counts) if counts.count() <= SENT_PAIRS else counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.select("row", "out").join(scored, "row", "left").select("out.*", *sums)
