"""Token ids of texts through a table of distinct words, and texts from token ids.

Texts are cut into words where no token can span the border.  Each distinct word is
encoded once, however many texts have it, and its ids are joined back at every place
where it stands.  Decoding joins each id with its piece of the vocabulary.

Texts are dealt into groups, which are shuffled once.  A group sends each of its words
once to the task that encodes it, and the ids come back in the order of the words, so a
word that is in every text is one entry from each group.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from groundwatch.llm.tokens import SPLIT

# A single mark after a letter or digit is never one token with it.
MARKS = frozenset(".,;:!?)\n")
# Documents whose ids are put together at a time; small pieces of memory are used again.
ROWS = 200


@lru_cache(maxsize=2)
def byte_encoding(ranks: str):
    """The encoding of a ranks file (``.tiktoken``), with the added tokens of the tokenizer file (``.json``) beside it."""
    import tiktoken

    with open(ranks, "rb") as lines:
        mergeable = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added = json.loads(Path(ranks).with_suffix(".json").read_text("utf-8"))["added_tokens"]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=mergeable, special_tokens={t["content"]: t["id"] for t in added})


@lru_cache(maxsize=2)
def token_pieces(ranks: str) -> pa.Array:
    """The bytes of each id, and an empty last entry for ids that the vocabulary lacks."""
    encoding = byte_encoding(ranks)
    special = {encoding.encode_single_token(t): t.encode() for t in encoding.special_tokens_set}
    pieces = special | dict(zip(map(encoding.encode_single_token, encoding.token_byte_values()), encoding.token_byte_values()))
    return pa.array([pieces.get(i, b"") for i in range(encoding.n_vocab + 1)], pa.binary())


class WordCutter:
    """Cuts texts before a single space that a visible character follows; no token spans that border.

    A space before one of the ``added`` tokens stays with the white space before it.
    """

    def __init__(self, added: list[str]):
        ends = "".join(f"|{re.escape(token)}" for token in added)
        self._kept = re.compile(rf" (?:\s|\Z{ends})")
        self._cut = re.compile(rf"(?= (?!\Z|\s{ends}))")

    def __call__(self, text: str) -> list[str]:
        if "\0" in text or self._kept.search(text):
            return self._cut.split(text)
        return text.replace(" ", "\0 ").split("\0")


def _stem(word: str) -> str:
    """The word without a mark at its end."""
    return word[:-1] if word[-1:] in MARKS and word[-2:-1].isalnum() else word


def _dealt(words: set[str], parts: int) -> list[list[str]]:
    """The words to encode, in order, by the part that encodes them."""
    dealt: list[list[str]] = [[] for _ in range(parts)]
    for word in sorted({_stem(w) for w in words} | MARKS):
        dealt[zlib.crc32(word.encode()) % parts].append(word)
    return dealt


def _packed(words: list[str]) -> bytes:
    """A sorted list of words, in some five bytes a word."""
    return zlib.compress(json.dumps(words, ensure_ascii=False, separators=(",", ":")).encode(), 1)


def _unpacked(words: bytes) -> list[str]:
    return json.loads(zlib.decompress(words))


def encode_documents(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", group_bytes: int = 32_000_000) -> DataFrame:
    """The key and token ``ids`` (array of int) of every document.

    ``ranks`` is the path of a byte-level BPE's ranks file on every machine, with the
    tokenizer file beside it.  Its added tokens are single ids where they stand in a
    text; none is added.  A null or empty text has no ids, and repeated rows give theirs again.
    A task holds about ``group_bytes`` of text at a time, or one longer document.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // group_bytes))
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("key", "text"), F.lit(parts)).cast("int")).repartition("group")
    kind = docs.schema[key].dataType.simpleString()

    def cutter() -> WordCutter:
        return WordCutter(sorted(byte_encoding(ranks).special_tokens_set))

    def distinct_words(table: pa.Table) -> set[str]:
        cut, words = cutter(), set()
        for t in table.column("text"):
            words.update(cut(t.as_py()))
        return words

    def send(table: pa.Table) -> pa.Table:
        words = list(map(_packed, _dealt(distinct_words(table), parts)))
        group = table.column("group")[0].as_py()
        return pa.table([pa.array([group] * parts, pa.int32()), pa.array(range(parts), pa.int32()), pa.array(words, pa.binary())], names=["group", "part", "words"])

    def encode(table: pa.Table) -> pa.Table:
        encoding, ids_of = byte_encoding(ranks), {}

        def found(word: str) -> bytes:
            if word not in ids_of:
                ids_of[word] = array("i", encoding.encode(word, allowed_special="all")).tobytes()
            return ids_of[word]

        ids, sizes = [], []
        for words in table.column("words"):
            each = list(map(found, _unpacked(words.as_py())))
            ids.append(zlib.compress(b"".join(each), 1))
            sizes.append(zlib.compress(array("i", map(len, each)).tobytes(), 1))
        return pa.table([table.column("group"), table.column("part"), pa.array(ids, pa.binary()), pa.array(sizes, pa.binary())], names=["group", "part", "ids", "sizes"])

    def join(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = distinct_words(table)
        dealt = _dealt(words, parts)
        ids_of: dict[str, bytes] = {}
        for part, ids, sizes in zip(*(answers.column(c) for c in ("part", "ids", "sizes"))):
            ids = zlib.decompress(ids.as_py())
            ends = np.cumsum(np.frombuffer(zlib.decompress(sizes.as_py()), np.int32)).tolist()
            ids_of.update(zip(dealt[part.as_py()], (ids[a:b] for a, b in zip([0, *ends], ends))))
        for word in words - ids_of.keys():
            ids_of[word] = ids_of[word[:-1]] + ids_of[word[-1]]
        cut = cutter()
        batches = []
        for i in range(0, table.num_rows, ROWS):
            part = table.slice(i, ROWS)
            encoded = [b"".join(map(ids_of.__getitem__, cut(t.as_py()))) for t in part.column("text")]
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            batches.append(pa.table([part.column("key"), ids], names=[key, "ids"]))
        return pa.concat_tables(batches)

    words = grouped.groupBy("group").applyInArrow(send, "group int, part int, words binary")
    table = words.groupBy("part").applyInArrow(encode, "group int, part int, ids binary, sizes binary")
    return grouped.groupBy("group").cogroup(table.groupBy("group")).applyInArrow(join, f"`{key}` {kind}, ids array<int>")


def _texts(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The pieces of each list of ids, end to end."""
    flat = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
    known = np.where((flat >= 0) & (flat < len(pieces)), flat, len(pieces) - 1).astype(np.int32)
    found = pieces.take(pa.array(known))
    places, content = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1), found.buffers()[2]
    sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = places[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)].tolist()
    texts = [content[a:b].to_pybytes().decode("utf-8", "replace") if valid else None for a, b, valid in zip(ends, ends[1:], ids.is_valid().to_pylist())]
    return pa.array(texts, pa.string())


def decode_documents(encoded: DataFrame, ranks: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the ``text`` that its token ids stand for, added tokens included.

    Bytes that are no UTF-8 give the replacement character; ids that are null or that
    the vocabulary lacks give nothing.  Null ids give a null text.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = token_pieces(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, _texts(part.column(part.schema.get_field_index(ids)), pieces)], names=[*part.schema.names, text])

    schema = StructType([*encoded.schema, StructField(text, StringType())])
    return encoded.mapInArrow(joined, schema)
