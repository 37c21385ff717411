"""Spelling variants: words that differ from a far commoner one by a single character.

Two words of six characters or more that are one edit apart share their first three
characters or their last three.  So the vocabulary is sorted twice, as written and
backwards, and each list is searched in runs of words with the same first three.

A run is scanned with the rows of an edit matrix, of which one edit needs only a band of
three cells.  Adjacent words share the rows of their common prefix: each distinct prefix
is one step for all words behind it.  Where a prefix is more than one edit away from what
is looked for, the whole range of words behind it is skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwatch.llm.text import kept

SHARED = 3
# A run with more words is compared in pairs of blocks of about this many.
BLOCK = 20_000
# Words that are scanned at a time; small arrays stay in the processor's cache.
SCANNED = 2_000
# Distinct words that a task counts before it hands them on, some 100 MB.
COUNTED = 1_000_000
# Latin letters as they are, A-Z in lower case, anything else as a space.
LETTERS = bytes(b if b >= 0xC0 or chr(b) in "abcdefghijklmnopqrstuvwxyz" else b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 32 for b in range(256))
# Each form is at least twice as common as its variant, so no chain is longer than 2^6 steps.
DOUBLINGS = 6


def latin_words(text: str) -> list[bytes]:
    """The runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) of a text in Latin-1, A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text: str = "text", size: int = 6) -> DataFrame:
    """How often words of at least ``size`` Latin letters occur in whole texts, added up per task.

    Output: ``word`` and ``n``; a word has a row for each task that met it.  Null
    texts hold no words.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        long = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= size}
        return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(latin_words(value.as_py() or ""))
                if len(counts) >= COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(text).mapInArrow(counted, "word string, n long")


def common_prefixes(chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many characters each word of a sorted list shares with the one before it; 0 for the first."""
    shared = np.zeros(len(starts), np.int64)
    alive = np.arange(1, len(starts))
    depth = 0
    while len(alive):
        alive = alive[(sizes[alive] > depth) & (sizes[alive - 1] > depth)]
        alive = alive[chars[starts[alive] + depth] == chars[starts[alive - 1] + depth]]
        depth += 1
        shared[alive] = depth
    return shared


def one_edit_apart(words: list[str], runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ordered pairs of positions of words that are one edit apart, within runs.

    ``words`` are sorted within each run, ``runs`` holds the number of each word's
    run, and the words of a run have their first ``SHARED`` characters in common.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    shared = common_prefixes(chars, starts, sizes)
    shared[np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])] = 0
    # One state for each word and each prefix within its reach: the range of words behind
    # the prefix, and the cells of the edit matrix one before, at and one after its length.
    word = np.arange(len(words))
    low, high = np.searchsorted(runs, runs), np.searchsorted(runs, runs, "right")
    cells = np.tile(np.array([1, 0, 1], np.int8), (len(words), 1))
    found = [(word[:0], word[:0])]
    depth = SHARED

    def character(at: np.ndarray, place: int) -> np.ndarray:
        inside = sizes[at] > place
        return np.where(inside, chars[np.where(inside, starts[at] + place, 0)], 0)

    while len(word):
        # A word that ends here is the first of its range.
        gap = sizes[word] - depth + 1
        ends = (sizes[low] == depth) & (gap >= 0) & (gap <= 2)
        ends[ends] = cells[ends, gap[ends]] == 1
        found.append((word[ends], low[ends]))
        low = low + (sizes[low] == depth)
        alive = low < high
        word, low, high, cells = word[alive], low[alive], high[alive], cells[alive]
        # The next prefixes begin where a word shares no more than the present one with its predecessor.
        begins = np.flatnonzero(shared <= depth)
        first, last = np.searchsorted(begins, low, "right"), np.searchsorted(begins, high)
        n = last - first + 1
        state = np.repeat(np.arange(len(word)), n)
        step = np.arange(len(state)) - np.repeat(np.cumsum(n) - n, n)
        edges = np.r_[begins, len(words)]
        lows = np.where(step == 0, low[state], edges[first[state] + step - 1])
        highs = np.where(step == n[state] - 1, high[state], edges[first[state] + step])
        word, before = word[state], cells[state]
        added = character(lows, depth)
        differs = [(character(word, depth + i) != added).astype(np.int8) for i in (-1, 0, 1)]
        left = np.minimum(before[:, 0] + differs[0], before[:, 1] + 1)
        middle = np.minimum(np.minimum(before[:, 1] + differs[1], before[:, 2] + 1), left + 1)
        right = np.minimum(before[:, 2] + differs[2], middle + 1)
        # Cells beyond the end of the word that is looked for count for nothing.
        room = sizes[word] - depth
        cells = np.stack([np.where(room >= i, c, 2) for i, c in enumerate((left, middle, right))], axis=1)
        near = cells.min(axis=1) <= 1
        word, low, high, cells = word[near], lows[near], highs[near], np.minimum(cells[near], 2)
        depth += 1
    return tuple(np.concatenate(c) for c in zip(*found))


def near_words(counted: DataFrame) -> DataFrame:
    """Each ``word`` with every ``near`` one that is one edit apart, and that one's count ``near_n``.

    ``counted`` has distinct words of at least six characters with their count ``n``.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(back).alias("back"), (F.reverse("word") if back else F.col("word")).alias("text")) for back in (False, True)]))
    sided = counted.select("n", sides.alias("side")).select("n", "side.*", F.substring("side.text", 1, SHARED).alias("head"))
    sizes = sided.groupBy("back", "head").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    mine = F.pmod(F.xxhash64("text"), F.col("blocks"))
    met = sided.join(sizes, ["back", "head"]).select("*", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    runs = met.groupBy("back", "head", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")).agg(
        F.sort_array(F.collect_list(F.struct("text", "n", "mine"))).alias("words")
    )

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("words").value_lengths().to_numpy()
            part = np.cumsum(sizes) // SCANNED
            for p in np.unique(part):
                yield found(batch.slice(int(np.searchsorted(part, p)), int((part == p).sum())))

    def found(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("words")
        text, n, mine = (lists.flatten().field(i) for i in range(3))
        runs = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        words = text.to_pylist()
        a, b = one_edit_apart(words, runs)
        within, back = (batch.column("low").to_numpy() == batch.column("high").to_numpy())[runs[a]], batch.column("back").to_numpy(zero_copy_only=False)[runs[a]]
        # Words of one block meet in a run of its own.
        new = within | (mine.to_numpy()[a] != mine.to_numpy()[b])
        pairs = []
        for i, j, turned in zip(a[new].tolist(), b[new].tolist(), back[new].tolist()):
            word, near = (words[i][::-1], words[j][::-1]) if turned else (words[i], words[j])
            # Words that share both ends have met as written.
            if not turned or word[:SHARED] != near[:SHARED]:
                pairs.append((word, near, j))
        word, near, at = zip(*pairs) if pairs else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.string()), n.take(pa.array(at, pa.int64()))], names=["word", "near", "near_n"])

    return runs.mapInArrow(scanned, "word string, near string, near_n long")


def group_variants(words: DataFrame, word: str = "word", n: str | None = None, least: int = 5, times: int = 5, size: int = 6) -> DataFrame:
    """The words of a corpus, each with the commoner spelling that it is a variant of.

    ``words`` has one row per occurrence, or column ``n`` says for how many a row
    stands (see ``count_words``).  Words of at least ``size`` characters (six or
    more) with at least ``least`` occurrences count; null and shorter ones do not.  Output:
    ``word``; ``form``, its commonest near word (ties: the smallest), if that is at
    least ``times`` (two or more) as common, else null; ``root``, the end of the chain of
    forms, or the word itself; ``n``; ``n_near``, how many words are one edit away; and
    ``form_n``.
    """
    if size < 2 * SHARED or times < 2:
        raise ValueError("size must be 6 or more, and times 2 or more")
    occurrences = F.sum(n) if n else F.count(F.lit(1))
    counted = kept(words.filter(F.length(word) >= size).groupBy(F.col(word).alias("word")).agg(occurrences.alias("n")).filter(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    related = -F.col("best.rank") >= times * F.col("n")
    rows = kept(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(related, F.col("best.near")).alias("form"), F.when(related, -F.col("best.rank")).alias("form_n")
        )
    )
    roots = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        # The root so far of each root so far: every round doubles the steps taken.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = kept(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
