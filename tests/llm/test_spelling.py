import random
import re
from collections import Counter

import numpy as np
import pytest

from groundwatch.llm import spelling


def edits(a: str, b: str) -> int:
    """Edit distance by the full matrix."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return row[-1]


def expected(words: list[str]) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 6).items() if c >= 5}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def grouped(spark, words):
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_variants(rows).collect()}


def made_up_words(seed: int) -> list[str]:
    """Words made up for the test, with edits of edits."""
    rng = random.Random(seed)
    base = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(40)]
    words = []
    for w in base:
        times = rng.choice([700, 130, 6])
        for _ in range(4):
            words += [w] * times
            times = max(5, times // 5)
            i = rng.randrange(len(w))
            w = rng.choice([w[:i] + w[i + 1 :], w[:i] + "c" + w[i:], w[:i] + "b" + w[i + 1 :]])
    return words


@pytest.mark.parametrize("block", [spelling.BLOCK, 7])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    words = [*made_up_words(1), None, "", "short", "é" * 300, "𝒳plained"] + ["é" * 300] * 5 + ["é" * 299 + "x"] * 30 + ["𝒳plained"] * 4
    found = grouped(spark, words)
    assert found == expected(words)
    assert any(form and form != root for form, root, *_ in found.values())


def test_pairs_within_runs_equal_brute_force():
    words = sorted({"abc" + w for w in made_up_words(2)})
    a, b = spelling.one_edit_apart(words, np.zeros(len(words), np.int64))
    assert set(zip(a.tolist(), b.tolist())) == {(i, j) for i, v in enumerate(words) for j, w in enumerate(words) if edits(v, w) == 1}


def test_no_words_give_no_rows(spark):
    assert grouped(spark, []) == {} == grouped(spark, [None, "rareword"])


def test_words_of_whole_texts_are_counted(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    texts = [None, "", "Straße STRASSE strasse-Straße", "中文letters中文Ärzte×÷ ärzte", "long " * 50_000 + "longer", "naïveté\u0000naïveté 9naïveté_"]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, n int")
    want = Counter()
    for t in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in t or "")
        want.update(w for w in re.findall("[a-z\u00c0-\u00ff]+", lower) if len(w) >= 6)
    got = Counter()
    for r in spelling.count_words(docs).collect():
        got[r.word] += r.n
    assert got == want
    rows = spark.createDataFrame([("letters", 3), ("letters", 4), ("lettter", 1)], "word string, n long")
    assert [(r.word, r.n) for r in spelling.group_variants(rows, n="n").collect()] == [("letters", 7)]
