import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from groundwatch.llm import line_quality, repeats
from groundwatch.llm.line_quality import Limits


def plain_rest(docs, width):
    """Words that stay, comparing every window with every earlier document."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in docs}
    seen, out = set(), {}
    for k in sorted(words):
        w = words[k]
        windows = [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        gone = {i + j for i, x in enumerate(windows) if x in seen for j in range(width)}
        out[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
        seen |= set(windows)
    return out


def test_repeats_match_comparing_all_windows(spark):
    rng = random.Random(8)
    shared = [rng.choices("abcdefghijklmnop", k=rng.randrange(8, 60)) for _ in range(12)]
    docs = []
    for key in rng.sample(range(-50, 1000), 150):
        parts = [rng.choice([rng.choice(shared), rng.choices("abcdefghijklmnop", k=9), rng.choice(shared)[3:20]]) for _ in range(rng.randrange(6))]
        docs.append((key, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    docs += [(2000, None), (2001, ""), (2002, " x y\x1cz"), (2003, " ".join("ab" * 40)), (2004, " ".join("ab" * 30))]
    frame = spark.createDataFrame([*docs, (None, "no key " * 20)], "doc_id long, text string").withColumn("group", F.lit("clash"))
    for width in (13, 4):
        for group_bytes in (500, 10_000_000):
            got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(frame, width, group_bytes=group_bytes).collect()}
            assert got == plain_rest(docs, width)
    assert repeats.remove_repeats(frame.limit(0)).count() == 0


def test_a_group_sends_each_run_once():
    table = pa.table({"_key": [5, 3, 9], "_text": [b"| " * 5000, b"| " * 3000, b"a b c d e f g h i j k l m n"]})
    group = repeats._Group(table, 13, 4)
    assert sum(len(codes) for _, codes in group.probes()) == 4 * (1 + 8)
    sent = [(codes, keys) for _, codes, keys in group.windows(np.flatnonzero(group.left >= 13))]
    assert sum(len(codes) for codes, _ in sent) == 8 * (1 + 2)
    assert sorted(np.frombuffer(b"".join(keys for _, keys in sent), np.int64).tolist()) == [3, 9, 9]


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_of_odd_texts():
    rng = random.Random(1)
    texts = ["", " \n ", "a", "a a a a", "é ß x\x1cy 😀\n\nq\nq \nq", "# * <b>&amp;"] + ["".join(rng.choices("ab \n*é", k=200)) for _ in range(50)]
    for text in texts:
        assert line_quality.text_statistics(text.encode()) == plain_statistics(text)


def test_shared_lines_go_and_depleted_documents_are_rejected(spark):
    rng = random.Random(2)

    def line(n):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))

    footer, article = line(30), "\n".join(line(20) for _ in range(15))
    rows = [(i, f"{line(60)}\n{footer.upper()} ", "h") for i in range(40)]
    rows += [(100 + i, f"{line(10)}\n{footer}\n{footer}", "h") for i in range(3)]  # little but footer
    rows += [(200 + i, article, "h") for i in range(60)]  # copies of one article
    rows += [(300, f"{line(60)}\n{footer}", "other"), (301, None, "h"), (302, "too short", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("kept", F.lit(1))
    got = {r.doc_id: r for r in line_quality.quality_verdicts(docs).collect()}
    assert {k for k, r in got.items() if not r.kept} == {100, 101, 102, 301, 302}
    assert got[0].n_removed == 30 and got[100].n_removed == 60 and got[300].n_removed == 0 and got[250].n_removed == 0
    texts = {r.doc_id: r.text for r in line_quality.keep_quality(docs).collect()}
    assert texts[0] == rows[0][1].split("\n")[0] and texts[300] == rows[-3][1] and len(texts) == 101
    assert line_quality.keep_quality(docs.limit(0), Limits()).count() == 0


def brute_force(rows, limits):
    """Words that each document loses and its verdict, from sets of distinct texts."""
    normal = lambda line: " ".join(line.lower().split())
    carriers = defaultdict(set)
    hosts = Counter(host for _, _, host in rows)
    for _, text, host in rows:
        for line in text.split("\n"):
            carriers[host, normal(line)].add(normal(text))
    out = {}
    for i, text, host in rows:
        n = len(text.split())
        lost = sum(len(line.split()) for line in text.split("\n") if len(carriers[host, normal(line)]) > max(limits.line_documents, limits.line_share * hosts[host]))
        out[i] = lost, n >= limits.words and n - lost >= limits.stay * n
    return out


@pytest.mark.parametrize("own, stays", [(5, False), (9, False), (15, False), (60, True)])
def test_pages_of_little_but_shared_lines_are_rejected(spark, own, stays):
    rng = random.Random(own)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu = "\n".join(words(12) for _ in range(10))
    rows = [(i, f"{menu}\n{words(own)}", "h") for i in range(60)] + [(100 + i, f"{menu}\n{words(own)}", "few") for i in range(20)]
    rows += [(200 + i, words(80), "h") for i in range(10)] + [(300 + i, rows[0][1], "copies") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.n_removed, r.kept) for r in line_quality.quality_verdicts(docs).collect()}
    assert got == brute_force(rows, Limits()) and got[0] == (120, stays) and got[100][1] and got[300][1]


def test_each_row_has_the_verdict_of_its_own_text(spark):
    rng = random.Random(8)
    good = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))
    rows = [(None, good, "h", 1), (None, "short", "h", 2), (7, "short", None, 3), (7, good + " end", None, 4), (7, good + " end", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _removed int").withColumn("removed", F.lit("own"))
    found = line_quality.keep_quality(docs)
    assert found.columns == docs.columns and sorted(r._removed for r in found.collect()) == [1, 4, 5]
