"""Personal data: fixed spans against plain Python matching, learned spans, masking."""

import re

from pyspark.sql import functions as F

from groundwatch.llm import personal_data, queries

# All made up for the test.
TEXTS = [
    None,
    "",
    "write to ann@example.org or bob@mail.example.com.",
    "x" * 5000 + "@ a@b @c.d 1.2.3 1.2.3.4.5 999.1.1.1 10.0.0.1",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +49 (30) 1234-5678 or +1",
    "contact: carol (at) example (dot) org, phone (555) 123-4567",
    "é😀 10.1.1.1 é ann@example.org",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, check in kinds for m in re.finditer(p, text or "") if check(m[0]))


def test_fixed_spans_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, kind string")
    found = personal_data.find_personal_data(docs)
    fixed = found.select("doc_id", personal_data.written_spans(F.filter("found", lambda s: s["fixed"])).alias("spans"))
    got = sorted((r.doc_id, r.spans) for r in fixed.collect())
    assert got == sorted([(i, expected(t)) for i, t in enumerate(TEXTS)] * 2)


def test_counts_by_kind_match_plain_python(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in queries.personal_data(spark, str(tmp_path)).collect()}
    kinds = {i: [s.split(":")[0] for s in expected(t).split(",")] for i, t in enumerate(TEXTS)}
    assert got == {i: tuple(map(k.count, personal_data.KINDS)) for i, k in kinds.items()}


def test_masking_leaves_the_rest(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    got = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert got[0] is None and got[1] == ""
    assert got[2] == "write to [EMAIL] or [EMAIL]."
    assert got[6] == "é😀 [IP] é [EMAIL]"
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0


def test_reliability_follows_agreement():
    votes = {(1, 1, 1): 40.0, (0, 0, None): 50.0, (1, 0, 1): 5.0, (0, 1, 0): 5.0}
    chance = personal_data.estimate_reliability(votes)
    assert chance[1, 1, 1] > 0.9 and chance[0, 0, None] < 0.1


def test_masking_with_null_and_repeated_keys(spark):
    rows = [(None, "hello to everyone here, write bob@example.org", 1), (None, "ann@example.org", 2), (None, None, 3), (4, "eve@example.org wrote", 4), (4, "nothing", 5)]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, _spans int").withColumns({"_key": F.lit(1), "found": F.lit(2)})
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r._spans: r.text for r in masked.collect()} == {1: "hello to everyone here, write [EMAIL]", 2: "[EMAIL]", 3: None, 4: "[EMAIL] wrote", 5: "nothing"}
