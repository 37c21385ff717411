"""Licence notices by patience alignment, and secrets kept by a forest trained on labelled findings."""

import hashlib
import random

from pyspark.sql import functions as F

from groundwatch.llm import licenses, secrets


def test_alignment_pairs_equal_words_in_order():
    rng = random.Random(3)
    for _ in range(200):
        text, template = ([rng.randrange(8) for _ in range(rng.randrange(12))] for _ in range(2))
        pairs = licenses.patience_alignment(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert licenses.patience_alignment([1, 9, 2, 3, 3, 4], [1, 2, 3, 3, 4]) == [(0, 0), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_notices_are_found_in_whole_texts(spark):
    filler = " ".join(f"w{i}" for i in range(30_000))
    granted = licenses.TEMPLATES[2].text.replace("free of charge", "at no charge")
    texts = [
        None,
        "",
        f"{filler} Released under the MIT License. {filler}",
        f"{granted}\n{granted}",
        "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.",
        "The license was lost under the table, version 2 of the story says.",
        "Released under the Foo License.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [n.license for n in r.notices] for r in licenses.scan_licenses(docs).collect()}
    assert got == {0: [], 1: [], 2: ["MIT"], 3: ["MIT", "MIT"], 4: ["CC-BY-NC", "Apache-2.0"], 5: [], 6: []}


def test_licences_of_one_family_are_told_apart():
    scan = licenses.LicenseScanner(licenses.TEMPLATES, 0.8)
    header = (
        "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
        "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    title = "GNU {} PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
    for name, license in {"General": "GPL", "Lesser General": "LGPL", "Library General": "LGPL", "Affero General": "AGPL"}.items():
        texts = [header.format(what, name, version) for what in ("program", "library", "file") for version in ("2", "2.1", "3")]
        texts += [title.format(name.upper())] if name != "Library General" else []
        assert [[n[0] for n in scan(t.encode())] for t in texts] == [[license]] * len(texts)


def test_every_template_is_found_as_its_own_licence():
    scan = licenses.LicenseScanner(licenses.TEMPLATES, 0.8)
    assert [[n[0] for n in scan(t.text.encode())] for t in licenses.TEMPLATES] == [[t.license] for t in licenses.TEMPLATES]
    assert {"ISC", "EPL", "Unlicense", "CC0", "Zlib", "BSL-1.0"} <= {t.license for t in licenses.TEMPLATES}


def finding(i):
    """A made-up finding: hashes under a credential's name are secrets, digests are not."""
    digest = hashlib.sha1(str(i).encode()).hexdigest()
    return (digest, ('token = "', "API_KEY=")[i // 2 % 2], '"', "src/a", True) if i % 2 else (digest, "commit ", " ", "src/a", False)


def test_held_out_findings_and_texts(spark):
    schema = "candidate string, before string, after string, path string, is_secret boolean"
    forest = secrets.train_forest(spark.createDataFrame([finding(i) for i in range(300)] + [(None, None, None, None, None)], schema))
    unseen = secrets.score_findings(spark.createDataFrame([finding(i) for i in range(300, 400)], schema), forest).collect()
    assert sum((r.probability > 0.5) == r.is_secret for r in unseen) >= 95
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [None, "", f'é token = "{key}" and commit {key}', "a" * 100_000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert [(r.doc_id, r.start, r.end) for r in secrets.find_secrets(docs, forest).collect()] == [(2, 11, 51)]
    assert secrets.find_secrets(docs.limit(0), forest).count() == 0
    # Made-up settings: the name and the equals sign are no part of the secret.
    names = ["API_KEY=", "export AWS_S3_SECRET_KEY_2=", "https://example.org/?token=", 'SECRET_KEY_NUMBER_1="', "password: "]
    values = [key, "Zm9vYmFyMTIzNDU2Nzg5MGFiY2Q=", "c2VjcmV0MTIzNA=="]
    texts = [(name, value) for name in names for value in values]
    docs = spark.createDataFrame([(i, name + value + ('"' if '"' in name else "\n"), None) for i, (name, value) in enumerate(texts)], "doc_id long, text string, source string")
    found = secrets.find_secrets(docs, forest, threshold=-1.0).orderBy("doc_id").collect()
    assert [(r.start, r.candidate) for r in found] == [(len(name), value) for name, value in texts]
    assert all(r.probability > 0.5 for r in found if r.candidate == key)


# Made-up credentials, each in the middle of a made-up line.
CREDENTIALS = [
    ('x = "', "Zq8Lm2Xv9Rt4Kp7Wn3Bc6Yd1", '"'),
    ("please use ", "ghp_Rk29fLq8ZxVb3Nm7TyWc5HjDp1Sa", " for now"),
    ("postgres://app:", "tr0ub4dor", "@db-1.example:5432/x"),
    ('password = "', "kV!9x#Lq2", '"'),
    ("password: ", "meadow7Kq2z", "\n"),
]
# Made-up lines without any.
PLAIN = [
    "auth.js  9bb1de03e73d3625a35d35253c03ae35\n",
    "write to robert1234@example.org now",
    "Great!!! a covid-19 test in the B2B-market on 2024-11-26, see version v1.2.3 and ORDERS$$$",
    None,
    "",
]


def test_reviewed_findings_teach_what_a_secret_is(spark, tables_medium):
    reviewed = spark.read.parquet(f"{tables_medium}/secret_findings.parquet").withColumnsRenamed({"text_before": "before", "text_after": "after"})
    held_out = F.pmod(F.xxhash64("candidate"), F.lit(4)) == 0
    model = secrets.train_forest(reviewed.filter(~held_out))
    unseen = secrets.score_findings(reviewed.filter(held_out & F.col("is_secret").isNotNull()), model).collect()
    found = [r for r in unseen if r.probability > 0.5]
    right = sum(r.is_secret for r in found)
    assert right >= 0.9 * len(found) and right >= 0.9 * sum(r.is_secret for r in unseen)
    docs = spark.createDataFrame([(i, "".join(c), "src/a") for i, c in enumerate(CREDENTIALS)] + [(-1 - i, t, None) for i, t in enumerate(PLAIN)], "doc_id long, text string, source string")
    assert {(r.doc_id, r.candidate) for r in secrets.find_secrets(docs, model).collect()} == {(i, c[1]) for i, c in enumerate(CREDENTIALS)}
    # Without labelled findings there is nothing to learn, and nothing is found.
    nothing = secrets.train_forest(reviewed.limit(0))
    assert secrets.find_secrets(docs, nothing).count() == 0
