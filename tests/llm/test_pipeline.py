"""The pipeline from raw documents to token sequences, stage by stage."""

import random

import corpus_pipeline


def test_stages_filter_mask_mix_and_pack(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=120)), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100, rows[0][1] + "!", "en", "s1", 0), (101, rows[0][1], "en", None, 0)]
    rows += [(102, None, None, None, None), (103, "too short", "en", "s1", 9)]
    rows[1] = (1, rows[1][1] + " ann@example.org", "en", "s1", 0)  # made up
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality"]) == {*range(60), 100, 101}
    assert set(kept["near_duplicates"]) == set(range(60))
    assert kept["privacy"][1].text.endswith(" [EMAIL]")
    assert all(r.n_chars == len(r.text) for r in kept["privacy"].values())
    sequences = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        sequences[piece.sequence_id] = sequences.get(piece.sequence_id, 0) + piece.length
    assert sequences and max(sequences.values()) <= 2048
