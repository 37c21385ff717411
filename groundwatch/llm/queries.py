"""The operators applied to whole tables of documents and vectors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwatch.llm import licenses, line_quality, mixing, nearest, packing, repeats, sharding, simhash, token_alignment, word_table
from groundwatch.llm import personal_data as pii
from groundwatch.sources.tables import read_table

SHARDS = 8


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents into eight equal shards by their id, and say where each would go with a ninth."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.assign_shards(rows, "doc_id", [1.0] * SHARDS)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of each document's text and whether the quality rules keep it."""
    return line_quality.quality_verdicts(read_table(spark, sf_dir, "documents")).drop("removed")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return nearest.nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), ranks)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document when passages of an earlier one go."""
    rest = repeats.remove_repeats(read_table(spark, sf_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The spans of personal data in each document, counted by kind and written out."""
    found = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    fixed = F.filter("found", lambda s: s["fixed"])
    # Spark passes a filter's second parameter the place in the array, so the kind is no parameter.
    counts = [F.size(F.filter(fixed, lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.written_spans(fixed), 256).alias("base_sha256"), pii.written_spans(F.col("found")).alias("spans"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices in each document, and the licence of the fullest one."""
    found = licenses.scan_licenses(read_table(spark, sf_dir, "documents"))
    return found.withColumn("license", F.array_max(F.transform("notices", lambda n: F.struct(n["coverage"], n["license"])))["license"])


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how common its links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, sf_dir, "documents")
    ranks, model = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = token_alignment.align_documents(docs, ranks, model, hashed=True)
    return token_alignment.score_links(aligned).withColumnRenamed("groups", "groups_sha256")


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of each document and the text that they decode to, as hashes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = word_table.decode_documents(word_table.encode_documents(read_table(spark, sf_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
