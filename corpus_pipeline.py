"""From raw documents to training sequences: filter, deduplicate, mask, mix and pack."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwatch.llm import line_quality, mixing, packing, personal_data, simhash
from groundwatch.session import run_folder
from groundwatch.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and the lines that too many others share."""
    return _counted(line_quality.keep_quality(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return _counted(personal_data.mask_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until each source has its share of the words."""
    sized = docs.withColumn("_words", mixing.word_count(F.col("text")))
    mixed = mixing.mix_sources(sized, mixing.cycled_weights(docs), size="_words")
    return mixing.repeat_rows(mixed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, one row per piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("privacy", privacy),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``; each writes its result and the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
