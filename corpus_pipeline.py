"""Preparation of a corpus for training: from raw documents to packed token sequences.

``run`` applies the stages to the documents of a data folder. Each stage is written to the shared work folder before the
next one starts, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.language import UNDETERMINED, identify_languages, language_samples
from fundlens.llm.mixing import mix_sources
from fundlens.llm.near_duplicates import near_duplicates
from fundlens.llm.packing import pack_sequences
from fundlens.llm.passages import cut_repeats, repeated_passages
from fundlens.session import work_root
from fundlens.sources.store import stage


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for these ids; rows without an id stay."""
    return docs.join(ids.select(F.col("doc_id").alias("dropped_id")), F.col("doc_id") == F.col("dropped_id"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without a letter."""
    samples = language_samples(docs)
    if not samples:  # without labels no language is told from another, but texts with letters still stay
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = identify_languages(docs, samples)
    return _without(docs, found.where(F.col("lang_pred") == UNDETERMINED))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = near_duplicates(docs, shingle_words=3, radius=3)
    return _without(docs, found.where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too; ``n_chars`` follows the text."""
    cut = cut_repeats(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares of words."""
    copies = mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("mixed_id"), "copies")
    mixed = docs.join(copies, F.col("doc_id") == F.col("mixed_id"))
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens."""
    return pack_sequences(docs, 2048)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages before keep."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, step in STAGES:
        docs = stage(spark, work_root(spark), step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
