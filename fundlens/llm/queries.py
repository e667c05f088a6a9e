"""The operators applied to the tables of a data folder, with production parameters; each returns its whole result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.clustering import first_centroids, lloyd, whole_vectors
from fundlens.llm.decontamination import benchmark_overlap
from fundlens.llm.fill_in_middle import fill_in_middle, original_text
from fundlens.llm.language import identify_languages, language_samples
from fundlens.llm.mixing import mix_sources
from fundlens.llm.near_duplicates import near_duplicates
from fundlens.llm.packing import pack_sequences
from fundlens.llm.passages import repeated_passages
from fundlens.llm.token_counts import context_limits
from fundlens.llm.topk_search import quantized, top_k
from fundlens.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest of all embeddings for every hundredth one."""
    vectors = quantized(_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares, exactly or nearly, with an earlier one."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled documents is held out of the fit."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return score_toxicity(docs, fit_toxicity(docs, labels.where(_fold(3) != 1))).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash components of all documents."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, radius=3)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals and quantiles of all documents for every context limit."""
    return context_limits(_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every document in a mix that weighs sources 5, 2, 1 in turn and takes none more than 3 times."""
    return mix_sources(_table(spark, data_dir, "documents"), (5, 2, 1), 3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out of the samples."""
    docs = _table(spark, data_dir, "documents")
    return identify_languages(docs, language_samples(docs.where(_fold(5) != 0))).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack_sequences(_table(spark, data_dir, "documents"), 2048).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster of 40 after 5 rounds, with the clusters' inertia and a hash of its final centroid."""
    vectors = whole_vectors(_table(spark, data_dir, "embeddings"), dimensions=64, scale=256)
    points, centroids = lloyd(vectors, first_centroids(vectors, 40, seed=2), rounds=5)
    inertia = dict(points.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
            for k, c in enumerate(centroids)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return points.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with hashes of its output and of the text read back from it."""
    return fill_in_middle(_table(spark, data_dir, "documents")).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten words of a benchmark item, and the items found."""
    found = benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "passages")
