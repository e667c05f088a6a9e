"""Exact histogram of encoded lengths, with the answers it holds for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.tokens import WordTokenizer, tokenizer_path
from fundlens.llm.words import DISTINCT_BYTES, text_slices


def token_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row a document with its encoded length in ``tokens``; null and empty texts have 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer.load(tokenizer_path(tokenizer, "word_bpe_49k.json"))
        for part in text_slices(batches, limit=DISTINCT_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(encoder.counts(part.column("text")), pa.int64())], ["tokens"])
    return docs.select(F.col("text").cast("string")).mapInArrow(run, "tokens long")


def context_limits(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What each context limit keeps of the corpus; one row for every length that occurs.

    ``context_limit`` is the length, ``documents`` how many documents have exactly it, ``longer_documents``
    how many exceed it, ``quantile`` the share of documents at or below it, ``kept_tokens`` the corpus total
    when every document is cut at it, and ``total_tokens`` the uncut total. For a limit between two rows the kept
    total is the lower row's plus the difference of the limits times its ``longer_documents``.
    Documents are first summed up by length, so the suffix sums run over distinct lengths only.
    Repeated rows count each time; an empty table gives no rows.
    """
    lengths = token_lengths(docs, tokenizer).groupBy("tokens").agg(F.count("*").alias("documents"))
    every = Window.partitionBy()
    longer = Window.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.coalesce(F.sum("documents").over(longer), F.lit(0))
    rest_tokens = F.coalesce(F.sum(F.col("documents") * F.col("tokens")).over(longer), F.lit(0))
    total = F.sum(F.col("documents") * F.col("tokens")).over(every)
    return lengths.select(
        F.col("tokens").alias("context_limit"), "documents", rest.alias("longer_documents"),
        (1 - rest / F.sum("documents").over(every)).alias("quantile"),
        (total - rest_tokens + rest * F.col("tokens")).alias("kept_tokens"), total.alias("total_tokens"))
