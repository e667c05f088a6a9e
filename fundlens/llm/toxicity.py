"""Toxic passages: maximum-scoring segments over token log-odds, judged by extreme-value statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.words import DISTINCT_BYTES, owners, split_words, text_slices
from fundlens.session import work_root
from fundlens.sources.store import stage

BUCKETS = 1 << 18
FIT_ROWS = 50_000
PREFIXES = (4, 5, 6, None)
PRIOR_TEXTS = 1.0
DRIFT = 0.25
ERRORS = 1.5
SIGNIFICANT = 0.05


@dataclass
class ToxicityModel:
    """Log-odds by token bucket; ``rate`` and ``scale`` of the extreme-value law of clean texts; the final logistic curve."""

    weights: np.ndarray
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    bias: float = -3.0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token buckets of each distinct word, the distinct word at every place, and the texts' offsets.

    A word's tokens are its lower-case letters whole and their first 4, 5 and 6, so that the
    forms of a stem share evidence. Words without letters have the empty token.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(encoded.dictionary), r"\PL+", "").dictionary_encode()
    digest = xxhash.xxh64_intdigest
    columns = []
    for size in PREFIXES:
        part = plain.dictionary if size is None else pc.utf8_slice_codeunits(plain.dictionary, 0, size)
        part = part.dictionary_encode()
        buckets = np.array([digest(w, size or 0) % BUCKETS for w in part.dictionary.to_pylist()], np.int64)
        columns.append(buckets[part.indices.to_numpy()] if len(part) else np.empty(0, np.int64))
    places = plain.indices.to_numpy()[encoded.indices.to_numpy()] if len(words) else np.empty(0, np.int64)
    return np.column_stack(columns), places, offsets


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring stretches (start, end, score) of a sequence, in one pass from left to right.

    Only positive places can begin or end one, so the pass goes over those; the running total carries the rest.
    Each candidate keeps the totals before and after it, and a link to the nearest earlier candidate that began lower.
    A new one joins that candidate if it also ended lower than the new one; the joined one is tried again. Following
    links instead of single steps keeps the time in proportion to the sequence's length.
    """
    total = np.cumsum(scores)
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, after = at, float(total[at] - scores[at]), float(total[at])
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                break
            start, _, before, _, link = found[k]
            del found[k:]
            k = link
        found.append((start, at + 1, before, after, k))
    return [(start, end, after - before) for start, end, before, after, _ in found]


def _scored(texts: pa.Array, weights: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and segments of each text. A word weighs as its most toxic token."""
    buckets, places, offsets = _tokens(texts)
    scores = weights[buckets].max(axis=1)[places] if len(places) else np.empty(0)
    for start, end in zip(offsets[:-1], offsets[1:]):
        here = scores[start:end]
        yield end - start, segments(here) if end > start and here.max() > 0 else []


def _evidence(words: int, found: list[tuple[int, int, float]], model: ToxicityModel) -> tuple[float, list[tuple]]:
    """Sum of the significant segments' standardised scores, and these segments with their p-values."""
    kept, total = [], 0.0
    for start, end, score in found:
        expected = model.scale * max(words, 1) * np.exp(-model.rate * score)
        p = float(-np.expm1(-expected))
        if p <= SIGNIFICANT:
            kept.append((start, end, score, p))
            total -= float(np.log(max(expected, 1e-300)))
    return float(np.log1p(total)), kept


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds of each token among toxic against clean texts, less ``ERRORS`` standard errors and never beyond 0.

    The Dirichlet prior gives every token ``PRIOR_TEXTS`` texts, shared by the labels as all tokens are, so a token
    seen a few times stays near 0.
    """
    share = counts.sum(axis=1, keepdims=True) / counts.sum()
    seen = counts + PRIOR_TEXTS * share
    odds = np.log(seen / (seen.sum(axis=1, keepdims=True) - seen))
    delta, error = odds[1] - odds[0], np.sqrt(1 / seen[0] + 1 / seen[1])
    return (np.sign(delta) * np.maximum(np.abs(delta) - ERRORS * error, 0)).astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from the texts of up to ``rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with another label are left out, and repeated ones count once.
    The numbers of texts with each token are summed on the cluster into a table of fixed size. The extreme-value law is
    fitted to the best segments of clean texts, and a logistic curve turns evidence into a probability. Without both labels every score is next to 0.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    sample = stage(spark, work_root(spark), docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "toxic").distinct(), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for part in text_slices(batches, limit=DISTINCT_BYTES):
            buckets, places, offsets = _tokens(part.column("text"))
            toxic, text = part.column("toxic").to_numpy(), owners(offsets)
            for column in buckets.T:
                once = np.unique(text * BUCKETS + column[places])  # a token that fills a text still counts as one
                np.add.at(sums, (toxic[once // BUCKETS], once % BUCKETS), 1)
        label, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bucket), pa.array(sums[label, bucket])],
                                         ["label", "bucket", "n"])
    counts = np.zeros((2, BUCKETS))
    summed = sample.mapInArrow(count, "label long, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    table = summed.toArrow()  # two counts a bucket at most
    counts[table["label"].to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    if not counts.sum(axis=1).all():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), slope=0.0, bias=-np.inf)
    model = ToxicityModel(_log_odds(counts) - np.float32(DRIFT))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=DISTINCT_BYTES):
            yield pa.RecordBatch.from_pylist([
                {"toxic": toxic, "words": int(words), "best": max((s for *_, s in found), default=0.0), "scores": [s for *_, s in found]}
                for toxic, (words, found) in zip(part.column("toxic").to_pylist(), _scored(part.column("text"), model.weights))
            ], pa.schema([("toxic", pa.int32()), ("words", pa.int64()), ("best", pa.float64()), ("scores", pa.list_(pa.float64()))]))
    scored = stage(spark, work_root(spark), sample.mapInArrow(
        score, "toxic int, words long, best double, scores array<double>"), "segment-scores")
    clean = scored.where("toxic = 0 and words > 0").select("words", "best").toArrow()  # two numbers a sampled text
    words, best = clean["words"].to_numpy(), clean["best"].to_numpy()
    above = best[best > 0]
    model.rate = min(1.0, 1 / max(float(above.mean()), 1e-3)) if len(above) else 1.0
    model.scale = len(words) / float((words * np.exp(-model.rate * best)).sum())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_evidence(n, [(0, 0, s) for s in scores], model)[0]
                     for n, scores in zip(batch.column("words").to_pylist(), batch.column("scores").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.float64())], ["toxic", "evidence"])
    judged = scored.mapInArrow(judge, "toxic int, evidence double").toArrow()
    model.slope, model.bias = _logistic(judged["evidence"].to_numpy(), judged["toxic"].to_numpy().astype(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias by Newton's method; a small penalty on the slope keeps separable labels finite."""
    design, beta = np.column_stack((x, np.ones_like(x))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - [0.1 * beta[0], 0.01 * beta[1]]
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + np.diag([0.1, 0.01]), slope)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row a document: ``doc_id``, ``score`` (0 to 1) and ``passages``, the significant toxic passages.

    Passages hold ``start`` and ``end`` (word numbers), ``score`` and ``p``, the chance that a clean text of the
    same length has a passage as strong. Null and empty texts have no passage and the score of such texts. Only
    ``text`` counts; repeated rows are scored alike.
    """
    kind = "doc_id long, score double, passages array<struct<start: int, end: int, score: double, p: double>>"
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("p", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=DISTINCT_BYTES):
            judged = [_evidence(n, found, model) for n, found in _scored(part.column("text"), model.weights)]
            chance = 1 / (1 + np.exp(-np.clip(model.slope * np.array([x for x, _ in judged]) + model.bias, -700, 700)))
            spans = [[dict(zip(("start", "end", "score", "p"), s)) for s in kept] for _, kept in judged]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(chance, pa.float64()),
                                              pa.array(spans, pa.list_(passage))], ["doc_id", "score", "passages"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, kind)
