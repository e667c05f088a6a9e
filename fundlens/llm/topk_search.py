"""Exact top-k search by inner product with block-at-a-time pruning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 32_768
QUERY_ROWS = 8_192
BLOCK_ROWS = 256
EXACT = 1 << 53  # whole numbers up to here are exact as doubles


def quantized(vectors: DataFrame, column: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Rows without an id and vectors that are null or hold a null or non-finite component are left out. An id that
    repeats counts once, with the greatest of its vectors.
    """
    value = lambda x: x.cast("double")
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & sound)
            .select(F.col("vec_id").cast("long"), F.transform(column, lambda x: F.floor(value(x) * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def _width(table: pa.Table) -> int:
    return int(max(table["vector"].combine_chunks().value_lengths().to_numpy(), default=0))


def block_search(query: np.ndarray, own: int, ids: np.ndarray, blocks: list[np.ndarray], firsts: np.ndarray,
                 high: np.ndarray, low: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows for one query.

    A block's bound sums, over the query's terms, the weight times the term's maximum in the block (its minimum for
    a negative weight). Blocks are scored in order of their bounds until a bound falls below the k-th score.
    """
    bounds = high @ np.maximum(query, 0) + low @ np.minimum(query, 0)
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    for block in np.argsort(-bounds, kind="stable"):
        if len(best) == k and bounds[block] < best[-1]:
            break
        scores = blocks[block] @ query
        here = ids[firsts[block]:firsts[block] + len(scores)]
        good = here != own
        if len(best) == k:
            good &= scores >= best[-1]
        if good.any():
            best, best_ids = np.concatenate((best, scores[good])), np.concatenate((best_ids, here[good]))
            order = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[order], best_ids[order]
    return best_ids, best


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have a unique ``vec_id`` and ``vector``, an array of whole numbers in which the position is the term;
    terms beyond an array's end weigh 0. A query doesn't find its own id; ties go to the smaller id; with
    fewer than ``k`` others all are returned. Vectors are dealt into shards and queries into
    groups of bounded size, every pair of which is searched in one task, and the best of all shards are then merged.
    Scores are exact: sizes of products that doubles can't hold exactly raise an error.
    """
    rows, asked = vectors.count(), queries.count()
    shards = max(-(-rows // SHARD_ROWS), min(24, -(-rows // 2048)), 1)
    groups = max(1, -(-asked // QUERY_ROWS))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.select("vec_id", "vector", place(shards).alias("shard"), every(groups).alias("part"))
    posed = queries.select("vec_id", "vector", every(shards).alias("shard"), place(groups).alias("part"))

    def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
        width = max(_width(asked), _width(stored))
        found: list[tuple[np.ndarray, ...]] = []
        if asked.num_rows and stored.num_rows:
            weights, rows, ids = _matrix(asked["vector"], width), _matrix(stored["vector"], width), stored["vec_id"].to_numpy()
            if width * np.abs(weights).max(initial=0) * np.abs(rows).max(initial=0) >= EXACT:
                raise ValueError("the vectors' components are too large for exact scores")
            strongest = np.abs(rows).argmax(axis=1) if width else np.zeros(len(rows))
            order = np.lexsort((ids, strongest))  # rows with the same main term share blocks, which tightens the maxima
            rows, ids = rows[order], ids[order]
            firsts = np.arange(0, len(rows), BLOCK_ROWS)
            high, low = np.maximum.reduceat(rows, firsts), np.minimum.reduceat(rows, firsts)
            blocks = [rows[i:i + BLOCK_ROWS] for i in firsts]
            for own, query in zip(asked["vec_id"].to_pylist(), weights):
                near, scores = block_search(query, own, ids, blocks, firsts, high, low, k)
                found.append((np.full(len(near), own), near, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))
    near = posed.groupBy("shard", "part").cogroup(stored.groupBy("shard", "part")).applyInArrow(
        run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
