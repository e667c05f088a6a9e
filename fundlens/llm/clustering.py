"""Centroid clustering (Lloyd's rounds) with exact whole-number distances, sharded by dimension."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import work_root
from fundlens.sources.store import stage

SHARD_WIDTH = 32
CHUNK_DISTANCES = 100_000  # of a chunk's vectors to all centroids
PARTITION_BYTES = 1 << 26
EXACT = 1 << 53  # whole numbers up to here are exact as doubles


def whole_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 256, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null, have another number of components or hold a null or non-finite one are left out.
    """
    value = lambda x: x.cast("double")
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) < float("inf")))
    return vectors.where((F.size(column) == dimensions) & sound).select(
        F.col("vec_id").cast("long"), F.transform(column, lambda x: F.floor(value(x) * scale)).alias("vector"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest hashes, in that order; ids tie by vector, null ids come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def partial_distances(columns: np.ndarray, centroids: np.ndarray, kind: type) -> np.ndarray:
    """Squared distances of vectors to centroids over some columns, exact in the type ``kind``."""
    a, b = columns.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


def cluster_sums(columns: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """Sums of the columns by cluster; the last column is the number of vectors."""
    sums = np.zeros((count, columns.shape[1] + 1), np.int64)
    order = np.argsort(labels, kind="stable")
    used, starts = np.unique(labels[order], return_index=True)
    sums[used, :-1] = np.add.reduceat(columns[order].astype(np.int64), starts)
    sums[:, -1] = np.bincount(labels, minlength=count)
    return sums


def moved(sums: np.ndarray, old: np.ndarray) -> np.ndarray:
    """Each cluster's mean rounded down; an empty cluster's centroid stays."""
    return np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), old)


def _chunks(rows: int) -> Callable:
    """Cut each batch into chunks of vectors, and these into shards of ``SHARD_WIDTH`` columns; shard 0 holds the ids."""
    kind = pa.schema([("chunk", pa.int64()), ("shard", pa.int32()), ("ids", pa.list_(pa.int64())), ("columns", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in (batch.slice(start, rows) for start in range(0, batch.num_rows, rows)):
                matrix, chunk = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1), chunk + 1
                ids = part.column("vec_id").to_pylist()
                yield pa.RecordBatch.from_pylist([
                    {"chunk": chunk, "shard": at // SHARD_WIDTH, "ids": [] if at else ids,
                     "columns": matrix[:, at:at + SHARD_WIDTH].astype("<i4").tobytes()}
                    for at in range(0, matrix.shape[1], SHARD_WIDTH)], kind)
    return run


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            part = batch.slice(k, 1)
            labels, distances = (np.frombuffer(part.column(c)[0].as_py(), "<i8") for c in ("labels", "distances"))
            yield pa.RecordBatch.from_arrays([part.column("ids").flatten(), pa.array(labels.astype(np.int32)), pa.array(distances)],
                                             ["vec_id", "cluster", "distance"])


def lloyd(vectors: DataFrame, centroids: np.ndarray, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``vec_id`` and ``vector``, arrays of whole numbers of one length) from the given centroids.

    Every round assigns each vector to its nearest centroid (squared Euclidean distance, ties to the smaller number) and
    moves centroids to the mean, rounded down; empty clusters keep theirs. Returns ``vec_id``, ``cluster`` and
    ``distance`` to the final centroids, one row a vector, repeated and null ids included, and these centroids.

    Vectors are cut into blocks of ``SHARD_WIDTH`` columns. A task measures a block against its slice of the centroids; the
    blocks' distances are added up by key, and every shard moves its own slice. Only centroids reach the driver. Sums
    that 64 bits can't hold raise an error; without vectors or centroids nothing is returned.
    """
    spark = vectors.sparkSession
    context, count = spark.sparkContext, len(centroids)
    if not count:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    wide = centroids.shape[1]
    largest = F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))
    size, total = vectors.agg(largest, F.count("*")).first()
    bound = 4 * wide * (size or 0) ** 2
    if bound >= 1 << 62 or size >= 1 << 31:
        raise ValueError("the vectors' components are too large for exact distances")
    kind, narrow = np.float64 if bound < EXACT else np.int64, np.uint32 if bound < 1 << 32 else np.int64
    stored = stage(spark, work_root(spark), vectors.mapInArrow(
        _chunks(max(1, CHUNK_DISTANCES // count)), "chunk long, shard int, ids array<long>, columns binary"), "vector-shards")
    parts = max(context.defaultParallelism, total * wide * 4 // PARTITION_BYTES)
    shards = stored.select("chunk", "shard", "columns").rdd.map(lambda r: ((r[0], r[1]), bytes(r[2]))).partitionBy(parts).persist(
        StorageLevel.MEMORY_AND_DISK)
    slices = [centroids[:, at:at + SHARD_WIDTH] for at in range(0, wide, SHARD_WIDTH)]

    def nearest(slices: list[np.ndarray]):
        def measure(row):
            (chunk, shard), columns = row
            matrix = np.frombuffer(columns, "<i4").reshape(-1, slices[shard].shape[1])
            return chunk, partial_distances(matrix, slices[shard], kind).astype(narrow)
        return shards.map(measure).reduceByKey(np.add, parts)

    def move(slices: list[np.ndarray]) -> list[np.ndarray]:
        everywhere = range(len(slices))
        labels = nearest(slices).mapValues(lambda d: d.argmin(axis=1)).flatMap(
            lambda row: [((row[0], shard), row[1]) for shard in everywhere]).partitionBy(parts)

        def add_up(row):
            (_, shard), (columns, labels) = row
            return shard, cluster_sums(np.frombuffer(columns, "<i4").reshape(len(labels), -1), labels, count)
        new = shards.join(labels, parts).map(add_up).reduceByKey(np.add).map(lambda row: (row[0], moved(row[1], slices[row[0]])))
        found = new.collectAsMap()
        return [found[shard] for shard in everywhere]
    for _ in range(rounds):
        slices = move(slices)
    assigned = nearest(slices).map(lambda row: (row[0], bytearray(row[1].argmin(axis=1).astype("<i8").tobytes()),
                                                bytearray(row[1].min(axis=1).astype("<i8").tobytes())))
    labels = spark.createDataFrame(assigned, "chunk long, labels binary, distances binary")
    points = stage(spark, work_root(spark), stored.where("shard = 0").select("chunk", "ids").join(labels, "chunk").select(
        "ids", "labels", "distances").mapInArrow(_points, "vec_id long, cluster int, distance long"), "clusters")
    shards.unpersist()
    return points, np.hstack(slices)
