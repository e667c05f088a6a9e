"""Connected components of a distributed set of links, and a union-find for links within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import work_root
from fundlens.sources.store import stage


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]``; ``root`` maps each member to its set's smallest member."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        root[np.maximum(a, b)] = np.minimum(a, b)
        while True:
            further = root[root]
            if np.array_equal(further, root):
                break
            root = further


def join_apart(rows: DataFrame, summed: DataFrame, key: str) -> DataFrame:
    """Inner join of rows with an aggregate by the same key, in which both sides are shuffled.

    Spark would reuse the aggregate's partitions and leave all rows of a key to one task. With the key spelled
    differently it deals both sides anew, and adaptive execution can then split the rows of a key that has very many.
    """
    inverted = summed.withColumn(key, F.bitwise_not(key)).withColumnRenamed(key, "inverted_key")
    return rows.join(inverted, F.col(key) == F.bitwise_not("inverted_key")).drop("inverted_key")


def _smallest(links: DataFrame, vertex: str, other: str) -> DataFrame:
    """The smallest neighbour by vertex, summed up before the shuffle."""
    return links.groupBy(F.col(vertex).alias("vertex")).agg(F.min(other).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``vertex`` and ``component`` (the smallest vertex reachable) of all linked vertices.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and loops don't
    matter, links with a null end are ignored. Every turn hangs all larger neighbours of a
    vertex, then all its smaller ones, under its smallest neighbour, until only stars remain;
    the number of turns grows with the logarithm of the longest chain. The links of each turn
    are written to the shared work folder.
    """
    spark = links.sparkSession
    ends = links.select(F.greatest("a", "b").cast("long").alias("hi"), F.least("a", "b").cast("long").alias("lo"),
                        (F.col("a") != F.col("b")).alias("real")).where("real").select("hi", "lo")
    current, before = stage(spark, work_root(spark), ends.distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or not state[0]:
            return (current.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
                    .union(current.select("lo", "lo")).distinct())
        before = state
        both = current.select(F.col("lo").alias("v"), F.col("hi").alias("n")).union(current.select("hi", "lo"))
        nearest = _smallest(both, "v", "n").withColumnRenamed("vertex", "lo")
        upper = join_apart(current, nearest, "lo").select("hi", F.least("lo", "least").alias("lo")).distinct()
        upper = stage(spark, work_root(spark), upper, "links")
        nearest = _smallest(upper, "hi", "lo").withColumnRenamed("vertex", "hi")
        lower = (join_apart(upper, nearest, "hi").where(F.col("lo") != F.col("least"))
                 .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                 .union(nearest.select("hi", "least")).distinct())
        current = stage(spark, work_root(spark), lower, "links")
