"""Mixing of sources to target weights by entropy balancing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import work_root
from fundlens.sources.store import stage

WORD = r"[^\x20\x09-\x0D]+"
TURNS = 100
GROUP_ROWS = 1024
TOLERANCE = 1e-6


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Each source's number, ``source_size`` and ``target`` in words; ``sizes`` has ``source``, ``size`` and ``docs``.

    Sources in order of their names' code points, null last, take the weights in turn. All words are shared by
    weight; a share above ``most_copies`` times the source's size stops there and the excess goes to the others.
    That settles at one level L with target = min(most, weight * L): with the sources in order of most / weight, the
    stopped ones come first.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(number, F.lit(len(weights))).cast("int")]
    sources = sources.select("source", "source_size", number.alias("source_no"), weight.alias("weight"),
                             (most_copies * F.col("source_size")).alias("most"))
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.partitionBy())
    level = (everything - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    ratio = F.col("most") / F.col("weight")
    levels = sources.withColumn("level", level)
    reached = F.min(F.when(ratio >= F.col("level") * (1 - 1e-12), F.struct(ratio, "level"))).over(Window.partitionBy())
    return levels.withColumn("reached", reached["level"]).select(
        "source", "source_no", "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.col("reached")).alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """The tilt of each source: documents of ``size`` words are taken exp(tilt * size) times, ``most_copies`` at most.

    Of all rates that meet the sources' word targets, these are closest to taking each document once. The
    tilts maximise the concave dual problem; each Newton iteration sums words and slopes over the
    size histogram on the cluster. A step that leaves the interval known to hold the answer halves it instead.
    """
    spark, top = sizes.sparkSession, math.log(most_copies)
    full = F.col("target") >= most_copies * F.col("source_size") * (1 - 1e-9)
    tilts = targets.select("source_no", "target", F.when(full, top).otherwise(0.0).alias("tilt"),
                           F.lit(-50.0).alias("low"), F.lit(top).alias("high"))
    exponent = F.col("tilt") * F.col("size")
    words = F.col("docs") * F.col("size") * F.exp(F.least(exponent, F.lit(top)))
    for _ in range(TURNS):
        now = sizes.join(tilts, "source_no").groupBy("source_no", "target", "tilt", "low", "high").agg(
            F.sum(words).alias("words"), F.sum(F.when(exponent < top, words * F.col("size"))).alias("slope"))
        now = stage(spark, work_root(spark), now.withColumn("over", F.col("words") - F.col("target")), "tilts")
        worst = now.agg(F.max(F.abs("over") / F.greatest("target", F.lit(1.0)))).first()[0]
        if worst is None or worst < TOLERANCE:
            break
        low, high = (F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low")),
                     F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high")))
        step = F.col("tilt") - F.try_divide("over", "slope")
        tilts = now.select("source_no", "target", low.alias("low"), high.alias("high"), step.alias("step"),
                           (F.abs("over") < TOLERANCE * F.col("target")).alias("met"), "tilt").select(
            "source_no", "target", F.when(F.col("met"), F.col("tilt")).when(
                (F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
            .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high")
    return now.select("source_no", "tilt")


def _whole_copies(most_copies: int):
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        """Round one source's expected copies, largest documents first; each size makes up for the words left over before.

        A copy that exceeds what the smaller documents could make up for isn't taken.
        """
        cells = cells.sort_values("size", ascending=False)
        expected = cells["docs"] * cells["size"] * np.exp(np.minimum(math.log(most_copies), cells["tilt"] * cells["size"]))
        later = expected[::-1].cumsum()[::-1] - expected
        copies, carried = [], 0.0
        for size, docs, words, rest in zip(cells["size"], cells["docs"], expected, later):
            wanted = words + carried
            taken = min(max(round(wanted / size), 0), most_copies * docs) if size else 0
            if taken and taken * size - wanted > rest + size / 2:
                taken -= 1
            carried = wanted - taken * size
            copies.append(taken)
        return cells.assign(copies=copies)[["source_no", "size", "docs", "copies"]]
    return run


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """How often the mix takes each document: one row a document with ``copies`` from 0 to ``most_copies``.

    ``size`` is the document's number of words, ``source_size`` and ``target`` are its source's, ``taken`` is
    copies times size. See ``source_targets`` for the targets and ``balance`` for the rates; rates are rounded so that a
    source's words stay within about one small document of its target. Where several documents of a source have the same
    size, their copies are dealt out evenly in order of a hash of ``doc_id``, so runs agree; very many of them are numbered group by group. A null source is a source of
    its own; null and empty texts have size 0 and aren't taken. Repeated rows count each time.
    """
    spark = docs.sparkSession
    root = work_root(spark)
    rows = stage(spark, root, docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sizes = rows.groupBy("source", "size").agg(F.count("*").alias("docs"))
    targets = stage(spark, root, source_targets(sizes, weights, most_copies), "targets")
    named = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    numbered = stage(spark, root, named.select("source", "source_no", "source_size", "target", "size", "docs"), "cells")
    tilted = numbered.select("source_no", "size", "docs").join(balance(numbered.select("source_no", "size", "docs"),
                                                                       targets, most_copies), "source_no")
    copies = tilted.groupBy("source_no").applyInPandas(
        _whole_copies(most_copies), "source_no int, size long, docs long, copies long")
    cells = numbered.drop("docs").join(copies, ["source_no", "size"]).withColumnsRenamed({"source": "name", "size": "words"})
    joined = rows.join(cells, F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("words")))
    joined = joined.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / GROUP_ROWS)))
    parts = joined.where(F.col("docs") > GROUP_ROWS).groupBy("source_no", "size", "part").agg(F.count("*").alias("part_docs"))
    before = F.sum("part_docs").over(Window.partitionBy("source_no", "size").orderBy("part")) - F.col("part_docs")
    joined = joined.join(parts.withColumn("before", before).drop("part_docs"), ["source_no", "size", "part"], "left")
    nth = F.coalesce("before", F.lit(0)) + F.row_number().over(
        Window.partitionBy("source_no", "size", "part").orderBy(F.xxhash64(F.lit("copies"), "doc_id"), "doc_id"))
    until = lambda n: F.floor(n * F.col("copies") / F.col("docs") + 1e-6)
    return (joined.withColumn("nth", nth).withColumn("copies", until(F.col("nth")) - until(F.col("nth") - 1))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
