"""Funds grouped by how their prices behave, whatever their label."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.session import work_root
from fundlens.sources.store import stage

MEASURES = ["growth", "swing", "fall"]
UNIT = 1e9  # scaled measures are whole numbers of billionths: their sums don't depend on the order of rows
SAMPLE = 2000
STARTS = 20


def _scaled(funds: DataFrame) -> DataFrame:
    """Each measure with mean 0 and deviation 1 over all funds, 0 where it doesn't vary."""
    moments = funds.agg(*[part for m in MEASURES for part in (
        F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_sd"), (F.min(m) < F.max(m)).alias(f"{m}_varies"))])
    scaled = [F.when(F.col(f"{m}_varies"), F.round((F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_sd") * UNIT)).otherwise(0)
              .cast("long").alias(m) for m in MEASURES]
    return funds.crossJoin(F.broadcast(moments)).select("amfi_code", *scaled)


def _first_centres(points: np.ndarray, groups: int) -> np.ndarray:
    """The best of ``STARTS`` clusterings of a sample, each begun at points chosen far from one another."""
    rng = np.random.default_rng(0)
    best, least = points[:groups], np.inf
    for _ in range(STARTS):
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < groups:
            far = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack((centres, points[rng.choice(len(points), p=far / far.sum())]))
        for _ in range(100):
            away = ((points[:, None] - centres) ** 2).sum(axis=2)
            own = away.argmin(axis=1)
            moved = np.array([points[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(groups)])
            if (moved == centres).all():
                break
            centres = moved
        if away.min(axis=1).sum() < least:
            best, least = centres, away.min(axis=1).sum()
    return best


def _nearest(centres: np.ndarray) -> Column:
    """Squared ``distance`` to the nearest centre and its ``number``; the smaller number on ties."""
    away = [sum((F.col(m) / UNIT - F.lit(float(x))) ** 2 for m, x in zip(MEASURES, centre)) for centre in centres]
    return F.array_min(F.array(*[F.struct(d.alias("distance"), F.lit(k).alias("number")) for k, d in enumerate(away)]))


def group_by_prices(ratios: DataFrame, drawdowns: DataFrame, groups: int = 5) -> DataFrame:
    """Each fund's group by mean daily return, logarithm of their deviation, and deepest fall; calmest group first.

    ``ratios`` come from ``sharpe_sortino`` and ``drawdowns`` from ``max_drawdown``. Funds whose price never moves are left out.
    A bounded sample of ``SAMPLE`` different funds gives the first centres; then all funds are assigned and the centres moved
    to their means until nothing changes. Only centres reach the driver, and reruns agree.
    """
    funds = ratios.where("std_daily_return > 0").join(drawdowns, "amfi_code").select(
        "amfi_code", F.col("mean_daily_return").alias("growth"), F.log("std_daily_return").alias("swing"), F.col("max_drawdown").alias("fall"))
    spark = ratios.sparkSession
    funds = stage(spark, work_root(spark), funds, "fund-measures")
    points = stage(spark, work_root(spark), _scaled(funds), "scaled-measures")
    sample = points.select(*MEASURES).distinct().orderBy(F.xxhash64(*MEASURES), *MEASURES).limit(SAMPLE).collect()
    if not sample:
        return points.select("amfi_code", F.lit(1).alias("group_no"), F.lit(0.0).alias("distance"))
    centres = _first_centres(np.array(sample, float) / UNIT, min(groups, len(sample)))
    seen = set()  # centres stay where they were when done; ties within rounding could also lead back to earlier ones
    while centres.tobytes() not in seen:
        seen.add(centres.tobytes())
        near = points.withColumn("near", _nearest(centres))
        rows = near.groupBy("near.number").agg(
            F.count("*").alias("n"), F.max(F.struct("near.distance", *MEASURES)).alias("farthest"),
            *[F.sum(F.col(m).cast("decimal(38,0)")).alias(m) for m in MEASURES]).collect()  # one row a group
        farthest = max(r["farthest"] for r in rows)[1:]
        moved = np.tile(np.array(farthest, float) / UNIT, (len(centres), 1))  # an empty group begins again there
        for r in rows:
            moved[r["number"]] = [int(r[m]) / r["n"] / UNIT for m in MEASURES]
        centres = moved
    order = sorted(range(len(centres)), key=lambda k: (centres[k][1], *centres[k]))
    return points.withColumn("near", _nearest(centres[order])).select(
        "amfi_code", (F.col("near.number") + 1).alias("group_no"), F.sqrt("near.distance").alias("distance"))
