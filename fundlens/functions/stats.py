"""Distributed statistics helpers built from Spark aggregates and windows.

* ``exact_quantiles``: exact linear-interpolation percentiles of a column, pooled
  or per group, without holding a group's values in one task.
* ``histogram``: equal-width bins from minimum to maximum, empty bins included.
* ``count_before`` and ``min_ranks``: places in a total order without sorting all rows in one task.
* ``dense_ids``: distinct positive surrogate keys, deterministic across reruns.
* ``t_test_p_value``: two-sided p-value of a correlation's t-test as a column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import work_root
from fundlens.sources.store import stage

# Value buckets used to split each group before exact ranking; each bucket
# holds about 1/QUANTILE_BUCKETS of its group.
QUANTILE_BUCKETS = 1024
# Hash buckets for surrogate-key numbering.
ID_BUCKETS = 1024


def exact_quantiles(df: DataFrame, value: str, quantiles: dict[str, float],
                    by: Sequence[str] = (), interpolate: bool = True, few_groups: bool = False) -> DataFrame:
    """Exact percentiles with linear interpolation at position q * (n - 1).

    Without ``interpolate``, the smallest value that at least a share q of all values doesn't exceed.
    ``few_groups`` says that there are at most some hundred groups; their edges then go to the rows instead of rows to the groups.

    Three distributed passes, none of which holds a group's values in one task:
    approximate bucket edges per group (a bounded sketch), counts per (group,
    bucket, value) with map-side combining, and exact ranks only inside the few
    buckets that hold a wanted position, taken over (value, count) pairs so a
    value repeated a billion times is one row. The edges are joined to
    their group's rows and dropped before the next shuffle. Returns one row per group with a column per quantile name.
    """
    pooled = not by
    by = list(by) or ["_all"]
    src = df.withColumn("_all", F.lit(0)) if pooled else df
    base = src.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    n_edges = QUANTILE_BUCKETS - 1
    edges_q = [i / QUANTILE_BUCKETS for i in range(1, QUANTILE_BUCKETS)]
    sketch = base.groupBy(*by).agg(F.percentile_approx("_v", edges_q, 10000).alias("_edges"),
                                   F.count("*").alias("_n"))
    sketch = F.broadcast(sketch) if pooled or few_groups else sketch  # 8 KB a group
    bucketed = _with_count_below(base.join(sketch, by), F.col("_edges"), "_v", n_edges, "_b")
    # Distinct values with multiplicities, per bucket.
    vc = bucketed.groupBy(*by, "_n", "_b", "_v").agg(F.count("*").alias("_c"))
    per_bucket = vc.groupBy(*by, "_n", "_b").agg(F.sum("_c").alias("_bc"))
    w_b = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_off", F.coalesce(F.sum("_bc").over(w_b), F.lit(0)))
    # Wanted 0-based ranks.
    wanted = []
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1) if interpolate else (F.ceil(F.lit(q) * F.col("_n")) - 1).cast("double")
        wanted.append(F.struct(F.lit(name).alias("name"), pos.alias("pos"),
                               F.floor(pos).cast("long").alias("lo"),
                               F.ceil(pos).cast("long").alias("hi")))
    targets = (per_bucket.select(*by, "_n").distinct()
               .select(*by, F.explode(F.array(*wanted)).alias("t"))
               .select(*by, "t.name", "t.pos", F.explode(F.array("t.lo", "t.hi")).alias("_rank")))
    hit = (targets.join(per_bucket, by, "inner")
           .filter((F.col("_rank") >= F.col("_off")) & (F.col("_rank") < F.col("_off") + F.col("_bc")))
           .select(*by, "_b", "_off", "name", "pos", "_rank"))
    need = hit.select(*by, "_b", "_off").distinct()
    w_v = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (vc.join(need, by + ["_b"], "inner")
              .withColumn("_end", F.col("_off") + F.sum("_c").over(w_v))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    picked = (hit.join(ranked, by + ["_b", "_off"], "inner")
              .filter((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end")))
              .groupBy(*by, "name", "pos")
              .agg(F.min(F.when(F.col("_rank") == F.floor("pos"), F.col("_v"))).alias("_lo_v"),
                   F.min(F.when(F.col("_rank") == F.ceil("pos"), F.col("_v"))).alias("_hi_v"))
              .withColumn("_q", F.col("_lo_v") + (F.col("pos") - F.floor("pos")) * (F.col("_hi_v") - F.col("_lo_v"))))
    out = picked.groupBy(*by).pivot("name", list(quantiles)).agg(F.first("_q"))
    return out.drop("_all") if pooled else out


def _with_count_below(df: DataFrame, edges: Column, v: str, n_edges: int, out: str) -> DataFrame:
    """Adds ``out``: how many of the sorted ``edges`` lie strictly below ``v``.

    A binary search folded over log2(n_edges) steps with ``aggregate``, so the
    work per row is logarithmic and the expression stays small.
    """
    levels = max(1, n_edges.bit_length())
    steps = F.array(*[F.lit(1 << k) for k in range(levels - 1, -1, -1)])
    value = F.col(v)

    def step(acc, width):
        probe = acc + width
        return F.when((probe <= n_edges) & (F.try_element_at(edges, probe) < value), probe).otherwise(acc)

    return df.withColumn(out, F.aggregate(steps, F.lit(0), step))


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram of a column's non-NULL values.

    With lo the minimum, hi the maximum and w = (hi - lo) / bins, bin b covers
    [lo + (b-1)w, lo + bw); the last bin also holds hi; if hi = lo all values are
    in bin 1. One row per bin, empty bins included: bin, bin_start, bin_end, count.
    """
    v = df.select(F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    bounds = v.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    # Division may round a value on an edge into the bin beside it; the edges as returned decide.
    guess = F.least(F.floor((F.col("_v") - F.col("lo")) / w).cast("int") + 1, F.lit(bins))
    start = lambda b: F.col("lo") + (b - 1) * w
    exact = (F.when((guess < bins) & (F.col("_v") >= start(guess + 1)), guess + 1)
             .when((guess > 1) & (F.col("_v") < start(guess)), guess - 1).otherwise(guess))
    counted = (v.crossJoin(F.broadcast(bounds))
               .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(exact))
               .groupBy("bin").agg(F.count("*").alias("count")))
    grid = (bounds.filter(F.col("lo").isNotNull())
            .select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .select("bin",
                    start(F.col("bin")).alias("bin_start"),
                    F.when(F.col("bin") == bins, F.col("hi"))
                    .otherwise(start(F.col("bin") + 1)).alias("bin_end")))
    return (grid.join(counted, "bin", "left")
            .select(F.col("bin").cast("int"), "bin_start", "bin_end",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def count_before(df: DataFrame, order: Sequence[Column], name: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Adds ``name``: how many rows (or how much ``weight``) come before each row in ``order``, within its group ``by``.

    Rows are partitioned by ranges of the order and stored with their range's number. A row's count is that of the
    earlier ranges plus that of earlier rows in its own, so no task sorts more than a range. Equal rows take places one after another.
    """
    spark = df.sparkSession
    ranged = stage(spark, work_root(spark), df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    size = F.col(weight) if weight else F.lit(1)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if by:
        earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row a range and group: a task's range holds several groups only where these are small.
    offsets = ranged.groupBy(*by, "_range").agg(F.sum(size).alias("_size")).withColumn(
        "_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    return (ranged.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0))).join(offsets, [*by, "_range"])
            .withColumn(name, F.col("_offset") + F.col("_within")).drop("_range", "_within", "_offset"))


def min_ranks(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """``key`` and one rank per entry of ``values``, smallest value first; ties share the lowest rank, NULL has none.

    Each different value is counted once, whatever the number of rows that have it. ``key`` must be unique.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), v.cast("double").alias("value")) for n, v in values.items()]))
    rows = df.select(key, pairs.alias("pair")).select(key, "pair.*").where("value is not null")
    counts = rows.groupBy("measure", "value").agg(F.count("*").alias("n"))
    ranked = count_before(counts, [F.col("value")], "before", by=["measure"], weight="n")
    return rows.join(ranked, ["measure", "value"]).groupBy(key).agg(*[
        (F.max(F.when(F.col("measure") == n, F.col("before"))) + 1).cast("int").alias(n) for n in values])


def dense_ids(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Number the distinct key tuples of ``df`` 1..n (order not meaningful).

    Keys are spread over hash buckets; each bucket is numbered by a window over
    itself and shifted by the sizes of the buckets before it. The result depends
    only on the key values, so recomputing a lost partition gives the same ids.
    """
    keys = list(keys)
    distinct = df.select(*keys).distinct().withColumn(
        "_bucket", F.pmod(F.xxhash64(*keys), F.lit(ID_BUCKETS)))
    sizes = distinct.groupBy("_bucket").agg(F.count("*").alias("_size"))
    # One row per bucket: ID_BUCKETS rows at most, so a single-partition window is fine.
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    w = Window.partitionBy("_bucket").orderBy(*keys)
    return (distinct.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
            .withColumn(name, (F.col("_offset") + F.row_number().over(w)).cast("long"))
            .drop("_bucket", "_offset"))


def t_test_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of the t-test that a correlation r over n pairs is zero.

    With nu = n - 2 degrees of freedom, s = |r| and c = 1 - r^2, the Student-t
    probability A = P(|T| < t) has a finite series (Abramowitz and Stegun 26.7.3-4):
    even nu: A = s * sum(a_k), a_0 = 1, a_k = a_(k-1) * c * (2k-1)/(2k), k < nu/2;
    odd nu:  A = (2/pi) * (asin(s) + s*sqrt(c) * sum(b_k)), b_0 = 1,
             b_k = b_(k-1) * c * 2k/(2k+1), k <= (nu-3)/2 (no sum when nu = 1).
    p = 1 - A, clamped to [0, 1]; NULL for nu < 1; 0 when |r| = 1.
    """
    nu = (n - 2).cast("long")
    s = F.abs(r)
    c = 1 - r * r

    def series(k_max: Column, ratio) -> Column:
        ks = F.when(k_max >= 1, F.sequence(F.lit(1).cast("long"), k_max)).otherwise(
            F.array().cast("array<bigint>"))
        init = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
        return F.aggregate(
            ks, init,
            lambda acc, k: F.struct(
                (acc["term"] * c * ratio(k)).alias("term"),
                (acc["total"] + acc["term"] * c * ratio(k)).alias("total")),
            lambda acc: acc["total"])

    even = s * series(F.floor(nu / 2).cast("long") - 1, lambda k: (2 * k - 1) / (2 * k))
    odd = F.lit(2.0 / math.pi) * (F.asin(s) + F.when(nu >= 3, s * F.sqrt(c) * series(
        F.floor((nu - 3) / 2).cast("long"), lambda k: (2 * k) / (2 * k + 1))).otherwise(F.lit(0.0)))
    a = F.when(nu % 2 == 0, even).otherwise(odd)
    p = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - a))
    return F.when((nu < 1) | r.isNull(), F.lit(None).cast("double")).when(s >= 1, F.lit(0.0)).otherwise(p)
