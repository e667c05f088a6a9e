"""Comparison of funds by the stocks that they hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1500  # funds on either side of one task's comparison
WEIGHT_UNITS = 10 ** 8  # weights are whole numbers of these parts of a percent, so that sums are exact


def _compare(rows: pa.Table, least: int) -> pa.Table:
    """Pairs of one block's funds with another's (or its own) whose smaller weights add up to ``least`` or more."""
    codes, stocks, weight, first, second = (rows[c].combine_chunks() for c in ("amfi_code", "stock_symbol", "weight", "first", "second"))
    codes, stocks = codes.dictionary_encode(), stocks.dictionary_encode()
    fund, stock, weight = codes.indices.to_numpy(), stocks.indices.to_numpy(), weight.to_numpy()
    names = np.array(codes.dictionary.to_pylist(), object)
    place, sides = np.zeros(len(names), np.int64), []
    for side in (first, second):
        mine = np.flatnonzero(side.to_numpy(zero_copy_only=False))
        mine = mine[np.argsort(stock[mine], kind="stable")]
        funds = np.unique(fund[mine])
        funds = funds[np.argsort(names[funds])]
        place[funds] = np.arange(len(funds))
        sides.append((names[funds], place[fund[mine]], weight[mine], np.searchsorted(stock[mine], np.arange(len(stocks.dictionary) + 1))))
    (left, at, weight_a, cut_a), (right, to, weight_b, cut_b) = sides
    total, common = np.zeros((len(left), len(right)), np.int64), np.zeros((len(left), len(right)), np.int32)
    flat_total, flat_common = total.reshape(-1), common.reshape(-1)
    for k in range(len(cut_a) - 1):
        a, b = slice(cut_a[k], cut_a[k + 1]), slice(cut_b[k], cut_b[k + 1])
        cells = (at[a, None] * len(right) + to[b]).ravel()  # each fund holds a stock once, so no cell comes twice
        flat_total[cells] += np.minimum.outer(weight_a[a], weight_b[b]).ravel()
        flat_common[cells] += 1
    found = (total >= least) & (common > 0)
    if rows["own"][0].as_py():  # the block against itself has each pair twice
        found = np.triu(found, 1)
    i, j = np.nonzero(found)
    ordered = left[i] < right[j]
    left, right = left[i], right[j]
    return pa.table({"amfi_code_a": pa.array(np.where(ordered, left, right), pa.string()), "amfi_code_b": pa.array(np.where(ordered, right, left), pa.string()),
                     "common_stocks": common[i, j].astype(np.int64), "total": total[i, j]})


def fund_overlap(holdings: DataFrame, min_overlap: float = 15.0) -> DataFrame:
    """Pairs of funds whose latest portfolios overlap by ``min_overlap`` percent or more.

    The overlap is the sum, over the stocks that both hold, of the smaller weight. Funds are dealt into blocks of some
    ``BLOCK``, and each pair of blocks is compared by one task, stock by stock in a matrix of their funds. So no row is made
    for a pair and a stock, and memory doesn't depend on the number of funds; the number of pairs grows with its square.
    """
    latest = holdings.agg(F.max("portfolio_date").alias("latest"))
    held = (holdings.join(F.broadcast(latest), F.col("portfolio_date") == F.col("latest"))
            .where("amfi_code is not null and stock_symbol is not null").groupBy("amfi_code", "stock_symbol")
            .agg(F.max(F.coalesce("weight_pct", F.lit(0.0))).alias("weight")))
    blocks = 4 + held.select("amfi_code").distinct().count() // BLOCK
    own = F.pmod(F.xxhash64("amfi_code"), F.lit(blocks))
    weight = (F.col("weight").cast("decimal(30,8)") * WEIGHT_UNITS).cast("long")
    dealt = held.select("amfi_code", "stock_symbol", weight.alias("weight"), own.alias("block")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "amfi_code", "stock_symbol", "weight", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") <= F.col("other")).alias("first"), (F.col("block") >= F.col("other")).alias("second"),
        (F.col("block") == F.col("other")).alias("own"))
    least = int((min_overlap - 0.006) * WEIGHT_UNITS)  # what rounds to min_overlap counts
    pairs = dealt.repartition(blocks * (blocks + 1) // 2, "low", "high").groupBy("low", "high").applyInArrow(
        lambda rows: _compare(rows, least), "amfi_code_a string, amfi_code_b string, common_stocks bigint, total bigint")
    overlap = F.round(F.col("total").cast("decimal(38,0)") / WEIGHT_UNITS, 2).cast("double")
    return pairs.select("amfi_code_a", "amfi_code_b", "common_stocks", overlap.alias("overlap_pct")).where(F.col("overlap_pct") >= min_overlap)


FUND_OVERLAP_SQL = """WITH held AS (
  SELECT amfi_code, stock_symbol, max(coalesce(weight_pct, 0)) AS weight FROM portfolio_holdings
  WHERE portfolio_date = (SELECT max(portfolio_date) FROM portfolio_holdings) GROUP BY 1, 2)
SELECT a.amfi_code AS amfi_code_a, b.amfi_code AS amfi_code_b, count(*) AS common_stocks,
       round(sum(CAST(least(a.weight, b.weight) AS DECIMAL(30,8))), 2)::DOUBLE AS overlap_pct
FROM held a JOIN held b ON a.stock_symbol = b.stock_symbol AND a.amfi_code < b.amfi_code
GROUP BY 1, 2 HAVING overlap_pct >= 15"""
