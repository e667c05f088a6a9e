"""Investors as savers: segments by buying habits, and the return of every regular savings plan."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import sqltext as _q
from fundlens.functions.columns import exact_sum
from fundlens.functions.stats import exact_quantiles
from fundlens.operators.cleaning import TXN_SQL_CTE

PURCHASES = ["SIP", "Lumpsum"]
NEWTON_TURNS = 32


def investor_segments(txn_clean: DataFrame) -> DataFrame:
    """Score each investor from 1 to 5 by how recently, how often and for how much they bought.

    A score is 1 plus the number of fifths of all investors that do strictly worse, so equal investors share it. It follows
    from four values of each measure, which are found without ranking all investors in one task.
    """
    latest = txn_clean.agg(F.max("transaction_date").alias("latest"))
    bought = txn_clean.where(F.col("transaction_type").isin(PURCHASES)).groupBy("investor_id").agg(
        F.max("transaction_date").alias("last_bought"), F.count("*").alias("purchase_count"),
        exact_sum("amount_inr", 2).alias("invested_inr"))
    per = bought.crossJoin(F.broadcast(latest)).select(
        "investor_id", F.datediff("latest", "last_bought").alias("recency_days"), "purchase_count", "invested_inr")
    measures = {"recency": -F.col("recency_days"), "frequency": F.col("purchase_count"), "money": F.col("invested_inr")}
    values = per.select(F.explode(F.create_map(*[
        part for name, value in measures.items() for part in (F.lit(name), value.cast("double"))])).alias("measure", "value"))
    fifths = exact_quantiles(values, "value", {f"q{k}": k / 5 for k in range(1, 5)}, by=["measure"], interpolate=False,
                             few_groups=True)
    limits = fifths.agg(F.map_from_entries(F.collect_list(
        F.struct("measure", F.array("q1", "q2", "q3", "q4")))).alias("limits"))  # three entries
    score = lambda name: (1 + F.size(F.filter(F.col("limits")[name], lambda x: x < measures[name]))).cast("int")
    scored = per.crossJoin(F.broadcast(limits)).withColumns({f"{name}_score": score(name) for name in measures})
    return scored.drop("limits").withColumn("segment", F.concat(*[F.col(f"{name}_score").cast("string") for name in measures]))


def _yearly_growth(years: pd.Series, sizes: pd.Series) -> pd.Series:
    """The logarithm x of yearly growth at which the payments (``years`` ago, log share ``sizes`` of the final value) grow to 1.

    Newton's method on the logarithm of their sum, which is convex and rises with x. It starts where the first payment alone
    would reach 1, at or above the solution, so it comes down to it without overshooting or overflow. All plans of a batch take a
    turn together, until none moves.
    """
    counts = np.array([0 if v is None else len(v) for v in years], np.int64)
    some = counts > 0
    found = np.full(len(counts), np.nan)
    if some.any():
        n, starts = counts[some], np.concatenate(([0], np.cumsum(counts[some])[:-1]))
        t, size = (np.concatenate([np.asarray(v, float) for v in column[some]]) for column in (years, sizes))
        x = np.minimum.reduceat(-size / t, starts)
        for _ in range(NEWTON_TURNS):
            grown = np.exp(size + np.repeat(x, n) * t)
            total = np.add.reduceat(grown, starts)
            closer = x - np.log(total) * total / np.add.reduceat(t * grown, starts)
            if (closer == x).all():
                break
            x = closer
        found[some] = x
    return pd.Series(found)


def sip_plan_returns(priced: DataFrame, nav: DataFrame) -> DataFrame:
    """Money-weighted yearly return (XIRR) of each investor's SIP instalments in a fund, valued at the latest prices.

    ``priced`` comes from ``price_transactions``; rows without a price or after the last date of ``nav`` are left out.
    Instalments of one day are added up first, so a plan has one entry a calendar day at most. ``xirr_pct`` is null when all
    was paid on that last date, or when it exceeds the range of a double.
    """
    last = nav.agg(F.max("date").alias("last"))
    rows = priced.where("transaction_type = 'SIP' and price is not null").join(
        F.broadcast(last), F.col("transaction_date") <= F.col("last"))
    daily = rows.groupBy("investor_id", "amfi_code", F.datediff("last", "transaction_date").alias("days")).agg(
        F.count("*").alias("paid"), F.sum("amount_inr").alias("amount"),
        F.sum(F.col("amount_inr") / F.col("price") * F.col("current_nav")).alias("value"))
    earlier = F.col("days") > 0
    plans = daily.groupBy("investor_id", "amfi_code").agg(
        F.sum("paid").alias("instalments"), F.sum("amount").alias("invested_inr"), F.sum("value").alias("value_inr"),
        F.sum(F.when(earlier, F.col("value"))).alias("grown"),
        F.collect_list(F.when(earlier, F.struct((F.col("days") / 365).alias("years"), F.log("amount").alias("size")))).alias("paid"))
    shares = F.transform("paid.size", lambda size: size - F.log("grown"))
    growth = F.pandas_udf(_yearly_growth, "double")(F.col("paid.years"), shares)
    percent = plans.withColumn("growth", growth).withColumn("xirr_pct", 100 * F.expm1(F.nanvl("growth", F.lit(None).cast("double"))))
    return percent.select("investor_id", "amfi_code", "instalments", "invested_inr", "value_inr",
                          F.when(F.col("xirr_pct") < float("inf"), F.col("xirr_pct")).alias("xirr_pct"))


def _score_sql(order: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order}) - 1) // count(*) OVER ())::INT"


INVESTOR_SEGMENTS_SQL = f"""WITH {TXN_SQL_CTE},
per AS (
  SELECT investor_id, date_diff('day', max(transaction_date), (SELECT max(transaction_date) FROM clean_txn))::INT AS recency_days,
         count(*) AS purchase_count, {_q.exact_sum('amount_inr', 2)} AS invested_inr
  FROM clean_txn WHERE transaction_type IN ('SIP', 'Lumpsum') GROUP BY 1),
scored AS (
  SELECT *, {_score_sql('recency_days DESC')} AS recency_score, {_score_sql('purchase_count')} AS frequency_score,
         {_score_sql('invested_inr')} AS money_score FROM per)
SELECT *, concat(recency_score, frequency_score, money_score) AS segment FROM scored"""
