"""Who buys which funds: monthly summaries that can be added up, and funds that the same investors bought."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.cleaning import TXN_SQL_CTE
from fundlens.operators.savings import PURCHASES
from fundlens.session import work_root
from fundlens.sources.store import stage

BUYER_BITS = 14  # 2**14 registers: a standard error of 0.8 % of the distinct buyers
AMOUNT_ITEMS = 1000  # places in the sketch of amounts: an error of about 0.3 % of the rows
MIN_INVESTORS = 20
TREE_ITEMS = 200_000  # items that one task's prefix trees may hold, some 300 bytes each


def fund_purchases(txn_clean: DataFrame) -> DataFrame:
    """SIP and lump-sum purchases of a named fund."""
    return txn_clean.where(F.col("transaction_type").isin(PURCHASES) & F.col("amfi_code").isNotNull())


def monthly_summaries(txn_clean: DataFrame) -> DataFrame:
    """One summary per fund and month: ``purchase_count`` and sketches of its ``buyers`` and ``amounts``.

    A summary's size is bounded however many purchases it stands for, and ``add_up`` joins any of them: those of new
    lines with the stored ones of their months, or those of several months.
    """
    return (fund_purchases(txn_clean).groupBy("amfi_code", F.trunc("transaction_date", "MM").alias("month"))
            .agg(F.count("*").alias("purchase_count"), F.hll_sketch_agg("investor_id", BUYER_BITS).alias("buyers"),
                 F.kll_sketch_agg_double("amount_inr", AMOUNT_ITEMS).alias("amounts")))


def add_up(summaries: DataFrame) -> DataFrame:
    """One summary per fund and month from several; an investor who is in more than one counts once."""
    return summaries.groupBy("amfi_code", "month").agg(
        F.sum("purchase_count").alias("purchase_count"), F.hll_union_agg("buyers").alias("buyers"),
        F.kll_merge_agg_double("amounts", AMOUNT_ITEMS).alias("amounts"))


def trailing_buyers(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Purchases, distinct buyers and median amount of the ``months`` months up to each month, from summaries alone.

    Each fund has a row for every month from its first purchase to the latest of any fund, also where nobody bought.
    """
    latest = F.broadcast(summaries.agg(F.max("month").alias("latest")))  # one row
    later = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k))
    # Spread by fund first: the copies for later months then meet without another shuffle.
    spans = add_up(summaries.repartition("amfi_code").withColumn("month", F.explode(later)))
    every = (summaries.groupBy("amfi_code").agg(F.min("month").alias("first")).crossJoin(latest)
             .select("amfi_code", F.explode(F.sequence("first", "latest", F.expr("interval 1 month"))).alias("month")))
    return every.join(spans, ["amfi_code", "month"], "left").select(
        "amfi_code", F.date_format("month", "yyyy-MM").alias("month"),
        F.coalesce("purchase_count", F.lit(0)).alias("purchase_count"),
        F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).alias("approx_buyers"),
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("approx_median_inr"))


def funds_bought_together(txn_clean: DataFrame, min_investors: int = MIN_INVESTORS) -> DataFrame:
    """Every set of two or more funds that at least ``min_investors`` investors bought entirely.

    ``lift`` compares their number with what independent purchases would give (1). Pairs are counted as rows. A larger set has
    only pairs that are listed themselves, so it is grown, from prefix trees, out of those funds of an investor that are in
    two listed pairs or more. The trees are dealt to the more tasks the larger they can get, so those of one task stay small.
    """
    spark = txn_clean.sparkSession
    keep = lambda df, name: stage(spark, work_root(spark), df, name)
    baskets = keep(fund_purchases(txn_clean).groupBy("investor_id").agg(F.collect_set("amfi_code").alias("items")), "baskets")
    investors = baskets.count()
    bought = baskets.select("investor_id", "items", F.explode("items").alias("a"))
    both = bought.select("investor_id", "a", F.explode(F.filter("items", lambda b: b > F.col("a"))).alias("b"))
    pairs = keep(both.groupBy("a", "b").agg(F.count("*").alias("freq")).where(F.col("freq") >= min_investors), "pairs")
    linked = both.join(pairs, ["a", "b"]).select("investor_id", F.explode(F.array("a", "b")).alias("item"))
    linked = linked.groupBy("investor_id", "item").agg(F.count("*").alias("pairs")).where("pairs > 1")
    cores = keep(linked.groupBy("investor_id").agg(F.collect_list("item").alias("items")), "linked-funds")
    size = F.size("items").cast("long")
    n, items = cores.agg(F.count("*"), F.coalesce(F.sum(size * size), F.lit(0))).first()
    tasks = 1 + items // TREE_ITEMS
    # Half an investor below the limit, so that rounding of the share can't move it.
    support = min(1.0, max(min_investors - 0.5, 0.0) / max(n, 1))
    larger = FPGrowth(minSupport=support, numPartitions=tasks).fit(cores.repartition(tasks, "investor_id")).freqItemsets.where(
        (F.col("freq") >= min_investors) & (F.size("items") > 2))
    single = bought.groupBy(F.col("a").alias("fund")).agg((F.count("*") / investors).alias("share"))
    sets = pairs.select(F.array("a", "b").alias("items"), "freq").union(larger.select("items", "freq"))
    sets = sets.select(F.array_join(F.array_sort("items"), ",").alias("funds"), "items", "freq")
    chance = (sets.select("funds", "freq", F.explode("items").alias("fund")).join(single, "fund")
              .groupBy("funds", "freq").agg(F.count("*").cast("int").alias("fund_count"), F.product("share").alias("chance")))
    share = F.col("freq") / investors
    return chance.select("funds", "fund_count", F.col("freq").alias("investor_count"), (share * 100).alias("support_pct"),
                         (share / F.col("chance")).alias("lift"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Sets grow by one later fund at a time; each carries the investors who bought all of it.

FUNDS_BOUGHT_TOGETHER_SQL = f"""WITH RECURSIVE {TXN_SQL_CTE},
bought AS (SELECT DISTINCT investor_id, amfi_code FROM clean_txn
           WHERE transaction_type IN ('SIP', 'Lumpsum') AND amfi_code IS NOT NULL),
total AS (SELECT count(DISTINCT investor_id) AS n FROM bought),
fund AS (SELECT amfi_code, list(investor_id) AS buyers, count(*) / any_value(n) AS share FROM bought, total
         GROUP BY amfi_code HAVING count(*) >= {MIN_INVESTORS}),
sets AS (
  SELECT amfi_code AS funds, amfi_code AS last, 1 AS fund_count, buyers, share AS chance FROM fund
  UNION ALL
  SELECT s.funds || ',' || f.amfi_code, f.amfi_code, s.fund_count + 1, list_intersect(s.buyers, f.buyers), s.chance * f.share
  FROM sets s JOIN fund f ON f.amfi_code > s.last WHERE len(list_intersect(s.buyers, f.buyers)) >= {MIN_INVESTORS})
SELECT funds, fund_count, len(buyers)::BIGINT AS investor_count, 100.0 * len(buyers) / n AS support_pct,
       len(buyers) / n / chance AS lift
FROM sets, total WHERE fund_count > 1"""
