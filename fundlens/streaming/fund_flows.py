"""Net flow per fund and month, kept up to date while transaction lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.cleaning import TXN_SQL_CTE, clean_transactions
from fundlens.session import work_root
from fundlens.sources.store import TableStore, file_status
from fundlens.sources.tables import stream_table

TOTALS = ["transaction_count", "purchases", "redemptions"]
UPDATE_SCHEMA = "batch bigint, amfi_code string, month string, transaction_count bigint, purchases decimal(38,6), redemptions decimal(38,6)"


def flow_totals(txn_raw: DataFrame) -> DataFrame:
    """Running totals of clean transactions by fund and month; the same for a table and a stream.

    Amounts are added as decimals, so the sums don't depend on the order of lines.
    """
    clean = clean_transactions(txn_raw).where("amfi_code is not null")
    amount, redeemed = F.col("amount_inr").cast("decimal(28,6)"), F.col("transaction_type") == "Redemption"
    return clean.groupBy("amfi_code", F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("transaction_count"), F.sum(F.when(~redeemed, amount).otherwise(0)).alias("purchases"),
        F.sum(F.when(redeemed, amount).otherwise(0)).alias("redemptions"))


def fund_flows(totals: DataFrame) -> DataFrame:
    """Purchases, redemptions and their difference from the totals."""
    return totals.select("amfi_code", "month", "transaction_count", F.col("purchases").cast("double").alias("purchases_inr"),
                         F.col("redemptions").cast("double").alias("redemptions_inr"),
                         (F.col("purchases") - F.col("redemptions")).cast("double").alias("net_flow_inr"))


def run_fund_flows(spark: SparkSession, data_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Consume the transaction lines that landed since the last call and return the stored flows.

    Totals live in the stream's checkpointed state: one row per fund and month, however late a line lands. Each batch appends
    the totals it changed; a batch that is repeated after a failure appends the same ones, and the latest batch counts.
    """
    lines, tag = stream_table(spark, data_dir, "investor_transactions", files_per_batch)
    root = f"{work_root(spark)}/fund_flows/{tag}"

    def append(changed: DataFrame, batch: int) -> None:
        changed.select(F.lit(batch).cast("long").alias("batch"), "amfi_code", "month", *TOTALS).write.mode("append").parquet(f"{root}/updates")
    flow_totals(lines).writeStream.outputMode("update").foreachBatch(append).option(
        "checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    if file_status(spark, f"{root}/updates") is None:
        updates = spark.createDataFrame([], UPDATE_SCHEMA)
    else:
        updates = spark.read.schema(UPDATE_SCHEMA).parquet(f"{root}/updates")
    latest = updates.groupBy("amfi_code", "month").agg(F.max(F.struct("batch", *TOTALS)).alias("t")).select("amfi_code", "month", "t.*")
    store = TableStore(spark, root)
    store.write("fund_flows", fund_flows(latest))
    return store.read("fund_flows")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LIVE_FUND_FLOWS_SQL = f"""WITH {TXN_SQL_CTE}
SELECT amfi_code, strftime(transaction_date, '%Y-%m') AS month, count(*)::BIGINT AS transaction_count,
       coalesce(sum(amount_inr) FILTER (transaction_type <> 'Redemption'), 0) AS purchases_inr,
       coalesce(sum(amount_inr) FILTER (transaction_type = 'Redemption'), 0) AS redemptions_inr,
       sum(CASE WHEN transaction_type = 'Redemption' THEN -amount_inr ELSE amount_inr END) AS net_flow_inr
FROM clean_txn WHERE amfi_code IS NOT NULL GROUP BY 1, 2"""
