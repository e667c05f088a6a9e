"""Declared schemas of the raw input tables and their Parquet reader.

Dirty columns (dates and prices as landed text) stay strings here and are
coerced by the cleaning operators; nothing is inferred at read time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundlens.sources.store import file_status

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "fund_master": _schema(
        ("amfi_code", S), ("fund_house", S), ("scheme_name", S), ("category", S),
        ("sub_category", S), ("plan", S), ("launch_date", S), ("benchmark", S),
        ("expense_ratio_pct", D), ("exit_load_pct", D), ("min_sip_amount", D),
        ("min_lumpsum_amount", D), ("fund_manager", S), ("risk_category", S),
        ("sebi_category_code", S)),
    "scheme_performance": _schema(
        ("amfi_code", S), ("scheme_name", S), ("fund_house", S), ("category", S), ("plan", S),
        ("return_1yr_pct", S), ("return_3yr_pct", S), ("return_5yr_pct", S),
        ("benchmark_3yr_pct", D), ("alpha", D), ("beta", D), ("sharpe_ratio", D),
        ("sortino_ratio", D), ("std_dev_ann_pct", D), ("max_drawdown_pct", D),
        ("aum_crore", D), ("expense_ratio_pct", S), ("morningstar_rating", I),
        ("risk_grade", S)),
    "nav_history": _schema(
        ("line_no", L), ("source_file", S), ("amfi_code", S), ("date", S), ("nav", S)),
    "nav_payloads": _schema(
        ("payload_id", L), ("amfi_code", S), ("fetched_at", T.TimestampNTZType()), ("payload", S)),
    "investor_transactions": _schema(
        ("line_no", L), ("investor_id", S), ("transaction_date", S), ("amfi_code", S),
        ("transaction_type", S), ("amount_inr", D), ("state", S), ("city", S),
        ("city_tier", S), ("age_group", S), ("gender", S), ("annual_income_lakh", D),
        ("payment_mode", S), ("kyc_status", S)),
    "portfolio_holdings": _schema(
        ("amfi_code", S), ("stock_symbol", S), ("stock_name", S), ("sector", S),
        ("weight_pct", D), ("market_value_cr", D), ("current_price_inr", D),
        ("portfolio_date", T.DateType())),
    "benchmark_indices": _schema(
        ("date", T.DateType()), ("index_name", S), ("close_value", D)),
    "aum_by_fund_house": _schema(
        ("date", T.DateType()), ("fund_house", S), ("aum_lakh_crore", D), ("aum_crore", D),
        ("num_schemes", I)),
    "monthly_sip_inflows": _schema(
        ("month", S), ("sip_inflow_crore", D), ("active_sip_accounts_crore", D),
        ("new_sip_accounts_lakh", D), ("sip_aum_lakh_crore", D)),
    "category_inflows": _schema(
        ("month", S), ("category", S), ("net_inflow_crore", D)),
    "industry_folio_count": _schema(
        ("month", S), ("total_folios_crore", D), ("equity_folios_crore", D),
        ("debt_folios_crore", D), ("hybrid_folios_crore", D), ("others_folios_crore", D)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000) -> tuple[DataFrame, str]:
    """``<data_dir>/<name>.parquet``, a file or a folder that files are added to, as a stream, and a tag of its source.

    A file stream never reads a path twice, so a single file that is replaced has another tag, under which its
    reader should start anew.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    status, tag = file_status(spark, path), path
    if status is not None and not status.isDirectory():
        tag = f"{path} {status.getModificationTime()} {status.getLen()}"
        path = f"{path[:-1]}[{path[-1]}]"  # a file stream takes a single file only as a pattern that matches it
    rows = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return rows, hashlib.sha1(tag.encode()).hexdigest()[:12]


class Tables:
    """Lazy accessor for the raw tables of one data folder: ``Tables(spark, d).nav_history``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
