"""Star-schema build: fund, date and investor dimensions; NAV, transaction and performance facts.

Surrogate keys: date_id is the date's ascending position (a window over the
calendar-bounded date list); fund and investor ids come from ``dense_ids``, which
depends only on the key values, so a recomputed partition gets the same ids;
NAV and transaction ids reuse the unique landing line number of the source row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import strict_date
from fundlens.operators.cleaning import NAV_SQL_CTES, PERF_SQL_CTE, TXN_SQL_CTE
from fundlens.functions.stats import dense_ids

DIM_FUND_COLUMNS = ["fund_id", "amfi_code", "fund_house", "scheme_name", "category", "sub_category", "plan",
                    "launch_date", "benchmark", "risk_category", "fund_manager", "min_sip_amount",
                    "min_lumpsum_amount", "exit_load_pct"]
INVESTOR_ATTRIBUTES = ["state", "city", "city_tier", "age_group", "gender", "annual_income_lakh", "kyc_status"]
PERFORMANCE_METRICS = ["return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct", "alpha",
                       "beta", "sharpe_ratio", "sortino_ratio", "std_dev_ann_pct", "max_drawdown_pct",
                       "aum_crore", "expense_ratio_pct", "morningstar_rating", "risk_grade"]
STAR_TABLES = ["dim_fund", "dim_date", "dim_investor", "fact_nav", "fact_transactions", "fact_performance"]


def build_dim_fund(master: DataFrame) -> DataFrame:
    """One row per fund with a surrogate key and the launch date parsed (invalid -> NULL)."""
    ids = dense_ids(master, ["amfi_code"], "fund_id")
    return (master.join(ids, "amfi_code")
            .withColumn("launch_date", strict_date("launch_date"))
            .select(*DIM_FUND_COLUMNS))


def build_dim_date(nav_clean: DataFrame, txn_clean: DataFrame) -> DataFrame:
    """Observed NAV and transaction dates, numbered ascending, with calendar attributes."""
    dates = (nav_clean.select("date")
             .union(txn_clean.select(F.col("transaction_date").alias("date")))
             .distinct())
    # One row per observed calendar day, so the global ordering window is bounded.
    d = F.col("date")
    return dates.select(
        F.row_number().over(Window.orderBy("date")).cast("long").alias("date_id"), "date",
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"), F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "EEEE").alias("day_of_week"), (F.weekday(d) >= 5).alias("is_weekend"))


def build_dim_investor(txn_clean: DataFrame) -> DataFrame:
    """One row per investor, attributes from their first cleaned row in landing order."""
    first = _first_rows(txn_clean)
    ids = dense_ids(first, ["investor_id"], "_sid")
    return (first.join(ids, "investor_id")
            .select(F.col("_sid").alias("investor_id"), F.col("investor_id").alias("investor_code"), *INVESTOR_ATTRIBUTES))


def _first_rows(txn_clean: DataFrame) -> DataFrame:
    return (txn_clean.groupBy("investor_id")
            .agg(F.min(F.struct("line_no", *INVESTOR_ATTRIBUTES)).alias("_f"))
            .select("investor_id", *[F.col(f"_f.{a}").alias(a) for a in INVESTOR_ATTRIBUTES]))


def _date_keys(dim_date: DataFrame) -> DataFrame:
    # The date dimension is one row per observed day: its size is bounded by the calendar.
    return F.broadcast(dim_date.select("date", "date_id"))


def build_fact_nav(nav_clean_with_line: DataFrame, dim_fund: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Clean NAV rows with fund and date keys; rows of unknown funds dropped."""
    return (nav_clean_with_line.join(dim_fund.select("amfi_code", "fund_id"), "amfi_code")
            .join(_date_keys(dim_date), "date")
            .select((F.col("line_no") + 1).cast("long").alias("nav_id"), "fund_id", "date_id", "nav"))


def build_fact_transactions(txn_clean: DataFrame, dim_fund: DataFrame, dim_investor: DataFrame,
                            dim_date: DataFrame) -> DataFrame:
    """Clean transactions with investor, fund and date keys; NULL or unknown funds dropped."""
    return (txn_clean.join(dim_fund.select("amfi_code", "fund_id"), "amfi_code")
            .join(dim_investor.select(F.col("investor_code").alias("investor_id"),
                                      F.col("investor_id").alias("_inv_key")), "investor_id")
            .join(_date_keys(dim_date), F.col("transaction_date") == F.col("date"))
            .select((F.col("line_no") + 1).cast("long").alias("transaction_id"),
                    F.col("_inv_key").alias("investor_id"), "fund_id", "date_id", "transaction_type",
                    "amount_inr", "payment_mode"))


def build_fact_performance(perf_clean: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Cleaned supplied metrics with the fund key; unknown codes dropped, repeats kept."""
    return (perf_clean.join(dim_fund.select("amfi_code", "fund_id"), "amfi_code")
            .select((F.monotonically_increasing_id() + 1).alias("performance_id"), "fund_id",
                    *PERFORMANCE_METRICS))


class Star:
    """The six star tables built from cleaned inputs (lazily, each once)."""

    def __init__(self, master: DataFrame, nav_clean_with_line: DataFrame, txn_clean: DataFrame,
                 perf_clean: DataFrame):
        self.dim_fund = build_dim_fund(master)
        self.dim_date = build_dim_date(nav_clean_with_line, txn_clean)
        self.dim_investor = build_dim_investor(txn_clean)
        self.fact_nav = build_fact_nav(nav_clean_with_line, self.dim_fund, self.dim_date)
        self.fact_transactions = build_fact_transactions(txn_clean, self.dim_fund, self.dim_investor,
                                                         self.dim_date)
        self.fact_performance = build_fact_performance(perf_clean, self.dim_fund)


def natural_star(master: DataFrame, nav_clean_with_line: DataFrame, txn_clean: DataFrame,
                 perf_clean: DataFrame) -> dict[str, DataFrame]:
    """The star tables keyed by fund code, investor code and date, for reports straight from cleaned inputs.

    Codes tell the same rows apart as surrogate ids do, so every report agrees with one over the stored warehouse, but no
    dimension is numbered and no fact joined to find its keys. Facts carry their ``date`` instead of ``date_id``.
    """
    def known(rows: DataFrame) -> DataFrame:
        return rows.join(master.select("amfi_code"), "amfi_code", "left_semi").withColumnRenamed("amfi_code", "fund_id")
    return {
        "dim_fund": master.withColumns({"fund_id": F.col("amfi_code"), "launch_date": strict_date("launch_date")})
                          .select(*DIM_FUND_COLUMNS),
        "dim_date": build_dim_date(nav_clean_with_line, txn_clean),
        "dim_investor": _first_rows(txn_clean).withColumn("investor_code", F.col("investor_id")),
        "fact_nav": known(nav_clean_with_line).select("fund_id", "date", "nav"),
        "fact_transactions": known(txn_clean).select(
            (F.col("line_no") + 1).alias("transaction_id"), "investor_id", "fund_id", F.col("transaction_date").alias("date"),
            "transaction_type", "amount_inr", "payment_mode"),
        "fact_performance": known(perf_clean).select("fund_id", *PERFORMANCE_METRICS)}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each star table, all six present."""
    out = None
    for name in STAR_TABLES:
        c = tables[name].agg(F.count("*").cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Star tables as CTEs keyed by natural keys; surrogate ids whose values are not
# fixed are replaced by the natural key they stand for.

STAR_SQL_CTES = f"""{NAV_SQL_CTES}, {TXN_SQL_CTE}, {PERF_SQL_CTE},
dim_fund AS (SELECT * FROM fund_master),
dim_date AS (
  SELECT row_number() OVER (ORDER BY d)::BIGINT AS date_id, d FROM (
    SELECT DISTINCT d FROM (SELECT d FROM merged UNION SELECT transaction_date AS d FROM clean_txn))),
dim_investor AS (
  SELECT investor_id, state, kyc_status FROM (
    SELECT *, row_number() OVER (PARTITION BY investor_id ORDER BY line_no) AS k FROM clean_txn) WHERE k = 1),
fact_nav AS (SELECT n.* FROM merged n WHERE n.amfi_code IN (SELECT amfi_code FROM fund_master)),
fact_txn AS (SELECT t.* FROM clean_txn t WHERE t.amfi_code IN (SELECT amfi_code FROM fund_master)),
fact_perf AS (SELECT p.* FROM clean_perf p WHERE p.amfi_code IN (SELECT amfi_code FROM fund_master))"""

BUILD_DIM_DATE_SQL = f"""WITH {STAR_SQL_CTES}
SELECT date_id, d AS date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
       quarter(d)::INT AS quarter, weekofyear(d)::INT AS week_of_year, dayname(d) AS day_of_week,
       isodow(d) >= 6 AS is_weekend
FROM dim_date"""

TABLE_ROW_COUNTS_SQL = f"""WITH {STAR_SQL_CTES}
SELECT 'dim_fund' AS table_name, count(*)::BIGINT AS row_count FROM dim_fund
UNION ALL SELECT 'dim_date', count(*)::BIGINT FROM dim_date
UNION ALL SELECT 'dim_investor', count(*)::BIGINT FROM dim_investor
UNION ALL SELECT 'fact_nav', count(*)::BIGINT FROM fact_nav
UNION ALL SELECT 'fact_transactions', count(*)::BIGINT FROM fact_txn
UNION ALL SELECT 'fact_performance', count(*)::BIGINT FROM fact_perf"""

WRITE_WAREHOUSE_SQL = TABLE_ROW_COUNTS_SQL
RUN_ETL_SQL = TABLE_ROW_COUNTS_SQL

WRITE_PROCESSED_SQL = f"""WITH {NAV_SQL_CTES}, {TXN_SQL_CTE}, {PERF_SQL_CTE}
SELECT 'nav_history' AS dataset, count(*)::BIGINT AS row_count FROM merged
UNION ALL SELECT 'investor_transactions', count(*)::BIGINT FROM clean_txn
UNION ALL SELECT 'scheme_performance', count(*)::BIGINT FROM clean_perf
UNION ALL SELECT 'fund_master', count(*)::BIGINT FROM fund_master
UNION ALL SELECT 'aum_by_fund_house', count(*)::BIGINT FROM aum_by_fund_house
UNION ALL SELECT 'monthly_sip_inflows', count(*)::BIGINT FROM monthly_sip_inflows
UNION ALL SELECT 'category_inflows', count(*)::BIGINT FROM category_inflows
UNION ALL SELECT 'industry_folio_count', count(*)::BIGINT FROM industry_folio_count
UNION ALL SELECT 'portfolio_holdings', count(*)::BIGINT FROM portfolio_holdings
UNION ALL SELECT 'benchmark_indices', count(*)::BIGINT FROM benchmark_indices"""
