"""The ten standard warehouse reports, written over the star tables.

Each report takes a mapping of star table name -> DataFrame and returns a
DataFrame; ``REPORTS`` lists them by name in their customary order. The tables
may be those of the stored warehouse or of ``warehouse.natural_star``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import sqltext as _q
from fundlens.functions.columns import exact_mean
from fundlens.functions.stats import count_before
from fundlens.plans.warehouse import STAR_SQL_CTES

Tables = dict[str, DataFrame]


def _perf_funds(t: Tables) -> DataFrame:
    return t["fact_performance"].join(t["dim_fund"], "fund_id")


def top_funds_by_aum(t: Tables, n: int = 5) -> DataFrame:
    """The n largest funds by supplied AUM (NULL last, ties by code)."""
    return (_perf_funds(t).orderBy(F.col("aum_crore").desc_nulls_last(), "amfi_code").limit(n)
            .select("amfi_code", "scheme_name", "fund_house", "category", "aum_crore", "expense_ratio_pct"))


def _dated(t: Tables, name: str, attribute: str) -> DataFrame:
    """A fact with its ``date`` or ``year``, from the date dimension (as small as the calendar) where it has only the key."""
    fact = t[name]
    if "date" in fact.columns:
        return fact.withColumn("year", F.year("date"))
    return fact.join(F.broadcast(t["dim_date"].select("date_id", attribute)), "date_id")


def _nav_months(t: Tables) -> DataFrame:
    return (_dated(t, "fact_nav", "date").join(t["dim_fund"].select("fund_id", "amfi_code", "scheme_name"), "fund_id")
            .withColumn("month", F.date_format("date", "yyyy-MM")))


def monthly_avg_nav(t: Tables) -> DataFrame:
    """Mean (4 dp), minimum and maximum NAV per fund and month."""
    return (_nav_months(t).groupBy("amfi_code", "month")
            .agg(F.first("scheme_name").alias("scheme_name"), exact_mean("nav", 4).alias("avg_nav"),
                 F.min("nav").alias("min_nav"), F.max("nav").alias("max_nav")))


def monthly_nav_trend(t: Tables) -> DataFrame:
    """Opening, closing, lowest and highest NAV per fund and month."""
    return (_nav_months(t).groupBy("amfi_code", "month")
            .agg(F.first("scheme_name").alias("scheme_name"), F.min_by("nav", "date").alias("opening_nav"),
                 F.max_by("nav", "date").alias("closing_nav"), F.min("nav").alias("min_nav"),
                 F.max("nav").alias("max_nav"))
            .select("amfi_code", "scheme_name", "month", "opening_nav", "closing_nav", "min_nav", "max_nav"))


def sip_yoy_growth(t: Tables) -> DataFrame:
    """Yearly SIP totals, the previous listed year's total and growth in % (2 dp)."""
    yearly = (_dated(t, "fact_transactions", "year").groupBy("year")
              .agg(F.coalesce(F.sum(F.when(F.col("transaction_type") == "SIP", F.col("amount_inr"))),
                              F.lit(0.0)).alias("total_sip")))
    # One row per calendar year: the ordering window is bounded.
    prev = F.lag("total_sip").over(Window.orderBy("year"))
    return yearly.select(F.col("year").cast("int"), "total_sip", prev.alias("prev_year_sip"),
                         F.round(F.try_divide((F.col("total_sip") - prev) * 100, F.nullif(prev, F.lit(0.0))), 2)
                         .alias("yoy_growth_pct"))


def _activity(t: Tables, attribute: str, how: str) -> DataFrame:
    """Investors, transactions, total and mean amount (2 dp) by an attribute of investors.

    Transactions are added up per investor before they meet the attribute, so its few values never gather raw rows.
    """
    per = t["fact_transactions"].groupBy("investor_id").agg(
        F.count("*").alias("n"), F.sum("amount_inr").alias("total"), F.sum(F.col("amount_inr").cast("decimal(30,8)")).alias("exact"))
    return (t["dim_investor"].select("investor_id", attribute).join(per, "investor_id", how).groupBy(attribute)
            .agg(F.count("*").alias("investors"), F.coalesce(F.sum("n"), F.lit(0)).alias("transactions"), F.sum("total").alias("total"),
                 F.round(F.sum("exact") / F.sum("n"), 2).cast("double").alias("mean")))


def transactions_by_state(t: Tables) -> DataFrame:
    """Activity per investor state (exact text), all types, largest total first."""
    return _activity(t, "state", "inner").select(
        "state", F.col("transactions").alias("transaction_count"), F.col("total").alias("total_amount_inr"),
        F.col("mean").alias("avg_transaction_amount"), F.col("investors").alias("unique_investors")).orderBy(
            F.col("total_amount_inr").desc(), "state")


def low_expense_funds(t: Tables, n: int = 10, low: float = 0.1, high: float = 2.5) -> DataFrame:
    """The n cheapest funds by supplied expense ratio within [low, high]."""
    return (_perf_funds(t).filter(F.col("expense_ratio_pct").between(low, high))
            .orderBy("expense_ratio_pct", "amfi_code").limit(n)
            .select("amfi_code", "scheme_name", "fund_house", "category", "expense_ratio_pct",
                    "return_3yr_pct", "aum_crore"))


def lumpsum_vs_sip(t: Tables) -> DataFrame:
    """SIP and lump-sum activity per scheme name and type."""
    return (t["fact_transactions"].filter(F.col("transaction_type").isin("SIP", "Lumpsum"))
            .join(t["dim_fund"].select("fund_id", "scheme_name"), "fund_id")
            .groupBy("scheme_name", "transaction_type")
            .agg(F.count("*").cast("long").alias("count"), F.sum("amount_inr").alias("total_amount_inr"),
                 exact_mean("amount_inr", 2).alias("avg_amount_inr"),
                 F.count_distinct("investor_id").cast("long").alias("unique_investors")))


def kyc_breakdown(t: Tables) -> DataFrame:
    """Investors and transaction activity per KYC status, investors without transactions included."""
    return _activity(t, "kyc_status", "left").select(
        "kyc_status", F.col("investors").alias("investor_count"), F.col("transactions").alias("transaction_count"),
        F.col("total").alias("total_transacted_inr"), F.col("mean").alias("avg_transaction_amount"))


def fund_performance_ranking(t: Tables) -> DataFrame:
    """Funds numbered by supplied 3-year return, best first."""
    rows = _perf_funds(t).filter(F.col("return_3yr_pct").isNotNull()).select(
        "amfi_code", "scheme_name", "fund_house", "return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "sharpe_ratio", "aum_crore")
    before = count_before(rows, [F.col("return_3yr_pct").desc(), F.col("amfi_code")], "before")
    return before.select(*rows.columns, (F.col("before") + 1).cast("int").alias("rank_by_3yr_return"))


def top_funds_by_investors(t: Tables, n: int = 10) -> DataFrame:
    """The n funds with the most distinct investors, with row count and gross value."""
    per = (t["fact_transactions"].groupBy("fund_id")
           .agg(F.count_distinct("investor_id").cast("long").alias("investor_count"),
                F.count("*").cast("long").alias("transaction_count"),
                F.sum("amount_inr").alias("total_aum_inr")))
    return (per.join(t["dim_fund"].select("fund_id", "amfi_code", "scheme_name", "fund_house"), "fund_id")
            .orderBy(F.col("investor_count").desc(), "amfi_code").limit(n)
            .select("amfi_code", "scheme_name", "fund_house", "investor_count", "transaction_count",
                    "total_aum_inr"))


REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "top_funds_by_aum": top_funds_by_aum,
    "monthly_avg_nav": monthly_avg_nav,
    "sip_yoy_growth": sip_yoy_growth,
    "transactions_by_state": transactions_by_state,
    "low_expense_funds": low_expense_funds,
    "lumpsum_vs_sip": lumpsum_vs_sip,
    "kyc_breakdown": kyc_breakdown,
    "fund_performance_ranking": fund_performance_ranking,
    "top_funds_by_investors": top_funds_by_investors,
    "monthly_nav_trend": monthly_nav_trend,
}


# ---------------------------------------------------------------- reference SQL (DuckDB)

TOP_FUNDS_BY_AUM_SQL = f"""WITH {STAR_SQL_CTES}
SELECT p.amfi_code, f.scheme_name, f.fund_house, f.category, p.aum_crore, p.expense_ratio_pct
FROM fact_perf p JOIN dim_fund f USING (amfi_code)
ORDER BY p.aum_crore DESC NULLS LAST, p.amfi_code LIMIT 5"""

MONTHLY_AVG_NAV_SQL = f"""WITH {STAR_SQL_CTES}
SELECT n.amfi_code, strftime(n.d, '%Y-%m') AS month, any_value(f.scheme_name) AS scheme_name,
       {_q.exact_mean('n.nav', 4)} AS avg_nav, min(n.nav) AS min_nav, max(n.nav) AS max_nav
FROM fact_nav n JOIN dim_fund f USING (amfi_code) GROUP BY 1, 2"""

MONTHLY_NAV_TREND_SQL = f"""WITH {STAR_SQL_CTES}
SELECT n.amfi_code, any_value(f.scheme_name) AS scheme_name, strftime(n.d, '%Y-%m') AS month,
       arg_min(n.nav, n.d) AS opening_nav, arg_max(n.nav, n.d) AS closing_nav, min(n.nav) AS min_nav,
       max(n.nav) AS max_nav
FROM fact_nav n JOIN dim_fund f USING (amfi_code) GROUP BY n.amfi_code, strftime(n.d, '%Y-%m')"""

SIP_YOY_GROWTH_SQL = f"""WITH {STAR_SQL_CTES},
yearly AS (
  SELECT year(transaction_date)::INT AS year,
         coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'SIP'), 0)::DOUBLE AS total_sip
  FROM fact_txn GROUP BY 1)
SELECT year, total_sip, lag(total_sip) OVER (ORDER BY year) AS prev_year_sip,
       round((total_sip - lag(total_sip) OVER (ORDER BY year)) * 100
             / nullif(lag(total_sip) OVER (ORDER BY year), 0), 2) AS yoy_growth_pct
FROM yearly"""

TRANSACTIONS_BY_STATE_SQL = f"""WITH {STAR_SQL_CTES}
SELECT i.state, count(*)::BIGINT AS transaction_count, sum(t.amount_inr) AS total_amount_inr,
       {_q.exact_mean('t.amount_inr', 2)} AS avg_transaction_amount, count(DISTINCT t.investor_id)::BIGINT AS unique_investors
FROM fact_txn t JOIN dim_investor i USING (investor_id) GROUP BY i.state"""

LOW_EXPENSE_FUNDS_SQL = f"""WITH {STAR_SQL_CTES}
SELECT p.amfi_code, f.scheme_name, f.fund_house, f.category, p.expense_ratio_pct, p.return_3yr_pct, p.aum_crore
FROM fact_perf p JOIN dim_fund f USING (amfi_code)
WHERE p.expense_ratio_pct BETWEEN 0.1 AND 2.5
ORDER BY p.expense_ratio_pct, p.amfi_code LIMIT 10"""

LUMPSUM_VS_SIP_SQL = f"""WITH {STAR_SQL_CTES}
SELECT f.scheme_name, t.transaction_type, count(*)::BIGINT AS count, sum(t.amount_inr) AS total_amount_inr,
       {_q.exact_mean('t.amount_inr', 2)} AS avg_amount_inr, count(DISTINCT t.investor_id)::BIGINT AS unique_investors
FROM fact_txn t JOIN dim_fund f USING (amfi_code)
WHERE t.transaction_type IN ('SIP', 'Lumpsum') GROUP BY 1, 2"""

KYC_BREAKDOWN_SQL = f"""WITH {STAR_SQL_CTES}
SELECT i.kyc_status, count(DISTINCT i.investor_id)::BIGINT AS investor_count,
       count(DISTINCT t.line_no)::BIGINT AS transaction_count, sum(t.amount_inr) AS total_transacted_inr,
       {_q.exact_mean('t.amount_inr', 2)} AS avg_transaction_amount
FROM dim_investor i LEFT JOIN fact_txn t USING (investor_id) GROUP BY i.kyc_status"""

FUND_PERFORMANCE_RANKING_SQL = f"""WITH {STAR_SQL_CTES}
SELECT p.amfi_code, f.scheme_name, f.fund_house, p.return_1yr_pct, p.return_3yr_pct, p.return_5yr_pct,
       p.sharpe_ratio, p.aum_crore,
       row_number() OVER (ORDER BY p.return_3yr_pct DESC, p.amfi_code)::INT AS rank_by_3yr_return
FROM fact_perf p JOIN dim_fund f USING (amfi_code) WHERE p.return_3yr_pct IS NOT NULL"""

TOP_FUNDS_BY_INVESTORS_SQL = f"""WITH {STAR_SQL_CTES}
SELECT t.amfi_code, any_value(f.scheme_name) AS scheme_name, any_value(f.fund_house) AS fund_house,
       count(DISTINCT t.investor_id)::BIGINT AS investor_count, count(*)::BIGINT AS transaction_count,
       sum(t.amount_inr) AS total_aum_inr
FROM fact_txn t JOIN dim_fund f USING (amfi_code) GROUP BY t.amfi_code
ORDER BY investor_count DESC, t.amfi_code LIMIT 10"""

_REPORT_SQL = {name: globals()[f"{name.upper()}_SQL"] for name in REPORTS}
EXPORT_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, 'ok' AS status, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count"
    for name, sql in _REPORT_SQL.items())
