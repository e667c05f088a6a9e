"""Investor behaviour: first-purchase cohorts, purchase continuity, recommendations.

Activity per investor is skewed, so nothing here windows over an investor's raw
rows: per-investor facts are partial aggregations joined back (adaptive
execution splits a hot investor's join partition), and purchase gaps are taken
over one row per (investor, date), which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import sqltext as _q
from fundlens.functions.columns import exact_mean, exact_sum
from fundlens.functions.stats import exact_quantiles, histogram
from fundlens.operators.cleaning import NAV_SQL_CTES, PERF_SQL_CTE, TXN_SQL_CTE

# Risk appetite -> the supplied risk grades it may be offered.
APPETITE_GRADES = {"Low": ["Moderate", "Conservative"], "Moderate": ["Moderate"],
                   "High": ["High", "Very High"]}
RECOMMENDATION_COLUMNS = ["amfi_code", "scheme_name", "fund_house", "category", "risk_grade", "sharpe_ratio",
                          "return_1yr_pct", "std_dev_ann_pct", "expense_ratio_pct", "aum_crore"]
AT_RISK_LEVELS = [(50.0, "High"), (30.0, "Moderate")]


def assign_cohorts(txn_clean: DataFrame) -> DataFrame:
    """Tag each transaction with the year of its investor's first transaction of any type.

    The joined key is spelled backwards on the aggregated side: Spark then shuffles both sides anew and can split the
    rows of a very active investor, which it can't while it reuses the aggregate's partitions.
    """
    first = txn_clean.groupBy("investor_id").agg(F.year(F.min("transaction_date")).alias("cohort_year"))
    first = first.select(F.reverse("investor_id").alias("reversed_id"), "cohort_year")
    return (txn_clean.join(first, F.col("investor_id") == F.reverse("reversed_id"))
            .select("line_no", "investor_id", "transaction_date", "transaction_type", "amfi_code",
                    "amount_inr", F.col("cohort_year").cast("int")))


def address_history(txn_clean: DataFrame) -> DataFrame:
    """Dated versions of each investor's state and city: ``valid_from`` is in a version, ``valid_to`` no longer.

    A day's last line counts. White space around a name and its case make no new version. Versions are found over one
    row an investor and date, which the calendar bounds.
    """
    bare = lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")
    days = (txn_clean.select("investor_id", "transaction_date", "line_no", bare("state").alias("state"), bare("city").alias("city"))
            .where("state <> '' and city <> ''").groupBy("investor_id", "transaction_date")
            .agg(F.max_by(F.struct("state", "city"), "line_no").alias("at")))
    by_date = Window.partitionBy("investor_id").orderBy("transaction_date")
    place = F.struct(F.lower("at.state").alias("state"), F.lower("at.city").alias("city"))
    moves = days.withColumn("place", place).withColumn("before", F.lag("place").over(by_date)).where(
        ~F.col("place").eqNullSafe(F.col("before")))
    until = F.lead("transaction_date").over(by_date)
    return moves.select("investor_id", F.row_number().over(by_date).alias("version_no"), "at.state", "at.city",
                        F.col("transaction_date").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def price_transactions(txn_clean: DataFrame, nav: DataFrame) -> DataFrame:
    """Transactions with ``price``, their fund's NAV on or before their date, and its latest ``nav_date`` and ``current_nav``.

    Prices are looked up once for each fund and date that occurs, and joined on both, which spreads a popular fund's rows.
    A date's price counts for a look-up on that date, so both are left as rows of their own.
    """
    asked = txn_clean.where("amfi_code is not null").select("amfi_code", F.col("transaction_date").alias("date")).distinct()
    days = nav.select("amfi_code", "date", "nav", F.lit(False).alias("asked")).unionByName(
        asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    fund = Window.partitionBy("amfi_code")
    priced_on = F.when(F.col("nav").isNotNull(), F.col("date"))
    prices = days.select(
        "amfi_code", F.col("date").alias("transaction_date"),
        F.last("nav", ignorenulls=True).over(fund.orderBy("date").rangeBetween(Window.unboundedPreceding, 0)).alias("price"),
        F.max(priced_on).over(fund).alias("nav_date"), F.max_by("nav", priced_on).over(fund).alias("current_nav"), "asked").where("asked").drop("asked")
    return txn_clean.join(prices, ["amfi_code", "transaction_date"], "left")


def investor_statements(priced: DataFrame) -> DataFrame:
    """Units, value and gain of each investor in each fund, from priced transactions."""
    amount, redeemed = F.col("amount_inr"), F.col("transaction_type") == "Redemption"
    held = priced.where("price is not null").groupBy("investor_id", "amfi_code").agg(
        F.sum(F.when(redeemed, 0.0).otherwise(amount)).alias("invested_inr"),
        F.sum(F.when(redeemed, amount).otherwise(0.0)).alias("redeemed_inr"),
        F.sum(F.when(redeemed, -amount).otherwise(amount) / F.col("price")).alias("units"),
        F.max("nav_date").alias("nav_date"), F.max("current_nav").alias("current_nav"))
    value = F.col("units") * F.col("current_nav")
    return held.withColumn("value_inr", value).withColumn(
        "gain_inr", F.col("value_inr") + F.col("redeemed_inr") - F.col("invested_inr"))


def unpriced_transactions(priced: DataFrame) -> DataFrame:
    """``line_no`` of the transactions without a price, and why they have none."""
    reason = (F.when(F.col("amfi_code").isNull(), "no_fund").when(F.col("current_nav").isNull(), "fund_without_price")
              .otherwise("before_first_price"))
    return priced.where("price is null").select("line_no", "investor_id", "amfi_code", "transaction_date", reason.alias("reason"))


def _mode_per(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """Most frequent non-NULL value per group, smallest on a tie."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_c"))
    return (counts.groupBy(*group).agg(F.min(F.struct((-F.col("_c")).alias("_nc"), F.col(value).alias("_v")))
                                       .alias("_m"))
            .select(*group, F.col("_m._v").alias(name)))


def cohort_summary(cohorts: DataFrame, master: DataFrame, txn_type: str = "Lumpsum") -> DataFrame:
    """Per cohort year: investors, mean/total/count of purchases, and the most bought fund."""
    rows = cohorts.filter(F.col("transaction_type") == txn_type)
    agg = rows.groupBy("cohort_year").agg(
        F.count_distinct("investor_id").alias("unique_investors"),
        exact_mean("amount_inr", 2).alias("avg_investment_amount"),
        exact_sum("amount_inr", 2).alias("total_invested_inr"),
        F.count("*").alias("investment_transaction_count"))
    top = _mode_per(rows, ["cohort_year"], "amfi_code", "top_fund_amfi")
    names = master.select(F.col("amfi_code").alias("top_fund_amfi"), F.col("scheme_name").alias("_name"))
    return (agg.join(top, "cohort_year", "left").join(names, "top_fund_amfi", "left")
            .select(F.col("cohort_year").cast("int"), F.col("unique_investors").cast("long"),
                    "avg_investment_amount", "total_invested_inr",
                    F.col("investment_transaction_count").cast("long"),
                    F.coalesce("top_fund_amfi", F.lit("N/A")).alias("top_fund_amfi"),
                    F.coalesce("_name", F.lit("N/A")).alias("top_fund_name")))


def cohort_highlights(summary: DataFrame) -> DataFrame:
    """One row: top cohort by money and by investors, mean cohort total, count, modal top fund."""
    modal = _mode_per(summary.withColumn("_all", F.lit(1)), ["_all"], "top_fund_amfi", "modal_top_fund")
    agg = summary.withColumn("_all", F.lit(1)).groupBy("_all").agg(
        F.min(F.struct((-F.col("total_invested_inr")).alias("k"), F.col("cohort_year").alias("y"),
                       F.col("total_invested_inr").alias("v"))).alias("_amt"),
        F.min(F.struct((-F.col("unique_investors")).alias("k"), F.col("cohort_year").alias("y"),
                       F.col("unique_investors").alias("v"))).alias("_inv"),
        F.avg("total_invested_inr").alias("mean_cohort_total"),
        F.count("*").alias("cohort_count"))
    one = summary.sparkSession.range(1).select(F.lit(1).alias("_all"))
    return (one.join(agg, "_all", "left").join(modal, "_all", "left")
            .select(F.col("_amt.y").cast("int").alias("top_amount_cohort"),
                    F.col("_amt.v").alias("top_amount_total"),
                    F.col("_inv.y").cast("int").alias("top_investor_cohort"),
                    F.col("_inv.v").cast("long").alias("top_investor_count"),
                    "mean_cohort_total",
                    F.coalesce("cohort_count", F.lit(0)).cast("long").alias("cohort_count"),
                    "modal_top_fund"))


def investor_redemption_ratio(txn_clean: DataFrame) -> DataFrame:
    """Per investor, redemptions over purchases (SIP and lump sum) by amount and by count, flagging net sellers."""
    sold = F.col("transaction_type") == "Redemption"
    amount = F.col("amount_inr").cast("decimal(30,8)")
    money = lambda which: F.coalesce(F.round(F.sum(F.when(which, amount)), 2), F.lit(0)).cast("double")
    per = txn_clean.where("investor_id is not null").groupBy("investor_id").agg(
        F.count_if(~sold).alias("purchase_count"), F.count_if(sold).alias("redemption_count"),
        money(~sold).alias("purchase_amount_inr"), money(sold).alias("redemption_amount_inr"))
    return per.select("*", F.try_divide("redemption_count", "purchase_count").alias("count_ratio"),
                      F.try_divide("redemption_amount_inr", "purchase_amount_inr").alias("amount_ratio"),
                      (F.col("redemption_amount_inr") > F.col("purchase_amount_inr")).alias("net_seller"))


def investment_continuity(txn_clean: DataFrame, txn_type: str = "Lumpsum", min_count: int = 6,
                          max_gap: int = 35) -> DataFrame:
    """Gaps between consecutive purchases of investors with at least ``min_count`` purchases.

    Same-day purchases are a gap of 0; the mean gap is (last - first) / (n - 1).
    """
    daily = (txn_clean.filter(F.col("transaction_type") == txn_type)
             .groupBy("investor_id", "transaction_date")
             .agg(F.count("*").alias("_c"), F.sum("amount_inr").alias("_amt")))
    w = Window.partitionBy("investor_id").orderBy("transaction_date")
    gaps = daily.withColumn("_gap", F.datediff("transaction_date", F.lag("transaction_date").over(w)))
    per = gaps.groupBy("investor_id").agg(
        F.sum("_c").alias("n"), F.sum("_amt").alias("total"),
        F.min("transaction_date").alias("_first"), F.max("transaction_date").alias("_last"),
        F.max("_gap").alias("_max_gap"), F.min("_gap").alias("_min_gap"), F.max("_c").alias("_max_c"))
    max_g = F.coalesce(F.col("_max_gap"), F.lit(0))
    min_g = F.when(F.col("_max_c") > 1, F.lit(0)).otherwise(F.coalesce(F.col("_min_gap"), F.lit(0)))
    return (per.filter(F.col("n") >= min_count)
            .select("investor_id", F.col("n").cast("long").alias("investment_transaction_count"),
                    F.try_divide(F.datediff("_last", "_first"), F.col("n") - 1).alias("avg_gap_days"),
                    max_g.cast("int").alias("max_gap_days"), min_g.cast("int").alias("min_gap_days"),
                    F.when(max_g > max_gap, F.lit("YES")).otherwise(F.lit("NO")).alias("at_risk_flag"),
                    F.col("total").alias("total_investment_amount_inr")))


def continuity_summary(continuity: DataFrame) -> DataFrame:
    """One row: at-risk share, gap statistics and a risk level."""
    yes = F.col("at_risk_flag") == "YES"
    one = continuity.sparkSession.range(1).select(F.lit(1).alias("_all"))
    agg = continuity.withColumn("_all", F.lit(1)).groupBy("_all").agg(
        F.count("*").alias("investors"), F.count_if(yes).alias("at_risk_count"),
        F.count_if(~yes).alias("safe_count"), F.avg("avg_gap_days").alias("mean_avg_gap"),
        F.avg(F.when(yes, F.col("avg_gap_days"))).alias("at_risk_mean_avg_gap"),
        F.avg(F.when(yes, F.col("total_investment_amount_inr"))).alias("at_risk_mean_amount"))
    median = exact_quantiles(continuity, "avg_gap_days", {"median_avg_gap": 0.5}).withColumn("_all", F.lit(1))
    n = F.coalesce(F.col("investors"), F.lit(0))
    rate = F.when(n > 0, F.col("at_risk_count") / n * 100).otherwise(F.lit(0.0))
    level = F.when(rate > AT_RISK_LEVELS[0][0], F.lit(AT_RISK_LEVELS[0][1])).when(
        rate > AT_RISK_LEVELS[1][0], F.lit(AT_RISK_LEVELS[1][1])).otherwise(F.lit("Low"))
    return (one.join(agg, "_all", "left").join(median, "_all", "left")
            .select(n.cast("long").alias("investors"),
                    F.coalesce("at_risk_count", F.lit(0)).cast("long").alias("at_risk_count"),
                    F.coalesce("safe_count", F.lit(0)).cast("long").alias("safe_count"),
                    rate.cast("double").alias("at_risk_rate_pct"), "mean_avg_gap", "median_avg_gap",
                    "at_risk_mean_avg_gap", "at_risk_mean_amount", level.alias("risk_level")))


def top_at_risk_investors(continuity: DataFrame, n: int = 10) -> DataFrame:
    """The n at-risk investors with the longest purchase gap."""
    order = [F.col("max_gap_days").desc(), F.col("investor_id")]
    top = continuity.filter(F.col("at_risk_flag") == "YES").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "investor_id", "investment_transaction_count", "max_gap_days",
                      "total_investment_amount_inr")


def gap_histogram(continuity: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of investors' average purchase gap."""
    return histogram(continuity, "avg_gap_days", bins)


def investor_reach_approx(txn_clean: DataFrame, master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct investors per fund from a HyperLogLog sketch, with exact transaction counts."""
    rows = txn_clean.join(master.select("amfi_code").distinct(), "amfi_code", "left_semi")
    agg = rows.groupBy("amfi_code").agg(F.count("*").alias("transaction_count"),
                                         F.approx_count_distinct("investor_id", rsd).alias("_a"))
    return agg.select("amfi_code", F.col("transaction_count").cast("long"),
                      F.least(F.greatest(F.col("_a"), F.lit(1)), F.col("transaction_count"))
                      .cast("long").alias("approx_investors"))


# ---------------------------------------------------------------- recommendations

def _candidates(perf_clean: DataFrame, grades: Sequence[str]) -> DataFrame:
    return (perf_clean.filter(F.col("risk_grade").isin(list(grades)) & F.col("sharpe_ratio").isNotNull())
            .select(*RECOMMENDATION_COLUMNS).distinct())


def recommend_funds(perf_clean: DataFrame, risk_appetite: str = "Moderate", n: int = 3,
                    appetite_grades: dict[str, list[str]] | None = None) -> DataFrame:
    """Top n funds by supplied Sharpe ratio whose risk grade suits the appetite.

    Raises ValueError for an unknown appetite or when no fund matches.
    """
    mapping = appetite_grades or APPETITE_GRADES
    if risk_appetite not in mapping:
        raise ValueError(f"unknown risk appetite {risk_appetite!r}; expected one of {sorted(mapping)}")
    order = [F.col("sharpe_ratio").desc(), F.col("amfi_code")]
    picks = _candidates(perf_clean, mapping[risk_appetite]).orderBy(*order).limit(n)
    if picks.isEmpty():
        raise ValueError(f"no fund matches risk appetite {risk_appetite!r}")
    return picks.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        *RECOMMENDATION_COLUMNS)


def recommendation_profiles(perf_clean: DataFrame, n: int = 3,
                            appetite_grades: dict[str, list[str]] | None = None) -> DataFrame:
    """Per appetite: pick count, the top pick, and mean Sharpe and volatility of the picks."""
    mapping = appetite_grades or APPETITE_GRADES
    spark = perf_clean.sparkSession
    pairs = spark.createDataFrame([(a, g) for a, gs in mapping.items() for g in gs],
                                  "risk_appetite string, risk_grade string")
    cand = perf_clean.filter(F.col("sharpe_ratio").isNotNull()).select(*RECOMMENDATION_COLUMNS).distinct()
    per = cand.join(F.broadcast(pairs), "risk_grade")
    w = Window.partitionBy("risk_appetite").orderBy(F.col("sharpe_ratio").desc(), F.col("amfi_code"))
    picks = per.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    agg = picks.groupBy("risk_appetite").agg(
        F.count("*").alias("pick_count"),
        F.min(F.struct("_rank", "amfi_code", "scheme_name")).alias("_top"),
        F.avg("sharpe_ratio").alias("mean_sharpe"), F.avg("std_dev_ann_pct").alias("mean_std_dev_ann_pct"))
    appetites = spark.createDataFrame([(a,) for a in mapping], "risk_appetite string")
    return (appetites.join(agg, "risk_appetite", "left")
            .select("risk_appetite", F.coalesce("pick_count", F.lit(0)).cast("long").alias("pick_count"),
                    F.col("_top.amfi_code").alias("top_pick_amfi"), F.col("_top.scheme_name").alias("top_pick_name"),
                    "mean_sharpe", "mean_std_dev_ann_pct"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

COHORT_SQL_CTES = f"""{TXN_SQL_CTE},
cohorts AS (
  SELECT line_no, investor_id, transaction_date, transaction_type, amfi_code, amount_inr,
         year(min(transaction_date) OVER (PARTITION BY investor_id))::INT AS cohort_year
  FROM clean_txn),
lump AS (SELECT * FROM cohorts WHERE transaction_type = 'Lumpsum'),
modes AS (
  SELECT cohort_year, amfi_code FROM (
    SELECT cohort_year, amfi_code, row_number() OVER (PARTITION BY cohort_year ORDER BY count(*) DESC, amfi_code) AS k
    FROM lump WHERE amfi_code IS NOT NULL GROUP BY cohort_year, amfi_code) WHERE k = 1),
summary AS (
  SELECT l.cohort_year, count(DISTINCT l.investor_id)::BIGINT AS unique_investors,
         {_q.exact_mean('l.amount_inr', 2)} AS avg_investment_amount,
         {_q.exact_sum('l.amount_inr', 2)} AS total_invested_inr,
         count(*)::BIGINT AS investment_transaction_count,
         coalesce(any_value(m.amfi_code), 'N/A') AS top_fund_amfi,
         coalesce(any_value(f.scheme_name), 'N/A') AS top_fund_name
  FROM lump l LEFT JOIN modes m USING (cohort_year) LEFT JOIN fund_master f ON f.amfi_code = m.amfi_code
  GROUP BY l.cohort_year)"""

ASSIGN_COHORTS_SQL = f"WITH {COHORT_SQL_CTES}\nSELECT * FROM cohorts"

COHORT_SUMMARY_SQL = f"WITH {COHORT_SQL_CTES}\nSELECT * FROM summary"

COHORT_HIGHLIGHTS_SQL = f"""WITH {COHORT_SQL_CTES}
SELECT (SELECT cohort_year FROM summary ORDER BY total_invested_inr DESC, cohort_year LIMIT 1) AS top_amount_cohort,
       (SELECT max(total_invested_inr) FROM summary) AS top_amount_total,
       (SELECT cohort_year FROM summary ORDER BY unique_investors DESC, cohort_year LIMIT 1) AS top_investor_cohort,
       (SELECT max(unique_investors) FROM summary) AS top_investor_count,
       (SELECT avg(total_invested_inr) FROM summary) AS mean_cohort_total,
       (SELECT count(*) FROM summary)::BIGINT AS cohort_count,
       (SELECT top_fund_amfi FROM summary GROUP BY top_fund_amfi ORDER BY count(*) DESC, top_fund_amfi LIMIT 1)
         AS modal_top_fund"""

CONTINUITY_SQL_CTES = f"""{TXN_SQL_CTE},
lump AS (SELECT * FROM clean_txn WHERE transaction_type = 'Lumpsum'),
gaps AS (
  SELECT investor_id, amount_inr,
         date_diff('day', lag(transaction_date) OVER (PARTITION BY investor_id ORDER BY transaction_date, line_no),
                   transaction_date) AS gap
  FROM lump),
continuity AS (
  SELECT investor_id, count(*)::BIGINT AS investment_transaction_count, avg(gap) AS avg_gap_days,
         coalesce(max(gap), 0)::INT AS max_gap_days, coalesce(min(gap), 0)::INT AS min_gap_days,
         CASE WHEN coalesce(max(gap), 0) > 35 THEN 'YES' ELSE 'NO' END AS at_risk_flag,
         sum(amount_inr) AS total_investment_amount_inr
  FROM gaps GROUP BY investor_id HAVING count(*) >= 6)"""

INVESTMENT_CONTINUITY_SQL = f"WITH {CONTINUITY_SQL_CTES}\nSELECT * FROM continuity"

CONTINUITY_SUMMARY_SQL = f"""WITH {CONTINUITY_SQL_CTES}
SELECT count(*)::BIGINT AS investors, count(*) FILTER (WHERE at_risk_flag = 'YES')::BIGINT AS at_risk_count,
       count(*) FILTER (WHERE at_risk_flag = 'NO')::BIGINT AS safe_count,
       coalesce(count(*) FILTER (WHERE at_risk_flag = 'YES') * 100.0 / nullif(count(*), 0), 0) AS at_risk_rate_pct,
       avg(avg_gap_days) AS mean_avg_gap, median(avg_gap_days) AS median_avg_gap,
       avg(avg_gap_days) FILTER (WHERE at_risk_flag = 'YES') AS at_risk_mean_avg_gap,
       avg(total_investment_amount_inr) FILTER (WHERE at_risk_flag = 'YES') AS at_risk_mean_amount,
       CASE WHEN coalesce(count(*) FILTER (WHERE at_risk_flag = 'YES') * 100.0 / nullif(count(*), 0), 0) > 50 THEN 'High'
            WHEN coalesce(count(*) FILTER (WHERE at_risk_flag = 'YES') * 100.0 / nullif(count(*), 0), 0) > 30
            THEN 'Moderate' ELSE 'Low' END AS risk_level
FROM continuity"""

TOP_AT_RISK_INVESTORS_SQL = f"""WITH {CONTINUITY_SQL_CTES}
SELECT row_number() OVER (ORDER BY max_gap_days DESC, investor_id)::INT AS "position", investor_id,
       investment_transaction_count, max_gap_days, total_investment_amount_inr
FROM continuity WHERE at_risk_flag = 'YES' ORDER BY max_gap_days DESC, investor_id LIMIT 10"""

RECOMMEND_FUNDS_SQL = f"""WITH {PERF_SQL_CTE},
cand AS (
  SELECT DISTINCT amfi_code, scheme_name, fund_house, category, risk_grade, sharpe_ratio, return_1yr_pct,
         std_dev_ann_pct, expense_ratio_pct, aum_crore
  FROM clean_perf WHERE risk_grade IN ('Moderate') AND sharpe_ratio IS NOT NULL)
SELECT row_number() OVER (ORDER BY sharpe_ratio DESC, amfi_code)::INT AS rank, *
FROM cand ORDER BY sharpe_ratio DESC, amfi_code LIMIT 3"""

RECOMMENDATION_PROFILES_SQL = f"""WITH {PERF_SQL_CTE},
grades(risk_appetite, risk_grade) AS (VALUES ('Low', 'Moderate'), ('Low', 'Conservative'), ('Moderate', 'Moderate'),
                                             ('High', 'High'), ('High', 'Very High')),
cand AS (
  SELECT DISTINCT amfi_code, scheme_name, fund_house, category, risk_grade, sharpe_ratio, return_1yr_pct,
         std_dev_ann_pct, expense_ratio_pct, aum_crore
  FROM clean_perf WHERE sharpe_ratio IS NOT NULL),
picks AS (
  SELECT * FROM (
    SELECT g.risk_appetite, c.*, row_number() OVER (PARTITION BY g.risk_appetite ORDER BY c.sharpe_ratio DESC, c.amfi_code) AS k
    FROM cand c JOIN grades g USING (risk_grade)) WHERE k <= 3)
SELECT a.risk_appetite, count(p.k)::BIGINT AS pick_count, max(p.amfi_code) FILTER (WHERE p.k = 1) AS top_pick_amfi,
       max(p.scheme_name) FILTER (WHERE p.k = 1) AS top_pick_name, avg(p.sharpe_ratio) AS mean_sharpe,
       avg(p.std_dev_ann_pct) AS mean_std_dev_ann_pct
FROM (VALUES ('Low'), ('Moderate'), ('High')) a(risk_appetite) LEFT JOIN picks p USING (risk_appetite)
GROUP BY a.risk_appetite"""

GAP_HISTOGRAM_SQL = f"""WITH {CONTINUITY_SQL_CTES}, {_q.histogram("SELECT avg_gap_days AS x FROM continuity", 30)}
SELECT * FROM hist"""

INVESTOR_REDEMPTION_RATIO_SQL = f"""WITH {TXN_SQL_CTE},
per AS (
  SELECT investor_id, count(*) FILTER (transaction_type <> 'Redemption') AS purchase_count,
         count(*) FILTER (transaction_type = 'Redemption') AS redemption_count,
         coalesce({_q.exact_sum("CASE WHEN transaction_type <> 'Redemption' THEN amount_inr END", 2)}, 0) AS purchase_amount_inr,
         coalesce({_q.exact_sum("CASE WHEN transaction_type = 'Redemption' THEN amount_inr END", 2)}, 0) AS redemption_amount_inr
  FROM clean_txn WHERE investor_id IS NOT NULL GROUP BY 1)
SELECT *, redemption_count / nullif(purchase_count, 0) AS count_ratio,
       redemption_amount_inr / nullif(purchase_amount_inr, 0) AS amount_ratio,
       redemption_amount_inr > purchase_amount_inr AS net_seller FROM per"""

INVESTOR_ADDRESS_HISTORY_SQL = f"""WITH {TXN_SQL_CTE},
days AS (
  SELECT investor_id, transaction_date AS d, arg_max({_q.strip('state')}, line_no) AS state, arg_max({_q.strip('city')}, line_no) AS city
  FROM clean_txn WHERE {_q.strip('state')} <> '' AND {_q.strip('city')} <> '' GROUP BY 1, 2),
marked AS (
  SELECT *, lag(lower(state)) OVER w IS DISTINCT FROM lower(state) OR lag(lower(city)) OVER w IS DISTINCT FROM lower(city) AS moved
  FROM days WINDOW w AS (PARTITION BY investor_id ORDER BY d))
SELECT investor_id, (row_number() OVER w)::INT AS version_no, state, city, d AS valid_from, lead(d) OVER w AS valid_to,
       lead(d) OVER w IS NULL AS is_current
FROM marked WHERE moved WINDOW w AS (PARTITION BY investor_id ORDER BY d)"""

INVESTOR_STATEMENTS_SQL = f"""WITH {NAV_SQL_CTES}, {TXN_SQL_CTE},
latest AS (SELECT amfi_code, max(d) AS nav_date, arg_max(nav, d) AS current_nav FROM merged GROUP BY 1),
priced AS (
  SELECT t.*, m.nav AS price, transaction_type = 'Redemption' AS sold
  FROM clean_txn t ASOF JOIN merged m ON t.amfi_code = m.amfi_code AND t.transaction_date >= m.d),
held AS (
  SELECT investor_id, amfi_code, coalesce(sum(amount_inr) FILTER (NOT sold), 0) AS invested_inr,
         coalesce(sum(amount_inr) FILTER (sold), 0) AS redeemed_inr,
         sum(CASE WHEN sold THEN -amount_inr ELSE amount_inr END / price) AS units
  FROM priced GROUP BY 1, 2)
SELECT h.*, nav_date, current_nav, units * current_nav AS value_inr, units * current_nav + redeemed_inr - invested_inr AS gain_inr
FROM held h JOIN latest USING (amfi_code)"""
