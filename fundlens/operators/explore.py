"""Exploratory chart datasets: the tables behind the NAV, AUM, SIP, inflow,
demographic, correlation, sector and rolling-NAV charts."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import sqltext as _q
from fundlens.functions.columns import month_start
from fundlens.functions.stats import exact_quantiles
from fundlens.operators.cleaning import NAV_SQL_CTES, TXN_SQL_CTE

AUM_YEARS = (2022, 2023, 2024, 2025)
CHART_START, CHART_END = "2022-01-01", "2026-12-31"
SERIES_FIRST_MONTH, SERIES_LAST_MONTH = "2022-01", "2025-12"


def nav_trend(nav: DataFrame, master: DataFrame, start: str = CHART_START, end: str = CHART_END,
              n: int = 40) -> DataFrame:
    """Daily NAV in [start, end] of the n smallest fund codes that have a scheme name."""
    named = master.filter(F.col("scheme_name").isNotNull()).select("amfi_code", "scheme_name")
    rows = (nav.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .join(named, "amfi_code"))
    kept = rows.select("amfi_code").distinct().orderBy("amfi_code").limit(n)
    return rows.join(kept, "amfi_code", "left_semi").select("amfi_code", "scheme_name", "date", "nav")


def aum_by_house_year(aum: DataFrame, years: tuple[int, ...] = AUM_YEARS, n: int = 30) -> DataFrame:
    """AUM summed per fund house and year (0 when absent), top n houses by the first year."""
    rows = aum.filter(F.year("date").between(years[0], years[-1])).withColumn("_y", F.year("date"))
    wide = rows.groupBy("fund_house").pivot("_y", list(years)).agg(F.sum("aum_crore"))
    cols = [F.coalesce(F.col(str(y)), F.lit(0.0)).alias(f"aum_{y}") for y in years]
    return (wide.select("fund_house", *cols)
            .orderBy(F.col(f"aum_{years[0]}").desc(), "fund_house").limit(n))


def top_fund_houses(by_year: DataFrame, n: int = 10) -> DataFrame:
    """The n houses with the largest summed AUM across years, with their share of those n."""
    years = [c for c in by_year.columns if c.startswith("aum_")]
    total = sum((F.col(c) for c in years[1:]), F.col(years[0]))
    top = by_year.select("fund_house", total.alias("total_aum")).orderBy(F.col("total_aum").desc(),
                                                                        "fund_house").limit(n)
    # At most n rows, so the global window is trivial.
    return top.select("fund_house", "total_aum",
                      (F.col("total_aum") / F.sum("total_aum").over(Window.partitionBy()) * 100).alias("share_pct"))


def aum_last_snapshot(aum: DataFrame) -> DataFrame:
    """Each house's assets at its last snapshot of a year, its share of that year and growth on the year before."""
    levels = aum.groupBy("fund_house", F.year("date").alias("year")).agg(
        F.max("date").alias("snapshot_date"), F.max_by("aum_crore", "date").alias("aum_crore"))
    year_before = Window.partitionBy("fund_house").orderBy("year").rangeBetween(-1, -1)
    return levels.select(
        "fund_house", "year", "snapshot_date", "aum_crore",
        (F.try_divide("aum_crore", F.sum("aum_crore").over(Window.partitionBy("year"))) * 100).alias("share_pct"),
        ((F.try_divide("aum_crore", F.max("aum_crore").over(year_before)) - 1) * 100).alias("growth_pct"))


def _months_in_range(df: DataFrame, first: str, last: str) -> DataFrame:
    m = month_start("month")
    return (df.withColumn("month_date", m)
            .filter(F.col("month_date").between(F.to_date(F.lit(first), "yyyy-MM"),
                                                F.to_date(F.lit(last), "yyyy-MM"))))


def read_dataset(sip: DataFrame) -> DataFrame:
    """The monthly SIP series with its yyyy-MM month text parsed to the month's first day."""
    return sip.select(month_start("month").alias("month_date"), "month", "sip_inflow_crore",
                      "active_sip_accounts_crore", "new_sip_accounts_lakh", "sip_aum_lakh_crore")


def sip_trends(sip: DataFrame, first: str = SERIES_FIRST_MONTH, last: str = SERIES_LAST_MONTH) -> DataFrame:
    """Monthly SIP series in range, with the first month of peak inflow marked."""
    rows = _months_in_range(sip, first, last)
    # One row per month, so a global window over the series is bounded by the calendar.
    w = Window.orderBy(F.col("sip_inflow_crore").desc_nulls_last(), "month_date")
    return rows.select("month_date", "sip_inflow_crore", "active_sip_accounts_crore", "new_sip_accounts_lakh",
                       "sip_aum_lakh_crore",
                       ((F.row_number().over(w) == 1) & F.col("sip_inflow_crore").isNotNull()).alias("is_peak"))


def category_inflow_matrix(inflows: DataFrame) -> DataFrame:
    """Net inflow for every category and every month of the table, gaps as 0.

    A pivot on the (calendar-bounded) month list gives each category a full row
    of months; it is then unpivoted back to (category, month, value).
    """
    months = [r[0] for r in inflows.select("month").distinct().orderBy("month").collect()]
    if not months:
        return inflows.select("category", "month", F.col("net_inflow_crore").cast("double"))
    wide = inflows.groupBy("category").pivot("month", months).agg(F.sum("net_inflow_crore"))
    stacked = wide.select("category", F.explode(F.array(*[
        F.struct(F.lit(m).alias("month"), F.coalesce(F.col(f"`{m}`"), F.lit(0.0)).alias("v"))
        for m in months])).alias("x"))
    return stacked.select("category", "x.month", F.col("x.v").cast("double").alias("net_inflow_crore"))


def fund_flows_by_category(inflows: DataFrame, perf_raw: DataFrame) -> DataFrame:
    """Net inflow per category and month beside the category's supplied assets, which carry no date."""
    assets = (perf_raw.select("amfi_code", "category", "aum_crore").distinct()
              .groupBy("category").agg(F.sum("aum_crore").alias("aum_crore")))
    return category_inflow_matrix(inflows).join(assets, "category", "left").select(
        "category", "month", "net_inflow_crore", "aum_crore",
        (F.try_divide("net_inflow_crore", "aum_crore") * 100).alias("flow_to_aum_pct"))


def demographic_shares(txn_clean: DataFrame) -> DataFrame:
    """Transaction rows and their share by age group (NULL left out), gender and city tier."""
    dims = F.array(
        F.struct(F.lit("age_group").alias("dimension"), F.col("age_group").alias("value")),
        F.struct(F.lit("gender").alias("dimension"), F.coalesce("gender", F.lit("Unknown")).alias("value")),
        F.struct(F.lit("city_tier").alias("dimension"), F.coalesce("city_tier", F.lit("Unknown")).alias("value")))
    counts = (txn_clean.select(F.explode(dims).alias("d")).filter(F.col("d.value").isNotNull())
              .groupBy("d.dimension", "d.value").agg(F.count("*").alias("n")))
    return counts.select("dimension", "value", F.col("n").cast("long"),
                         (F.col("n") / F.sum("n").over(Window.partitionBy("dimension")) * 100).alias("pct"))


def sip_amount_by_age(txn_clean: DataFrame, txn_type: str = "SIP") -> DataFrame:
    """Box-plot statistics of purchase amounts per age group."""
    rows = txn_clean.filter((F.col("transaction_type") == txn_type) & F.col("age_group").isNotNull())
    q = exact_quantiles(rows, "amount_inr", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["age_group"], few_groups=True)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lo": F.col("q1") - 1.5 * F.col("iqr"), "_hi": F.col("q3") + 1.5 * F.col("iqr")})
    a = F.col("amount_inr")
    agg = (rows.join(F.broadcast(q), "age_group").groupBy("age_group", "q1", "median", "q3")
           .agg(F.count("*").alias("count"),
                F.min(F.when(a >= F.col("_lo"), a)).alias("lower_whisker"),
                F.max(F.when(a <= F.col("_hi"), a)).alias("upper_whisker"),
                F.count_if((a < F.col("_lo")) | (a > F.col("_hi"))).alias("outlier_count")))
    return agg.select("age_group", F.col("count").cast("long"), "q1", "median", "q3", "lower_whisker",
                      "upper_whisker", F.col("outlier_count").cast("long"))


def sip_by_state(txn_clean: DataFrame, n: int = 30, txn_type: str = "SIP") -> DataFrame:
    """The n states with the largest total purchase amount of the given type."""
    return (txn_clean.filter((F.col("transaction_type") == txn_type) & F.col("state").isNotNull())
            .groupBy("state").agg(F.sum("amount_inr").alias("sip_amount_inr"))
            .orderBy(F.col("sip_amount_inr").desc(), "state").limit(n))


def folio_growth(folios: DataFrame, first: str = SERIES_FIRST_MONTH, last: str = SERIES_LAST_MONTH) -> DataFrame:
    """Total-folio series in range with its first and last values on every row."""
    rows = _months_in_range(folios, first, last)
    ends = rows.agg(F.min_by("total_folios_crore", "month_date").alias("first_total"),
                    F.max_by("total_folios_crore", "month_date").alias("last_total"))
    return rows.crossJoin(F.broadcast(ends)).select("month_date", "total_folios_crore", "first_total",
                                                   "last_total")


def _grid_values(trend: DataFrame, funds: DataFrame) -> DataFrame:
    """Chosen funds on the grid of dates on which any of them has a NAV (NAV or NULL)."""
    rows = trend.join(funds, "amfi_code", "left_semi")
    dates = rows.agg(F.array_sort(F.collect_set("date")).alias("_dates"))
    grid = funds.crossJoin(F.broadcast(dates)).select("amfi_code", F.explode("_dates").alias("date"))
    return grid.join(rows.select("amfi_code", "date", "nav"), ["amfi_code", "date"], "left")


def return_correlation(trend: DataFrame, n: int = 10) -> DataFrame:
    """Pearson correlation of padded simple returns for the n smallest codes of the trend set.

    The n series are pivoted to n columns per date and all pairs are computed
    in one aggregation, so no pair of rows is ever materialised.
    """
    codes = [r[0] for r in trend.select("amfi_code").distinct().orderBy("amfi_code").limit(n).collect()]
    spark = trend.sparkSession
    if not codes:
        return spark.createDataFrame([], "fund_a string, fund_b string, corr double")
    funds = spark.createDataFrame([(c,) for c in codes], "amfi_code string")
    w = Window.partitionBy("amfi_code").orderBy("date")
    v = F.last("nav", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    padded = _grid_values(trend, funds).withColumn("v", v)
    rets = padded.withColumn("r", F.col("v") / F.lag("v").over(w) - 1)
    wide = rets.groupBy("date").pivot("amfi_code", codes).agg(F.first("r"))
    complete = wide
    for c in codes:
        complete = complete.filter(F.col(f"`{c}`").isNotNull())
    aggs = []
    for i, (a, b) in enumerate(itertools.product(codes, codes)):
        ca, cb = F.col(f"`{a}`"), F.col(f"`{b}`")
        corr = F.try_divide(F.covar_samp(ca, cb), F.stddev_samp(ca) * F.stddev_samp(cb))
        if a == b:
            corr = F.when(corr.isNotNull(), F.lit(1.0))
        aggs.append(F.struct(F.lit(a).alias("fund_a"), F.lit(b).alias("fund_b"), corr.alias("corr")).alias(f"c{i}"))
    one = complete.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(aggs))])).alias("x")).select(
        "x.fund_a", "x.fund_b", F.col("x.corr").cast("double").alias("corr"))


def sector_allocation(holdings: DataFrame) -> DataFrame:
    """Summed holding weight per sector over all funds and dates, and its share."""
    per = (holdings.filter(F.col("sector").isNotNull()).groupBy("sector")
           .agg(F.sum("weight_pct").alias("total_weight_pct")))
    # One row per sector: a handful of rows.
    return per.select("sector", "total_weight_pct",
                      (F.col("total_weight_pct") / F.sum("total_weight_pct").over(Window.partitionBy()) * 100)
                      .alias("share_pct"))


def rolling_nav(trend: DataFrame, n: int = 5, window: int = 30) -> DataFrame:
    """Mean NAV over the last ``window`` grid dates for the n smallest codes; NULL unless all present."""
    codes = trend.select("amfi_code").distinct().orderBy("amfi_code").limit(n)
    w = Window.partitionBy("amfi_code").orderBy("date").rowsBetween(-(window - 1), 0)
    vals = _grid_values(trend, codes)
    return vals.select("amfi_code", "date",
                       F.when(F.count("nav").over(w) == window, F.avg("nav").over(w)).alias("rolling_nav_30"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

READ_DATASET_SQL = f"""
SELECT {_q.month_start('month')} AS month_date, month, sip_inflow_crore, active_sip_accounts_crore,
       new_sip_accounts_lakh, sip_aum_lakh_crore
FROM monthly_sip_inflows"""

TREND_SQL_CTES = f"""{NAV_SQL_CTES},
in_range AS (
  SELECT n.amfi_code, m.scheme_name, n.d, n.nav FROM merged n JOIN fund_master m USING (amfi_code)
  WHERE m.scheme_name IS NOT NULL AND n.d BETWEEN DATE '{CHART_START}' AND DATE '{CHART_END}'),
kept AS (SELECT DISTINCT amfi_code FROM in_range ORDER BY amfi_code LIMIT 40),
trend AS (SELECT * FROM in_range WHERE amfi_code IN (SELECT amfi_code FROM kept))"""

NAV_TREND_SQL = f"WITH {TREND_SQL_CTES}\nSELECT amfi_code, scheme_name, d AS date, nav FROM trend"

ROLLING_NAV_SQL = f"""WITH {TREND_SQL_CTES},
five AS (SELECT DISTINCT amfi_code FROM trend ORDER BY amfi_code LIMIT 5),
rows5 AS (SELECT * FROM trend WHERE amfi_code IN (SELECT amfi_code FROM five)),
grid AS (SELECT DISTINCT d FROM rows5),
panel AS (
  SELECT f.amfi_code, g.d, r.nav FROM five f CROSS JOIN grid g
  LEFT JOIN rows5 r ON r.amfi_code = f.amfi_code AND r.d = g.d)
SELECT amfi_code, d AS date,
       CASE WHEN count(nav) OVER w = 30 THEN avg(nav) OVER w END AS rolling_nav_30
FROM panel WINDOW w AS (PARTITION BY amfi_code ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

AUM_SQL_CTES = """
aum_years AS (
  SELECT fund_house,
         coalesce(sum(aum_crore) FILTER (WHERE year(date) = 2022), 0) AS aum_2022,
         coalesce(sum(aum_crore) FILTER (WHERE year(date) = 2023), 0) AS aum_2023,
         coalesce(sum(aum_crore) FILTER (WHERE year(date) = 2024), 0) AS aum_2024,
         coalesce(sum(aum_crore) FILTER (WHERE year(date) = 2025), 0) AS aum_2025
  FROM aum_by_fund_house WHERE year(date) BETWEEN 2022 AND 2025 GROUP BY fund_house
  ORDER BY aum_2022 DESC, fund_house LIMIT 30)"""

AUM_BY_HOUSE_YEAR_SQL = f"WITH {AUM_SQL_CTES}\nSELECT * FROM aum_years"

TOP_FUND_HOUSES_SQL = f"""WITH {AUM_SQL_CTES},
top10 AS (
  SELECT fund_house, aum_2022 + aum_2023 + aum_2024 + aum_2025 AS total_aum FROM aum_years
  ORDER BY total_aum DESC, fund_house LIMIT 10)
SELECT fund_house, total_aum, total_aum / sum(total_aum) OVER () * 100 AS share_pct FROM top10"""

SIP_TRENDS_SQL = f"""WITH rows AS (
  SELECT {_q.month_start('month')} AS month_date, sip_inflow_crore, active_sip_accounts_crore,
         new_sip_accounts_lakh, sip_aum_lakh_crore FROM monthly_sip_inflows),
ranged AS (SELECT * FROM rows WHERE month_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-01')
SELECT *, coalesce(month_date = (SELECT month_date FROM ranged WHERE sip_inflow_crore IS NOT NULL
                                 ORDER BY sip_inflow_crore DESC, month_date LIMIT 1), false) AS is_peak
FROM ranged"""

CATEGORY_INFLOW_MATRIX_SQL = """
SELECT c.category, m.month, coalesce(sum(i.net_inflow_crore), 0)::DOUBLE AS net_inflow_crore
FROM (SELECT DISTINCT category FROM category_inflows) c CROSS JOIN (SELECT DISTINCT month FROM category_inflows) m
LEFT JOIN category_inflows i ON i.category = c.category AND i.month = m.month
GROUP BY c.category, m.month"""

DEMOGRAPHIC_SHARES_SQL = f"""WITH {TXN_SQL_CTE},
dims AS (
  SELECT 'age_group' AS dimension, age_group AS value FROM clean_txn WHERE age_group IS NOT NULL
  UNION ALL SELECT 'gender', coalesce(gender, 'Unknown') FROM clean_txn
  UNION ALL SELECT 'city_tier', coalesce(city_tier, 'Unknown') FROM clean_txn)
SELECT dimension, value, count(*)::BIGINT AS n,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY dimension) AS pct
FROM dims GROUP BY dimension, value"""

SIP_AMOUNT_BY_AGE_SQL = f"""WITH {TXN_SQL_CTE},
sip AS (SELECT age_group, amount_inr AS a FROM clean_txn WHERE transaction_type = 'SIP' AND age_group IS NOT NULL),
q AS (
  SELECT age_group, count(*) AS count, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS median,
         quantile_cont(a, 0.75) AS q3 FROM sip GROUP BY age_group)
SELECT q.age_group, q.count::BIGINT AS count, q.q1, q.median, q.q3,
       min(s.a) FILTER (WHERE s.a >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(s.a) FILTER (WHERE s.a <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE s.a < q.q1 - 1.5 * (q.q3 - q.q1) OR s.a > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT
         AS outlier_count
FROM q JOIN sip s USING (age_group) GROUP BY q.age_group, q.count, q.q1, q.median, q.q3"""

SIP_BY_STATE_SQL = f"""WITH {TXN_SQL_CTE}
SELECT state, sum(amount_inr) AS sip_amount_inr FROM clean_txn
WHERE transaction_type = 'SIP' AND state IS NOT NULL GROUP BY state ORDER BY sip_amount_inr DESC, state LIMIT 30"""

FOLIO_GROWTH_SQL = f"""WITH rows AS (
  SELECT {_q.month_start('month')} AS month_date, total_folios_crore FROM industry_folio_count),
ranged AS (SELECT * FROM rows WHERE month_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-01')
SELECT month_date, total_folios_crore,
       (SELECT arg_min(total_folios_crore, month_date) FROM ranged) AS first_total,
       (SELECT arg_max(total_folios_crore, month_date) FROM ranged) AS last_total
FROM ranged"""

SECTOR_ALLOCATION_SQL = """
SELECT sector, sum(weight_pct) AS total_weight_pct, sum(weight_pct) * 100 / sum(sum(weight_pct)) OVER () AS share_pct
FROM portfolio_holdings WHERE sector IS NOT NULL GROUP BY sector"""

RETURN_CORRELATION_SQL = f"""WITH {TREND_SQL_CTES},
ten AS (SELECT DISTINCT amfi_code FROM trend ORDER BY amfi_code LIMIT 10),
rows10 AS (SELECT * FROM trend WHERE amfi_code IN (SELECT amfi_code FROM ten)),
grid AS (SELECT DISTINCT d FROM rows10),
panel AS (
  SELECT t.amfi_code, g.d, r.nav FROM ten t CROSS JOIN grid g
  LEFT JOIN rows10 r ON r.amfi_code = t.amfi_code AND r.d = g.d),
padded AS (
  SELECT amfi_code, d, last_value(nav IGNORE NULLS) OVER (
    PARTITION BY amfi_code ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM panel),
rets AS (SELECT amfi_code, d, v / lag(v) OVER (PARTITION BY amfi_code ORDER BY d) - 1 AS r FROM padded),
complete AS (SELECT d FROM rets GROUP BY d HAVING count(r) = (SELECT count(*) FROM ten)),
used AS (SELECT * FROM rets WHERE d IN (SELECT d FROM complete))
SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b,
       CASE WHEN a.amfi_code = b.amfi_code AND covar_samp(a.r, b.r) / nullif(stddev_samp(a.r) * stddev_samp(b.r), 0)
                 IS NOT NULL THEN 1.0
            ELSE covar_samp(a.r, b.r) / nullif(stddev_samp(a.r) * stddev_samp(b.r), 0) END AS corr
FROM used a JOIN used b USING (d) GROUP BY a.amfi_code, b.amfi_code"""

FUND_FLOWS_BY_CATEGORY_SQL = f"""WITH flows AS ({CATEGORY_INFLOW_MATRIX_SQL}),
assets AS (SELECT category, sum(aum_crore) AS aum_crore
           FROM (SELECT DISTINCT amfi_code, category, aum_crore FROM scheme_performance) GROUP BY 1)
SELECT f.category, f.month, f.net_inflow_crore, a.aum_crore, f.net_inflow_crore / nullif(a.aum_crore, 0) * 100 AS flow_to_aum_pct
FROM flows f LEFT JOIN assets a ON a.category = f.category"""

AUM_LAST_SNAPSHOT_SQL = """WITH levels AS (
  SELECT fund_house, year(date)::INT AS year, max(date) AS snapshot_date, arg_max(aum_crore, date) AS aum_crore
  FROM aum_by_fund_house GROUP BY 1, 2)
SELECT l.*, l.aum_crore / nullif(sum(l.aum_crore) OVER (PARTITION BY l.year), 0) * 100 AS share_pct,
       (l.aum_crore / nullif(b.aum_crore, 0) - 1) * 100 AS growth_pct
FROM levels l LEFT JOIN levels b ON b.fund_house = l.fund_house AND b.year = l.year - 1"""
