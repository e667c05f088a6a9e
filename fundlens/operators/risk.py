"""Risk on a shared date grid (VaR, CVaR, rolling Sharpe) and holdings concentration.

The shared grid puts every fund on every date on which any fund has a price.
Its dates form a calendar-sized list, so it is broadcast; the per-fund panel
that results is processed by windows partitioned by fund.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import sqltext as _q
from fundlens.functions.columns import exact_sum
from fundlens.functions.stats import histogram
from fundlens.operators.cleaning import NAV_SQL_CTES, PERF_SQL_CTE
from fundlens.operators.performance import DEFAULT_INDEX, index_closes

TRADING_DAYS = 252
ROLLING_WINDOW = 90
# Herfindahl cut-offs and their level names, lowest first.
HHI_LEVELS = [(0.15, "Low (Diversified)"), (0.25, "Moderate")]
HHI_TOP_LEVEL = "High (Concentrated)"


def _date_list(dates: DataFrame) -> DataFrame:
    """One row holding the sorted array of a calendar-bounded set of dates."""
    return dates.agg(F.array_sort(F.collect_set("date")).alias("_dates"))


def _panel(funds: DataFrame, dates: DataFrame, nav: DataFrame) -> DataFrame:
    """Every fund on every given date, with its NAV where it has one (else NULL)."""
    grid = (funds.crossJoin(F.broadcast(_date_list(dates)))
            .select("amfi_code", F.explode("_dates").alias("date")))
    return grid.join(nav.select("amfi_code", "date", "nav"), ["amfi_code", "date"], "left")


def aligned_returns(nav: DataFrame) -> DataFrame:
    """Simple returns of every fund on the shared grid, padded, on dates where all funds have one.

    A grid date keeps a return for every fund exactly when all funds have a
    price on or before the previous grid date, i.e. the dates after the latest
    first-price date L. So the panel is built from L onward, seeded with each
    fund's as-of price at L.
    """
    funds = nav.groupBy("amfi_code").agg(F.min("date").alias("_first"))
    latest_start = funds.agg(F.max("_first").alias("_L"))
    dates = (nav.select("date").distinct().crossJoin(F.broadcast(latest_start))
             .filter(F.col("date") >= F.col("_L")).select("date"))
    seed = (nav.crossJoin(F.broadcast(latest_start)).filter(F.col("date") <= F.col("_L"))
            .groupBy("amfi_code").agg(F.max_by("nav", "date").alias("_seed"), F.first("_L").alias("_L")))
    panel = (_panel(funds.select("amfi_code"), dates, nav)
             .join(seed, "amfi_code", "left")
             .withColumn("nav", F.when(F.col("date") == F.col("_L"), F.col("_seed")).otherwise(F.col("nav"))))
    w = Window.partitionBy("amfi_code").orderBy("date")
    value = F.last("nav", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    padded = panel.select("amfi_code", "date", "_L", value.alias("v"))
    return (padded.select("amfi_code", "date", "_L", (F.col("v") / F.lag("v").over(w) - 1).alias("return"))
            .filter((F.col("date") > F.col("_L")) & F.col("return").isNotNull())
            .select("amfi_code", "date", "return"))


def _supplied_metrics(perf_clean: DataFrame) -> DataFrame:
    """One row per code of the supplied metrics (repeated rows are copies)."""
    return perf_clean.groupBy("amfi_code").agg(F.max("sharpe_ratio").alias("sharpe_ratio"),
                                               F.max("max_drawdown_pct").alias("max_drawdown_pct"),
                                               F.max("aum_crore").alias("aum_crore"))


def var_cvar(aligned: DataFrame, master: DataFrame, perf_clean: DataFrame, level: float = 0.05) -> DataFrame:
    """Historical VaR (linear 5th percentile) and CVaR (mean at or below it) per fund, in %.

    CVaR never exceeds VaR: where rounding of the mean of equal returns would put it above, it is VaR itself.
    """
    r = F.col("return")
    stats = aligned.groupBy("amfi_code").agg(
        F.percentile(r, level).alias("_var"), F.avg(r).alias("_mean"), F.stddev_samp(r).alias("_std"))
    tail = (aligned.join(stats.select("amfi_code", "_var"), "amfi_code")
            .groupBy("amfi_code").agg(F.avg(F.when(r <= F.col("_var"), r)).alias("_cvar")))
    info = master.select("amfi_code", "scheme_name", "fund_house", "category",
                         F.col("risk_category").alias("risk_grade"))
    return (stats.join(tail, "amfi_code")
            .join(info, "amfi_code", "left")
            .join(_supplied_metrics(perf_clean).drop("aum_crore"), "amfi_code", "left")
            .select("amfi_code", "scheme_name", "fund_house", "category", "risk_grade",
                    (F.col("_mean") * 100).alias("returns_mean_daily_pct"),
                    (F.col("_std") * 100).alias("returns_std_daily_pct"),
                    (F.col("_var") * 100).alias("var_95_pct"),
                    (F.least("_cvar", "_var") * 100).alias("cvar_95_pct"),
                    "sharpe_ratio", "max_drawdown_pct"))


def var_cvar_approx(aligned: DataFrame, level: float = 0.05, accuracy: int = 10000) -> DataFrame:
    """VaR from a bounded-memory quantile sketch per fund; CVaR exact below that value."""
    r = F.col("return")
    stats = aligned.groupBy("amfi_code").agg(
        F.percentile_approx(r, level, accuracy).alias("_var"), F.avg(r).alias("_mean"),
        F.stddev_samp(r).alias("_std"))
    tail = (aligned.join(stats.select("amfi_code", "_var"), "amfi_code")
            .groupBy("amfi_code").agg(F.avg(F.when(r <= F.col("_var"), r)).alias("_cvar")))
    return stats.join(tail, "amfi_code").select(
        "amfi_code", (F.col("_var") * 100).alias("var_95_pct"), (F.least("_cvar", "_var") * 100).alias("cvar_95_pct"),
        (F.col("_mean") * 100).alias("returns_mean_daily_pct"), (F.col("_std") * 100).alias("returns_std_daily_pct"))


def var_summary(var: DataFrame) -> DataFrame:
    """Mean VaR and CVaR and the worst VaR per risk grade, plus an overall row."""
    return (var.rollup("risk_grade")
            .agg(F.grouping("risk_grade").alias("_g"), F.count("*").alias("fund_count"),
                 F.avg("var_95_pct").alias("mean_var_95_pct"), F.avg("cvar_95_pct").alias("mean_cvar_95_pct"),
                 F.min("var_95_pct").alias("worst_var_95_pct"))
            .select("risk_grade", (F.col("_g") == 1).alias("is_total"), F.col("fund_count").cast("long"),
                    "mean_var_95_pct", "mean_cvar_95_pct", "worst_var_95_pct"))


def riskiest_funds(var: DataFrame, n: int = 5) -> DataFrame:
    """The n funds with the most negative VaR."""
    top = var.orderBy(F.col("var_95_pct").asc_nulls_last(), "amfi_code").limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("var_95_pct").asc_nulls_last(), "amfi_code"))
                      .cast("int").alias("position"),
                      "amfi_code", "scheme_name", "risk_grade", "var_95_pct", "cvar_95_pct")


def rolling_sharpe(aligned: DataFrame, master: DataFrame, perf_clean: DataFrame, n_funds: int = 5,
                   window: int = ROLLING_WINDOW, days: int = TRADING_DAYS) -> DataFrame:
    """Rolling mean / sample std of the last ``window`` aligned returns x sqrt(252) for the largest funds."""
    present = aligned.select("amfi_code").distinct()
    chosen = (_supplied_metrics(perf_clean).join(present, "amfi_code", "left_semi")
              .orderBy(F.col("aum_crore").desc_nulls_last(), "amfi_code").limit(n_funds)
              .select("amfi_code"))
    w = Window.partitionBy("amfi_code").orderBy("date").rowsBetween(-(window - 1), 0)
    r = F.col("return")
    sd = F.stddev_samp(r).over(w)
    rolled = (aligned.join(chosen, "amfi_code", "left_semi")
              .select("amfi_code", "date",
                      F.when((F.count(r).over(w) >= window) & (sd != 0),
                             F.avg(r).over(w) / sd * math.sqrt(days)).alias("rolling_sharpe")))
    n_chosen = chosen.agg(F.count("*").alias("_k"))
    complete = (rolled.groupBy("date").agg(F.count("rolling_sharpe").alias("_c"))
                .crossJoin(F.broadcast(n_chosen)).filter(F.col("_c") == F.col("_k")).select("date"))
    return (rolled.join(complete, "date", "left_semi")
            .join(master.select("amfi_code", "scheme_name"), "amfi_code", "left")
            .select("amfi_code", "scheme_name", "date", "rolling_sharpe"))


def rolling_sharpe_stats(rolling: DataFrame, last_n: int = 252, digits: int = 3) -> DataFrame:
    """Summary of each fund's rolling Sharpe over the latest ``last_n`` dates (bounded per fund)."""
    latest = (rolling.select("date").distinct()
              .withColumn("_k", F.row_number().over(Window.orderBy(F.col("date").desc())))
              .filter(F.col("_k") <= last_n).select("date"))
    x = F.col("rolling_sharpe")
    agg = (rolling.join(F.broadcast(latest), "date", "left_semi").groupBy("amfi_code")
           .agg(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"), F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"), F.max(x).alias("max")))
    return agg.select("amfi_code", F.col("count").cast("long"),
                      *[F.round(c, digits).alias(c) for c in ["mean", "std", "min"]],
                      F.round(F.col("_q")[0], digits).alias("p25"), F.round(F.col("_q")[1], digits).alias("p50"),
                      F.round(F.col("_q")[2], digits).alias("p75"), F.round("max", digits).alias("max"))


def var_cvar_own_history(nav: DataFrame, level: float = 0.05) -> DataFrame:
    """VaR and CVaR of each fund over all its own returns, whatever dates other funds have, in %."""
    r = F.col("return")
    before = F.lag("nav").over(Window.partitionBy("amfi_code").orderBy("date"))
    rets = nav.select("amfi_code", "date", (F.col("nav") / before - 1).alias("return")).where(r.isNotNull())
    stats = rets.groupBy("amfi_code").agg(
        F.count("*").alias("return_count"), F.min("date").alias("first_date"), F.percentile(r, level).alias("_var"),
        F.avg(r).alias("_mean"), F.stddev_samp(r).alias("_std"))
    tail = (rets.join(stats.select("amfi_code", "_var"), "amfi_code").where(r <= F.col("_var"))
            .groupBy("amfi_code").agg(F.avg(r).alias("_cvar")))
    return stats.join(tail, "amfi_code").select(
        "amfi_code", "return_count", "first_date", (F.col("_var") * 100).alias("var_95_pct"),
        (F.least("_cvar", "_var") * 100).alias("cvar_95_pct"),  # a mean of equal values may be rounded above them
        (F.col("_mean") * 100).alias("mean_daily_pct"), (F.col("_std") * 100).alias("std_daily_pct"))


def _slopes(x: np.ndarray, y: np.ndarray, window: int) -> np.ndarray:
    """Least-squares slope of y on x over every ``window`` consecutive places; NaN where x doesn't vary."""
    x, y = (np.lib.stride_tricks.sliding_window_view(v, window) for v in (x, y))
    away = x - x.mean(axis=1, keepdims=True)
    varies = x.max(axis=1) > x.min(axis=1)
    shared = np.einsum("ij,ij->i", away, y - y.mean(axis=1, keepdims=True))
    return np.where(varies, shared / np.where(varies, np.einsum("ij,ij->i", away, away), 1.0), np.nan)


def rolling_beta(nav: DataFrame, indices: DataFrame, index_name: str = DEFAULT_INDEX,
                 window: int = TRADING_DAYS) -> DataFrame:
    """Least-squares slope of a fund's padded returns on the index over its latest ``window`` shared grid dates.

    Each fund joins the grid at its own first price. The index as of every grid date is computed over one row a day and given to
    all tasks, as it is no longer than the calendar. A fund's prices then meet it in one task, without rows for padded dates.
    """
    days = Window.orderBy("date")
    dates = nav.select("date").distinct().withColumn("on_grid", F.lit(True))
    filled = dates.join(index_closes(indices, index_name), "date", "full").select(
        "date", "on_grid", F.last("close", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("value"))
    index = filled.where("on_grid").select("date", (F.col("value") / F.lag("value").over(days) - 1).alias("index_return"))
    calendar = index.select(F.unix_date("date").alias("day"), "index_return").orderBy("day").collect()
    grid = np.array([r["day"] for r in calendar], np.int64)
    moves = np.array([np.nan if r["index_return"] is None else r["index_return"] for r in calendar], float)

    def betas(fund: pa.Table) -> pa.Table:
        fund = fund.sort_by("day")
        days, prices = fund["day"].to_numpy(), fund["nav"].to_numpy()
        shared = grid[np.searchsorted(grid, days[0]):]
        value = prices[np.searchsorted(days, shared, side="right") - 1]
        index_moves = moves[len(grid) - len(shared) + 1:]
        known = ~np.isnan(index_moves)
        slopes = np.empty(0)
        if known.sum() >= window:
            slopes = _slopes(index_moves[known], (value[1:] / value[:-1] - 1)[known], window)
        return pa.table({"amfi_code": pa.repeat(fund["amfi_code"][0], len(slopes)), "day": pa.array(shared[1:][known][window - 1:], pa.int32()),
                         "beta": pa.array(slopes, from_pandas=True)})

    found = nav.select("amfi_code", F.unix_date("date").alias("day"), "nav").groupBy("amfi_code").applyInArrow(
        betas, "amfi_code string, day int, beta double")
    return found.select("amfi_code", F.date_from_unix_date("day").alias("date"), F.col("beta").alias("rolling_beta"))


# ---------------------------------------------------------------- concentration

def concentration_level(hhi):
    level = None
    for cut, name in HHI_LEVELS:
        level = F.when(hhi < cut, F.lit(name)) if level is None else level.when(hhi < cut, F.lit(name))
    return F.when(hhi.isNotNull(), level.otherwise(F.lit(HHI_TOP_LEVEL)))


def portfolio_hhi(holdings: DataFrame, master: DataFrame, perf_clean: DataFrame) -> DataFrame:
    """Herfindahl index of normalised stock weights per fund at the latest portfolio date."""
    latest = holdings.agg(F.max("portfolio_date").alias("_latest"))
    w = F.coalesce(F.col("weight_pct"), F.lit(0.0))
    rows = (holdings.crossJoin(F.broadcast(latest)).filter(F.col("portfolio_date") == F.col("_latest"))
            .join(master.select("amfi_code"), "amfi_code", "left_semi"))
    per_fund = rows.groupBy("amfi_code").agg(
        F.sum(w).alias("_sw"), F.sum(w * w).alias("_sww"), F.count("*").alias("holding_count"),
        F.min(F.when(F.col("weight_pct").isNotNull(),
                     F.struct((-F.col("weight_pct")).alias("nw"), "stock_symbol", "sector",
                              "weight_pct"))).alias("_top"))
    hhi = F.when(F.col("_sw") != 0, F.col("_sww") / (F.col("_sw") * F.col("_sw")))
    info = master.select("amfi_code", "scheme_name", "fund_house", "category", "sub_category")
    sharpe = perf_clean.groupBy("amfi_code").agg(F.max("sharpe_ratio").alias("sharpe_ratio"))
    return (per_fund.withColumn("hhi_index", hhi)
            .join(info, "amfi_code", "left").join(sharpe, "amfi_code", "left")
            .select("amfi_code", "scheme_name", "fund_house", "category", "sub_category", "hhi_index",
                    concentration_level(F.col("hhi_index")).alias("concentration_level"),
                    F.col("holding_count").cast("long"), F.col("_top.sector").alias("top_sector"),
                    F.col("_top.weight_pct").alias("top_sector_weight_pct"), "sharpe_ratio"))


def sector_hhi(holdings: DataFrame, master: DataFrame) -> DataFrame:
    """Herfindahl index of each fund's sector weights at the latest portfolio date, with its largest sector."""
    latest = holdings.agg(F.max("portfolio_date").alias("_latest"))
    rows = (holdings.crossJoin(F.broadcast(latest))
            .where((F.col("portfolio_date") == F.col("_latest")) & F.col("sector").isNotNull())
            .join(master.select("amfi_code"), "amfi_code", "left_semi"))
    w = F.col("weight")
    funds = (rows.groupBy("amfi_code", "sector").agg(exact_sum(F.coalesce("weight_pct", F.lit(0.0)), 2).alias("weight"))
             .groupBy("amfi_code").agg(F.count("*").alias("sector_count"), F.sum(w).alias("_sum"), F.sum(w * w).alias("_squares"),
                                       F.min(F.struct((-w).alias("negative"), "sector", "weight")).alias("_top")))
    hhi = F.try_divide("_squares", F.col("_sum") * F.col("_sum"))
    return funds.select("amfi_code", "sector_count", hhi.alias("sector_hhi"),
                        concentration_level(hhi).alias("concentration_level"), F.col("_top.sector").alias("top_sector"),
                        F.col("_top.weight").alias("top_sector_weight_pct"))


def hhi_extremes(hhi: DataFrame, n: int = 10, category: str = "Equity") -> DataFrame:
    """The n most and n least concentrated funds of a category."""
    eq = hhi.filter((F.col("category") == category) & F.col("hhi_index").isNotNull())
    cols = ["amfi_code", "scheme_name", "hhi_index", "concentration_level", "top_sector", "holding_count"]
    parts = []
    for name, order in [("most_concentrated", F.col("hhi_index").desc()),
                        ("most_diversified", F.col("hhi_index").asc())]:
        top = eq.orderBy(order, "amfi_code").limit(n)
        parts.append(top.select(F.lit(name).alias("list"),
                                F.row_number().over(Window.orderBy(order, "amfi_code")).cast("int").alias("position"),
                                *cols))
    return parts[0].unionByName(parts[1])


def concentration_summary(hhi: DataFrame, category: str = "Equity") -> DataFrame:
    """Funds per level overall and in a category, category means, and the Sharpe gap."""
    eq = F.col("category") == category
    per = (hhi.filter(F.col("concentration_level").isNotNull()).groupBy("concentration_level")
           .agg(F.count("*").alias("fund_count"), F.count_if(eq).alias("equity_fund_count"),
                F.avg(F.when(eq, F.col("hhi_index"))).alias("equity_mean_hhi"),
                F.avg(F.when(eq, F.col("sharpe_ratio"))).alias("equity_mean_sharpe")))
    # Levels are a fixed set of three, so a global window over them is trivial.
    allw = Window.partitionBy()
    gap = (F.max(F.when(F.col("concentration_level") == HHI_TOP_LEVEL, F.col("equity_mean_sharpe"))).over(allw)
           - F.max(F.when(F.col("concentration_level") == HHI_LEVELS[0][1], F.col("equity_mean_sharpe"))).over(allw))
    return per.select("concentration_level", F.col("fund_count").cast("long"),
                      F.col("equity_fund_count").cast("long"), "equity_mean_hhi", "equity_mean_sharpe",
                      gap.alias("sharpe_gap"))


def top_sector_frequency(hhi: DataFrame, n: int = 10, category: str = "Equity") -> DataFrame:
    """The commonest largest-holding sectors overall (top n) and in a category (top 1)."""
    rows = hhi.filter(F.col("top_sector").isNotNull())
    out = []
    for scope, df, k in [("all", rows, n), ("equity", rows.filter(F.col("category") == category), 1)]:
        counts = df.groupBy("top_sector").agg(F.count("*").alias("fund_count"))
        order = [F.col("fund_count").desc(), F.col("top_sector")]
        top = counts.orderBy(*order).limit(k)
        out.append(top.select(F.lit(scope).alias("scope"),
                              F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                              "top_sector", F.col("fund_count").cast("long")))
    return out[0].unionByName(out[1])


def hhi_histogram(hhi: DataFrame, bins: int = 20, category: str = "Equity") -> DataFrame:
    """Equal-width histogram of a category's Herfindahl indices."""
    return histogram(hhi.filter(F.col("category") == category), "hhi_index", bins)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The shared grid is built literally here (every fund on every date), as an
# independent statement of what ``aligned_returns`` keeps.

ALIGNED_SQL_CTES = f"""{NAV_SQL_CTES}, {PERF_SQL_CTE},
grid AS (SELECT DISTINCT d FROM merged),
funds AS (SELECT DISTINCT amfi_code FROM merged),
panel AS (
  SELECT f.amfi_code, g.d, n.nav FROM funds f CROSS JOIN grid g
  LEFT JOIN merged n ON n.amfi_code = f.amfi_code AND n.d = g.d),
padded AS (
  SELECT amfi_code, d, last_value(nav IGNORE NULLS) OVER (
    PARTITION BY amfi_code ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM panel),
grid_rets AS (SELECT amfi_code, d, v / lag(v) OVER (PARTITION BY amfi_code ORDER BY d) - 1 AS r FROM padded),
kept AS (SELECT d FROM grid_rets GROUP BY d HAVING count(r) = (SELECT count(*) FROM funds)),
aligned AS (SELECT amfi_code, d, r FROM grid_rets WHERE d IN (SELECT d FROM kept)),
var_stats AS (
  SELECT amfi_code, quantile_cont(r, 0.05) AS v, avg(r) AS m, stddev_samp(r) AS s FROM aligned GROUP BY amfi_code),
var_tail AS (
  SELECT a.amfi_code, avg(a.r) AS cv FROM aligned a JOIN var_stats v USING (amfi_code) WHERE a.r <= v.v
  GROUP BY a.amfi_code),
supplied AS (
  SELECT amfi_code, max(sharpe_ratio) AS sharpe_ratio, max(max_drawdown_pct) AS max_drawdown_pct,
         max(aum_crore) AS aum_crore FROM clean_perf GROUP BY amfi_code),
var AS (
  SELECT v.amfi_code, m.scheme_name, m.fund_house, m.category, m.risk_category AS risk_grade,
         v.m * 100 AS returns_mean_daily_pct, v.s * 100 AS returns_std_daily_pct, v.v * 100 AS var_95_pct,
         t.cv * 100 AS cvar_95_pct, p.sharpe_ratio, p.max_drawdown_pct
  FROM var_stats v JOIN var_tail t USING (amfi_code) LEFT JOIN fund_master m USING (amfi_code)
  LEFT JOIN supplied p USING (amfi_code))"""

ALIGNED_RETURNS_SQL = f"WITH {ALIGNED_SQL_CTES}\nSELECT amfi_code, d AS date, r AS return FROM aligned"

VAR_CVAR_SQL = f"WITH {ALIGNED_SQL_CTES}\nSELECT * FROM var"

VAR_SUMMARY_SQL = f"""WITH {ALIGNED_SQL_CTES}
SELECT risk_grade, grouping(risk_grade) = 1 AS is_total, count(*)::BIGINT AS fund_count,
       avg(var_95_pct) AS mean_var_95_pct, avg(cvar_95_pct) AS mean_cvar_95_pct, min(var_95_pct) AS worst_var_95_pct
FROM var GROUP BY ROLLUP (risk_grade)"""

RISKIEST_FUNDS_SQL = f"""WITH {ALIGNED_SQL_CTES}
SELECT row_number() OVER (ORDER BY var_95_pct, amfi_code)::INT AS "position", amfi_code, scheme_name, risk_grade,
       var_95_pct, cvar_95_pct
FROM var ORDER BY var_95_pct, amfi_code LIMIT 5"""

ROLLING_SQL_CTES = f"""{ALIGNED_SQL_CTES},
chosen AS (
  SELECT amfi_code FROM supplied WHERE amfi_code IN (SELECT amfi_code FROM aligned)
  ORDER BY aum_crore DESC NULLS LAST, amfi_code LIMIT 5),
rolled AS (
  SELECT amfi_code, d,
         CASE WHEN count(r) OVER w >= {ROLLING_WINDOW} AND stddev_samp(r) OVER w <> 0
              THEN avg(r) OVER w / stddev_samp(r) OVER w * sqrt({TRADING_DAYS}) END AS rs
  FROM aligned WHERE amfi_code IN (SELECT amfi_code FROM chosen)
  WINDOW w AS (PARTITION BY amfi_code ORDER BY d ROWS BETWEEN {ROLLING_WINDOW - 1} PRECEDING AND CURRENT ROW)),
complete AS (SELECT d FROM rolled GROUP BY d HAVING count(rs) = (SELECT count(*) FROM chosen)),
rolling AS (
  SELECT r.amfi_code, m.scheme_name, r.d, r.rs FROM rolled r LEFT JOIN fund_master m USING (amfi_code)
  WHERE r.d IN (SELECT d FROM complete))"""

ROLLING_SHARPE_SQL = f"""WITH {ROLLING_SQL_CTES}
SELECT amfi_code, scheme_name, d AS date, rs AS rolling_sharpe FROM rolling"""

ROLLING_SHARPE_STATS_SQL = f"""WITH {ROLLING_SQL_CTES},
latest AS (SELECT DISTINCT d FROM rolling ORDER BY d DESC LIMIT 252)
SELECT amfi_code, count(rs)::BIGINT AS count, round(avg(rs), 3) AS mean, round(stddev_samp(rs), 3) AS std,
       round(min(rs), 3) AS min, round(quantile_cont(rs, 0.25), 3) AS p25, round(quantile_cont(rs, 0.5), 3) AS p50,
       round(quantile_cont(rs, 0.75), 3) AS p75, round(max(rs), 3) AS max
FROM rolling WHERE d IN (SELECT d FROM latest) GROUP BY amfi_code"""

HHI_SQL_CTES = f"""{PERF_SQL_CTE},
latest_rows AS (
  SELECT * FROM portfolio_holdings
  WHERE portfolio_date = (SELECT max(portfolio_date) FROM portfolio_holdings)
    AND amfi_code IN (SELECT amfi_code FROM fund_master)),
per_fund AS (
  SELECT amfi_code, sum(coalesce(weight_pct, 0)) AS sw, sum(coalesce(weight_pct, 0) ^ 2) AS sww, count(*) AS n
  FROM latest_rows GROUP BY amfi_code),
top_rows AS (
  SELECT amfi_code, sector, weight_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY weight_pct DESC, stock_symbol) AS k
    FROM latest_rows WHERE weight_pct IS NOT NULL) WHERE k = 1),
hhi AS (
  SELECT p.amfi_code, m.scheme_name, m.fund_house, m.category, m.sub_category,
         CASE WHEN sw <> 0 THEN sww / (sw * sw) END AS hhi_index, p.n AS holding_count,
         t.sector AS top_sector, t.weight_pct AS top_sector_weight_pct, s.sharpe_ratio
  FROM per_fund p JOIN fund_master m USING (amfi_code) LEFT JOIN top_rows t USING (amfi_code)
  LEFT JOIN (SELECT amfi_code, max(sharpe_ratio) AS sharpe_ratio FROM clean_perf GROUP BY amfi_code) s USING (amfi_code)),
hhi_levels AS (
  SELECT *, CASE WHEN hhi_index < 0.15 THEN 'Low (Diversified)' WHEN hhi_index < 0.25 THEN 'Moderate'
                 WHEN hhi_index IS NOT NULL THEN 'High (Concentrated)' END AS concentration_level
  FROM hhi)"""

PORTFOLIO_HHI_SQL = f"""WITH {HHI_SQL_CTES}
SELECT amfi_code, scheme_name, fund_house, category, sub_category, hhi_index, concentration_level,
       holding_count::BIGINT AS holding_count, top_sector, top_sector_weight_pct, sharpe_ratio
FROM hhi_levels"""

HHI_EXTREMES_SQL = f"""WITH {HHI_SQL_CTES},
eq AS (SELECT * FROM hhi_levels WHERE category = 'Equity' AND hhi_index IS NOT NULL)
SELECT * FROM (
  SELECT 'most_concentrated' AS list, row_number() OVER (ORDER BY hhi_index DESC, amfi_code)::INT AS "position",
         amfi_code, scheme_name, hhi_index, concentration_level, top_sector, holding_count::BIGINT AS holding_count
  FROM eq) WHERE "position" <= 10
UNION ALL
SELECT * FROM (
  SELECT 'most_diversified' AS list, row_number() OVER (ORDER BY hhi_index, amfi_code)::INT AS "position",
         amfi_code, scheme_name, hhi_index, concentration_level, top_sector, holding_count::BIGINT AS holding_count
  FROM eq) WHERE "position" <= 10"""

CONCENTRATION_SUMMARY_SQL = f"""WITH {HHI_SQL_CTES},
per AS (
  SELECT concentration_level, count(*)::BIGINT AS fund_count,
         count(*) FILTER (WHERE category = 'Equity')::BIGINT AS equity_fund_count,
         avg(hhi_index) FILTER (WHERE category = 'Equity') AS equity_mean_hhi,
         avg(sharpe_ratio) FILTER (WHERE category = 'Equity') AS equity_mean_sharpe
  FROM hhi_levels WHERE concentration_level IS NOT NULL GROUP BY concentration_level)
SELECT *, (SELECT max(equity_mean_sharpe) FROM per WHERE concentration_level = 'High (Concentrated)')
          - (SELECT max(equity_mean_sharpe) FROM per WHERE concentration_level = 'Low (Diversified)') AS sharpe_gap
FROM per"""

TOP_SECTOR_FREQUENCY_SQL = f"""WITH {HHI_SQL_CTES},
counts AS (SELECT top_sector, count(*) AS c FROM hhi_levels WHERE top_sector IS NOT NULL GROUP BY 1),
eq_counts AS (
  SELECT top_sector, count(*) AS c FROM hhi_levels WHERE top_sector IS NOT NULL AND category = 'Equity' GROUP BY 1)
SELECT * FROM (
  SELECT 'all' AS scope, row_number() OVER (ORDER BY c DESC, top_sector)::INT AS "position", top_sector,
         c::BIGINT AS fund_count FROM counts) WHERE "position" <= 10
UNION ALL
SELECT * FROM (
  SELECT 'equity' AS scope, row_number() OVER (ORDER BY c DESC, top_sector)::INT AS "position", top_sector,
         c::BIGINT AS fund_count FROM eq_counts)
WHERE "position" <= 1"""

HHI_HISTOGRAM_SQL = f"""WITH {HHI_SQL_CTES},
{_q.histogram("SELECT hhi_index AS x FROM hhi_levels WHERE category = 'Equity'", 20)}
SELECT * FROM hist"""

ADVANCED_ANALYTICS_REPORTS_SQL = VAR_CVAR_SQL

VAR_CVAR_OWN_HISTORY_SQL = f"""WITH {NAV_SQL_CTES},
own AS (SELECT amfi_code, d, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY d) - 1 AS r FROM merged),
cut AS (SELECT amfi_code, quantile_cont(r, 0.05) AS q FROM own GROUP BY 1)
SELECT amfi_code, count(r) AS return_count, min(d) FILTER (r IS NOT NULL) AS first_date, any_value(q) * 100 AS var_95_pct,
       avg(r) FILTER (r <= q) * 100 AS cvar_95_pct, avg(r) * 100 AS mean_daily_pct, stddev_samp(r) * 100 AS std_daily_pct
FROM own JOIN cut USING (amfi_code) GROUP BY 1 HAVING count(r) > 0"""

ROLLING_BETA_SQL = f"""WITH {NAV_SQL_CTES},
grid AS (SELECT DISTINCT d FROM merged),
closes AS (SELECT date AS d, max(close_value) AS close FROM benchmark_indices
           WHERE index_name = '{DEFAULT_INDEX}' AND close_value IS NOT NULL GROUP BY 1),
idx AS (SELECT g.d, c.close / lag(c.close) OVER (ORDER BY g.d) - 1 AS x FROM grid g ASOF LEFT JOIN closes c ON g.d >= c.d),
firsts AS (SELECT amfi_code, min(d) AS first_d FROM merged GROUP BY 1),
padded AS (
  SELECT f.amfi_code, g.d, last_value(m.nav IGNORE NULLS) OVER (
    PARTITION BY f.amfi_code ORDER BY g.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM firsts f JOIN grid g ON g.d >= f.first_d LEFT JOIN merged m ON m.amfi_code = f.amfi_code AND m.d = g.d),
rets AS (SELECT amfi_code, d, v / lag(v) OVER (PARTITION BY amfi_code ORDER BY d) - 1 AS y FROM padded),
pairs AS (SELECT r.amfi_code, r.d, r.y, i.x FROM rets r JOIN idx i USING (d) WHERE r.y IS NOT NULL AND i.x IS NOT NULL)
SELECT amfi_code, d AS date, rolling_beta FROM (
  SELECT amfi_code, d, count(*) OVER w AS n, regr_slope(y, x) OVER w AS rolling_beta FROM pairs
  WINDOW w AS (PARTITION BY amfi_code ORDER BY d ROWS BETWEEN {TRADING_DAYS - 1} PRECEDING AND CURRENT ROW))
WHERE n = {TRADING_DAYS}"""

SECTOR_HHI_SQL = f"""WITH sectors AS (
  SELECT amfi_code, sector, {_q.exact_sum('coalesce(weight_pct, 0)', 2)} AS w FROM portfolio_holdings
  WHERE portfolio_date = (SELECT max(portfolio_date) FROM portfolio_holdings) AND sector IS NOT NULL
    AND amfi_code IN (SELECT amfi_code FROM fund_master) GROUP BY 1, 2),
funds AS (
  SELECT amfi_code, count(*) AS sector_count, sum(w * w) / nullif(sum(w) * sum(w), 0) AS sector_hhi FROM sectors GROUP BY 1),
tops AS (SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY w DESC, sector) AS k FROM sectors)
SELECT f.*, CASE WHEN sector_hhi < 0.15 THEN 'Low (Diversified)' WHEN sector_hhi < 0.25 THEN 'Moderate'
                 WHEN sector_hhi IS NOT NULL THEN 'High (Concentrated)' END AS concentration_level,
       t.sector AS top_sector, t.w AS top_sector_weight_pct
FROM funds f JOIN tops t ON t.amfi_code = f.amfi_code AND t.k = 1"""
