"""Fund return and risk metrics over a clean NAV series (amfi_code, date, nav).

Every per-fund computation is a window or aggregate partitioned by fund, so NAV
is shuffled by fund once and each fund's series (one row per calendar day at
most) is processed in one task. Index closes are reduced to a calendar-sized
table before they meet fund rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.stats import exact_quantiles, histogram, min_ranks, t_test_p_value
from fundlens.functions import sqltext as _q
from fundlens.operators.cleaning import NAV_SQL_CTES, PERF_SQL_CTE
from fundlens.session import work_root
from fundlens.sources.store import stage

# Annual risk-free rate and trading days per year used for annualisation.
RISK_FREE_RATE = 0.065
TRADING_DAYS = 252
# Score weights of the five ranked scorecard factors.
SCORE_WEIGHTS = {"3yr_return": 30, "sharpe": 25, "alpha": 20, "expense": 15, "max_drawdown": 10}
DEFAULT_INDEX = "NIFTY100"
# The vendor's metrics and the computed ones they are compared with.
RECONCILED = {"return_1yr_pct": "cagr_1yr_pct", "return_3yr_pct": "cagr_3yr_pct", "return_5yr_pct": "cagr_5yr_pct",
              "sharpe_ratio": "sharpe_ratio", "sortino_ratio": "sortino_ratio", "beta": "beta",
              "max_drawdown_pct": "max_drawdown_pct"}
TRACKING_INDICES = ("NIFTY50", "NIFTY100")
# Percentiles reported for the pooled return distribution.
DISTRIBUTION_QUANTILES = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.50,
                          "p75": 0.75, "p95": 0.95, "p99": 0.99}
LABEL_MAX, LABEL_CUT = 30, 27

def _by_fund():
    return Window.partitionBy("amfi_code").orderBy("date")


def _run():
    return _by_fund().rowsBetween(Window.unboundedPreceding, 0)


def _one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row."""
    return df.crossJoin(F.broadcast(one_row))


def daily_returns(nav: DataFrame) -> DataFrame:
    """(nav / previous nav)^(1 / calendar days between) - 1 per fund; first row NULL."""
    prev_nav = F.lag("nav").over(_by_fund())
    days = F.datediff(F.col("date"), F.lag("date").over(_by_fund()))
    r = F.pow(F.try_divide(F.col("nav"), prev_nav), F.try_divide(F.lit(1.0), days)) - 1
    return nav.select("amfi_code", "date", "nav", r.alias("daily_return"))


def nav_as_of(nav: DataFrame, target_date: str | None = None) -> DataFrame:
    """Each fund's latest NAV on or before ``target_date`` (default: the latest date overall)."""
    if target_date is None:
        dated = _one_row(nav, nav.agg(F.max("date").alias("_t")))
    else:
        dated = nav.withColumn("_t", F.lit(target_date).cast("date"))
    return (dated.filter(F.col("date") <= F.col("_t"))
            .groupBy("amfi_code")
            .agg(F.max("date").alias("as_of_date"), F.max_by("nav", "date").alias("nav")))


def cagr(nav: DataFrame, end_date: str | None = None, years: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """Compound annual growth to a common end date from as-of NAVs y years earlier."""
    if end_date is None:
        dated = _one_row(nav, nav.agg(F.max("date").alias("_end")))
    else:
        dated = nav.withColumn("_end", F.lit(end_date).cast("date"))
    anchors = {"_end_nav": F.max_by("nav", F.when(F.col("date") <= F.col("_end"), F.col("date")))}
    for y in years:
        start = F.add_months(F.col("_end"), -12 * y)
        anchors[f"_start_{y}"] = F.max_by("nav", F.when(F.col("date") <= start, F.col("date")))
    agg = (dated.groupBy("amfi_code")
           .agg(F.max(F.when(F.col("date") <= F.col("_end"), F.col("date"))).alias("_last"),
                *[v.alias(k) for k, v in anchors.items()])
           .filter(F.col("_last").isNotNull()))
    out = [F.when(F.col(f"_start_{y}") > 0,
                  F.pow(F.col("_end_nav") / F.col(f"_start_{y}"), F.lit(1.0 / y)) - 1).alias(f"cagr_{y}yr")
           for y in years]
    return agg.select("amfi_code", *out)


def sharpe_sortino(returns: DataFrame, rf: float = RISK_FREE_RATE, days: int = TRADING_DAYS) -> DataFrame:
    """Annualised Sharpe (population std) and Sortino (std of negative returns) per fund."""
    r = F.col("daily_return")
    agg = returns.groupBy("amfi_code").agg(
        F.avg(r).alias("mean_daily_return"),
        F.stddev_pop(r).alias("std_daily_return"),
        F.stddev_pop(F.when(r < 0, r)).alias("downside_std"))
    excess = F.col("mean_daily_return") - F.lit(rf / days)
    root = F.lit(math.sqrt(days))
    return agg.select(
        "amfi_code", "mean_daily_return", "std_daily_return", "downside_std",
        F.when(F.col("std_daily_return") > 0, excess / F.col("std_daily_return") * root).alias("sharpe_ratio"),
        F.when(F.col("downside_std") > 0, excess / F.col("downside_std") * root).alias("sortino_ratio"))


def index_closes(indices: DataFrame, index_name: str) -> DataFrame:
    """One non-NULL close per date for one index (repeated rows are copies)."""
    return (indices.filter((F.col("index_name") == index_name) & F.col("close_value").isNotNull())
            .groupBy("date").agg(F.max("close_value").alias("close")))


def align_benchmark(returns: DataFrame, indices: DataFrame, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """Pair each fund's daily return with the index's return over the same dates.

    The index value at a date is its latest close on or before it (as-of). The
    as-of fill runs over the union of distinct fund dates and index dates, a
    table with one row per calendar day, and is then joined to the fund rows.
    """
    fund_rows = returns.filter(F.col("daily_return").isNotNull()).select(
        "amfi_code", "date", F.col("daily_return").alias("fund_return"))
    closes = index_closes(indices, index_name)
    # One row per calendar day: the as-of fill is bounded by the date range, not by funds.
    calendar = (fund_rows.select("date").distinct()
                .join(closes, "date", "full_outer")
                .withColumn("value", F.last("close", ignorenulls=True).over(
                    Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)))
                .select("date", "value"))
    w = Window.partitionBy("amfi_code").orderBy("date")
    paired = fund_rows.join(F.broadcast(calendar), "date", "left")
    bench = (F.pow(F.try_divide(F.col("value"), F.lag("value").over(w)),
                   F.try_divide(F.lit(1.0), F.datediff(F.col("date"), F.lag("date").over(w)))) - 1)
    return (paired.select("amfi_code", "date", "fund_return", bench.alias("bench_return"))
            .filter(F.col("bench_return").isNotNull()))


def alpha_beta(returns: DataFrame, pairs: DataFrame, days: int = TRADING_DAYS) -> DataFrame:
    """OLS of fund on index returns per fund: intercept (alpha), slope (beta), r, pair count.

    Every fund of ``returns`` gets a row; all but n_obs are NULL below two pairs.
    """
    y, x = F.col("fund_return"), F.col("bench_return")
    stats = pairs.groupBy("amfi_code").agg(
        F.regr_intercept(y, x).alias("alpha_daily"),
        F.regr_slope(y, x).alias("beta"),
        F.regr_sxy(y, x).alias("_sxy"), F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"),
        F.count("*").alias("n_obs"))
    funds = returns.select("amfi_code").distinct()
    # Rounding can lift |r| of a fund that moves exactly with the index just above 1.
    ratio = F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
    r = F.when(ratio.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    enough = F.col("n_obs") >= 2
    return (funds.join(stats, "amfi_code", "left")
            .select("amfi_code",
                    F.when(enough, F.col("alpha_daily")).alias("alpha_daily"),
                    F.when(enough, F.col("alpha_daily") * days).alias("alpha_ann"),
                    F.when(enough, F.col("beta")).alias("beta"),
                    F.when(enough & (F.col("_sxx") > 0), r).alias("r_value"),
                    F.coalesce(F.col("n_obs"), F.lit(0)).cast("long").alias("n_obs"),
                    "_sxx", "_syy"))


def alpha_beta_report(ab: DataFrame, master: DataFrame) -> DataFrame:
    """Alpha-beta rows with slope standard error, t-test p-value and fund names."""
    r, n = F.col("r_value"), F.col("n_obs")
    ok = (n >= 3) & r.isNotNull()
    stderr = F.sqrt(F.try_divide((1 - r * r) * F.col("_syy"), F.col("_sxx") * (n - 2)))
    names = master.select("amfi_code", "scheme_name", "fund_house")
    return (ab.join(names, "amfi_code", "left")
            .select("amfi_code", "scheme_name", "fund_house", "beta", "r_value",
                    F.when(ok, t_test_p_value(r, n)).alias("p_value"),
                    F.when(ok, stderr).alias("stderr"), "n_obs",
                    (F.col("alpha_ann") * 100).alias("alpha_annual_pct")))


def max_drawdown(nav: DataFrame) -> DataFrame:
    """Deepest fall from a running peak per fund, with the peak and (earliest) trough dates."""
    run_max = F.max("nav").over(_run())
    with_peak = nav.select(
        "amfi_code", "date", "nav", (F.col("nav") / run_max - 1).alias("dd"),
        F.max(F.when(F.col("nav") == run_max, F.col("date"))).over(_run()).alias("peak"))
    worst = with_peak.groupBy("amfi_code").agg(F.min(F.struct("dd", "date", "peak")).alias("w"))
    return worst.select("amfi_code", F.col("w.dd").alias("max_drawdown"),
                        (F.col("w.dd") * 100).alias("max_drawdown_pct"),
                        F.col("w.peak").alias("drawdown_peak_date"),
                        F.col("w.date").alias("drawdown_trough_date"))


def performance_summary(nav: DataFrame, indices: DataFrame, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """One row per fund joining CAGR (in %), Sharpe, Sortino, alpha, beta and drawdown."""
    rets = daily_returns(nav)
    c = cagr(nav)
    ss = sharpe_sortino(rets)
    ab = alpha_beta(rets, align_benchmark(rets, indices, index_name))
    dd = max_drawdown(nav)
    return (c.join(ss, "amfi_code").join(ab, "amfi_code").join(dd, "amfi_code")
            .select("amfi_code",
                    *[(F.col(f"cagr_{y}yr") * 100).alias(f"cagr_{y}yr_pct") for y in (1, 3, 5)],
                    "sharpe_ratio", "sortino_ratio", "alpha_ann", "beta", "max_drawdown_pct",
                    "drawdown_peak_date", "drawdown_trough_date"))


def reconcile_performance(perf_clean: DataFrame, summary: DataFrame) -> DataFrame:
    """The vendor's metrics beside those computed from prices: one row for each metric of a fund found on either side."""
    supplied = perf_clean.groupBy("amfi_code").agg(*[F.max(c).alias(c) for c in RECONCILED])
    computed = summary.select("amfi_code", *[F.col(c).alias(f"computed_{c}") for c in RECONCILED.values()])
    pairs = F.array(*[F.struct(F.lit(s).alias("metric"), F.col(s).alias("supplied"), F.col(f"computed_{c}").alias("computed"))
                      for s, c in RECONCILED.items()])
    return (supplied.join(computed, "amfi_code", "full").select("amfi_code", F.inline(pairs))
            .withColumn("difference", F.col("supplied") - F.col("computed")))


def fund_scorecard(summary: DataFrame, master: DataFrame, reward_shallow_drawdown: bool = False) -> DataFrame:
    """Composite score of five min-ranked factors, weights 30/25/20/15/10, and its rank.

    By default the drawdown factor ranks the deepest fall first, as the
    established scorecard does; ``reward_shallow_drawdown`` reverses it.
    """
    spark = summary.sparkSession
    base = (summary.join(master.select("amfi_code", "scheme_name", "fund_house", "expense_ratio_pct"),
                         "amfi_code", "left")
            .withColumn("alpha_annual_pct", F.col("alpha_ann") * 100))
    base = stage(spark, work_root(spark), base, "scorecard-metrics")
    factors = {"3yr_return": ("3yr_return", -F.col("cagr_3yr_pct")), "sharpe": ("sharpe", -F.col("sharpe_ratio")),
               "alpha": ("alpha", -F.col("alpha_ann")), "expense_ratio": ("expense", F.col("expense_ratio_pct")),
               "max_drawdown": ("max_drawdown", F.col("max_drawdown_pct") * (-1 if reward_shallow_drawdown else 1))}
    ranks = min_ranks(base, "amfi_code", {f"rank_{key}": value for key, (_, value) in factors.items()})
    ranked = base.join(ranks, "amfi_code", "left")
    n = base.count()
    scores = {f"score_{name}": ((n - F.col(f"rank_{key}")) / (n - 1) * SCORE_WEIGHTS[name] if n > 1 else F.lit(None)).cast("double")
              for key, (name, _) in factors.items()}
    ranked = ranked.withColumns(scores)
    total = sum((F.col(score) for score in list(scores)[1:]), F.col(next(iter(scores))))
    ranked = ranked.withColumn("fund_score", F.round(total, 2))
    # Scores have two decimals from 0 to 100, so at most 10,001 different ones are ranked, however many funds there are.
    better = Window.orderBy(F.col("fund_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = ranked.where("fund_score is not null").groupBy("fund_score").agg(F.count("*").alias("n")).select(
        "fund_score", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).cast("int").alias("fund_score_rank"))
    ranked = ranked.join(F.broadcast(places), "fund_score", "left")
    return ranked.select(
        "amfi_code", "scheme_name", "fund_house", "cagr_1yr_pct", "cagr_3yr_pct", "cagr_5yr_pct",
        "sharpe_ratio", "sortino_ratio", "alpha_annual_pct", "beta", "max_drawdown_pct",
        "drawdown_peak_date", "drawdown_trough_date", "expense_ratio_pct",
        "rank_3yr_return", "rank_sharpe", "rank_alpha", "rank_expense_ratio", "rank_max_drawdown",
        "score_3yr_return", "score_sharpe", "score_alpha", "score_expense", "score_max_drawdown",
        "fund_score", "fund_score_rank")


def top_scored_funds(scorecard: DataFrame, n: int = 5) -> DataFrame:
    """The n funds with the highest fund_score (NULL last, ties by amfi_code)."""
    return (scorecard.orderBy(F.col("fund_score").desc_nulls_last(), F.col("amfi_code"))
            .limit(n).select("amfi_code", "scheme_name"))


def tracking_error(returns: DataFrame, indices: DataFrame, chosen: DataFrame,
                   index_names: Sequence[str] = TRACKING_INDICES, days: int = TRADING_DAYS) -> DataFrame:
    """Annualised std of (fund - index) daily returns per chosen fund and index."""
    picked = returns.join(chosen.select("amfi_code"), "amfi_code", "left_semi")
    parts = []
    for name in index_names:
        pairs = align_benchmark(picked, indices, name)
        parts.append(pairs.groupBy("amfi_code").agg(
            F.stddev_pop(F.col("fund_return") - F.col("bench_return")).alias("_sd"),
            F.count("*").alias("_n")).withColumn("index_name", F.lit(name)))
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    grid = chosen.select("amfi_code").withColumn(
        "index_name", F.explode(F.array(*[F.lit(i) for i in index_names])))
    te = F.when(F.col("_n") >= 2, F.col("_sd") * math.sqrt(days))
    return (grid.join(stats, ["amfi_code", "index_name"], "left")
            .select("amfi_code", "index_name", te.alias("tracking_error"),
                    (te * 100).alias("tracking_error_pct"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_obs")))


def short_label(c: Column) -> Column:
    """Names longer than 30 characters become their first 27 plus '...'."""
    return F.when(F.length(c) > LABEL_MAX, F.concat(F.substring(c, 1, LABEL_CUT), F.lit("..."))).otherwise(c)


def cumulative_returns(returns: DataFrame, indices: DataFrame, chosen: DataFrame,
                       index_names: Sequence[str] = TRACKING_INDICES, years: int = 3) -> DataFrame:
    """Cumulative growth over the last ``years`` of the chosen funds and of the indices."""
    window_start = returns.agg(F.add_months(F.max("date"), -12 * years).alias("_start"))
    fund_rows = (_one_row(returns.join(chosen.select("amfi_code", "scheme_name"), "amfi_code"), window_start)
                 .filter(F.col("date") >= F.col("_start")))
    r = F.col("daily_return")
    run = Window.partitionBy("series").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    funds = (fund_rows.select(F.col("amfi_code").alias("series"), F.lit("fund").alias("kind"),
                              short_label(F.col("scheme_name")).alias("label"), "date", r.alias("r")))
    idx = (_one_row(indices.filter(F.col("index_name").isin(list(index_names)) & F.col("close_value").isNotNull()),
                    window_start)
           .filter(F.col("date") >= F.col("_start"))
           .groupBy("index_name", "date").agg(F.max("close_value").alias("close")))
    w_idx = Window.partitionBy("index_name").orderBy("date")
    idx = idx.select(F.col("index_name").alias("series"), F.lit("index").alias("kind"),
                     F.col("index_name").alias("label"), "date",
                     (F.col("close") / F.lag("close").over(w_idx) - 1).alias("r"))
    both = funds.unionByName(idx)
    cum = F.product(F.lit(1.0) + F.col("r")).over(run) - 1
    return both.select("series", "kind", "label", "date",
                       F.when(F.col("r").isNotNull(), cum).alias("cum_return"))


def return_distribution(returns: DataFrame, digits: int = 6) -> DataFrame:
    """Pooled count, mean, sample std, min, max and exact percentiles of all daily returns."""
    r = returns.filter(F.col("daily_return").isNotNull())
    moments = r.agg(F.count("*").alias("count"), F.avg("daily_return").alias("mean"),
                    F.stddev_samp("daily_return").alias("std"), F.min("daily_return").alias("min"),
                    F.max("daily_return").alias("max"))
    q = exact_quantiles(r, "daily_return", DISTRIBUTION_QUANTILES)
    out = moments.join(F.broadcast(q), how="left")
    return out.select(F.col("count").cast("long"),
                      *[F.round(c, digits).alias(c) for c in ["mean", "std", "min", "max", *DISTRIBUTION_QUANTILES]])


def return_distribution_approx(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``return_distribution`` with percentiles from a bounded-memory sketch."""
    r = F.col("daily_return")
    qs = list(DISTRIBUTION_QUANTILES.values())
    agg = returns.filter(r.isNotNull()).agg(
        F.count("*").cast("long").alias("count"), F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"),
        F.min(r).alias("min"), F.max(r).alias("max"), F.percentile_approx(r, qs, accuracy).alias("_q"))
    return agg.select("count", "mean", "std", "min", "max",
                      *[F.col("_q")[i].alias(k) for i, k in enumerate(DISTRIBUTION_QUANTILES)])


def return_histogram(returns: DataFrame, bins: int = 120) -> DataFrame:
    """Equal-width histogram of all pooled daily returns."""
    return histogram(returns, "daily_return", bins)


# ---------------------------------------------------------------- reference SQL (DuckDB)

RETURNS_SQL_CTES = f"""{NAV_SQL_CTES},
returns AS (
  SELECT amfi_code, d, nav,
         pow(nav / lag(nav) OVER w, 1.0 / date_diff('day', lag(d) OVER w, d)) - 1 AS r
  FROM merged WINDOW w AS (PARTITION BY amfi_code ORDER BY d))"""

DAILY_RETURNS_SQL = f"WITH {RETURNS_SQL_CTES}\nSELECT amfi_code, d AS date, nav, r AS daily_return FROM returns"

NAV_AS_OF_SQL = f"""WITH {NAV_SQL_CTES}
SELECT amfi_code, max(d) AS as_of_date, arg_max(nav, d) AS nav FROM merged
WHERE d <= (SELECT max(d) FROM merged) GROUP BY amfi_code"""

CAGR_SQL = f"""WITH {NAV_SQL_CTES},
ends AS (SELECT max(d) AS e FROM merged),
anchors AS (
  SELECT amfi_code, arg_max(nav, d) FILTER (WHERE d <= e) AS end_nav,
         arg_max(nav, d) FILTER (WHERE d <= e - INTERVAL 1 YEAR) AS s1,
         arg_max(nav, d) FILTER (WHERE d <= e - INTERVAL 3 YEAR) AS s3,
         arg_max(nav, d) FILTER (WHERE d <= e - INTERVAL 5 YEAR) AS s5
  FROM merged, ends GROUP BY amfi_code HAVING count(*) FILTER (WHERE d <= e) > 0)
SELECT amfi_code,
       CASE WHEN s1 > 0 THEN pow(end_nav / s1, 1.0) - 1 END AS cagr_1yr,
       CASE WHEN s3 > 0 THEN pow(end_nav / s3, 1.0 / 3) - 1 END AS cagr_3yr,
       CASE WHEN s5 > 0 THEN pow(end_nav / s5, 1.0 / 5) - 1 END AS cagr_5yr
FROM anchors"""

SHARPE_SORTINO_SQL_CTES = f"""{RETURNS_SQL_CTES},
ss AS (
  SELECT amfi_code, avg(r) AS m, stddev_pop(r) AS s, stddev_pop(r) FILTER (WHERE r < 0) AS ds
  FROM returns GROUP BY amfi_code)"""

SHARPE_SORTINO_SQL = f"""WITH {SHARPE_SORTINO_SQL_CTES}
SELECT amfi_code, m AS mean_daily_return, s AS std_daily_return, ds AS downside_std,
       CASE WHEN s > 0 THEN (m - {RISK_FREE_RATE} / {TRADING_DAYS}) / s * sqrt({TRADING_DAYS}) END AS sharpe_ratio,
       CASE WHEN ds > 0 THEN (m - {RISK_FREE_RATE} / {TRADING_DAYS}) / ds * sqrt({TRADING_DAYS}) END AS sortino_ratio
FROM ss"""

DRAWDOWN_SQL_CTES = f"""{NAV_SQL_CTES},
runs AS (
  SELECT amfi_code, d, nav, max(nav) OVER w AS run_max FROM merged
  WINDOW w AS (PARTITION BY amfi_code ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd AS (
  SELECT amfi_code, d, nav / run_max - 1 AS dd,
         max(CASE WHEN nav = run_max THEN d END) OVER (PARTITION BY amfi_code ORDER BY d
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM runs),
worst AS (
  SELECT amfi_code, dd AS max_drawdown, peak, d AS trough FROM (
    SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY dd, d) AS k FROM dd) WHERE k = 1)"""

MAX_DRAWDOWN_SQL = f"""WITH {DRAWDOWN_SQL_CTES}
SELECT amfi_code, max_drawdown, max_drawdown * 100 AS max_drawdown_pct, peak AS drawdown_peak_date,
       trough AS drawdown_trough_date FROM worst"""


def _align_sql_ctes(index_name: str, name: str = "pairs") -> str:
    return f"""
{name}_closes AS (
  SELECT date AS d, max(close_value) AS close FROM benchmark_indices
  WHERE index_name = '{index_name}' AND close_value IS NOT NULL GROUP BY date),
{name}_fund AS (SELECT amfi_code, d, r AS fund_return FROM returns WHERE r IS NOT NULL),
{name}_valued AS (
  SELECT f.*, (SELECT c.close FROM {name}_closes c WHERE c.d <= f.d ORDER BY c.d DESC LIMIT 1) AS v
  FROM {name}_fund f),
{name} AS (
  SELECT amfi_code, d, fund_return,
         pow(v / lag(v) OVER w, 1.0 / date_diff('day', lag(d) OVER w, d)) - 1 AS bench_return
  FROM {name}_valued WINDOW w AS (PARTITION BY amfi_code ORDER BY d))"""


ALIGN_BENCHMARK_SQL = f"""WITH {RETURNS_SQL_CTES}, {_align_sql_ctes(DEFAULT_INDEX)}
SELECT amfi_code, d AS date, fund_return, bench_return FROM pairs WHERE bench_return IS NOT NULL"""

ALPHA_BETA_SQL_CTES = f"""{RETURNS_SQL_CTES}, {_align_sql_ctes(DEFAULT_INDEX)},
ab AS (
  SELECT f.amfi_code, count(p.bench_return) AS n,
         regr_intercept(p.fund_return, p.bench_return) AS a, regr_slope(p.fund_return, p.bench_return) AS b,
         regr_sxy(p.fund_return, p.bench_return) AS sxy, regr_sxx(p.fund_return, p.bench_return) AS sxx,
         regr_syy(p.fund_return, p.bench_return) AS syy
  FROM (SELECT DISTINCT amfi_code FROM returns) f
  LEFT JOIN pairs p ON p.amfi_code = f.amfi_code AND p.bench_return IS NOT NULL
  GROUP BY f.amfi_code)"""

ALPHA_BETA_SQL = f"""WITH {ALPHA_BETA_SQL_CTES}
SELECT amfi_code, CASE WHEN n >= 2 AND sxx > 0 THEN a END AS alpha_daily,
       CASE WHEN n >= 2 AND sxx > 0 THEN a * {TRADING_DAYS} END AS alpha_ann,
       CASE WHEN n >= 2 AND sxx > 0 THEN b END AS beta,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r_value, n::BIGINT AS n_obs
FROM ab"""

PERFORMANCE_SUMMARY_SQL_CTES = f"""{ALPHA_BETA_SQL_CTES},
ends AS (SELECT max(d) AS e FROM merged),
anchors AS (
  SELECT amfi_code, arg_max(nav, d) FILTER (WHERE d <= e) AS end_nav,
         arg_max(nav, d) FILTER (WHERE d <= e - INTERVAL 1 YEAR) AS s1,
         arg_max(nav, d) FILTER (WHERE d <= e - INTERVAL 3 YEAR) AS s3,
         arg_max(nav, d) FILTER (WHERE d <= e - INTERVAL 5 YEAR) AS s5
  FROM merged, ends GROUP BY amfi_code),
ss AS (
  SELECT amfi_code, avg(r) AS m, stddev_pop(r) AS s, stddev_pop(r) FILTER (WHERE r < 0) AS ds
  FROM returns GROUP BY amfi_code),
runs AS (
  SELECT amfi_code, d, nav, max(nav) OVER w AS run_max FROM merged
  WINDOW w AS (PARTITION BY amfi_code ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd AS (
  SELECT amfi_code, d, nav / run_max - 1 AS dd,
         max(CASE WHEN nav = run_max THEN d END) OVER (PARTITION BY amfi_code ORDER BY d
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM runs),
worst AS (
  SELECT amfi_code, dd AS max_drawdown, peak, d AS trough FROM (
    SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY dd, d) AS k FROM dd) WHERE k = 1),
summary AS (
  SELECT c.amfi_code,
         CASE WHEN s1 > 0 THEN (pow(end_nav / s1, 1.0) - 1) * 100 END AS cagr_1yr_pct,
         CASE WHEN s3 > 0 THEN (pow(end_nav / s3, 1.0 / 3) - 1) * 100 END AS cagr_3yr_pct,
         CASE WHEN s5 > 0 THEN (pow(end_nav / s5, 1.0 / 5) - 1) * 100 END AS cagr_5yr_pct,
         CASE WHEN s > 0 THEN (m - {RISK_FREE_RATE} / {TRADING_DAYS}) / s * sqrt({TRADING_DAYS}) END AS sharpe_ratio,
         CASE WHEN ds > 0 THEN (m - {RISK_FREE_RATE} / {TRADING_DAYS}) / ds * sqrt({TRADING_DAYS}) END AS sortino_ratio,
         CASE WHEN n >= 2 AND sxx > 0 THEN a * {TRADING_DAYS} END AS alpha_ann,
         CASE WHEN n >= 2 AND sxx > 0 THEN b END AS beta,
         max_drawdown * 100 AS max_drawdown_pct, peak AS drawdown_peak_date, trough AS drawdown_trough_date
  FROM anchors c JOIN ss USING (amfi_code) JOIN ab USING (amfi_code) JOIN worst USING (amfi_code))"""

PERFORMANCE_SUMMARY_SQL = f"WITH {PERFORMANCE_SUMMARY_SQL_CTES}\nSELECT * FROM summary"


def _rank_sql(col: str, asc: bool) -> str:
    order = "ASC" if asc else "DESC"
    return f"CASE WHEN {col} IS NOT NULL THEN rank() OVER (ORDER BY {col} {order} NULLS LAST) END"


FUND_SCORECARD_SQL_CTES = f"""{PERFORMANCE_SUMMARY_SQL_CTES},
base AS (
  SELECT s.*, m.scheme_name, m.fund_house, m.expense_ratio_pct, count(*) OVER () AS n
  FROM summary s LEFT JOIN fund_master m USING (amfi_code)),
ranked AS (
  SELECT *, {_rank_sql('cagr_3yr_pct', False)} AS rank_3yr_return, {_rank_sql('sharpe_ratio', False)} AS rank_sharpe,
         {_rank_sql('alpha_ann', False)} AS rank_alpha, {_rank_sql('expense_ratio_pct', True)} AS rank_expense_ratio,
         {_rank_sql('max_drawdown_pct', True)} AS rank_max_drawdown
  FROM base),
scored AS (
  SELECT *, CASE WHEN n > 1 THEN (n - rank_3yr_return) / (n - 1) * 30 END AS score_3yr_return,
         CASE WHEN n > 1 THEN (n - rank_sharpe) / (n - 1) * 25 END AS score_sharpe,
         CASE WHEN n > 1 THEN (n - rank_alpha) / (n - 1) * 20 END AS score_alpha,
         CASE WHEN n > 1 THEN (n - rank_expense_ratio) / (n - 1) * 15 END AS score_expense,
         CASE WHEN n > 1 THEN (n - rank_max_drawdown) / (n - 1) * 10 END AS score_max_drawdown
  FROM ranked),
card AS (
  SELECT *, round(score_3yr_return + score_sharpe + score_alpha + score_expense + score_max_drawdown, 2) AS fund_score
  FROM scored)"""

FUND_SCORECARD_SQL = f"""WITH {FUND_SCORECARD_SQL_CTES}
SELECT amfi_code, scheme_name, fund_house, cagr_1yr_pct, cagr_3yr_pct, cagr_5yr_pct, sharpe_ratio, sortino_ratio,
       alpha_ann * 100 AS alpha_annual_pct, beta, max_drawdown_pct, drawdown_peak_date, drawdown_trough_date,
       expense_ratio_pct, rank_3yr_return::INT AS rank_3yr_return, rank_sharpe::INT AS rank_sharpe,
       rank_alpha::INT AS rank_alpha, rank_expense_ratio::INT AS rank_expense_ratio,
       rank_max_drawdown::INT AS rank_max_drawdown, score_3yr_return, score_sharpe, score_alpha, score_expense,
       score_max_drawdown, fund_score, {_rank_sql('fund_score', False)}::INT AS fund_score_rank
FROM card"""

TRACKING_ERROR_SQL = f"""WITH {FUND_SCORECARD_SQL_CTES},
top5 AS (SELECT amfi_code FROM card ORDER BY fund_score DESC NULLS LAST, amfi_code LIMIT 5),
{_align_sql_ctes('NIFTY50', 'p50')}, {_align_sql_ctes('NIFTY100', 'p100')},
diffs AS (
  SELECT amfi_code, 'NIFTY50' AS index_name, fund_return - bench_return AS x FROM p50 WHERE bench_return IS NOT NULL
  UNION ALL
  SELECT amfi_code, 'NIFTY100', fund_return - bench_return FROM p100 WHERE bench_return IS NOT NULL),
grid AS (SELECT amfi_code, i AS index_name FROM top5, (VALUES ('NIFTY50'), ('NIFTY100')) v(i)),
te AS (SELECT amfi_code, index_name, stddev_pop(x) AS sd, count(*) AS n FROM diffs GROUP BY 1, 2)
SELECT g.amfi_code, g.index_name, CASE WHEN n >= 2 THEN sd * sqrt({TRADING_DAYS}) END AS tracking_error,
       CASE WHEN n >= 2 THEN sd * sqrt({TRADING_DAYS}) * 100 END AS tracking_error_pct,
       coalesce(n, 0)::BIGINT AS n_obs
FROM grid g LEFT JOIN te USING (amfi_code, index_name)"""

RETURN_DISTRIBUTION_SQL = f"""WITH {RETURNS_SQL_CTES}
SELECT count(r)::BIGINT AS count, round(avg(r), 6) AS mean, round(stddev_samp(r), 6) AS std,
       round(min(r), 6) AS min, round(max(r), 6) AS max,
       round(quantile_cont(r, 0.01), 6) AS p01, round(quantile_cont(r, 0.05), 6) AS p05,
       round(quantile_cont(r, 0.25), 6) AS p25, round(quantile_cont(r, 0.5), 6) AS p50,
       round(quantile_cont(r, 0.75), 6) AS p75, round(quantile_cont(r, 0.95), 6) AS p95,
       round(quantile_cont(r, 0.99), 6) AS p99
FROM returns WHERE r IS NOT NULL"""

RETURN_HISTOGRAM_SQL = f"""WITH {RETURNS_SQL_CTES}, {_q.histogram("SELECT r AS x FROM returns", 120)}
SELECT * FROM hist"""

PERFORMANCE_REPORTS_SQL = FUND_SCORECARD_SQL

CUMULATIVE_RETURNS_SQL = f"""WITH {FUND_SCORECARD_SQL_CTES},
top5 AS (SELECT amfi_code, scheme_name FROM card ORDER BY fund_score DESC NULLS LAST, amfi_code LIMIT 5),
start_day AS (SELECT max(d) - INTERVAL 3 YEAR AS s FROM returns),
fund_rows AS (
  SELECT r.amfi_code AS series, 'fund' AS kind,
         CASE WHEN length(t.scheme_name) > 30 THEN left(t.scheme_name, 27) || '...' ELSE t.scheme_name END AS label,
         r.d, r.r
  FROM returns r JOIN top5 t USING (amfi_code) WHERE r.d >= (SELECT s FROM start_day)),
idx AS (
  SELECT index_name, date AS d, max(close_value) AS c FROM benchmark_indices
  WHERE index_name IN ('NIFTY50', 'NIFTY100') AND close_value IS NOT NULL AND date >= (SELECT s FROM start_day)
  GROUP BY 1, 2),
idx_rows AS (
  SELECT index_name AS series, 'index' AS kind, index_name AS label, d,
         c / lag(c) OVER (PARTITION BY index_name ORDER BY d) - 1 AS r FROM idx),
both_rows AS (SELECT * FROM fund_rows UNION ALL SELECT * FROM idx_rows)
SELECT series, kind, label, d AS date,
       CASE WHEN r IS NOT NULL THEN exp(sum(ln(1 + r)) OVER (PARTITION BY series ORDER BY d
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 END AS cum_return
FROM both_rows"""


# The t-test p-value stated with closed-form series terms: for even nu the terms are
# c^k * Gamma(k + 1/2) / (Gamma(1/2) * Gamma(k + 1)), k < nu/2; for odd nu they are
# c^k * Gamma(k + 1) * Gamma(3/2) / Gamma(k + 3/2), k <= (nu - 3)/2.
_P_VALUE_SQL = """CASE
  WHEN n - 2 < 1 OR r IS NULL THEN NULL
  WHEN abs(r) >= 1 THEN 0.0
  WHEN (n - 2) % 2 = 0 THEN greatest(0.0, least(1.0, 1 - abs(r) * list_sum(list_transform(
    range(0, CAST((n - 2) / 2 AS BIGINT)),
    lambda k: exp(k * ln(1 - r * r) + lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1))))))
  ELSE greatest(0.0, least(1.0, 1 - 2 / pi() * (asin(abs(r)) + CASE WHEN n - 2 >= 3 THEN
    abs(r) * sqrt(1 - r * r) * list_sum(list_transform(range(0, CAST((n - 3) / 2 AS BIGINT)),
    lambda k: exp(k * ln(1 - r * r) + lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)))) ELSE 0 END)))
END"""

ALPHA_BETA_REPORT_SQL = f"""WITH {ALPHA_BETA_SQL_CTES},
fit AS (
  SELECT amfi_code, n, CASE WHEN n >= 2 AND sxx > 0 THEN b END AS beta,
         CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
         CASE WHEN n >= 2 AND sxx > 0 THEN a * {TRADING_DAYS} END AS alpha_ann, sxx, syy
  FROM ab)
SELECT amfi_code, scheme_name, fund_house, beta, r AS r_value,
       CASE WHEN n >= 3 AND r IS NOT NULL THEN {_P_VALUE_SQL} END AS p_value,
       CASE WHEN n >= 3 AND r IS NOT NULL THEN sqrt((1 - r * r) * syy / sxx / (n - 2)) END AS stderr,
       n::BIGINT AS n_obs, alpha_ann * 100 AS alpha_annual_pct
FROM (SELECT f.*, m.scheme_name, m.fund_house FROM fit f LEFT JOIN fund_master m USING (amfi_code))"""

RECONCILE_PERFORMANCE_SQL = f"""WITH {PERFORMANCE_SUMMARY_SQL_CTES}, {PERF_SQL_CTE},
one AS (SELECT DISTINCT * FROM clean_perf),
both_sides AS (SELECT coalesce(o.amfi_code, s.amfi_code) AS code, o, s FROM one o FULL JOIN summary s ON s.amfi_code = o.amfi_code)
""" + " UNION ALL ".join(
    f"SELECT code AS amfi_code, '{s}' AS metric, o.{s} AS supplied, s.{c} AS computed, o.{s} - s.{c} AS difference FROM both_sides"
    for s, c in RECONCILED.items())
