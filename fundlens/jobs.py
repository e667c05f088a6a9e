"""Runnable jobs: one function per query, each taking (spark, data_dir).

``data_dir`` holds the raw tables as ``<name>.parquet``. Each job reads what it
needs, runs the operators and returns a DataFrame; jobs that publish outputs
write them to the shared work folder (see ``fundlens.session.work_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import cleaning as C
from fundlens.operators import explore as E
from fundlens.operators import holdings as H
from fundlens.operators import investors as I
from fundlens.operators import performance as P
from fundlens.operators import purchases as B
from fundlens.operators import risk as R
from fundlens.operators import savings as V
from fundlens.operators.forecast import nav_forecast
from fundlens.operators.lapse import lapse_probabilities
from fundlens.operators.price_groups import group_by_prices
from fundlens.plans import reports as Q
from fundlens.plans import warehouse as W
from fundlens.session import work_root
from fundlens.sources.store import stage
from fundlens.sources.tables import Tables


class Inputs:
    """Cleaned inputs of one data folder, each built once per job.

    With ``shared=True`` the cleaned NAV series and the aligned return grid are
    written once to the shared work folder and read back, for jobs whose plan
    consumes them several times (each metric branch would otherwise repeat
    the cleaning); the stored copy also cuts lineage for executor loss.
    """

    def __init__(self, spark: SparkSession, data_dir: str, shared: bool = False):
        self.raw = Tables(spark, data_dir)
        self.spark = spark
        self.shared = shared
        self._cache: dict[str, DataFrame] = {}

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        return stage(self.spark, work_root(self.spark), df, name) if self.shared else df

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def master(self) -> DataFrame:
        return self._get("master", lambda: self.raw.fund_master)

    @property
    def nav_lined(self) -> DataFrame:
        return self._get("nav_lined", lambda: self._shared(
            C.merge_nav_sources(self.raw.nav_history, with_line_no=True), "nav"))

    @property
    def nav(self) -> DataFrame:
        return self._get("nav", lambda: self.nav_lined.drop("line_no"))

    @property
    def txn(self) -> DataFrame:
        return self._get("txn", lambda: C.clean_transactions(self.raw.investor_transactions))

    @property
    def perf(self) -> DataFrame:
        return self._get("perf", lambda: C.clean_scheme_performance(self.raw.scheme_performance))

    @property
    def returns(self) -> DataFrame:
        return self._get("returns", lambda: P.daily_returns(self.nav))

    @property
    def star(self) -> W.Star:
        return self._get("star", lambda: W.Star(self.master, self.nav_lined, self.txn, self.perf))

    @property
    def report_tables(self) -> dict[str, DataFrame]:
        return self._get("report_tables", lambda: W.natural_star(self.master, self.nav_lined, self.txn, self.perf))

    @property
    def aligned(self) -> DataFrame:
        return self._get("aligned", lambda: self._shared(R.aligned_returns(self.nav), "aligned"))

    @property
    def scorecard(self) -> DataFrame:
        return self._get("scorecard", lambda: P.fund_scorecard(
            P.performance_summary(self.nav, self.raw.benchmark_indices), self.master))

    @property
    def var(self) -> DataFrame:
        return self._get("var", lambda: R.var_cvar(self.aligned, self.master, self.perf))

    @property
    def hhi(self) -> DataFrame:
        return self._get("hhi", lambda: R.portfolio_hhi(self.raw.portfolio_holdings, self.master, self.perf))

    @property
    def continuity(self) -> DataFrame:
        return self._get("continuity", lambda: I.investment_continuity(self.txn))

    @property
    def cohorts(self) -> DataFrame:
        return self._get("cohorts", lambda: I.cohort_summary(I.assign_cohorts(self.txn), self.master))

    @property
    def trend(self) -> DataFrame:
        return self._get("trend", lambda: self._shared(E.nav_trend(self.nav, self.master), "trend"))

    @property
    def rolling(self) -> DataFrame:
        return self._get("rolling", lambda: R.rolling_sharpe(self.aligned, self.master, self.perf))


# ---------------------------------------------------------------- sources

def read_dataset(spark, data_dir):
    return E.read_dataset(Tables(spark, data_dir).monthly_sip_inflows)


def read_nav_files(spark, data_dir):
    return C.read_nav_files(Tables(spark, data_dir).nav_history)


def parse_nav_payloads(spark, data_dir):
    from fundlens.plans.runs import payload_parse_run
    return payload_parse_run(spark, data_dir)


def nav_payload_upsert(spark, data_dir):
    from fundlens.plans.runs import payload_upsert_run
    return payload_upsert_run(spark, data_dir)


def nav_payload_stream(spark, data_dir):
    from fundlens.streaming.payload_stream import run_payload_stream
    return run_payload_stream(spark, data_dir)


def write_processed(spark, data_dir):
    from fundlens.plans.runs import write_processed_run
    return write_processed_run(spark, data_dir)


def write_warehouse(spark, data_dir):
    from fundlens.plans.runs import write_warehouse_run
    return write_warehouse_run(spark, data_dir)


def export_reports(spark, data_dir):
    from fundlens.plans.runs import export_reports_run
    return export_reports_run(spark, data_dir)


def run_etl(spark, data_dir):
    from fundlens.plans.runs import etl_run
    return etl_run(spark, data_dir)


def performance_reports(spark, data_dir):
    from fundlens.plans.runs import performance_run
    return performance_run(spark, data_dir)


def advanced_analytics_reports(spark, data_dir):
    from fundlens.plans.runs import advanced_analytics_run
    return advanced_analytics_run(spark, data_dir)


def chart_datasets(spark, data_dir):
    from fundlens.plans.runs import chart_run
    return chart_run(spark, data_dir)


# ---------------------------------------------------------------- cleaning and quality

def profile_table(spark, data_dir, table: str = "investor_transactions"):
    return C.profile_table(getattr(Tables(spark, data_dir), table))


def coerce_dates(spark, data_dir):
    return C.coerce_dates(Tables(spark, data_dir).investor_transactions)


def coerce_numeric(spark, data_dir):
    return C.coerce_numeric(Tables(spark, data_dir).nav_history)


def forward_fill(spark, data_dir):
    nav = Tables(spark, data_dir).nav_history
    return C.forward_fill(C.main_nav_lines(nav))


def dedupe_by_key(spark, data_dir):
    nav = Tables(spark, data_dir).nav_history
    return C.dedupe_by_key(C.parse_nav_lines(C.main_nav_lines(nav))).select("amfi_code", "date", "line_no", "nav")


def clean_nav_history(spark, data_dir):
    return C.clean_nav_history(Tables(spark, data_dir).nav_history)


def merge_nav_sources(spark, data_dir):
    return C.merge_nav_sources(Tables(spark, data_dir).nav_history)


def normalize_enum(spark, data_dir):
    return C.normalize_enum(Tables(spark, data_dir).investor_transactions)


def clean_transactions(spark, data_dir):
    return C.clean_transactions(Tables(spark, data_dir).investor_transactions)


def clean_scheme_performance(spark, data_dir):
    return C.clean_scheme_performance(Tables(spark, data_dir).scheme_performance)


def cleaning_audit(spark, data_dir):
    t = Tables(spark, data_dir)
    return C.cleaning_audit(t.nav_history, t.investor_transactions, t.scheme_performance)


def check_constraints(spark, data_dir):
    x = Inputs(spark, data_dir)
    return C.check_constraints(x.master, x.nav, x.txn, x.perf)


# ---------------------------------------------------------------- warehouse

def build_dim_fund(spark, data_dir):
    return Inputs(spark, data_dir).star.dim_fund


def build_dim_date(spark, data_dir):
    return Inputs(spark, data_dir).star.dim_date


def build_dim_investor(spark, data_dir):
    return Inputs(spark, data_dir).star.dim_investor


def build_fact_nav(spark, data_dir):
    return Inputs(spark, data_dir).star.fact_nav


def build_fact_transactions(spark, data_dir):
    return Inputs(spark, data_dir).star.fact_transactions


def build_fact_performance(spark, data_dir):
    return Inputs(spark, data_dir).star.fact_performance


def table_row_counts(spark, data_dir):
    return W.table_row_counts(Inputs(spark, data_dir, shared=True).report_tables)


def _report(name):
    def job(spark, data_dir):
        return Q.REPORTS[name](Inputs(spark, data_dir).report_tables)
    job.__name__ = name
    job.__doc__ = Q.REPORTS[name].__doc__
    return job


top_funds_by_aum = _report("top_funds_by_aum")
monthly_avg_nav = _report("monthly_avg_nav")
sip_yoy_growth = _report("sip_yoy_growth")
transactions_by_state = _report("transactions_by_state")
low_expense_funds = _report("low_expense_funds")
lumpsum_vs_sip = _report("lumpsum_vs_sip")
kyc_breakdown = _report("kyc_breakdown")
fund_performance_ranking = _report("fund_performance_ranking")
top_funds_by_investors = _report("top_funds_by_investors")
monthly_nav_trend = _report("monthly_nav_trend")


# ---------------------------------------------------------------- performance

def daily_returns(spark, data_dir):
    return Inputs(spark, data_dir).returns


def nav_as_of(spark, data_dir, target_date: str | None = None):
    return P.nav_as_of(Inputs(spark, data_dir).nav, target_date)


def cagr(spark, data_dir, end_date: str | None = None):
    return P.cagr(Inputs(spark, data_dir).nav, end_date)


def sharpe_sortino(spark, data_dir):
    return P.sharpe_sortino(Inputs(spark, data_dir).returns)


def align_benchmark(spark, data_dir, index_name: str = P.DEFAULT_INDEX):
    x = Inputs(spark, data_dir)
    return P.align_benchmark(x.returns, x.raw.benchmark_indices, index_name)


def _alpha_beta(x: Inputs) -> DataFrame:
    return P.alpha_beta(x.returns, P.align_benchmark(x.returns, x.raw.benchmark_indices))


def alpha_beta(spark, data_dir):
    return _alpha_beta(Inputs(spark, data_dir)).select(
        "amfi_code", "alpha_daily", "alpha_ann", "beta", "r_value", "n_obs")


def alpha_beta_report(spark, data_dir):
    from fundlens.plans.runs import report_run
    x = Inputs(spark, data_dir, shared=True)
    return report_run(spark, "performance", "alpha_beta", P.alpha_beta_report(_alpha_beta(x), x.master))


def max_drawdown(spark, data_dir):
    return P.max_drawdown(Inputs(spark, data_dir).nav)


def performance_summary(spark, data_dir):
    x = Inputs(spark, data_dir, shared=True)
    return P.performance_summary(x.nav, x.raw.benchmark_indices)


def fund_scorecard(spark, data_dir):
    return Inputs(spark, data_dir, shared=True).scorecard


def tracking_error(spark, data_dir):
    x = Inputs(spark, data_dir, shared=True)
    return P.tracking_error(x.returns, x.raw.benchmark_indices, P.top_scored_funds(x.scorecard))


def cumulative_returns(spark, data_dir):
    x = Inputs(spark, data_dir, shared=True)
    return P.cumulative_returns(x.returns, x.raw.benchmark_indices, P.top_scored_funds(x.scorecard))


def return_distribution(spark, data_dir):
    return P.return_distribution(Inputs(spark, data_dir, shared=True).returns)


def return_distribution_approx(spark, data_dir):
    return P.return_distribution_approx(Inputs(spark, data_dir).returns)


def return_histogram(spark, data_dir):
    return P.return_histogram(Inputs(spark, data_dir).returns)


# ---------------------------------------------------------------- risk and concentration

def aligned_returns(spark, data_dir):
    return Inputs(spark, data_dir).aligned


def var_cvar(spark, data_dir):
    from fundlens.plans.runs import report_run
    return report_run(spark, "advanced", "var_cvar_report", Inputs(spark, data_dir, shared=True).var)


def var_cvar_approx(spark, data_dir):
    return R.var_cvar_approx(Inputs(spark, data_dir, shared=True).aligned)


def var_summary(spark, data_dir):
    return R.var_summary(Inputs(spark, data_dir, shared=True).var)


def riskiest_funds(spark, data_dir):
    return R.riskiest_funds(Inputs(spark, data_dir, shared=True).var)


def rolling_sharpe(spark, data_dir):
    return Inputs(spark, data_dir, shared=True).rolling


def rolling_sharpe_stats(spark, data_dir):
    return R.rolling_sharpe_stats(Inputs(spark, data_dir, shared=True).rolling)


def portfolio_hhi(spark, data_dir):
    return Inputs(spark, data_dir).hhi


def hhi_extremes(spark, data_dir):
    return R.hhi_extremes(Inputs(spark, data_dir).hhi)


def concentration_summary(spark, data_dir):
    return R.concentration_summary(Inputs(spark, data_dir).hhi)


def top_sector_frequency(spark, data_dir):
    return R.top_sector_frequency(Inputs(spark, data_dir).hhi)


def hhi_histogram(spark, data_dir):
    return R.hhi_histogram(Inputs(spark, data_dir).hhi)


# ---------------------------------------------------------------- investors

def assign_cohorts(spark, data_dir):
    return I.assign_cohorts(Inputs(spark, data_dir).txn)


def cohort_summary(spark, data_dir):
    return Inputs(spark, data_dir).cohorts


def cohort_highlights(spark, data_dir):
    return I.cohort_highlights(Inputs(spark, data_dir).cohorts)


def investment_continuity(spark, data_dir):
    return Inputs(spark, data_dir).continuity


def continuity_summary(spark, data_dir):
    return I.continuity_summary(Inputs(spark, data_dir).continuity)


def top_at_risk_investors(spark, data_dir):
    return I.top_at_risk_investors(Inputs(spark, data_dir).continuity)


def gap_histogram(spark, data_dir):
    return I.gap_histogram(Inputs(spark, data_dir).continuity)


def investor_reach_approx(spark, data_dir):
    x = Inputs(spark, data_dir)
    return I.investor_reach_approx(x.txn, x.master)


def recommend_funds(spark, data_dir, risk_appetite: str = "Moderate", n: int = 3):
    return I.recommend_funds(Inputs(spark, data_dir).perf, risk_appetite, n)


def recommendation_profiles(spark, data_dir):
    return I.recommendation_profiles(Inputs(spark, data_dir).perf)


# ---------------------------------------------------------------- chart datasets

def nav_trend(spark, data_dir):
    return Inputs(spark, data_dir).trend


def aum_by_house_year(spark, data_dir):
    return E.aum_by_house_year(Tables(spark, data_dir).aum_by_fund_house)


def top_fund_houses(spark, data_dir):
    return E.top_fund_houses(E.aum_by_house_year(Tables(spark, data_dir).aum_by_fund_house))


def sip_trends(spark, data_dir):
    return E.sip_trends(Tables(spark, data_dir).monthly_sip_inflows)


def category_inflow_matrix(spark, data_dir):
    return E.category_inflow_matrix(Tables(spark, data_dir).category_inflows)


def demographic_shares(spark, data_dir):
    return E.demographic_shares(Inputs(spark, data_dir).txn)


def sip_amount_by_age(spark, data_dir):
    return E.sip_amount_by_age(Inputs(spark, data_dir).txn)


def sip_by_state(spark, data_dir):
    return E.sip_by_state(Inputs(spark, data_dir).txn)


def folio_growth(spark, data_dir):
    return E.folio_growth(Tables(spark, data_dir).industry_folio_count)


def return_correlation(spark, data_dir):
    return E.return_correlation(Inputs(spark, data_dir, shared=True).trend)


def sector_allocation(spark, data_dir):
    return E.sector_allocation(Tables(spark, data_dir).portfolio_holdings)


def rolling_nav(spark, data_dir):
    return E.rolling_nav(Inputs(spark, data_dir).trend)


__all__ = [n for n in dir() if not n.startswith("_") and n not in
           ("annotations", "DataFrame", "SparkSession", "F", "B", "C", "E", "H", "I", "P", "R", "V", "Q", "W", "S",
            "Tables", "Inputs")]


def nav_staleness_report(spark, data_dir):
    t = Tables(spark, data_dir)
    return C.nav_staleness_report(t.nav_history, t.fund_master)


def investor_redemption_ratio(spark, data_dir):
    return I.investor_redemption_ratio(C.clean_transactions(Tables(spark, data_dir).investor_transactions))


def fund_flows_by_category(spark, data_dir):
    t = Tables(spark, data_dir)
    return E.fund_flows_by_category(t.category_inflows, t.scheme_performance)


def aum_last_snapshot(spark, data_dir):
    return E.aum_last_snapshot(Tables(spark, data_dir).aum_by_fund_house)


def sector_hhi(spark, data_dir):
    t = Tables(spark, data_dir)
    return R.sector_hhi(t.portfolio_holdings, t.fund_master)


def var_cvar_own_history(spark, data_dir):
    return R.var_cvar_own_history(Inputs(spark, data_dir).nav)


def rolling_beta(spark, data_dir):
    x = Inputs(spark, data_dir, shared=True)
    return R.rolling_beta(x.nav, x.raw.benchmark_indices)


def reconcile_performance(spark, data_dir):
    x = Inputs(spark, data_dir, shared=True)
    return P.reconcile_performance(x.perf, P.performance_summary(x.nav, x.raw.benchmark_indices))


def investor_address_history(spark, data_dir):
    return I.address_history(Inputs(spark, data_dir).txn)


def investor_statements(spark, data_dir):
    from fundlens.plans.runs import statement_run
    return statement_run(spark, data_dir)


def fund_overlap(spark, data_dir):
    return H.fund_overlap(Tables(spark, data_dir).portfolio_holdings)


def investor_segments(spark, data_dir):
    return V.investor_segments(Inputs(spark, data_dir).txn)


def sip_plan_returns(spark, data_dir):
    x = Inputs(spark, data_dir, shared=True)
    return V.sip_plan_returns(I.price_transactions(x.txn, x.nav), x.nav)


def live_fund_flows(spark, data_dir):
    from fundlens.streaming.fund_flows import run_fund_flows
    return run_fund_flows(spark, data_dir)


def fund_nav_forecast(spark, data_dir):
    return nav_forecast(Inputs(spark, data_dir, shared=True).nav)


def investor_lapse_model(spark, data_dir):
    return lapse_probabilities(Inputs(spark, data_dir).txn)


def trailing_year_buyers(spark, data_dir):
    from fundlens.plans.runs import purchase_summary_run
    return purchase_summary_run(spark, data_dir)


def funds_bought_together(spark, data_dir):
    return B.funds_bought_together(Inputs(spark, data_dir).txn)


def fund_price_groups(spark, data_dir):
    x = Inputs(spark, data_dir, shared=True)
    return group_by_prices(P.sharpe_sortino(x.returns), P.max_drawdown(x.nav))
