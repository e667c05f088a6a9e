"""Multi-step runs that publish outputs to the versioned table store.

Each run reads raw tables from ``data_dir``, writes under the shared work folder
(``spark.checkpoint.dir``; see ``fundlens.session.work_root``) and returns a
small DataFrame describing what it stored. Intermediate results that several
outputs reuse are written once and read back, which also cuts their lineage:
a lost executor then recomputes from the stored copy, not from the raw scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import cleaning as C
from fundlens.operators import explore as E
from fundlens.operators import investors as I
from fundlens.operators import performance as P
from fundlens.operators import purchases as B
from fundlens.operators import risk as R
from fundlens.plans import reports as Q
from fundlens.plans import warehouse as W
from fundlens.session import work_root
from fundlens.sources import payloads as S
from fundlens.sources.landed import landed_records, parse_records
from fundlens.sources.store import TableStore, stage
from fundlens.sources.tables import RAW_SCHEMAS, Tables

PASS_THROUGH = ["fund_master", "aum_by_fund_house", "monthly_sip_inflows", "category_inflows",
                "industry_folio_count", "portfolio_holdings", "benchmark_indices"]


def store_for(spark: SparkSession, area: str) -> TableStore:
    return TableStore(spark, f"{work_root(spark)}/{area}")


def _counts(spark: SparkSession, rows: list[tuple[str, int]], key: str, value: str = "row_count") -> DataFrame:
    return spark.createDataFrame(rows, f"{key} string, {value} bigint")


def file_name(report_name: str) -> str:
    """Lower-case the name and replace every character outside a-z, 0-9 with '_'."""
    return "".join(ch if ("a" <= ch <= "z" or "0" <= ch <= "9") else "_" for ch in report_name.lower())


def _clean_inputs(spark: SparkSession, data_dir: str, freeze: bool = False):
    """Raw tables plus cleaned NAV (with line numbers), transactions and scheme metrics.

    With ``freeze`` the cleaned frames are written once to the shared folder,
    so every output built from them reads one stored copy instead of
    re-cleaning, and a lost executor recomputes from that copy.
    """
    t = Tables(spark, data_dir)
    nav = C.merge_nav_sources(t.nav_history, with_line_no=True)
    txn = C.clean_transactions(t.investor_transactions)
    perf = C.clean_scheme_performance(t.scheme_performance)
    if freeze:
        with ThreadPoolExecutor(max_workers=3) as pool:
            nav, txn, perf = pool.map(lambda item: _stage(spark, *item), [(nav, "nav"), (txn, "txn"), (perf, "perf")])
    return t, nav, txn, perf


def _all_written(results: dict) -> dict:
    """Entries of a ``put_many``; any failure is raised, so nothing partial is committed."""
    for name, entry in results.items():
        if isinstance(entry, Exception):
            raise RuntimeError(f"writing {name} failed") from entry
    return results


def _stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return stage(spark, work_root(spark), df, name)


def write_processed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned inputs and untouched side inputs as header CSV datasets."""
    t, nav, txn, perf = _clean_inputs(spark, data_dir)
    store = store_for(spark, "processed")
    frames = {"nav_history": nav.drop("line_no"), "investor_transactions": txn, "scheme_performance": perf}
    frames.update({name: getattr(t, name) for name in PASS_THROUGH})
    entries = _all_written(store.put_many(frames, fmt="csv"))
    store.commit(list(entries.values()))
    return _counts(spark, [(n, e["row_count"]) for n, e in entries.items()], "dataset")


def _write_star(master: DataFrame, nav: DataFrame, txn: DataFrame, perf: DataFrame,
                store: TableStore) -> list[tuple[str, int]]:
    """Write the six star tables and make them current together.

    Dimensions are written first and the facts are built against the written
    dimensions, so the keys they carry are exactly the stored ones and the
    dimension work is not repeated. Nothing becomes current until all six are
    written, so a failure part-way leaves the previous warehouse in place.
    """
    dims = _all_written(store.put_many({"dim_fund": W.build_dim_fund(master),
                                        "dim_date": W.build_dim_date(nav, txn),
                                        "dim_investor": W.build_dim_investor(txn)}))
    dim_fund, dim_date, dim_investor = (store.read_entry(dims[n]) for n in ("dim_fund", "dim_date", "dim_investor"))
    facts = _all_written(store.put_many({
        "fact_nav": W.build_fact_nav(nav, dim_fund, dim_date),
        "fact_transactions": W.build_fact_transactions(txn, dim_fund, dim_investor, dim_date),
        "fact_performance": W.build_fact_performance(perf, dim_fund)}))
    entries = {**dims, **facts}
    store.commit([entries[n] for n in W.STAR_TABLES])
    return [(n, entries[n]["row_count"]) for n in W.STAR_TABLES]


def write_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the six star tables; counts are read back from storage."""
    t, nav, txn, perf = _clean_inputs(spark, data_dir, freeze=True)
    rows = _write_star(t.fund_master, nav, txn, perf, store_for(spark, "warehouse"))
    return _counts(spark, rows, "table_name")


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, store the cleaned inputs, build the star from the stored copies, store it, verify counts."""
    t, nav, txn, perf = _clean_inputs(spark, data_dir)
    staged = store_for(spark, "staged")
    cleaned = _all_written(staged.put_many({"nav_history": nav, "investor_transactions": txn,
                                            "fund_master": t.fund_master, "scheme_performance": perf}))
    staged.commit(list(cleaned.values()))
    store = store_for(spark, "warehouse")
    written = dict(_write_star(*(staged.read_entry(cleaned[n]) for n in
                                 ("fund_master", "nav_history", "investor_transactions", "scheme_performance")),
                               store))
    stored = {name: store.read(name) for name in W.STAR_TABLES}
    checked = {r["table_name"]: r["row_count"] for r in W.table_row_counts(stored).collect()}
    for name, n in written.items():
        if checked[name] != n:
            raise RuntimeError(f"{name}: wrote {n} rows but read back {checked[name]}")
    return _counts(spark, [(n, checked[n]) for n in W.STAR_TABLES], "table_name")


def etl_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Clean a landing folder of header CSV files and store the results; returns the merged NAV series.

    Files are routed by name: ``nav_history.csv`` and the per-fund ``nav_history_<code>.csv`` are merged,
    ``investor_transactions.csv`` and ``scheme_performance.csv`` have their cleaners, and all others are stored as they are.
    Everything becomes current together, so a failed run leaves the previous data in place.
    """
    records = stage(spark, work_root(spark), landed_records(spark, folder), "landed-records", "zstd")
    names = [r["file"] for r in records.where("header").select("file").distinct().collect()]  # one row a file
    is_nav = (F.col("file") == C.MAIN_NAV_FILE) | F.col("file").rlike(C.PER_FUND_NAV_FILE_RE)
    nav = parse_records(records.where(is_nav), RAW_SCHEMAS["nav_history"]).withColumnRenamed("file", "source_file")
    frames = {"nav_history": C.merge_nav_sources(nav)}
    cleaners = {"investor_transactions": C.clean_transactions, "scheme_performance": C.clean_scheme_performance}
    for name in sorted(n.removesuffix(".csv") for n in names if not n.startswith("nav_history")):
        own = records.where(F.col("file") == f"{name}.csv")
        if name in cleaners:
            schema = RAW_SCHEMAS[name]
            frames[name] = cleaners[name](parse_records(own, schema).select(*schema.names))
        else:
            frames[name] = parse_records(own).drop("file", "line_no")
    store = store_for(spark, "landed")
    entries = _all_written(store.put_many(frames))
    store.commit(list(entries.values()))
    return store.read_entry(entries["nav_history"]).select("amfi_code", "date", "nav")


def export_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten warehouse reports over the star, one CSV each; failures are recorded, not raised."""
    t, nav, txn, perf = _clean_inputs(spark, data_dir, freeze=True)
    tables = W.natural_star(t.fund_master, nav, txn, perf)
    tables["dim_investor"] = _stage(spark, tables["dim_investor"], "dim_investor")
    store = store_for(spark, "reports")
    frames, rows, written = {}, [], []
    for name, report in Q.REPORTS.items():
        try:
            frames[name] = report(tables)
        except Exception as exc:  # a report that cannot even be planned is recorded as failed
            frames[name] = exc
    planned = {file_name(n): df for n, df in frames.items() if not isinstance(df, Exception)}
    results = store.put_many(planned, fmt="csv", single_file=True)
    for name in Q.REPORTS:
        entry = results.get(file_name(name), frames[name])
        if isinstance(entry, Exception):
            rows.append((name, "failed", None))
        else:
            written.append(entry)
            rows.append((name, "ok", entry["row_count"]))
    if written:
        store.commit(written)
    return spark.createDataFrame(rows, "report_name string, status string, row_count bigint")


def performance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard and alpha-beta report written as CSV, plus the top-five cumulative returns."""
    t = Tables(spark, data_dir)
    nav = _stage(spark, C.merge_nav_sources(t.nav_history), "nav")
    indices = t.benchmark_indices
    rets = P.daily_returns(nav)
    ab = P.alpha_beta(rets, P.align_benchmark(rets, indices))
    scorecard = _stage(spark, P.fund_scorecard(P.performance_summary(nav, indices), t.fund_master), "scorecard")
    store = store_for(spark, "performance")
    top = P.top_scored_funds(scorecard)
    store.commit([
        store.put("fund_scorecard", scorecard, fmt="csv", sort_by=["amfi_code"], single_file=True),
        store.put("alpha_beta", P.alpha_beta_report(ab, t.fund_master), fmt="csv", sort_by=["amfi_code"],
                  single_file=True),
        store.put("cumulative_returns", P.cumulative_returns(rets, indices, top), fmt="csv",
                  sort_by=["series", "date"], single_file=True)])
    return scorecard


def advanced_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """VaR report (written) and the risk, cohort, continuity, recommendation and concentration outputs."""
    t, nav, txn, perf = _clean_inputs(spark, data_dir, freeze=True)
    nav = nav.drop("line_no")
    master = t.fund_master
    aligned = _stage(spark, R.aligned_returns(nav), "aligned")
    var = _stage(spark, R.var_cvar(aligned, master, perf), "var")
    store = store_for(spark, "advanced")
    store.write("var_cvar_report", var, fmt="csv", sort_by=["amfi_code"], single_file=True)
    rolling = _stage(spark, R.rolling_sharpe(aligned, master, perf), "rolling")
    cohorts = _stage(spark, I.cohort_summary(I.assign_cohorts(txn), master), "cohorts")
    continuity = _stage(spark, I.investment_continuity(txn), "continuity")
    hhi = _stage(spark, R.portfolio_hhi(t.portfolio_holdings, master, perf), "hhi")
    outputs = {
        "var_summary": R.var_summary(var), "riskiest_funds": R.riskiest_funds(var),
        "rolling_sharpe": rolling, "rolling_sharpe_stats": R.rolling_sharpe_stats(rolling),
        "cohort_summary": cohorts, "cohort_highlights": I.cohort_highlights(cohorts),
        "investment_continuity": continuity, "continuity_summary": I.continuity_summary(continuity),
        "top_at_risk_investors": I.top_at_risk_investors(continuity),
        "recommendation_profiles": I.recommendation_profiles(perf),
        "portfolio_hhi": hhi, "hhi_extremes": R.hhi_extremes(hhi),
        "concentration_summary": R.concentration_summary(hhi), "top_sector_frequency": R.top_sector_frequency(hhi),
    }
    store.commit(list(_all_written(store.put_many(outputs)).values()))
    return var


def chart_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chart table written as CSV; returns (dataset, row_count)."""
    t, nav, txn, _ = _clean_inputs(spark, data_dir, freeze=True)
    trend = _stage(spark, E.nav_trend(nav.drop("line_no"), t.fund_master), "trend")
    by_year = E.aum_by_house_year(t.aum_by_fund_house)
    charts = {
        "nav_trend": trend, "aum_by_house_year": by_year, "top_fund_houses": E.top_fund_houses(by_year),
        "sip_trends": E.sip_trends(t.monthly_sip_inflows),
        "category_inflow_matrix": E.category_inflow_matrix(t.category_inflows),
        "demographic_shares": E.demographic_shares(txn), "sip_amount_by_age": E.sip_amount_by_age(txn),
        "sip_by_state": E.sip_by_state(txn), "folio_growth": E.folio_growth(t.industry_folio_count),
        "return_correlation": E.return_correlation(trend),
        "sector_allocation": E.sector_allocation(t.portfolio_holdings), "rolling_nav": E.rolling_nav(trend),
    }
    store = store_for(spark, "charts")
    entries = _all_written(store.put_many(charts, fmt="csv"))
    store.commit(list(entries.values()))
    return _counts(spark, [(n, e["row_count"]) for n, e in entries.items()], "dataset")


def payload_parse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed price; payloads that can't be used are stored as ``rejected_payloads`` with a reason."""
    payloads = Tables(spark, data_dir).nav_payloads
    store_for(spark, "nav").write("rejected_payloads", S.rejected_payloads(payloads))
    return S.parse_nav_payloads(payloads)


def report_run(spark: SparkSession, group: str, name: str, report: DataFrame) -> DataFrame:
    """Store one report as a CSV file and return its rows, computed once."""
    rows = _stage(spark, report, name)
    store_for(spark, group).write(name, rows, fmt="csv", sort_by=["amfi_code"], single_file=True)
    return rows


def statement_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price all transactions, store every investor's statements and, apart from them, the unpriced transactions."""
    t = Tables(spark, data_dir)
    priced = _stage(spark, I.price_transactions(C.clean_transactions(t.investor_transactions),
                                                C.merge_nav_sources(t.nav_history)), "priced")
    store = store_for(spark, "statements")
    statements = store.put("investor_statements", I.investor_statements(priced))
    store.commit([statements, store.put("unpriced_transactions", I.unpriced_transactions(priced))])
    return store.read_entry(statements)


def purchase_summary_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary per fund and month of purchases, and answer the year up to every month from them."""
    store = store_for(spark, "purchases")
    summaries = B.monthly_summaries(C.clean_transactions(Tables(spark, data_dir).investor_transactions))
    entry = store.put("monthly_purchases", summaries)
    store.commit([entry])
    return B.trailing_buyers(store.read_entry(entry))


def payload_upsert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert parsed payload prices into the stored NAV table; rejected payloads are quarantined.

    The stored table is replaced as a whole version; rerunning with the same
    payloads gives the same table because the winner per (fund, date) is a pure
    function of the payload set.
    """
    t = Tables(spark, data_dir)
    store = store_for(spark, "nav")
    store.write("rejected_payloads", S.rejected_payloads(t.nav_payloads))
    base = C.merge_nav_sources(t.nav_history)
    merged = S.upsert_nav(base, S.payload_updates(S.parse_nav_payloads(t.nav_payloads)))
    store.write("nav_upserted", merged)
    return store.read("nav_upserted")
