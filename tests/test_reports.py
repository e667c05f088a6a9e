"""The ten warehouse reports by hand on a small invented star, over both kinds of keys; and ranks found by ranges."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.functions.stats import min_ranks
from fundlens.operators import cleaning as C
from fundlens.plans import reports, runs
from fundlens.plans import warehouse as W
from fundlens.sources.tables import RAW_SCHEMAS


def raw(spark, table, rows):
    names = RAW_SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS[table])


@pytest.fixture(scope="module")
def inputs(spark):
    """Three funds, of which one has no transaction, and rows of a fund that the master doesn't know."""
    master = raw(spark, "fund_master", [dict(amfi_code=c, scheme_name=f"Fund {c}", fund_house="H", category="Equity",
                                             launch_date="2020-01-31" if c == "1" else "soon") for c in "123"])
    nav = spark.createDataFrame([(i, c, dt.date.fromisoformat(d), v) for i, (c, d, v) in enumerate(
        [("1", "2024-01-01", 10.0), ("1", "2024-01-31", 12.0), ("1", "2024-02-01", 9.0), ("2", "2024-01-05", 5.0), ("9", "2024-01-05", 1.0)])],
        "line_no long, amfi_code string, date date, nav double")
    txn = [("a", "1", "2023-05-01", "SIP", 100.0, "Goa", "Verified"), ("a", "2", "2023-05-02", "Redemption", 50.0, "Delhi", "Pending"),
           ("b", "1", "2024-05-01", "SIP", 150.0, "Goa", "Verified"), ("b", "1", "2024-05-01", "SIP", 150.0, "Goa", "Verified"),
           ("c", "2", "2024-06-01", "Lumpsum", 0.005, "Delhi", "Rejected"), ("d", "9", "2024-07-01", "SIP", 7.0, "Goa", "Pending")]
    txn = C.clean_transactions(raw(spark, "investor_transactions", [
        dict(line_no=i, investor_id=v, amfi_code=f, transaction_date=d, transaction_type=t, amount_inr=a, state=s, kyc_status=k)
        for i, (v, f, d, t, a, s, k) in enumerate(txn)]))
    perf = C.clean_scheme_performance(raw(spark, "scheme_performance", [
        dict(amfi_code=c, return_3yr_pct=r, aum_crore=a, expense_ratio_pct=e)
        for c, r, a, e in [("1", "8.5", 10.0, "0.1"), ("2", "8.5", None, "2.6"), ("2", "8.5", None, "2.6"), ("3", None, 20.0, "1"), ("9", "99", 99.0, "1")]]))
    return master, nav, txn, perf


@pytest.fixture(scope="module", params=["natural", "surrogate"])
def star(inputs, request):
    if request.param == "natural":
        return W.natural_star(*inputs)
    built = W.Star(*inputs)
    return {name: getattr(built, name) for name in W.STAR_TABLES}


EXPECTED = {
    "top_funds_by_aum": [("3", 20.0), ("1", 10.0), ("2", None), ("2", None)],
    "monthly_avg_nav": [("1", "2024-01", "Fund 1", 11.0, 10.0, 12.0), ("1", "2024-02", "Fund 1", 9.0, 9.0, 9.0),
                        ("2", "2024-01", "Fund 2", 5.0, 5.0, 5.0)],
    "sip_yoy_growth": [(2023, 100.0, None, None), (2024, 300.0, 100.0, 200.0)],
    "transactions_by_state": [("Goa", 4, 450.0, 112.5, 2), ("Delhi", 1, 0.005, 0.01, 1)],
    "low_expense_funds": [("1", 0.1), ("3", 1.0)],
    "lumpsum_vs_sip": [("Fund 1", "SIP", 3, 400.0, 133.33, 2), ("Fund 2", "Lumpsum", 1, 0.005, 0.01, 1)],
    "kyc_breakdown": [("Pending", 1, 0, None, None), ("Rejected", 1, 1, 0.005, 0.01), ("Verified", 2, 4, 450.0, 112.5)],
    "fund_performance_ranking": [("1", 1), ("2", 2), ("2", 3)],
    "top_funds_by_investors": [("1", "Fund 1", "H", 2, 3, 400.0), ("2", "Fund 2", "H", 2, 2, 50.005)],
    "monthly_nav_trend": [("1", "Fund 1", "2024-01", 10.0, 12.0, 10.0, 12.0), ("1", "Fund 1", "2024-02", 9.0, 9.0, 9.0, 9.0),
                          ("2", "Fund 2", "2024-01", 5.0, 5.0, 5.0, 5.0)]}
COLUMNS = {"top_funds_by_aum": ["amfi_code", "aum_crore"], "low_expense_funds": ["amfi_code", "expense_ratio_pct"],
           "fund_performance_ranking": ["amfi_code", "rank_by_3yr_return"]}
ORDERED = {"top_funds_by_aum", "transactions_by_state", "low_expense_funds", "top_funds_by_investors"}


@pytest.mark.parametrize("name", list(reports.REPORTS))
def test_report_by_hand(star, name):
    out = reports.REPORTS[name](star)
    rows = [tuple(r) for r in out.select(*COLUMNS.get(name, out.columns)).collect()]
    assert (rows if name in ORDERED else sorted(rows)) == EXPECTED[name]


def test_dimensions_and_facts_by_hand(inputs):
    star = W.Star(*inputs)
    funds = {r.fund_id: r for r in star.dim_fund.collect()}
    assert {(r.amfi_code, r.launch_date) for r in funds.values()} == {("1", dt.date(2020, 1, 31)), ("2", None), ("3", None)}
    assert star.dim_fund.columns == W.DIM_FUND_COLUMNS
    investors = {r.investor_code: (r.state, r.kyc_status) for r in star.dim_investor.collect()}
    assert investors == {"a": ("Goa", "Verified"), "b": ("Goa", "Verified"), "c": ("Delhi", "Rejected"), "d": ("Goa", "Pending")}
    dates = {r.date_id: r.date for r in star.dim_date.collect()}
    prices = {(funds[r.fund_id].amfi_code, dates[r.date_id].isoformat(), r.nav) for r in star.fact_nav.collect()}
    assert prices == {("1", "2024-01-01", 10.0), ("1", "2024-01-31", 12.0), ("1", "2024-02-01", 9.0), ("2", "2024-01-05", 5.0)}
    metrics = sorted((funds[r.fund_id].amfi_code, r.return_3yr_pct, r.expense_ratio_pct) for r in star.fact_performance.collect() if r.return_3yr_pct)
    assert metrics == [("1", 8.5, 0.1), ("2", 8.5, 2.6), ("2", 8.5, 2.6)]


def test_stored_warehouse_gives_the_same_reports(spark, data_root):
    """Investor reports of the stored tables equal those from the raw ones."""
    data = os.path.join(data_root, "odd")
    jobs.write_warehouse(spark, data)
    store = runs.store_for(spark, "warehouse")
    stored = {name: store.read(name) for name in W.STAR_TABLES}
    for name in ("kyc_breakdown", "sip_yoy_growth"):
        near = lambda df: sorted(tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect())
        assert near(reports.REPORTS[name](stored)) == near(getattr(jobs, name)(spark, data))


def test_investor_reports_read_transactions_twice(spark, data_root):
    for name in ("transactions_by_state", "kyc_breakdown", "lumpsum_vs_sip", "top_funds_by_investors"):
        plan = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert sum("Relation" in line and "investor_id" in line for line in plan.splitlines()) in (1, 2)


def test_ranks_match_counts_of_smaller_values(spark):
    rng = np.random.default_rng(3)
    rows = [(i, None if i % 11 == 0 else float(rng.integers(300)), 7.0 if i % 3 else float(-i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, a double, b double").repartition(5)
    out = {r.id: r for r in min_ranks(df, "id", {"up": F.col("a"), "down": -F.col("b")}).collect()}
    a, b = np.sort([r[1] for r in rows if r[1] is not None]), np.sort([-r[2] for r in rows])
    for i, x, y in rows:
        assert out[i].up == (None if x is None else np.searchsorted(a, x) + 1)
        assert out[i].down == np.searchsorted(b, -y) + 1
