"""Properties of the operators on the dirty test tables and on generated data."""

import os
import random

import pytest
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.functions.stats import dense_ids, exact_quantiles
from fundlens.operators import cleaning as C
from fundlens.operators import performance as P
from fundlens.sources.tables import Tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_again_changes_nothing(spark, odd):
    merged = C.merge_nav_sources(Tables(spark, odd).nav_history, with_line_no=True)
    again = C.clean_nav(merged).drop("line_no")
    assert _rows(again) == _rows(merged.drop("line_no"))


def test_result_ignores_input_partitioning(spark, odd):
    raw = Tables(spark, odd).nav_history
    a = C.merge_nav_sources(raw)
    b = C.merge_nav_sources(raw.repartition(7, "line_no").sortWithinPartitions(F.desc("line_no")))
    assert _rows(a) == _rows(b)


def test_drawdown_cvar_and_hhi_bounds(spark, odd):
    assert jobs.max_drawdown(spark, odd).filter("max_drawdown > 0").count() == 0
    assert jobs.var_cvar(spark, odd).filter("cvar_95_pct > var_95_pct").count() == 0
    hhi = jobs.portfolio_hhi(spark, odd).filter("hhi_index IS NOT NULL")
    assert hhi.filter("hhi_index > 1 + 1e-12 OR hhi_index < 1.0 / holding_count - 1e-12").count() == 0


def test_fund_against_itself_has_beta_one_and_no_tracking_error(spark, odd):
    t = Tables(spark, odd)
    nav = C.merge_nav_sources(t.nav_history).filter(F.col("amfi_code") == "1000000")
    # The fund's own NAV presented as an index.
    as_index = nav.select("date", F.lit("SELF").alias("index_name"), F.col("nav").alias("close_value"))
    rets = P.daily_returns(nav)
    ab = P.alpha_beta(rets, P.align_benchmark(rets, as_index, "SELF")).collect()[0]
    assert ab.beta == pytest.approx(1.0) and ab.r_value == pytest.approx(1.0)
    te = P.tracking_error(rets, as_index, rets.select("amfi_code").distinct(), ["SELF"]).collect()[0]
    assert te.tracking_error == pytest.approx(0.0, abs=1e-12)


def test_exact_quantiles_match_percentile_with_a_hot_value(spark):
    random.seed(7)
    rows = [(random.choice([3.0, 3.0, 3.0, random.gauss(0, 1)]), i % 4) for i in range(20000)]
    df = spark.createDataFrame(rows, "v double, g long")
    qs = {"a": 0.0, "b": 0.01, "c": 0.37, "d": 0.5, "e": 0.99, "f": 1.0}
    got = {r.g: r for r in exact_quantiles(df, "v", qs, by=["g"]).collect()}
    want = {r.g: r for r in df.groupBy("g").agg(*[F.percentile("v", q).alias(k) for k, q in qs.items()]).collect()}
    for g in want:
        for k in qs:
            assert got[g][k] == pytest.approx(want[g][k], rel=1e-12, abs=1e-12)


def test_dense_ids_are_distinct_positive_and_repeatable(spark):
    df = spark.range(5000).select((F.col("id") % 1234).cast("string").alias("k"))
    a = dense_ids(df, ["k"], "id")
    b = dense_ids(df.repartition(3), ["k"], "id")
    ids = [r.id for r in a.collect()]
    assert len(ids) == 1234 and len(set(ids)) == 1234 and min(ids) == 1 and max(ids) == 1234
    assert _rows(a) == _rows(b)


def test_approx_reach_within_five_percent(spark, odd):
    approx = {r.amfi_code: r for r in jobs.investor_reach_approx(spark, odd).collect()}
    txn = C.clean_transactions(Tables(spark, odd).investor_transactions)
    exact = {r.amfi_code: r.n for r in txn.groupBy("amfi_code").agg(F.count_distinct("investor_id").alias("n"))
             .collect()}
    assert approx
    for code, r in approx.items():
        assert abs(r.approx_investors - exact[code]) <= 0.05 * exact[code]
        assert 1 <= r.approx_investors <= r.transaction_count


def _rank_window_ok(values, v, q):
    """v is a value whose rank (1 = smallest) lies within 0.01 * n (+1) of q * n."""
    n = len(values)
    s = sorted(values)
    lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and any(lo <= k <= hi for k in ranks)


def test_approx_distribution_rank_error(spark, odd):
    r = jobs.return_distribution_approx(spark, odd).collect()[0]
    values = [x.daily_return for x in jobs.daily_returns(spark, odd).collect() if x.daily_return is not None]
    for k, q in P.DISTRIBUTION_QUANTILES.items():
        assert _rank_window_ok(values, r[k], q)
    assert r["count"] == len(values)


def test_approx_var_rank_error(spark, odd):
    aligned = jobs.aligned_returns(spark, odd).collect()
    by_fund = {}
    for x in aligned:
        by_fund.setdefault(x.amfi_code, []).append(x["return"])
    for r in jobs.var_cvar_approx(spark, odd).collect():
        vals = by_fund[r.amfi_code]
        assert _rank_window_ok(vals, r.var_95_pct / 100, 0.05)
        assert r.cvar_95_pct <= r.var_95_pct + 1e-12
