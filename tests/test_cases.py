"""Hand-computed cases on small made-up inputs (invented funds, dates and prices)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fundlens.functions.columns import strict_date
from fundlens.functions.stats import t_test_p_value
from fundlens.operators import cleaning as C
from fundlens.operators import holdings as H
from fundlens.operators import investors as I
from fundlens.operators import performance as P
from fundlens.operators import risk as R
from fundlens.operators import savings as V
from fundlens.sources.tables import RAW_SCHEMAS

D0 = dt.date(2024, 1, 1)


def nav_frame(spark, rows):
    """Clean NAV rows (amfi_code, date, nav) from (code, day offset, nav)."""
    return spark.createDataFrame([(c, D0 + dt.timedelta(days=d), float(v)) for c, d, v in rows],
                                 "amfi_code string, date date, nav double")


def raw_nav(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["nav_history"])


def test_nav_fill_keeps_positive_and_carries_non_positive(spark):
    # Six consecutive days: NULL, "1,000", NULL, 0, NULL, 5.
    prices = [None, "1,000", None, "0", None, "5"]
    raw = raw_nav(spark, [(i, "nav_history.csv", "9", (D0 + dt.timedelta(days=i)).isoformat(), p)
                          for i, p in enumerate(prices)])
    out = sorted((r.date, r.nav) for r in C.clean_nav_history(raw).collect())
    days = [D0 + dt.timedelta(days=i) for i in (1, 2, 5)]
    assert out == list(zip(days, [1000.0, 1000.0, 5.0]))


def test_strict_dates(spark):
    df = spark.createDataFrame([("2024-01-13",), ("13-01-2024",), ("31-02-2024",), ("2021-02-29",),
                                ("30/06/2022",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(strict_date("s")).collect()]
    assert got == [dt.date(2024, 1, 13), dt.date(2024, 1, 13), None, None, None, None, None]


def test_normalize_enum(spark):
    schema = RAW_SCHEMAS["investor_transactions"]
    base = dict.fromkeys(schema.fieldNames())
    rows = []
    for i, (t, k) in enumerate([(" sip ", "verified"), ("LUMPSUM", None), ("Switch", "Verified"),
                                ("\tRedemption", " Rejected ")]):
        r = dict(base, line_no=i, investor_id="X", transaction_type=t, kyc_status=k)
        rows.append(tuple(r[f] for f in schema.fieldNames()))
    out = sorted(tuple(r) for r in C.normalize_enum(spark.createDataFrame(rows, schema)).collect())
    assert out == [(0, "SIP", "Pending"), (1, "Lumpsum", "Pending"), (3, "Redemption", "Rejected")]


def test_daily_return_scaled_to_one_day(spark):
    out = P.daily_returns(nav_frame(spark, [("A", 0, 100.0), ("A", 2, 121.0)])).orderBy("date").collect()
    assert out[0].daily_return is None
    assert out[1].daily_return == pytest.approx(0.1)


def test_cagr_stale_anchor(spark):
    nav = spark.createDataFrame([("A", dt.date(2021, 1, 1), 100.0), ("A", dt.date(2024, 1, 1), 133.1)],
                                "amfi_code string, date date, nav double")
    r = P.cagr(nav).collect()[0]
    assert r.cagr_3yr == pytest.approx(0.1)
    assert r.cagr_1yr == pytest.approx(0.331)
    assert r.cagr_5yr is None


def test_sortino_null_with_one_negative_return(spark):
    nav = nav_frame(spark, [("A", 0, 100.0), ("A", 1, 101.0), ("A", 2, 100.0), ("A", 3, 102.0)])
    r = P.sharpe_sortino(P.daily_returns(nav)).collect()[0]
    assert r.sortino_ratio is None and r.sharpe_ratio is not None


def test_benchmark_pairs(spark):
    nav = nav_frame(spark, [("A", d, 100.0 + d) for d in range(5)])
    idx = spark.createDataFrame([(D0 + dt.timedelta(days=d), "NIFTY100", 1000.0 + 3 * d) for d in range(5)],
                                RAW_SCHEMAS["benchmark_indices"])
    assert P.align_benchmark(P.daily_returns(nav), idx).count() == 3


@pytest.mark.parametrize("r,n,p", [(0.5, 4, 0.5), (0.5, 3, 2 / 3), (1.0, 10, 0.0), (0.3, 2, None)])
def test_p_value(spark, r, n, p):
    got = spark.range(1).select(t_test_p_value(F.lit(r), F.lit(n)).alias("p")).collect()[0].p
    assert (got is None) if p is None else got == pytest.approx(p, abs=1e-12)


def test_p_value_large_sample_matches_t_distribution(spark):
    # r = 0.2 over 102 pairs: t = 2.0412, two-sided p from the t distribution with 100 degrees of freedom.
    got = spark.range(1).select(t_test_p_value(F.lit(0.2), F.lit(102)).alias("p")).collect()[0].p
    assert got == pytest.approx(0.04387, abs=2e-4)


def test_max_drawdown_peak_and_trough(spark):
    nav = nav_frame(spark, [("A", i, v) for i, v in enumerate([100, 120, 120, 90, 120, 90])])
    r = P.max_drawdown(nav).collect()[0]
    assert r.max_drawdown == pytest.approx(-0.25)
    assert r.drawdown_peak_date == D0 + dt.timedelta(days=2)
    assert r.drawdown_trough_date == D0 + dt.timedelta(days=3)


def test_scorecard_min_ranks_and_scores(spark):
    summary = spark.createDataFrame(
        [(c, 1.0, v, 1.0, 1.0, 1.0, 1.0, 1.0, -10.0, D0, D0) for c, v in [("A", 9.0), ("B", 9.0), ("C", 5.0)]],
        "amfi_code string, cagr_1yr_pct double, cagr_3yr_pct double, cagr_5yr_pct double, sharpe_ratio double, "
        "sortino_ratio double, alpha_ann double, beta double, max_drawdown_pct double, "
        "drawdown_peak_date date, drawdown_trough_date date")
    master = spark.createDataFrame([(c, c, "H", 1.0) for c in "ABC"],
                                   "amfi_code string, scheme_name string, fund_house string, expense_ratio_pct double")
    rows = {r.amfi_code: r for r in P.fund_scorecard(summary, master).collect()}
    assert [rows[c].rank_3yr_return for c in "ABC"] == [1, 1, 3]
    assert [rows[c].score_3yr_return for c in "ABC"] == [30.0, 30.0, 0.0]


def test_var_cvar_example(spark):
    aligned = spark.createDataFrame([("A", D0 + dt.timedelta(days=i), r) for i, r in
                                     enumerate([-0.10, -0.02, 0.0, 0.01, 0.03])],
                                    "amfi_code string, date date, return double")
    master = spark.createDataFrame([("A", "a", "h", "Equity", "High")],
                                   "amfi_code string, scheme_name string, fund_house string, category string, "
                                   "risk_category string")
    perf = spark.createDataFrame([("A", 1.0, -5.0, 10.0)],
                                 "amfi_code string, sharpe_ratio double, max_drawdown_pct double, aum_crore double")
    r = R.var_cvar(aligned, master, perf).collect()[0]
    assert r.var_95_pct == pytest.approx(-8.4)
    assert r.cvar_95_pct == pytest.approx(-10.0)


@pytest.mark.parametrize("k,hhi,level", [(4, 0.25, "High (Concentrated)"), (5, 0.2, "Moderate"),
                                         (10, 0.1, "Low (Diversified)")])
def test_hhi_levels(spark, k, hhi, level):
    holdings = spark.createDataFrame([("A", f"S{i}", f"s{i}", "IT", 10.0, None, None, D0) for i in range(k)],
                                     RAW_SCHEMAS["portfolio_holdings"])
    master = spark.createDataFrame([("A", "a", "h", "Equity", "Large Cap")],
                                   "amfi_code string, scheme_name string, fund_house string, category string, "
                                   "sub_category string")
    perf = spark.createDataFrame([], "amfi_code string, sharpe_ratio double")
    r = R.portfolio_hhi(holdings, master, perf).collect()[0]
    assert r.hhi_index == pytest.approx(hhi) and r.concentration_level == level


def _purchases(spark, investor, gaps):
    days, d = [0], 0
    for g in gaps:
        d += g
        days.append(d)
    return [(i, investor, D0 + dt.timedelta(days=x), "Lumpsum", 100.0) for i, x in enumerate(days)]


def test_continuity_flags(spark):
    rows = (_purchases(spark, "no", [35, 1, 1, 1, 1]) + _purchases(spark, "yes", [36, 1, 1, 1, 1])
            + _purchases(spark, "few", [1, 1, 1, 1]))
    txn = spark.createDataFrame(rows, "line_no long, investor_id string, transaction_date date, "
                                      "transaction_type string, amount_inr double")
    out = {r.investor_id: r for r in I.investment_continuity(txn).collect()}
    assert set(out) == {"no", "yes"}
    assert out["no"].at_risk_flag == "NO" and out["yes"].at_risk_flag == "YES"
    assert out["no"].max_gap_days == 35 and out["no"].min_gap_days == 1


def test_same_day_purchases_are_a_zero_gap(spark):
    rows = [(i, "z", D0 + dt.timedelta(days=d), "Lumpsum", 1.0) for i, d in enumerate([0, 0, 10, 20, 30, 40])]
    txn = spark.createDataFrame(rows, "line_no long, investor_id string, transaction_date date, "
                                      "transaction_type string, amount_inr double")
    r = I.investment_continuity(txn).collect()[0]
    assert (r.min_gap_days, r.max_gap_days, r.avg_gap_days) == (0, 10, 8.0)


def test_recommend_rejects_unknown_appetite_and_empty_match(spark):
    perf = spark.createDataFrame([("A", "a", "h", "c", "High", 1.0, 1.0, 1.0, 1.0, 1.0)],
                                 "amfi_code string, scheme_name string, fund_house string, category string, "
                                 "risk_grade string, sharpe_ratio double, return_1yr_pct double, "
                                 "std_dev_ann_pct double, expense_ratio_pct double, aum_crore double")
    with pytest.raises(ValueError):
        I.recommend_funds(perf, "Aggressive")
    with pytest.raises(ValueError):
        I.recommend_funds(perf, "Low")
    assert I.recommend_funds(perf, "High").count() == 1


def test_growth_is_null_on_a_zero_base(spark):
    from fundlens.plans.reports import sip_yoy_growth
    dim_date = spark.createDataFrame([(1, 2019), (2, 2020), (3, 2021)], "date_id long, year int")
    facts = spark.createDataFrame([(1, "Lumpsum", 5.0), (2, "SIP", 100.0), (3, "SIP", 150.0)],
                                  "date_id long, transaction_type string, amount_inr double")
    out = [tuple(r) for r in sip_yoy_growth({"fact_transactions": facts, "dim_date": dim_date})
           .orderBy("year").collect()]
    assert out == [(2019, 0.0, None, None), (2020, 100.0, 0.0, None), (2021, 150.0, 100.0, 50.0)]
    assert not any(isinstance(v, float) and math.isnan(v) for row in out for v in row)


def _literal_merge(lines):
    """The two-pass merge exactly as defined, in plain Python, over (line, file, code, day, price)."""
    def clean(rows):
        # rows: (code, day, prio, line, price); order, fill, keep first per (code, day), keep > 0.
        out, last = {}, {}
        for code, day, prio, line, price in sorted(rows):
            filled = price if price is not None else last.get(code)
            if price is not None:
                last[code] = price
            if (code, day) not in out:
                out[(code, day)] = (filled, prio, line)
        return {k: v for k, v in out.items() if v[0] is not None and v[0] > 0}

    main = [(c, d, 1, ln, p) for ln, f, c, d, p in lines if f == "nav_history.csv"]
    first = clean(main)
    union = [(c, d, 1, v[2], v[0]) for (c, d), v in first.items()]
    union += [(f[len("nav_history_"):-4], d, 0, ln, p) for ln, f, c, d, p in lines if f != "nav_history.csv"]
    return {k: v[0] for k, v in clean(union).items()}


@pytest.mark.parametrize("seed", range(6))
def test_merge_matches_literal_two_pass_definition(spark, seed):
    import random
    rnd = random.Random(seed)
    # Made-up lines for two funds over twelve days; prices include NULL, zero and negatives.
    choices = [None, None, 0.0, -3.0, 10.0, 11.0, 12.5, 9.0]
    lines = []
    for ln in range(120):
        code = rnd.choice(["7", "8"])
        source = rnd.choice(["nav_history.csv", "nav_history.csv", f"nav_history_{code}.csv"])
        lines.append((ln, source, code, rnd.randrange(12), rnd.choice(choices)))
    raw = raw_nav(spark, [(ln, f, c if f == "nav_history.csv" else None,
                           (D0 + dt.timedelta(days=d)).isoformat(), None if p is None else str(p))
                          for ln, f, c, d, p in lines])
    got = {(r.amfi_code, (r.date - D0).days): r.nav for r in C.merge_nav_sources(raw).collect()}
    assert got == _literal_merge(lines)


def _literal_nav_audit(lines):
    """First failed rule per main-file line, in plain Python, over (line, code, day or None, price)."""
    counts = dict.fromkeys(["bad_date", "unfilled_nav", "duplicate", "nav_not_positive"], 0)
    valid = sorted((c, d, ln, p) for ln, c, d, p in lines if d is not None)
    counts["bad_date"] = sum(1 for _, _, d, _ in lines if d is None)
    last, seen = {}, set()
    for c, d, ln, p in valid:
        if p is not None:
            last[c] = p
        filled = last.get(c)
        first = (c, d) not in seen
        seen.add((c, d))
        if filled is None:
            counts["unfilled_nav"] += 1
        elif not first:
            counts["duplicate"] += 1
        elif filled <= 0:
            counts["nav_not_positive"] += 1
    return counts


@pytest.mark.parametrize("seed", range(4))
def test_nav_audit_counts_match_row_by_row_rules(spark, seed):
    import random
    from fundlens.operators.cleaning import cleaning_audit
    rnd = random.Random(seed)
    # Made-up main-file lines: repeated days, missing and non-positive prices, some invalid dates.
    lines = [(ln, rnd.choice(["7", "8"]), rnd.choice([None] + list(range(8))),
              rnd.choice([None, None, None, 0.0, -1.0, 5.0, 6.0])) for ln in range(150)]
    raw = raw_nav(spark, [(ln, "nav_history.csv", c, "31-02-2024" if d is None else
                           (D0 + dt.timedelta(days=d)).isoformat(), None if p is None else str(p))
                          for ln, c, d, p in lines])
    txn = spark.createDataFrame([], RAW_SCHEMAS["investor_transactions"])
    perf = spark.createDataFrame([], RAW_SCHEMAS["scheme_performance"])
    got = {r.rule: r.rows for r in cleaning_audit(raw, txn, perf).filter("dataset = 'nav'").collect()}
    assert got == _literal_nav_audit(lines)


def transactions(spark, rows):
    """Clean transactions from (line, investor, day offset, fund, type, amount, state, city)."""
    fields = "line_no investor_id transaction_date amfi_code transaction_type amount_inr state city".split()
    df = spark.createDataFrame([(n, i, D0 + dt.timedelta(days=d), *rest) for n, i, d, *rest in rows],
                               "line_no long, investor_id string, transaction_date date, amfi_code string, "
                               "transaction_type string, amount_inr double, state string, city string")
    return df.select(*fields)


def test_statement_units_value_and_gain(spark):
    nav = nav_frame(spark, [("A", 0, 10), ("A", 5, 12), ("A", 9, 15)])
    rows = [(1, "X", 1, "A", "SIP", 1000.0, "s", "c"), (2, "X", 7, "A", "Redemption", 600.0, "s", "c"),
            (3, "X", -1, "A", "SIP", 5.0, "s", "c"), (4, "X", 1, None, "SIP", 5.0, "s", "c"), (5, "X", 1, "B", "SIP", 5.0, "s", "c")]
    priced = I.price_transactions(transactions(spark, rows), nav)
    found, = I.investor_statements(priced).collect()
    assert (found["units"], found["value_inr"], found["gain_inr"], found["nav_date"]) == (50, 750, 350, D0 + dt.timedelta(days=9))
    reasons = {r["line_no"]: r["reason"] for r in I.unpriced_transactions(priced).collect()}
    assert reasons == {3: "before_first_price", 4: "no_fund", 5: "fund_without_price"}


def test_address_versions_follow_dates_not_lines(spark):
    rows = [(1, "X", 0, "A", "SIP", 1.0, "Goa", "Panaji"), (2, "X", 9, "A", "SIP", 1.0, "GOA ", "panaji"),
            (3, "X", 5, "A", "SIP", 1.0, "Goa", "Margao"), (4, "X", 5, "A", "SIP", 1.0, " Kerala", "Kochi"),
            (5, "X", 7, "A", "SIP", 1.0, None, "Pune"), (6, "X", 8, "A", "SIP", 1.0, " ", "Pune")]
    found = [(r["version_no"], r["state"], r["city"], (r["valid_from"] - D0).days, r["is_current"])
             for r in I.address_history(transactions(spark, rows)).orderBy("version_no").collect()]
    assert found == [(1, "Goa", "Panaji", 0, False), (2, "Kerala", "Kochi", 5, False), (3, "GOA", "panaji", 9, True)]


def test_fund_that_follows_the_index_has_rolling_beta_one(spark):
    closes = [100 * (1 + 0.01 * math.sin(d)) for d in range(12)]
    index = spark.createDataFrame([(D0 + dt.timedelta(days=d), P.DEFAULT_INDEX, v) for d, v in enumerate(closes)],
                                  "date date, index_name string, close_value double")
    nav = nav_frame(spark, [("A", d, 3 * v) for d, v in enumerate(closes)] + [("late", 9, 5), ("late", 10, 6)])
    found = R.rolling_beta(nav, index, window=10).collect()
    assert [(r["amfi_code"], (r["date"] - D0).days) for r in found] == [("A", 10), ("A", 11)]
    assert all(math.isclose(r["rolling_beta"], 1) for r in found)


def test_own_history_ignores_other_funds(spark):
    one = [("A", d, v) for d, v in [(0, 100), (3, 90), (4, 99)]]
    alone = R.var_cvar_own_history(nav_frame(spark, one)).collect()
    both = R.var_cvar_own_history(nav_frame(spark, one + [("B", 4, 1), ("B", 5, 1)])).orderBy("amfi_code").collect()
    assert alone[0] == both[0] and alone[0]["return_count"] == 2
    assert both[1]["std_daily_pct"] is None and both[1]["var_95_pct"] == 0


def test_plan_return_solves_its_equation(spark):
    nav = nav_frame(spark, [("A", 0, 10), ("A", 200, 12), ("A", 365, 11), ("B", 0, 1), ("B", 364, 50)])
    rows = [(1, "one", 0, "A", "SIP", 1000.0, "s", "c"), (2, "two", 0, "A", "SIP", 700.0, "s", "c"),
            (3, "two", 200, "A", "SIP", 300.0, "s", "c"), (4, "two", 200, "A", "SIP", 50.0, "s", "c"),
            (5, "two", 365, "A", "SIP", 500.0, "s", "c"), (6, "last day", 365, "A", "SIP", 9.0, "s", "c"),
            (7, "one", 363, "B", "SIP", 3.0, "s", "c"), (8, "sold", 0, "A", "Redemption", 3.0, "s", "c")]
    found = {(r["investor_id"], r["amfi_code"]): r for r in
             V.sip_plan_returns(I.price_transactions(transactions(spark, rows), nav), nav).collect()}
    assert len(found) == 4 and math.isclose(found["one", "A"]["xirr_pct"], 10, rel_tol=1e-12)
    assert found["last day", "A"]["xirr_pct"] is None and found["last day", "A"]["value_inr"] == 9
    two = found["two", "A"]
    growth = 1 + two["xirr_pct"] / 100
    assert two["instalments"] == 4 and two["invested_inr"] == 1550
    assert math.isclose(700 * growth + 350 * growth ** (165 / 365) + 500, two["value_inr"], rel_tol=1e-12)
    assert found["one", "B"]["xirr_pct"] is None  # 50 times in two days: beyond the range of a double


def test_equal_investors_share_their_scores(spark):
    rows = [(k, f"i{k}", 0, "A", "SIP", 5.0, "s", "c") for k in range(9)] + [(9, "best", 3, "A", "Lumpsum", 6.0, "s", "c")]
    found = {r["investor_id"]: r["segment"] for r in V.investor_segments(transactions(spark, rows)).collect()}
    assert found.pop("best") == "515" and set(found.values()) == {"111"}


def test_overlap_of_weights_in_shared_stocks(spark):
    day = dt.date(2024, 3, 31)
    rows = [("A", "x", 10.0, day), ("A", "y", 30.0, day), ("A", "y", 30.0, day), ("B", "x", 20.0, day), ("B", "y", 25.0, day),
            ("C", "x", 14.99, day), ("D", "y", 90.0, day - dt.timedelta(days=1)), ("E", "x", None, day)]
    held = spark.createDataFrame(rows, "amfi_code string, stock_symbol string, weight_pct double, portfolio_date date")
    assert [tuple(r) for r in H.fund_overlap(held).collect()] == [("A", "B", 2, 35.0)]
    assert {tuple(r)[:2] for r in H.fund_overlap(held, 14.99).collect()} == {("A", "B"), ("B", "C")}


def test_cvar_never_exceeds_var(spark):
    """A made-up price that swings between 90 and 81 loses a tenth every other day: the mean of equal losses may round up."""
    nav = nav_frame(spark, [("1", d, 90 if d % 2 else 81) for d in range(23)])
    aligned = R.aligned_returns(nav)
    master = spark.createDataFrame([], RAW_SCHEMAS["fund_master"])
    perf = C.clean_scheme_performance(spark.createDataFrame([], RAW_SCHEMAS["scheme_performance"]))
    for found in (R.var_cvar(aligned, master, perf).first(), R.var_cvar_approx(aligned).first()):
        assert found["cvar_95_pct"] <= found["var_95_pct"] and abs(found["var_95_pct"] + 10) < 1e-9
