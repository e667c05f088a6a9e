"""Work and memory that follow the size of the tables: what reaches one task, and how many rows a window reads anew."""

import datetime as dt
from itertools import combinations

import numpy as np

from fundlens.operators import cleaning, forecast, holdings, investors, lapse, purchases, risk, savings
from fundlens.plans import runs
from fundlens.sources import landed, store


def plan(df):
    return df._jdf.queryExecution().toString()


def test_funds_that_share_only_pairs_stay_out_of_the_trees(spark, monkeypatch):
    """Everybody bought fund 0 and one other: no set of three can be frequent, so nothing is left to grow."""
    rows = [(f"i{i}", f"{f}", dt.date(2024, 1, 1), "SIP") for i in range(40) for f in (0, 1 + i % 4)]
    rows = spark.createDataFrame(rows, "investor_id string, amfi_code string, transaction_date date, transaction_type string")
    seen, fit = [], purchases.FPGrowth.fit
    monkeypatch.setattr(purchases.FPGrowth, "fit", lambda self, baskets: seen.append(baskets.count()) or fit(self, baskets))
    assert {r.funds: r.investor_count for r in purchases.funds_bought_together(rows, 10).collect()} == {f"0,{k}": 10 for k in range(1, 5)}
    assert seen == [0]


def test_overlap_across_blocks_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(holdings, "BLOCK", 3)
    rng = np.random.default_rng(3)
    held = {f"f{f}": {f"s{s}": round(float(rng.uniform(-1, 20)), 2) for s in rng.choice(12, 6, replace=False)} for f in range(25)}
    rows = [(f, s, w, dt.date(2025, 12, 31)) for f, own in held.items() for s, w in own.items()]
    table = spark.createDataFrame(rows + rows[:9], "amfi_code string, stock_symbol string, weight_pct double, portfolio_date date")
    want = {}
    for a, b in combinations(sorted(held), 2):
        both = held[a].keys() & held[b].keys()
        if both and (total := round(sum(min(held[a][s], held[b][s]) for s in both), 2)) >= 15:
            want[a, b] = (len(both), total)
    found = holdings.fund_overlap(table)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == want and found.count() == len(want) > 20


def prices(spark, days=300):
    rows = [("a", dt.date(2024, 1, 1) + dt.timedelta(i), 10.0 + i % 7) for i in range(days)]
    return spark.createDataFrame(rows, "amfi_code string, date date, nav double")


def test_rolling_beta_has_no_frame_that_moves_row_by_row(spark):
    nav = prices(spark)
    index = nav.selectExpr("date", "'NIFTY100' index_name", "5.0 close_value")
    found = risk.rolling_beta(nav, index)
    assert "RowFrame, -251" not in plan(found)
    assert [r.rolling_beta for r in found.collect()] == [None] * 48  # the index doesn't vary


def test_forecast_has_no_frame_that_moves_row_by_row(spark, monkeypatch):
    plans, stage = [], forecast.stage
    monkeypatch.setattr(forecast, "stage", lambda spark, root, df, name: plans.append(plan(df)) or stage(spark, root, df, name))
    forecast.nav_forecast(prices(spark)).collect()
    assert len(plans) == 1 and "RowFrame, -251" not in plans[0]


def test_lapse_cases_are_counted_by_many_tasks(spark, monkeypatch):
    rows = [(f"i{i}", dt.date(2024, 1, 1) + dt.timedelta(i % 300), "SIP") for i in range(400)]
    rows = spark.createDataFrame(rows, "investor_id string, transaction_date date, transaction_type string")
    plans, fit = [], lapse.LogisticRegression.fit
    monkeypatch.setattr(lapse.LogisticRegression, "fit", lambda self, cases: plans.append(plan(cases)) or fit(self, cases))
    assert lapse.lapse_probabilities(rows).count() > 0
    assert len(plans) == 1 and "Coalesce 1" not in plans[0]


def test_long_csv_outputs_are_cut_into_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(store, "CSV_FILE_ROWS", 10)
    rows = spark.range(95).selectExpr("id", "'two\nlines' note").coalesce(1)
    kept = store.TableStore(spark, str(tmp_path))
    assert kept.write("notes", rows, fmt="csv") == 95
    assert len(kept.read("notes", rows.schema).inputFiles()) == 10
    assert len(spark.read.text(kept.put("one", rows, fmt="csv", single_file=True)["path"]).inputFiles()) == 1


def test_prices_are_looked_up_without_grouping_them(spark):
    sold = spark.createDataFrame([(k, "a", dt.date(2024, 1, 1) + dt.timedelta(d)) for k, d in ((1, 0), (2, 299), (3, 400), (4, -1))],
                                 "line_no bigint, amfi_code string, transaction_date date")
    found = investors.price_transactions(sold, prices(spark))
    assert {r.line_no: r.price for r in found.collect()} == {1: 10.0, 2: 15.0, 3: 15.0, 4: None}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1


def test_repeated_rows_are_counted_without_whole_rows(spark):
    rows = [("x", None, 0.0), (None, "x", 0.0), ("x", None, -0.0), ("x", "", float("nan")), ("x", "", float("nan")), ("x", None, None)]
    found = cleaning.profile_table(spark.createDataFrame(rows, "a string, b string, c double"))
    assert {r.duplicate_rows for r in found.collect()} == {2}
    assert "Aggregate [a#" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_plan_returns_take_turns_together(spark):
    paid = [("i", "a", "SIP", dt.date(2024, 1, 1) + dt.timedelta(d), 1000.0, 10.0, 11.0) for d in (0, 0)] + [
        ("j", "a", "SIP", dt.date(2024, 12, 31), 5.0, 11.0, 11.0)]
    paid = spark.createDataFrame(paid, "investor_id string, amfi_code string, transaction_type string, transaction_date date, "
                                       "amount_inr double, price double, current_nav double")
    nav = spark.createDataFrame([("a", dt.date(2024, 12, 31), 11.0)], "amfi_code string, date date, nav double")
    found = savings.sip_plan_returns(paid, nav)
    assert {r.investor_id: r.xirr_pct and round(r.xirr_pct, 9) for r in found.collect()} == {"i": 10.0, "j": None}
    assert "aggregate(" not in plan(found)


def test_landed_lines_are_not_dealt_out_to_meet_their_blocks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    assert "strategy=broadcast" in plan(landed.landed_records(spark, str(tmp_path)))


def test_cohorts_are_computed_once(spark, data_root, monkeypatch):
    names, keep = [], runs._stage
    monkeypatch.setattr(runs, "_stage", lambda spark, df, name: names.append(name) or keep(spark, df, name))
    runs.advanced_analytics_run(spark, f"{data_root}/sf0.001")
    assert {"cohorts", "rolling"} <= set(names)
