"""Purchase summaries, funds bought together and groups of funds, against brute force on small tables."""

import datetime as dt
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from fundlens import jobs
from fundlens.operators import purchases as B
from fundlens.operators.price_groups import group_by_prices


def lines(spark, rows):
    """Cleaned purchases from (investor, fund, date, amount)."""
    return spark.createDataFrame([(i, f, dt.date.fromisoformat(d), "SIP", float(a)) for i, f, d, a in rows],
                                 "investor_id string, amfi_code string, transaction_date date, transaction_type string, amount_inr double")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_trailing_year_is_within_its_error(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    bought = defaultdict(list)
    for r in B.fund_purchases(jobs.clean_transactions(spark, data)).collect():
        bought[r.amfi_code].append((r.transaction_date.year * 12 + r.transaction_date.month - 1, r.investor_id, r.amount_inr))
    last = max(month for rows in bought.values() for month, *_ in rows)
    out = {(r.amfi_code, r.month): r for r in jobs.trailing_year_buyers(spark, data).collect()}
    assert len(out) == sum(last - min(rows)[0] + 1 for rows in bought.values())
    for (code, month), r in out.items():
        at = int(month[:4]) * 12 + int(month[5:]) - 1
        here = [row for row in bought[code] if at - 12 < row[0] <= at]
        buyers, amounts = len({i for _, i, _ in here}), sorted(a for *_, a in here)
        assert r.purchase_count == len(here)
        assert abs(r.approx_buyers - buyers) <= max(1, 0.05 * buyers)
        if here:
            low, high = bisect_left(amounts, r.approx_median_inr), bisect_right(amounts, r.approx_median_inr)
            assert low < high and low - 1 <= 0.52 * len(here) and high + 1 >= 0.48 * len(here)
        else:
            assert r.approx_median_inr is None


def test_months_without_purchases_and_late_lines(spark):
    """A month 12 or more months after the last purchase has a row of zeros; late lines are added to the stored summaries."""
    early = lines(spark, [("a", "1", "2022-01-31", 10), ("a", "1", "2022-02-01", 30), ("b", "2", "2023-06-05", 5)])
    late = lines(spark, [("c", "1", "2022-02-10", 20), ("a", "1", "2022-02-11", 20)])
    stored = B.monthly_summaries(early)
    rows = {(r.amfi_code, r.month): tuple(r)[2:] for r in B.trailing_buyers(stored).collect()}
    assert len(rows) == 18 + 1
    assert rows["1", "2022-12"][:2] == (2, 1) and rows["1", "2023-01"] == (1, 1, 30.0) and rows["1", "2023-02"] == (0, 0, None)
    both = B.add_up(stored.unionByName(B.monthly_summaries(late)))
    rows = {(r.amfi_code, r.month): tuple(r)[2:] for r in B.trailing_buyers(both).collect()}
    assert rows["1", "2022-02"] == (4, 2, 20.0)


def test_sets_of_funds_match_all_combinations(spark):
    rng = np.random.default_rng(1)
    rows = [(f"i{i}", f"f{f}", "2024-01-01", 1) for i in range(60) for f in rng.choice(7, rng.integers(1, 7), replace=False)]
    baskets = defaultdict(set)
    for investor, fund, *_ in rows:
        baskets[investor].add(fund)
    count = lambda funds: sum(set(funds) <= b for b in baskets.values())
    share = {f"f{f}": count([f"f{f}"]) / 60 for f in range(7)}
    want = {",".join(s): (k, count(s), count(s) / 60 / np.prod([share[f] for f in s]))
            for k in range(2, 8) for s in combinations(sorted(share), k) if count(s) >= 8}
    out = B.funds_bought_together(lines(spark, rows + rows[:50]), min_investors=8).collect()
    assert {r.funds: (r.fund_count, r.investor_count, pytest.approx(r.lift)) for r in out} == want and len(out) == len(want) > 20
    assert B.funds_bought_together(lines(spark, rows), min_investors=61).count() == 0
    assert B.funds_bought_together(lines(spark, rows).limit(0)).count() == 0


def measures(spark, rows):
    ratios = spark.createDataFrame([(c, m, s) for c, m, s, _ in rows], "amfi_code string, mean_daily_return double, std_daily_return double")
    return ratios, spark.createDataFrame([(c, d) for c, *_, d in rows], "amfi_code string, max_drawdown double")


def test_planted_groups_of_funds_are_found(spark):
    rng = np.random.default_rng(2)
    kinds = [(0.0001, 0.0005, -0.01), (0.0003, 0.004, -0.1), (0.0005, 0.01, -0.3), (0.0015, 0.012, -0.35), (0.0006, 0.03, -0.7)]
    rows = [(f"{k}-{i}", m * rng.uniform(0.95, 1.05), s * rng.uniform(0.95, 1.05), d * rng.uniform(0.95, 1.05))
            for k, (m, s, d) in enumerate(kinds) for i in range(30)]
    out = {r.amfi_code: r.group_no for r in group_by_prices(*measures(spark, rows)).collect()}
    assert out == {code: int(code[0]) + 1 for code, *_ in rows}
    again = group_by_prices(*[df.repartition(7) for df in measures(spark, rows)])
    assert {r.amfi_code: r.group_no for r in again.collect()} == out


def test_few_or_equal_funds_make_fewer_groups(spark):
    rows = [("a", 0.1, 0.2, -0.3), ("b", 0.1, 0.2, -0.3), ("c", 0.1, 0.4, -0.3), ("still", 0.0, 0.0, 0.0)]
    out = sorted(tuple(r) for r in group_by_prices(*measures(spark, rows)).collect())
    assert [r[:2] for r in out] == [("a", 1), ("b", 1), ("c", 2)] and all(r[2] < 1e-8 for r in out)
    assert group_by_prices(*measures(spark, rows[3:])).count() == 0
