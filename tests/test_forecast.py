"""Price forecasts: cutoffs, last and actual prices by brute force, limits on errors, and no use of later prices."""

import calendar
import datetime as dt

import numpy as np

from fundlens import jobs
from fundlens.operators.forecast import nav_forecast

SCHEMA = "amfi_code string, date date, nav double"


def test_cutoffs_and_prices_and_no_look_ahead(spark):
    """Made-up prices: a fund with weekly gaps, one that never moves, one that stops early and one that is too young."""
    rng, start = np.random.default_rng(2), dt.date(2022, 1, 3)
    rows = []
    for code, days, step in (("gaps", 900, 3), ("still", 600, 1), ("ended", 400, 1), ("young", 200, 1)):
        first = 900 - days if code != "ended" else 0
        moves = np.zeros(days) if code == "still" else rng.normal(0, 0.01, days)
        rows += [(code, start + dt.timedelta(first + i), float(v)) for i, v in enumerate(10 * np.exp(np.cumsum(moves))) if i % step == 0]
    end, expected = max(r[1] for r in rows), {}
    ends = [dt.date(y, m, calendar.monthrange(y, m)[1]) for y in range(2022, 2025) for m in range(1, 13)]
    for code in ("gaps", "still", "ended", "young"):
        own = [r for r in rows if r[0] == code]
        for cutoff in [e for e in ends if e <= end - dt.timedelta(90)] + [end]:
            before = [v for _, d, v in own if d <= cutoff]
            if len(before) >= 252:
                later = [v for _, d, v in own if d <= cutoff + dt.timedelta(90)]
                expected[code, cutoff] = (before[-1], None if cutoff == end else later[-1])
    found = {(r["amfi_code"], r["cutoff"]): r for r in nav_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (r["last_nav"], r["actual_nav"]) for k, r in found.items()} == expected
    assert all(0 < r["low_nav"] <= r["forecast_nav"] <= r["high_nav"] for r in found.values())
    middle = dt.date(2024, 1, 31)
    changed = [(c, d, v if d <= middle else 3 * v) for c, d, v in rows]
    again = {(r["amfi_code"], r["cutoff"]): r for r in nav_forecast(spark.createDataFrame(changed, SCHEMA)).collect()}
    for key in (k for k in found if k[1] <= middle):
        assert all(abs(again[key][c] - found[key][c]) < 1e-9 for c in ("last_nav", "forecast_nav", "low_nav", "high_nav"))
    assert nav_forecast(spark.createDataFrame([], SCHEMA)).count() == 0


def test_range_holds_most_prices_and_is_narrow(spark, data_root):
    rows = jobs.fund_nav_forecast(spark, f"{data_root}/sf0.01").where("actual_nav is not null").toPandas()
    error = (rows.forecast_nav / rows.actual_nav - 1).abs().mean()
    assert len(rows) >= 1000 and 0.8 <= rows.actual_nav.between(rows.low_nav, rows.high_nav).mean() <= 0.97
    assert error <= 1.1 * (rows.last_nav / rows.actual_nav - 1).abs().mean()
    assert ((rows.high_nav - rows.low_nav) / rows.last_nav).mean() <= 6 * error
