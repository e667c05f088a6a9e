"""Tables kept up to date by streams: any split, order, restart or repeat of arrivals gives the same result."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F
from fundlens.sources.tables import RAW_SCHEMAS
from fundlens.streaming.fund_flows import flow_totals, fund_flows, run_fund_flows
from fundlens.streaming.price_refresh import refresh_prices

TXN = RAW_SCHEMAS["investor_transactions"]


def test_flows_of_any_split_equal_those_of_the_whole_table(spark, tmp_path):
    random.seed(5)
    kinds, days = ["SIP", " lumpsum", "Redemption", "Switch", None], ["2024-01-31", "01-02-2024", "2024-02-29", "TBD", None]
    rows = [(i, f"I{i % 7}", random.choice(days), random.choice(["100", "200", None]), random.choice(kinds),
             random.choice([0.1, 0.2, 1e9 + 0.3, -5.0, None]), *[None] * (len(TXN) - 6)) for i in range(300)]
    table = spark.createDataFrame(rows, TXN)
    expected = sorted(map(tuple, fund_flows(flow_totals(table)).collect()))
    assert {r[:2] for r in expected} == {(code, month) for code in ("100", "200") for month in ("2024-01", "2024-02")}
    for turn, arrivals in enumerate([3, 5]):
        random.shuffle(rows)
        target = str(tmp_path / str(turn) / "investor_transactions.parquet")
        for k in range(arrivals):
            spark.createDataFrame(rows[k::arrivals], TXN).repartition(3).write.mode("append").parquet(target)
            found = run_fund_flows(spark, str(tmp_path / str(turn)), files_per_batch=2)  # stops after each arrival
        again = run_fund_flows(spark, str(tmp_path / str(turn)))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, again.collect())) == expected


def test_refresh_writes_only_the_years_of_new_prices(spark, tmp_path):
    """Invented prices of one fund over three years; the second refresh restates one of 2023 and the third adds the first of 2025."""
    first = spark.createDataFrame([("100", dt.date(y, 1, 2), 10.0) for y in (2022, 2023, 2024)], "amfi_code string, date date, nav double")
    expected, written, arrivals = {dt.date(y, 1, 2): 10.0 for y in (2022, 2023, 2024)}, [], str(tmp_path / "arrivals")
    for i, (year, price) in enumerate([(2024, 11.0), (2023, 12.0), (2025, 13.0)]):
        text = json.dumps({"data": [{"date": f"02-01-{year}", "nav": str(price)}]})
        spark.createDataFrame([(i, "100", dt.datetime(2025, 1, 6 + 7 * i), text)], RAW_SCHEMAS["nav_payloads"]).write.mode("append").parquet(arrivals)
        nav = refresh_prices(spark, arrivals, str(tmp_path / "state"), first).read("nav")
        expected[dt.date(year, 1, 2)] = price
        assert {r["date"]: r["nav"] for r in nav.collect()} == expected and nav.count() == len(expected)
        written.append({r["date"].year: r["file"] for r in nav.select("date", F.input_file_name().alias("file")).collect()})
    assert [y for y in written[0] if written[1][y] != written[0][y]] == [2023]
    assert {y: written[2][y] for y in written[1]} == written[1]


def test_refresh_without_any_price_keeps_an_empty_table(spark, tmp_path):
    """An invented payload that is no JSON arrives at an empty table."""
    arrivals, first = str(tmp_path / "arrivals"), spark.createDataFrame([], "amfi_code string, date date, nav double")
    spark.createDataFrame([(1, "100", dt.datetime(2025, 1, 6), "{")], RAW_SCHEMAS["nav_payloads"]).write.parquet(arrivals)
    store = refresh_prices(spark, arrivals, str(tmp_path / "state"), first)
    assert [store.read(name).count() for name in ("nav", "price_changes", "rejected_payloads")] == [0, 0, 1]
