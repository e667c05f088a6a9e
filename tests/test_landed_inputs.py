"""Payload parsing and streaming, CSV round trips, histogram edges and grouped percentiles on small made-up rows."""

import datetime as dt
import json

import numpy as np
import pytest

from fundlens.functions.stats import exact_quantiles, histogram
from fundlens.operators import performance as P
from fundlens.plans import runs
from fundlens.sources.store import TableStore
from fundlens.sources.tables import RAW_SCHEMAS
from fundlens.streaming.payload_stream import run_payload_stream

GOOD = {"data": [{"date": "05-01-2024", "nav": "1,234.5"}, 7, None, {"date": "06-01-2024", "nav": 12.5}]}


def payload_rows(spark, texts, first=0):
    at = dt.datetime(2024, 1, 10)
    return spark.createDataFrame([(first + i, "100", at + dt.timedelta(hours=first + i), t) for i, t in enumerate(texts)],
                                 RAW_SCHEMAS["nav_payloads"])


@pytest.mark.parametrize("parts", [False, True])
def test_stream_equals_upsert_after_each_arrival(spark, tmp_path, parts):
    price = lambda day, nav: json.dumps({"data": [{"date": f"{day:02}-01-2024", "nav": str(nav)}]})
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame([(1, "nav_history.csv", "100", "2024-01-01", "10")], RAW_SCHEMAS["nav_history"]).write.parquet(
        str(folder / "nav_history.parquet"))
    target, arrived = folder / "nav_payloads.parquet", []
    for first in (0, 2):
        arrived += [price(first + 1, first + 20), price(first + 2, first + 30)]
        if parts:
            payload_rows(spark, arrived[first:], first).repartition(2).write.mode("append").parquet(str(target))
        else:  # a single file that is replaced
            payload_rows(spark, arrived).toPandas().astype({"fetched_at": "datetime64[us]"}).to_parquet(target)
        streamed = sorted(map(tuple, run_payload_stream(spark, str(folder)).collect()))
        assert streamed == sorted(map(tuple, runs.payload_upsert_run(spark, str(folder)).collect()))
        assert sum(r[3] == "payload" for r in streamed) == first + 2


def test_a_replaced_payload_file_counts_with_its_corrected_prices(spark, tmp_path):
    """The same payloads again, one of them with another price."""
    price = lambda nav: json.dumps({"data": [{"date": "03-01-2024", "nav": str(nav)}]})
    spark.createDataFrame([(1, "nav_history.csv", "100", "2024-01-01", "10")], RAW_SCHEMAS["nav_history"]).write.parquet(
        str(tmp_path / "nav_history.parquet"))
    for nav in (20, 21.25):
        payload_rows(spark, [price(5), price(nav)]).toPandas().astype({"fetched_at": "datetime64[us]"}).to_parquet(
            tmp_path / "nav_payloads.parquet")
        assert {r["nav"] for r in run_payload_stream(spark, str(tmp_path)).collect()} == {10, nav}


def test_csv_keeps_nulls_empty_texts_and_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, 'a "b",\nc'), (4, " x ")], "id int, text string")
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.write("t", rows, fmt="csv") == 4
    assert sorted(map(tuple, store.read("t", schema=rows.schema).collect())) == sorted(map(tuple, rows.collect()))


def test_histogram_counts_agree_with_its_edges(spark):
    values = [0.1 * k for k in range(71)] + [7.3]
    bins = histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x", 17).orderBy("bin").collect()
    extra = [r["bin_start"] for r in bins]
    bins = histogram(spark.createDataFrame([(v,) for v in values + extra], "x double"), "x", 17).orderBy("bin").collect()
    for r in bins:
        inside = [v for v in values + extra if r["bin_start"] <= v and (v < r["bin_end"] or r["bin"] == 17)]
        assert r["count"] == len(inside)


def test_quantiles_of_many_groups(spark):
    rng = np.random.default_rng(4)
    rows = [(g, float(v)) for g in range(100) for v in rng.integers(0, 50, 1 + g % 9)]
    found = exact_quantiles(spark.createDataFrame(rows, "g int, v double"), "v", {"q1": 0.25, "median": 0.5}, by=["g"]).collect()
    assert len(found) == 100
    for r in found:
        own = [v for g, v in rows if g == r["g"]]
        assert np.allclose([r["q1"], r["median"]], np.quantile(own, [0.25, 0.5]))


def test_exact_follower_has_a_standard_error(spark):
    pairs = [("f", dt.date(2024, 1, d), x * 1.7, x) for d, x in enumerate([0.013, -0.021, 0.037, 0.0041, -0.0093], 1)]
    table = spark.createDataFrame(pairs, "amfi_code string, date date, fund_return double, bench_return double")
    found = P.alpha_beta(table, table).first()
    assert abs(found["r_value"]) <= 1


def test_failing_report_is_recorded_and_the_others_written(spark, data_root, monkeypatch):
    def broken(tables):
        raise ValueError("made to fail")
    name = next(iter(runs.Q.REPORTS))
    monkeypatch.setitem(runs.Q.REPORTS, name, broken)
    found = {r["report_name"]: r["status"] for r in runs.export_reports_run(spark, f"{data_root}/odd").collect()}
    assert found.pop(name) == "failed" and set(found.values()) == {"ok"} and len(found) == 9
