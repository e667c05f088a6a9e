"""Stored outputs: atomic versioned replace, CSV round trips, stream restarts, report manifests."""

import os

import pytest
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.operators import cleaning as C
from fundlens.plans import runs
from fundlens.sources.store import TableStore
from fundlens.sources.tables import Tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_store_replaces_whole_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.write("t", spark.range(3)) == 3
    first = store.current("t")["path"]
    assert store.write("t", spark.range(5)) == 5
    assert store.read("t").count() == 5
    # The earlier version stays readable until its owner removes it.
    assert spark.read.parquet(first).count() == 3


def test_failed_write_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(4))
    bad = spark.range(10).select(F.assert_true(F.col("id") < 5).alias("x"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert store.read("t").count() == 4


def test_processed_csv_reads_back_to_the_same_rows(spark, odd):
    result = {r.dataset: r.row_count for r in jobs.write_processed(spark, odd).collect()}
    txn = C.clean_transactions(Tables(spark, odd).investor_transactions)
    assert result["investor_transactions"] == txn.count()
    store = runs.store_for(spark, "processed")
    back = store.read("investor_transactions", schema=txn.schema)
    assert back.exceptAll(txn).count() == 0 and txn.exceptAll(back).count() == 0


def test_etl_counts_match_and_rerun_is_identical(spark, odd):
    a = sorted(tuple(r) for r in jobs.run_etl(spark, odd).collect())
    b = sorted(tuple(r) for r in jobs.run_etl(spark, odd).collect())
    assert a == b
    store = runs.store_for(spark, "warehouse")
    facts = store.read("fact_transactions")
    assert facts.join(store.read("dim_investor"), "investor_id", "left_anti").count() == 0
    assert facts.join(store.read("dim_fund"), "fund_id", "left_anti").count() == 0
    assert facts.join(store.read("dim_date"), "date_id", "left_anti").count() == 0


def test_export_manifest_lists_every_report(spark, odd):
    rows = {r.report_name: r for r in jobs.export_reports(spark, odd).collect()}
    assert len(rows) == 10 and all(r.status == "ok" for r in rows.values())
    assert runs.file_name("Top Funds (AUM)") == "top_funds__aum_"


def test_stream_restart_neither_loses_nor_repeats(spark, odd):
    first = sorted(tuple(r) for r in jobs.nav_payload_stream(spark, odd).collect())
    again = sorted(tuple(r) for r in jobs.nav_payload_stream(spark, odd).collect())
    batch = sorted(tuple(r) for r in jobs.nav_payload_upsert(spark, odd).collect())
    assert first == again == batch
