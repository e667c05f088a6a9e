"""Landed CSV files read block by block: quotes, line breaks in fields, empty fields, and the order of lines."""

import csv
import random

import pytest

from fundlens.operators import cleaning as C
from fundlens.plans import runs
from fundlens.sources.landed import landed_records, parse_records
from fundlens.sources.tables import RAW_SCHEMAS


@pytest.fixture
def small_blocks(spark):
    """Blocks of some 150 bytes, so that records go over block borders."""
    settings = {"spark.sql.files.maxPartitionBytes": "150b", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def write(path, header, rows, **options):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, **{"lineterminator": "\n", **options})
        writer.writerow(header)
        writer.writerows(rows)


def test_records_come_back_whole_and_in_order(spark, tmp_path, small_blocks):
    random.seed(3)
    bits = ["a", ",", '"', "\n", "\r\n", " ", "é", "\n\n", '""', "\\N x"]
    rows = [[str(i), "".join(random.choices(bits, k=random.randint(1, 12))), random.choice(["", "x", "\\N"])] for i in range(80)]
    write(tmp_path / "notes.csv", ["id", "text", "kind"], rows, quoting=csv.QUOTE_MINIMAL)
    found = parse_records(landed_records(spark, str(tmp_path))).orderBy("line_no").collect()
    assert [[r["id"], r["text"], r["kind"]] for r in found] == [[i, t, k if k == "x" else None] for i, t, k in rows]  # no quotes: null


def test_cleaned_data_from_a_folder_equals_that_of_the_tables(spark, tmp_path, small_blocks):
    """Invented prices: a repeated date, a late line, a gap, thousands commas, and a file of one fund that goes first."""
    main = [("100", "2024-01-01", "10"), ("100", "2024-01-03", "1,230.5"), ("100", "2024-01-03", "99"), ("100", "2024-01-04", "\\N"),
            ("200", "02-01-2024", "x\ny"), ("200", "2024-01-05", "7"), ("100", "2024-01-02", "11"), ("\\N", "2024-01-02", "11")]
    own = [("\\N", "2024-01-03", "12"), ("\\N", "2024-01-03", "13"), ("\\N", "2024-01-09", "\\N"), ("\\N", "bad", "1")]
    folder = tmp_path / "landing"
    folder.mkdir()
    write(folder / "nav_history.csv", ["amfi_code", "date", "nav"], main)
    write(folder / "nav_history_100.csv", ["amfi_code", "date", "nav"], own, lineterminator="\r\n")
    write(folder / "offices.csv", ["city", "note"], [["Pune", 'a "b",\nc'], ["", "\\N"]], quoting=csv.QUOTE_ALL)
    columns = [n for n in RAW_SCHEMAS["investor_transactions"].names if n != "line_no"]
    trade = {"investor_id": "I1", "transaction_date": "2024-01-02", "transaction_type": " sip ", "amount_inr": "5.5", "city": "A,\nB"}
    write(folder / "investor_transactions.csv", columns, [[trade.get(c, "\\N") for c in columns]] * 2)
    rows = [(i, "nav_history.csv", *line) for i, line in enumerate(main)] + [(i, "nav_history_100.csv", *line) for i, line in enumerate(own)]
    table = spark.createDataFrame([[None if v == "\\N" else v for v in r] for r in rows], RAW_SCHEMAS["nav_history"])
    for _ in range(2):  # a rerun gives the same data
        found = runs.etl_from_folder(spark, str(folder)).collect()
        assert sorted(map(tuple, found)) == sorted(map(tuple, C.merge_nav_sources(table).collect()))
    store = runs.store_for(spark, "landed")
    assert sorted(map(str, map(tuple, store.read("offices").collect()))) == ["('', None)", "('Pune', 'a \"b\",\\nc')"]
    trades = store.read("investor_transactions").collect()
    assert [(r["transaction_type"], r["amount_inr"], r["city"], r["kyc_status"]) for r in trades] == [("SIP", 5.5, "A,\nB", "Pending")] * 2


def test_files_of_one_kind_need_one_header(spark, tmp_path):
    write(tmp_path / "a.csv", ["x", "y"], [["1", "2"]])
    write(tmp_path / "b.csv", ["y", "x"], [["1", "2"]])
    with pytest.raises(ValueError, match="different headers"):
        parse_records(landed_records(spark, str(tmp_path)))
