"""Compare a Spark job's rows with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ["fund_master", "scheme_performance", "nav_history", "nav_payloads", "investor_transactions",
              "portfolio_holdings", "benchmark_indices", "aum_by_fund_house", "monthly_sip_inflows",
              "category_inflows", "industry_folio_count"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b, rel=1e-7, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_cols, spark_rows, ref_cols, ref_rows) -> str | None:
    """None when both hold the same multiset of rows (floats compared loosely), else a message."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {spark_cols} vs {ref_cols}"
    if len(spark_rows) != len(ref_rows):
        return f"row counts differ: spark {len(spark_rows)} vs reference {len(ref_rows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q) for p, q in zip(x, y)):
            return f"row {i} differs: spark {x} vs reference {y}"
    return None
