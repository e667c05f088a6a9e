"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from fundlens import jobs
from fundlens.oracle import REFERENCE_SQL
from reference import compare, duckdb_rows

# The small dirty copy (NULLs, repeated rows and keys) and a clean scale-factor folder.
FOLDERS = ["odd", "sf0.001"]
# Queries for which no matching row is an error rather than an empty result.
RAISES_WHEN_EMPTY = {"recommend_funds"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    ref_cols, ref_rows = duckdb_rows(data_dir, REFERENCE_SQL[name])
    if name in RAISES_WHEN_EMPTY and not ref_rows:
        with pytest.raises(ValueError):
            getattr(jobs, name)(spark, data_dir)
        return
    df = getattr(jobs, name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    assert compare(df.columns, rows, ref_cols, ref_rows) is None
