"""Reference SQL (DuckDB) for the queries whose result SQL states exactly.

Each operator module keeps its reference SQL beside the code as constants named
``<QUERY>_SQL``; this module gathers them into one mapping, query name -> SQL.
The SQL reads the raw tables registered as views under their own names.
"""

from __future__ import annotations

from fundlens.operators import cleaning, explore, holdings, investors, performance, purchases, risk, savings
from fundlens.plans import reports, warehouse
from fundlens.streaming import fund_flows

_MODULES = [cleaning, warehouse, reports, performance, risk, investors, explore, holdings, savings, purchases,
            fund_flows]


def _collect() -> dict[str, str]:
    out = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[:-4].lower()] = value
    return out


REFERENCE_SQL: dict[str, str] = _collect()
