"""DuckDB expressions mirroring the cleaning rules, for the reference SQL kept beside each query.

They state the same rules as ``fundlens.functions.columns`` in plain SQL so the
Spark jobs can be checked against an independent engine.
"""

from __future__ import annotations

from fundlens.functions.columns import DECIMAL_RE, KYC_DEFAULT, KYC_STATES, TRANSACTION_TYPES


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def strict_date(x: str) -> str:
    return (rf"(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}') "
            rf"THEN try_strptime({x}, '%Y-%m-%d')::DATE "
            rf"WHEN regexp_full_match({x}, '\d{{2}}-\d{{2}}-\d{{4}}') "
            rf"THEN try_strptime({x}, '%d-%m-%Y')::DATE END)")


def day_first_date(x: str) -> str:
    return (rf"(CASE WHEN regexp_full_match({x}, '\d{{2}}-\d{{2}}-\d{{4}}') "
            rf"THEN try_strptime({x}, '%d-%m-%Y')::DATE END)")


def month_start(x: str) -> str:
    s = strip(x)
    return (rf"(CASE WHEN regexp_full_match({s}, '\d{{4}}-(0[1-9]|1[0-2])') "
            rf"THEN strptime({s} || '-01', '%Y-%m-%d')::DATE END)")


def number(x: str, drop_commas: bool = True) -> str:
    s = strip(f"replace({x}, ',', '')" if drop_commas else x)
    pattern = DECIMAL_RE.lstrip("^").rstrip("$")
    return (f"(CASE WHEN regexp_full_match({s}, '{pattern}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def canonical_type(x: str) -> str:
    k = f"lower({strip(x)})"
    whens = " ".join(f"WHEN {k} = '{a}' THEN '{b}'" for a, b in TRANSACTION_TYPES.items())
    return f"(CASE {whens} END)"


def canonical_kyc(x: str) -> str:
    s = strip(x)
    states = ", ".join(f"'{v}'" for v in KYC_STATES)
    return f"(CASE WHEN {s} IN ({states}) THEN {s} ELSE '{KYC_DEFAULT}' END)"


def exact_mean(x: str, digits: int) -> str:
    """Half-up rounded mean of positive values via scaled integers (no float ties)."""
    s = f"sum(CAST(CAST({x} AS DECIMAL(30,8)) * 100000000 AS HUGEINT))"
    k = 10 ** (8 - digits)
    return f"(CAST((2 * {s} + count({x}) * {k}) // (2 * count({x}) * {k}) AS DOUBLE) / {10 ** digits})"


def exact_sum(x: str, digits: int) -> str:
    """Half-up rounded sum of positive values via scaled integers."""
    s = f"sum(CAST(CAST({x} AS DECIMAL(30,8)) * 100000000 AS HUGEINT))"
    k = 10 ** (8 - digits)
    return f"(CAST((2 * {s} + {k}) // (2 * {k}) AS DOUBLE) / {10 ** digits})"


def histogram(values_sql: str, bins: int) -> str:
    """Equal-width histogram over ``values_sql`` (a query with one column x), empty bins included."""
    w = f"((hi - lo) / {bins})"
    return f"""hv AS ({values_sql}),
hb AS (SELECT min(x) AS lo, max(x) AS hi FROM hv WHERE x IS NOT NULL),
he AS (SELECT range + 1 AS bin, lo + range * {w} AS low FROM range({bins}) CROSS JOIN hb),
hc AS (
  SELECT bin, count(*) AS c FROM (
    SELECT CASE WHEN hi = lo THEN 1 ELSE (SELECT max(he.bin) FROM he WHERE he.low <= x) END AS bin
    FROM hv, hb WHERE x IS NOT NULL) GROUP BY 1),
hist AS (
  SELECT CAST(g.range + 1 AS INT) AS bin, lo + g.range * {w} AS bin_start,
         CASE WHEN g.range + 1 = {bins} THEN hi ELSE lo + (g.range + 1) * {w} END AS bin_end,
         CAST(coalesce(hc.c, 0) AS BIGINT) AS count
  FROM range({bins}) g CROSS JOIN hb LEFT JOIN hc ON hc.bin = g.range + 1 WHERE hb.lo IS NOT NULL)"""
