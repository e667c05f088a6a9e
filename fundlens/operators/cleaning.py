"""Cleaning and data-quality operators for landed NAV, transactions and scheme metrics.

NAV cleaning first reduces landed lines to one row per (fund, date) with a
partial aggregation, so repeated lines collapse before any shuffle; the
forward fill then runs as a window over those daily rows, whose number per
fund is bounded by the calendar. Only the per-row ``forward_fill`` view keeps
every line, as one spillable window per fund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import sqltext as _q
from fundlens.sources.tables import RAW_SCHEMAS
from fundlens.functions.columns import (KYC_STATES, canonical_kyc, canonical_type,
                                        strict_date, strip, to_number)

MAIN_NAV_FILE = "nav_history.csv"
PER_FUND_NAV_FILE_RE = r"^nav_history_(\d+)\.csv$"
# Valid range of a supplied expense ratio, in percent, and of a supplied return.
EXPENSE_RANGE = (0.1, 2.5)
RETURN_LIMIT = 100.0


# ---------------------------------------------------------------- NAV sources

def main_nav_lines(nav_raw: DataFrame) -> DataFrame:
    """Rows of the main NAV file that carry a fund code."""
    return nav_raw.filter((F.col("source_file") == MAIN_NAV_FILE) & F.col("amfi_code").isNotNull())


def read_nav_files(nav_raw: DataFrame) -> DataFrame:
    """Rows of the per-fund files ``nav_history_<code>.csv``, keyed by the code in the file name.

    Date and price stay raw text; the row's own amfi_code is ignored.
    """
    return (nav_raw.filter(F.col("source_file").rlike(PER_FUND_NAV_FILE_RE))
            .select("line_no",
                    F.regexp_extract("source_file", PER_FUND_NAV_FILE_RE, 1).alias("amfi_code"),
                    "date", "nav"))


def coerce_numeric(nav_raw: DataFrame) -> DataFrame:
    """Every NAV line's price as a number: commas removed, non-numeric text NULL."""
    return nav_raw.select("line_no", to_number("nav").alias("nav"))


def parse_nav_lines(lines: DataFrame) -> DataFrame:
    """Typed (line_no, amfi_code, date, nav) for lines whose date is valid."""
    return (lines.select("line_no", "amfi_code", strict_date("date").alias("date"),
                         to_number("nav").alias("nav"))
            .filter(F.col("date").isNotNull()))


def forward_fill(lines: DataFrame) -> DataFrame:
    """Fill a NULL price from the nearest earlier non-NULL line of the fund, per row.

    Order is (date, line_no) within a fund; no row is added or removed. Lines
    are hashed by fund and parsed after the shuffle; a fund's lines number about
    one per calendar day, and the running fill is one spillable window.
    Input: line_no, amfi_code, date and nav as text or typed; invalid dates dropped.
    """
    parsed = (lines.repartition("amfi_code")
              .select("line_no", "amfi_code", strict_date("date").alias("date"), to_number("nav").alias("nav"))
              .filter(F.col("date").isNotNull()))
    w = Window.partitionBy("amfi_code").orderBy("date", "line_no").rowsBetween(Window.unboundedPreceding, 0)
    return parsed.select("line_no", "amfi_code", "date", F.last("nav", ignorenulls=True).over(w).alias("nav"))


def dedupe_by_key(parsed: DataFrame, keep: str = "first") -> DataFrame:
    """One row per (amfi_code, date): the smallest line_no (``keep='first'``) or largest."""
    if keep == "first":
        aggs = [F.min("line_no").alias("line_no"), F.min_by("nav", "line_no").alias("nav")]
    else:
        aggs = [F.max("line_no").alias("line_no"), F.max_by("nav", "line_no").alias("nav")]
    return parsed.groupBy("amfi_code", "date").agg(*aggs).select("amfi_code", "date", "line_no", "nav")


def _by_fund_daily(lines: DataFrame, *aggs) -> DataFrame:
    """Lines parsed and reduced to one row per (fund, date).

    The reduction is a partial aggregation, so repeated lines (however many
    copies of one fund and date) collapse before the shuffle; the per-fund
    windows that follow then see at most one row per calendar day.
    """
    extra = [c for c in lines.columns if c not in ("line_no", "amfi_code", "date", "nav")]
    parsed = (lines.select("line_no", "amfi_code", strict_date("date").alias("date"),
                           to_number("nav").alias("nav"), *extra)
              .filter(F.col("date").isNotNull()))
    return parsed.groupBy("amfi_code", "date").agg(*aggs)


def _first_and_last_valid(prefix: str, cond=None) -> list:
    """First line (and its price, NULL or not) and last non-NULL price of a date, optionally of a subset."""
    line = F.col("line_no") if cond is None else F.when(cond, F.col("line_no"))
    valid = F.col("nav").isNotNull() if cond is None else cond & F.col("nav").isNotNull()
    return [F.min(line).alias(f"{prefix}_line"), F.min_by("nav", line).alias(f"{prefix}_first"),
            F.max_by("nav", F.when(valid, F.col("line_no"))).alias(f"{prefix}_last")]


def _kept(df: DataFrame) -> DataFrame:
    return df.filter(F.col("nav") > 0)


def clean_nav(lines: DataFrame) -> DataFrame:
    """Fill, keep first, keep positive, over one source's lines (line_no, amfi_code, date, nav).

    Dates and prices may be raw text or already typed. Per fund, rows are
    ordered by (date, line_no). The first row of a date keeps its price, or,
    when NULL, takes the last non-NULL price of the nearest earlier date. Rows
    whose result is not positive are dropped.
    Output: amfi_code, date, nav, line_no (of the kept row).
    """
    daily = _by_fund_daily(lines.select("line_no", "amfi_code", "date", "nav"), *_first_and_last_valid("d"))
    w = Window.partitionBy("amfi_code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.col("d_first"), F.last("d_last", ignorenulls=True).over(w))
    return _kept(daily.select("amfi_code", "date", filled.alias("nav"), F.col("d_line").alias("line_no")))


def clean_nav_history(nav_raw: DataFrame, with_line_no: bool = False) -> DataFrame:
    """Clean the main NAV file: valid dates, numeric prices, forward fill, first line, nav > 0."""
    out = clean_nav(main_nav_lines(nav_raw))
    return out if with_line_no else out.drop("line_no")


def nav_source_lines(nav_raw: DataFrame) -> DataFrame:
    """Main-file and per-fund-file lines from one scan, keyed by fund, with a ``per_fund`` flag.

    Dates and prices stay text here; they are parsed by the cleaner.
    """
    is_main = (F.col("source_file") == MAIN_NAV_FILE) & F.col("amfi_code").isNotNull()
    is_per_fund = F.col("source_file").rlike(PER_FUND_NAV_FILE_RE)
    code = F.when(is_main, F.col("amfi_code")).otherwise(
        F.regexp_extract("source_file", PER_FUND_NAV_FILE_RE, 1))
    return (nav_raw.filter(is_main | is_per_fund)
            .select("line_no", code.alias("amfi_code"), "date", "nav", (~is_main).alias("per_fund")))


def merge_nav_sources(nav_raw: DataFrame, with_line_no: bool = False) -> DataFrame:
    """One clean NAV series per fund from the main file and the per-fund files.

    Defined as: clean the main file; add the per-fund rows (dates validated,
    prices coerced) ahead of main rows on the same date; clean the union again.
    Both passes are evaluated together over one row per (fund, date):
    the main pass gives main(t), the first main line's price or the carry of
    the last non-NULL main price of earlier dates, kept when positive; in the
    union the last non-NULL price of a date is main(t) when kept, else the last
    non-NULL per-fund price; a date with per-fund rows takes its first per-fund
    price or, when NULL, the carry of that union value from earlier dates.
    """
    pf = F.col("per_fund")
    daily = _by_fund_daily(nav_source_lines(nav_raw), *_first_and_last_valid("m", ~pf),
                           *_first_and_last_valid("p", pf))
    before = Window.partitionBy("amfi_code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    main_value = F.when(F.col("m_line").isNotNull(), F.coalesce(
        F.col("m_first"), F.last("m_last", ignorenulls=True).over(before)))
    staged = daily.withColumn("_main", F.when(main_value > 0, main_value))
    staged = staged.withColumn("_union_last", F.coalesce(F.col("_main"), F.col("p_last")))
    per_fund_value = F.coalesce(F.col("p_first"), F.last("_union_last", ignorenulls=True).over(before))
    has_pf = F.col("p_line").isNotNull()
    out = _kept(staged.select("amfi_code", "date",
                              F.when(has_pf, per_fund_value).otherwise(F.col("_main")).alias("nav"),
                              F.when(has_pf, F.col("p_line")).otherwise(F.col("m_line")).alias("line_no")))
    return out if with_line_no else out.drop("line_no")


def nav_staleness_report(nav_raw: DataFrame, master: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per fund the last priced date and the longest run of days without a price up to ``as_of``.

    ``as_of`` defaults to the latest priced date of any fund. Only prices of a line's own count, not filled ones. Of
    equally long runs the earliest is given. Funds of the master that never had a price have NULLs.
    """
    priced = (nav_source_lines(nav_raw).select("amfi_code", strict_date("date").alias("date"), to_number("nav").alias("nav"))
              .where("date is not null and nav > 0").select("amfi_code", "date").distinct())
    if as_of is None:
        priced = priced.crossJoin(F.broadcast(priced.agg(F.max("date").alias("as_of"))))  # one row
    else:
        priced = priced.withColumn("as_of", F.lit(as_of).cast("date")).where("date <= as_of")
    following = F.lead("date").over(Window.partitionBy("amfi_code").orderBy("date"))
    gap = F.datediff(F.coalesce(following, F.date_add("as_of", 1)), "date") - 1
    runs = priced.withColumn("gap", gap).groupBy("amfi_code").agg(
        F.max("date").alias("last_priced_date"), F.max("as_of").alias("as_of"),
        F.min(F.struct((-F.col("gap")).alias("less"), F.date_add("date", 1).alias("start"))).alias("longest"))
    return master.select("amfi_code").where("amfi_code is not null").distinct().join(runs, "amfi_code", "full").select(
        "amfi_code", "last_priced_date", F.datediff("as_of", "last_priced_date").alias("days_since_price"),
        (-F.col("longest.less")).alias("longest_gap_days"),
        F.when(F.col("longest.less") < 0, F.col("longest.start")).alias("gap_start"))


# ---------------------------------------------------------------- transactions

def coerce_dates(txn_raw: DataFrame) -> DataFrame:
    """(line_no, transaction_date) for rows whose date text is a valid date."""
    return (txn_raw.select("line_no", strict_date("transaction_date").alias("transaction_date"))
            .filter(F.col("transaction_date").isNotNull()))


def normalize_enum(txn_raw: DataFrame) -> DataFrame:
    """Canonical transaction type (invalid rows dropped) and KYC status (invalid -> Pending)."""
    return (txn_raw.select("line_no", canonical_type("transaction_type").alias("transaction_type"),
                           canonical_kyc("kyc_status").alias("kyc_status"))
            .filter(F.col("transaction_type").isNotNull()))


TRANSACTION_COLUMNS = ["line_no", "investor_id", "transaction_date", "amfi_code", "transaction_type",
                       "amount_inr", "state", "city", "city_tier", "age_group", "gender",
                       "annual_income_lakh", "payment_mode", "kyc_status"]


def clean_transactions(txn_raw: DataFrame) -> DataFrame:
    """Rows with a valid type, a positive amount and a valid date; KYC defaulted; no dedup."""
    return (txn_raw
            .withColumns({"transaction_type": canonical_type("transaction_type"),
                          "transaction_date": strict_date("transaction_date"),
                          "kyc_status": canonical_kyc("kyc_status")})
            .filter(F.col("transaction_type").isNotNull() & (F.col("amount_inr") > 0)
                    & F.col("transaction_date").isNotNull())
            .select(*TRANSACTION_COLUMNS))


# ---------------------------------------------------------------- scheme metrics

PERFORMANCE_TEXT_NUMBERS = ["return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "expense_ratio_pct"]


def clean_scheme_performance(perf_raw: DataFrame) -> DataFrame:
    """Numeric returns and expense ratio plus anomaly flags; nothing is dropped."""
    df = perf_raw.withColumns({c: to_number(c, drop_commas=False) for c in PERFORMANCE_TEXT_NUMBERS})
    rets = [F.col(c) for c in PERFORMANCE_TEXT_NUMBERS[:3]]
    missing = rets[0].isNull() | rets[1].isNull() | rets[2].isNull()
    extreme = F.lit(False)
    for r in rets:
        extreme = extreme | F.coalesce(F.abs(r) > RETURN_LIMIT, F.lit(False))
    exp = F.col("expense_ratio_pct")
    out_of_range = exp.isNotNull() & ((exp < EXPENSE_RANGE[0]) | (exp > EXPENSE_RANGE[1]))
    return df.withColumns({"return_missing": missing, "return_extreme": extreme,
                           "expense_out_of_range": out_of_range})


# ---------------------------------------------------------------- quality reports

def _first_failed(rules: list[tuple[str, object]]):
    expr = None
    for name, failed in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def cleaning_audit(nav_raw: DataFrame, txn_raw: DataFrame, perf_raw: DataFrame) -> DataFrame:
    """Rows hit by each cleaning rule, counted under the first rule a row fails.

    One row per (dataset, rule) with zero counts included; for scheme metrics
    rows are counted per flag, and the expense range is reported as values.
    """
    # Main-file counts per rule from one row per (fund, date): repeated lines collapse
    # in partial aggregations, and the fill carry is a window over those daily rows.
    lines = main_nav_lines(nav_raw).select("line_no", "amfi_code", strict_date("date").alias("date"),
                                           to_number("nav").alias("nav"))
    bad_dates = lines.agg(F.count_if(F.col("date").isNull()).alias("bad_date"))
    valid = lines.filter(F.col("date").isNotNull())
    nonnull_line = F.when(F.col("nav").isNotNull(), F.col("line_no"))
    day = valid.groupBy("amfi_code", "date").agg(
        F.count("*").alias("cnt"), F.min_by("nav", "line_no").alias("first_nav"),
        F.min(nonnull_line).alias("first_nonnull"), F.max_by("nav", nonnull_line).alias("last_valid"))
    leading = (valid.join(day.select("amfi_code", "date", "first_nonnull"), ["amfi_code", "date"])
               .groupBy("amfi_code", "date")
               .agg(F.count_if(F.col("first_nonnull").isNull() | (F.col("line_no") < F.col("first_nonnull")))
                    .alias("lead")))
    before = Window.partitionBy("amfi_code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = (day.join(leading, ["amfi_code", "date"])
            .withColumn("_earlier", F.max(F.col("first_nonnull").isNotNull().cast("int")).over(before))
            .withColumn("_carry", F.last("last_valid", ignorenulls=True).over(before)))
    unfilled = F.when(F.coalesce(F.col("_earlier"), F.lit(0)) == 1, F.lit(0)).otherwise(F.col("lead"))
    first_ok = unfilled == 0
    nav_counts = days.agg(
        F.sum(unfilled).alias("unfilled_nav"),
        F.sum(F.col("cnt") - unfilled - F.when(first_ok, 1).otherwise(0)).alias("duplicate"),
        F.count_if(first_ok & (F.coalesce(F.col("first_nav"), F.col("_carry")) <= 0)).alias("nav_not_positive"))
    nav_rules = ["bad_date", "unfilled_nav", "duplicate", "nav_not_positive"]

    ctype = canonical_type("transaction_type")
    txn_tagged = txn_raw.select(_first_failed([
        ("bad_type", ctype.isNull()),
        ("bad_amount", F.coalesce(F.col("amount_inr") <= 0, F.lit(True))),
        ("bad_date", strict_date("transaction_date").isNull()),
        ("kyc_defaulted", ~F.coalesce(strip("kyc_status").isin(KYC_STATES), F.lit(False)))]).alias("rule"))
    txn_rules = ["bad_type", "bad_amount", "bad_date", "kyc_defaulted"]

    def rule_counts(tagged: DataFrame, dataset: str, rules: list[str]) -> DataFrame:
        agg = tagged.agg(*[F.count_if(F.col("rule") == r).alias(r) for r in rules])
        return agg.select(F.lit(dataset).alias("dataset"), F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows")) for r in rules])).alias("x")
        ).select("dataset", "x.rule", "x.rows", F.lit(None).cast("double").alias("value"))

    perf = clean_scheme_performance(perf_raw).agg(
        F.count_if("return_missing").alias("return_missing"),
        F.count_if("return_extreme").alias("return_extreme"),
        F.count_if("expense_out_of_range").alias("expense_out_of_range"),
        F.min("expense_ratio_pct").alias("expense_min"),
        F.max("expense_ratio_pct").alias("expense_max"))
    perf_rows = perf.select(F.lit("performance").alias("dataset"), F.explode(F.array(
        *[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows"),
                   F.lit(None).cast("double").alias("value"))
          for r in ["return_missing", "return_extreme", "expense_out_of_range"]],
        *[F.struct(F.lit(r).alias("rule"), F.lit(None).cast("long").alias("rows"),
                   F.col(r).alias("value")) for r in ["expense_min", "expense_max"]])).alias("x")
    ).select("dataset", "x.rule", "x.rows", "x.value")
    nav_rows = bad_dates.crossJoin(nav_counts).select(F.lit("nav").alias("dataset"), F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("rows"))
        for r in nav_rules])).alias("x")).select("dataset", "x.rule", "x.rows", F.lit(None).cast("double").alias("value"))
    return (nav_rows
            .unionByName(rule_counts(txn_tagged, "transactions", txn_rules))
            .unionByName(perf_rows))


def check_constraints(master: DataFrame, nav_clean: DataFrame, txn_clean: DataFrame,
                      perf_clean: DataFrame) -> DataFrame:
    """Violations of the warehouse's key, not-null, positivity and fund-reference rules."""
    codes = master.select("amfi_code").filter(F.col("amfi_code").isNotNull()).distinct()
    known = codes.withColumn("_known", F.lit(True))

    def orphans(df: DataFrame) -> DataFrame:
        """Rows whose code is NULL or absent from the master."""
        j = df.select("amfi_code").join(known, "amfi_code", "left")
        bad = F.col("_known").isNull()
        return j.agg(F.count_if(bad).cast("long").alias("v"))

    m = master.agg(F.count_if(F.col("amfi_code").isNull()).alias("nulls"),
                   F.count_if(F.col("amfi_code").isNotNull()).alias("nonnull"),
                   F.count_distinct("amfi_code").alias("distinct"))
    pieces = [
        m.select(F.lit("fund_code_not_null").alias("constraint_name"), F.col("nulls").cast("long").alias("violations")),
        m.select(F.lit("fund_code_unique"), (F.col("nonnull") - F.col("distinct")).cast("long")),
        orphans(nav_clean).select(F.lit("nav_fund_ref"), "v"),
        nav_clean.agg(F.count_if(F.coalesce(F.col("nav") <= 0, F.lit(True))).cast("long")).select(
            F.lit("nav_positive"), "*"),
        orphans(txn_clean).select(F.lit("txn_fund_ref"), "v"),
        txn_clean.agg(F.count_if(F.coalesce(F.col("amount_inr") <= 0, F.lit(True))).cast("long")).select(
            F.lit("amount_positive"), "*"),
        orphans(perf_clean).select(F.lit("perf_fund_ref"), "v"),
        perf_clean.agg((F.count("*") - F.count_distinct("amfi_code")).cast("long")).select(
            F.lit("perf_fund_unique"), "*"),
    ]
    out = pieces[0]
    for p in pieces[1:]:
        out = out.union(p)
    return out.toDF("constraint_name", "violations")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: type, NULL (or NaN) count, infinity count; with row and repeated-row counts.

    Rows are told apart by 128 bits of hashes of all their columns, so that counting keeps no whole rows in memory; that two
    different rows of a billion share them has a chance below 1e-20.
    """
    fields = df.schema.fields
    floating = {f.name for f in fields if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        is_null = c.isNull() | F.isnan(c) if f.name in floating else c.isNull()
        aggs.append(F.count_if(is_null).alias(f"n{i}"))
        if f.name in floating:
            aggs.append(F.count_if(F.abs(c) == F.lit(float("inf"))).alias(f"i{i}"))
    stats = df.agg(*aggs)
    columns = [F.col(f"`{f.name}`") for f in fields]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])  # a hash passes over nulls
    marks = df.select(F.xxhash64(nulls, *columns).alias("first_hash"), F.xxhash64(*columns[::-1], nulls, F.lit("b")).alias("second_hash"))
    distinct_rows = marks.distinct().agg(F.count("*").alias("_distinct"))
    per_col = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"n{i}").cast("long").alias("null_count"),
                        (F.col(f"i{i}") if f.name in floating else F.lit(None)).cast("long").alias("inf_count"))
               for i, f in enumerate(fields)]
    return (stats.crossJoin(distinct_rows)
            .select(F.explode(F.array(*per_col)).alias("c"), "_rows", "_distinct")
            .select("c.column_name", "c.data_type", F.col("_rows").cast("long").alias("row_count"),
                    "c.null_count", "c.inf_count",
                    (F.col("_rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"),
                    (F.col("_rows") == 0).alias("is_empty")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same rules stated row by row over the raw tables, used to check the jobs.

MAIN_NAV_SQL_CTES = f"""
main_lines AS (
  SELECT line_no, amfi_code, {_q.strict_date('date')} AS d, {_q.number('nav')} AS nav
  FROM nav_history WHERE source_file = '{MAIN_NAV_FILE}' AND amfi_code IS NOT NULL),
main_valid AS (SELECT * FROM main_lines WHERE d IS NOT NULL),
main_filled AS (
  SELECT line_no, amfi_code, d, last_value(nav IGNORE NULLS) OVER (
    PARTITION BY amfi_code ORDER BY d, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav
  FROM main_valid),
main_clean AS (
  SELECT amfi_code, d, nav, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY amfi_code, d ORDER BY line_no) AS rn FROM main_filled)
  WHERE rn = 1 AND nav > 0)"""

NAV_SQL_CTES = MAIN_NAV_SQL_CTES + rf""",
per_fund AS (
  SELECT line_no, regexp_extract(source_file, '^nav_history_(\d+)\.csv$', 1) AS amfi_code,
         {_q.strict_date('date')} AS d, {_q.number('nav')} AS nav
  FROM nav_history WHERE regexp_full_match(source_file, 'nav_history_\d+\.csv')),
nav_union AS (
  SELECT amfi_code, d, nav, line_no, 1 AS prio FROM main_clean
  UNION ALL SELECT amfi_code, d, nav, line_no, 0 AS prio FROM per_fund WHERE d IS NOT NULL),
nav_union_filled AS (
  SELECT amfi_code, d, line_no, prio, last_value(nav IGNORE NULLS) OVER (
    PARTITION BY amfi_code ORDER BY d, prio, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav
  FROM nav_union),
merged AS (
  SELECT amfi_code, d, nav, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY amfi_code, d ORDER BY prio, line_no) AS rn FROM nav_union_filled)
  WHERE rn = 1 AND nav > 0)"""

TXN_SQL_CTE = f"""
clean_txn AS (
  SELECT * FROM (
    SELECT line_no, investor_id, {_q.strict_date('transaction_date')} AS transaction_date, amfi_code,
           {_q.canonical_type('transaction_type')} AS transaction_type, amount_inr, state, city, city_tier,
           age_group, gender, annual_income_lakh, payment_mode, {_q.canonical_kyc('kyc_status')} AS kyc_status
    FROM investor_transactions)
  WHERE transaction_type IS NOT NULL AND amount_inr > 0 AND transaction_date IS NOT NULL)"""

PERF_SQL_CTE = f"""
perf_num AS (
  SELECT amfi_code, scheme_name, fund_house, category, plan,
         {_q.number('return_1yr_pct', False)} AS return_1yr_pct, {_q.number('return_3yr_pct', False)} AS return_3yr_pct,
         {_q.number('return_5yr_pct', False)} AS return_5yr_pct, benchmark_3yr_pct, alpha, beta, sharpe_ratio,
         sortino_ratio, std_dev_ann_pct, max_drawdown_pct, aum_crore,
         {_q.number('expense_ratio_pct', False)} AS expense_ratio_pct, morningstar_rating, risk_grade
  FROM scheme_performance),
clean_perf AS (
  SELECT *, (return_1yr_pct IS NULL OR return_3yr_pct IS NULL OR return_5yr_pct IS NULL) AS return_missing,
         coalesce(abs(return_1yr_pct) > {RETURN_LIMIT}, false) OR coalesce(abs(return_3yr_pct) > {RETURN_LIMIT}, false)
           OR coalesce(abs(return_5yr_pct) > {RETURN_LIMIT}, false) AS return_extreme,
         (expense_ratio_pct IS NOT NULL AND (expense_ratio_pct < {EXPENSE_RANGE[0]} OR expense_ratio_pct > {EXPENSE_RANGE[1]}))
           AS expense_out_of_range
  FROM perf_num)"""

READ_NAV_FILES_SQL = r"""
SELECT line_no, regexp_extract(source_file, '^nav_history_(\d+)\.csv$', 1) AS amfi_code, date, nav
FROM nav_history WHERE regexp_full_match(source_file, 'nav_history_\d+\.csv')"""

COERCE_NUMERIC_SQL = f"SELECT line_no, {_q.number('nav')} AS nav FROM nav_history"

COERCE_DATES_SQL = f"""
SELECT line_no, transaction_date FROM (
  SELECT line_no, {_q.strict_date('transaction_date')} AS transaction_date FROM investor_transactions)
WHERE transaction_date IS NOT NULL"""

NORMALIZE_ENUM_SQL = f"""
SELECT line_no, transaction_type, kyc_status FROM (
  SELECT line_no, {_q.canonical_type('transaction_type')} AS transaction_type,
         {_q.canonical_kyc('kyc_status')} AS kyc_status FROM investor_transactions)
WHERE transaction_type IS NOT NULL"""

FORWARD_FILL_SQL = f"WITH {MAIN_NAV_SQL_CTES}\nSELECT line_no, amfi_code, d AS date, nav FROM main_filled"

DEDUPE_BY_KEY_SQL = f"""WITH {MAIN_NAV_SQL_CTES}
SELECT amfi_code, d AS date, line_no, nav FROM (
  SELECT *, row_number() OVER (PARTITION BY amfi_code, d ORDER BY line_no) AS rn FROM main_valid) WHERE rn = 1"""

CLEAN_NAV_HISTORY_SQL = f"WITH {MAIN_NAV_SQL_CTES}\nSELECT amfi_code, d AS date, nav FROM main_clean"

MERGE_NAV_SOURCES_SQL = f"WITH {NAV_SQL_CTES}\nSELECT amfi_code, d AS date, nav FROM merged"

CLEAN_TRANSACTIONS_SQL = f"WITH {TXN_SQL_CTE}\nSELECT * FROM clean_txn"

CLEAN_SCHEME_PERFORMANCE_SQL = f"WITH {PERF_SQL_CTE}\nSELECT * FROM clean_perf"

CHECK_CONSTRAINTS_SQL = f"""WITH {NAV_SQL_CTES}, {TXN_SQL_CTE}, {PERF_SQL_CTE},
codes AS (SELECT DISTINCT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL)
SELECT 'fund_code_not_null' AS constraint_name, count(*) FILTER (WHERE amfi_code IS NULL)::BIGINT AS violations
  FROM fund_master
UNION ALL SELECT 'fund_code_unique', (count(amfi_code) - count(DISTINCT amfi_code))::BIGINT FROM fund_master
UNION ALL SELECT 'nav_fund_ref', count(*)::BIGINT FROM merged WHERE amfi_code NOT IN (SELECT amfi_code FROM codes)
UNION ALL SELECT 'nav_positive', count(*) FILTER (WHERE nav IS NULL OR nav <= 0)::BIGINT FROM merged
UNION ALL SELECT 'txn_fund_ref', count(*)::BIGINT FROM clean_txn
  WHERE amfi_code IS NULL OR amfi_code NOT IN (SELECT amfi_code FROM codes)
UNION ALL SELECT 'amount_positive', count(*) FILTER (WHERE amount_inr IS NULL OR amount_inr <= 0)::BIGINT FROM clean_txn
UNION ALL SELECT 'perf_fund_ref', count(*)::BIGINT FROM clean_perf WHERE amfi_code NOT IN (SELECT amfi_code FROM codes)
UNION ALL SELECT 'perf_fund_unique', (count(*) - count(DISTINCT amfi_code))::BIGINT FROM clean_perf"""

CLEANING_AUDIT_SQL = f"""WITH {MAIN_NAV_SQL_CTES}, {PERF_SQL_CTE},
nav_tags AS (
  SELECT CASE WHEN l.d IS NULL THEN 'bad_date' WHEN f.nav IS NULL THEN 'unfilled_nav'
              WHEN f.rn <> 1 THEN 'duplicate' WHEN f.nav <= 0 THEN 'nav_not_positive' END AS rule
  FROM main_lines l LEFT JOIN (
    SELECT line_no, nav, row_number() OVER (PARTITION BY amfi_code, d ORDER BY line_no) AS rn FROM main_filled) f
  USING (line_no)),
txn_tags AS (
  SELECT CASE WHEN {_q.canonical_type('transaction_type')} IS NULL THEN 'bad_type'
              WHEN coalesce(amount_inr <= 0, true) THEN 'bad_amount'
              WHEN {_q.strict_date('transaction_date')} IS NULL THEN 'bad_date'
              WHEN coalesce({_q.strip('kyc_status')} NOT IN ('Verified', 'Pending', 'Rejected'), true)
              THEN 'kyc_defaulted' END AS rule
  FROM investor_transactions),
rules(dataset, rule) AS (VALUES ('nav', 'bad_date'), ('nav', 'unfilled_nav'), ('nav', 'duplicate'),
  ('nav', 'nav_not_positive'), ('transactions', 'bad_type'), ('transactions', 'bad_amount'),
  ('transactions', 'bad_date'), ('transactions', 'kyc_defaulted'))
SELECT r.dataset, r.rule,
       CAST(CASE WHEN r.dataset = 'nav' THEN (SELECT count(*) FROM nav_tags t WHERE t.rule = r.rule)
                 ELSE (SELECT count(*) FROM txn_tags t WHERE t.rule = r.rule) END AS BIGINT) AS rows,
       CAST(NULL AS DOUBLE) AS value
FROM rules r
UNION ALL SELECT 'performance', 'return_missing', count(*) FILTER (WHERE return_missing)::BIGINT, NULL FROM clean_perf
UNION ALL SELECT 'performance', 'return_extreme', count(*) FILTER (WHERE return_extreme)::BIGINT, NULL FROM clean_perf
UNION ALL SELECT 'performance', 'expense_out_of_range', count(*) FILTER (WHERE expense_out_of_range)::BIGINT, NULL
  FROM clean_perf
UNION ALL SELECT 'performance', 'expense_min', NULL, min(expense_ratio_pct) FROM clean_perf
UNION ALL SELECT 'performance', 'expense_max', NULL, max(expense_ratio_pct) FROM clean_perf"""


def _profile_sql(table: str) -> str:
    fields = RAW_SCHEMAS[table].fields
    parts = []
    for f in fields:
        c = f'"{f.name}"'
        floating = f.dataType.typeName() in ("double", "float")
        nulls = f"{c} IS NULL OR isnan({c})" if floating else f"{c} IS NULL"
        inf = f"count(*) FILTER (WHERE isinf({c}))::BIGINT" if floating else "NULL::BIGINT"
        parts.append(f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                     f"count(*)::BIGINT AS row_count, count(*) FILTER (WHERE {nulls})::BIGINT AS null_count, "
                     f"{inf} AS inf_count, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))"
                     f"::BIGINT AS duplicate_rows, count(*) = 0 AS is_empty FROM {table}")
    return "\nUNION ALL ".join(parts)


PROFILE_TABLE_SQL = _profile_sql("investor_transactions")

NAV_STALENESS_REPORT_SQL = f"""WITH {NAV_SQL_CTES},
priced AS (SELECT DISTINCT amfi_code, d FROM (
  SELECT amfi_code, d, nav FROM main_lines UNION ALL SELECT amfi_code, d, nav FROM per_fund)
  WHERE d IS NOT NULL AND nav > 0),
latest AS (SELECT max(d) AS as_of FROM priced),
gaps AS (
  SELECT amfi_code, d, as_of, CAST(coalesce(lead(d) OVER (PARTITION BY amfi_code ORDER BY d), as_of + 1) - d AS INT) - 1 AS gap
  FROM priced, latest),
longest AS (SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY gap DESC, d) AS k,
                   max(d) OVER (PARTITION BY amfi_code) AS last_d FROM gaps),
codes AS (SELECT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL UNION SELECT amfi_code FROM priced)
SELECT c.amfi_code, last_d AS last_priced_date, CAST(as_of - last_d AS INT) AS days_since_price, gap AS longest_gap_days,
       CASE WHEN gap > 0 THEN d + 1 END AS gap_start
FROM codes c LEFT JOIN (SELECT * FROM longest WHERE k = 1) l ON l.amfi_code = c.amfi_code"""
