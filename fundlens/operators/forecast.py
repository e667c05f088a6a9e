"""Fund prices 90 days ahead, with a range whose width is learned from the errors of earlier forecasts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundlens.session import work_root
from fundlens.sources.store import stage

HISTORY = 252  # prices that a forecast needs, and over which the swings are measured
COVERAGE = 0.9
FIRST_WIDTH = 1.645  # standard deviations on either side until enough errors are known
KNOWN_ERRORS = 200
STEP, WIDEST = 0.05, 10.0
UNIT = 1e11  # sums over recent prices are differences of running sums of whole numbers, which are exact


def _month_ends(shift: int) -> Column:
    """Array of the month ends that, ``shift`` days later, fall on the days for which a row's price is the latest."""
    first, last = F.date_sub("date", shift), F.date_sub("until", shift)
    months = F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("interval 1 month"))
    return F.filter(F.transform(months, F.last_day), lambda end: end.between(first, last))


def _recent_sum(value: Column, by_fund: WindowSpec) -> Column:
    """Sum over a fund's latest ``HISTORY`` rows, in one step a row however long that is."""
    total = F.coalesce(F.sum(F.round(value * UNIT).cast("long")).over(by_fund.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    before = F.coalesce(F.sum(F.round(value * UNIT).cast("long")).over(by_fund.rowsBetween(Window.unboundedPreceding, -HISTORY)), F.lit(0))
    return (total - before) / UNIT


def nav_forecast(nav: DataFrame, days: int = 90) -> DataFrame:
    """One row per fund and cutoff: each month end at least ``days`` before the latest date of all funds, and that date.

    The forecast carries on the fund's mean growth so far, less the more it may be chance. The range
    spans as many standard deviations of the fund's recent daily changes as would have held 90 % of all funds' errors that were known
    by the cutoff. Prices after a cutoff therefore never change its forecast; ``actual_nav`` is null where it isn't known yet.
    """
    by_fund = Window.partitionBy("amfi_code").orderBy("date")
    end = nav.agg(F.max("date").alias("end"))  # one row
    rows = nav.select("amfi_code", "date", "nav", F.log(F.col("nav") / F.lag("nav").over(by_fund)).alias("change"),
                      F.datediff("date", F.lag("date").over(by_fund)).alias("gap"), F.lead("date").over(by_fund).alias("next"),
                      F.row_number().over(by_fund).alias("n"))
    rows = rows.withColumn("swing", F.try_divide(_recent_sum(F.abs("change"), by_fund), _recent_sum(F.sqrt("gap"), by_fund)) * (days * math.pi / 2) ** 0.5)
    so_far = by_fund.rowsBetween(Window.unboundedPreceding, 0)
    quarters = F.sum("gap").over(so_far) / days
    rows = rows.withColumn("mean", F.sum("change").over(so_far) / quarters).withColumn(
        "growth", F.col("mean") * F.try_divide(F.col("mean") ** 2, F.col("mean") ** 2 + F.col("swing") ** 2 / quarters))
    rows = rows.crossJoin(F.broadcast(end)).withColumn("until", F.coalesce(F.date_sub("next", 1), "end"))
    # Few prices are the latest of a month end; only those are kept, so that the windows run once.
    rows = rows.withColumns({"ends": _month_ends(0), "later_ends": _month_ends(days)}).where("size(ends) + size(later_ends) > 0 or next is null")
    spark = nav.sparkSession
    rows = stage(spark, work_root(spark), rows.select(
        "amfi_code", "nav", "n", "next", "end", "swing", "growth", "ends", "later_ends"), "month-end-prices")
    early = F.col("cutoff") <= F.date_sub("end", days)
    last = rows.where(f"n >= {HISTORY}")
    asked = last.withColumn("cutoff", F.explode("ends")).where(early).select("amfi_code", "cutoff", "nav", "swing", "growth").union(
        last.where("next is null").select("amfi_code", F.col("end").alias("cutoff"), "nav", "swing", "growth")).withColumn(
            "forecast_nav", F.col("nav") * F.exp(F.coalesce("growth", F.lit(0.0)))).withColumnRenamed("nav", "last_nav")
    actual = rows.withColumn("cutoff", F.explode("later_ends")).where(early).select("amfi_code", "cutoff", F.col("nav").alias("actual_nav"))
    found = asked.join(actual, ["amfi_code", "cutoff"], "left")
    return found.join(F.broadcast(_widths(found, days)), "cutoff", "left").select(
        "amfi_code", "cutoff", "last_nav", "forecast_nav",
        *[(F.col("forecast_nav") * F.exp(sign * F.coalesce("width", F.lit(FIRST_WIDTH)) * F.col("swing"))).alias(name)
          for sign, name in ((-1, "low_nav"), (1, "high_nav"))], "actual_nav")


def _widths(found: DataFrame, days: int) -> DataFrame:
    """By cutoff the number of standard deviations that held ``COVERAGE`` of the errors known by then.

    Errors are counted by month and steps of ``STEP``, so what is compared is as small as the calendar, however many funds there are.
    """
    size = F.abs(F.log(F.col("actual_nav") / F.col("forecast_nav"))) / F.col("swing")
    counts = found.where("actual_nav is not null and swing > 0").groupBy(
        F.col("cutoff").alias("month"), F.least(F.ceil(size / STEP) * STEP, F.lit(WIDEST)).alias("width")).agg(F.count("*").alias("n"))
    known = found.select("cutoff").distinct().join(counts, F.date_add("month", days) <= F.col("cutoff")).groupBy("cutoff", "width").agg(
        F.sum("n").alias("n"))
    every = Window.partitionBy("cutoff")
    up_to = every.orderBy("width")
    return known.withColumns({"reached": F.sum("n").over(up_to), "total": F.sum("n").over(every)}).where(
        f"total >= {KNOWN_ERRORS} and reached >= {COVERAGE} * total").groupBy("cutoff").agg(F.min("width").alias("width"))
