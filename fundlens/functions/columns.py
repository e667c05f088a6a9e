"""Column expressions shared by the cleaners: strict dates, numeric text, enums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order.
ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
DAY_FIRST_DATE_RE = r"^\d{2}-\d{2}-\d{4}$"
MONTH_RE = r"^\d{4}-(0[1-9]|1[0-2])$"
# A plain decimal number with an optional exponent.
DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Canonical transaction types, keyed by their lower-case spelling.
TRANSACTION_TYPES = {"sip": "SIP", "lumpsum": "Lumpsum", "redemption": "Redemption"}
# Valid KYC states (case-sensitive); anything else becomes the default.
KYC_STATES = ["Verified", "Pending", "Rejected"]
KYC_DEFAULT = "Pending"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around values: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"
# Characters a plain decimal number with an exponent may contain.
DECIMAL_CHARS = "0123456789.+-eE"


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def _shaped(s: Column, *dashes: int) -> Column:
    """Ten characters, dashes at the given positions and digits everywhere else."""
    out = (F.length(s) == 10) & (F.translate(s, "0123456789", "") == "--")
    for p in dashes:
        out = out & (F.substring(s, p, 1) == "-")
    return out


def strict_date(c: str | Column) -> Column:
    """Text that is exactly yyyy-MM-dd or dd-MM-yyyy and names a real day, else NULL.

    The layout is chosen by cheap shape checks, so the date parser only sees
    text of the right form (a failed parse costs far more than a check).
    """
    s = col(c)
    return (F.when(_shaped(s, 5, 8), F.try_to_date(s, "yyyy-MM-dd"))
            .when(_shaped(s, 3, 6), F.try_to_date(s, "dd-MM-yyyy")))


def day_first_date(c: str | Column) -> Column:
    """Text that is exactly dd-MM-yyyy naming a real day, else NULL."""
    s = col(c)
    return F.when(_shaped(s, 3, 6), F.try_to_date(s, "dd-MM-yyyy"))


def month_start(c: str | Column) -> Column:
    """First day of the month named by yyyy-MM text (white space trimmed), else NULL."""
    s = strip(c)
    return F.when(s.rlike(MONTH_RE), F.try_to_date(s, "yyyy-MM"))


def to_number(c: str | Column, drop_commas: bool = True) -> Column:
    """Decimal text to double; anything non-numeric or non-finite gives NULL.

    A cheap character check rejects words (N.A., nan, Infinity) before the
    exact pattern check, so most rows never reach the regular expression.
    """
    s = col(c)
    if drop_commas:
        s = F.replace(s, F.lit(","), F.lit(""))
    s = strip(s)
    plain = F.translate(s, DECIMAL_CHARS, "") == ""
    v = F.when(plain & s.rlike(DECIMAL_RE), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def canonical_type(c: str | Column) -> Column:
    """Stripped, case-folded transaction type mapped to its canonical spelling, else NULL."""
    k = F.lower(strip(c))
    out = None
    for key, value in TRANSACTION_TYPES.items():
        out = F.when(k == key, F.lit(value)) if out is None else out.when(k == key, F.lit(value))
    return out


def canonical_kyc(c: str | Column) -> Column:
    """Stripped KYC status if exactly one of the valid states, else the default."""
    s = strip(c)
    return F.when(s.isin(KYC_STATES), s).otherwise(F.lit(KYC_DEFAULT))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Spark's ``round`` rounds half away from zero, as SQL reports do."""
    return F.round(col(c), digits)


def exact_mean(c: str | Column, digits: int) -> Column:
    """Mean rounded half-up to ``digits``, computed in decimal so ties round the same everywhere."""
    return F.round(F.avg(col(c).cast("decimal(30,8)")), digits).cast("double")


def exact_sum(c: str | Column, digits: int) -> Column:
    """Sum rounded half-up to ``digits``, computed in decimal."""
    return F.round(F.sum(col(c).cast("decimal(30,8)")), digits).cast("double")
