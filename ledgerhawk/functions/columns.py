"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = col_(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or(c: str | Column, default: float = 0.0) -> Column:
    """The value if finite, else ``default`` (null, NaN and infinities)."""
    x = col_(c)
    return F.when(is_finite(x), x).otherwise(F.lit(default))


def finite_or_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(is_finite(x), x)


def clip(c: str | Column, lo: float | Column | None, hi: float | Column | None) -> Column:
    """Clip to [lo, hi]; callers make the value finite first."""
    x = col_(c)
    if lo is not None:
        x = F.greatest(x, lo if isinstance(lo, Column) else F.lit(float(lo)))
    if hi is not None:
        x = F.least(x, hi if isinstance(hi, Column) else F.lit(float(hi)))
    return x


def ratio(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def plain_decimal_regex() -> str:
    """A plain ASCII decimal number: optional sign, digits with at most one
    point, optional exponent."""
    return r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


WHITE_SPACE = " \t\n\x0b\f\r\u00a0"


def strip(c: str | Column) -> Column:
    """Text without white space at its ends."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def parse_plain_number(c: str | Column) -> Column:
    """Parse text as a plain ASCII decimal after trimming; null otherwise."""
    t = strip(c)
    return F.when(t.rlike(plain_decimal_regex()), t.try_cast("double"))


def normalise_type(c: str | Column) -> Column:
    """Trim, upper-case and turn '-' and ' ' into '_'."""
    return F.translate(F.upper(strip(c)), "- ", "__")


PAYMENT_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")


def utc_hour(ts: Column) -> Column:
    """UTC hour of a timestamp, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_dow_sunday0(ts: Column) -> Column:
    """UTC weekday with Sunday = 0 .. Saturday = 6 (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    return F.pmod(days + F.lit(4), F.lit(7)).cast("int")
