"""Scalar column functions used at the edge of every job.

Raw logs arrive as text. These helpers turn that text into typed values with
built-in Spark expressions only, so they stay inside whole-stage codegen, and
they return NULL for anything malformed instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Day 0 of the day numbering used by look-back keys.
EPOCH = "2000-01-01"

# What is trimmed from both ends of a value.
WHITE_SPACE = " \t\n\x0b\f\r"

# A calendar day written as yyyy-MM-dd with a four-digit year.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A decimal number: optional minus sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# The same, or with an exponent, a plus sign or nothing on one side of the point. Casts alone also take NaN, 1d or 0x1p3.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Decimal text that converts to whole cents exactly through a double:
# at most two fraction digits and few enough integer digits.
CENTS_PATTERN = r"^-?[0-9]{1,12}(\.[0-9]{1,2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text as a DATE; NULL unless it is a real day."""
    t = F.btrim(_col(text), F.lit(WHITE_SPACE))
    return F.when(t.rlike(DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def day_number(day: Column | str) -> Column:
    """Days from 2000-01-01 to a DATE column (2013-01-01 is 4749)."""
    return F.datediff(_col(day), F.lit(EPOCH).cast("date"))


def text_day_number(text: Column | str) -> Column:
    """Day number of date text, NULL when the text is not a valid day."""
    return day_number(parse_day(text))


def week_number(day: Column | str) -> Column:
    """Whole weeks since 2000-01-01: floor(day number / 7)."""
    return F.floor(day_number(day) / F.lit(7)).cast("int")


def text_week_number(text: Column | str) -> Column:
    """Week number of date text, NULL when the text is not a valid day."""
    return week_number(parse_day(text))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / F.lit(86400)).cast("int"))


def parse_decimal(text: Column | str) -> Column:
    """Trimmed decimal text as a DOUBLE; NULL for anything that is not a number."""
    t = F.btrim(_col(text), F.lit(WHITE_SPACE))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_number(text: Column | str) -> Column:
    """Trimmed number text, exponents allowed, as a DOUBLE; NULL for anything else and for infinite values."""
    t = F.btrim(_col(text), F.lit(WHITE_SPACE))
    return finite(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def finite(number: Column) -> Column:
    """A DOUBLE, or NULL where it is infinite or not a number."""
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def cents_and_fine(text: Column | str) -> tuple[Column, Column]:
    """Split decimal text into whole cents (BIGINT) and the rest below a cent (DOUBLE).

    Sums of money must not depend on row order. Summing the cents as integers
    is exact, and the part below a cent is non-zero only for the rare values
    printed with more than two fraction digits, so summing it as a double adds
    an error far below the last digit. Amounts of a trillion or more are held
    in the second part whole, as their cents could overflow a BIGINT sum. Both
    parts are NULL when the text is not a number.
    """
    t = F.btrim(_col(text), F.lit(WHITE_SPACE))
    numeric = t.rlike(DECIMAL_PATTERN)
    short = t.rlike(CENTS_PATTERN)
    sign = F.when(t.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(t, "^-", "")
    whole = F.substring_index(digits, ".", 1)
    frac = F.when(digits.contains("."), F.substring_index(digits, ".", -1)).otherwise(F.lit(""))
    large = F.length(whole) > 12
    long_cents = F.try_add(
        F.try_multiply(whole.try_cast("long"), F.lit(100).cast("long")),
        F.rpad(F.substring(frac, 1, 2), 2, "0").try_cast("long"),
    )
    cents = F.when(short, F.round(t.cast("double") * 100).cast("long")).when(numeric & large, F.lit(0).cast("long")).when(numeric, long_cents * sign)
    below = F.when(F.length(frac) > 2, F.concat(F.lit("0.00"), F.substring(frac, 3, 1 << 20)).cast("double"))
    fine = F.when(short, F.lit(0.0)).when(numeric & large, t.cast("double")).when(numeric, F.coalesce(below, F.lit(0.0)) * sign)
    return cents, fine


def split_cents(value: Column) -> tuple[Column, Column]:
    """The parts of :func:`cents_and_fine` for a DOUBLE."""
    cents = F.when(F.abs(value) < 1e12, F.round(value * 100).cast("long")).when(value.isNotNull(), F.lit(0).cast("long"))
    return cents, value - cents / F.lit(100.0)


def combine_cents(cents_sum: Column, fine_sum: Column) -> Column:
    """The DOUBLE value of summed cents and summed sub-cent parts."""
    return cents_sum.cast("double") / F.lit(100.0) + F.coalesce(fine_sum, F.lit(0.0))


def to_numeric(c: Column | str, dtype: DataType) -> Column:
    """A numeric view of a column: text is read as a decimal number, numbers pass."""
    col = _col(c)
    if isinstance(dtype, StringType):
        return parse_decimal(col)
    if isinstance(dtype, NumericType):
        return col
    return col.try_cast("double")
