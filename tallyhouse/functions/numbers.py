"""Exact decimal arithmetic and strict number parsing. Ties round away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"


def scale_price(price: Column, factor: Column | Decimal) -> Column:
    """Multiply a price by a decimal factor, rounding to cents; null on ``MONEY_TYPE`` overflow."""
    return (price * factor).try_cast(MONEY_TYPE)


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to two decimal places, or null if ``count`` is 0.

    Integer division avoids double rounding: a decimal quotient is already rounded once, and
    rounding it again can be off by 0.01.
    """
    total = total.cast("decimal(30,2)")
    count = count.cast("decimal(20,0)")
    hundredths = F.call_function("div", F.abs(total) * 200 + count, count * 2)
    signed_hundredths = F.when(total < 0, -hundredths).otherwise(hundredths)
    return F.when(count > 0, signed_hundredths * Decimal("0.01"))


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, to two decimals; null if ``total`` is 0."""
    return rounded_ratio(count * 100, total).cast("decimal(5,2)")


def mean(value: Column | str) -> Column:
    """Aggregate to the mean as a double. An exact sum keeps the result independent of row order."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def fell_by_more_than(before: Column, after: Column, fraction: Decimal) -> Column:
    """Match ``(before - after) / before > fraction`` exactly. A zero baseline never matches."""
    threshold = before * (1 - fraction)
    return ((before > 0) & (after < threshold)) | ((before < 0) & (after > threshold))


def is_plain_number(text: Column) -> Column:
    """Match digits with an optional leading minus sign and an optional fractional part."""
    return text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")


def parse_decimal(text: Column, decimal_type: str = MONEY_TYPE) -> Column:
    """Parse a plain number, rounding to ``decimal_type``; null on invalid input or overflow."""
    return F.when(is_plain_number(text), text.try_cast(decimal_type))


def extract_leading_integer(text: Column) -> Column:
    """Parse the leading digits, after any spaces, as an int; null unless there are 1 to 9."""
    return F.regexp_extract(text, r"\A *([0-9]{1,9})(?![0-9])", 1).try_cast("int")
