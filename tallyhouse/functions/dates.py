"""Date predicates and strict date parsing."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def in_year(date_col: Column, year: int) -> Column:
    """Match dates in a year. Unlike ``year(date_col) = n``, a range is pushed down to Parquet."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def is_weekend(date_col: Column) -> Column:
    """Match Saturdays and Sundays."""
    return F.weekday(date_col) >= DAY_NAMES.index("saturday")


def day_name(date_col: Column) -> Column:
    """Return the lowercase English weekday name, right-padded to the length of the longest name."""
    width = max(map(len, DAY_NAMES))
    return F.get(F.lit([name.ljust(width) for name in DAY_NAMES]), F.weekday(date_col))


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format (year 1 or later), returning null if invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
