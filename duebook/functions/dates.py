"""Date expressions that return null for an invalid date instead of raising an error or rolling over.

Arguments are column names or Spark SQL expressions. Results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, expr


def date_from_parts(year: str, month: str, day: str) -> Column:
    """Build a Gregorian date from integer parts, for years 1 to 9999."""
    return _make_date_if(f"{year} >= 1 AND {year} <= 9999", year, month, day)


def date_from_int(yyyymmdd: str) -> Column:
    """Convert a YYYYMMDD integer to a date. Arithmetic is several times faster than string parsing."""
    parts = (
        f"int({yyyymmdd} div 10000)",
        f"int({yyyymmdd} div 100) % 100",
        f"{yyyymmdd} % 100",
    )
    return _make_date_if(f"{yyyymmdd} >= 10101 AND {yyyymmdd} <= 99991231", *parts)


def cutoff_date() -> Column:
    """Return the snapshot date of a ledger row."""
    return date_from_parts("year", "month", "day")


def period(date: str) -> Column:
    """Format a date as a YYYY-MM string."""
    return expr(f"substring(string({date}), 1, 7)")


def weekday(date: str) -> Column:
    """Return the day of the week, from Sunday (0) to Saturday (6)."""
    return dayofweek(date) - 1


def _make_date_if(in_range: str, year: str, month: str, day: str) -> Column:
    return expr(
        f"if({in_range}, date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)), NULL)"
    )
