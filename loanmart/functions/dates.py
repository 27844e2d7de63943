"""Column expressions for dates and calendar months."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    unix_seconds,
    year,
)


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date column is in `dates`. Avoids `isin`, which fails before year 1000."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{column} IN ({date_literals})") if date_literals else lit(False)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index for a date's calendar month."""
    return year(date_col) * 12 + month(date_col)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return month_index(end) - month_index(start)


def is_month_start(date_col: Column | str) -> Column:
    """Check whether a date is the first day of its month."""
    return dayofmonth(date_col) == 1
