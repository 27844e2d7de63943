"""Parsers for ledger string columns. Empty or malformed input returns null instead of raising."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    lit,
    nanvl,
    nullif,
    octet_length,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    NumericType,
    StringType,
)

from loanmart.definitions import DATE_ARG_PATTERN

# Stricter than Spark's cast, which accepts a signed NaN and control characters around the digits.
NUMBER_PATTERN = r"\A\s*+([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|(?i:nan))\s*+\z"

# Stricter than Spark's cast, which accepts signed years, years of five or more digits and year 0.
_DATE_TEMPLATE = r"(?s)\A\s*(?!0000)\d{4}(-\d\d?(-\d\d?([ T]%s)?)?)?\s*\z"
_DATE_ANY_SUFFIX_PATTERN = _DATE_TEMPLATE % ".*"
_DATE_MIDNIGHT_PATTERN = _DATE_TEMPLATE % r"00?(:00?(:00?(\.0*)?)?)?"

# Above this many substring checks, filtering is more expensive than parsing.
_MAX_FRAGMENTS = 8


def to_text(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged and untrimmed."""
    return nullif(text, lit(""))


def to_number(text: Column, data_type: DataType) -> Column:
    """Parse a string matching `NUMBER_PATTERN` as a float, double or decimal."""
    return when(_may_be_numeric(text), text.try_cast(data_type.simpleString()))


def to_int(text: Column, data_type: DataType = IntegerType()) -> Column:
    """Parse and truncate a string matching `NUMBER_PATTERN`, as exporters often write 6 as `6.0`.

    A double would round 5.99999999999999999 up to 6, so it is used only for short strings and
    magnitudes below 1. A decimal rounds up to the next integer only after nineteen nines. That
    sequence is safe to replace because no in-range integer part contains it.
    """
    double_value = text.try_cast("double")
    type_name = data_type.simpleString()
    decimal_value = replace(text, lit("9" * 19), lit("9" * 18 + "0")).try_cast(
        "decimal(38,19)"
    )
    fast_path = when(
        (octet_length(text) <= 4) | (F.abs(double_value) < 1),
        double_value.try_cast(type_name),
    )
    # Truncate as a string because Spark's decimal-to-integer cast goes through a double.
    integer_part = substring_index(decimal_value.cast("string"), ".", 1)
    return when(
        _may_be_numeric(text), fast_path.otherwise(integer_part.try_cast(type_name))
    )


def to_date(text: Column) -> Column:
    """Parse a year-month-day string, ignoring any time. A missing month or day defaults to 1."""
    return _parse_date_if_matches(text, _DATE_ANY_SUFFIX_PATTERN)


def parse_snapshot_date(text: Column) -> Column:
    """Parse a snapshot date. Return null if it has a time component other than midnight."""
    return _parse_date_if_matches(text, _DATE_MIDNIGHT_PATTERN)


def date_pushdown_filter(text: Column, dates: Collection[date]) -> Column:
    """Build a prefilter for strings that `parse_snapshot_date` could parse as one of `dates`.

    It allows false positives but no false negatives. Unlike parsing, this predicate is pushed
    down to the scan, where it skips Parquet row groups and CSV records.
    """
    years = {f"{day.year:04}" for day in dates}
    months = {
        f"{day.year:04}-{day.month:0{width}}" for day in dates for width in (1, 2)
    }
    months |= {f"{day.year:04}" for day in dates if (day.month, day.day) == (1, 1)}
    for fragments in (months, years):
        if 0 < len(fragments) <= _MAX_FRAGMENTS:
            return reduce(or_, map(text.contains, sorted(fragments)))
    return lit(True)


def parse_date_argument(text: Column) -> Column:
    """Parse a user-supplied date argument with the same strict rules as `parse_day`."""
    return when(text.rlike(rf"\A(?!0000){DATE_ARG_PATTERN}\z"), text.try_cast("date"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`."""
    if isinstance(data_type, NumericType):
        return (to_int if isinstance(data_type, IntegralType) else to_number)(
            text, data_type
        )
    parsers = {StringType(): to_text, DateType(): to_date}
    return (
        parsers[data_type](text) if data_type in parsers else text.try_cast(data_type)
    )


def is_null_or_nan(value: Column, data_type: DataType) -> Column:
    """Check whether a typed value is null or NaN."""
    can_be_nan = isinstance(data_type, (FloatType, DoubleType))
    return isnull(nanvl(value, lit(None)) if can_be_nan else value)


def _may_be_numeric(text: Column) -> Column:
    # Fast path: most values start and end with a digit, so the cast validates them without a regex.
    is_plain_number = (
        (text >= "0") & (text < ":") & lit(digits).contains(text.substr(-1, 1))
    )
    return is_plain_number | text.rlike(NUMBER_PATTERN)


def _parse_date_if_matches(text: Column, pattern: str) -> Column:
    # Fast path: most values are plain yyyy-mm-dd, so they pass these checks and skip the regex.
    is_iso_format = (
        (octet_length(text) == 10)
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
        & ~text.startswith("0000")
        & lit(digits).contains(text.substr(10, 1))
    )
    return when(is_iso_format | text.rlike(pattern), text.try_cast("date"))
