"""Conversion and parsing of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, when


def to_cents(amount_col: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero; null on bigint overflow.

    A 32-bit float times 100 is exact as a double, so slower decimal arithmetic is unnecessary.
    """
    scaled = col(amount_col).cast("double") * 100
    return (scaled + signum(scaled) * 0.5).try_cast("bigint")


def parse_decimal_amount(text: Column) -> Column:
    """Parse an amount to two decimal places. Return 0 if malformed or of magnitude >= 10^15."""
    # Range-check as a double first: a decimal cast would expand huge exponents digit by digit.
    in_range = F.abs(text.try_cast("double")).between(0.001, 1e15)
    return coalesce(when(in_range, text.try_cast("decimal(17,2)")), lit(0))
