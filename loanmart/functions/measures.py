"""Ratios and conditional aggregates for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, try_divide, when


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or null if the denominator is not positive."""
    return when(signum(denominator) > 0, try_divide(numerator, denominator))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum `amount` over the rows matching `condition`. Return 0 if no rows match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))
