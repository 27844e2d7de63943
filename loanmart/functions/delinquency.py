"""Loan delinquency metrics, estimated from a single ledger row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    try_divide,
    when,
    year,
)

from loanmart.definitions import BAD_DPD, WORST_STAGE


def installments_missed(overdue_amt: Column, due_amt: Column) -> Column:
    """Convert the overdue amount to installments, rounding up. Return 0 if not computable."""
    return coalesce(ceil(try_divide(overdue_amt, due_amt)).try_cast("int"), lit(0))


def first_missed_date(snapshot_date: Column, missed_count: Column) -> Column:
    """Subtract one month per missed installment from the snapshot date; null if none was missed.

    The result is clamped to year 1, so extreme arrears yield a valid date and remain delinquent.
    """
    months = least(missed_count, (year(snapshot_date) - 1) * 12)
    return when(missed_count > 0, add_months(snapshot_date, -months))


def days_past_due(
    overdue_amt: Column, snapshot_date: Column, first_missed: Column
) -> Column:
    """Count the days since the first missed installment: 0 if not overdue, null if unknown."""
    return when(overdue_amt > 0, datediff(snapshot_date, first_missed)).otherwise(0)


def is_bad(threshold: int | Column = BAD_DPD) -> Column:
    """Check whether `dpd` is at or above the threshold. Return false for a null `dpd`."""
    return coalesce(col("dpd") >= threshold, lit(False))


def bad_flag(threshold: int | Column = BAD_DPD) -> Column:
    """Return `is_bad` as a 0/1 flag."""
    return is_bad(threshold).cast("int")


def arrears_stage() -> Column:
    """Clamp `installments_missed` to a stage between 0 and `WORST_STAGE`."""
    return least(greatest("installments_missed", lit(0)), lit(WORST_STAGE))
