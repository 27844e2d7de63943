"""Build the panel: silver deduplicated to one row per loan and month.

Silver has no unique key, so a loan and date may have any number of rows. Deduplication uses an
aggregation so that duplicates are combined map-side before the shuffle. Each loan then has at most
one row per month, which keeps per-loan window partitions small regardless of skew in the ledger.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lead, struct, when

from loanmart.operators.ledger import with_delinquency
from loanmart.schema import LEDGER_COLUMNS, SILVER_SCHEMA

# On conflict, keep the row with the highest `overdue_amt`. The other columns are tie-breakers.
DEDUP_ORDER_COLUMNS = (
    "overdue_amt",
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "balance",
)


def filter_has_loan_id(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null `loan_id`."""
    return df.filter(col("loan_id").isNotNull())


def to_panel(silver: DataFrame) -> DataFrame:
    """Deduplicate silver to one row per loan and snapshot date."""
    return _deduplicate(filter_has_loan_id(silver)).select(SILVER_SCHEMA.names)


def panel_with_conflicts(silver: DataFrame) -> DataFrame:
    """Return the panel with each key's row count (`copies`) and distinct row count (`versions`)."""
    versions = filter_has_loan_id(silver).groupBy(LEDGER_COLUMNS).count()
    deduped = _deduplicate(
        versions, F.sum("count").alias("copies"), count("*").alias("versions")
    )
    return deduped.select(*SILVER_SCHEMA.names, "copies", "versions")


def loan_history_window() -> WindowSpec:
    """Return a window partitioned by loan and ordered by snapshot date."""
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def previous_month_value(column: Column | str) -> Column:
    """Return the loan's `column` value exactly one month earlier; null if that row is missing."""
    return _value_at_month_offset(column, -1)


def next_month_value(column: Column | str) -> Column:
    """Return the loan's `column` value exactly one month later; null if that row is missing."""
    return _value_at_month_offset(column, 1)


def _value_at_month_offset(column: Column | str, offset: int) -> Column:
    window = loan_history_window()
    is_adjacent = lead("snapshot_date", offset).over(window) == add_months(
        "snapshot_date", offset
    )
    return when(is_adjacent, lead(column, offset).over(window))


def _deduplicate(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    # Recomputing the delinquency columns is cheaper than shuffling them.
    deduped = df.groupBy("loan_id", "snapshot_date").agg(
        F.max(struct(*DEDUP_ORDER_COLUMNS)).alias("kept"), *extra_aggs
    )
    return with_delinquency(deduped.select("*", "kept.*"))
