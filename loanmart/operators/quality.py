"""Ledger data quality checks for silently coerced values, skipped rows and inconsistent records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lag,
    length,
    lit,
    nanvl,
    struct,
    try_add,
    try_subtract,
    when,
)

from loanmart.definitions import LABEL_MOB
from loanmart.functions import delinquency
from loanmart.functions.dates import is_month_start, calendar_months_between
from loanmart.functions.measures import sum_where
from loanmart.functions.money import to_cents, parse_decimal_amount
from loanmart.functions.parsing import is_null_or_nan, parse_as, to_int, to_text
from loanmart.operators.ledger import enforce_schema, to_silver, with_day
from loanmart.operators.panel import (
    filter_has_loan_id,
    loan_history_window,
    previous_month_value,
)
from loanmart.schema import LEDGER_COLUMNS, LEDGER_TYPES
from loanmart.sources.small_tables import create_small_table

_OUTCOMES = ("no_day", "outside_range", "not_month_start", "landed")


def cast_with_validation_errors(ledger: DataFrame) -> DataFrame:
    """Cast the ledger to its schema and flag values that silver would coerce to null or zero.

    Invalid rows list their errors in `faults`, e.g. `Customer_ID:missing,due_amt:unreadable`, and
    keep their raw strings in the `source` struct. Both columns are null for valid rows.
    """
    raw_values = struct([to_text(col(name)).alias(name) for name in LEDGER_COLUMNS])
    errors = [
        when(isnull(f"source.{name}"), f"{name}:missing").when(
            is_null_or_nan(col(name), data_type), f"{name}:unreadable"
        )
        for name, data_type in LEDGER_TYPES.items()
    ]
    has_errors = col("faults") != ""
    return (
        enforce_schema(ledger.withColumn("source", raw_values))
        .withColumn("faults", concat_ws(",", *errors))
        .withColumns(
            {name: when(has_errors, col(name)) for name in ("source", "faults")}
        )
    )


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Count each raw column's missing, unparseable and distinct values.

    Values are aggregated first, so each distinct string is parsed only once.
    """
    unpivoted = ledger.unpivot([], LEDGER_COLUMNS, "column_name", "text")
    value_counts = unpivoted.groupBy(
        "column_name", to_text(col("text")).alias("text")
    ).count()
    zero_counts = create_small_table(
        ledger.sparkSession,
        [(name, None, 0) for name in LEDGER_COLUMNS],
        value_counts.schema,
    )
    text = col("text")
    null_checks = [
        when(
            col("column_name") == name,
            is_null_or_nan(parse_as(text, data_type), data_type),
        )
        for name, data_type in LEDGER_TYPES.items()
    ]
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(text.isNull(), "count").alias("missing_count"),
            sum_where(text.isNotNull() & coalesce(*null_checks), "count").alias(
                "unreadable_count"
            ),
            count(text).alias("distinct_count"),
            F.max(length(text)).alias("max_length"),
        )
    )


def skipped_rows(
    ledger: DataFrame, months: Sequence[date], mob: int = LABEL_MOB
) -> DataFrame:
    """Count source rows by their outcome in a backfill of `months`: ingested, or a skip reason."""
    snapshot_date = col("snapshot_date")
    no_day, outside_range, not_month_start, landed = _OUTCOMES
    outcome = (
        when(snapshot_date.isNull(), no_day)
        .when(~snapshot_date.between(min(months), max(months)), outside_range)
        .when(~is_month_start(snapshot_date), not_month_start)
        .otherwise(landed)
    )
    totals = (
        with_day(ledger)
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(to_text(col("loan_id"))).alias("loans"),
            count_if(to_int(col("installment_num")) == mob).alias(f"rows_at_mob_{mob}"),
        )
    )
    outcomes = create_small_table(
        ledger.sparkSession, [(name,) for name in _OUTCOMES], "outcome string"
    )
    return outcomes.join(totals, "outcome", "left").na.fill(0)


def loan_term_conflicts(typed: DataFrame) -> DataFrame:
    """Find loans with conflicting borrower, start date, tenure or principal values."""
    terms = {
        "customers": col("Customer_ID"),
        "start_dates": col("loan_start_date"),
        "tenures": col("tenure"),
        "amounts": nanvl("loan_amt", lit(None)),
    }
    # Four distinct counts expand each row four times, so deduplicate first. Without the
    # non-distinct `variants` count, Spark would optimize the deduplication away.
    variants = (
        filter_has_loan_id(typed)
        .withColumns(terms)
        .select("loan_id", *terms)
        .distinct()
    )
    counts = variants.groupBy("loan_id").agg(
        count("*").alias("variants"),
        *[count_distinct(term).alias(term) for term in terms],
    )
    return counts.filter((col("variants") > 1) & (greatest(*terms) > 1)).drop(
        "variants"
    )


def missing_snapshots(panel: DataFrame, mob: int = LABEL_MOB) -> DataFrame:
    """Find gaps in each loan's snapshot history and flag those that span the label MOB."""
    lagged = panel.withColumns(
        {
            "earlier_date": lag("snapshot_date").over(loan_history_window()),
            "earlier_mob": lag("mob").over(loan_history_window()),
        }
    )
    return lagged.select(
        "loan_id",
        add_months("earlier_date", 1).alias("gap_start"),
        add_months("snapshot_date", -1).alias("gap_end"),
        (calendar_months_between("earlier_date", "snapshot_date") - 1).alias(
            "months_missing"
        ),
        ((col("earlier_mob") < mob) & (col("mob") > mob)).alias("hides_label"),
    ).filter(col("months_missing") > 0)


def reconciliation_breaks(panel: DataFrame) -> DataFrame:
    """Return rows whose arrears, balance or installment do not reconcile with the previous month.

    A discrepancy that overflows a 64-bit integer is reported as null.
    """
    amount_cols = ("due_amt", "paid_amt", "overdue_amt", "balance")
    rollforward_cols = ("overdue_amt", "balance", "installment_num")
    panel_cents = panel.withColumns(
        {name: to_cents(name) for name in amount_cols}
        | {"installment_num": col("installment_num").cast("bigint")}
    )
    deltas = panel_cents.withColumns(
        {
            f"{name}_change": try_subtract(name, previous_month_value(name))
            for name in rollforward_cols
        }
    )
    unpaid = try_subtract("due_amt", "paid_amt")
    discrepancies = deltas.select(
        "loan_id",
        "snapshot_date",
        try_subtract("overdue_amt_change", unpaid).alias("arrears_gap_cents"),
        try_add("balance_change", "paid_amt").alias("balance_gap_cents"),
        col("installment_num_change").alias("installment_step"),
    )
    is_reconciled = (
        col("arrears_gap_cents").eqNullSafe(0)
        & col("balance_gap_cents").eqNullSafe(0)
        & (col("installment_step") == 1)
    )
    return discrepancies.filter(col("installment_step").isNotNull() & ~is_reconciled)


def float_money_errors(bronze: DataFrame) -> DataFrame:
    """Find rows where float32 rounding error produces the wrong `installments_missed`.

    In float32, 300.6 / 100.2 is just above 3 and rounds up to 4. `exact_missed` and `exact_dpd`
    are computed with decimal arithmetic.
    """
    silver = to_silver(
        bronze.withColumns(
            {
                "exact_overdue": parse_decimal_amount(col("overdue_amt")),
                "exact_due": parse_decimal_amount(col("due_amt")),
            }
        )
    )
    overdue, snapshot_date, missed = map(
        col, ("exact_overdue", "snapshot_date", "exact_missed")
    )
    exact_dpd = delinquency.days_past_due(
        overdue, snapshot_date, delinquency.first_missed_date(snapshot_date, missed)
    )
    exact_missed = delinquency.installments_missed(overdue, col("exact_due"))
    return (
        silver.withColumn("exact_missed", exact_missed)
        .filter(missed != col("installments_missed"))
        .select(
            "loan_id",
            snapshot_date,
            "installments_missed",
            "dpd",
            missed,
            exact_dpd.alias("exact_dpd"),
        )
    )
