"""Loan-level history metrics derived from the panel."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    struct,
    transform,
    try_sum,
    when,
)

from loanmart.functions.delinquency import is_bad
from loanmart.functions.money import to_cents
from loanmart.operators.panel import (
    loan_history_window,
    next_month_value,
    previous_month_value,
)


def loan_summary(panel: DataFrame) -> DataFrame:
    """Aggregate to one row per loan with its latest state and worst delinquency."""

    def latest_value(col_name: str) -> Column:
        return max_by(col_name, "snapshot_date").alias(col_name)

    return panel.groupBy("loan_id").agg(
        latest_value("Customer_ID"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        count("*").cast("int").alias("months_seen"),
        latest_value("mob"),
        latest_value("balance"),
        latest_value("dpd"),
        F.sum("paid_amt").alias("total_paid"),
        F.max("dpd").alias("worst_dpd"),
        count_if(is_bad()).cast("int").alias("bad_months"),
        F.min(when(is_bad(), col("snapshot_date"))).alias("first_bad_date"),
    )


def delinquency_spells(panel: DataFrame, last_month: date) -> DataFrame:
    """Return each spell of consecutive months in arrears, with its peak DPD and outcome.

    A spell is 'cured' if the next month shows no arrears, 'ongoing' if it reaches `last_month`,
    and 'unreported' if the next month's snapshot is missing.
    """
    in_arrears = col("overdue_amt") > 0
    was_in_arrears = coalesce(previous_month_value("overdue_amt") > 0, lit(False))
    delinquent_months = panel.withColumns(
        {
            "opens_spell": ~was_in_arrears,
            "next_overdue": next_month_value("overdue_amt"),
        }
    ).filter(in_arrears)
    end_date = F.max("snapshot_date")
    outcome = (
        when(F.min("next_overdue") <= 0, "cured")
        .when(end_date == last_month, "ongoing")
        .otherwise("unreported")
    )
    spell_no = count_if("opens_spell").over(loan_history_window()).cast("int")
    return (
        delinquent_months.withColumn("spell_no", spell_no)
        .groupBy("loan_id", "spell_no")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            end_date.alias("end_date"),
            count("*").cast("int").alias("month_count"),
            F.max("dpd").alias("peak_dpd"),
            outcome.alias("outcome"),
        )
    )


def payment_history_dpd(panel: DataFrame) -> DataFrame:
    """Compute days past due by allocating payments to the oldest installments first (FIFO).

    As with `dpd`, one unpaid installment counts as one month past due.
    """
    running_totals = panel.withColumns(
        {
            "total_due": try_sum(to_cents("due_amt")).over(loan_history_window()),
            "total_paid": try_sum(to_cents("paid_amt")).over(loan_history_window()),
        }
    )
    # The collected array is bounded: at most one element per month.
    full_window = loan_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bills = collect_list(struct("snapshot_date", "total_due")).over(full_window)

    def date_if_unpaid(bill: Column) -> Column:
        is_issued = bill["snapshot_date"] <= col("snapshot_date")
        return when(
            is_issued & (bill["total_due"] > col("total_paid")), bill["snapshot_date"]
        )

    days_past_due = datediff("snapshot_date", add_months("oldest_unpaid_date", -1))
    return (
        running_totals.withColumn("bills", bills)
        .withColumn("oldest_unpaid_date", array_min(transform("bills", date_if_unpaid)))
        .select(
            "loan_id",
            "snapshot_date",
            "dpd",
            "oldest_unpaid_date",
            coalesce(days_past_due, lit(0)).alias("history_dpd"),
        )
    )
