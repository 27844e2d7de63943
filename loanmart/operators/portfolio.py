"""Monthly portfolio-level reports derived from the panel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
    year,
)

from loanmart.definitions import EXITED_STAGE
from loanmart.functions.dates import calendar_months_between
from loanmart.functions.delinquency import arrears_stage, is_bad
from loanmart.functions.measures import rate, sum_where
from loanmart.operators.calendar import on_every_date
from loanmart.operators.panel import next_month_value, previous_month_value


def portfolio_aging(panel: DataFrame) -> DataFrame:
    """Aggregate loan count, balance and arrears by snapshot date and DPD bucket."""
    dpd = col("dpd")
    bucket = (
        when(dpd.isNull(), "unknown")
        .when(dpd >= 90, "90+")
        .when(dpd >= 60, "60-89")
        .when(dpd >= 30, "30-59")
        .when(dpd >= 1, "1-29")
        .otherwise("current")
    )
    portfolio_balance = F.sum("total_balance").over(Window.partitionBy("snapshot_date"))
    return (
        panel.groupBy("snapshot_date", bucket.alias("bucket"))
        .agg(
            count("*").alias("loans"),
            F.sum("balance").alias("total_balance"),
            F.sum("overdue_amt").alias("total_overdue"),
        )
        .withColumn("balance_share", rate("total_balance", portfolio_balance))
    )


def stage_transitions(panel: DataFrame) -> DataFrame:
    """Aggregate monthly stage transitions. Loans with no row the next month count as exited."""
    transitions = panel.withColumn("from_stage", arrears_stage()).withColumn(
        "to_stage", coalesce(next_month_value("from_stage"), lit(EXITED_STAGE))
    )
    return transitions.groupBy("snapshot_date", "from_stage", "to_stage").agg(
        count("*").alias("loans"), F.sum("balance").alias("total_balance")
    )


def roll_rates(panel: DataFrame, last_month: date) -> DataFrame:
    """Compute stage-to-stage roll rates by loan count for months before `last_month`."""
    from_stage_total = F.sum("loans").over(
        Window.partitionBy("snapshot_date", "from_stage")
    )
    transitions = stage_transitions(panel).filter(col("snapshot_date") < last_month)
    return transitions.withColumn("roll_rate", col("loans") / from_stage_total)


def collection_efficiency(panel: DataFrame) -> DataFrame:
    """Compute monthly payments as a share of the amount due, with and without opening arrears."""
    totals = (
        panel.withColumn(
            "opening_arrears", greatest(previous_month_value("overdue_amt"), lit(0))
        )
        .groupBy("snapshot_date")
        .agg(
            F.sum("due_amt").alias("total_due"),
            F.sum("paid_amt").alias("total_paid"),
            F.sum("opening_arrears").alias("opening_arrears"),
        )
    )
    paid = col("total_paid")
    due = col("total_due")
    ytd_window = Window.partitionBy(year("snapshot_date")).orderBy("snapshot_date")
    return totals.withColumns(
        {
            "billed_rate": rate(paid, due),
            "owed_rate": rate(paid, due + col("opening_arrears")),
            "year_to_date_rate": rate(
                F.sum(paid).over(ytd_window), F.sum(due).over(ytd_window)
            ),
        }
    )


def recovery_after_default(panel: DataFrame, last_month: date) -> DataFrame:
    """Compute cumulative recoveries as a share of exposure at first default, by months elapsed."""
    default_date = F.min(when(is_bad(), col("snapshot_date"))).over(
        Window.partitionBy("loan_id")
    )
    elapsed = col("elapsed")
    monthly_totals = (
        panel.withColumn("default_date", default_date)
        .withColumn("elapsed", calendar_months_between("default_date", "snapshot_date"))
        .filter(elapsed >= 0)
        .groupBy("default_date", "elapsed")
        .agg(
            count_if(elapsed == 0).alias("loans"),
            sum_where(elapsed == 0, "balance").alias("exposure"),
            sum_where(elapsed > 0, "paid_amt").alias("recovered"),
        )
    )
    # Explode each month's totals to its own and all later horizons. This also fills missing months.
    start = greatest(elapsed, lit(1))
    end = calendar_months_between("default_date", lit(last_month))
    horizons = when(start <= end, sequence(start, end))
    return (
        monthly_totals.withColumn("months_after", explode(horizons))
        .groupBy("default_date", "months_after")
        .agg(*[F.sum(name).alias(name) for name in ("loans", "exposure", "recovered")])
        .withColumn("recovery_rate", rate("recovered", "exposure"))
    )


def portfolio_movement(panel: DataFrame, months: Sequence[date]) -> DataFrame:
    """Build an opening-to-closing balance bridge for every month except the first."""
    null_balance = lit(None)
    with_adjacent_balances = panel.withColumns(
        {
            "before": previous_month_value("balance"),
            "after": next_month_value("balance"),
        }
    )
    # Emit a movement for each row, plus an exit a month later if the loan has no row in that month.
    movement = struct("snapshot_date", "before", "balance")
    loan_exit = struct(
        add_months("snapshot_date", 1).alias("snapshot_date"),
        col("balance").alias("before"),
        null_balance.alias("balance"),
    )
    movements = with_adjacent_balances.select(
        inline(
            when(col("after").isNull(), array(movement, loan_exit)).otherwise(
                array(movement)
            )
        )
    )
    opening = col("before").cast("double")
    closing = col("balance").cast("double")
    is_entry = opening.isNull()
    is_exit = closing.isNull()
    bridge = movements.groupBy("snapshot_date").agg(
        count_if(is_entry).alias("entered_loans"),
        count_if(is_exit).alias("left_loans"),
        count_if(~is_entry & ~is_exit).alias("continuing_loans"),
        F.sum(opening).alias("opening_balance"),
        sum_where(is_entry, closing).alias("entered_balance"),
        sum_where(is_exit, opening).alias("left_balance"),
        F.sum(closing - opening).alias("continuing_change"),
        F.sum(closing).alias("closing_balance"),
    )
    return on_every_date(bridge, sorted(months)[1:])
