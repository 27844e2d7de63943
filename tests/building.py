"""Builders for small test ledgers. All loans, borrowers and corrupted values are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators.ledger import to_silver
from loanmart.operators.panel import to_panel
from loanmart.schema import CHANGES_SCHEMA, SOURCE_SCHEMA
from loanmart.sources.small_tables import create_small_table

_DEFAULT_ROW = {
    "loan_id": "L1",
    "Customer_ID": "C1",
    "loan_start_date": "2023-01-01",
    "tenure": 10,
    "installment_num": 6,
    "loan_amt": 1000,
    "due_amt": 100,
    "paid_amt": 100,
    "overdue_amt": 0,
    "balance": 400,
    "snapshot_date": "2023-07-01",
}


def month(number: int) -> date:
    """Return the first day of the month `number` months after January 2023."""
    return date(2023 + number // 12, number % 12 + 1, 1)


def make_row(**values: object) -> dict:
    """Build a source row for a performing loan at six months on book, with `values` as overrides."""
    return {
        name: v if v is None else str(v) for name, v in (_DEFAULT_ROW | values).items()
    }


def make_loan_history(
    loan_id: str, arrears: Sequence[float | None], start: int = 0, **values: object
) -> list[dict]:
    """Build a consistent loan history from monthly arrears, where None marks a missing month."""
    rows, prev_overdue, balance = [], 0, 1000
    for mob, overdue in enumerate(arrears):
        due = 100 if mob else 0
        paid = due if overdue is None else due + prev_overdue - overdue
        prev_overdue = prev_overdue + due - paid
        balance = balance - paid
        row_values = {
            "loan_id": loan_id,
            "loan_start_date": month(start),
            "installment_num": mob,
            "due_amt": due,
            "paid_amt": paid,
            "overdue_amt": overdue,
            "balance": balance,
            "snapshot_date": month(start + mob),
        }
        if overdue is not None:
            rows.append(make_row(**row_values | values))
    return rows


def make_change(
    change_id: int, kind: str | None, hour: int = 0, **values: object
) -> dict:
    """Build a change record posted `hour` hours after 2023-08-01 00:00 UTC."""
    posted_at = datetime(2023, 8, 1, tzinfo=timezone.utc) + timedelta(hours=hour)
    return {
        "change_id": change_id,
        "posted_at": posted_at,
        "change_kind": kind,
    } | make_row(**values)


def make_ledger_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_small_table(
        spark, [list(row.values()) for row in rows], SOURCE_SCHEMA
    )


def make_changes_df(spark: SparkSession, changes: Iterable[dict]) -> DataFrame:
    return create_small_table(
        spark, [list(change.values()) for change in changes], CHANGES_SCHEMA
    )


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return to_silver(make_ledger_df(spark, rows))


def make_panel_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return to_panel(make_silver_df(spark, rows))


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect one column in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]
