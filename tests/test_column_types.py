from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, when
from pyspark.sql.types import DecimalType

from loanmart.plans.audit import audit_snapshot_contents
from loanmart.plans.backfill import backfill, catch_up, resume_backfill
from loanmart.plans.corrections import refresh_corrected_days
from loanmart.plans.repair import repair_snapshots
from loanmart.sources.change_log import ChangeLog
from loanmart.streaming.upsert import SilverUpsert
from tests.building import (
    make_change,
    make_changes_df,
    collect_sorted_column,
    make_ledger_df,
    month,
    make_row,
)

JULY, AUGUST = month(6), month(7)
DECIMALS = dict.fromkeys(["due_amt", "overdue_amt"], DecimalType(18, 2))
# With floats, rounding error makes these amounts count as four missed installments.
THREE_MISSED_PAYMENTS = {"due_amt": "100.2", "overdue_amt": "300.6"}


def with_extra_columns(ledger_df, **values):
    """Add string columns, each specified as a (July value, value for other dates) pair."""
    is_july = col("snapshot_date") == str(JULY)
    return ledger_df.withColumns(
        {
            name: when(is_july, july_value).otherwise(default).cast("string")
            for name, (july_value, default) in values.items()
        }
    )


def test_extra_columns_are_inferred_across_dates_null_filled_and_preserved(spark, mart):
    ledger_df = make_ledger_df(spark, [make_row(), make_row(snapshot_date=AUGUST)])
    initial_columns = {
        "fee": (None, "1.5"),
        "calls": ("2", ""),
        "seen": ("2023-7-1", "2023-07-02T10:00:00"),
    }
    backfill(
        with_extra_columns(ledger_df, **initial_columns, note=(None, None)),
        mart,
        JULY,
        JULY,
    )
    catch_up(
        with_extra_columns(ledger_df, fee=("1", "2"), calls=("x", "many")),
        mart,
        AUGUST,
        JULY,
    )

    silver_df = (
        mart.silver.read().orderBy("snapshot_date").select(*initial_columns, "note")
    )
    assert [dtype for _, dtype in silver_df.dtypes] == [
        "double",
        "int",
        "timestamp_ntz",
        "string",
    ]
    assert silver_df.collect() == [
        (0, 2, datetime(2023, 7, 1), None),
        (2, 0, None, None),
    ]
    assert not any(stage.rows_out for stage in repair_snapshots(mart))


def test_decimal_types_persist_across_runs(spark, mart, tmp_path):
    ledger_df = with_extra_columns(
        make_ledger_df(spark, [make_row(), make_row(snapshot_date=AUGUST)]),
        fee=("1", "2"),
    )
    change_log = ChangeLog(spark, str(tmp_path / "changes"))
    backfill(ledger_df, mart, JULY, JULY, types=DECIMALS)
    resume_backfill(ledger_df, mart, JULY, AUGUST)
    refresh_corrected_days(
        make_changes_df(spark, [make_change(1, "update", **THREE_MISSED_PAYMENTS)]),
        mart,
        change_log,
    )
    changes_df = make_changes_df(
        spark, [make_change(2, "update", snapshot_date=AUGUST, **THREE_MISSED_PAYMENTS)]
    )
    changes_df.write.parquet(str(tmp_path / "inbox"))
    stream_df = spark.readStream.schema(changes_df.schema).parquet(
        str(tmp_path / "inbox")
    )
    silver_df = SilverUpsert(mart, str(tmp_path / "job"), change_log).catch_up(
        stream_df
    )

    actual = silver_df.select("overdue_amt", "installments_missed", "fee").collect()
    assert actual == [(Decimal("300.60"), 3, 0)] * 2
    assert (
        collect_sorted_column(
            audit_snapshot_contents(mart, change_log=change_log), "silver_differs"
        )
        == [False] * 2
    )


def test_changing_declared_types_makes_silver_stale(spark, mart):
    backfill(
        make_ledger_df(spark, [make_row(**THREE_MISSED_PAYMENTS)]), mart, JULY, JULY
    )
    assert collect_sorted_column(mart.silver.read(), "installments_missed") == [4]
    repair_snapshots(mart, types=DECIMALS)
    assert collect_sorted_column(mart.silver.read(), "installments_missed") == [3]
