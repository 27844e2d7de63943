"""Tests for type casting, null filling and delinquency metrics. The corrupted values are synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, IntegerType

from loanmart.operators.ledger import (
    enforce_schema,
    filter_snapshots,
    to_silver,
    with_day,
)
from loanmart.schema import SILVER_SCHEMA, MissingColumnsError
from tests.building import (
    collect_sorted_column,
    make_ledger_df,
    month,
    make_row,
    make_silver_df,
)

MARCH = date(2023, 3, 1)


def parse_values(spark, transform, column, raw_values):
    ledger_df = make_ledger_df(
        spark, [make_row(**{column: value}) for value in raw_values]
    )
    return dict(
        zip(
            raw_values,
            (row[column] for row in transform(ledger_df).collect()),
            strict=True,
        )
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_integer_cast_truncates_and_returns_null_on_overflow(spark):
    expected = {"6": 6, "6.0": 6, "3.7": 3, "-3.7": -3, " +6\t": 6, "1e1": 10}
    expected["2147483647.9"] = 2**31 - 1
    expected |= dict.fromkeys(["3000000000", "NaN", "n/a", "1,0", "", None])
    assert parse_values(spark, enforce_schema, "tenure", list(expected)) == expected


@pytest.mark.usefixtures("either_ansi_mode")
def test_integer_cast_truncates_without_rounding_error(spark):
    expected = {
        "5.99999999999999999": 5,
        "2147483647.9999999999": 2**31 - 1,
        "-.9": 0,
        "6.": 6,
    }
    expected |= {
        "-2147483648.9": -(2**31),
        "59999999999999999999e-19": 5,
        "0.0061E+3": 6,
    }
    expected |= {"0e999999999999": 0, "1e-999999999999": 0, "0" * 50 + "7": 7}
    expected |= {
        f"{integer}.{'9' * count}5": integer
        for integer in (0, 99)
        for count in range(15, 60)
    }
    expected |= dict.fromkeys(
        ["2147483648", "1e999999999999", ".", "e1", "1e", "1 2", "٦"]
    )
    assert parse_values(spark, enforce_schema, "tenure", list(expected)) == expected


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize("name", ["tenure", "due_amt", "snapshot_date"])
def test_control_characters_and_signed_nan_parse_as_null(spark, name):
    raw_values = ["\x016", "6\x00", "6\x7f", "-NaN", "+NaN", "2023-03-1\x00"]
    assert parse_values(spark, enforce_schema, name, raw_values) == dict.fromkeys(
        raw_values
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_amounts_cast_to_float_and_preserve_nan(spark):
    expected = {" 12.5 ": 12.5, "1.25e+03": 1250.0, "16777217": 16777216.0}
    expected |= dict.fromkeys(["1,250.00", "$5", "abc", "", None])
    assert parse_values(spark, enforce_schema, "due_amt", list(expected)) == expected
    parsed_nans = parse_values(spark, enforce_schema, "due_amt", ["NaN", " nan"])
    assert all(map(math.isnan, parsed_nans.values()))


@pytest.mark.usefixtures("either_ansi_mode")
def test_date_cast_ignores_time_but_with_day_requires_midnight(spark):
    midnight_values = [
        "2023-03-01",
        "2023-3-1",
        " 2023-03-01 ",
        "2023-03",
        "2023-03-01T00:00:00.000",
    ]
    non_midnight_values = [
        "2023-03-01 09:30:00",
        "2023-03-01 00:00:00.001",
        "2023-03-1T",
        "2023-3-1 x",
    ]
    invalid_values = [
        "2023-02-30",
        "1/3/23",
        "20230301",
        "+2023-03-01",
        "12023-3-01",
        "0000-01-01",
    ]
    raw_values = [*midnight_values, *non_midnight_values, *invalid_values, "", None]
    expected_dates = dict.fromkeys(raw_values) | dict.fromkeys(
        midnight_values + non_midnight_values, MARCH
    )
    expected_days = dict.fromkeys(raw_values) | dict.fromkeys(midnight_values, MARCH)
    assert (
        parse_values(spark, enforce_schema, "snapshot_date", raw_values)
        == expected_dates
    )
    assert parse_values(spark, with_day, "snapshot_date", raw_values) == expected_days


@pytest.mark.parametrize("other_months", [0, 12, 120])
def test_snapshot_filter_matches_date_format_variants(spark, other_months):
    other_days = [month(24 + offset) for offset in range(other_months)]
    variants = {
        month(0): ["2023", " 2023-1", "2023-01-01"],
        MARCH: ["2023-03", "2023-3-1 00:00"],
    }
    ledger_df = make_ledger_df(
        spark, [make_row(snapshot_date=value) for value in sum(variants.values(), [])]
    )
    for day, raw_values in variants.items():
        filtered_df = filter_snapshots(ledger_df, [day, *other_days])
        assert collect_sorted_column(filtered_df, "snapshot_date") == [day] * len(
            raw_values
        )


def test_ids_preserve_leading_zeros_and_whitespace(spark):
    expected = {"007": "007", " a ": " a ", "": None}
    assert parse_values(spark, enforce_schema, "loan_id", list(expected)) == expected


@pytest.mark.usefixtures("either_ansi_mode")
def test_delinquency_edge_cases(spark):
    # Each case maps (snapshot, due, overdue) to (installments missed, first missed date, dpd).
    cases = {
        "origination": (("2023-01-01", 0, 0), (0, None, 0)),
        "up to date": (("2023-07-01", 1000, 0), (0, None, 0)),
        "at the threshold": (("2023-07-01", 1000, 1000), (1, "2023-06-01", 30)),
        "tiny arrears": (("2023-08-01", 1000, 1), (1, "2023-07-01", 31)),
        "february": (("2023-03-01", 1000, 1000), (1, "2023-02-01", 28)),
        "leap february": (("2024-03-01", 1000, 1000), (1, "2024-02-01", 29)),
        "across a year end": (("2024-02-01", 1000, 2500), (3, "2023-11-01", 92)),
        "arrears with nothing due": (("2023-07-01", 0, 500), (0, None, None)),
        "null amount due": (("2023-07-01", None, 500), (0, None, None)),
        "null arrears": (("2023-07-01", 1000, None), (0, None, 0)),
        "nan arrears": (("2023-07-01", 1000, "NaN"), (0, None, 0)),
        "overpayment": (("2023-07-01", 1000, -1500), (-1, None, 0)),
        "float error": (("2023-07-01", 100.2, 300.6), (4, "2023-03-01", 122)),
        "month end": (("2023-03-31", 1000, 1000), (1, "2023-02-28", 31)),
        "never paid": (("2023-11-01", 1000, 10000), (10, "2023-01-01", 304)),
        "negative amount due": (("2023-07-01", -1000, 1500), (-1, None, None)),
        "absurd arrears": (
            ("2023-07-01", 1, 2e9),
            (2_000_000_000, "0001-07-01", 738_520),
        ),
        "count beyond 32 bits": (("2023-07-01", 1, 3e9), (0, None, None)),
    }
    rows = [
        make_row(loan_id=name, snapshot_date=day, due_amt=due, overdue_amt=overdue)
        for name, ((day, due, overdue), _) in cases.items()
    ]
    first_missed = col("first_missed_date").cast("string")
    actual_df = make_silver_df(spark, rows).select(
        "loan_id", "installments_missed", first_missed, "dpd"
    )
    assert {row[0]: row[1:] for row in actual_df.collect()} == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_fills_null_numerics_but_not_ids_or_dates(spark):
    silver_df = make_silver_df(spark, [dict.fromkeys(make_row())])
    assert silver_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER_SCHEMA
    ]
    assert tuple(silver_df.first()) == (
        None,
        None,
        None,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        None,
        0,
        0,
        None,
        0,
    )


def test_resolves_columns_by_name_and_preserves_extra_columns(spark):
    ledger_df = make_ledger_df(spark, [make_row(), make_row()]).withColumnRenamed(
        "Customer_ID", "customer_id"
    )
    extra_columns = lit("n/a").alias("fee.days"), lit("x").alias("a.b")
    ledger_df = ledger_df.select(*extra_columns, *ledger_df.columns[::-1])
    rows = to_silver(ledger_df, {"fee.days": IntegerType()}).collect()
    actual = [
        (row["Customer_ID"], row["mob"], row["fee.days"], row["a.b"]) for row in rows
    ]
    assert actual == [("C1", 6, 0, "x")] * 2


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnsError, match="balance"):
        to_silver(make_ledger_df(spark, []).drop("balance"))


def test_decimal_amounts_avoid_floating_point_error(spark):
    type_overrides = dict.fromkeys(["due_amt", "overdue_amt"], DecimalType(17, 2))
    row = to_silver(
        make_ledger_df(spark, [make_row(due_amt=100.2, overdue_amt=300.6)]),
        type_overrides,
    ).first()
    assert (row.due_amt, row.installments_missed) == (Decimal("100.20"), 3)


def test_accepts_typed_input(spark):
    typed_df = enforce_schema(
        make_ledger_df(
            spark, [make_row(overdue_amt=100), make_row(snapshot_date=MARCH)]
        )
    )
    timestamp_df = typed_df.withColumn(
        "snapshot_date", col("snapshot_date").cast("timestamp")
    )
    assert collect_sorted_column(
        to_silver(filter_snapshots(timestamp_df, [date(2023, 7, 1)])), "dpd"
    ) == [30]
