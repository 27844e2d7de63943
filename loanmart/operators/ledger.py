"""Raw-to-silver transformations. All are row-wise, so they avoid shuffles and support streaming."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, isnotnull, when
from pyspark.sql.types import DataType, DateType, StringType

from loanmart.functions import delinquency
from loanmart.functions.csv_text import compatible_type_mask, preferred_type
from loanmart.functions.dates import is_in_dates
from loanmart.functions.parsing import (
    date_pushdown_filter,
    parse_as,
    parse_snapshot_date,
    to_text,
)
from loanmart.schema import LEDGER_COLUMNS, LEDGER_TYPES, resolve_ledger_columns, quoted


def with_day(ledger: DataFrame) -> DataFrame:
    """Parse `snapshot_date` as a date. Missing or unparseable values become null."""
    ledger = resolve_ledger_columns(ledger)
    if ledger.schema["snapshot_date"].dataType == DateType():
        return ledger
    return ledger.withColumn(
        "snapshot_date", parse_snapshot_date(F.col("snapshot_date").cast("string"))
    )


def filter_snapshots(
    ledger: DataFrame, dates: Collection[date] | None = None
) -> DataFrame:
    """Parse `snapshot_date` and filter to `dates`, or to any valid date if `dates` is None."""
    if dates is None:
        return with_day(ledger).filter(isnotnull("snapshot_date"))
    if dict(ledger.dtypes).get("snapshot_date") == "string":
        ledger = ledger.filter(date_pushdown_filter(F.col("snapshot_date"), dates))
    return with_day(ledger).filter(is_in_dates("snapshot_date", dates))


def empty_text_as_null(ledger: DataFrame) -> DataFrame:
    """Replace empty strings in ledger columns with null, matching a CSV round trip."""
    string_cols = [
        name for name in LEDGER_COLUMNS if ledger.schema[name].dataType == StringType()
    ]
    return ledger.withColumns({name: to_text(F.col(name)) for name in string_cols})


def resolve_column_types(
    columns: Iterable[str], types: Mapping[str, DataType] | None
) -> dict[str, DataType]:
    """Map known columns to their types in `types` or else the ledger schema, ignoring case."""
    type_map = {
        name.lower(): dtype
        for name, dtype in [*LEDGER_TYPES.items(), *(types or {}).items()]
    }
    return {
        name: type_map[name.lower()] for name in columns if name.lower() in type_map
    }


def infer_types(df: DataFrame, columns: Iterable[str]) -> dict[str, DataType]:
    """Infer the narrowest type that fits each string column; other columns keep their types.

    Timestamps are inferred as `timestamp_ntz` so that they round-trip unchanged.
    """
    types = {name: df.schema[name].dataType for name in columns}
    string_cols = {
        name: F.col(quoted(name))
        for name, dtype in types.items()
        if dtype == StringType()
    }
    type_masks = [
        bit_and(when(col != "", compatible_type_mask(col)))
        for col in string_cols.values()
    ]
    type_names = df.agg(*map(preferred_type, type_masks)).first() if string_cols else ()
    inferred = (
        DataType.fromDDL(name.replace("timestamp", "timestamp_ntz"))
        for name in type_names
    )
    return types | dict(zip(string_cols, inferred, strict=True))


def enforce_schema(
    ledger: DataFrame, types: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Cast ledger columns to their declared types. Malformed values become null.

    `types` overrides declared types (e.g. decimals for amounts) or sets types for extra columns.
    Other extra columns pass through unchanged.
    """
    ledger = resolve_ledger_columns(ledger)
    casts = {}
    for name, data_type in resolve_column_types(ledger.columns, types).items():
        column = F.col(quoted(name))
        is_string = ledger.schema[name].dataType == StringType()
        casts[name] = (
            parse_as(column, data_type) if is_string else column.try_cast(data_type)
        )
    return ledger.withColumns(casts)


def fill_numeric_nulls(typed: DataFrame) -> DataFrame:
    """Fill null and NaN with 0 in every numeric column. IDs and dates keep their nulls."""
    return typed.na.fill(0)


def with_months_on_book(typed: DataFrame) -> DataFrame:
    """Add `mob` (months on book), taken from the installment number, not a date difference."""
    return typed.withColumn("mob", F.col("installment_num"))


def with_installments_missed(typed: DataFrame) -> DataFrame:
    """Add `installments_missed`, which is negative after an overpayment."""
    missed_count = delinquency.installments_missed(
        F.col("overdue_amt"), F.col("due_amt")
    )
    return typed.withColumn("installments_missed", missed_count)


def with_first_missed_date(counted: DataFrame) -> DataFrame:
    """Add `first_missed_date`. Requires the `installments_missed` column."""
    first_missed = delinquency.first_missed_date(
        F.col("snapshot_date"), F.col("installments_missed")
    )
    return counted.withColumn("first_missed_date", first_missed)


def with_days_past_due(dated: DataFrame) -> DataFrame:
    """Add `dpd` to rows that have `first_missed_date`. Arrears with nothing due leave it null."""
    input_cols = map(F.col, ("overdue_amt", "snapshot_date", "first_missed_date"))
    return dated.withColumn("dpd", delinquency.days_past_due(*input_cols))


def with_delinquency(df: DataFrame) -> DataFrame:
    """Add the derived columns `mob`, `installments_missed`, `first_missed_date` and `dpd`."""
    return (
        df.transform(with_months_on_book)
        .transform(with_installments_missed)
        .transform(with_first_missed_date)
        .transform(with_days_past_due)
    )


def to_silver(
    bronze: DataFrame, types: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Enforce the schema, fill numeric nulls and add delinquency metrics. No rows are dropped."""
    return with_delinquency(fill_numeric_nulls(enforce_schema(bronze, types)))
