"""Schemas for the ledger, its change feed and the bronze, silver and gold stores."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Ledger columns in file order, with the data types used from the silver layer onward.
LEDGER_TYPES: dict[str, DataType] = {
    "loan_id": StringType(),
    "Customer_ID": StringType(),
    "loan_start_date": DateType(),
    "tenure": IntegerType(),
    "installment_num": IntegerType(),
    "loan_amt": FloatType(),
    "due_amt": FloatType(),
    "paid_amt": FloatType(),
    "overdue_amt": FloatType(),
    "balance": FloatType(),
    "snapshot_date": DateType(),
}
LEDGER_COLUMNS = list(LEDGER_TYPES)
_LEDGER_STRING_TYPES = dict.fromkeys(LEDGER_COLUMNS, StringType())


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SOURCE_SCHEMA = _build_schema(**_LEDGER_STRING_TYPES)
BRONZE_SCHEMA = _build_schema(**_LEDGER_STRING_TYPES | {"snapshot_date": DateType()})
SILVER_SCHEMA = _build_schema(
    **LEDGER_TYPES,
    mob=IntegerType(),
    installments_missed=IntegerType(),
    first_missed_date=DateType(),
    dpd=IntegerType(),
)
GOLD_SCHEMA = _build_schema(
    loan_id=StringType(),
    Customer_ID=StringType(),
    label=IntegerType(),
    label_def=StringType(),
    snapshot_date=DateType(),
)
CHANGES_SCHEMA = _build_schema(
    change_id=LongType(),
    posted_at=TimestampType(),
    change_kind=StringType(),
    **_LEDGER_STRING_TYPES,
)
CORRECTED_SCHEMA = StructType([*BRONZE_SCHEMA, StructField("change_id", LongType())])


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by the ledger schema."""


def resolve_ledger_columns(df: DataFrame) -> DataFrame:
    """Match ledger columns by name, ignoring order and case, and apply their canonical names."""
    input_names = {name.lower(): name for name in df.columns}
    missing = [name for name in LEDGER_COLUMNS if name.lower() not in input_names]
    if missing:
        raise MissingColumnsError(f"the ledger lacks the columns {', '.join(missing)}")
    renames = {
        input_names[name.lower()]: name
        for name in LEDGER_COLUMNS
        if name not in df.columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def quoted(name: str) -> str:
    """Quote a column name from a file header so Spark does not treat dots as nested fields."""
    return "`" + name.replace("`", "``") + "`"
