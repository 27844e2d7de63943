"""Persist a silver store's declared or inferred column types to keep them stable across runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from loanmart.operators.ledger import infer_types
from loanmart.schema import SILVER_SCHEMA
from loanmart.sources.snapshots import SnapshotStore

ColumnTypes = Mapping[str, DataType]

_TYPES_FILE = "_types.json"


def read_stored_types(silver: SnapshotStore) -> dict[str, DataType]:
    """Return the column types stored by earlier runs, keyed by lowercase column name."""
    schema = StructType.fromJson(silver.folder.read_json(_TYPES_FILE, {"fields": []}))
    return {field.name: field.dataType for field in schema}


def resolve_and_store_types(
    silver: SnapshotStore, df: DataFrame, declared: ColumnTypes | None = None
) -> ColumnTypes:
    """Return the types that override or extend the ledger defaults, and store them for later runs.

    Declared types take precedence over stored ones. For an extra column of `df` with neither, the
    type is inferred from all its values, which costs one scan. Column names are case-insensitive.
    """
    stored = read_stored_types(silver)
    types = stored | {
        name.lower(): data_type for name, data_type in (declared or {}).items()
    }
    known_columns = {*types, *(name.lower() for name in SILVER_SCHEMA.names)}
    inferred = infer_types(
        df, [name for name in df.columns if name.lower() not in known_columns]
    )
    types |= {name.lower(): data_type for name, data_type in inferred.items()}
    if types != stored:
        schema = StructType([StructField(*item) for item in types.items()])
        silver.folder.write_json(_TYPES_FILE, schema.jsonValue())
    return types
