"""Helpers to create and collect small, bounded tables, such as job arguments, on the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 200_000


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow so Spark knows its exact size and needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_small(df: DataFrame, description: str) -> list[Row]:
    """Collect a DataFrame to the driver, raising ValueError if it exceeds `MAX_SMALL_ROWS`."""
    rows = df.take(MAX_SMALL_ROWS + 1)
    if len(rows) > MAX_SMALL_ROWS:
        raise ValueError(f"expected at most {MAX_SMALL_ROWS} {description}")
    return rows
