"""Readers and writers for ledger CSV files with a header row."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    from_csv,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from loanmart.functions.csv_text import split_csv_line
from loanmart.schema import SOURCE_SCHEMA, resolve_ledger_columns

# RFC 4180 CSV that preserves text exactly: doubled quotes, literal backslashes and no trimming. A
# header that does not match the schema fails the read instead of mapping columns by position.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}

# Output files may contain multiline values. That makes them unsplittable, so keep them small.
MAX_ROWS_PER_FILE = 500_000
STORED_CSV_OPTIONS = CSV_OPTIONS | {
    "multiLine": "true",
    "lineSep": "\n",
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
}

FILE_ERROR_COLUMN = "file_fault"

# Streaming requires a fixed schema. Spark throws and catches an exception for each missing field,
# so the schema is no wider than the ledger. Extra fields are parsed from the raw record text.
_SOURCE_FIELD_COUNT = len(SOURCE_SCHEMA)
# Number of fields in a wide record parsed with the reader options. The rest are split on commas.
_PARSED_FIELD_COUNT = 32


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, **options
) -> DataFrame:
    """Read a CSV file or folder as strings, or infer the schema at the cost of a second scan.

    Large files are split across tasks. Pass `multiLine="true"` if values contain line breaks; each
    file is then read by a single task.
    """
    return spark.read.options(**CSV_OPTIONS | options).csv(
        path, inferSchema=infer_types
    )


def read_ledger_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the source ledger as strings, resolving columns by name and keeping extra columns."""
    return resolve_ledger_columns(read_csv(spark, path, **options))


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read files whose headers may differ as `file_id` (the path), `line_no` and `csv_line`.

    `line_no` increases monotonically within each file but is not consecutive, so tasks can number
    their input splits independently.
    """
    partition_row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    # A block of n bytes has at most n + 1 lines, so doubling its offset prevents collisions.
    block_start = col("_metadata.file_block_start") * 2
    return spark.read.text(input_dir).select(
        col("_metadata.file_path").alias("file_id"),
        (block_start + partition_row_index).alias("line_no"),
        col("value").alias("csv_line"),
    )


def write_ledger_csv(ledger_df: DataFrame, path: str) -> None:
    """Export a ledger as at least one file per core, to be read with `STORED_CSV_OPTIONS`."""
    rows_per_core = (
        ledger_df.count() // ledger_df.sparkSession.sparkContext.defaultParallelism + 1
    )
    writer = ledger_df.write.options(**STORED_CSV_OPTIONS)
    writer.option("maxRecordsPerFile", min(rows_per_core, MAX_ROWS_PER_FILE)).csv(path)


def stream_ledger_csv(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Stream ledger files from a folder, resolving each file's columns from its own header.

    Column matching ignores order and case. If a file has missing or duplicate ledger columns, its
    rows get a null `snapshot_date` and an error message in `FILE_ERROR_COLUMN`. Each file is read
    from the start by a single task, which maps fields using only Arrow column selection.
    """
    options = CSV_OPTIONS | options | {"header": "false", "multiLine": "true"}
    options["columnNameOfCorruptRecord"] = "record"
    field_names = [f"field_{index}" for index in range(_SOURCE_FIELD_COUNT)]
    input_schema = ", ".join(f"{name} string" for name in [*field_names, "record"])
    raw_df = spark.readStream.schema(input_schema).options(**options).csv(input_dir)
    required = [name.lower() for name in SOURCE_SCHEMA.names]
    output_schema = StructType(list(SOURCE_SCHEMA)).add(FILE_ERROR_COLUMN, StringType())

    def resolve_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, header = None, []
        for batch in batches:
            for file_path in batch["file_path"].unique():
                rows = batch.filter(pc.equal(batch["file_path"], file_path))
                if file_path.as_py() != path:
                    [header_row] = rows.slice(0, 1).to_pylist()
                    fields = [*map(header_row.get, field_names), *header_row["further"]]
                    header = [(field or "").lower() for field in fields]
                    path, rows = file_path.as_py(), rows.slice(1)
                invalid_columns = [name for name in required if header.count(name) != 1]
                null_columns = (
                    {*invalid_columns, "snapshot_date"} if invalid_columns else ()
                )
                nulls = pa.nulls(len(rows), pa.string())
                columns = [
                    (
                        nulls
                        if name in null_columns
                        else _get_field_at(rows, header.index(name))
                    )
                    for name in required
                ]
                error_message = f"{path} lacks or repeats {', '.join(invalid_columns)}"
                columns.append(
                    pa.repeat(error_message, len(rows)) if invalid_columns else nulls
                )
                yield pa.record_batch(columns, names=output_schema.names)

    extra_fields = _get_extra_fields(col("record"), options).alias("further")
    return raw_df.select(*field_names, extra_fields, "_metadata.file_path").mapInArrow(
        resolve_columns, output_schema
    )


def _get_extra_fields(record: Column, options: dict) -> Column:
    """Return the fields beyond the fixed schema. As with schema fields, empty values are null."""
    text = btrim(record, lit("\r\n"))
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    fields = F.slice(split_csv_line(text), _PARSED_FIELD_COUNT + 1, comma_count)
    normalized = transform(fields, lambda field: when(field != "", field))
    overflow_fields = when(comma_count >= _PARSED_FIELD_COUNT, normalized).otherwise(
        array()
    )
    extra_fields = concat(_parse_extra_fields(text, options), overflow_fields)
    # Never return null: for each row, Spark's Arrow writer rescans all preceding null lists.
    return coalesce(when(isnotnull(record), extra_fields), array())


def _parse_extra_fields(text: Column, options: dict) -> Column:
    """Parse a record, padded to avoid missing fields, and return those beyond the fixed schema."""
    field_names = [f"field_{index}" for index in range(_PARSED_FIELD_COUNT)]
    padding = options.get("sep", options.get("delimiter", ",")) * _PARSED_FIELD_COUNT
    schema = ", ".join(f"{name} string" for name in field_names)
    parsed = from_csv(concat(text, lit(padding)), schema, options)
    extra_names = field_names[_SOURCE_FIELD_COUNT:]
    # Pass the record as a lambda argument so it is parsed once rather than once per field.
    return transform(array(parsed), lambda row: array(*map(row.getField, extra_names)))[
        0
    ]


def _get_field_at(batch: pa.RecordBatch, index: int) -> pa.Array:
    """Return each record's field at `index`, or null if the record has too few fields."""
    if index < _SOURCE_FIELD_COUNT:
        return batch[index]
    extras = batch["further"]
    indices = pc.add(extras.offsets[:-1], index - _SOURCE_FIELD_COUNT)
    return extras.values.take(
        pc.if_else(pc.less(indices, extras.offsets[1:]), indices, None)
    )
