"""Parsing of delivered CSV files from a DataFrame of lines: `file_id`, `line_no`, `csv_line`.

Files have different headers, so Spark's CSV reader cannot read them together. Each line is joined
to its file's header instead, which lets a file of any size be processed in parallel.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    bit_and,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    translate,
    trim,
    when,
)

from loanmart.functions.csv_text import (
    split_csv_line,
    compatible_type_mask,
    preferred_type,
)
from loanmart.functions.parsing import to_text
from loanmart.schema import LEDGER_COLUMNS, SILVER_SCHEMA
from loanmart.sources.small_tables import collect_small


def find_file_headers(lines: DataFrame) -> DataFrame:
    """Return `header_line_no` and `header` from each file's first non-blank line."""
    first_line = F.min(struct("line_no", "csv_line")).alias("first")
    return (
        _drop_blank_lines(lines)
        .groupBy("file_id")
        .agg(first_line)
        .select(
            "file_id",
            col("first.line_no").alias("header_line_no"),
            split_csv_line(col("first.csv_line")).alias("header"),
        )
    )


def validate_headers(headers: DataFrame) -> DataFrame:
    """Check that each header contains every ledger column exactly once, ignoring ASCII case.

    Adds `accepted`, the `missing` and `repeated` columns, and the ledger columns' `positions`.
    """
    required_cols = lit(LEDGER_COLUMNS)

    def count_occurrences(name: Column) -> Column:
        return size(
            F.filter("names", lambda header_name: header_name == _ascii_lower(name))
        )

    def find_position(name: Column) -> Column:
        return array_position("names", _ascii_lower(name)).cast("int") - 1

    return (
        headers.withColumn("names", transform("header", _ascii_lower))
        .withColumns(
            {
                "missing": F.filter(
                    required_cols, lambda name: count_occurrences(name) == 0
                ),
                "repeated": F.filter(
                    required_cols, lambda name: count_occurrences(name) > 1
                ),
                "positions": transform(required_cols, find_position),
            }
        )
        .withColumn("accepted", size("missing") + size("repeated") == 0)
        .drop("names")
    )


def parse_records(lines: DataFrame, validated_headers: DataFrame) -> DataFrame:
    """Parse the accepted files' records by column name, preserving the raw string values.

    Empty and missing fields are null. Named columns outside the ledger schema go into `extra`, as
    an array of name/value structs.
    """
    # Most headers have no extra columns, so null them out rather than carry them through the join.
    header = when(size("header") > len(LEDGER_COLUMNS), col("header"))
    records = _get_data_records(
        lines, validated_headers.filter("accepted").withColumn("header", header)
    )

    def get_field(position: Column) -> Column:
        return to_text(get("fields", position))

    def to_entry(name: Column, position: Column) -> Column:
        return struct(name.alias("name"), get_field(position).alias("value"))

    def is_extra(entry: Column, position: Column) -> Column:
        return (entry["name"] != "") & ~array_contains("positions", position)

    extra = F.filter(transform("header", to_entry), is_extra)
    return records.select(
        "file_id",
        "line_no",
        *[
            get_field(col("positions")[i]).alias(name)
            for i, name in enumerate(LEDGER_COLUMNS)
        ],
        extra.alias("extra"),
    )


def expand_extra_columns(records: DataFrame) -> DataFrame:
    """Expand `extra` from `parse_records` into lowercase columns, null where a file lacks them.

    Duplicate header names use the first occurrence. Names in the silver schema are skipped.
    """
    names = transform(col("extra.name"), _ascii_lower)
    name_rows = collect_small(
        records.select(explode(names)).distinct(), "extra columns"
    )
    extra = sorted({row[0] for row in name_rows}.difference(SILVER_SCHEMA.names))
    values = [
        get("extra.value", array_position(names, name).cast("int") - 1)
        for name in extra
    ]
    return records.select(*LEDGER_COLUMNS, *values).toDF(*LEDGER_COLUMNS, *extra)


def infer_column_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer each file's column types from all values, without sampling."""
    values = _get_data_records(lines, headers).select(
        "file_id", posexplode_outer("fields").alias("position", "value")
    )
    column_stats = (
        values.filter(col("value") != "")
        .groupBy("file_id", "position")
        .agg(
            bit_and(compatible_type_mask(col("value"))).alias("types"),
            count("*").alias("value_count"),
        )
    )
    columns = headers.select("file_id", posexplode("header").alias("position", "name"))
    return columns.join(column_stats, ["file_id", "position"], "left").select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        to_text(col("name")).alias("column_name"),
        preferred_type(col("types")).alias("inferred_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def _get_data_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return (
        _drop_blank_lines(lines)
        .join(headers, "file_id")
        .filter(col("line_no") > col("header_line_no"))
        .withColumn("fields", split_csv_line(col("csv_line")))
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(trim("csv_line") != "")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
