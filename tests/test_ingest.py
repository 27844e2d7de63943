"""Ingestion tests. The malformed dates and values are synthetic test data."""

import csv
import time
import re
from collections import defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from loanmart.plans.ingest import (
    ingest_csv_files,
    ingest_day,
    process_ingest_requests,
    validate_ledger,
)
from loanmart.queries import checks, jobs
from loanmart.schema import LEDGER_COLUMNS
from loanmart.sources.small_tables import create_small_table
from tests.building import collect_sorted_column, make_ledger_df, month, make_row
from tests.comparing import assert_same_rows

HEADER = ",".join(LEDGER_COLUMNS)


def test_rejects_malformed_date_before_reading_source(mart):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        ingest_day("no-such-file.csv", mart.bronze, "1/3/24")


def test_duplicate_requests_ingest_snapshot_once(spark, mart):
    days = ["2023-07-01", "2023-7-1", "2023-07-02", "2023-02-30", None]
    requests_df = create_small_table(
        spark, enumerate(days), "request_id bigint, snapshotdate string"
    )
    results_df = process_ingest_requests(
        make_ledger_df(spark, [make_row(), make_row()]), mart.bronze, requests_df
    )
    assert sorted(results_df.collect()) == [
        (0, "landed", month(6), 2),
        (1, "landed", month(6), 2),
        (2, "landed", date(2023, 7, 2), 0),
        (3, "rejected", None, None),
        (4, "rejected", None, None),
    ]
    assert mart.bronze.row_counts() == {month(6): 2, date(2023, 7, 2): 0}


def test_validation_accepts_or_rejects_every_row(spark, tmp_path):
    rows = [
        make_row(),
        make_row(),
        make_row(Customer_ID="", due_amt="NaN"),
        make_row(snapshot_date="1/3/23"),
    ]
    result = validate_ledger(make_ledger_df(spark, rows), str(tmp_path))
    assert (result.accepted_count, result.rejected_count) == (2, 2)
    assert collect_sorted_column(result.accepted, "snapshot_date") == [month(6)] * 2
    assert collect_sorted_column(result.rejected, "faults") == [
        "Customer_ID:missing,due_amt:unreadable",
        "snapshot_date:unreadable",
    ]


def test_validation_starts_writing_before_input_is_exhausted(spark, tmp_path, settings):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    settings(max_writers_key, "0")
    spark.conf.unset(max_writers_key)
    early_write_count = spark.sparkContext.accumulator(0)

    def detect_early_write(batches):
        for batch in batches:
            yield from [batch] * 20
        deadline = time.monotonic() + 20
        while not any(tmp_path.rglob("part-*")) and time.monotonic() < deadline:
            time.sleep(0.05)
        early_write_count.add(any(tmp_path.rglob("part-*")))

    ledger_df = make_ledger_df(spark, [make_row(), make_row(tenure="")] * 500).coalesce(
        1
    )
    result = validate_ledger(
        ledger_df.mapInArrow(detect_early_write, ledger_df.schema), str(tmp_path)
    )
    assert (result.accepted_count, result.rejected_count) == (10_000, 10_000)
    assert early_write_count.value == 1
    assert spark.conf.get(max_writers_key, None) is None


def test_ingests_extra_columns_and_reports_invalid_headers(spark, tmp_path):
    long_note = '"' + 'a"",' * 50_000 + '"'
    lines = [
        (1, 1, f"note,{HEADER},,note"),
        (1, 2, f"{long_note},L1,,,,,,,,,,,unnamed,second,beyond"),
        (2, 1, HEADER.replace("tenure", "BALANCE")),
    ]
    lines = create_small_table(
        spark, lines, "file_id bigint, line_no bigint, csv_line string"
    )
    result = ingest_csv_files(lines, str(tmp_path))
    assert result.accepted.first().extra == [
        ("note", 'a",' * 50_000),
        ("note", "second"),
    ]
    assert result.rejected.collect() == [(2, ["tenure"], ["balance"])]


def test_csv_parsing_matches_python_csv_module(spark, tables):
    required_columns = [name.lower() for name in LEDGER_COLUMNS]
    expected_rows, rejected_file_ids = [], []
    for file_id, (header, *records) in build_source_files(tables).items():
        columns = [name.lower() for name in header]
        if any(columns.count(name) != 1 for name in required_columns):
            rejected_file_ids.append(file_id)
            continue
        for record in records:
            values = dict(zip(columns, record, strict=False))
            expected_rows.append(
                [file_id, *(values.get(name) or None for name in required_columns)]
            )
    assert_same_rows(jobs.csv_files_ingest(spark, tables).collect(), expected_rows)
    assert collect_sorted_column(
        jobs.rejected_csv_files(spark, tables), "file_id"
    ) == sorted(rejected_file_ids)


def test_inferred_types_match_reference_parsers(spark, tables):
    expected = []
    for file_id, (header, *records) in build_source_files(tables).items():
        for index, name in enumerate(header):
            values = [
                record[index] for record in records if record[index:] and record[index]
            ]
            matching_types = (
                dtype
                for dtype in REFERENCE_PARSERS
                if values and all(fits(dtype, v) for v in values)
            )
            inferred_type = next(matching_types, "string")
            expected.append(
                (file_id, index + 1, name or None, inferred_type, len(values))
            )
    assert_same_rows(checks.scan_csv(spark, tables).collect(), expected)


def build_source_files(tables):
    lines = (
        pq.read_table(f"{tables}/ledger_csv_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    )
    files = defaultdict(list)
    for line in lines:
        if line["csv_line"].strip(" "):
            files[line["file_id"]] += csv.reader([line["csv_line"]])
    return files


REFERENCE_PARSERS = {
    "int": lambda text: re.fullmatch(r"[+-]?\d+", text)
    and int(text) in range(-(2**31), 2**31),
    "bigint": lambda text: re.fullmatch(r"[+-]?\d+", text)
    and int(text) in range(-(2**63), 2**63),
    "double": lambda text: [float(text)],
    "date": lambda text: datetime.strptime(text.strip(), "%Y-%m-%d"),
    "timestamp": lambda text: (
        fits("date", text)
        or datetime.strptime(text.strip().replace("T", " "), "%Y-%m-%d %H:%M:%S")
    ),
}


def fits(dtype, text):
    try:
        return text.isascii() and bool(REFERENCE_PARSERS[dtype](text))
    except ValueError:
        return False
