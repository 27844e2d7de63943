"""Small edge-case input tables with far more malformed data and skew than a real ledger.

All values, including the corrupted ones, are synthetic.
"""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanmart.schema import CHANGES_SCHEMA, LEDGER_COLUMNS, SOURCE_SCHEMA
from tests.building import make_change, make_loan_history, month, make_row

EDGE_CASE_IDS = [
    *(
        None,
        "",
        " ",
        " L1",
        "L1 ",
        "l1",
        "007",
        "7",
        "#1",
        "null",
        "LÅN",
        "\U0001f4b0",
        "￮",
    ),
    *("a,b", 'say "x"', '"', '""', '",', "back\\", '\\"'),
    *("tab\t", "two\nlines", "cr\r\nlf", "end\r"),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "nan",
        "n/a",
        "6.0",
        "6.9",
        "+6",
        " 6 ",
        "\t10\n",
        "06",
        "-1",
        "-0.0",
    ),
    *(
        "1e1",
        "1.25e+03",
        ".5",
        "5.",
        "300.6",
        "100.2",
        "0.125",
        "1,250.00",
        "$5",
        "٣",
        "x" * 5000,
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "soon",
        "2023",
        "2023-7",
        "2023-7-1",
        " 2023-07-01 ",
        "2023-02-30",
        "0000-00-00",
    ),
    *(
        "1/7/23",
        "20230701",
        "+2023-07-01",
        "02023-07-01",
        "2023-07-15",
        "2024-02-29",
        "2024-06-15",
    ),
    *(
        "2023-07-01 00:00:00",
        "2024-12-01T00:00:00.000",
        "2023-07-01 09:30:00",
        "2023-07-01 x",
    ),
    *("2023-07-1T", "2023-07-01x", "2023-07 00:00:00", "1999-12-01", "2031-01-01"),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    ledger = _generate_ledger(rng)
    ingest_dates = [
        "2023-07-01",
        "2023-7-1",
        "2024-06-15",
        "2030-01-01",
        "0999-01-01",
        *EDGE_CASE_DATES,
    ]
    date_ranges = [
        ("2023-01-01", "2024-12-01"),
        ("2023-03-15", "2023-3-10"),
        ("2023-03-15", "2023-1-1"),
    ]
    date_ranges += [(day, "2023-09-30") for day in EDGE_CASE_DATES]
    label_rules = [
        (30, 6),
        (30, 6),
        (0, 6),
        (-5, 1),
        (90, 10),
        (30, 99),
        (None, 6),
        (45, None),
        (1, 0),
    ]
    tables = {
        "loan_ledger": pa.Table.from_pylist(ledger, to_arrow_schema(SOURCE_SCHEMA)),
        "ledger_changes": pa.Table.from_pylist(
            _generate_changes(rng, ledger), to_arrow_schema(CHANGES_SCHEMA)
        ),
        "ledger_csv_lines": pa.Table.from_pylist(_generate_csv_lines(rng, ledger)),
        "ingest_requests": _make_table_with_ids(
            "request_id", snapshotdate=ingest_dates
        ),
        "backfill_requests": _make_table_with_ids(
            "request_id",
            start_date=[r[0] for r in date_ranges],
            end_date=[r[1] for r in date_ranges],
        ),
        "label_definitions": _make_table_with_ids(
            "definition_id",
            dpd=pa.array([rule[0] for rule in label_rules], pa.int32()),
            mob=pa.array([rule[1] for rule in label_rules], pa.int32()),
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


def _generate_ledger(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(150):
        arrears = [0]
        for _ in range(rng.randint(2, 13)):
            prev_overdue = arrears[-1]
            arrears.append(
                rng.choice(
                    [0, 0, 0, -50, prev_overdue, prev_overdue + 50, prev_overdue + 100]
                )
            )
        rows += make_loan_history(
            f"L{i}",
            [None if rng.random() < 0.06 else overdue for overdue in arrears],
            start=rng.randint(-5, 23),
            Customer_ID="BIG" if rng.random() < 0.33 else f"C{rng.randint(1, 70)}",
            loan_amt=rng.choice([1000, 2000, 10000, rng.randint(1, 20000)]),
            tenure=rng.choice([3, 10, 10, 12]),
        )
    rows += [_corrupt_row(rng, row) for row in rng.sample(rows, 500)]
    rows += rng.sample(rows, 60)
    rows += [
        make_row(loan_id=raw_id, Customer_ID=raw_id, snapshot_date=month(23))
        for raw_id in EDGE_CASE_IDS
    ]
    rows += [
        make_row(loan_id="HOT", balance=rng.randint(1, 50))
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def _corrupt_row(rng: random.Random, source_row: dict) -> dict:
    def get_edge_cases(column: str) -> list:
        values_by_suffix = {
            "id": EDGE_CASE_IDS,
            "ID": EDGE_CASE_IDS,
            "date": EDGE_CASE_DATES,
        }
        return values_by_suffix.get(column.rpartition("_")[2], EDGE_CASE_NUMBERS)

    columns = rng.sample(LEDGER_COLUMNS, 2)
    return source_row | {
        column: rng.choice(get_edge_cases(column)) for column in columns
    }


def _generate_changes(rng: random.Random, ledger: list[dict]) -> list[dict]:
    kinds = ["insert", "insert", "update", "update", "delete", "delete", "UPDATE", None]
    target_rows = rng.sample(ledger, 150)
    changes = []
    for i in range(300):
        target_row = rng.choice(target_rows)
        values = _corrupt_row(rng, target_row | {"overdue_amt": rng.choice([0, 200])})
        hour = rng.choice([0, 23, 24, 11_711, 11_712, rng.randint(-5_000, 15_000)])
        changes.append(make_change(i - 20, rng.choice(kinds), hour, **values))
    changes += rng.choices(changes, k=40) + changes[:1] * 150
    rng.shuffle(changes)
    return changes


def _generate_csv_lines(rng: random.Random, ledger: list[dict]) -> list[dict]:
    headers = [
        LEDGER_COLUMNS,
        [name.upper() for name in reversed(LEDGER_COLUMNS)],
        ["note", *LEDGER_COLUMNS, "", "note"],
        LEDGER_COLUMNS[:-1],
        [*LEDGER_COLUMNS, "LOAN_ID"],
        [" loan_id", *LEDGER_COLUMNS[1:]],
    ]
    files = [[], ["", "  "], [",".join(LEDGER_COLUMNS)]]
    for header in headers * 2:
        records = [header]
        for source_row in rng.sample(ledger, rng.choice([2, 40])):
            values = {name.lower(): value for name, value in source_row.items()}
            fields = [values.get(name.lower(), "extra") for name in header] + ["beyond"]
            records.append(
                fields[: rng.choice([len(header)] * 6 + [3, len(header) + 1])]
            )
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        files.append(
            ["  ", *[_format_csv_line(record, quoting) for record in records], ""]
        )
    lines = [
        {"file_id": file_id, "line_no": 3 * line_no - 5, "csv_line": line}
        for file_id, file in enumerate(files)
        for line_no, line in enumerate(file)
    ]
    rng.shuffle(lines)
    return lines


def _format_csv_line(fields: list, quoting: int) -> str:
    buffer = io.StringIO()
    sanitized_fields = [
        (field or "").replace("\n", " ").replace("\r", " ") for field in fields
    ]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(sanitized_fields)
    return buffer.getvalue()


def _make_table_with_ids(id_column: str, **columns: list) -> pa.Table:
    table = pa.table(columns)
    return table.add_column(0, id_column, pa.array(range(len(table))))
