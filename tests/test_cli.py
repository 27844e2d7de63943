import csv
from datetime import date

import pytest

from loanmart.cli import main
from loanmart.schema import LEDGER_COLUMNS
from tests.building import (
    make_change,
    make_changes_df,
    collect_sorted_column,
    make_loan_history,
    month,
    make_row,
)


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "inbox" / "ledger.csv"
    path.parent.mkdir()
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, LEDGER_COLUMNS)
        writer.writeheader()
        writer.writerows(make_loan_history("007", [0, 0, 0, 0, 0, 100, 200, 300]))
        writer.writerow(make_row(snapshot_date="2023-7-15"))
    return path


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main([*command.split(), "--mart", str(tmp_path / "mart")])


@pytest.mark.parametrize(
    "day", ["", "--snapshotdate 2023-02-30", "--snapshotdate 1/3/24"]
)
def test_ingest_requires_valid_snapshot_date(run, source, mart, day):
    with pytest.raises(SystemExit):
        run(f"ingest --source {source} {day}")
    assert mart.bronze.days() == []


def test_processes_single_day_through_each_stage(run, source, mart, caplog):
    run(f"ingest --source {source} --snapshotdate 2023-07-15")
    run("silver --day 2023-07-15")
    run("labels --day 2023-07-15 --dpd 60")
    assert mart.gold.read().collect() == [
        ("L1", "C1", 0, "60dpd_6mob", date(2023, 7, 15))
    ]
    assert "bronze 2023-07-15: 1 rows in, 1 stored" in caplog.text


def test_builds_mart_applies_corrections_and_generates_reports(
    spark, run, source, mart, tmp_path, capsys
):
    run(f"backfill --source {source} --start 2023-06-01 --end 2023-07-01")
    run(f"catch-up --source {source} --start 2023-06-01 --run-date 2023-08-10")
    run("inspect")
    assert "|007|C1|1|30dpd_6mob|2023-07-01|1|" in capsys.readouterr().out.replace(
        " ", ""
    )

    make_changes_df(spark, [make_change(1, "update", loan_id="007")]).write.parquet(
        f"{tmp_path}/changes"
    )
    run(f"refresh --changes {tmp_path}/changes")
    run(f"curve --output {tmp_path}/curve")
    assert sorted(spark.read.parquet(f"{tmp_path}/curve").collect()) == [
        (5, 1),
        (6, 0),
        (7, 1),
    ]
    run("audit")
    assert "true" not in capsys.readouterr().out

    run("reports --start 2023-06-01 --end 2023-08-01")
    spells_df = spark.read.parquet(f"{tmp_path}/mart/reports/delinquency_spells")
    assert collect_sorted_column(spells_df, "outcome") == ["cured", "ongoing"]


def test_stream_processes_available_inbox_files(spark, run, source, tmp_path):
    run(f"stream labels --inbox {source.parent} --root {tmp_path}/job --mob 5")
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/job/gold"), "snapshot_date"
    ) == [month(5)]


def test_streaming_output_can_be_read_compacted_and_repaired(
    run, source, mart, tmp_path, capsys
):
    run(
        f"stream landing --inbox {source.parent} --root {tmp_path}/job --type balance=decimal(9,2)"
    )
    run(f"curve --silver {tmp_path}/job/silver")
    assert "|6|0.5|" in capsys.readouterr().out.replace(" ", "")
    run(f"compact --root {tmp_path}/job")
    assert dict(mart.silver.read().dtypes)["balance"] == "decimal(9,2)"
    run("repair")
    assert collect_sorted_column(mart.gold.read(), "loan_id") == ["007", "L1"]


def test_backfills_mixed_header_files_with_declared_types(run, source, mart):
    extended_row = make_row(fee=None, Branch="007")
    lines = [extended_row, (value or "" for value in extended_row.values())]
    source.with_name("extended.csv").write_text("\n".join(map(",".join, lines)))
    type_args = "--type fee=double --type branch=string"
    date_args = "--start 2023-07-01 --end 2023-07-01"
    run(f"backfill --source {source.parent} --mixed-headers {type_args} {date_args}")
    actual = mart.silver.read().select("loan_id", "fee", "branch").collect()
    assert sorted(actual) == [("007", 0, None), ("L1", 0, "007")]


def test_rerun_reprocesses_late_arriving_rows(spark, source, tmp_path, capsys):
    for _ in range(2):
        main(
            f"stream close --inbox {source.parent} --root {tmp_path}/job --min-rows 1".split()
        )
        source.with_name("again.csv").write_text(source.read_text())
    main(["rerun", "--root", f"{tmp_path}/job"])
    assert "2023-06-01: 0 labels" in capsys.readouterr().out


def test_validates_input_files(spark, source, tmp_path, caplog):
    main(["validate", "--source", str(source), "--root", str(tmp_path)])
    assert "9 rows accepted, 0 quarantined" in caplog.text
    source.with_name("short.csv").write_text("loan_id\nL1\n")
    main(["deliveries", "--inbox", str(source.parent), "--root", str(tmp_path)])
    assert "9 landed records" in caplog.text and "1 rejected files" in caplog.text


def test_runs_query_by_name(spark, small_tables, capsys):
    main(["query", "skipped_rows_audit", "--tables", small_tables])
    assert "not_month_start" in capsys.readouterr().out
