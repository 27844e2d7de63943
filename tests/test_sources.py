from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from loanmart.operators.ledger import with_day
from loanmart.schema import BRONZE_SCHEMA, LEDGER_COLUMNS
from loanmart.sources import snapshots
from loanmart.sources.ledger_csv import read_csv, read_csv_lines, read_ledger_csv
from loanmart.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from loanmart.sources.small_tables import MAX_SMALL_ROWS, collect_small
from loanmart.sources.snapshots import MissingSnapshotError, SnapshotStore
from tests.awkward_tables import EDGE_CASE_IDS
from tests.building import collect_sorted_column, make_ledger_df, month, make_row
from tests.comparing import assert_same_rows

JULY, AUGUST = month(6), month(7)


@pytest.fixture(params=["csv", "parquet"])
def store(request, spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"), BRONZE_SCHEMA, request.param)
    store.replace(build_dated_ledger(spark, A=JULY, B=AUGUST), [JULY, AUGUST])
    return store


def build_dated_ledger(spark, **days):
    rows = [
        make_row(loan_id=loan_id, snapshot_date=day) for loan_id, day in days.items()
    ]
    return with_day(make_ledger_df(spark, rows))


def test_replace_overwrites_only_requested_partitions(spark, store):
    for _ in range(2):
        assert store.replace(
            build_dated_ledger(spark, C=JULY, D=JULY, E=AUGUST), [JULY]
        ) == {JULY: 2}
    assert collect_sorted_column(store.read(), "loan_id") == ["B", "C", "D"]
    assert store.row_counts() == {JULY: 2, AUGUST: 1}


def test_replace_clears_requested_partitions_without_input_rows(spark, store):
    assert store.replace(build_dated_ledger(spark), [JULY, month(8)]) == {
        JULY: 0,
        month(8): 0,
    }
    assert store.read([JULY, month(8)]).collect() == []
    assert collect_sorted_column(store.read(), "loan_id") == ["B"]
    assert store.lacking([JULY, month(8), month(9)]) == [month(9)]


def test_replace_defaults_to_partitions_present_in_input(spark, store):
    early_date = date(999, 1, 1)
    assert store.replace(build_dated_ledger(spark, C=AUGUST, D=early_date, E=None)) == {
        early_date: 1,
        AUGUST: 1,
    }
    assert collect_sorted_column(store.read(), "snapshot_date") == [
        early_date,
        JULY,
        AUGUST,
    ]


def test_read_raises_for_missing_or_incomplete_snapshots(store):
    with pytest.raises(MissingSnapshotError, match="2023-09-01"):
        store.read([JULY, month(8)])
    Path(store.path(month(8))).mkdir()
    assert store.finished_days() == [JULY, AUGUST]
    with pytest.raises(MissingSnapshotError, match="2023-09-01"):
        store.read()


def test_failed_write_preserves_existing_snapshot(store):
    failing_df = store.read().withColumn("tenure", raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        store.replace(failing_df, [JULY], rebalance=False)
    assert collect_sorted_column(store.read(), "loan_id") == ["A", "B"]


def test_inexact_row_counts_raise_without_clearing_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(snapshots, "_COUNTER_ROOM", 3)
    days = {f"L{n}": month(n) for n in range(4, 9)}
    with pytest.raises(RuntimeError, match="exactly"):
        store.replace(build_dated_ledger(spark, **days), days.values())
    stored_df = spark.read.load(store.root, store.file_format, header=True)
    assert collect_sorted_column(stored_df, "loan_id") == list(days)


def test_read_merges_partition_schemas_by_column_name(spark, store):
    reordered_df = build_dated_ledger(spark, C=AUGUST).select(
        lit("x").alias("a.note"), *LEDGER_COLUMNS[::-1]
    )
    store.replace(reordered_df, [AUGUST])
    rows = store.read().collect()
    assert {(row.loan_id, row.tenure, row["a.note"]) for row in rows} == {
        ("A", "10", None),
        ("C", "10", "x"),
    }


def test_read_combines_partitions_with_skewed_sizes(spark, store):
    store.replace(
        build_dated_ledger(spark, **{f"L{n}": JULY for n in range(50)}),
        [JULY, month(8)],
    )
    assert collect_sorted_column(store.read(), "snapshot_date") == [JULY] * 50 + [
        AUGUST
    ]


def test_standard_spark_reader_loads_store(spark, store):
    df = spark.read.load(store.root, store.file_format, header=True)
    assert collect_sorted_column(df, "snapshot_date") == [JULY, AUGUST]


def test_standard_spark_reader_infers_columns_of_empty_snapshot(spark, store):
    store.replace(build_dated_ledger(spark), [month(8)])
    df = spark.read.load(store.path(month(8)), store.file_format, header=True)
    assert df.columns == LEDGER_COLUMNS[:-1] and df.isEmpty()


def test_new_store_returns_empty_dataframe_with_schema(mart):
    assert mart.gold.read().columns == mart.gold.schema.names
    assert mart.gold.read().collect() == []


def test_bronze_round_trips_arbitrary_strings(spark, mart):
    special_chars = ' ,"\\#\n\r\t\0\ufeffé'
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product(special_chars, repeat=length)
    ]
    values += [*EDGE_CASE_IDS, "x" * 100_000]
    rows = [make_row(loan_id=value, tenure=value, balance=value) for value in values]
    mart.bronze.replace(with_day(make_ledger_df(spark, rows)))
    stored_rows = mart.bronze.read().select("loan_id", "tenure", "balance").collect()
    assert_same_rows(stored_rows, [[value or None] * 3 for value in values])


def test_read_csv_returns_strings_unless_types_are_inferred(spark, tmp_path):
    path = tmp_path / "loans.csv"
    path.write_bytes(b"id,amount,day\r\n007,1.5,2023-07-01\r\n")
    assert tuple(read_csv(spark, str(path)).first()) == ("007", "1.5", "2023-07-01")
    assert tuple(read_csv(spark, str(path), infer_types=True).first()) == (7, 1.5, JULY)


def test_read_ledger_csv_raises_on_mismatched_headers(spark, tmp_path):
    for name, columns in {
        "a.csv": LEDGER_COLUMNS,
        "b.csv": LEDGER_COLUMNS[::-1],
    }.items():
        (tmp_path / name).write_text(
            ",".join(columns) + "\n" + ",".join(map(make_row().get, columns))
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_ledger_csv(spark, str(tmp_path)).collect()


def test_preserves_line_order_when_files_are_split_and_bin_packed(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "200")
    settings("spark.sql.files.openCostInBytes", "1")
    files = {
        f"{size}.csv": [""] * size + list(map(str, range(size)))
        for size in (3, 40, 450)
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    actual = sorted(read_csv_lines(spark, str(tmp_path)).collect())
    assert len({line[:2] for line in actual}) == len(actual)
    for name, lines in files.items():
        assert [
            line.csv_line for line in actual if line.file_id.endswith(f"/{name}")
        ] == lines


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_folder_cleanup_preserves_other_folders(spark):
    other_folder = create_scratch_folder(spark, "test")
    with temporary_folder(spark, "test") as temp_folder:
        Path(temp_folder, "file").touch()
    assert Path(other_folder).exists() and not Path(temp_folder).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_collect_small_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_small(spark.range(MAX_SMALL_ROWS + 1), "numbers")
