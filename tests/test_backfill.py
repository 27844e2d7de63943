from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from loanmart.definitions import STANDARD_LABEL, LabelDefinition
from loanmart.operators.labels import to_labels
from loanmart.plans.audit import (
    audit_snapshot_contents,
    inspect_label_store,
    audit_snapshot_counts,
)
from loanmart.plans.backfill import backfill, catch_up, daily_backfill, resume_backfill
from loanmart.plans.label_sets import LabelStores
from loanmart.plans.repair import repair_snapshots
from loanmart.plans.stages import Mart, build_silver, land_bronze, publish_labels
from loanmart.schema import GOLD_SCHEMA
from loanmart.sources.snapshots import MissingSnapshotError, SnapshotStore
from tests.building import (
    collect_sorted_column,
    make_ledger_df,
    make_loan_history,
    month,
    make_row,
    make_silver_df,
)
from tests.comparing import assert_same_rows, list_files_with_mtimes
from tests.stopping import count_spark_jobs, stopped_at

JUNE, JULY, AUGUST, SEPTEMBER = MONTHS = [month(offset) for offset in range(5, 9)]
ROWS = [
    *make_loan_history("good", [0] * 8),
    *make_loan_history("bad", [0, 0, 0, 0, 0, 100, 200], start=1),
    make_row(loan_id="mid-month", snapshot_date="2023-07-15"),
    make_row(loan_id="no day", snapshot_date="2023-07-01 09:30:00"),
]


@pytest.fixture
def ledger(spark):
    return make_ledger_df(spark, ROWS)


def test_backfill_reports_every_date_and_is_idempotent(ledger, mart):
    for _ in range(2):
        report = backfill(ledger, mart, JUNE, SEPTEMBER)
        expected_rows_in = {JUNE: 2, JULY: 2, AUGUST: 2, SEPTEMBER: 0}
        assert [stage.rows_in for stage in report.stages] == [expected_rows_in] * 3
        assert report.stages[-1].rows_out == {JUNE: 0, JULY: 1, AUGUST: 1, SEPTEMBER: 0}
        assert report.total_labels == 2
    assert [tuple(label) for label in inspect_label_store(mart.gold).collect()] == [
        ("good", "C1", 0, "30dpd_6mob", JULY, 2),
        ("bad", "C1", 1, "30dpd_6mob", AUGUST, 2),
    ]


def test_backfill_matches_single_day_runs(spark, ledger, mart, tmp_path):
    backfill(ledger, mart, JULY, AUGUST)
    daily_mart = Mart.under(spark, str(tmp_path / "daily"))
    for day in (JULY, AUGUST):
        land_bronze(ledger, daily_mart.bronze, [day])
        build_silver(daily_mart.bronze, daily_mart.silver, [day])
        publish_labels(daily_mart.silver, daily_mart.gold, [day])
    for layer, store in mart.layers.items():
        assert_same_rows(
            store.read().collect(), daily_mart.layers[layer].read().collect()
        )


def test_daily_backfill_labels_mid_month_loans_and_clears_dates_missing_from_source(
    spark, ledger, mart
):
    daily_backfill(ledger, mart, JULY, "2023-07-31")
    assert collect_sorted_column(mart.gold.read(), "loan_id") == ["good", "mid-month"]
    daily_backfill(make_ledger_df(spark, [make_row()]), mart, JULY, "2023-07-31")
    for store in mart.layers.values():
        assert store.row_counts() == {JULY: 1, date(2023, 7, 15): 0}


def test_reversed_date_range_writes_nothing(ledger, mart, tmp_path):
    assert backfill(ledger, mart, AUGUST, JUNE).total_labels == 0
    assert list_files_with_mtimes(tmp_path) == set()


def test_extra_columns_propagate_to_silver_but_not_gold(ledger, mart):
    backfill(
        ledger.withColumn("branch", lit("007")),
        mart,
        JULY,
        JULY,
        types={"branch": StringType()},
    )
    assert collect_sorted_column(mart.silver.read(), "branch") == ["007", "007"]
    assert mart.gold.read().columns == GOLD_SCHEMA.names


def test_stage_raises_on_missing_upstream_snapshot(mart):
    with pytest.raises(MissingSnapshotError):
        build_silver(mart.bronze, mart.silver, [JULY])
    with pytest.raises(MissingSnapshotError):
        publish_labels(mart.silver, mart.gold, [JULY])


def test_resume_rebuilds_only_incomplete_snapshots(spark, ledger, mart, tmp_path):
    land_bronze(ledger, mart.bronze, MONTHS)
    build_silver(mart.bronze, mart.silver, [JUNE, SEPTEMBER])
    committed_files = list_files_with_mtimes(tmp_path)
    partial_df = make_silver_df(spark, [make_row(loan_id="good")]).drop("snapshot_date")
    partial_df.write.parquet(mart.silver.path(JULY))

    report = resume_backfill(ledger, mart, JUNE, SEPTEMBER)
    assert [list(stage.rows_out) for stage in report.stages] == [
        [],
        [JULY, AUGUST],
        MONTHS,
    ]
    assert committed_files <= list_files_with_mtimes(tmp_path)
    assert collect_sorted_column(mart.silver.read([JULY]), "loan_id") == ["bad", "good"]


@pytest.mark.parametrize("layers_done", [0, 1, 2])
def test_resumed_rerun_matches_fresh_run(spark, ledger, mart, tmp_path, layers_done):
    backfill(ledger, mart, JULY, AUGUST)
    updated_df = make_ledger_df(spark, [*ROWS, make_row(overdue_amt=300)])
    lenient_definition = LabelDefinition(dpd=90)
    with stopped_at(SnapshotStore, "replace", layers_done):
        backfill(updated_df, mart, JULY, AUGUST, lenient_definition)
    report = resume_backfill(updated_df, mart, JULY, AUGUST, lenient_definition)
    assert [bool(stage.rows_out) for stage in report.stages] == [
        layer_index >= layers_done for layer_index in range(3)
    ]

    fresh_mart = Mart.under(spark, str(tmp_path / "fresh"))
    backfill(updated_df, fresh_mart, JULY, AUGUST, lenient_definition)
    for layer, store in mart.layers.items():
        assert_same_rows(
            store.read().collect(), fresh_mart.layers[layer].read().collect()
        )


def test_repair_rebuilds_only_reingested_dates(spark, ledger, mart, tmp_path):
    backfill(ledger, mart, JULY, AUGUST)
    reingested_dates = [JULY, date(2023, 7, 15)]
    same_count_rows = [
        make_row(loan_id="good", overdue_amt=100),
        make_row(loan_id="bad", installment_num=5),
    ]
    land_bronze(make_ledger_df(spark, same_count_rows), mart.bronze, reingested_dates)
    files_before = list_files_with_mtimes(tmp_path)
    catch_up(ledger, mart, AUGUST, JULY)
    assert list_files_with_mtimes(tmp_path) == files_before

    assert [list(stage.rows_out) for stage in repair_snapshots(mart)] == [
        reingested_dates,
        reingested_dates,
    ]
    assert mart.gold.row_counts() == {JULY: 1, date(2023, 7, 15): 0, AUGUST: 1}
    assert collect_sorted_column(mart.gold.read(), "label") == [1, 1]
    files_after_repair = list_files_with_mtimes(tmp_path)
    repair_snapshots(mart)
    assert list_files_with_mtimes(tmp_path) == files_after_repair


def test_empty_label_snapshots_trigger_no_extra_spark_jobs(
    spark, ledger, mart, tmp_path
):
    backfill(ledger, mart, JUNE, SEPTEMBER)
    label_sets = LabelStores(spark, str(tmp_path / "sets"))
    definitions = [STANDARD_LABEL, *(LabelDefinition(30, mob) for mob in range(40, 45))]
    job_counts = [
        count_spark_jobs(
            spark, lambda subset=subset: label_sets.publish(mart.silver, MONTHS, subset)
        )
        for subset in (definitions[:1], definitions, definitions)
    ]
    assert 0 < job_counts[0] == job_counts[1] == job_counts[2]
    assert (
        spark.read.parquet(label_sets.store(definitions[-1]).root).columns
        == GOLD_SCHEMA.names
    )


def test_catch_up_adds_only_new_months(ledger, mart, tmp_path):
    backfill(ledger, mart, JUNE, JULY)
    files_before = list_files_with_mtimes(tmp_path)
    report = catch_up(ledger, mart, "2023-09-10", JUNE)
    assert [list(stage.rows_out) for stage in report.stages] == [
        [AUGUST, SEPTEMBER]
    ] * 3
    files_after = list_files_with_mtimes(tmp_path)
    assert catch_up(ledger, mart, "2023-09-30", JUNE).total_labels == 2
    assert files_before < files_after == list_files_with_mtimes(tmp_path)


def test_relabelling_clears_dates_with_no_labels(ledger, mart):
    backfill(ledger, mart, JULY, AUGUST)
    publish_labels(mart.silver, mart.gold, [JULY, AUGUST], LabelDefinition(60, 7))
    assert mart.gold.read().collect() == [("good", "C1", 0, "60dpd_7mob", AUGUST)]


def test_label_sets_do_not_overwrite_each_other(spark, ledger, mart, tmp_path):
    backfill(ledger, mart, JUNE, SEPTEMBER)
    early_definition = LabelDefinition(1, 5)
    unmatured_definition = LabelDefinition(30, 48)
    label_sets = LabelStores(spark, str(tmp_path / "sets"))
    label_sets.publish(mart.silver, MONTHS, [STANDARD_LABEL, early_definition])
    label_sets.publish(mart.silver, MONTHS, [early_definition, unmatured_definition])

    standard_labels = mart.gold.read().collect()
    assert_same_rows(label_sets.store(STANDARD_LABEL).read().collect(), standard_labels)
    assert label_sets.store(unmatured_definition).row_counts() == dict.fromkeys(
        MONTHS, 0
    )
    all_labels = (
        standard_labels + to_labels(mart.silver.read(), early_definition).collect()
    )
    assert_same_rows(label_sets.read().collect(), all_labels)

    Path(label_sets.store(early_definition).path(month(0))).mkdir()
    with pytest.raises(MissingSnapshotError):
        label_sets.read()


def test_audit_distinguishes_stale_empty_and_missing_snapshots(spark, ledger, mart):
    backfill(ledger, mart, JULY, SEPTEMBER)
    land_bronze(
        make_ledger_df(spark, [*ROWS, make_row(installment_num=2)]),
        mart.bronze,
        [JUNE, JULY],
    )
    Path(mart.silver.path(JUNE)).mkdir()
    assert sorted(audit_snapshot_counts(mart).collect()) == [
        (JUNE, 2, None, None, 0, True, True),
        (JULY, 3, 2, 1, 1, True, False),
        (AUGUST, 2, 2, 1, 1, False, False),
        (SEPTEMBER, 0, 0, 0, 0, False, False),
    ]


def test_checksums_detect_changes_that_preserve_row_counts(spark, mart):
    rows = [make_row(snapshot_date=day, Customer_ID=None) for day in MONTHS]
    backfill(make_ledger_df(spark, rows), mart, JUNE, SEPTEMBER)
    edits = [{"tenure": "10.0"}, {"balance": "1"}, {"overdue_amt": "100"}]
    edits += [{"loan_id": None, "Customer_ID": "L1"}]
    edited_rows = [row | edit for row, edit in zip(rows, edits, strict=True)]
    land_bronze(make_ledger_df(spark, edited_rows), mart.bronze, MONTHS)
    assert sorted(audit_snapshot_contents(mart).collect()) == [
        (JUNE, False, False),
        (JULY, True, False),
        (AUGUST, True, True),
        (SEPTEMBER, True, True),
    ]
