"""Each delivery uses a new job instance, so the tests also cover restarting from a checkpoint."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanmart.plans.audit import (
    audit_snapshot_contents,
    inspect_label_store,
    snapshot_sizes,
)
from loanmart.plans.backfill import backfill
from loanmart.plans.compaction import compact_store
from loanmart.plans.stages import build_silver
from loanmart.schema import LEDGER_COLUMNS
from loanmart.sources.ledger_csv import stream_ledger_csv
from loanmart.sources.snapshots import (
    MissingSnapshotError,
    SnapshotStore,
    open_gold_store,
)
from loanmart.streaming.landing import LabelPublisher, LedgerLanding
from loanmart.streaming.monitors import (
    ChangeMonitor,
    LabelOutcomes,
    LiveBadRateCurve,
    WatchList,
)
from loanmart.streaming.upsert import SilverUpsert
from tests.building import (
    make_change,
    make_changes_df,
    collect_sorted_column,
    make_ledger_df,
    month,
    make_row,
)
from tests.comparing import assert_same_rows, list_files_with_mtimes
from tests.stopping import stopped_at

JULY, AUGUST, SEPTEMBER, OCTOBER, NOVEMBER = (month(offset) for offset in range(6, 11))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    def append_and_process(job, df):
        input_dir = str(tmp_path / "inbox")
        df.write.parquet(input_dir, "append")
        return job.catch_up(spark.readStream.schema(df.schema).parquet(input_dir))

    return append_and_process


@pytest.fixture
def lose_last_commit(tmp_path):
    """Return a function that simulates a crash just before the last micro-batch was committed."""

    def delete_last_commit():
        for commits_dir in tmp_path.glob("job/checkpoints/*/commits"):
            for last_commit in sorted(commits_dir.glob("[0-9]"))[-1:]:
                last_commit.unlink()
                last_commit.with_name(f".{last_commit.name}.crc").unlink(
                    missing_ok=True
                )

    return delete_last_commit


def test_landing_ingests_each_row_exactly_once(spark, tmp_path, root, lose_last_commit):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    batches = [
        [],
        [make_row(snapshot_date="soon")],
        [make_row(), make_row()],
        [make_row(snapshot_date="2021-3-15")],
    ]
    for index, rows in enumerate(batches):
        lines = [LEDGER_COLUMNS, *(row.values() for row in rows)]
        (input_dir / f"{index}.csv").write_text(
            "\n".join(",".join(line) for line in lines)
        )
        job = LedgerLanding(spark, root)
        job.catch_up(stream_ledger_csv(spark, str(input_dir)))
        lose_last_commit()
    expected_dates = [date(2021, 3, 15), JULY, JULY]
    assert (
        collect_sorted_column(job.read(), "snapshot_date")
        == collect_sorted_column(job.read_bronze(), "snapshot_date")
        == expected_dates
    )
    assert collect_sorted_column(job.read_bronze(), "balance") == ["400"] * 3
    assert collect_sorted_column(job.read_undated(), "snapshot_date") == ["soon"]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, root):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    headers = {"usual": LEDGER_COLUMNS, "turned": ["fee", *LEDGER_COLUMNS[::-1]]}
    headers["cut"] = LEDGER_COLUMNS[:-2]
    for name, header in headers.items():
        row = make_row(loan_id=name, fee=1, Customer_ID='"two\nlines"')
        csv_text = ",".join(header).upper() + "\n" + ",".join(map(row.get, header))
        (input_dir / f"{name}.csv").write_text(csv_text)
    (input_dir / "empty.csv").touch()
    job = LedgerLanding(spark, root)
    silver_df = job.catch_up(stream_ledger_csv(spark, str(input_dir)))
    actual = silver_df.select("loan_id", "Customer_ID", "balance").collect()
    assert sorted(actual) == [(name, "two\nlines", 400) for name in ("turned", "usual")]
    [rejected_row] = job.read_undated().collect()
    assert rejected_row.loan_id == "cut"
    assert rejected_row.reason.endswith("lacks or repeats balance, snapshot_date")


def test_columns_are_resolved_at_any_position_in_wide_csv(spark, tmp_path, root):
    input_dir, expected = tmp_path / "inbox", []
    input_dir.mkdir()
    raw_to_parsed_id = {
        '"a,""b""\n\nc"': 'a,"b"\n\nc',
        "": None,
        '""': None,
        " é ": " é ",
    }
    for num_extra_columns, line_ending in (
        (21, "\n"),
        (22, "\n"),
        (40, "\r\n"),
        (300, "\n"),
    ):
        lines = ["," * num_extra_columns + ",".join(LEDGER_COLUMNS), ""]
        for index in range(400):
            raw_id = list(raw_to_parsed_id)[index % 4] if line_ending == "\n" else " é "
            row = make_row(
                loan_id=f"{num_extra_columns}-{'x' * (index % 7)}{index}",
                Customer_ID=raw_id,
            )
            lines.append(
                '"x,y",' * num_extra_columns + ",".join(map(row.get, LEDGER_COLUMNS))
            )
            expected.append((row["loan_id"], raw_to_parsed_id[raw_id], 400, JULY))
        (input_dir / f"{num_extra_columns}.csv").write_bytes(
            line_ending.join(lines).encode()
        )
    (input_dir / "short.csv").write_text(
        "," * 30 + ",".join(LEDGER_COLUMNS) + "\n" + "," * 33 + "\nx\n"
    )
    (input_dir / "twice.csv").write_text(
        ",".join(LEDGER_COLUMNS) + "," * 30 + "balance\ntwice\n"
    )
    job = LedgerLanding(spark, root)
    # Use a small buffer so that record boundaries fall at every buffer offset.
    silver_df = job.catch_up(
        stream_ledger_csv(spark, str(input_dir), inputBufferSize=257)
    )
    actual = silver_df.select(
        "loan_id", "Customer_ID", "balance", "snapshot_date"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
    duplicate_column_reason, *short_row_reasons = sorted(
        rejected_row.reason for rejected_row in job.read_undated().collect()
    )
    assert (
        duplicate_column_reason.endswith("twice.csv lacks or repeats balance")
        and short_row_reasons == ["no day"] * 2
    )


def test_records_matching_ledger_column_count_are_not_malformed(spark, tmp_path, root):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "usual.csv").write_text(
        ",".join(LEDGER_COLUMNS) + "\n" + ",".join(make_row().values())
    )
    stream_df = stream_ledger_csv(spark, str(input_dir), mode="FAILFAST")
    assert collect_sorted_column(
        LedgerLanding(spark, root).catch_up(stream_df), "balance"
    ) == [400]


def test_reader_options_apply_to_fields_after_extra_columns(spark, tmp_path, root):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for num_extra_columns in (1, 21):
        lines = [LEDGER_COLUMNS, make_row(Customer_ID="'a;b,\nc'").values()]
        csv_text = "\n".join(
            "x;" * num_extra_columns + ";".join(line) for line in lines
        )
        (input_dir / f"{num_extra_columns}.csv").write_text(csv_text)
    stream_df = stream_ledger_csv(spark, str(input_dir), sep=";", quote="'")
    silver_df = LedgerLanding(spark, root).catch_up(stream_df)
    assert (
        silver_df.select("Customer_ID", "snapshot_date").collect()
        == [("a;b,\nc", JULY)] * 2
    )


def test_batch_jobs_read_and_compact_a_streamed_store(spark, mart, root, deliver):
    for snapshot_date in (JULY, JULY, AUGUST):
        rows = [
            make_row(loan_id=loan_id, snapshot_date=snapshot_date)
            for loan_id in range(5)
        ]
        deliver(LabelPublisher(spark, root), make_ledger_df(spark, rows))
    streamed_store = open_gold_store(spark, f"{root}/gold")
    assert inspect_label_store(streamed_store).first().row_count == 15
    with pytest.raises(MissingSnapshotError):
        streamed_store.read([OCTOBER])
    with pytest.raises(ValueError, match="belongs to a stream"):
        streamed_store.replace(streamed_store.read())

    with stopped_at(SnapshotStore, "finish"):
        compact_store(streamed_store, mart.gold)
    assert compact_store(streamed_store, mart.gold) == {JULY: 10, AUGUST: 5}
    assert compact_store(streamed_store, mart.gold) == {}
    deliver(
        LabelPublisher(spark, root), make_ledger_df(spark, [make_row(loan_id=None)])
    )
    assert compact_store(streamed_store, mart.gold) == {JULY: 11}
    assert_same_rows(mart.gold.read().collect(), streamed_store.read().collect())
    assert sorted(snapshot_sizes(mart).collect()) == [
        ("gold", JULY, 11, 5, 1),
        ("gold", AUGUST, 5, 5, 1),
    ]


def test_follow_picks_up_new_files(spark, tmp_path, root):
    input_dir = tmp_path / "inbox"
    ledger_df = make_ledger_df(spark, [make_row(overdue_amt=100)])
    input_dir.mkdir()
    job = LedgerLanding(spark, root)
    stream_df = spark.readStream.schema(ledger_df.schema).parquet(str(input_dir))
    queries = job.follow(stream_df, "100 milliseconds")
    try:
        ledger_df.write.parquet(str(input_dir), "append")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert job.read().select("snapshot_date", "dpd").collect() == [(JULY, 30)]


def test_labels_are_published_exactly_once_including_late_data(
    spark, root, deliver, lose_last_commit
):
    deliver(
        LabelPublisher(spark, root),
        make_ledger_df(spark, [make_row(), make_row(snapshot_date="2023-07-15")]),
    )
    lose_last_commit()
    labels_df = deliver(
        LabelPublisher(spark, root),
        make_ledger_df(spark, [make_row(snapshot_date=month(-60))]),
    )
    assert collect_sorted_column(labels_df, "snapshot_date") == [month(-60), JULY]


def test_bad_rate_curve_counts_each_row_exactly_once(
    spark, root, deliver, lose_last_commit
):
    curve_df = deliver(
        LiveBadRateCurve(spark, root, [JULY]),
        make_ledger_df(spark, [make_row(overdue_amt=100)]),
    )
    assert curve_df.collect() == [(6, 1, 1, 1.0)]
    lose_last_commit()
    curve_df = deliver(
        LiveBadRateCurve(spark, root, [JULY]), make_ledger_df(spark, [make_row()] * 3)
    )
    assert curve_df.collect() == [(6, 4, 1, 0.25)]


def test_watch_list_retains_state_for_non_delinquent_loans(
    spark, root, deliver, lose_last_commit
):
    assert deliver(
        WatchList(spark, root), make_ledger_df(spark, [make_row(snapshot_date=OCTOBER)])
    ).isEmpty()
    watch_list_df = deliver(
        WatchList(spark, root), make_ledger_df(spark, [make_row(overdue_amt=200)])
    )
    assert watch_list_df.collect() == [("L1", JULY, 61, OCTOBER, False)]
    lose_last_commit()
    conflicting_df = make_ledger_df(
        spark, [make_row(snapshot_date=OCTOBER, overdue_amt=100)]
    )
    assert deliver(WatchList(spark, root), conflicting_df).collect() == [
        ("L1", JULY, 61, OCTOBER, True)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_watch_list_is_compacted(spark, root, deliver, lose_last_commit, monkeypatch):
    monkeypatch.setattr(WatchList, "whole_list_every", 2)
    for loan_id, overdue_amt in [("A", 100), ("B", 100), ("B", 200), ("C", 100)]:
        ledger_df = make_ledger_df(
            spark, [make_row(loan_id=loan_id, overdue_amt=overdue_amt)]
        )
        watch_list_df = deliver(WatchList(spark, root), ledger_df)
        lose_last_commit()
    assert dict(watch_list_df.select("loan_id", "worst_dpd").collect()) == {
        "A": 30,
        "B": 61,
        "C": 30,
    }
    assert {path.split("/")[-2] for path in watch_list_df.inputFiles()} == {
        "batch_id=2",
        "batch_id=3",
    }


def test_outcome_arriving_before_its_label_is_joined(
    spark, root, deliver, lose_last_commit
):
    outcomes = [
        make_row(installment_num=10, snapshot_date=snapshot_date, overdue_amt=100)
        for snapshot_date in (JULY, NOVEMBER)
    ]
    assert deliver(
        LabelOutcomes(spark, root), make_ledger_df(spark, outcomes)
    ).isEmpty()
    deliver(LabelOutcomes(spark, root), make_ledger_df(spark, [make_row(), make_row()]))
    lose_last_commit()
    joined_df = deliver(
        LabelOutcomes(spark, root),
        make_ledger_df(spark, [make_row(), make_row(overdue_amt=100)]),
    )
    assert sorted(joined_df.collect()) == [
        ("L1", JULY, label, NOVEMBER, 1) for label in (0, 1)
    ]


def test_redelivered_changes_skip_rewrites_and_rebuild_preserves_changes(
    spark, mart, root, deliver
):
    backfill(
        make_ledger_df(spark, [make_row(), make_row(snapshot_date=AUGUST)]),
        mart,
        JULY,
        AUGUST,
    )
    job = SilverUpsert(mart, root)
    first_change = make_change(1, "update", 9, overdue_amt=300)
    deliver(job, make_changes_df(spark, [first_change]))
    july_files = list_files_with_mtimes(mart.silver.path(JULY))
    delete_changes = [
        make_change(2, "delete", 8),
        make_change(3, "delete", snapshot_date=AUGUST),
    ]
    deliver(job, make_changes_df(spark, [first_change, *delete_changes]))
    assert list_files_with_mtimes(mart.silver.path(JULY)) == july_files
    silver_files = list_files_with_mtimes(mart.silver.root)
    deliver(job, make_changes_df(spark, [first_change, *delete_changes]))
    assert list_files_with_mtimes(mart.silver.root) == silver_files

    audit_df = audit_snapshot_contents(mart, change_log=job.change_log)
    assert collect_sorted_column(audit_df, "silver_differs") == [False, False]
    build_silver(mart.bronze, mart.silver, [JULY, AUGUST], change_log=job.change_log)
    assert collect_sorted_column(mart.silver.read(), "dpd") == [91]


def test_changes_are_deduplicated_and_counted_by_utc_date(
    spark, root, deliver, lose_last_commit, settings
):
    settings("spark.sql.session.timeZone", "America/Los_Angeles")
    first_batch = [
        make_change(1, "update"),
        make_change(1, "update"),
        make_change(2, None, snapshot_date=None),
    ]
    deliver(ChangeMonitor(spark, root), make_changes_df(spark, first_batch))
    lose_last_commit()
    second_batch = [
        *first_batch,
        make_change(3, "update", hour=23, snapshot_date=AUGUST),
    ]
    counts_df = deliver(
        ChangeMonitor(spark, root), make_changes_df(spark, second_batch)
    )
    assert sorted(counts_df.collect()) == [
        (AUGUST, "other", 1, 0, None),
        (AUGUST, "update", 2, 1, 31),
    ]


def test_upsert_recovers_from_failure_during_merge(
    spark, mart, root, deliver, monkeypatch
):
    backfill(
        make_ledger_df(spark, [make_row(loan_id=loan_id) for loan_id in "ABC"]),
        mart,
        JULY,
        JULY,
    )
    newer_changes = [
        make_change(1, "update", 9, loan_id="A", balance=1),
        make_change(2, "delete", 9, loan_id="B"),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(SnapshotStore, "finish", lambda *_: 1 / 0)
        deliver(SilverUpsert(mart, root), make_changes_df(spark, newer_changes))
    assert mart.silver.lacking([JULY]) == [JULY]

    older_changes = [
        make_change(3, "update", loan_id="A"),
        make_change(4, "insert", loan_id="B"),
        make_change(5, "hold"),
    ]
    job = SilverUpsert(mart, root)
    silver_df = deliver(job, make_changes_df(spark, older_changes))
    assert sorted(silver_df.select("loan_id", "balance").collect()) == [
        ("A", 1),
        ("C", 400),
    ]
    assert collect_sorted_column(job.change_log.rejected(), "change_id") == [5]
