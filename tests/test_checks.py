"""Example-based tests for ledger and label data quality checks, using synthetic errors."""

from datetime import date

from loanmart.operators import label_checks, quality, restatements
from loanmart.operators.changes import filter_valid_changes
from loanmart.operators.labels import to_labels
from loanmart.operators.ledger import enforce_schema, with_day
from loanmart.operators.panel import panel_with_conflicts
from tests.building import (
    make_change,
    make_changes_df,
    make_ledger_df,
    make_loan_history,
    month,
    make_panel_df,
    make_row,
    make_silver_df,
)


def test_panel_deduplicates_by_highest_arrears_and_counts_conflicts(spark):
    overdue_row = make_row(overdue_amt=100)
    rows = [
        make_row(Customer_ID="Z"),
        overdue_row,
        overdue_row,
        overdue_row | {"Customer_ID": None},
        make_row(loan_id=None),
    ]
    (panel_row,) = panel_with_conflicts(make_silver_df(spark, rows)).collect()
    assert (
        panel_row.Customer_ID,
        panel_row.dpd,
        panel_row.copies,
        panel_row.versions,
    ) == ("C1", 30, 4, 3)


def test_missing_snapshots_reports_interior_gaps_and_flags_missing_label_month(spark):
    panel_df = make_panel_df(
        spark, make_loan_history("L1", [None, 0, None, 0, 0, None, None, 0, None])
    )
    assert sorted(quality.missing_snapshots(panel_df).collect()) == [
        ("L1", month(2), month(2), 1, False),
        ("L1", month(5), month(6), 2, True),
    ]


def test_reconciliation_flags_only_months_that_do_not_roll_forward(spark):
    rows = make_loan_history("L1", [0, 100, 50, None, 0, 0, 0])
    rows[-2] |= {"paid_amt": "99.75"}
    rows[-1] |= {"installment_num": "5", "balance": "1e30"}
    assert sorted(
        quality.reconciliation_breaks(make_panel_df(spark, rows)).collect()
    ) == [
        ("L1", month(5), -25, -25, 1),
        ("L1", month(6), 0, None, 0),
    ]


def test_loan_terms_conflict_only_when_values_differ(spark):
    rows = [make_row(), make_row(tenure="10.0", loan_amt="NaN", Customer_ID=None)]
    rows += [
        make_row(loan_id="L2", tenure=tenure, loan_start_date=None)
        for tenure in (10, 12)
    ]
    conflicts_df = quality.loan_term_conflicts(
        enforce_schema(make_ledger_df(spark, rows))
    )
    assert conflicts_df.collect() == [("L2", 1, 0, 2, 1)]


def test_detects_floating_point_errors_in_monetary_amounts(spark):
    amounts = {
        "float": (100.2, 300.6),
        "dust": (100, 0.004),
        "tiny": (100, "1e-999999999"),
    }
    rows = [
        make_row(loan_id=loan_id, due_amt=due, overdue_amt=overdue)
        for loan_id, (due, overdue) in amounts.items()
    ]
    assert sorted(
        quality.float_money_errors(with_day(make_ledger_df(spark, rows))).collect()
    ) == [
        ("dust", month(6), 1, 30, 0, 0),
        ("float", month(6), 4, 122, 3, 91),
    ]


def test_empty_ledger_returns_complete_profile_and_audit(spark):
    profile = quality.ledger_profile(make_ledger_df(spark, [])).collect()
    assert [row[1:] for row in profile] == [(0, 0, 0, 0, None)] * 11
    audit = quality.skipped_rows(make_ledger_df(spark, []), [month(0)]).collect()
    assert [row[1:] for row in audit] == [(0, 0, 0)] * 4


def test_reports_reason_for_each_unlabelled_loan(spark):
    rows = [
        make_row(loan_id="labelled"),
        make_row(loan_id="not_landed", snapshot_date="2023-07-15"),
        make_row(loan_id="row_missing", installment_num=7, tenure=3),
        make_row(loan_id="short_tenure", installment_num=3, tenure=3),
        make_row(loan_id="not_reached", installment_num=None, tenure=None),
    ]
    loans = label_checks.unlabelled_loans(
        make_ledger_df(spark, rows), [month(6)]
    ).collect()
    assert len(loans) == 4 and all(loan.reason == loan.loan_id for loan in loans)


def test_reverted_revision_is_not_a_restatement(spark):
    labels_df = to_labels(make_silver_df(spark, [make_row()]))
    changes = [
        make_change(1, "delete", hour=1),
        make_change(2, "update", hour=2, overdue_amt=100),
        make_change(3, "delete", hour=24),
        make_change(4, "insert", hour=48),
    ]
    valid_df = filter_valid_changes(make_changes_df(spark, changes))
    assert restatements.label_restatements(labels_df, valid_df).collect() == []
    assert sorted(
        row[2:] for row in restatements.label_revisions(labels_df, valid_df).collect()
    ) == [
        (date(2023, 8, 1), 0, 1, "flipped"),
        (date(2023, 8, 2), 1, None, "removed"),
        (date(2023, 8, 3), None, 0, "added"),
    ]
