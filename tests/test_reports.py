"""Report tests with datasets small enough to verify by hand."""

import math
from datetime import date

import pytest

from loanmart.operators import (
    borrowers,
    curves,
    drift,
    history,
    label_checks,
    portfolio,
)
from tests.building import (
    make_loan_history,
    month,
    make_panel_df,
    make_row,
    make_silver_df,
)
from tests.comparing import assert_same_rows


def test_delinquency_spells_are_cured_unreported_or_ongoing(spark):
    panel_df = make_panel_df(
        spark, make_loan_history("L1", [0, 100, 200, 0, 100, None, 100, 200])
    )
    assert sorted(history.delinquency_spells(panel_df, month(7)).collect()) == [
        ("L1", 1, month(1), month(2), 2, 59, "cured"),
        ("L1", 2, month(4), month(4), 1, 30, "unreported"),
        ("L1", 3, month(6), month(7), 2, 61, "ongoing"),
    ]


def test_payments_settle_oldest_installments_first(spark):
    dpd_df = history.payment_history_dpd(
        make_panel_df(spark, make_loan_history("L1", [0, 100, 200, 150, 0]))
    )
    actual = [
        (row.oldest_unpaid_date, row.history_dpd) for row in sorted(dpd_df.collect())
    ]
    assert actual == [
        (None, 0),
        (month(1), 31),
        (month(1), 59),
        (month(2), 59),
        (None, 0),
    ]


def test_loan_summary_preserves_nulls_in_latest_row(spark):
    latest_row = make_row(
        snapshot_date=month(2), Customer_ID=None, due_amt=0, overdue_amt=100
    )
    summary = history.loan_summary(
        make_panel_df(spark, [*make_loan_history("L1", [0, 100]), latest_row])
    ).first()
    assert (summary.Customer_ID, summary.dpd, summary.worst_dpd) == (None, None, 31)


def test_loan_with_missing_month_exits_and_reenters_portfolio(spark):
    panel_df = make_panel_df(
        spark,
        [
            *make_loan_history("steady", [0, 100, 0]),
            *make_loan_history("gap", [0, None, 0]),
        ],
    )
    assert sorted(portfolio.roll_rates(panel_df, month(2)).collect()) == [
        (month(0), 0, -1, 1, 1000, 0.5),
        (month(0), 0, 1, 1, 1000, 0.5),
        (month(1), 1, 0, 1, 1000, 1),
    ]
    assert sorted(
        portfolio.portfolio_movement(panel_df, list(map(month, range(5)))).collect()
    ) == [
        (month(1), 0, 1, 1, 2000, 0, 1000, 0, 1000),
        (month(2), 1, 0, 1, 1000, 800, 0, -200, 1600),
        (month(3), 0, 2, 0, 1600, 0, 1600, 0, 0),
        (month(4), 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_recoveries_carry_forward_over_missing_months(spark):
    panel_df = make_panel_df(spark, make_loan_history("L1", [0, 100, 150, None, 50]))
    recoveries = sorted(portfolio.recovery_after_default(panel_df, month(5)).collect())
    assert [row.recovery_rate for row in recoveries] == [0.05, 0.05, 0.25, 0.25]


def test_survival_handles_censoring_and_delayed_entry(spark):
    rows = [
        *make_loan_history("fails at 1", [0, 200, 300]),
        *make_loan_history("last seen at 2", [0, 0, 0]),
        *make_loan_history("enters and fails at 3", [None, None, None, 200]),
        *make_loan_history("survives", [0, 0, 0, 0]),
    ]
    assert_same_rows(
        curves.default_survival(make_silver_df(spark, rows)).collect(),
        [(1, 3, 1, 1 / 3, 2 / 3), (2, 2, 0, 0.0, 2 / 3), (3, 2, 1, 1 / 2, 1 / 3)],
    )


def test_ranking_power_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [
        *make_loan_history("early bad", [0, 200, 300, 400]),
        *make_loan_history("late bad", [0, 0, 0, 200]),
        *make_loan_history("good", [0, 0, None, 0]),
    ]
    metrics_df = label_checks.early_dpd_ranking_power(
        make_silver_df(spark, rows), final=3
    )
    assert sorted(metrics_df.collect()) == [(1, 3, 2, 0.75, 0.5), (2, 2, 2, None, None)]


def test_concentration_is_exact_across_ties_and_buckets(spark):
    balances = [9000] * 4 + [1000 + n / 16 for n in range(4)] * 3 + [1] * 5
    rows = [
        make_row(loan_id=n, Customer_ID=n, balance=balance)
        for n, balance in enumerate(balances)
    ]
    actual = borrowers.exposure_concentration(make_panel_df(spark, rows)).first()
    total = sum(balances)
    abs_diff_sum = sum(abs(a - b) for a in balances for b in balances)
    assert actual.top_ten_share == pytest.approx(
        sum(sorted(balances)[-10:]) / total, rel=1e-12
    )
    assert actual.hhi == pytest.approx(
        sum((b / total) ** 2 for b in balances), rel=1e-12
    )
    assert actual.gini == pytest.approx(
        abs_diff_sum / (2 * len(balances) * total), rel=1e-12
    )


def test_top_overdue_customers_breaks_ties_by_id_and_rounds_half_up(spark):
    arrears = {"b": 0.125, "a": 0.13, "c": 0.12}
    rows = [
        make_row(loan_id=customer, Customer_ID=customer, overdue_amt=amount)
        for customer, amount in arrears.items()
    ]
    top_customers_df = borrowers.top_overdue_customers(
        make_panel_df(spark, rows), length=2
    )
    assert sorted(top_customers_df.collect()) == [
        (month(6), 1, "a", 1, 13),
        (month(6), 2, "b", 1, 13),
    ]


def test_borrower_history_uses_only_labels_known_before_origination(spark):
    rows = [
        *make_loan_history("first", [0] * 6 + [200]),
        *make_loan_history("same day", [0] * 7, start=6),
        *make_loan_history("third", [0] * 7, start=7),
    ]
    actual = sorted(
        borrowers.repeat_borrower_history(make_panel_df(spark, rows)).collect()
    )
    assert [row[-3:] for row in actual] == [
        (0, 0, None),
        (0, 0, None),
        (1, 1, month(6)),
    ]


def test_drift_counts_duplicate_deciles_and_requires_baseline(spark):
    baseline_rows = [make_row(loan_id=n, loan_amt=1000) for n in range(5)]
    recent_rows = [
        make_row(loan_id=-n, loan_amt=1001, loan_start_date="2024-01-09")
        for n in range(1, 6)
    ]
    actual = drift.origination_drift(
        make_silver_df(spark, baseline_rows + recent_rows)
    ).collect()
    assert_same_rows(actual, [(date(2024, 1, 1), 5, math.log(0.55 / 0.05))])
    assert drift.origination_drift(make_silver_df(spark, recent_rows)).collect() == []
