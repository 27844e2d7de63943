from itertools import pairwise

from loanmart.definitions import LabelDefinition
from loanmart.operators.labels import preview, to_labels, to_labels_for_each
from tests.building import (
    collect_sorted_column,
    make_loan_history,
    month,
    make_row,
    make_silver_df,
)
from tests.comparing import assert_same_rows


def test_labels_use_only_rows_at_label_mob(spark):
    rows = [
        *make_loan_history("caught up", [0, 0, 100, 200, 0, 0, 0]),
        *make_loan_history("late", [0, 0, 0, 0, 0, 0, 100]),
        *make_loan_history("late afterwards", [0, 0, 0, 0, 0, 0, 0, 100]),
        *make_loan_history("row absent", [0, 100, 200, 300, 400, 500, None, 700]),
        make_row(loan_id="unknown dpd", due_amt=0, overdue_amt=100),
    ]
    expected = {"caught up": 0, "late": 1, "late afterwards": 0, "unknown dpd": 0}
    assert_same_rows(
        to_labels(make_silver_df(spark, rows)).collect(),
        [
            (loan_id, "C1", label, "30dpd_6mob", month(6))
            for loan_id, label in expected.items()
        ],
    )


def test_labels_keep_duplicates_and_null_ids(spark):
    labels_df = to_labels(
        make_silver_df(spark, [make_row(), make_row(), make_row(loan_id=None)])
    )
    assert collect_sorted_column(labels_df, "loan_id") == [None, "L1", "L1"]


def test_higher_dpd_threshold_yields_subset_of_defaults(spark):
    silver_df = make_silver_df(
        spark, [make_row(loan_id=n, overdue_amt=50 * n) for n in range(12)]
    )
    defaults = [
        set(
            collect_sorted_column(
                to_labels(silver_df, LabelDefinition(dpd)).filter("label = 1"),
                "loan_id",
            )
        )
        for dpd in (1, 31, 62, 123)
    ]
    assert all(stricter < looser for looser, stricter in pairwise(defaults))


def test_multiple_definitions_match_separate_runs(spark):
    silver_df = make_silver_df(
        spark, make_loan_history("L1", [0, 0, 0, 100, 200, 300, 200])
    )
    definitions = [
        LabelDefinition(30, 3),
        LabelDefinition(30, 6),
        LabelDefinition(90, 6),
    ]
    expected = [
        row
        for definition in definitions
        for row in to_labels(silver_df, definition).collect()
    ]
    assert_same_rows(to_labels_for_each(silver_df, definitions * 2).collect(), expected)


def test_preview_sorts_nulls_last(spark):
    labels_df = to_labels(
        make_silver_df(
            spark, [make_row(loan_id=loan_id) for loan_id in (None, "b", "B", "a", "B")]
        )
    )
    assert [row.loan_id for row in preview(labels_df, 4).collect()] == [
        "B",
        "B",
        "a",
        "b",
    ]
