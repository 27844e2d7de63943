"""Validate models against NumPy reference implementations, their defining totals and holdout data."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from loanmart.models import markov, risk, segments, vintages
from loanmart.queries import forecasts
from loanmart.queries.forecasts import (
    CURE_TRAIN_THROUGH,
    DEFAULT_SCORE_FROM,
    DEFAULT_TRAIN_THROUGH,
)
from loanmart.queries.inputs import panel_rows, silver_rows
from tests.building import (
    collect_sorted_column,
    make_loan_history,
    month,
    make_panel_df,
    make_silver_df,
)
from tests.comparing import assert_same_rows, fetch_sql_rows


def count_stage_transitions(tables):
    """Count transitions between stages. Index 0 represents loans that exited the portfolio."""
    counts = np.zeros((5, 5))
    counts_sql = "SELECT from_stage, to_stage, count(*) FROM moves GROUP BY ALL"
    for from_stage, to_stage, loan_count in fetch_sql_rows(counts_sql, tables):
        counts[from_stage + 1, to_stage + 1] = loan_count
    return counts


def build_transition_matrix(counts):
    self_loops = np.diag(counts.sum(axis=1) == 0)
    return (counts + self_loops) / (counts + self_loops).sum(axis=1, keepdims=True)


def test_lifetime_default_probability_matches_markov_chain_solution(spark, tables):
    counts = count_stage_transitions(tables)
    transient = build_transition_matrix(counts)[1:4, 1:4]
    to_default = build_transition_matrix(counts)[1:4, 4]
    pd_12m = (
        sum(np.linalg.matrix_power(transient, months) for months in range(12))
        @ to_default
    )
    pd_lifetime = np.linalg.solve(np.eye(3) - transient, to_default)
    expected = [
        (s, int(counts[s + 1].sum()), pd_12m[s], pd_lifetime[s]) for s in range(3)
    ]
    assert_same_rows(
        forecasts.lifetime_default_probability(spark, tables).collect(), expected
    )


def test_default_probability_is_zero_when_default_is_unreachable(spark):
    panel_df = make_panel_df(spark, make_loan_history("L1", [0, 100, 0, 100]))
    probabilities = markov.lifetime_default_probability(panel_df, month(3)).collect()
    assert sorted(probabilities) == [(0, 2, 0, 0), (1, 1, 0, 0), (2, 0, 0, 0)]


def test_arrears_projection_applies_transition_matrix_monthly(spark, tables):
    initial_counts = np.zeros(5)
    latest_counts_sql = "SELECT stage, count(*) FROM panel WHERE snapshot_date = '2024-12-01' GROUP BY ALL"
    for stage, loan_count in fetch_sql_rows(latest_counts_sql, tables):
        initial_counts[stage + 1] = loan_count
    transitions = build_transition_matrix(count_stage_transitions(tables))
    expected = [
        (months, stage, loan_count)
        for months in range(1, 13)
        for stage, loan_count in enumerate(
            initial_counts @ np.linalg.matrix_power(transitions, months), start=-1
        )
    ]
    assert_same_rows(forecasts.arrears_projection(spark, tables).collect(), expected)


def test_vintage_forecast_is_multiplicative_and_preserves_marginal_totals(
    spark, tables
):
    cells = forecasts.vintage_forecast(spark, tables).collect()
    observed = fetch_sql_rows(
        """SELECT date_trunc('month', loan_start_date)::DATE, mob, count(*), sum(bad) FROM flagged
           WHERE mob BETWEEN 1 AND 10 AND loan_start_date IS NOT NULL GROUP BY ALL""",
        tables,
    )
    assert_same_rows([cell[:4] for cell in cells if cell.row_count], observed)

    grid = pd.DataFrame([cell.asDict() for cell in cells])
    rates = grid.pivot(index="vintage", columns="mob", values="fitted_rate").to_numpy()
    assert (rates >= 0).all() and np.linalg.matrix_rank(rates, tol=1e-9) == 1
    grid["fitted_rows"] = grid.row_count * grid.fitted_rate
    for margin in ("vintage", "mob"):
        totals = grid.groupby(margin)[["fitted_rows", "bad_rows"]].sum()
        assert list(totals.fitted_rows) == pytest.approx(
            list(totals.bad_rows), rel=1e-3, abs=0.01
        )


def test_age_effects_converge_when_exact_fit_requires_infinite_factor():
    row_counts = np.array([[900.0, 900], [900, 0]])
    bad_counts = np.array([[0.0, 80], [50, 0]])
    effects = vintages.fit_age_effects(row_counts, bad_counts)
    fitted = (bad_counts.sum(axis=1) / (row_counts @ effects)) @ row_counts * effects
    assert fitted == pytest.approx(bad_counts.sum(axis=0), rel=1e-3)


def test_segments_have_lower_inertia_than_grouping_by_mob_6_stage(spark, tables):
    result = segments.repayment_segments(silver_rows(spark, tables))
    loans = result.loans.collect()
    profiles = fetch_sql_rows(
        """SELECT loan_id, string_agg(stage, '' ORDER BY mob)
           FROM (SELECT loan_id, mob, max(stage) AS stage FROM flagged GROUP BY ALL)
           WHERE mob BETWEEN 1 AND 6 AND loan_id IS NOT NULL GROUP BY ALL HAVING count(*) = 6""",
        tables,
    )
    assert_same_rows([loan[:2] for loan in loans], profiles)

    stages = pd.DataFrame([list(loan.profile) for loan in loans], dtype=float)
    by_segment = stages.groupby(np.array([loan.segment for loan in loans]))
    distances = ((stages - by_segment.transform("mean")) ** 2).sum(axis=1)
    baseline_centroids = stages.groupby(stages[5].to_numpy()).transform("mean")
    assert [loan.distance for loan in loans] == pytest.approx(list(distances))
    assert distances.sum() < ((stages - baseline_centroids) ** 2).to_numpy().sum()
    assert dict(result.segments.select("segment", "loans").collect()) == dict(
        by_segment.size()
    )
    assert set(by_segment.groups) == set(range(5))
    assert_same_rows(forecasts.repayment_segments(spark, tables).collect(), loans)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_one_segment_per_profile_with_fewer_profiles_than_clusters(spark, count):
    rows = [
        row
        for n in range(count)
        for row in make_loan_history(f"L{n}", [0, 100 * n, 0, 0, 0, 0, 0])
    ]
    loans = segments.repayment_segments(make_silver_df(spark, rows)).loans.collect()
    assert sorted((loan.segment, loan.distance) for loan in loans) == [
        (n, 0) for n in range(count)
    ]


def compute_brier_auc_ks(labels, scores):
    labels, scores = np.array(labels), np.array(scores)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    auc = np.mean(np.sign(positives[:, None] - negatives) + 1) / 2
    ks = max(
        abs(np.mean(positives <= score) - np.mean(negatives <= score))
        for score in scores
    )
    return np.mean((labels - scores) ** 2), auc, ks


SCORECARDS = {
    "default": (
        lambda panel_df: risk.backtest_default_model(
            panel_df, DEFAULT_TRAIN_THROUGH, DEFAULT_SCORE_FROM
        ),
        """SELECT b.loan_id, b.snapshot_date, b.bad, a.stage, b.snapshot_date >= '2024-07-01'
           FROM panel a JOIN panel b
             ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 3 MONTH
           WHERE b.mob = 6 AND b.snapshot_date NOT IN ('2024-05-01', '2024-06-01')""",
    ),
    "cure": (
        lambda panel_df: risk.backtest_cure_model(panel_df, CURE_TRAIN_THROUGH),
        """SELECT a.loan_id, a.snapshot_date, (b.overdue_amt <= 0)::INT, a.stage,
                  a.snapshot_date > '2024-05-01'
           FROM panel a JOIN panel b
             ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
           WHERE a.overdue_amt > 0""",
    ),
}


@pytest.mark.parametrize("name", SCORECARDS)
def test_scorecards_meet_stage_baseline_within_tolerance(spark, medium_tables, name):
    backtest, examples_sql = SCORECARDS[name]
    result = backtest(panel_rows(spark, medium_tables))
    scored = sorted(result.scored.collect())
    train_labels_by_stage = defaultdict(list)
    holdout = []
    for *example, stage, is_holdout in sorted(
        fetch_sql_rows(examples_sql, medium_tables)
    ):
        if is_holdout:
            holdout.append((*example, stage))
        else:
            train_labels_by_stage[stage].append(example[2])
    assert [row[:3] for row in scored] == [row[:3] for row in holdout]

    labels = [row[2] for row in holdout]
    model_metrics = compute_brier_auc_ks(labels, [row.probability for row in scored])
    baseline_metrics = compute_brier_auc_ks(
        labels, [np.mean(train_labels_by_stage[row[3]]) for row in holdout]
    )
    assert (
        model_metrics[0] <= 1.05 * baseline_metrics[0]
        and model_metrics[1] >= baseline_metrics[1] - 0.02
    )
    expected = [
        ("model", len(holdout), *model_metrics),
        ("baseline", len(holdout), *baseline_metrics),
    ]
    assert_same_rows(result.quality.collect(), expected)


def test_default_prediction_has_no_leakage_from_last_three_months(spark, small_tables):
    panel_df = panel_rows(spark, small_tables)
    is_after_cutoff = col("snapshot_date") > DEFAULT_TRAIN_THROUGH
    perturbed_columns = (
        "overdue_amt",
        "paid_amt",
        "loan_amt",
        "installments_missed",
        "dpd",
    )
    perturbed_df = panel_df.withColumns(
        {
            name: when(is_after_cutoff, 999).otherwise(col(name))
            for name in perturbed_columns
        }
    )
    backtest, _ = SCORECARDS["default"]
    is_first_scoring_month = col("snapshot_date") == DEFAULT_SCORE_FROM
    original_scores, perturbed_scores = (
        backtest(df).scored.where(is_first_scoring_month).drop("label").collect()
        for df in (panel_df, perturbed_df)
    )
    assert original_scores
    assert_same_rows(perturbed_scores, original_scores)


@pytest.mark.parametrize("train_through", [month(-1), month(2)])
def test_scorecard_handles_empty_or_single_class_training_set(spark, train_through):
    panel_df = make_panel_df(
        spark, make_loan_history("L1", [0, 100, 200, 300, 400, 500])
    )
    probabilities = collect_sorted_column(
        risk.backtest_cure_model(panel_df, train_through).scored, "probability"
    )
    assert probabilities and all(
        0 < probability <= 0.5 for probability in probabilities
    )
