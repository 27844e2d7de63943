"""Scorecards: logistic regression on a few binned loan features.

Examples with identical features are interchangeable, so one aggregation reduces any number of them
to a small frequency table. Training and evaluation read only that table, and scoring is a plain
column expression.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, get, greatest, least, lit, when

from loanmart.definitions import WORST_STAGE
from loanmart.functions.measures import sum_where
from loanmart.operators.ranking import ranking_power
from loanmart.sources.scratch import materialize

# L2 regularization equals a normal prior on each bin's log-odds, so its effect shrinks with more
# examples. The stage prior is wide, so with little data the model falls back to the baseline.
_FEATURE_PRIOR_SD = 0.25
_STAGE_PRIOR_SD = 5.0

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BinnedFeature:
    """An integer feature, clamped to bin indices 0 to `bands - 1`."""

    value: Column
    bands: int
    prior_sd: float = _FEATURE_PRIOR_SD

    def band(self) -> Column:
        return least(greatest(self.value.cast("int"), lit(0)), lit(self.bands - 1))


@dataclass(frozen=True)
class Scorecard:
    """A model of log-odds as an intercept plus the points for each feature's bin."""

    intercept: float
    points: Mapping[str, list[float]]

    def probability(self) -> Column:
        scores = (get(lit(points), col(name)) for name, points in self.points.items())
        return 1 / (1 + exp(-sum(scores, lit(self.intercept))))


@dataclass(frozen=True)
class Backtest:
    """A trained scorecard, the out-of-time test set with `probability`, and the test metrics."""

    scorecard: Scorecard
    scored: DataFrame
    quality: DataFrame


class _ClassCounts(NamedTuple):
    positives: int
    negatives: int


def backtest(
    examples: DataFrame,
    label_col: str,
    features: Mapping[str, BinnedFeature],
    train_through: date,
    score_from: date,
) -> Backtest:
    """Train on snapshots through `train_through` and score those from `score_from` onwards.

    `examples` has `loan_id`, `snapshot_date`, a 0/1 `label_col`, `stage` and a column per feature.
    The metrics compare the model with a baseline: each stage's positive rate in the training set.
    """
    if score_from <= train_through:
        raise ValueError("the scored period must begin after the training period")
    features = {
        "stage": BinnedFeature(col("stage"), WORST_STAGE + 1, _STAGE_PRIOR_SD),
        **features,
    }
    snapshot_date = col("snapshot_date")
    is_test = snapshot_date >= score_from
    examples = examples.filter((snapshot_date <= train_through) | is_test)
    examples = materialize(
        examples.select("loan_id", snapshot_date, label_col, *features), "examples"
    )
    keys = is_test.alias("later"), col(label_col).alias("outcome"), *features
    counts_df = materialize(examples.groupBy(*keys).count(), "cells")

    train_df = counts_df.filter(~col("later"))
    stage_counts = _count_outcomes_by_stage(train_df)
    scorecard = _train_scorecard(train_df, features, stage_counts[None])
    predictions = {
        "model": scorecard.probability(),
        "baseline": _stage_baseline(stage_counts),
    }
    metrics = _evaluate_predictions(counts_df.filter("later"), predictions)
    for row in metrics.collect():
        log.info(
            "%s, %s: mean squared error %s, AUC %s",
            label_col,
            row.predictor,
            row.mse,
            row.auc,
        )
    probability = scorecard.probability().alias("probability")
    scored = examples.filter(is_test).select(
        "loan_id", snapshot_date, label_col, probability
    )
    return Backtest(scorecard, scored, metrics)


def _count_outcomes_by_stage(counts_df: DataFrame) -> dict[int | None, _ClassCounts]:
    """Return class counts for each observed stage, with the overall total under the key None."""
    rows = counts_df.rollup("stage").agg(*_outcome_counts()).collect()
    return {None: _ClassCounts(0, 0)} | {
        stage: _ClassCounts(*counts) for stage, *counts in rows
    }


def _stage_baseline(stage_counts: Mapping[int | None, _ClassCounts]) -> Column:
    class_counts = [
        stage_counts.get(stage, stage_counts[None]) for stage in range(WORST_STAGE + 1)
    ]
    positive_rates = [counts.positives / max(sum(counts), 1) for counts in class_counts]
    return get(lit(positive_rates), col("stage"))


def _train_scorecard(
    counts_df: DataFrame, features: Mapping[str, BinnedFeature], totals: _ClassCounts
) -> Scorecard:
    if not all(totals):
        # If either class is missing, fall back to an intercept-only model with smoothed odds.
        return Scorecard(
            math.log((totals.positives + 0.5) / (totals.negatives + 0.5)), {}
        )

    # Scale each one-hot indicator by its prior SD so that one regParam works for all features.
    indicators = [
        when(col(name) == bin_index, feature.prior_sd).otherwise(0)
        for name, feature in features.items()
        for bin_index in range(feature.bands)
    ]
    estimator = LogisticRegression(
        labelCol="outcome",
        weightCol="count",
        regParam=1 / sum(totals),
        standardization=False,
    )
    model = estimator.fit(
        counts_df.withColumn("features", array_to_vector(array(indicators)))
    )
    coefficients = iter(model.coefficients.toArray().tolist())
    points = {
        name: [next(coefficients) * feature.prior_sd for _ in range(feature.bands)]
        for name, feature in features.items()
    }
    return Scorecard(model.intercept, points)


def _evaluate_predictions(
    counts_df: DataFrame, predictions: dict[str, Column]
) -> DataFrame:
    histogram = (
        counts_df.withColumns(predictions)
        .unpivot(["outcome", "count"], list(predictions), "predictor", "score")
        .groupBy("predictor", "score")
        .agg(*_outcome_counts())
    )
    score, positives, negatives = map(col, ("score", "positives", "negatives"))
    num_examples = F.sum(positives + negatives)
    mse = F.sum(positives * (1 - score) ** 2 + negatives * score**2) / num_examples
    return ranking_power(
        histogram, "predictor", num_examples.alias("examples"), mse.alias("mse")
    )


def _outcome_counts() -> tuple[Column, Column]:
    is_positive = col("outcome") == 1
    return (
        sum_where(is_positive, "count").alias("positives"),
        sum_where(~is_positive, "count").alias("negatives"),
    )
