"""Document sampling to match target domain weights, using soft domain assignments."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from loanmart.llm.columns import unique_column_name


@dataclass(frozen=True)
class MixingPlan:
    """Projected gradient descent history, replayed to compute any document's sampling rate.

    `steps` has one row per iteration and one column per domain. `expected_tokens` holds each
    domain's expected token count at the fitted rates, for comparison with `target_tokens`.
    """

    start: float
    max_rate: float
    steps: np.ndarray
    target_tokens: np.ndarray
    expected_tokens: np.ndarray


def fit_sampling_rates(
    scored_docs: DataFrame,
    weights: Sequence[float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 40,
) -> MixingPlan:
    """Fit a sampling rate between 0 and `max_rate` for each row returned by `with_posteriors`.

    A domain's expected token count is the sum of rate * `n_tokens` * posterior, and its target is
    its normalised weight * `budget` * total tokens. Starting from uniform rates, the fit minimises
    the squared residuals, each divided by the domain's available tokens. Measuring updates per
    token bounds the curvature by 1, so a full gradient step followed by clipping never overshoots.

    Each iteration runs one aggregation, so pass a materialized DataFrame without the text column.
    The fit stops when no domain changes by more than `tolerance` times the total target tokens, or
    after `max_steps`. Infeasible targets are approached as closely as the bounds allow. If there
    are no tokens, the rates stay uniform.
    """
    weights = np.array(weights, float)
    if not (weights.sum() > 0 and weights.min() >= 0 and budget >= 0 and max_rate > 0):
        raise ValueError(
            "expected no negative weight or budget, and a positive sum and max_rate"
        )

    def compute_expected_tokens(rate: Column) -> np.ndarray:
        weighted = scored_docs.select(
            "posteriors", (rate * col("n_tokens")).alias("tokens")
        )
        domain_sums = [
            F.sum(col("tokens") * col("posteriors")[i]) for i in range(len(weights))
        ]
        return np.array([total or 0.0 for total in weighted.agg(*domain_sums).first()])

    available = compute_expected_tokens(lit(1.0))
    targets = budget * available.sum() * weights / weights.sum()
    initial_rate = min(budget, max_rate)
    steps = np.empty((0, len(weights)))
    expected = initial_rate * available
    while len(steps) < max_steps:
        steps = np.vstack([steps, (targets - expected) / np.maximum(available, 1)])
        previous = expected
        expected = compute_expected_tokens(
            _replay_sampling_rate(initial_rate, max_rate, steps)
        )
        if np.abs(expected - previous).max() <= tolerance * targets.sum():
            break
    return MixingPlan(initial_rate, max_rate, steps, targets, expected)


def with_copy_counts(
    scored_docs: DataFrame, plan: MixingPlan, seed: int = 0
) -> DataFrame:
    """Add each row's sampling `rate` and its unbiased stochastic rounding, `copies`.

    The random value is a hash of `doc_id`, `n_tokens` and `posteriors`, so task retries are
    deterministic. Rows with null ids are still sampled separately, and duplicate rows get the same
    result. A row with no tokens gets a rate from its posteriors but does not contribute to any
    total. Empty input returns an empty result.
    """
    row_hash = xxhash64(
        lit(seed), "doc_id", "n_tokens", col("posteriors").cast("array<float>")
    )
    uniform_sample = shiftrightunsigned(row_hash, 24) / 2**40
    docs_with_rates = scored_docs.withColumn(
        "rate", _replay_sampling_rate(plan.start, plan.max_rate, plan.steps)
    )
    return docs_with_rates.withColumn("copies", floor(col("rate") + uniform_sample))


def replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row `copies` times."""
    copy_col = unique_column_name(df, "copy")
    copies = array_repeat(lit(0), col("copies").cast("int"))
    return df.withColumn(copy_col, explode(copies)).drop(copy_col)


def _replay_sampling_rate(
    initial_rate: float, max_rate: float, steps: np.ndarray
) -> Column:
    """Compute the rate by adding the posterior-weighted residuals and clipping at each step."""
    rate = lit(float(initial_rate))
    for step in steps.tolist():
        update = expr(
            " + ".join(
                f"posteriors[{i}] * {residual!r}D" for i, residual in enumerate(step)
            )
        )
        rate = least(greatest(rate + update, lit(0.0)), lit(float(max_rate)))
    return rate
