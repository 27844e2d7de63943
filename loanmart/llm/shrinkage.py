"""Empirical-Bayes shrinkage of group rates under a beta-binomial model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from loanmart.llm.batches import with_computed_columns

MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 200.0
_GRID_STEPS = 512
_GROUP_BATCH_SIZE = 256


def pooled_rate(groups: DataFrame) -> float:
    """Return the smoothed ratio of `failures` to `trials` over all groups; 0.5 with no trials."""
    failures, trials = groups.agg(F.sum("failures"), F.sum("trials")).first()
    return ((failures or 0) + 0.5) / ((trials or 0) + 1)


def estimate_prior_strength(groups: DataFrame, prior_mean: Column) -> float:
    """Estimate the prior's effective sample size from the dispersion of rates around `prior_mean`.

    A group of n trials has variance m(1 - m)(1 + (n - 1)r) / n, where r = 1 / (strength + 1). Each
    group contributes a method-of-moments estimate of r with roughly equal weight, so one very large
    group cannot dominate the prior. Returns `MIN_PRIOR_STRENGTH` if no group has multiple trials.
    """
    trials = col("trials")
    residual = col("failures") / trials - prior_mean
    excess_variance = residual * residual / (prior_mean * (1 - prior_mean)) - 1 / trials
    overdispersion = (
        groups.filter(trials > 1)
        .agg(F.sum(excess_variance) / F.sum(1 - 1 / trials))
        .first()[0]
    )
    if overdispersion is None:
        return MIN_PRIOR_STRENGTH
    return max(
        1 / max(overdispersion, 1 / (MAX_PRIOR_STRENGTH + 1)) - 1, MIN_PRIOR_STRENGTH
    )


def posterior_mean_rate(
    failures: Column, trials: Column, prior_mean: Column, prior_strength: float
) -> Column:
    """Return the posterior mean of a rate."""
    return (failures + prior_strength * prior_mean) / (trials + prior_strength)


def with_lower_bound(
    groups: DataFrame,
    output_col: str,
    rate: Column,
    sample_size: Column,
    confidence: float,
) -> DataFrame:
    """Add the one-sided lower credible bound on each group's rate at the given `confidence`.

    The posterior is a beta distribution with mean `rate` and effective sample size `sample_size`.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")

    def compute_lower_bound(shape_params: pa.StructArray) -> dict[str, np.ndarray]:
        pairs = np.stack([field.to_numpy() for field in shape_params.flatten()])
        batches = np.array_split(
            pairs, len(shape_params) // _GROUP_BATCH_SIZE + 1, axis=1
        )
        return {
            output_col: np.concatenate(
                [beta_quantile(a, b, 1 - confidence) for a, b in batches]
            )
        }

    shape_params = struct(
        (rate * sample_size).alias("a"), ((1 - rate) * sample_size).alias("b")
    )
    return with_computed_columns(
        groups, shape_params, compute_lower_bound, f"{output_col} double"
    )


def beta_quantile(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Return the quantile of each Beta(a, b) at `probability`, accurate to about three decimals.

    The log-odds density is unimodal with exponential tails. It is integrated on a grid whose steps
    widen away from the mode, so the cost is independent of the number of trials.
    """
    a, b = (np.maximum(param, 1e-12) for param in (a, b))
    mode, std = np.log(a / b), np.sqrt(1 / a + 1 / b)
    scale = np.minimum(std, 1)
    lower_extent, upper_extent = (
        np.arcsinh((8 * std + 25 / param) / scale) for param in (a, b)
    )
    grid = mode + scale * np.sinh(
        np.linspace(-lower_extent, upper_extent, 2 * _GRID_STEPS + 1)
    )
    edges, midpoints = grid[::2], grid[1::2]
    log_density = -a * np.logaddexp(0, -midpoints) - b * np.logaddexp(0, midpoints)
    masses = np.exp(log_density - log_density.max(axis=0)) * np.diff(edges, axis=0)
    excess_mass = masses.cumsum(axis=0) - probability * masses.sum(axis=0)
    bin_index = (excess_mass >= 0).argmax(axis=0), np.arange(len(a))
    log_odds = (
        edges[1:][bin_index]
        - np.diff(edges, axis=0)[bin_index] * excess_mass[bin_index] / masses[bin_index]
    )
    return np.exp(-np.logaddexp(0, -log_odds))
