"""Loan segmentation by clustering arrears profiles from the first months on book."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, when

from loanmart.definitions import LABEL_MOB
from loanmart.functions.delinquency import arrears_stage
from loanmart.operators.panel import filter_has_loan_id
from loanmart.sources.scratch import materialize
from loanmart.sources.small_tables import collect_small, create_small_table

MAX_SEGMENTS = 5
SEED_TRIALS = 16

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Segmentation:
    """Each loan's segment and squared centroid distance, and each segment's size and centroid."""

    loans: DataFrame
    segments: DataFrame


def arrears_profiles(silver: DataFrame, months: int = LABEL_MOB) -> DataFrame:
    """Encode each loan's worst stage at ages 1 to `months` as digits; drop incomplete profiles."""
    ages = list(range(1, months + 1))
    digits = [
        F.max(when(col("mob") == age, col("stage"))).cast("string") for age in ages
    ]
    stages_df = (
        filter_has_loan_id(silver)
        .filter(col("mob").isin(ages))
        .withColumn("stage", arrears_stage())
    )
    return stages_df.groupBy("loan_id").agg(concat(*digits).alias("profile")).dropna()


def repayment_segments(
    silver: DataFrame, seed_trials: int | None = SEED_TRIALS
) -> Segmentation:
    """Cluster the loans' profiles by k-means.

    Six months of four stages allow only 4,096 profiles. Clustering those, weighted by loan count,
    is equivalent to clustering all loans and gives a lookup table small enough to broadcast.

    Each new centroid is seeded in turn from the `seed_trials` profiles with the largest weighted
    squared error, or from all profiles if it is None. More trials can find tighter clusters; every
    loan is assigned either way.
    """
    spark = silver.sparkSession
    loans = materialize(arrears_profiles(silver), "profiles")
    counts = dict(sorted(collect_small(loans.groupBy("profile").count(), "profiles")))
    points = np.array([list(profile) for profile in counts], float).reshape(
        -1, LABEL_MOB
    )
    weights = np.array(list(counts.values()), float)

    assignment = cluster(points, weights, seed_trials)
    centroids = _compute_centroids(points, weights, assignment)
    distances = _squared_distances(points, weights, assignment)
    sizes = np.bincount(assignment, weights).astype(int)
    summary = list(
        zip(range(len(centroids)), sizes.tolist(), centroids.tolist(), strict=True)
    )
    for segment, size, centroid in summary:
        log.info(
            "segment %d: %d loans, mean profile %s",
            segment,
            size,
            np.round(centroid, 2),
        )

    lookup = create_small_table(
        spark,
        zip(counts, assignment.tolist(), distances.tolist(), strict=True),
        "profile string, segment int, distance double",
    )
    return Segmentation(
        loans.join(broadcast(lookup), "profile").select("loan_id", *lookup.columns),
        create_small_table(
            spark, summary, "segment int, loans bigint, mean_profile array<double>"
        ),
    )


def cluster(
    points: np.ndarray, weights: np.ndarray, seed_trials: int | None = SEED_TRIALS
) -> np.ndarray:
    """Deterministically assign weighted points to at most `MAX_SEGMENTS` clusters.

    Clusters are initialized from the last month's stage, and no iteration increases the cost.
    """

    def weighted_costs(assignment: np.ndarray) -> np.ndarray:
        return weights * _squared_distances(points, weights, assignment)

    best = np.unique(points[:, -1], return_inverse=True)[1]
    while weighted_costs(best).any() and best.max() + 1 < MAX_SEGMENTS:
        centroids = _compute_centroids(points, weights, best)
        seeds = np.argsort(-weighted_costs(best), kind="stable")[:seed_trials]
        trials = [
            _run_lloyd(points, weights, np.vstack([centroids, points[i]]))
            for i in seeds
        ]
        best = min(trials, key=lambda trial: weighted_costs(trial).sum())
    return best


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm from the given centroids until the cost stops decreasing."""
    cost = np.inf
    while True:
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assignment = np.unique(nearest, return_inverse=True)[1]
        prev_cost = cost
        cost = weights @ _squared_distances(points, weights, assignment)
        if cost >= prev_cost:
            return assignment
        centroids = _compute_centroids(points, weights, assignment)


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, assignment: np.ndarray
) -> np.ndarray:
    member_weights = (np.unique(assignment)[:, None] == assignment) * weights
    return member_weights @ points / member_weights.sum(axis=1, keepdims=True)


def _squared_distances(
    points: np.ndarray, weights: np.ndarray, assignment: np.ndarray
) -> np.ndarray:
    return (
        (points - _compute_centroids(points, weights, assignment)[assignment]) ** 2
    ).sum(axis=1)
