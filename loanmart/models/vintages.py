"""Bad rate forecasts, modelled as the product of a vintage effect and a loan age effect."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, coalesce, col, inline, lit

from loanmart.definitions import FINAL_INSTALLMENT
from loanmart.functions.measures import rate, sum_where
from loanmart.operators.curves import vintage_curves
from loanmart.sources.scratch import materialize
from loanmart.sources.small_tables import collect_small

# Convergence tolerances for expected versus observed bad row counts at every loan age.
_RELATIVE_TOLERANCE = 2e-4
_ABSOLUTE_TOLERANCE = 2e-3
_MAX_ITERATIONS = 1_000_000


def vintage_forecast(silver: DataFrame, max_mob: int = FINAL_INSTALLMENT) -> DataFrame:
    """Fit a bad rate for every vintage and age, including ages that a vintage has not reached."""
    ages = list(range(1, max_mob + 1))
    counts_by_age = [
        array([sum_where(col("mob") == age, name) for age in ages]).alias(name)
        for name in ("row_count", "bad_rows")
    ]
    curves = vintage_curves(silver.filter(col("mob").isin(ages)))
    vintages = materialize(curves.groupBy("vintage").agg(*counts_by_age), "vintages")

    vintage_rows = collect_small(vintages.orderBy("vintage"), "start months")
    row_counts = np.array([row.row_count for row in vintage_rows], float).reshape(
        -1, max_mob
    )
    bad_counts = np.array([row.bad_rows for row in vintage_rows], float).reshape(
        -1, max_mob
    )
    observed_ages = [
        age for age, count in zip(ages, row_counts.sum(axis=0), strict=True) if count
    ]
    effects = lit(fit_age_effects(row_counts, bad_counts).tolist())

    grid = vintages.select(
        "vintage",
        inline(
            arrays_zip(
                lit(ages).alias("mob"), "row_count", "bad_rows", effects.alias("effect")
            )
        ),
    )
    vintage_window = Window.partitionBy("vintage")
    age_effect = col("effect")
    exposure = F.sum(col("row_count") * age_effect).over(vintage_window)
    vintage_effect = rate(F.sum("bad_rows").over(vintage_window), exposure)
    return (
        grid.filter(col("mob").isin(observed_ages))
        .withColumn("fitted_rate", coalesce(vintage_effect, lit(0)) * age_effect)
        .drop("effect")
    )


def fit_age_effects(row_counts: np.ndarray, bad_counts: np.ndarray) -> np.ndarray:
    """Estimate the age effects by iterative proportional fitting of vintage-by-age counts."""

    def safe_divide(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.divide(
            observed, expected, out=np.zeros_like(observed), where=expected > 0
        )

    bad_by_vintage = bad_counts.sum(axis=1)
    bad_by_age = bad_counts.sum(axis=0)
    effects = np.ones(row_counts.shape[1])
    for _ in range(_MAX_ITERATIONS):
        exposure = safe_divide(bad_by_vintage, row_counts @ effects) @ row_counts
        if np.allclose(
            exposure * effects, bad_by_age, _RELATIVE_TOLERANCE, _ABSOLUTE_TOLERANCE
        ):
            return effects
        effects = safe_divide(bad_by_age, exposure)
    raise ArithmeticError("the vintage and age factors did not converge")
