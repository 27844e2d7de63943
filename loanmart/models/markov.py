"""Markov chain model of arrears stages, using pooled roll rates as transition probabilities."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from loanmart.definitions import EXITED_STAGE, WORST_STAGE
from loanmart.functions.measures import sum_where
from loanmart.operators.portfolio import stage_transitions

STAGES = list(range(EXITED_STAGE, WORST_STAGE + 1))
HORIZON_MONTHS = 12
# Squaring the transition matrix this many times covers 2^64 months, approximating a lifetime.
_NUM_SQUARINGS = 64


def lifetime_default_probability(panel: DataFrame, last_month: date) -> DataFrame:
    """Return each active stage's 12-month and lifetime probability of reaching the worst stage."""
    absorbing_stages = [EXITED_STAGE, WORST_STAGE]
    active_stages = [stage for stage in STAGES if stage not in absorbing_stages]
    stage = col("stage")
    worst_index = STAGES.index(WORST_STAGE)
    chain = (
        _build_markov_chain(panel, last_month, absorbing_stages)
        .withColumn(
            "forever", _iterate(lit(_NUM_SQUARINGS), col("transitions"), _square_matrix)
        )
        .withColumn("stage", explode(lit(active_stages)))
    )
    horizon_pd = _project_distribution(lit(HORIZON_MONTHS), _one_hot(stage))[
        worst_index
    ]
    lifetime_pd = get("forever", stage - EXITED_STAGE)[worst_index]
    return chain.select(
        stage,
        _array_sum(get("moves", stage - EXITED_STAGE)).cast("bigint").alias("moves"),
        horizon_pd.alias(f"within_{HORIZON_MONTHS}_months"),
        greatest(lifetime_pd, horizon_pd).alias("lifetime"),
    )


def arrears_projection(
    panel: DataFrame, last_month: date, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Project loan counts by stage forward from `last_month`, assuming no new originations."""
    horizons = _build_markov_chain(panel, last_month, [EXITED_STAGE]).withColumn(
        "months_ahead", explode(sequence(lit(1), lit(months)))
    )
    expected_loans = _project_distribution(col("months_ahead"), col("book"))
    by_stage = explode(map_from_arrays(lit(STAGES), expected_loans))
    return horizons.select("months_ahead", by_stage.alias("stage", "expected_loans"))


def _build_markov_chain(
    panel: DataFrame, last_month: date, absorbing_stages: list[int]
) -> DataFrame:
    """Aggregate the panel to one row of arrays over `STAGES`: `book`, `moves` and `transitions`.

    Stages in `absorbing_stages`, and those with no observed outgoing transitions, are absorbing.
    """
    snapshot_date = col("snapshot_date")
    cells = (
        stage_transitions(panel)
        .groupBy("from_stage", "to_stage")
        .agg(
            sum_where(snapshot_date < last_month, "loans").alias("moved"),
            sum_where(snapshot_date == last_month, "loans").alias("present"),
        )
        .agg(
            collect_list(struct("from_stage", "to_stage", "moved", "present")).alias(
                "cells"
            )
        )
    )
    stages = lit(STAGES)

    def get_cells_from(stage: Column) -> Column:
        return F.filter("cells", lambda cell: cell["from_stage"] == stage)

    def count_transitions_from(stage: Column) -> Column:
        return transform(
            stages,
            lambda to_stage: _array_sum(
                F.filter(
                    get_cells_from(stage), lambda cell: cell["to_stage"] == to_stage
                )["moved"]
            ),
        )

    def compute_transition_probabilities(stage: Column, counts: Column) -> Column:
        is_absorbing = stage.isin(absorbing_stages) | (_array_sum(counts) == 0)
        return when(is_absorbing, _one_hot(stage)).otherwise(_normalize(counts))

    return cells.select(
        transform(
            stages, lambda stage: _array_sum(get_cells_from(stage)["present"])
        ).alias("book"),
        transform(stages, count_transitions_from).alias("moves"),
    ).withColumn(
        "transitions", zip_with(stages, "moves", compute_transition_probabilities)
    )


def _project_distribution(months: Column, initial: Column) -> Column:
    return _iterate(
        months,
        initial,
        lambda distribution: _vector_matrix_product(distribution, col("transitions")),
    )


def _square_matrix(matrix: Column) -> Column:
    # Without normalizing, the rounding error of the row sums would double at each squaring.
    return transform(
        matrix, lambda row: _normalize(_vector_matrix_product(row, matrix))
    )


def _vector_matrix_product(vector: Column, matrix: Column) -> Column:
    return transform(
        vector,
        lambda _, col_index: _array_sum(
            zip_with(vector, matrix, lambda x, row: x * get(row, col_index))
        ),
    )


def _iterate(
    num_iterations: Column, initial: Column, step: Callable[[Column], Column]
) -> Column:
    return aggregate(
        array_repeat(lit(0), num_iterations), initial, lambda acc, _: step(acc)
    )


def _one_hot(stage: Column) -> Column:
    return transform(lit(STAGES), lambda other: (other == stage).cast("double"))


def _normalize(vector: Column) -> Column:
    return transform(vector, lambda value: value / _array_sum(vector))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
