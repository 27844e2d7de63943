"""Drift in loan amounts at origination, measured by the population stability index (PSI)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log, struct, trunc, unix_date, when

from loanmart.definitions import COHORT_CUTOFF
from loanmart.functions.measures import sum_where
from loanmart.operators.panel import DEDUP_ORDER_COLUMNS, filter_has_loan_id
from loanmart.operators.skew import with_running_count
from loanmart.sources.scratch import materialize

_BINS = 10
# Added to every bin count so that an empty bin does not make the PSI infinite.
_SMOOTHING = 0.5


def origination_drift(silver: DataFrame, cutoff: date = COHORT_CUTOFF) -> DataFrame:
    """Compute the PSI of each vintage from `cutoff` on against exact deciles of pre-cutoff loans.

    The result is empty if there are no pre-cutoff loans to use as a baseline.
    """
    # Baseline loans are grouped under a null vintage.
    start_date = col("loan_start_date")
    vintage = when(start_date >= cutoff, trunc(start_date, "month")).alias("vintage")
    histogram = materialize(
        _get_originations(silver).groupBy(vintage, "loan_amt").count(), "loan-sizes"
    )
    deciles = _compute_deciles(histogram.filter(col("vintage").isNull()))

    def smoothed_share(bin_count: Column, total_count: Column) -> Column:
        return (bin_count + _SMOOTHING) / (total_count + _SMOOTHING * _BINS)

    loan_count, psi = F.sum("count"), lit(0.0)
    prev_cum_count, prev_base_cum_count = lit(0), 0
    for i, (bin_edge, base_cum_count) in enumerate(deciles, start=1):
        cum_count = (
            loan_count
            if i == _BINS
            else sum_where(col("loan_amt") <= bin_edge, "count")
        )
        actual = smoothed_share(cum_count - prev_cum_count, loan_count)
        expected = smoothed_share(
            lit(base_cum_count - prev_base_cum_count), lit(deciles[-1][1])
        )
        psi += (actual - expected) * log(actual / expected)
        prev_cum_count = cum_count
        prev_base_cum_count = base_cum_count

    new_vintages = histogram.filter(col("vintage").isNotNull() & lit(bool(deciles)))
    return new_vintages.groupBy("vintage").agg(
        loan_count.alias("loans"), psi.alias("psi")
    )


def _get_originations(silver: DataFrame) -> DataFrame:
    """Get each loan's earliest panel row in one aggregation, without building the panel."""
    tie_break = DEDUP_ORDER_COLUMNS[: DEDUP_ORDER_COLUMNS.index("loan_amt") + 1]
    earliest = F.max(struct(-unix_date("snapshot_date"), *tie_break)).alias("earliest")
    loans = filter_has_loan_id(silver).groupBy("loan_id").agg(earliest)
    terms = loans.select("earliest.loan_start_date", "earliest.loan_amt")
    return terms.filter(col("loan_start_date").isNotNull() & (col("loan_amt") > 0))


def _compute_deciles(histogram: DataFrame) -> list[tuple[float, int]]:
    """Return the upper bound and cumulative loan count of each loan amount decile."""
    loan_count = histogram.agg(F.sum("count")).first()[0]
    if not loan_count:
        return []
    ranks = [-(-i * loan_count // _BINS) for i in range(1, _BINS + 1)]
    cum_count = col("running_count")
    rank = col("rank")
    bin_edges = (
        with_running_count(histogram, "loan_amt", "count")
        .withColumn("rank", explode(lit(ranks)))
        .filter((cum_count - col("count") < rank) & (rank <= cum_count))
    )
    return sorted(map(tuple, bin_edges.select("loan_amt", cum_count).collect()))
