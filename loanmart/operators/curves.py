"""Bad rates by loan age, vintage and segment. All silver rows are weighted equally."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    product,
    trunc,
    when,
    year,
)

from loanmart.definitions import BAD_DPD, COHORT_CUTOFF, FINAL_INSTALLMENT, LABEL_MOB
from loanmart.functions.delinquency import bad_flag, is_bad
from loanmart.functions.measures import rate, sum_where
from loanmart.operators.labels import filter_mob
from loanmart.operators.panel import filter_has_loan_id

# Inclusive lower bounds on principal for the medium and large loan size bands.
MEDIUM_LOAN_FROM = 2_000
LARGE_LOAN_FROM = 10_000


def filter_completed_loans(
    silver: DataFrame, cutoff: date = COHORT_CUTOFF
) -> DataFrame:
    """Keep the completed cohort: loans that started before the cutoff, regardless of tenure."""
    return silver.filter(col("loan_start_date") < cutoff)


def filter_final_installment(
    silver: DataFrame, installment: int = FINAL_INSTALLMENT
) -> DataFrame:
    """Keep the final installment's rows, regardless of default status."""
    return silver.filter(col("installment_num") == installment)


def with_dpd_flag(silver: DataFrame, threshold: int = BAD_DPD) -> DataFrame:
    """Add `dpd_flag`, which applies the default label's days-past-due rule at every loan age."""
    return silver.withColumn("dpd_flag", bad_flag(threshold))


def bad_rate_by_mob(flagged: DataFrame) -> DataFrame:
    """Average `dpd_flag` at each loan age. The rate is not cumulative."""
    return flagged.groupBy("mob").agg(avg("dpd_flag").alias("bad_rate"))


def bad_rate_curve(
    silver: DataFrame, threshold: int = BAD_DPD, cutoff: date = COHORT_CUTOFF
) -> DataFrame:
    """Return the completed cohort's bad rate, sorted by loan age for plotting."""
    flagged = with_dpd_flag(filter_completed_loans(silver, cutoff), threshold)
    return bad_rate_by_mob(flagged).orderBy("mob")


def bad_rates(
    silver: DataFrame, keys: list[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute `row_count`, `bad_rows`, `bad_rate` and any `extra_aggs` for each group."""
    total, bad = count("*"), count_if(is_bad())
    return silver.groupBy(keys).agg(
        total.alias("row_count"),
        bad.alias("bad_rows"),
        (bad / total).alias("bad_rate"),
        *extra_aggs,
    )


def threshold_grid(cohort: DataFrame, thresholds: Iterable[int]) -> DataFrame:
    """Compute the bad rate curve for each threshold from one histogram of days past due."""
    histogram = cohort.groupBy("mob", "dpd").count()
    threshold = explode(lit(sorted(set(thresholds))).cast("array<int>"))
    total = F.sum("count")
    bad = sum_where(is_bad(col("threshold")), "count")
    return (
        histogram.withColumn("threshold", threshold)
        .groupBy("threshold", "mob")
        .agg(
            total.alias("row_count"),
            bad.alias("bad_rows"),
            (bad / total).alias("bad_rate"),
        )
    )


def vintage_curves(silver: DataFrame) -> DataFrame:
    """Compute bad rate curves per origination month, by row count and by balance."""
    vintage = trunc("loan_start_date", "month").alias("vintage")
    bad_share = rate(sum_where(is_bad(), "balance"), F.sum("balance"))
    curves = bad_rates(silver, [vintage, "mob"], bad_share.alias("bad_balance_share"))
    return curves.filter(col("vintage").isNotNull())


def bad_rate_by_segment(silver: DataFrame, mob: int = LABEL_MOB) -> DataFrame:
    """Break the default rate down by tenure, loan size and start year; subtotals show 'all'."""
    amount = col("loan_amt")
    segments = {
        "tenure_group": col("tenure").cast("string"),
        "amount_band": when(amount < MEDIUM_LOAN_FROM, "small")
        .when(amount < LARGE_LOAN_FROM, "medium")
        .otherwise("large"),
        "start_year": coalesce(year("loan_start_date").cast("string"), lit("unknown")),
    }
    # The cube expands each input row into eight, so pre-aggregate to the finest grain first.
    segment_totals = bad_rates(
        filter_mob(silver, mob).withColumns(segments), list(segments)
    )
    total, bad = F.sum("row_count"), F.sum("bad_rows")
    return (
        segment_totals.cube(*segments)
        .agg(
            total.alias("row_count"),
            bad.alias("bad_rows"),
            (bad / total).alias("bad_rate"),
        )
        .na.fill("all")
    )


def default_survival(silver: DataFrame) -> DataFrame:
    """Estimate the default-free survival probability at each age (Kaplan-Meier with late entry).

    A loan is at risk from its first observed age until it defaults or is censored at its last.
    """
    loans = (
        filter_has_loan_id(silver)
        .filter(col("mob") >= 1)
        .groupBy("loan_id")
        .agg(
            F.min("mob").alias("first_mob"),
            F.min(when(is_bad(), col("mob"))).alias("default_mob"),
            F.max("mob").alias("last_mob"),
        )
        .withColumn("exit_mob", coalesce("default_mob", "last_mob"))
    )
    events = {
        "first_mob": "entries",
        "exit_mob": "exits",
        "default_mob": "default_count",
    }
    event_counts = (
        loans.unpivot([], list(events), "event", "mob")
        .groupBy("mob")
        .agg(
            *[
                count_if(col("event") == event).alias(name)
                for event, name in events.items()
            ]
        )
        .filter(col("mob").isNotNull())
    )
    # An unpartitioned window is safe here because there is only one row per loan age.
    cumulative_window = Window.orderBy("mob")
    at_risk = F.sum(col("entries") - col("exits")).over(cumulative_window) + col(
        "exits"
    )
    return (
        event_counts.withColumn("at_risk", at_risk)
        .filter(col("exits") > 0)
        .select(
            "mob",
            "at_risk",
            "default_count",
            rate("default_count", "at_risk").alias("hazard"),
        )
        .withColumn("survival", product(1 - col("hazard")).over(cumulative_window))
    )
