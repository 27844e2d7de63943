"""Approximate aggregates for very large portfolios. Tasks shuffle fixed-size sketches, not rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from loanmart.functions.delinquency import bad_flag, is_bad
from loanmart.functions.spreading import partition_salt
from loanmart.operators.panel import filter_has_loan_id

_GRAINS = ("month", "quarter", "year")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Partial sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def approx_active_borrowers(silver: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct counts of all and defaulted borrowers per month, quarter and year.

    Quarters and years merge the monthly theta sketches. With 14 bits, counts up to 16,384 are exact
    and larger ones have a standard error of 0.8%. Duplicates and row order do not affect them.
    """
    customer_id = F.col("Customer_ID")
    id_cols = {"borrowers": customer_id, "bad_borrowers": when(is_bad(), customer_id)}
    monthly_sketches = (
        silver.filter(customer_id.isNotNull())
        .groupBy(
            trunc("snapshot_date", "month").alias("month"),
            partition_salt(_MERGE_GROUPS),
        )
        .agg(
            *[
                theta_sketch_agg(col, sketch_bits).alias(name)
                for name, col in id_cols.items()
            ]
        )
    )
    periods = [
        struct(lit(grain).alias("grain"), trunc("month", grain).alias("period_start"))
        for grain in _GRAINS
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, sketch_bits)).alias(name)
        for name in id_cols
    ]
    by_period = monthly_sketches.select(inline(array(periods)), *id_cols)
    return by_period.groupBy("grain", "period_start").agg(*estimates)


def approx_arrears_quantiles(silver: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 of arrears per loan age, with a rank error within 2/`accuracy`.

    Each group of tasks is reduced to evenly spaced quantiles, weighted by its row count, so that no
    single task has to merge all the sketches.
    """
    arrears = F.col("overdue_amt").cast("double")
    row_count = F.col("rows")
    num_points = accuracy // 2
    probs = expr(
        f"array({', '.join(f'{(i + 0.5) / num_points}D' for i in range(num_points))})"
    )
    quantiles = percentile("value", list(_QUANTILES.values()), row_count)
    return (
        silver.filter(arrears > 0)
        .groupBy("mob", partition_salt(_MERGE_GROUPS))
        .agg(
            count("*").alias("rows"),
            percentile_approx(arrears, probs, accuracy).alias("at"),
        )
        .select("mob", row_count, posexplode("at").alias("place", "value"))
        .groupBy("mob")
        .agg(
            F.sum(when(F.col("place") == 0, row_count)).alias("row_count"),
            *[
                quantiles[position].alias(name)
                for position, name in enumerate(_QUANTILES)
            ],
        )
    )


def approx_heavy_borrowers(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every borrower with at least `min_share` of the rows, and none with under half of that.

    Summing top-k counts across frequent-items sketches has an error below `0.2 * min_share`, so
    the reporting threshold is `0.75 * min_share`.
    """
    k = lit(int(10 / min_share))
    max_items_tracked = lit(int(100 / min_share))
    top_k = call_function("approx_top_k", F.col("Customer_ID"), k, max_items_tracked)
    partial_top_k = (
        ledger.filter(F.col("Customer_ID") != "")
        .groupBy(partition_salt(_MERGE_GROUPS))
        .agg(top_k.alias("leaders"), count("*").alias("rows"))
    )
    return (
        partial_top_k.agg(
            collect_list("leaders").alias("leaders"), F.sum("rows").alias("rows")
        )
        .select("rows", inline(flatten("leaders")).alias("Customer_ID", "count"))
        .groupBy("Customer_ID", "rows")
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("rows") * (0.75 * min_share))
        .drop("rows")
    )


def sampled_bad_rate_curve(cohort: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Estimate the bad rate curve from a deterministic sample of whole loans, by `loan_id` hash."""
    normalized_hash = xxhash64("loan_id") / 2.0**64 + 0.5
    return (
        filter_has_loan_id(cohort)
        .filter(normalized_hash < fraction)
        .groupBy("mob")
        .agg(count("*").alias("sample_rows"), avg(bad_flag()).alias("bad_rate"))
    )
