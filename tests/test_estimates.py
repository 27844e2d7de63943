"""Test approximate aggregations against exact results from DuckDB."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from loanmart.operators import estimates
from loanmart.queries import reports
from loanmart.queries.inputs import cohort_rows
from tests.building import make_ledger_df, month
from tests.comparing import assert_same_rows, fetch_sql_rows


def test_small_borrower_counts_are_exact(spark, tables):
    expected = fetch_sql_rows(
        """SELECT grain, date_trunc(grain, snapshot_date)::DATE, count(DISTINCT Customer_ID),
                  count(DISTINCT Customer_ID) FILTER (dpd >= 30)
           FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM silver)
           WHERE Customer_ID IS NOT NULL GROUP BY ALL""",
        tables,
    )
    assert_same_rows(reports.approx_active_borrowers(spark, tables).collect(), expected)


def test_large_borrower_counts_are_within_tolerance_and_ignore_duplicates(spark):
    silver_df = spark.range(200_000).select(
        col("id").cast("string").alias("Customer_ID"),
        lit(month(0)).alias("snapshot_date"),
        lit(0).alias("dpd"),
    )
    baseline = estimates.approx_active_borrowers(silver_df).collect()
    assert baseline[0].borrowers == pytest.approx(200_000, rel=0.03)
    assert baseline[0].bad_borrowers == 0
    duplicated_df = silver_df.union(silver_df).repartition(3)
    assert_same_rows(
        estimates.approx_active_borrowers(duplicated_df).collect(), baseline
    )
    assert_same_rows(
        estimates.approx_active_borrowers(silver_df.coalesce(1)).collect(), baseline
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    query = "SELECT mob, list_sort(list(overdue_amt)) FROM silver WHERE overdue_amt > 0 GROUP BY 1"
    arrears = dict(fetch_sql_rows(query, tables))
    actual = reports.approx_arrears_quantiles(spark, tables).collect()
    assert {row.mob: row.row_count for row in actual} == {
        mob: len(v) for mob, v in arrears.items()
    }
    for mob, count, *quantiles in actual:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                bisect_left(arrears[mob], quantile) <= (probability + 0.005) * count + 1
            )
            assert (
                bisect_right(arrears[mob], quantile)
                >= (probability - 0.005) * count - 1
            )


def test_detects_heavy_hitter_borrowers(spark, tables):
    query = "SELECT customer_id, count(*) FROM loan_ledger WHERE customer_id <> '' GROUP BY ALL"
    exact_counts = dict(fetch_sql_rows(query, tables))
    threshold = sum(exact_counts.values()) / 100
    approx_counts = dict(reports.approx_heavy_borrowers(spark, tables).collect())
    assert {
        customer_id for customer_id, count in exact_counts.items() if count >= threshold
    } <= set(approx_counts)
    for customer_id, estimate in approx_counts.items():
        assert (
            exact_counts[customer_id]
            >= threshold / 2
            >= abs(estimate - exact_counts[customer_id])
        )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    unique_id = col("id").cast("string")
    customer_id = (
        when(bucket < 10, "heavy").when(bucket < 14, "light").otherwise(unique_id)
    )
    ledger_df = spark.range(1_000_000).select(customer_id.alias("Customer_ID"))
    approx_counts = dict(estimates.approx_heavy_borrowers(ledger_df).collect())
    assert approx_counts == {"heavy": pytest.approx(10_000, abs=2_000)}


def test_empty_ledger_has_no_heavy_hitters(spark):
    assert estimates.approx_heavy_borrowers(make_ledger_df(spark, [])).collect() == []


def test_bad_rate_curve_uses_deterministic_ten_percent_sample(spark, medium_tables):
    sampled_curve = reports.sampled_bad_rate_curve(spark, medium_tables).collect()
    repartitioned_df = cohort_rows(spark, medium_tables).repartition(5)
    assert_same_rows(
        estimates.sampled_bad_rate_curve(repartitioned_df).collect(), sampled_curve
    )

    exact_curve = fetch_sql_rows(
        """SELECT mob, sum(n), sum(n * n), sum(bad) / sum(n)
           FROM (SELECT mob, loan_id, count(*) AS n, sum(bad) AS bad FROM cohort GROUP BY ALL)
           WHERE loan_id IS NOT NULL AND mob BETWEEN 0 AND 10 GROUP BY ALL""",
        medium_tables,
    )
    sampled_by_mob = {point.mob: point for point in sampled_curve}
    for mob, row_count, sum_of_squares, bad_rate in exact_curve:
        tolerance = math.sqrt(sum_of_squares)
        assert sampled_by_mob[mob].sample_rows == pytest.approx(
            row_count / 10, abs=tolerance
        )
        assert sampled_by_mob[mob].bad_rate == pytest.approx(
            bad_rate, abs=4 * tolerance / row_count
        )
