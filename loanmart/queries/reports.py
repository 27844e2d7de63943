"""Credit-risk reports at loan, borrower and portfolio level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanmart.definitions import LAST_MONTH
from loanmart.operators import (
    borrowers,
    curves,
    drift,
    estimates,
    history,
    linkage,
    portfolio,
)
from loanmart.operators.panel import to_panel
from loanmart.queries.inputs import (
    MONTHS,
    cohort_rows,
    label_rows,
    panel_rows,
    silver_rows,
)
from loanmart.sources.small_tables import collect_small
from loanmart.sources.tables import read_ledger, read_table


def bad_rate_threshold_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the bad-rate curve for each candidate days-past-due threshold."""
    dpd_df = (
        read_table(spark, tables, "label_definitions").select("dpd").dropna().distinct()
    )
    thresholds = [row.dpd for row in collect_small(dpd_df, "thresholds")]
    return curves.threshold_grid(cohort_rows(spark, tables), thresholds)


def vintage_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the bad-rate curve for each origination month."""
    return curves.vintage_curves(silver_rows(spark, tables))


def bad_rate_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the default rate by tenure, loan size and origination year, with all subtotals."""
    return curves.bad_rate_by_segment(silver_rows(spark, tables))


def default_survival(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the default-free survival probability by months on book."""
    return curves.default_survival(silver_rows(spark, tables))


def loan_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each loan's latest state and peak arrears."""
    return history.loan_summary(panel_rows(spark, tables))


def delinquency_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Return each loan's continuous periods of delinquency."""
    return history.delinquency_spells(panel_rows(spark, tables), LAST_MONTH)


def payment_history_dpd(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the single-row days-past-due estimate with the value from the payment history."""
    return history.payment_history_dpd(panel_rows(spark, tables))


def portfolio_aging(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the portfolio by month and days-past-due bucket."""
    return portfolio.portfolio_aging(panel_rows(spark, tables))


def roll_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly transitions between delinquency stages."""
    return portfolio.roll_rates(panel_rows(spark, tables), LAST_MONTH)


def collection_efficiency(spark: SparkSession, tables: str) -> DataFrame:
    """Compare monthly collections with the amounts billed and owed."""
    return portfolio.collection_efficiency(panel_rows(spark, tables))


def recovery_after_default(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the recovery rate on defaulted balances by month."""
    return portfolio.recovery_after_default(panel_rows(spark, tables), LAST_MONTH)


def portfolio_movement(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each month's opening balance to its closing balance."""
    return portfolio.portfolio_movement(panel_rows(spark, tables), MONTHS)


def origination_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure loan-size drift in each newer vintage relative to the completed cohort."""
    return drift.origination_drift(silver_rows(spark, tables))


def customer_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return one default label per borrower."""
    return borrowers.customer_labels(label_rows(spark, tables))


def customer_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate exposure by borrower and month."""
    return borrowers.customer_exposure(panel_rows(spark, tables))


def top_overdue_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 100 borrowers by overdue amount for each month."""
    # Panel deduplication keeps the highest overdue amount, so filtering before the shuffle is safe.
    overdue_df = silver_rows(spark, tables).filter(col("overdue_amt") > 0)
    return borrowers.top_overdue_customers(to_panel(overdue_df))


def exposure_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the concentration of each month's balance across borrowers."""
    return borrowers.exposure_concentration(panel_rows(spark, tables))


def repeat_borrower_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each loan's label with the borrower's prior labels."""
    return borrowers.repeat_borrower_history(panel_rows(spark, tables))


def linked_borrowers(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of borrowers linked by shared loans."""
    return linkage.linked_borrowers(read_ledger(spark, tables))


def approx_active_borrowers(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate distinct borrower counts per month, quarter and year."""
    return estimates.approx_active_borrowers(silver_rows(spark, tables))


def approx_arrears_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate arrears quantiles by months on book."""
    return estimates.approx_arrears_quantiles(silver_rows(spark, tables))


def approx_heavy_borrowers(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters: borrowers with roughly 1% or more of the raw ledger's rows."""
    return estimates.approx_heavy_borrowers(read_ledger(spark, tables))


def sampled_bad_rate_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the bad-rate curve on a deterministic 10% sample of loans."""
    return estimates.sampled_bad_rate_curve(cohort_rows(spark, tables))
