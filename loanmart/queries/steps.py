"""Individual pipeline steps, each runnable in isolation to demonstrate its behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from loanmart.definitions import LAST_MONTH
from loanmart.operators import calendar, curves, labels, ledger
from loanmart.plans.stages import land_bronze
from loanmart.queries.inputs import (
    MONTHS,
    cohort_rows,
    create_empty_mart,
    label_rows,
    silver_rows,
    build_label_store,
    build_silver_store,
)
from loanmart.sources.tables import read_ledger, read_table


def write_csv_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Write the last month's rows as a CSV snapshot and read them back."""
    bronze = create_empty_mart(spark).bronze
    bronze.replace(filter_snapshot(spark, tables), [LAST_MONTH])
    return bronze.read()


def read_csv_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Read one date partition from a bronze store covering the full date range."""
    bronze = create_empty_mart(spark).bronze
    land_bronze(read_ledger(spark, tables), bronze, MONTHS)
    return bronze.read([LAST_MONTH])


def write_parquet_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Write the last month's silver rows as a Parquet snapshot and read them back."""
    return build_silver_store(spark, tables, [LAST_MONTH]).read()


def read_parquet_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Read one date partition from a silver store covering the full date range."""
    return build_silver_store(spark, tables).read([LAST_MONTH])


def read_store(spark: SparkSession, tables: str) -> DataFrame:
    """Read all snapshots in the label store as one DataFrame."""
    return build_label_store(spark, tables).read()


def row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows in the label store."""
    return read_store(spark, tables).agg(count("*").alias("row_count"))


def preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first labels in a deterministic order."""
    return labels.preview(label_rows(spark, tables))


def filter_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the ledger to the snapshot for the first day of the last month."""
    snapshot_df = ledger.filter_snapshots(read_ledger(spark, tables), [LAST_MONTH])
    return ledger.empty_text_as_null(snapshot_df)


def enforce_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the full ledger to its declared types, setting malformed values to null."""
    return ledger.enforce_schema(read_ledger(spark, tables))


def fill_numeric_nulls(spark: SparkSession, tables: str) -> DataFrame:
    """Replace null and NaN with 0 in the typed ledger's numeric columns."""
    return ledger.fill_numeric_nulls(enforce_schema(spark, tables))


def months_on_book(spark: SparkSession, tables: str) -> DataFrame:
    """Add months on book (MOB) to the null-filled ledger."""
    return ledger.with_months_on_book(fill_numeric_nulls(spark, tables))


def installments_missed(spark: SparkSession, tables: str) -> DataFrame:
    """Add the number of missed installments, derived from arrears, to the ledger."""
    return ledger.with_installments_missed(months_on_book(spark, tables))


def first_missed_date(spark: SparkSession, tables: str) -> DataFrame:
    """Add the estimated date of the first missed installment to the ledger."""
    return ledger.with_first_missed_date(installments_missed(spark, tables))


def days_past_due(spark: SparkSession, tables: str) -> DataFrame:
    """Add days past due (DPD), counted from the first missed installment, to the ledger."""
    return ledger.with_days_past_due(first_missed_date(spark, tables))


def filter_mob(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the silver rows to the label definition's MOB."""
    return labels.filter_mob(silver_rows(spark, tables))


def default_label(spark: SparkSession, tables: str) -> DataFrame:
    """Add the default label to the silver rows at the label definition's MOB."""
    return labels.with_default_label(filter_mob(spark, tables))


def label_definition(spark: SparkSession, tables: str) -> DataFrame:
    """Add the label definition's name to the labelled silver rows."""
    return labels.with_label_definition(default_label(spark, tables))


def select_label_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the default labels directly from the ledger without writing to a store."""
    return labels.select_label_columns(label_definition(spark, tables))


def filter_completed_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the silver rows to the completed cohort."""
    return cohort_rows(spark, tables)


def dpd_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Flag the completed cohort's rows against the label's DPD threshold at every MOB."""
    return curves.with_dpd_flag(cohort_rows(spark, tables))


def filter_final_installment(spark: SparkSession, tables: str) -> DataFrame:
    """Return the completed cohort's outcomes at the final installment."""
    return curves.filter_final_installment(dpd_flag(spark, tables))


def bad_rate_by_mob(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the completed cohort's bad rate by MOB without writing to a store."""
    return curves.bad_rate_by_mob(dpd_flag(spark, tables))


def month_spine(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the month-start dates covered by each backfill request."""
    return calendar.month_spine(read_table(spark, tables, "backfill_requests"))


def snapshot_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the expected row and label counts for each requested month-start date."""
    return calendar.snapshot_row_counts(
        read_ledger(spark, tables), month_spine(spark, tables)
    )
