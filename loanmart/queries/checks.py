"""Data quality checks for the ledger and the labels derived from it."""

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators import deliveries, label_checks, quality, restatements
from loanmart.operators.changes import filter_valid_changes
from loanmart.operators.labels import label_definitions
from loanmart.operators.ledger import enforce_schema, filter_snapshots
from loanmart.operators.panel import panel_with_conflicts
from loanmart.queries.inputs import (
    MONTHS,
    bronze_rows,
    cohort_rows,
    label_rows,
    panel_rows,
    silver_rows,
)
from loanmart.sources.scratch import materialize
from loanmart.sources.tables import read_changes, read_ledger, read_table


def scan_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the column types of every delivered CSV file."""
    lines = read_table(spark, tables, "ledger_csv_lines")
    headers = materialize(deliveries.find_file_headers(lines), "headers")
    return deliveries.infer_column_types(lines, headers)


def ledger_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each raw column's missing, unparseable and distinct values."""
    return quality.ledger_profile(read_ledger(spark, tables))


def skipped_rows_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the source rows that the monthly backfill loads or skips, by reason."""
    return quality.skipped_rows(read_ledger(spark, tables), MONTHS)


def loan_month_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate silver to one row per loan and month, with source row and version counts."""
    return panel_with_conflicts(silver_rows(spark, tables))


def loan_term_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find loans whose rows have conflicting loan terms."""
    return quality.loan_term_conflicts(enforce_schema(read_ledger(spark, tables)))


def missing_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps within each loan's snapshot history."""
    return quality.missing_snapshots(panel_rows(spark, tables))


def ledger_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Find loan months that fail roll-forward reconciliation with the previous month."""
    return quality.reconciliation_breaks(panel_rows(spark, tables))


def exact_money_dpd(spark: SparkSession, tables: str) -> DataFrame:
    """Find rows where using 32-bit floats for amounts changes the missed installment count."""
    return quality.float_money_errors(bronze_rows(spark, tables))


def label_vs_final_outcome(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how well each candidate label definition agrees with the final outcome."""
    definitions = label_definitions(read_table(spark, tables, "label_definitions"))
    return label_checks.label_vs_final_outcome(cohort_rows(spark, tables), definitions)


def early_dpd_ranking_power(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how well early days past due discriminates between good and bad final outcomes."""
    return label_checks.early_dpd_ranking_power(cohort_rows(spark, tables))


def ever_bad_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return each loan's label with a flag for whether it was bad at any earlier month on book."""
    return label_checks.ever_bad_labels(silver_rows(spark, tables))


def label_rate_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Return label volume and default rate by month."""
    return label_checks.label_rate_by_month(silver_rows(spark, tables), MONTHS)


def unlabelled_loans(spark: SparkSession, tables: str) -> DataFrame:
    """List the loans without a label and the reason for each."""
    return label_checks.unlabelled_loans(read_ledger(spark, tables), MONTHS)


def label_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Return the labels that the change feed adds, removes or flips."""
    return restatements.label_restatements(
        label_rows(spark, tables), _read_valid_changes(spark, tables)
    )


def label_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return every label revision with its posting date."""
    return restatements.label_revisions(
        label_rows(spark, tables), _read_valid_changes(spark, tables)
    )


def _read_valid_changes(spark: SparkSession, tables: str) -> DataFrame:
    return filter_snapshots(filter_valid_changes(read_changes(spark, tables)), MONTHS)
