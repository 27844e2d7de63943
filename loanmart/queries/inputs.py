"""Input DataFrames and stores shared by the queries."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanmart.definitions import FIRST_MONTH, LAST_MONTH, month_starts
from loanmart.operators.curves import filter_completed_loans
from loanmart.operators.labels import to_labels
from loanmart.operators.ledger import filter_snapshots, to_silver
from loanmart.operators.panel import to_panel
from loanmart.plans.stages import Mart
from loanmart.sources.ledger_csv import (
    STORED_CSV_OPTIONS,
    read_ledger_csv,
    write_ledger_csv,
)
from loanmart.sources.scratch import create_scratch_folder, temporary_folder
from loanmart.sources.snapshots import SnapshotStore
from loanmart.sources.tables import read_ledger

MONTHS = month_starts(FIRST_MONTH, LAST_MONTH)


def bronze_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ledger rows for the month starts in the reporting window."""
    return filter_snapshots(read_ledger(spark, tables), MONTHS)


def silver_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the bronze rows cast to their silver types, with delinquency measures added."""
    return to_silver(bronze_rows(spark, tables))


def label_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the standard labels for the reporting window."""
    return to_labels(silver_rows(spark, tables))


def cohort_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the silver rows for the cohort of completed loans."""
    return filter_completed_loans(silver_rows(spark, tables))


def panel_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return one silver row per loan and month."""
    return to_panel(silver_rows(spark, tables))


@contextmanager
def exported_source(ledger: DataFrame) -> Iterator[str]:
    """Export a ledger as a temporary CSV with a header for the ingest jobs, and yield its path."""
    with temporary_folder(ledger.sparkSession, "source") as folder:
        write_ledger_csv(ledger, f"{folder}/ledger")
        yield f"{folder}/ledger"


@contextmanager
def csv_source(spark: SparkSession, tables: str) -> Iterator[DataFrame]:
    """Yield the ledger read back from a temporary CSV export."""
    with exported_source(read_ledger(spark, tables)) as path:
        yield read_ledger_csv(spark, path, **STORED_CSV_OPTIONS)


def create_empty_mart(spark: SparkSession) -> Mart:
    """Create empty bronze, silver and gold stores in scratch space."""
    return Mart.under(spark, create_scratch_folder(spark, "mart"))


def build_silver_store(
    spark: SparkSession, tables: str, days: Sequence[date] = MONTHS
) -> SnapshotStore:
    """Build a silver store containing the given days."""
    silver = create_empty_mart(spark).silver
    silver.replace(to_silver(filter_snapshots(read_ledger(spark, tables), days)), days)
    return silver


def build_label_store(spark: SparkSession, tables: str) -> SnapshotStore:
    """Build a gold store containing the labels for the reporting window."""
    gold = create_empty_mart(spark).gold
    gold.replace(label_rows(spark, tables), MONTHS)
    return gold
