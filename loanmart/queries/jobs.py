"""Batch jobs, each run end to end against stores in scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from loanmart.definitions import LAST_MONTH, LabelDefinition, month_starts
from loanmart.operators import curves
from loanmart.operators.changes import CHANGE_KEY
from loanmart.operators.deliveries import expand_extra_columns
from loanmart.operators.labels import label_definitions
from loanmart.plans import audit, corrections, ingest
from loanmart.plans import backfill as runs
from loanmart.plans.label_sets import LabelStores
from loanmart.plans.stages import build_silver, land_bronze, publish_labels
from loanmart.queries.inputs import (
    MONTHS,
    csv_source,
    create_empty_mart,
    exported_source,
    build_label_store,
    build_silver_store,
)
from loanmart.sources.change_log import ChangeLog
from loanmart.sources.ledger_csv import STORED_CSV_OPTIONS
from loanmart.sources.scratch import create_scratch_folder
from loanmart.sources.snapshots import open_corrected_store
from loanmart.sources.tables import read_changes, read_ledger, read_table

CATCH_UP_DATE = date(2025, 3, 10)
STRICTER_LABEL = LabelDefinition(dpd=90, mob=12)
RELABELLED_MONTHS = month_starts("2023-01-01", "2023-12-01")


def bronze_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest a single day from the source CSV and return its bronze snapshot."""
    bronze = create_empty_mart(spark).bronze
    with exported_source(read_ledger(spark, tables)) as source:
        ingest.ingest_day(source, bronze, LAST_MONTH, **STORED_CSV_OPTIONS)
    return bronze.read([LAST_MONTH])


def silver_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Build and return a silver snapshot from a single bronze snapshot."""
    mart = create_empty_mart(spark)
    land_bronze(read_ledger(spark, tables), mart.bronze, [LAST_MONTH])
    build_silver(mart.bronze, mart.silver, [LAST_MONTH])
    return mart.silver.read([LAST_MONTH])


def gold_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return the labels for a single silver snapshot."""
    gold = create_empty_mart(spark).gold
    publish_labels(build_silver_store(spark, tables, [LAST_MONTH]), gold, [LAST_MONTH])
    return gold.read([LAST_MONTH])


def bronze_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the full date range from the source CSV and return the bronze table."""
    bronze = create_empty_mart(spark).bronze
    with csv_source(spark, tables) as ledger_df:
        land_bronze(ledger_df, bronze, MONTHS)
    return bronze.read()


def silver_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Build and return the silver table from all bronze snapshots."""
    mart = create_empty_mart(spark)
    land_bronze(read_ledger(spark, tables), mart.bronze, MONTHS)
    build_silver(mart.bronze, mart.silver, MONTHS)
    return mart.silver.read()


def backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill bronze, silver and gold from the source CSV and return the labels."""
    mart = create_empty_mart(spark)
    with csv_source(spark, tables) as ledger_df:
        runs.backfill(ledger_df, mart)
    return mart.gold.read()


def daily_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill every day and return the labels, including those for mid-month loans."""
    mart = create_empty_mart(spark)
    runs.daily_backfill(read_ledger(spark, tables), mart)
    return mart.gold.read()


def monthly_catch_up(spark: SparkSession, tables: str) -> DataFrame:
    """Return the labels after a backfill and a scheduled catch-up, flagging the catch-up's rows."""
    mart = create_empty_mart(spark)
    ledger_df = read_ledger(spark, tables)
    runs.backfill(ledger_df, mart)
    added_counts = runs.catch_up(ledger_df, mart, CATCH_UP_DATE).stages[-1].rows_out
    return mart.gold.read().withColumn(
        "added", col("snapshot_date").isin(list(added_counts))
    )


def gold_relabel(spark: SparkSession, tables: str) -> DataFrame:
    """Republish the first year under a stricter label definition and return all labels."""
    silver = build_silver_store(spark, tables)
    gold = create_empty_mart(spark).gold
    publish_labels(silver, gold, MONTHS)
    publish_labels(silver, gold, RELABELLED_MONTHS, STRICTER_LABEL)
    return gold.read()


def multi_definition_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Publish one label store per candidate definition and return the combined labels."""
    definitions = label_definitions(read_table(spark, tables, "label_definitions"))
    label_stores = LabelStores(spark, create_scratch_folder(spark, "label-sets"))
    label_stores.publish(build_silver_store(spark, tables), MONTHS, definitions)
    return label_stores.read()


def bad_rate_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the completed cohort's bad rate from the silver store, ordered by months on book."""
    return curves.bad_rate_curve(build_silver_store(spark, tables).read())


def label_store_inspection(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic preview of the label store with its row count."""
    return audit.inspect_label_store(build_label_store(spark, tables))


def requested_ingests(spark: SparkSession, tables: str) -> DataFrame:
    """Run the valid single-day ingest requests and return the outcome of every request."""
    requests_df = read_table(spark, tables, "ingest_requests")
    bronze = create_empty_mart(spark).bronze
    return ingest.process_ingest_requests(
        read_ledger(spark, tables), bronze, requests_df
    )


def csv_files_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the delivered CSV files and return the ledger columns of the accepted records."""
    return _ingest_deliveries(spark, tables).accepted.drop("line_no", "extra")


def extra_columns_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the delivered files and return silver's extra columns, cast and null-filled."""
    mart = create_empty_mart(spark)
    runs.backfill(
        expand_extra_columns(_ingest_deliveries(spark, tables).accepted), mart
    )
    return audit.unpivot_extra_columns(mart.silver.read())


def rejected_csv_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rejected CSV files with their missing or duplicate columns."""
    error_columns = {name: array_join(name, ",") for name in ("missing", "repeated")}
    return _ingest_deliveries(spark, tables).rejected.withColumns(error_columns)


def ledger_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ledger rows quarantined for missing or malformed values."""
    root = create_scratch_folder(spark, "validation")
    return ingest.validate_ledger(read_ledger(spark, tables), root).rejected


def ledger_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the change feed into the stored ledger and return the result."""
    root = create_scratch_folder(spark, "upsert")
    store = open_corrected_store(spark, f"{root}/ledger")
    change_log = ChangeLog(spark, f"{root}/changes")
    corrections.load_ledger(read_ledger(spark, tables), store)
    corrections.upsert_ledger(read_changes(spark, tables), store, change_log)
    return store.read()


def rejected_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the invalid changes with their rejection reasons."""
    change_log = ChangeLog(spark, create_scratch_folder(spark, "changes"))
    change_log.record(read_changes(spark, tables))
    return change_log.rejected().select(
        "change_id", "change_kind", *CHANGE_KEY, "reason"
    )


def snapshot_content_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Apply corrections to bronze only and return the dates with stale silver or gold rows."""
    mart = create_empty_mart(spark)
    runs.backfill(read_ledger(spark, tables), mart)
    change_log = ChangeLog(spark, create_scratch_folder(spark, "changes"))
    corrections.correct_bronze(read_changes(spark, tables), mart.bronze, change_log)
    return audit.audit_snapshot_contents(mart)


def _ingest_deliveries(spark: SparkSession, tables: str) -> ingest.ValidationResult:
    root = create_scratch_folder(spark, "deliveries")
    lines_df = read_table(spark, tables, "ledger_csv_lines")
    return ingest.ingest_csv_files(lines_df, root)
