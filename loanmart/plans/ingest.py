"""Jobs that ingest single days and delivered files, and quarantine invalid rows."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, isnull, when

from loanmart.definitions import parse_day
from loanmart.functions.parsing import parse_date_argument
from loanmart.operators.deliveries import (
    parse_records,
    validate_headers,
    find_file_headers,
)
from loanmart.operators.quality import cast_with_validation_errors
from loanmart.plans.stages import StageReport, land_bronze
from loanmart.session import CONCURRENT_WRITERS_CONF, default_settings
from loanmart.sources.change_log import ChangeLog
from loanmart.sources.ledger_csv import read_ledger_csv
from loanmart.sources.scratch import materialize
from loanmart.sources.small_tables import collect_small, create_small_table
from loanmart.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and rejected tables written by a validation, with their row counts."""

    accepted: DataFrame
    accepted_count: int
    rejected: DataFrame
    rejected_count: int


def ingest_day(
    source: str,
    bronze: SnapshotStore,
    day: str | date,
    change_log: ChangeLog | None = None,
    **csv_options,
) -> StageReport:
    """Add or refresh one day in bronze from the source CSV. Use this to load late-arriving rows."""
    day = parse_day(day)
    ledger = read_ledger_csv(bronze.spark, source, **csv_options)
    return land_bronze(ledger, bronze, [day], change_log)


def process_ingest_requests(
    ledger: DataFrame, bronze: SnapshotStore, requests: DataFrame
) -> DataFrame:
    """Ingest every valid `snapshotdate` in one scan and return the status of each request."""
    day = parse_date_argument(col("snapshotdate")).alias("snapshot_date")
    requests = requests.select("request_id", day)
    days = collect_small(
        requests.select("snapshot_date").dropna().distinct(), "requested days"
    )
    counts = land_bronze(ledger, bronze, [row.snapshot_date for row in days]).rows_out
    counts_df = create_small_table(
        bronze.spark, counts.items(), "snapshot_date date, row_count bigint"
    )
    status = when(col("snapshot_date").isNull(), "rejected").otherwise("landed")
    return requests.join(broadcast(counts_df), "snapshot_date", "left").select(
        "request_id", status.alias("status"), "snapshot_date", "row_count"
    )


def ingest_csv_files(lines: DataFrame, root: str) -> ValidationResult:
    """Write the records of delivered files with a valid header, and a list of the rejected files.

    The two tables are `landing` and `rejected_files` under `root`.
    """
    headers = materialize(validate_headers(find_file_headers(lines)), "headers")
    rejected_files = headers.filter(~col("accepted")).select(
        "file_id", "missing", "repeated"
    )
    return ValidationResult(
        *_write_and_count(
            parse_records(lines, headers), f"{root}/landing", "landed records"
        ),
        *_write_and_count(rejected_files, f"{root}/rejected_files", "rejected files"),
    )


def validate_ledger(ledger: DataFrame, root: str) -> ValidationResult:
    """Split the ledger into `status=accepted` and `status=quarantined` partitions in one scan.

    Both are written to `validated` under `root`. Valid rows are returned typed, and invalid rows
    as raw strings with their validation errors in `faults`.
    """
    status = when(isnull("faults"), "accepted").otherwise("quarantined")
    validated_df = cast_with_validation_errors(ledger).withColumn("status", status)
    stored_df, total = _write_and_count(
        validated_df, f"{root}/validated", "checked rows", "status"
    )
    valid_df = stored_df.filter(col("status") == "accepted").drop(
        "source", "faults", "status"
    )
    invalid_df = stored_df.filter(col("status") == "quarantined").select(
        "source.*", "faults"
    )
    invalid_count = invalid_df.count()
    log.info("%d rows accepted, %d quarantined", total - invalid_count, invalid_count)
    return ValidationResult(valid_df, total - invalid_count, invalid_df, invalid_count)


def _write_and_count(
    df: DataFrame, path: str, description: str, *partition_by: str
) -> tuple[DataFrame, int]:
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.partitionBy(
        *partition_by
    )
    with default_settings(df.sparkSession, CONCURRENT_WRITERS_CONF):
        writer.option("partitionOverwriteMode", "static").parquet(path, "overwrite")
    log.info("%d %s in %s", observation.get["rows"], description, path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get["rows"]
