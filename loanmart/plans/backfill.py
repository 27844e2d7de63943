"""Backfill jobs that load a date range from the ledger into bronze, silver and gold.

In every job, `types` declares column types as in `resolve_and_store_types`, and passing a
`change_log` reapplies its corrections to the rebuilt snapshots.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanmart.definitions import (
    FIRST_MONTH,
    LAST_MONTH,
    STANDARD_LABEL,
    LabelDefinition,
    month_starts,
    parse_day,
)
from loanmart.operators.ledger import with_day
from loanmart.plans.column_types import ColumnTypes, resolve_and_store_types
from loanmart.plans.repair import repair_snapshots
from loanmart.plans.stages import (
    Mart,
    StageReport,
    build_silver,
    land_bronze,
    publish_labels,
)
from loanmart.sources.change_log import ChangeLog
from loanmart.sources.snapshots import SnapshotStore

_SUPERSEDED_FILE = "_superseded.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A run's per-stage reports and the label store's total row count after the run."""

    stages: tuple[StageReport, ...]
    total_labels: int


def backfill(
    ledger: DataFrame,
    mart: Mart,
    start: str | date = FIRST_MONTH,
    end: str | date = LAST_MONTH,
    definition: LabelDefinition = STANDARD_LABEL,
    types: ColumnTypes | None = None,
    change_log: ChangeLog | None = None,
) -> RunReport:
    """Rebuild every month start in the range in all three stores, scanning the ledger once."""
    months = month_starts(start, end)
    _record_superseded_versions(mart.bronze, months)
    types = resolve_and_store_types(mart.silver, ledger, types)
    return _build_run_report(
        mart,
        land_bronze(ledger, mart.bronze, months, change_log),
        build_silver(mart.bronze, mart.silver, months, types, change_log),
        publish_labels(mart.silver, mart.gold, months, definition),
    )


def daily_backfill(
    ledger: DataFrame,
    mart: Mart,
    start: str | date = FIRST_MONTH,
    end: str | date = LAST_MONTH,
    definition: LabelDefinition = STANDARD_LABEL,
    types: ColumnTypes | None = None,
    change_log: ChangeLog | None = None,
) -> RunReport:
    """Rebuild every day from `start` through `end` found in the ledger, bronze or the change log.

    This covers loans that report mid-month or at month end, which `backfill` does not label.
    """
    start, end = parse_day(start), parse_day(end)
    in_range = col("snapshot_date").between(start.isoformat(), end.isoformat())
    types = resolve_and_store_types(mart.silver, ledger, types)
    landed = land_bronze(with_day(ledger).filter(in_range), mart.bronze).rows_out
    known_days = {*mart.bronze.days(), *(change_log.positions() if change_log else ())}
    missing_days = [
        day for day in known_days if start <= day <= end and day not in landed
    ]
    counts = (
        landed
        | land_bronze(ledger.filter(lit(False)), mart.bronze, missing_days).rows_out
    )
    return _build_run_report(
        mart,
        StageReport("bronze", counts, counts),
        build_silver(mart.bronze, mart.silver, list(counts), types, change_log),
        publish_labels(mart.silver, mart.gold, list(counts), definition),
    )


def resume_backfill(
    ledger: DataFrame,
    mart: Mart,
    start: str | date = FIRST_MONTH,
    end: str | date = LAST_MONTH,
    definition: LabelDefinition = STANDARD_LABEL,
    types: ColumnTypes | None = None,
    change_log: ChangeLog | None = None,
) -> RunReport:
    """Resume an interrupted `backfill`, producing the same stores as an uninterrupted run.

    Snapshots that the interrupted run completed are skipped. Missing and incomplete snapshots are
    rebuilt, along with those from earlier runs that it had not yet overwritten.
    """
    months = month_starts(start, end)
    types = resolve_and_store_types(mart.silver, ledger, types)
    superseded = mart.bronze.folder.read_json(_SUPERSEDED_FILE, {})
    versions = mart.bronze.versions(months)
    pending_days = [
        day for day in months if versions.get(day) in (None, superseded.get(str(day)))
    ]
    bronze_report = land_bronze(ledger, mart.bronze, pending_days, change_log)
    return _build_run_report(
        mart,
        bronze_report,
        *repair_snapshots(mart, definition, types, change_log, months),
    )


def catch_up(
    ledger: DataFrame,
    mart: Mart,
    run_date: str | date,
    start: str | date = FIRST_MONTH,
    definition: LabelDefinition = STANDARD_LABEL,
    types: ColumnTypes | None = None,
    change_log: ChangeLog | None = None,
) -> RunReport:
    """Run the scheduled incremental load, adding any missing month starts up to `run_date`.

    Completed snapshots are skipped even if stale; use `repair_snapshots` to rebuild those.
    """
    months = month_starts(start, run_date)
    types = resolve_and_store_types(mart.silver, ledger, types)
    return _build_run_report(
        mart,
        land_bronze(ledger, mart.bronze, mart.bronze.lacking(months), change_log),
        build_silver(
            mart.bronze, mart.silver, mart.silver.lacking(months), types, change_log
        ),
        publish_labels(mart.silver, mart.gold, mart.gold.lacking(months), definition),
    )


def _record_superseded_versions(bronze: SnapshotStore, days: list[date]) -> None:
    """Record the versions a run is about to overwrite, so it can be resumed if interrupted."""
    bronze.recover()
    if versions := {
        str(day): version for day, version in bronze.versions(days).items()
    }:
        bronze.folder.write_json(
            _SUPERSEDED_FILE, bronze.folder.read_json(_SUPERSEDED_FILE, {}) | versions
        )


def _build_run_report(mart: Mart, *stages: StageReport) -> RunReport:
    total_labels = sum(mart.gold.row_counts(mart.gold.finished_days()).values())
    log.info("the label store holds %d rows", total_labels)
    return RunReport(stages, total_labels)
