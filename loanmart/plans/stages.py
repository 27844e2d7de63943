"""Bronze, silver and gold stages. Each handles any number of days with one scan and one write."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanmart.definitions import STANDARD_LABEL, LabelDefinition
from loanmart.operators.changes import apply_changes, get_upsert_rows
from loanmart.operators.labels import to_labels
from loanmart.operators.ledger import filter_snapshots, to_silver, resolve_column_types
from loanmart.plans.column_types import ColumnTypes, resolve_and_store_types
from loanmart.schema import LEDGER_TYPES
from loanmart.sources.change_log import ChangeLog
from loanmart.sources.snapshots import (
    DayCounts,
    DayLineage,
    SnapshotStore,
    open_bronze_store,
    open_gold_store,
    open_silver_store,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """The medallion layers: bronze (raw text), silver (typed rows) and gold (default labels)."""

    bronze: SnapshotStore
    silver: SnapshotStore
    gold: SnapshotStore

    @classmethod
    def at(cls, spark: SparkSession, bronze: str, silver: str, gold: str) -> "Mart":
        return cls(
            open_bronze_store(spark, bronze),
            open_silver_store(spark, silver),
            open_gold_store(spark, gold),
        )

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Mart":
        return cls.at(spark, f"{root}/bronze", f"{root}/silver", f"{root}/gold")

    @property
    def layers(self) -> dict[str, SnapshotStore]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}


@dataclass(frozen=True)
class StageReport:
    """Input and output row counts for each day that a stage wrote, including zero counts."""

    layer: str
    rows_in: DayCounts
    rows_out: DayCounts


def land_bronze(
    ledger: DataFrame,
    bronze: SnapshotStore,
    days: Sequence[date] | None = None,
    change_log: ChangeLog | None = None,
) -> StageReport:
    """Overwrite the given days in bronze with the source rows, defaulting to all days present.

    Rows are stored unchanged, except for the corrections in `change_log`.
    """
    positions = change_log.positions() if change_log else {}
    changed_days = dict.fromkeys(positions if days is None else positions.keys() & days)
    df = _apply_change_log(filter_snapshots(ledger, days), change_log, changed_days)
    lineage = {day: {"changes": positions[day]} for day in changed_days}
    counts = bronze.replace(df, days, origins=lineage)
    return _build_stage_report("bronze", counts, counts)


def build_silver(
    bronze: SnapshotStore,
    silver: SnapshotStore,
    days: Sequence[date],
    types: ColumnTypes | None = None,
    change_log: ChangeLog | None = None,
) -> StageReport:
    """Rebuild the given silver days from bronze, using the types from `resolve_and_store_types`.

    No shuffle occurs unless `change_log` has corrections not yet applied to bronze.
    """
    if not days:
        return _build_stage_report("silver", {}, {})
    bronze_df = bronze.read(days)
    types = resolve_column_types(
        bronze_df.columns, resolve_and_store_types(silver, bronze_df, types)
    )
    df = with_logged_changes(bronze_df, bronze, days, change_log)
    lineage = build_silver_lineage(bronze, days, types, change_log)
    counts = silver.replace(to_silver(df, types), days, df is not bronze_df, lineage)
    return _build_stage_report("silver", counts, counts)


def publish_labels(
    silver: SnapshotStore,
    gold: SnapshotStore,
    days: Sequence[date],
    definition: LabelDefinition = STANDARD_LABEL,
) -> StageReport:
    """Rebuild the given days' labels from silver, regardless of their previous definition."""
    labels = to_labels(silver.read(days), definition)
    counts = gold.replace(
        labels, days, origins=build_gold_lineage(silver, days, definition)
    )
    return _build_stage_report("gold", silver.row_counts(days), counts)


def with_logged_changes(
    df: DataFrame,
    bronze: SnapshotStore,
    days: Sequence[date],
    change_log: ChangeLog | None,
) -> DataFrame:
    """Apply logged changes not yet merged into bronze to `df`, the bronze rows for `days`."""
    positions = change_log.positions() if change_log else {}
    lineage = bronze.origins(positions.keys() & days)
    applied = {
        day: lineage.get(day, {}).get("changes") for day in positions.keys() & days
    }
    pending = {
        day: position for day, position in applied.items() if position != positions[day]
    }
    return _apply_change_log(df, change_log, pending)


def build_silver_lineage(
    bronze: SnapshotStore,
    days: Sequence[date],
    types: ColumnTypes,
    change_log: ChangeLog | None,
) -> DayLineage:
    """Return the lineage that each day's silver snapshot would have if built now."""
    dtypes = {
        name.lower(): dtype.simpleString()
        for name, dtype in (LEDGER_TYPES | types).items()
    }
    positions = change_log.positions() if change_log else {}
    lineage = {
        day: {"source": version, "types": dtypes}
        for day, version in bronze.versions(days).items()
    }
    for day in positions.keys() & lineage.keys():
        lineage[day]["changes"] = positions[day]
    return lineage


def build_gold_lineage(
    silver: SnapshotStore, days: Sequence[date], definition: LabelDefinition | None
) -> DayLineage:
    """Return the lineage that each day's gold snapshot would have if built now."""
    metadata = {"definition": definition.name} if definition else {}
    return {
        day: {"source": version} | metadata
        for day, version in silver.versions(days).items()
    }


def _apply_change_log(
    df: DataFrame,
    change_log: ChangeLog | None,
    applied_positions: Mapping[date, list | None],
) -> DataFrame:
    if not applied_positions:
        return df
    latest_changes = change_log.winners(applied_positions)
    return apply_changes(
        df, latest_changes, get_upsert_rows(latest_changes).drop("change_id")
    )


def _build_stage_report(
    layer: str, rows_in: DayCounts, rows_out: DayCounts
) -> StageReport:
    for day, rows_written in rows_out.items():
        log.info("%s %s: %d rows in, %d stored", layer, day, rows_in[day], rows_written)
    return StageReport(layer, rows_in, rows_out)
