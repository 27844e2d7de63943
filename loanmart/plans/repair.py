"""Resync silver and gold with bronze, using only the manifests to detect stale snapshots."""

from collections.abc import Sequence
from datetime import date

from loanmart.definitions import STANDARD_LABEL, LabelDefinition
from loanmart.plans.column_types import ColumnTypes, resolve_and_store_types
from loanmart.plans.stages import (
    Mart,
    StageReport,
    build_silver,
    build_gold_lineage,
    publish_labels,
    build_silver_lineage,
)
from loanmart.sources.change_log import ChangeLog
from loanmart.sources.snapshots import DayLineage, SnapshotStore


def repair_snapshots(
    mart: Mart,
    definition: LabelDefinition = STANDARD_LABEL,
    types: ColumnTypes | None = None,
    change_log: ChangeLog | None = None,
    days: Sequence[date] | None = None,
    relabel: bool = True,
) -> tuple[StageReport, StageReport]:
    """Rebuild the silver and gold snapshots that are missing, incomplete or stale.

    `days` defaults to all completed bronze days. A snapshot is stale if it was built from a
    different upstream version, with different types, or without changes that are now in
    `change_log`. With `relabel`, labels built with a different definition are also stale. Detection
    reads no rows, bronze is not modified, and a second run writes nothing.
    """
    days = mart.bronze.finished_days() if days is None else days
    types = resolve_and_store_types(mart.silver, mart.bronze.read([]), types)
    stale_days = _find_stale_days(
        mart.silver, build_silver_lineage(mart.bronze, days, types, change_log)
    )
    silver_report = build_silver(
        mart.bronze, mart.silver, stale_days, types, change_log
    )
    stale_days = _find_stale_days(
        mart.gold,
        build_gold_lineage(mart.silver, days, definition if relabel else None),
    )
    return silver_report, publish_labels(mart.silver, mart.gold, stale_days, definition)


def _find_stale_days(store: SnapshotStore, expected_lineage: DayLineage) -> list[date]:
    def matches(actual: object, expected: object) -> bool:
        # Ignore types of columns that the snapshot does not have; they cannot make it stale.
        if isinstance(expected, dict) and isinstance(actual, dict):
            return all(
                expected.get(name, dtype) == dtype for name, dtype in actual.items()
            )
        return actual == expected

    stored = store.origins(expected_lineage)
    return [
        day
        for day, entry in expected_lineage.items()
        if day not in stored
        or not all(matches(stored[day].get(key), entry[key]) for key in entry)
    ]
