"""Jobs that merge the change feed into the stores, rewriting only the days with new changes.

Each job finds its pending work by comparing the stores with the change log, so it can be rerun to
completion after an interruption at any point.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanmart.definitions import STANDARD_LABEL, LabelDefinition
from loanmart.operators.changes import (
    apply_changes,
    split_by_bloom_filter,
    get_upsert_rows,
)
from loanmart.operators.ledger import empty_text_as_null, with_day
from loanmart.plans.column_types import ColumnTypes
from loanmart.plans.repair import repair_snapshots
from loanmart.plans.stages import Mart
from loanmart.sources.change_log import ChangeLog
from loanmart.sources.snapshots import DayCounts, SnapshotStore


def merge_logged_changes(
    store: SnapshotStore,
    change_log: ChangeLog,
    days: Iterable[date] | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DayCounts:
    """Rewrite the snapshots that have unapplied logged changes, optionally limited to `days`.

    `transform` converts the upserted rows to the store's schema. A day missing from the store is
    treated as empty. A day that another job left incomplete fails until it is rebuilt.
    """
    store.recover()
    positions = change_log.positions()
    days = positions.keys() if days is None else positions.keys() & days
    lineage = store.origins(days)
    applied = {day: lineage.get(day, {}).get("changes") for day in days}
    pending = {
        day: position for day, position in applied.items() if position != positions[day]
    }
    if not pending:
        return {}
    latest_changes = change_log.winners(pending)
    candidate_df, unaffected_df = split_by_bloom_filter(
        store.read(pending.keys() & store.days()), latest_changes
    )
    updated_df = apply_changes(
        candidate_df, latest_changes, transform(get_upsert_rows(latest_changes))
    )
    merged_df = unaffected_df.unionByName(updated_df, allowMissingColumns=True)
    lineage = {
        day: lineage.get(day, {}) | {"changes": positions[day]} for day in pending
    }
    return store.rewrite(merged_df, lineage)


def load_ledger(ledger: DataFrame, store: SnapshotStore) -> DayCounts:
    """Store every source row that has a snapshot date, as the initial load for `upsert_ledger`."""
    df = empty_text_as_null(with_day(ledger))
    return store.replace(df.withColumn("change_id", lit(None).cast("bigint")))


def upsert_ledger(
    changes: DataFrame, store: SnapshotStore, change_log: ChangeLog
) -> DayCounts:
    """Merge changes into the stored ledger, applying the latest change for each loan and day."""
    change_log.record(changes)
    return merge_logged_changes(store, change_log)


def correct_bronze(
    changes: DataFrame, bronze: SnapshotStore, change_log: ChangeLog
) -> list[date]:
    """Merge changes into the existing bronze snapshots and return the rewritten days."""
    change_log.record(changes)
    bronze.recover()
    days = bronze.days()
    return list(
        merge_logged_changes(bronze, change_log, days, lambda df: df.drop("change_id"))
    )


def refresh_corrected_days(
    changes: DataFrame,
    mart: Mart,
    change_log: ChangeLog,
    definition: LabelDefinition = STANDARD_LABEL,
    types: ColumnTypes | None = None,
) -> list[date]:
    """Correct bronze, rebuild the affected silver and gold snapshots, and return their days."""
    correct_bronze(changes, mart.bronze, change_log)
    days = sorted(change_log.positions().keys() & mart.bronze.days())
    _, gold_report = repair_snapshots(mart, definition, types, days=days, relabel=False)
    return list(gold_report.rows_out)
