"""Persistent log of the change feed, which can be replayed to correct any store at any time."""

import logging
import uuid
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, isnotnull, isnull, when
from pyspark.sql.types import DateType, StringType, StructType

from loanmart.functions.dates import is_in_dates
from loanmart.operators.changes import (
    filter_newer_changes,
    rejection_reason,
    filter_valid_changes,
    get_latest_changes,
)
from loanmart.schema import CHANGES_SCHEMA
from loanmart.sources.folders import Folder
from loanmart.sources.scratch import materialize
from loanmart.sources.small_tables import create_small_table

_INDEX_FILE = "_index.json"
_CHANGE_LOG_SCHEMA = (
    StructType(list(CHANGES_SCHEMA)).add("day", DateType()).add("reason", StringType())
)

log = logging.getLogger(__name__)


class ChangeLog:
    """Log of numbered entries, each holding a batch's invalid changes and latest change per key.

    Redelivered and stale changes are skipped, so they cannot overwrite a newer change or restore a
    deleted row, and the stores need no tombstones. An index, written last, maps each date to its
    entries so reads can skip the rest. Each snapshot tracks its `position` in the log.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = Folder(spark, self.root)

    def record(self, changes_df: DataFrame) -> list[date]:
        """Append a log entry and return the dates with newly accepted changes."""
        index = self._index()
        valid_df = filter_valid_changes(changes_df.select(CHANGES_SCHEMA.names))
        latest_df = get_latest_changes(valid_df)
        if index["days"]:
            days = valid_df.agg(collect_set("snapshot_date")).first()[0]
            logged_df = self._valid(
                _list_entries_since(index, dict.fromkeys(days)), days
            )
            latest_df = filter_newer_changes(latest_df, logged_df)
        latest_df = latest_df.withColumnRenamed("snapshot_date", "day")
        checked_df = changes_df.select(
            *CHANGES_SCHEMA.names, rejection_reason().alias("reason")
        )
        df = checked_df.filter(isnotnull("reason")).unionByName(
            latest_df, allowMissingColumns=True
        )

        observation = Observation()
        entry = index["entries"] + 1
        affected_days = collect_set("day").cast("array<string>").alias("days")
        df = df.observe(observation, affected_days, count("reason").alias("rejected"))
        status = when(isnull("reason"), "valid").otherwise("rejected")
        # Sort the files so later merges can skip the row groups of unaffected dates.
        writer = (
            df.withColumn("status", status).sortWithinPartitions("status", "day").write
        )
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(f"{self.root}/entry={entry}", "overwrite", "status")

        days = observation.get["days"]
        rejected_count = observation.get["rejected"]
        for day in days:
            index["days"].setdefault(day, []).append(entry)
        self._folder.write_json(_INDEX_FILE, index | {"entries": entry})
        log.info(
            "new changes won on %d days; %d were rejected", len(days), rejected_count
        )
        return sorted(map(date.fromisoformat, days))

    def positions(self) -> dict[date, list]:
        """Map each changed date to its position: the log ID and that date's latest entry number."""
        index = self._index()
        return {
            date.fromisoformat(day): [index["id"], entries[-1]]
            for day, entries in index["days"].items()
        }

    def winners(self, since: Mapping[date, list | None]) -> DataFrame:
        """Return the latest changes needed to catch up each date, as a materialized DataFrame.

        `since` maps each date to its last applied position; None replays from the start of the log.
        """
        index = self._index()
        start = min(_list_entries_since(index, since), default=index["entries"] + 1)
        # An entry needed for one date may hold stale changes for another, so read all later ones.
        entries = [
            entry
            for entry in _list_entries_since(index, dict.fromkeys(since))
            if entry >= start
        ]
        df = self._valid(entries, since)
        return (
            df if len(entries) <= 1 else materialize(get_latest_changes(df), "winners")
        )

    def rejected(self) -> DataFrame:
        """Return the deduplicated invalid changes with their rejection `reason`."""
        entries = range(1, self._index()["entries"] + 1)
        return (
            self._read(entries, "rejected")
            .select(*CHANGES_SCHEMA.names, "reason")
            .distinct()
        )

    def _valid(self, entries: Iterable[int], days: Iterable[date]) -> DataFrame:
        valid_df = self._read(entries, "valid").filter(is_in_dates("day", days))
        return valid_df.withColumn("snapshot_date", col("day"))

    def _read(self, entries: Iterable[int], status: str) -> DataFrame:
        subdirs = filter(
            self._folder.exists, (f"entry={entry}/status={status}" for entry in entries)
        )
        paths = [f"{self.root}/{subdir}" for subdir in subdirs]
        if not paths:
            return create_small_table(self.spark, [], _CHANGE_LOG_SCHEMA)
        return self.spark.read.schema(_CHANGE_LOG_SCHEMA).parquet(*paths)

    def _index(self) -> dict:
        return self._folder.read_json(
            _INDEX_FILE, {"id": uuid.uuid4().hex, "entries": 0, "days": {}}
        )


def _list_entries_since(index: dict, since: Mapping[date, list | None]) -> list[int]:
    """List the entries affecting each date after its position, ignoring positions in other logs."""
    pending = set()
    for day, position in since.items():
        last_applied = position[1] if position and position[0] == index["id"] else 0
        pending.update(
            entry for entry in index["days"].get(str(day), ()) if entry > last_applied
        )
    return sorted(pending)
