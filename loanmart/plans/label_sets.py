"""Label stores for multiple label definitions under a shared root."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from loanmart.definitions import LabelDefinition
from loanmart.operators.labels import to_labels_for_each
from loanmart.schema import GOLD_SCHEMA
from loanmart.sources.folders import Folder
from loanmart.sources.small_tables import create_small_table
from loanmart.sources.snapshots import (
    DayCounts,
    SnapshotStore,
    check_snapshots_complete,
    open_gold_store,
    overwrite_partitions,
    rebalance_partitions,
)


class LabelStores:
    """A separate gold store per definition, so one definition never overwrites another's labels."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def store(self, definition: LabelDefinition) -> SnapshotStore:
        return open_gold_store(self.spark, f"{self.root}/definition={definition.name}")

    def publish(
        self,
        silver: SnapshotStore,
        days: Sequence[date],
        definitions: Sequence[LabelDefinition],
    ) -> dict[LabelDefinition, DayCounts]:
        """Overwrite `days` in each definition's store, with one scan of silver and one write."""
        partition_cols = ["definition", "snapshot_date"]
        labels = to_labels_for_each(silver.read(days), definitions)
        labels = rebalance_partitions(
            labels.withColumn("definition", col("label_def")), *partition_cols
        )
        rows_written = overwrite_partitions(
            labels,
            self.root,
            "parquet",
            partition_cols,
            concat_ws(" ", *partition_cols),
        )
        counts = {
            definition: {
                day: rows_written.get(f"{definition.name} {day}", 0) for day in days
            }
            for definition in definitions
        }
        for definition, day_counts in counts.items():
            self.store(definition).finish(day_counts, GOLD_SCHEMA)
        return counts

    def read(self) -> DataFrame:
        """Read the labels of all definitions as one table."""
        folder = Folder(self.spark, self.root)
        if not folder.exists():
            return create_small_table(self.spark, [], GOLD_SCHEMA)
        check_snapshots_complete(folder, "definition=*")
        return (
            self.spark.read.schema(GOLD_SCHEMA)
            .parquet(self.root)
            .select(GOLD_SCHEMA.names)
        )
