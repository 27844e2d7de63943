"""Compact the small files written by streaming jobs into complete daily snapshots."""

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, spark_partition_id, xxhash64

from loanmart.plans.column_types import resolve_and_store_types
from loanmart.schema import quoted
from loanmart.session import (
    SMALL_SPLITS_CONF,
    CONCURRENT_WRITERS_CONF,
    default_settings,
)
from loanmart.sources.small_tables import create_small_table
from loanmart.sources.snapshots import DayCounts, SnapshotStore

ROWS_PER_FILE = 400_000
# A file within this factor of the target size is not worth a shuffle.
_FILE_SIZE_TOLERANCE_FACTOR = 4


def compact_store(
    source: SnapshotStore, target: SnapshotStore, rows_per_file: int = ROWS_PER_FILE
) -> DayCounts:
    """Compact each day that has changed since its last compaction into `target`.

    The source files are not modified, so the stream can keep running and an interrupted compaction
    loses no data. A large day is split across tasks, and only its missized files are shuffled.
    """
    if source.root == target.root:
        raise ValueError("a store cannot be compacted into itself")
    versions = source.versions(source.days())
    lineage = {day: {"source": version} for day, version in versions.items()}
    compacted = {
        day: entry.get("source") for day, entry in target.origins(lineage).items()
    }
    days = [day for day, version in versions.items() if compacted.get(day) != version]
    if not days:
        return {}
    df = source.read(days)
    declared = {
        field.name: field.dataType for field in df.schema if field not in target.schema
    }
    if declared:
        resolve_and_store_types(target, df, declared)
    with default_settings(target.spark, SMALL_SPLITS_CONF | CONCURRENT_WRITERS_CONF):
        if source.is_streamed():
            repartitioned_df = _repartition_missized_files(df, rows_per_file)
        else:
            repartitioned_df = _repartition_by_day(
                df, source.row_counts(days), rows_per_file
            )
        return target.replace(repartitioned_df, days, rebalance=False, origins=lineage)


def _repartition_missized_files(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Repartition rows from undersized or oversized files without shuffling the rest."""
    # The sink's file names are unique, and filtering on them lets Spark skip the other files.
    file_name = col("_metadata.file_name")
    well_sized_files, missized_counts = [], Counter()
    for day, name, count in df.groupBy("snapshot_date", file_name).count().collect():
        if (
            rows_per_file / _FILE_SIZE_TOLERANCE_FACTOR
            <= count
            <= rows_per_file * _FILE_SIZE_TOLERANCE_FACTOR
        ):
            well_sized_files.append(name)
        else:
            missized_counts[day] += count
    is_well_sized = file_name.isin(well_sized_files)
    return df.filter(is_well_sized).unionByName(
        _repartition_by_day(df.filter(~is_well_sized), missized_counts, rows_per_file)
    )


def _repartition_by_day(
    df: DataFrame, counts: DayCounts, rows_per_file: int
) -> DataFrame:
    """Repartition by day and hash bucket, with one bucket per output file that the day needs."""
    file_counts = [
        (day, math.ceil(count / rows_per_file)) for day, count in counts.items()
    ]
    file_counts = broadcast(
        create_small_table(
            df.sparkSession, file_counts, "snapshot_date date, day_files int"
        )
    )
    columns = list(map(quoted, df.columns))
    bucket = pmod(xxhash64(spark_partition_id(), *columns), col("day_files"))
    bucketed_df = df.join(file_counts, "snapshot_date").withColumn("day_files", bucket)
    return bucketed_df.repartition("snapshot_date", "day_files").select(columns)
