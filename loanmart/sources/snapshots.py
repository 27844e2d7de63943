"""Date-partitioned snapshot tables that can be overwritten one day at a time.

A store is a standard Spark table partitioned by `snapshot_date`, so any reader can open it. Each
complete partition also has a small manifest with its row count, schema, version and lineage. The
manifest is written last and acts as a commit marker: it distinguishes a complete snapshot, even an
empty one, from a partial write.

A store used as a streaming sink relies on Spark's file sink commit log instead. It is read through
the same API, but only its streaming query writes to it.
"""

import json
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_set,
    isnotnull,
    lit,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loanmart.functions.dates import is_in_dates
from loanmart.functions.spreading import partition_salt
from loanmart.schema import (
    BRONZE_SCHEMA,
    CORRECTED_SCHEMA,
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    quoted,
)
from loanmart.session import (
    SMALL_SPLITS_CONF,
    CONCURRENT_WRITERS_CONF,
    default_settings,
)
from loanmart.sources.folders import Folder
from loanmart.sources.ledger_csv import MAX_ROWS_PER_FILE, STORED_CSV_OPTIONS
from loanmart.sources.small_tables import create_small_table

DayCounts = dict[date, int]
DayLineage = Mapping[date, dict]

_PARTITION_COLUMN = "snapshot_date"
_PARTITION_PREFIX = f"{_PARTITION_COLUMN}="
_EPOCH = date(1970, 1, 1)
_MANIFEST_FILE = "_manifest.json"
_STREAM_METADATA_DIR = "_spark_metadata"
_STREAM_COLUMNS_FILE = "_columns.json"
_STAGING_DIR = "_staged"
_JOURNAL_FILE = "_journal.json"
_FORMAT_OPTIONS = {"csv": STORED_CSV_OPTIONS, "parquet": {}}
_STREAM_CODECS = {"csv": "gzip", "parquet": "snappy"}
# Maximum number of keys that Spark's approx_top_k can track. A write with more keys fails.
_COUNTER_ROOM = 1_000_000
_WRITERS_PER_PARTITION = 4
_MIN_ROWS_PER_FILE = 50_000
_SMALL_DAY_SHARE = 0.1
_FILE_THREADS = 8


class MissingSnapshotError(LookupError):
    """Raised when a required snapshot is missing or incomplete."""


class SnapshotStore:
    """Daily snapshots stored under `root`. Reading an empty store returns `schema`."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, file_format: str
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.folder = Folder(spark, self.root)
        self._options = _FORMAT_OPTIONS[file_format]

    def path(self, day: date) -> str:
        """Return the partition path for a snapshot date."""
        return f"{self.root}/{_PARTITION_PREFIX}{day}"

    def is_streamed(self) -> bool:
        return self.folder.exists(_STREAM_METADATA_DIR)

    def days(self) -> list[date]:
        """List all snapshot dates, including incomplete ones.

        Spark deletes the old partition before moving the new one into place. If a job fails in
        between, the partition exists only in staging and counts as incomplete rather than missing.
        """
        if self.is_streamed():
            return sorted(self._streamed_files())
        pattern = f"{_PARTITION_PREFIX}????-??-??"
        names = self.folder.names(pattern) + self.folder.names(
            f".spark-staging-*/{pattern}"
        )
        return sorted(
            {date.fromisoformat(name.removeprefix(_PARTITION_PREFIX)) for name in names}
        )

    def finished_days(self) -> list[date]:
        """List the dates that have a complete, readable snapshot."""
        days = self.days()
        return sorted(set(days).difference(self.lacking(days)))

    def lacking(self, days: Iterable[date]) -> list[date]:
        """Return the dates in `days` whose snapshots are missing or incomplete."""
        if self.is_streamed():
            return sorted(set(days).difference(self.days()))
        has_manifest = self._per_day(
            lambda day: self.folder.exists(_manifest_path(day)), days
        )
        return [day for day, is_complete in has_manifest.items() if not is_complete]

    def row_counts(self, days: Iterable[date] | None = None) -> DayCounts:
        """Return row counts for `days` (default: all). Only streaming sinks require a scan."""
        if self.is_streamed():
            return dict(
                sorted(self.read(days).groupBy(_PARTITION_COLUMN).count().collect())
            )
        return {
            day: manifest["rows"] for day, manifest in self._manifests(days).items()
        }

    def versions(self, days: Iterable[date]) -> dict[date, str]:
        """Return the version of each complete snapshot in `days`. It changes on every write."""
        if self.is_streamed():
            file_counts = self._streamed_files()
            return {
                day: f"{file_counts[day]} files of {self.root}"
                for day in days
                if day in file_counts
            }
        return {
            day: manifest.get("version", "")
            for day, manifest in self._found_manifests(days).items()
        }

    def origins(self, days: Iterable[date]) -> dict[date, dict]:
        """Return the lineage recorded by the writer of each complete snapshot in `days`."""
        return {
            day: manifest.get("origin", {})
            for day, manifest in self._found_manifests(days).items()
        }

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read `days` (default: all) as one DataFrame. Raises if any is missing or incomplete.

        Snapshots with different schemas are unioned by column name.
        """
        if self.is_streamed():
            return self._read_streamed(days)
        manifests = self._manifests(days)
        if not manifests:
            return create_small_table(self.spark, [], self.schema)
        # Spark packs the largest files into its first tasks. With many small partitions, one task
        # would get most of the rows, so scan the small partitions separately to avoid skew.
        row_threshold = (
            max(manifest["rows"] for manifest in manifests.values()) * _SMALL_DAY_SHARE
        )
        scan_groups = defaultdict(list)
        for day, manifest in manifests.items():
            is_small = 0 < manifest["rows"] < row_threshold
            scan_groups[json.dumps(manifest["schema"]), is_small].append(self.path(day))
        dfs = [
            self._load(paths, StructType.fromJson(json.loads(schema_json)))
            for (schema_json, _), paths in scan_groups.items()
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[date] | None = None,
        rebalance: bool = True,
        origins: DayLineage | None = None,
    ) -> DayCounts:
        """Overwrite only the target snapshots in one Spark job and return their row counts.

        Every date in `days` is overwritten, with an empty snapshot if it has no rows. By default,
        the dates present in `rows` are overwritten. Set `rebalance=False` to skip the shuffle when
        the input is already clustered by date, for example when it is read from another store.
        """
        days = None if days is None else sorted(set(days))
        if days == []:
            return {}
        if self.is_streamed():
            raise ValueError(
                f"{self.root} belongs to a stream; compact it into another store"
            )
        rows = rows.where(
            isnotnull(_PARTITION_COLUMN)
            if days is None
            else is_in_dates(_PARTITION_COLUMN, days)
        )
        if rebalance:
            rows = rebalance_partitions(rows, _PARTITION_COLUMN)
        epoch_day_counts = overwrite_partitions(
            rows,
            self.root,
            self.file_format,
            [_PARTITION_COLUMN],
            unix_date(_PARTITION_COLUMN),
        )
        written_counts = {
            _EPOCH + timedelta(epoch_day): count
            for epoch_day, count in epoch_day_counts.items()
        }
        counts = {
            day: written_counts.get(day, 0) for day in days or sorted(written_counts)
        }
        self.finish(counts, rows.schema, origins)
        return counts

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Save the stream's schema and return a writer that appends compressed files to the store."""
        self.folder.write_json(_STREAM_COLUMNS_FILE, stream.schema.jsonValue())
        writer = stream.writeStream.format(self.file_format).partitionBy(
            _PARTITION_COLUMN
        )
        codec = _STREAM_CODECS[self.file_format]
        writer = writer.options(compression=codec, maxRecordsPerFile=MAX_ROWS_PER_FILE)
        return writer.options(path=self.root, **self._options)

    def rewrite(self, rows: DataFrame, origins: DayLineage) -> DayCounts:
        """Overwrite the snapshots in `origins` with rows derived from those same snapshots.

        The rows are first staged inside the store and their location is recorded in its journal.
        If the job fails during the overwrite, no data is lost and `recover` completes the write.
        """
        if not origins:
            return {}
        with (
            default_settings(self.spark, SMALL_SPLITS_CONF | CONCURRENT_WRITERS_CONF),
            self.folder.working_subfolder(_STAGING_DIR) as staging_dir,
        ):
            rows.write.parquet(f"{self.root}/{staging_dir}/rows", compression="zstd")
            lineage = {str(day): origin for day, origin in origins.items()}
            self.folder.write_json(
                _JOURNAL_FILE, {"staged": staging_dir, "origins": lineage}
            )
            staged_df = self.spark.read.schema(rows.schema).parquet(
                f"{self.root}/{staging_dir}/rows"
            )
            return self.replace(
                _rebalance_staged_rows(staged_df),
                origins,
                rebalance=False,
                origins=origins,
            )

    def recover(self) -> DayCounts:
        """Recover the snapshots left incomplete by an interrupted `rewrite`."""
        journal = self.folder.read_json(_JOURNAL_FILE)
        if not journal or not self.folder.exists(journal["staged"]):
            return {}
        origins = {
            date.fromisoformat(day): origin
            for day, origin in journal["origins"].items()
        }
        counts = {}
        if incomplete_days := self.lacking(origins):
            staged_df = self.spark.read.parquet(f"{self.root}/{journal['staged']}/rows")
            counts = self.replace(staged_df, incomplete_days, origins=origins)
        self.folder.write_json(_JOURNAL_FILE, {})
        return counts

    def finish(
        self,
        counts: Mapping[date, int],
        schema: StructType,
        origins: DayLineage | None = None,
    ) -> None:
        """Write manifests after `overwrite_partitions`, truncating partitions that got no rows."""

        def commit_snapshot(day: date) -> None:
            if counts[day] == 0:
                self._empty(
                    day,
                    StructType(
                        [field for field in schema if field.name != _PARTITION_COLUMN]
                    ),
                )
            manifest = {"rows": counts[day], "schema": schema.jsonValue()}
            manifest |= {
                "version": uuid.uuid4().hex,
                "origin": (origins or {}).get(day, {}),
            }
            self.folder.write_json(_manifest_path(day), manifest)

        self._per_day(commit_snapshot, counts)

    def _empty(self, day: date, columns: StructType) -> None:
        """Truncate a partition to one zero-row file. Needs a Spark job only if it has data."""
        partition_dir = f"{_PARTITION_PREFIX}{day}"
        data_files = self.folder.names(f"{partition_dir}/[^._]*")
        was_empty = self.folder.read_json(_manifest_path(day), {}).get("rows") == 0
        if data_files and not was_empty:
            writer = create_small_table(self.spark, [], columns).write
            writer.save(self.path(day), self.file_format, "overwrite", **self._options)
            return
        for name in data_files or [f"part-empty.{self.file_format}"]:
            self.folder.create_bytes(
                f"{partition_dir}/{name}", _empty_file_bytes(columns, self.file_format)
            )

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.options(basePath=self.root, **self._options)
        return reader.load(paths, self.file_format, schema).select(
            *map(quoted, schema.names)
        )

    def _read_streamed(self, days: Iterable[date] | None) -> DataFrame:
        # Skip header validation: for sink output, it expects the partition columns in the files too.
        options = self._options | {"enforceSchema": "true"}
        schema_json = self.folder.read_json(_STREAM_COLUMNS_FILE)
        schema = StructType.fromJson(schema_json) if schema_json else self.schema
        df = self.spark.read.load(self.root, self.file_format, schema, **options)
        if days is None:
            return df.where(isnotnull(_PARTITION_COLUMN)).select(self.schema.names)
        days = list(days)
        self._require(self.lacking(days))
        return df.where(is_in_dates(_PARTITION_COLUMN, days)).select(self.schema.names)

    def _streamed_files(self) -> Counter:
        """Count the files per snapshot date in the sink's commit log."""
        match_date = re.compile(rf"/{_PARTITION_PREFIX}([\d-]+)/[^/]*$").search
        matches = map(match_date, self._read_streamed(None).inputFiles())
        return Counter(date.fromisoformat(match[1]) for match in matches if match)

    def _manifests(self, days: Iterable[date] | None) -> dict[date, dict]:
        days = set(self.days() if days is None else days)
        manifests = self._found_manifests(days)
        self._require(sorted(days.difference(manifests)))
        return manifests

    def _found_manifests(self, days: Iterable[date]) -> dict[date, dict]:
        manifests = self._per_day(
            lambda day: self.folder.read_json(_manifest_path(day)), days
        )
        return {day: manifest for day, manifest in manifests.items() if manifest}

    def _require(self, missing_days: list[date]) -> None:
        if missing_days:
            raise MissingSnapshotError(
                f"{self.root} has no finished snapshot of {missing_days[0]}"
            )

    def _per_day(self, action: Callable, days: Iterable[date]) -> dict:
        """Run a file operation for each date, using a thread pool to hide storage latency."""
        days = sorted(set(days))
        with ThreadPoolExecutor(_FILE_THREADS) as pool:
            results = pool.map(inheritable_thread_target(self.spark)(action), days)
            return dict(zip(days, results, strict=True))


def open_bronze_store(spark: SparkSession, root: str) -> SnapshotStore:
    """Open a store of raw source rows in CSV format."""
    return SnapshotStore(spark, root, BRONZE_SCHEMA, "csv")


def open_silver_store(spark: SparkSession, root: str) -> SnapshotStore:
    """Open a store of typed rows with delinquency metrics."""
    return SnapshotStore(spark, root, SILVER_SCHEMA, "parquet")


def open_gold_store(spark: SparkSession, root: str) -> SnapshotStore:
    """Open a store of loan default labels."""
    return SnapshotStore(spark, root, GOLD_SCHEMA, "parquet")


def open_corrected_store(spark: SparkSession, root: str) -> SnapshotStore:
    """Open a store of source rows, each tagged with the change that produced it, if any."""
    return SnapshotStore(spark, root, CORRECTED_SCHEMA, "parquet")


def rebalance_partitions(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Shuffle rows so that each output partition is written as a few well-sized files.

    AQE coalesces small partitions and splits large ones based on compressed size, which
    underestimates skew from highly repetitive rows. Salting spreads each partition over several
    writer tasks regardless of its size, with more writers on larger clusters.
    """
    num_writers = max(
        _WRITERS_PER_PARTITION, rows.sparkSession.sparkContext.defaultParallelism // 16
    )
    salted_df = rows.select("*", partition_salt(num_writers))
    return salted_df.hint("rebalance", *partition_by, "task_group").drop("task_group")


def overwrite_partitions(
    rows: DataFrame, root: str, file_format: str, partition_by: list[str], key: Column
) -> dict:
    """Run a dynamic partition overwrite and count the rows per `key` in the same pass.

    `observe` does not support grouping, so the counts come from a bounded `approx_top_k` sketch.
    Callers truncate partitions missing from the result, so it must match the exact keys and total.
    """
    approx_counts = call_function(
        "approx_top_k", key, lit(_COUNTER_ROOM), lit(_COUNTER_ROOM)
    )
    exact_metrics = collect_set(key).alias("keys"), F.count("*").alias("rows")
    observation = Observation()
    rows.observe(observation, approx_counts.alias("counts"), *exact_metrics).write.save(
        root,
        file_format,
        "overwrite",
        partition_by,
        partitionOverwriteMode="dynamic",
        **_FORMAT_OPTIONS[file_format],
    )
    metrics = observation.get
    counts = {item: count for item, count in metrics["counts"]}
    if counts.keys() != set(metrics["keys"]) or sum(counts.values()) != metrics["rows"]:
        raise RuntimeError(
            f"could not count the rows of {root} exactly; write fewer days at once"
        )
    return counts


def check_snapshots_complete(parent: Folder, store_glob: str) -> None:
    """Raise if any store matching `store_glob` under `parent` has an incomplete snapshot."""
    if parent.count(f"{store_glob}/{_PARTITION_PREFIX}*") != parent.count(
        f"{store_glob}/{_manifest_path('*')}"
    ):
        raise MissingSnapshotError(
            f"a store among {store_glob} has an unfinished snapshot"
        )


def _rebalance_staged_rows(staged: DataFrame) -> DataFrame:
    """Rebalance by date, skipping (staged file, date) groups large enough for their own file."""
    df = staged.select("*", col("_metadata.file_name").alias("staged_file"))
    join_keys = ["staged_file", _PARTITION_COLUMN]
    columns = list(map(quoted, staged.columns))
    large_groups_df = (
        df.groupBy(join_keys).count().where(col("count") >= _MIN_ROWS_PER_FILE)
    )
    large_df, small_df = (
        df.join(broadcast(large_groups_df), join_keys, how)
        for how in ("left_semi", "left_anti")
    )
    return large_df.select(columns).unionByName(
        rebalance_partitions(small_df.select(columns), _PARTITION_COLUMN)
    )


def _empty_file_bytes(columns: StructType, file_format: str) -> bytes:
    buffer = pa.BufferOutputStream()
    write = pq.write_table if file_format == "parquet" else pyarrow.csv.write_csv
    write(to_arrow_schema(columns).empty_table(), buffer)
    return buffer.getvalue().to_pybytes()


def _manifest_path(day: date | str) -> str:
    return f"{_PARTITION_PREFIX}{day}/{_MANIFEST_FILE}"
