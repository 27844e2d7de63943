"""Base class for streaming jobs: root directory, checkpointing and two trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanmart.plans.column_types import ColumnTypes
from loanmart.session import default_settings, is_local

Writers = Iterator[tuple[str, DataStreamWriter]]

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job with tables and checkpoints under `root`, a path shared by all executors.

    Restarting with the same root and source resumes from the last checkpoint. `types` overrides
    ledger column types, for example to store monetary amounts as decimals.
    """

    # If True, use RocksDB for state that grows with the data, unless the session overrides it.
    large_state = False

    def __init__(
        self, spark: SparkSession, root: str, types: ColumnTypes | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.types = types

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        for name, writer in self._writers(stream):
            self._start(name, writer.trigger(availableNow=True)).awaitTermination()
        return self.read()

    def follow(
        self, stream: DataFrame, trigger_interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Process micro-batches in the background until the returned queries are stopped."""
        return [
            self._start(name, writer.trigger(processingTime=trigger_interval))
            for name, writer in self._writers(stream)
        ]

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last completed micro-batch."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> Writers:
        """Yield a (name, writer) pair for each of the job's queries, in dependency order."""

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        settings = dict(_ROCKSDB_SETTINGS) if self.large_state else {}
        if is_local(self.spark):
            # State partitions are never coalesced, and the default of 200 is too many in local mode.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        # A query copies the session config at startup.
        with default_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.root}/checkpoints/{name}"
            ).start()
