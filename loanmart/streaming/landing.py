"""Stateless jobs that append incoming ledger rows to date-partitioned stores.

They use Spark's file sink, whose commit log provides exactly-once output. Batch jobs can read the
stores directly, and `compact_store` copies them into complete snapshots.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from loanmart.definitions import STANDARD_LABEL, LabelDefinition
from loanmart.functions.dates import is_month_start
from loanmart.functions.parsing import parse_snapshot_date
from loanmart.operators.labels import to_labels
from loanmart.operators.ledger import to_silver, with_day
from loanmart.plans.column_types import ColumnTypes
from loanmart.schema import BRONZE_SCHEMA
from loanmart.session import (
    FAST_GZIP_CONF,
    SMALL_SPLITS_CONF,
    CONCURRENT_WRITERS_CONF,
    default_settings,
)
from loanmart.sources.ledger_csv import FILE_ERROR_COLUMN, STORED_CSV_OPTIONS
from loanmart.sources.snapshots import (
    open_bronze_store,
    open_gold_store,
    rebalance_partitions,
    open_silver_store,
)
from loanmart.streaming.job import StreamJob, Writers

# Sink CSV files are read by position and omit the partition column, so it must come last.
_REJECTION_FIELDS = [
    StructField(name, StringType()) for name in ("date_text", "reason")
]
_LANDING_SCHEMA = StructType([*_REJECTION_FIELDS, *BRONZE_SCHEMA])


class LedgerLanding(StreamJob):
    """Ingests rows for all snapshot dates into `bronze`, then streams them into `silver`.

    In the same pass, rows without a valid date are quarantined in bronze's null partition with a
    rejection reason.
    """

    def __init__(
        self, spark: SparkSession, root: str, types: ColumnTypes | None = None
    ):
        super().__init__(spark, root, types)
        self.bronze = open_bronze_store(spark, f"{self.root}/bronze")
        self.silver = open_silver_store(spark, f"{self.root}/silver")

    def catch_up(self, stream: DataFrame) -> DataFrame:
        with default_settings(
            self.spark, FAST_GZIP_CONF | SMALL_SPLITS_CONF | CONCURRENT_WRITERS_CONF
        ):
            return super().catch_up(stream)

    def read(self) -> DataFrame:
        return self.silver.read()

    def read_bronze(self) -> DataFrame:
        return self.bronze.read()

    def read_undated(self) -> DataFrame:
        undated_df = self._landed(self.spark.read).filter(isnull("snapshot_date"))
        undated_df = undated_df.withColumn("snapshot_date", col("date_text"))
        return undated_df.select(*BRONZE_SCHEMA.names, "reason")

    def _writers(self, stream: DataFrame) -> Writers:
        raw_date = col("snapshot_date")
        file_error = (
            col(FILE_ERROR_COLUMN) if FILE_ERROR_COLUMN in stream.columns else lit(None)
        )
        parsed_date = when(isnull(file_error), parse_snapshot_date(raw_date))
        landing_df = stream.withColumns(
            {
                "snapshot_date": parsed_date,
                "date_text": when(isnull(parsed_date), raw_date),
                "reason": when(
                    isnull(parsed_date), coalesce(file_error, lit("no day"))
                ),
            }
        )
        yield "bronze", self.bronze.sink(
            rebalance_partitions(
                landing_df.select(_LANDING_SCHEMA.names), "snapshot_date"
            )
        )

        valid_df = self._landed(self.spark.readStream).filter(
            isnotnull("snapshot_date")
        )
        yield "silver", self.silver.sink(
            to_silver(valid_df.select(BRONZE_SCHEMA.names), self.types)
        )

    def _landed(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = STORED_CSV_OPTIONS | {"enforceSchema": "true"}
        return reader.load(self.bronze.root, "csv", _LANDING_SCHEMA, **options)


class LabelPublisher(StreamJob):
    """Appends a label to `gold` for each month-start row at the definition's months on book."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        definition: LabelDefinition = STANDARD_LABEL,
        types: ColumnTypes | None = None,
    ):
        super().__init__(spark, root, types)
        self.definition = definition
        self.gold = open_gold_store(spark, f"{self.root}/gold")

    def read(self) -> DataFrame:
        return self.gold.read()

    def _writers(self, stream: DataFrame) -> Writers:
        month_start_df = with_day(stream).filter(is_month_start("snapshot_date"))
        labels_df = to_labels(to_silver(month_start_df, self.types), self.definition)
        yield "gold", self.gold.sink(rebalance_partitions(labels_df, "snapshot_date"))
