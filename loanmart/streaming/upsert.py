"""Streaming upserts from the change feed into the silver store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanmart.operators.ledger import to_silver
from loanmart.plans.column_types import read_stored_types
from loanmart.plans.corrections import merge_logged_changes
from loanmart.plans.stages import Mart, build_silver
from loanmart.schema import SILVER_SCHEMA
from loanmart.sources.change_log import ChangeLog
from loanmart.streaming.job import StreamJob, Writers


class SilverUpsert(StreamJob):
    """Merges each micro-batch into the silver snapshots where a new change takes precedence.

    Only dates present in bronze are updated, using silver's existing column types. Bronze is not
    modified, so pass `change_log` to any job that rebuilds silver or adds a snapshot date.
    """

    def __init__(self, mart: Mart, root: str, change_log: ChangeLog | None = None):
        super().__init__(mart.silver.spark, root)
        self.bronze = mart.bronze
        self.silver = mart.silver
        self.change_log = change_log or ChangeLog(self.spark, f"{self.root}/changes")

    def read(self) -> DataFrame:
        return self.silver.read()

    def _writers(self, stream: DataFrame) -> Writers:
        yield "upsert", stream.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.change_log.record(batch_df)
        self.silver.recover()
        days = self.change_log.positions().keys() & self.bronze.days()
        build_silver(
            self.bronze, self.silver, self.silver.lacking(days), None, self.change_log
        )
        merge_logged_changes(self.silver, self.change_log, days, self._to_silver)

    def _to_silver(self, upserts_df: DataFrame) -> DataFrame:
        types = read_stored_types(self.silver)
        extra_columns = types.keys() - map(str.lower, SILVER_SCHEMA.names)
        null_columns = [
            lit(None).cast("string").alias(name) for name in sorted(extra_columns)
        ]
        return to_silver(upserts_df.select("*", *null_columns).drop("change_id"), types)
