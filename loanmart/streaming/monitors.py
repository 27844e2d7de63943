"""Stateful streaming jobs that update reports incrementally.

State is held in streaming aggregations. Partial aggregation before the shuffle means a hot loan or
a heavily duplicated row costs no more than any other key. Data can arrive arbitrarily late, so
watermarks cannot be used: the state retains one small entry per loan age, loan or change.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    current_timestamp,
    datediff,
    inline,
    lit,
    max_by,
    struct,
    transform,
    trunc,
    when,
)

from loanmart.definitions import FINAL_INSTALLMENT, LABEL_MOB
from loanmart.functions.dates import to_utc_date
from loanmart.functions.delinquency import bad_flag, is_bad
from loanmart.operators.changes import CHANGE_KINDS
from loanmart.operators.curves import bad_rates, filter_completed_loans
from loanmart.operators.ledger import filter_snapshots, to_silver, with_day
from loanmart.operators.panel import filter_has_loan_id
from loanmart.plans.column_types import ColumnTypes
from loanmart.sources.batch_tables import BatchTable
from loanmart.streaming.job import StreamJob, Writers


class LiveBadRateCurve(StreamJob):
    """Publishes the completed cohort's bad-rate curve over `months` after each micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        months: Sequence[date],
        types: ColumnTypes | None = None,
    ):
        super().__init__(spark, root, types)
        self.months = months
        self.versions = BatchTable(
            spark,
            f"{self.root}/curve",
            "mob int, row_count bigint, bad_rows bigint, bad_rate double",
        )

    def read(self) -> DataFrame:
        return self.versions.latest()

    def _writers(self, stream: DataFrame) -> Writers:
        silver_df = to_silver(filter_snapshots(stream, self.months), self.types)
        curve_df = bad_rates(filter_completed_loans(silver_df), ["mob"])
        yield "curve", curve_df.writeStream.outputMode("complete").foreachBatch(
            self.versions.write
        )


class WatchList(StreamJob):
    """Tracks loans that have ever been flagged as bad, along with their current status.

    Each micro-batch writes only the changed rows. A full snapshot is written periodically to limit
    the number of batches a read has to merge.
    """

    large_state = True
    whole_list_every = 20

    def __init__(
        self, spark: SparkSession, root: str, types: ColumnTypes | None = None
    ):
        super().__init__(spark, root, types)
        self.revisions = BatchTable(
            spark,
            f"{self.root}/watch_list",
            "loan_id string, first_bad_date date, worst_dpd int, last_date date, still_bad boolean",
        )

    def read(self) -> DataFrame:
        return self._latest(self.revisions.since_last_multiple(self.whole_list_every))

    def _writers(self, stream: DataFrame) -> Writers:
        snapshot_date = col("snapshot_date")
        bad_date = when(is_bad(), snapshot_date)
        loans_df = (
            _to_silver_loan_rows(stream, self.types)
            .groupBy("loan_id")
            .agg(
                F.min(bad_date).alias("first_bad_date"),
                F.max("dpd").alias("worst_dpd"),
                F.max(snapshot_date).alias("last_date"),
                (F.max(bad_date) == F.max(snapshot_date)).alias("still_bad"),
            )
        )
        writer = loans_df.filter(col("first_bad_date").isNotNull()).writeStream
        yield "watch_list", writer.outputMode("update").foreachBatch(self._revise)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.whole_list_every == 0:
            previous_df = self.revisions.since_last_multiple(
                self.whole_list_every, before=batch_id
            )
            updates_df = batch_df.withColumn("batch_id", lit(batch_id))
            batch_df = self._latest(previous_df.unionByName(updates_df))
        self.revisions.write(batch_df, batch_id)

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        value_columns = self.revisions.schema.names[1:]
        latest_values = [max_by(name, "batch_id").alias(name) for name in value_columns]
        return revisions_df.groupBy("loan_id").agg(*latest_values)


class LabelOutcomes(StreamJob):
    """Matches each label to the loan's subsequent final outcome, regardless of arrival order.

    The state records the micro-batches in which each label and outcome arrived. A pair is emitted
    if either side is new, so a batch never has to read the output of earlier batches.
    """

    large_state = True

    def __init__(
        self, spark: SparkSession, root: str, types: ColumnTypes | None = None
    ):
        super().__init__(spark, root, types)
        self.matches = BatchTable(
            spark,
            f"{self.root}/matches",
            "loan_id string, label_date date, label int, outcome_date date, outcome int",
        )

    def read(self) -> DataFrame:
        return self.matches.read().drop("batch_id")

    def _writers(self, stream: DataFrame) -> Writers:
        def collect_events(name: str, mob: int) -> Column:
            # A batch adds at most two set entries per date, regardless of the loan's row count.
            event_date = col("snapshot_date").alias(f"{name}_date")
            status = struct(event_date, col("bad").alias(name)).alias("verdict")
            event = struct(status, "batch_time")
            return collect_set(when(col("mob") == mob, event)).alias(f"{name}s")

        def deduplicate_and_flag_seen(name: str) -> Column:
            events = col(f"{name}s")
            seen_statuses = F.filter(
                events, lambda event: event["batch_time"] != col("now")
            )["verdict"]
            return transform(
                array_distinct(events["verdict"]),
                lambda status: status.withField(
                    f"{name}_known", array_contains(seen_statuses, status)
                ),
            )

        new_pairs_df = (
            _to_silver_loan_rows(stream, self.types)
            .filter(col("mob").isin(LABEL_MOB, FINAL_INSTALLMENT))
            .withColumns({"bad": bad_flag(), "batch_time": current_timestamp()})
            .groupBy("loan_id")
            .agg(
                collect_events("label", LABEL_MOB),
                collect_events("outcome", FINAL_INSTALLMENT),
            )
            .withColumn("now", current_timestamp())
            .select(
                "loan_id",
                deduplicate_and_flag_seen("outcome").alias("outcomes"),
                inline(deduplicate_and_flag_seen("label")),
            )
            .select("*", inline("outcomes"))
            .filter("outcome_date > label_date AND NOT (label_known AND outcome_known)")
        )
        yield "matches", new_pairs_df.writeStream.outputMode("update").foreachBatch(
            self.matches.write
        )


class ChangeMonitor(StreamJob):
    """Publishes change feed counts by posting date and kind, ignoring duplicate deliveries."""

    large_state = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.versions = BatchTable(
            spark,
            f"{self.root}/counts",
            "posted_day date, kind string, change_count bigint, backdated_count bigint, "
            "max_lag_days int",
        )

    def read(self) -> DataFrame:
        return self.versions.latest()

    def _writers(self, stream: DataFrame) -> Writers:
        kind = col("change_kind")
        changes_df = with_day(stream).select(
            "change_id",
            to_utc_date("posted_at").alias("posted_day"),
            when(kind.isin(CHANGE_KINDS), kind).otherwise("other").alias("kind"),
            "snapshot_date",
        )
        deduplicated_df = deduplicate_stream(changes_df)
        yield "counts", deduplicated_df.writeStream.outputMode("update").foreachBatch(
            self._add
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        is_backdated = col("snapshot_date") < trunc("posted_day", "month")
        increments_df = batch_df.select(
            "posted_day",
            "kind",
            lit(1).alias("change_count"),
            when(is_backdated, 1).otherwise(0).alias("backdated_count"),
            datediff("posted_day", "snapshot_date").alias("max_lag_days"),
        )
        counts_df = (
            self.versions.latest(before=batch_id)
            .unionByName(increments_df)
            .groupBy("posted_day", "kind")
            .agg(
                F.sum("change_count").alias("change_count"),
                F.sum("backdated_count").alias("backdated_count"),
                F.max("max_lag_days").alias("max_lag_days"),
            )
        )
        self.versions.write(counts_df, batch_id)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update mode.

    Streaming `dropDuplicates` sends all duplicates of a row to one task, whereas this aggregation
    combines them before the shuffle. A row is new if all its duplicates share one batch timestamp.
    """
    grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(
        stream.columns
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(is_new.alias("is_new")).filter("is_new").drop("is_new")


def _to_silver_loan_rows(stream: DataFrame, types: ColumnTypes | None) -> DataFrame:
    return filter_has_loan_id(to_silver(filter_snapshots(stream), types))
