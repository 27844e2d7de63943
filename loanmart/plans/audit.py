"""Read-only audits of the stores. Counts come from the stored data, not from the manifests."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    input_file_name,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from loanmart.definitions import STANDARD_LABEL, LabelDefinition
from loanmart.operators.calendar import daily_row_counts, on_every_date
from loanmart.operators.labels import PREVIEW_ROWS, preview, to_labels
from loanmart.operators.ledger import to_silver
from loanmart.plans.column_types import read_stored_types
from loanmart.plans.stages import Mart, with_logged_changes
from loanmart.schema import SILVER_SCHEMA, quoted
from loanmart.sources.change_log import ChangeLog
from loanmart.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def stored_row_counts(store: SnapshotStore) -> DataFrame:
    """Return the `row_count` of every completed snapshot, including empty ones."""
    days = store.finished_days()
    counts = (
        store.read(days).groupBy("snapshot_date").agg(count("*").alias("row_count"))
    )
    return on_every_date(counts, days)


def mart_row_counts(mart: Mart) -> DataFrame:
    """Return `stored_row_counts` for each `layer` of the mart."""
    layer_counts = [
        stored_row_counts(store).select(lit(layer).alias("layer"), "*")
        for layer, store in mart.layers.items()
    ]
    return reduce(DataFrame.unionByName, layer_counts)


def audit_snapshot_counts(
    mart: Mart, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Reconcile silver and gold row counts with bronze, which a one-day ingest may have refreshed.

    A count is 0 for an empty snapshot and null for a missing or incomplete one.
    """
    days = mart.bronze.finished_days()
    report = on_every_date(
        daily_row_counts(mart.bronze.read(days), definition.mob), days
    )
    for layer in ("silver", "gold"):
        counts = stored_row_counts(mart.layers[layer]).toDF(
            "snapshot_date", f"{layer}_rows"
        )
        report = report.join(counts, "snapshot_date", "left")
    bronze_rows = col("row_count")
    expected_labels = col("label_count")
    return report.select(
        "snapshot_date",
        bronze_rows.alias("bronze_rows"),
        "silver_rows",
        "gold_rows",
        expected_labels.alias("expected_labels"),
        (~col("silver_rows").eqNullSafe(bronze_rows)).alias("silver_stale"),
        (~col("gold_rows").eqNullSafe(expected_labels)).alias("gold_stale"),
    )


def audit_snapshot_contents(
    mart: Mart,
    definition: LabelDefinition = STANDARD_LABEL,
    change_log: ChangeLog | None = None,
) -> DataFrame:
    """Report, for each bronze day, whether silver and gold differ from what a rebuild would write.

    Unlike `audit_snapshot_counts`, this also detects corrections that leave row counts unchanged.
    Each side is aggregated to one checksum per day, so no data rows are joined or shuffled.
    """
    days = mart.bronze.finished_days()
    bronze = with_logged_changes(mart.bronze.read(days), mart.bronze, days, change_log)
    silver = to_silver(bronze, read_stored_types(mart.silver))
    expected = {"silver": silver, "gold": to_labels(silver, definition)}
    checksum_dfs = []
    for layer, expected_df in expected.items():
        store = mart.layers[layer]
        stored_df = store.read(set(days).intersection(store.finished_days()))
        # xxhash64 skips nulls, so hash the null flags too. Cast to decimal to avoid sum overflow.
        columns = store.schema.names
        checksum = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")
        checksum_dfs += [
            expected_df.select("snapshot_date", checksum.alias(layer)),
            stored_df.select("snapshot_date", (-checksum).alias(layer)),
        ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), checksum_dfs
    )
    diffs = combined.groupBy("snapshot_date").agg(
        *[F.sum(layer).alias(layer) for layer in expected]
    )
    mismatch_flags = [(col(layer) != 0).alias(f"{layer}_differs") for layer in expected]
    return on_every_date(diffs, days).select("snapshot_date", *mismatch_flags)


def unpivot_extra_columns(silver: DataFrame) -> DataFrame:
    """Unpivot the columns outside the silver schema into rows of column name, type and value."""

    def to_struct(field: StructField) -> Column:
        value = col(quoted(field.name))
        is_numeric = isinstance(field.dataType, NumericType)
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                "column_type"
            ),
            (value if is_numeric else lit(None)).cast("double").alias("number_value"),
            (lit(None) if is_numeric else value).cast("string").alias("text_value"),
        )

    # The first entry is a placeholder that sets the array's type when there are no extra columns.
    extra_fields = [
        field for field in silver.schema if field.name not in SILVER_SCHEMA.names
    ]
    entries = F.slice(
        array(*map(to_struct, [silver.schema["dpd"], *extra_fields])),
        2,
        len(extra_fields),
    )
    return silver.select("loan_id", "snapshot_date", "dpd", inline(entries))


def snapshot_sizes(mart: Mart) -> DataFrame:
    """Count the rows, distinct loans and data files of every non-empty snapshot."""
    layer_sizes = []
    for layer, store in mart.layers.items():
        df = store.read()
        sizes = df.groupBy("snapshot_date").agg(
            count("*").alias("row_count"), count_distinct("loan_id").alias("loans")
        )
        # Count files separately to avoid sorting and shuffling each file path once per loan.
        files = df.select("snapshot_date", input_file_name()).distinct()
        files = files.groupBy("snapshot_date").agg(count("*").alias("file_count"))
        sizes = sizes.join(files, "snapshot_date")
        layer_sizes.append(sizes.select(lit(layer).alias("layer"), "*"))
    return reduce(DataFrame.unionByName, layer_sizes)


def inspect_label_store(gold: SnapshotStore, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Log the label store's schema and return a preview with the total `row_count` on each row."""
    labels = gold.read()
    log.info("columns of the label store: %s", labels.dtypes)
    return preview(labels, num_rows).withColumn(
        "row_count", lit(labels.count()).cast("bigint")
    )
