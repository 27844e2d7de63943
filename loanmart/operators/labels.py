"""Derive loan default labels from silver rows.

Labels are point-in-time and computed per row: a previously delinquent loan that has cured is
labelled good, and a loan with no row at the label's months on book (MOB) gets no label.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, lit

from loanmart.definitions import BAD_DPD, LABEL_MOB, STANDARD_LABEL, LabelDefinition
from loanmart.functions.delinquency import bad_flag
from loanmart.schema import GOLD_SCHEMA
from loanmart.sources.small_tables import collect_small, create_small_table

PREVIEW_ROWS = 20


def filter_mob(silver: DataFrame, mob: int = LABEL_MOB) -> DataFrame:
    """Filter to rows at exactly `mob` months on book."""
    return silver.filter(col("mob") == mob)


def with_default_label(silver: DataFrame, threshold: int = BAD_DPD) -> DataFrame:
    """Add `label`: 1 if the row is at least `threshold` days past due, else 0."""
    return silver.withColumn("label", bad_flag(threshold))


def with_label_definition(
    rows: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Add `label_def` to record which definition produced each label."""
    return rows.withColumn("label_def", lit(definition.name))


def select_label_columns(labelled: DataFrame) -> DataFrame:
    """Select the columns in the gold schema."""
    return labelled.select(GOLD_SCHEMA.names)


def to_labels(
    silver: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Label each row at the definition's MOB."""
    return (
        silver.transform(filter_mob, definition.mob)
        .transform(with_default_label, definition.dpd)
        .transform(with_label_definition, definition)
        .transform(select_label_columns)
    )


def to_labels_for_each(
    silver: DataFrame, definitions: Iterable[LabelDefinition]
) -> DataFrame:
    """Build labels for multiple definitions in a single scan of silver."""
    definitions = sorted(set(definitions))
    definitions_df = create_small_table(
        silver.sparkSession,
        [
            (definition.mob, definition.dpd, definition.name)
            for definition in definitions
        ],
        "mob int, threshold int, label_def string",
    )
    return (
        silver.filter(col("mob").isin([definition.mob for definition in definitions]))
        .join(broadcast(definitions_df), "mob")
        .withColumn("label", bad_flag(col("threshold")))
        .transform(select_label_columns)
    )


def label_definitions(candidates: DataFrame) -> list[LabelDefinition]:
    """Collect the distinct, non-null (`dpd`, `mob`) pairs as sorted label definitions."""
    rows = collect_small(
        candidates.select("dpd", "mob").dropna().distinct(), "label definitions"
    )
    return sorted(LabelDefinition(row.dpd, row.mob) for row in rows)


def preview(labels: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first labels in deterministic order. A per-partition top-N avoids a full sort."""
    sort_keys = map(
        asc_nulls_last, ("snapshot_date", "loan_id", "Customer_ID", "label")
    )
    return labels.orderBy(*sort_keys).limit(rows)
