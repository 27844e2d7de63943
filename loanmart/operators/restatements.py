"""Restatements of published labels caused by the change feed.

Only keys in the change feed can be affected, so the full corrected ledger is never built.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, when

from loanmart.definitions import STANDARD_LABEL, LabelDefinition
from loanmart.functions.dates import to_utc_date
from loanmart.functions.delinquency import bad_flag
from loanmart.operators.changes import CHANGE_KEY, get_latest_changes
from loanmart.operators.ledger import to_silver


def label_restatements(
    labels: DataFrame,
    valid_changes: DataFrame,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Return the labels added, removed or flipped by the latest valid change for each key."""
    return _classify_restatements(
        _join_old_and_new_labels(labels, get_latest_changes(valid_changes), definition)
    )


def label_revisions(
    labels: DataFrame,
    valid_changes: DataFrame,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Return each label's revision history by `posted_day`, including revisions later reverted.

    Replaying revisions through a given day yields the labels as of the end of that day, as needed
    to reproduce a model trained then. Only the latest change per day is used, so each label has
    at most one revision per day.
    """
    daily_changes = get_latest_changes(
        valid_changes.withColumn("posted_day", to_utc_date("posted_at")), "posted_day"
    )
    window = Window.partitionBy(CHANGE_KEY).orderBy("posted_day")
    is_first = row_number().over(window) == 1
    previous_label = when(is_first, col("old_label")).otherwise(
        lag("new_label").over(window)
    )
    label_pairs = _join_old_and_new_labels(
        labels, daily_changes, definition
    ).withColumn("old_label", previous_label)
    return _classify_restatements(label_pairs, "posted_day")


def _join_old_and_new_labels(
    labels: DataFrame, latest_changes: DataFrame, definition: LabelDefinition
) -> DataFrame:
    is_label_row = (col("change_kind") != "delete") & (col("mob") == definition.mob)
    new_labels = to_silver(latest_changes).withColumn(
        "new_label", when(is_label_row, bad_flag(definition.dpd))
    )
    old_labels = labels.groupBy(CHANGE_KEY).agg(F.max("label").alias("old_label"))
    return new_labels.join(old_labels, CHANGE_KEY, "left")


def _classify_restatements(label_pairs: DataFrame, *extra_cols: str) -> DataFrame:
    old, new = col("old_label"), col("new_label")
    restatement_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("flipped")
    )
    changed = label_pairs.filter(~old.eqNullSafe(new))
    return changed.select(
        *CHANGE_KEY, *extra_cols, old, new, restatement_type.alias("restatement")
    )
