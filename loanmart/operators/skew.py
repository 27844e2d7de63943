"""Skew-resistant alternatives to window functions, for groups too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit

from loanmart.functions.spreading import salt, value_band


def with_salted_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *aggs: Column
) -> DataFrame:
    """Add per-`key` aggregates to each row, using a salted join to handle hot keys.

    Rows are salted on `salt_by`, and each group's aggregates are replicated only for the salts
    present in that group. Hot keys are spread across tasks at no extra cost to small groups.
    """
    salted = df.withColumn("salt", salt(salt_by))
    aggregated = salted.groupBy(key).agg(*aggs, collect_set("salt").alias("salt"))
    return salted.join(
        aggregated.withColumn("salt", explode("salt")), [key, "salt"]
    ).drop("salt")


def with_running_count(counts: DataFrame, amount_col: str, count_col: str) -> DataFrame:
    """Add `running_count`: the cumulative sum of `count_col` over sorted distinct positive amounts."""
    banded = counts.withColumn("band", value_band(amount_col))
    preceding_bands = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        banded.groupBy("band")
        .agg(F.sum(count_col).alias("size"))
        .select(
            "band",
            coalesce(F.sum("size").over(preceding_bands), lit(0)).alias("offset"),
        )
    )
    band_running_count = F.sum(count_col).over(
        Window.partitionBy("band").orderBy(amount_col)
    )
    return (
        banded.join(offsets, "band")
        .withColumn("running_count", col("offset") + band_running_count)
        .drop("band", "offset")
    )
