"""Discrimination metrics (AUC and KS) for a score against a binary outcome."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanmart.functions.measures import rate


def ranking_power(histogram: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Compute `auc` and `ks` (null unless both classes occur) and any `extra_aggs` per `key`.

    `histogram` holds the `positives` and `negatives` counts for each `score`. Both metrics are
    exact and need no pairwise comparison or sorting of samples. Ties count as 0.5 in the AUC.
    """
    window = Window.partitionBy(key)
    share_cols = {}
    for count_col in ("positives", "negatives"):
        total = F.sum(count_col).over(window)
        share_cols[f"{count_col}_at"] = rate(count_col, total)
        share_cols[f"{count_col}_up_to"] = rate(
            F.sum(count_col).over(window.orderBy("score")), total
        )
    negatives_below = col("negatives_up_to") - col("negatives_at") / 2
    cdf_diff = F.abs(col("positives_up_to") - col("negatives_up_to"))
    return (
        histogram.withColumns(share_cols)
        .groupBy(key)
        .agg(
            *extra_aggs,
            F.sum(col("positives_at") * negatives_below).alias("auc"),
            F.max(cdf_diff).alias("ks"),
        )
    )
