"""Salting and bucketing keys that spread skewed groups across tasks and are stable on retry."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, log2, pmod, spark_partition_id, xxhash64

_SALTS = 1024
_BANDS_PER_DOUBLING = 1024


def salt(column: str) -> Column:
    """Compute a salt by hashing a column that varies within the group."""
    return pmod(xxhash64(column), lit(_SALTS))


def partition_salt(num_salts: int) -> Column:
    """Compute a salt from the Spark partition ID, which can spread even identical rows."""
    return pmod(spark_partition_id(), lit(num_salts)).alias("task_group")


def value_band(amount_col: str) -> Column:
    """Assign a positive amount to a narrow, order-preserving logarithmic bucket.

    Sorting within and then across buckets ranks any number of amounts without a global sort.
    The buckets need no sampling pass, and there are only about 3,400 per power of ten.
    """
    return floor(log2(amount_col) * _BANDS_PER_DOUBLING)
