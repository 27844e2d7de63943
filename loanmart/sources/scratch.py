"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from loanmart.session import is_local
from loanmart.sources.folders import Folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return Folder(spark, _get_scratch_root(spark)).new_subfolder(f"loanmart-{purpose}")


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Create a folder under `spark.checkpoint.dir` that lasts for one `with` block."""
    return Folder(spark, _get_scratch_root(spark)).temporary_subfolder(
        f"loanmart-{purpose}"
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so the result is broadcast in a join only if it is small.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, purpose)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
