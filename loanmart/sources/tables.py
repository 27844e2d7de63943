"""Readers for Parquet tables stored at `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from loanmart.schema import resolve_ledger_columns


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read `loan_ledger`: raw source rows with every column as a string."""
    return resolve_ledger_columns(read_table(spark, folder, "loan_ledger"))


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read `ledger_changes`: late inserts, updates and deletes, with at-least-once delivery."""
    return resolve_ledger_columns(read_table(spark, folder, "ledger_changes"))
