"""Tests for physical plan properties that only matter on a large cluster."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from loanmart.operators import deliveries
from loanmart.operators.changes import (
    apply_changes,
    get_upsert_rows,
    filter_valid_changes,
    get_latest_changes,
)
from loanmart.operators.curves import bad_rate_curve
from loanmart.operators.labels import to_labels
from loanmart.operators.ledger import to_silver, with_day
from loanmart.operators.skew import with_salted_group_aggregates, with_running_count
from loanmart.plans.backfill import backfill
from loanmart.queries.catalog import QUERIES
from loanmart.schema import LEDGER_COLUMNS
from loanmart.sources.scratch import materialize
from tests.building import (
    make_change,
    make_changes_df,
    make_ledger_df,
    make_loan_history,
    month,
    make_row,
)

ANALYSIS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(("checks", "reports"))
]
NUM_ROWS = 120_000
HOT_KEY_CONDITION = "id % 3 = 0"


def get_final_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def as_if_large(settings):
    """Configure Spark to plan small test datasets as it would large ones."""
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")


@pytest.fixture
def skewed_ledger(spark):
    """Return a single-snapshot ledger in which a third of the rows share one loan ID."""
    id_string = col("id").cast("string")
    columns = {name: lit(value) for name, value in make_row().items()}
    columns |= {
        "loan_id": when(expr(HOT_KEY_CONDITION), "HOT").otherwise(id_string),
        "balance": id_string,
    }
    return materialize(
        spark.range(0, NUM_ROWS, 1, 16).withColumns(columns).drop("id"), "test"
    )


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analyses_scan_ledger_once_without_python_udfs_or_cross_joins(
    spark, small_tables, name
):
    plan = get_final_plan(QUERIES[name](spark, small_tables))
    assert plan.count("loan_ledger.parquet") <= 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_backfill_reads_each_source_row_once(spark, mart):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ledger_df = make_ledger_df(spark, make_loan_history("L1", [0] * 24))
    assert (
        backfill(ledger_df.mapInArrow(count_rows, ledger_df.schema), mart).total_labels
        == 1
    )
    assert rows_read.value == 24


def test_pipeline_stages_prune_scans_and_avoid_shuffles(spark, mart, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    backfill(
        make_ledger_df(spark, make_loan_history("L1", [0] * 8)),
        mart,
        month(5),
        month(7),
    )
    assert "Exchange" not in get_final_plan(to_silver(mart.bronze.read()))

    labels_df = to_labels(mart.silver.read([month(6)]))
    assert all("snapshot_date=2023-07-01" in path for path in labels_df.inputFiles())
    assert "EqualTo(mob,6)" in get_final_plan(labels_df)
    assert (
        "struct<loan_id:string,Customer_ID:string,mob:int,dpd:int>"
        in get_final_plan(labels_df)
    )

    curve_plan = get_final_plan(bad_rate_curve(mart.silver.read()))
    assert "LessThan(loan_start_date,2024-01-01)" in curve_plan
    assert "struct<loan_start_date:date,mob:int,dpd:int>" in curve_plan


def test_snapshot_filter_pushes_down_string_predicate(spark, small_tables, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = get_final_plan(QUERIES["filter_snapshot"](spark, small_tables))
    assert "StringContains(snapshot_date,2024-12)" in plan


def test_top_overdue_customers_applies_limit_before_shuffle(spark, small_tables):
    plan = get_final_plan(QUERIES["top_overdue_customers"](spark, small_tables))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


@pytest.mark.parametrize(
    "name", ["delinquency_spells", "payment_history_dpd", "loan_summary"]
)
def test_loan_history_queries_shuffle_once_after_panel(spark, small_tables, name):
    plan = get_final_plan(QUERIES[name](spark, small_tables))
    assert plan.count("Exchange") == 2
    assert "partial_max" in plan.rpartition("Exchange")[2]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_written_by_multiple_tasks(mart, skewed_ledger):
    assert mart.bronze.replace(with_day(skewed_ledger)) == {month(6): NUM_ROWS}
    assert len(mart.bronze.read().inputFiles()) > 4


@pytest.mark.usefixtures("as_if_large")
def test_merge_uses_skew_join_for_hot_key(spark, skewed_ledger):
    latest_df = get_latest_changes(
        filter_valid_changes(
            make_changes_df(spark, [make_change(1, "update", loan_id=1)])
        )
    )
    merged_df = apply_changes(
        with_day(skewed_ledger), latest_df, get_upsert_rows(latest_df)
    )
    assert len(merged_df.collect()) == NUM_ROWS
    assert "skew=true" in get_final_plan(merged_df)


@pytest.mark.usefixtures("as_if_large")
def test_large_csv_file_is_parsed_by_multiple_tasks(spark):
    row_id = col("id")
    line = when(row_id < 1000, ",".join(LEDGER_COLUMNS)).otherwise(
        row_id.cast("string")
    )
    file_id = when(expr(HOT_KEY_CONDITION), -1).otherwise(row_id % 999)
    lines_df = spark.range(0, NUM_ROWS, 1, 16).select(file_id, "id", line)
    lines_df = lines_df.toDF("file_id", "line_no", "csv_line")
    headers_df = materialize(
        deliveries.validate_headers(deliveries.find_file_headers(lines_df)), "test"
    )
    assert get_max_partition_share(deliveries.parse_records(lines_df, headers_df)) < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_salted_aggregates_spread_hot_key_across_partitions(spark):
    df = spark.range(NUM_ROWS).withColumn(
        "key", when(expr(HOT_KEY_CONDITION), -1).otherwise(col("id"))
    )
    result_df = with_salted_group_aggregates(df, "key", "id", count("*").alias("size"))
    assert dict(result_df.groupBy("size").count().collect()) == {
        1: 80_000,
        40_000: 40_000,
    }
    assert get_max_partition_share(result_df) < 0.1


def test_running_counts_accumulate_across_buckets(spark):
    counts_df = spark.range(1, 20_000).select(
        (col("id") / 7).alias("amount"), lit(2).alias("n")
    )
    totals = with_running_count(counts_df, "amount", "n").orderBy("amount").collect()
    assert [row.running_count for row in totals] == list(range(2, 40_000, 2))


def test_task_retries_do_not_lose_or_duplicate_rows(mart, skewed_ledger):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = with_day(skewed_ledger)
    counts = mart.bronze.replace(df.mapInArrow(fail_once, df.schema), rebalance=False)
    assert counts == {month(6): NUM_ROWS} and mart.bronze.read().count() == NUM_ROWS
