"""Tests for conditions that only arise at cluster scale: shuffle joins, key skew and task retries."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from loanmart.llm import columns, shingles
from loanmart.llm.columns import collect_salts, salted_join
from loanmart.llm.jaccard_join import drop_near_duplicates
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    get_executed_plan,
    generate_text,
)


@pytest.fixture
def no_broadcasts(settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(columns, "MAX_BROADCAST_KEYS", 0)


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_distributes_skewed_key_across_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(30_000).withColumn(
        "host", when(col("id") % 3 > 0, col("id"))
    )
    counts_df = skewed_df.groupBy(col("host").alias("key")).agg(
        F.count("*").alias("n"), collect_salts("id")
    )
    joined_df = salted_join(skewed_df, col("host"), "id", counts_df)
    assert dict(joined_df.groupBy("n").count().collect()) == {1: 20_000, 10_000: 10_000}
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("n")).collect()
    )
    assert (
        len(partition_counts) == 32
        and max(count for _, count in partition_counts) < 2000
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_drops_near_duplicates_with_task_retries_and_no_broadcasts(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    rng = random.Random(12)
    texts = [generate_text(rng, 100) for _ in range(20)]
    docs_df = make_documents_df(
        spark,
        [
            *texts,
            *texts[:1] * 20,
            *(apply_random_edits(rng, text, 1) for text in texts),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(20))
    assert "Broadcast" not in get_executed_plan(deduplicated_df)


def test_shingle_shared_by_all_documents_has_one_posting_per_batch():
    sets = shingles.shingle_sets(pa.array([f"a b c d e {i}" for i in range(1000)]), 5)
    postings, _ = shingles._build_postings(sets, 0, np.uint64(1))
    assert (
        len(postings["head"][0].as_py())
        == 1000 * shingles._SINGLETON_POSTING_DTYPE.itemsize
    )
    assert len(postings["tail"][0].as_py()) == shingles._SHARED_POSTING_DTYPE.itemsize
