"""Test helpers for injecting failures and counting Spark jobs."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession


@contextmanager
def stopped_at(owner: object, name: str, call: int = 0) -> Iterator[None]:
    """Replace the given call (zero-based) of a function with a failure; assert the block raises."""
    original = getattr(owner, name)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise ConnectionError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def count_spark_jobs(spark: SparkSession, action: Callable) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
