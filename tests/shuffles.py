"""Test helper for counting the rows a job shuffles before a write."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame


@contextmanager
def shuffled_before(store: object, name: str) -> Iterator[list[float]]:
    """Patch a store method and yield a list of shuffle row counts, one per input DataFrame."""
    original = getattr(store, name)
    shuffle_row_counts = []

    def record_shuffled_rows(df: DataFrame, *args, **kwargs):
        df.toArrow()
        with redirect_stdout(StringIO()) as plan:
            df.explain("formatted")
        stage_row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()
        )
        shuffle_row_counts.append(sum(map(float, stage_row_counts)))
        return original(df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, name, record_shuffled_rows)
        yield shuffle_row_counts
