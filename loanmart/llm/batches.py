"""Helpers for running NumPy code on size-limited slices of Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

import loanmart
from loanmart.llm.columns import unique_column_name
from loanmart.sources.folders import Folder
from loanmart.sources.scratch import create_scratch_folder

MAX_SLICE_BYTES = 1 << 19
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library = WeakSet()
_distribution_lock = Lock()


def with_computed_columns(
    df: DataFrame, input_col: Column, compute: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns in the DDL `schema` by applying `compute` to each slice of `input_col`."""
    prepare_session(df.sparkSession)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in split_batch(batch):
                yield pa.record_batch(compute(batch_slice)).to_struct_array()
        release_memory()

    result_col = unique_column_name(df, "computed")
    new_columns = {name: col(result_col)[name] for name in compute_udf.returnType.names}
    return (
        df.withColumn(result_col, compute_udf(input_col))
        .withColumns(new_columns)
        .drop(result_col)
    )


def map_slices(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Map each partition's slices with `transform`, which yields column dicts of any row count."""
    prepare_session(df.sparkSession)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice for batch in batches for batch_slice in split_batch(batch)
        )
        yield from map(pa.record_batch, transform(slices))
        release_memory()

    return df.mapInArrow(transform_partition, schema)


def split_batch(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Recursively halve a batch until each slice fits in `MAX_SLICE_BYTES` or is a single row."""
    if len(batch) > 1 and batch.nbytes > MAX_SLICE_BYTES:
        yield from split_batch(batch.slice(0, len(batch) // 2))
        yield from split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def batch_by_size(
    items: Iterator, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment `values[bounds[i]:bounds[i + 1]]` into one binary value."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat view of binary or string values and their offsets, treating nulls as empty."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    packed = packed.cast(pa.large_binary())
    if packed.null_count:
        packed = packed.fill_null(b"")
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def prepare_session(spark: SparkSession) -> None:
    """Distribute this library to all executors and limit the Arrow batch size.

    Each running task holds several off-heap copies of a batch, which Spark sizes at 64 MB by
    default. The lower limit lasts for the session and is set only if none is already configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 6 * MAX_SLICE_BYTES)
    package_dir = Path(loanmart.__file__).parent
    with _distribution_lock:
        # If the library was imported from an archive, it was already shipped with the job.
        if package_dir.is_dir() and spark.sparkContext not in _contexts_with_library:
            scratch_dir = create_scratch_folder(spark, "library")
            Folder(spark, scratch_dir).create_bytes(
                "loanmart-tasks.zip", _zip_package(package_dir)
            )
            spark.sparkContext.addPyFile(f"{scratch_dir}/loanmart-tasks.zip")
            _contexts_with_library.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
