"""Helpers for processing Arrow record batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

Batches = Iterator[pa.RecordBatch]

INPUT_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
INPUT_BATCH_BYTES = 5 * 2**20
OUTPUT_BATCH_BYTES = 4 * 2**20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's batches, setting a low batch byte limit on the session if it has none.

    Text batches would otherwise grow to 64 MB, and each task holds several copies off-heap.
    """
    if df.sparkSession.conf.get(INPUT_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(INPUT_BATCH_SETTING, INPUT_BATCH_BYTES)
    return df.mapInArrow(func, from_arrow_schema(schema))


def split_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one value, to bound memory usage."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // max_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[Sequence],
    schema: pa.Schema,
    size: Callable[[Sequence], int] = lambda row: 0,
) -> Batches:
    """Group rows into batches of bounded size. ``size`` returns the byte size of a row's large values."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += 64 * len(row) + size(row)
        if n_bytes >= OUTPUT_BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def unpack(values: pa.Array, dtype: np.dtype | str) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of a string or binary array, plus row offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per run of ``flat``. Inverse of ``unpack``."""
    buffers = [
        None,
        pa.array(offsets * flat.itemsize).cast(pa.int32()).buffers()[1],
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
