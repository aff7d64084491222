"""Run vectorised code over a column in slices, so that a task's memory stays bounded."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

MAX_SLICE_ITEMS = 1 << 20
SLICE_ROWS = 1024

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
READ_AHEAD_BYTES = 64 << 20

Batch = TypeVar("Batch")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already configures a limit.

    The JVM holds several off-heap copies of a batch, which for whole documents takes 100 MB per task by default.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def prefetch_batches(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield a task's batches through a read-ahead buffer, then release the worker's unused memory.

    Writing large results while unread input accumulates can deadlock the worker's socket. Arrow is switched to numpy's
    allocator so that a long-lived worker does not retain the peak memory of two separate pools.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    queue, buffered_bytes = deque(), 0
    for batch in batches:
        queue.append(batch)
        buffered_bytes += sum(part.nbytes for part in _as_tuple(batch))
        if buffered_bytes >= READ_AHEAD_BYTES:
            yield from _drain_queue(queue)
            buffered_bytes = 0
    yield from _drain_queue(queue)
    pa.system_memory_pool().release_unused()


def _drain_queue(queue: deque) -> Iterator:
    while queue:
        yield queue.popleft()


def _as_tuple(batch: Batch) -> tuple:
    return batch if isinstance(batch, tuple) else (batch,)


def sanitize_text(column: Column | str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def iter_slices(values: pa.Array, max_items: int = MAX_SLICE_ITEMS) -> Iterator[slice]:
    """Yield row slices of at most ``max_items`` string bytes or list elements. An oversized row gets its own slice."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_func(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_items, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_slices(
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    max_items: int = MAX_SLICE_ITEMS,
) -> Column:
    """Apply ``func`` as an Arrow UDF over slices sized by the first column. It must return one value per input row."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in map(_as_tuple, prefetch_batches(batches)):
            for row_slice in iter_slices(arrays[0], max_items):
                yield func(*(array[row_slice] for array in arrays))

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF as nondeterministic so the optimiser never copies it into a filter and evaluates it twice.
    return arrow_udf(run, result_type).asNondeterministic()(*columns)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each item belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(items: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive items into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), items
    )


def concat_lists(lists: pa.ListArray, sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return to_list_array(lists.flatten(), segment_sums(list_sizes(lists), sizes))


def flatten_string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the byte length of each string."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(items: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of consecutive items into binary values of ``sizes`` items each."""
    offset_buffer = pa.array(
        sizes_to_offsets(sizes) * items.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(items))],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword."""
    return pa.record_batch(fields).to_struct_array()
