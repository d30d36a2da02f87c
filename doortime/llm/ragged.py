"""Helpers for treating Arrow string and list arrays as a flat NumPy array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from doortime.session import ship_library

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and set a small Arrow batch size, unless one is already configured.

    Each batch and its result are held off-heap, both in the executor and in the Python worker.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the ``len(texts) + 1`` offsets that delimit them."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` over consecutive segments of the given ``sizes``. Segments may be empty."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def chunk_slices(values: pa.Array, limit: int) -> Iterator[slice]:
    """Yield row slices whose ``value_lengths`` sum to at most ``limit``. An oversized row gets a slice of its own.

    Processing one chunk at a time bounds task memory regardless of Spark's batch size.
    """
    offsets = sizes_to_offsets(value_lengths(values))
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
