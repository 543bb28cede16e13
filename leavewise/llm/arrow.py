"""Small helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: Bytes of text worked on at once. A longer text forms a chunk of its own. Arrays of hashes and places take
#: over a hundred bytes for each of them, beside a full heap.
CHUNK_BYTES = 1 << 18


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column as 64-bit-offset strings, null read as empty."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def small_batches(spark: SparkSession) -> None:
    """Send long texts to Python in batches of 8 MB instead of Spark's 64 MB, unless the session has its own limit.

    Each task holds several copies of a batch outside the heap, so large ones cost an executor most of its spare memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) == "67108864b":
        spark.conf.set(setting, "8m")


def hand_back() -> None:
    """Return freed memory to the system, where the C library can do so."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def chunks(batch: pa.RecordBatch, name: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts together hold about ``limit`` bytes.

    Python workers live on between stages, so memory that a batch no longer needs is handed back after it.
    """
    ends = np.cumsum(pc.binary_length(text_column(batch, name)).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    hand_back()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and where each row starts (one entry more than rows)."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An array column whose rows hold the next ``lengths`` entries of ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def shipped_file(spark: SparkSession, path: str) -> Callable[[], str]:
    """Send a small file of the driver to every executor; the result gives its local path inside a task."""
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    return lambda: SparkFiles.get(name)
