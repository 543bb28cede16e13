"""Fixed-size counts of hashed values, summed over all rows of a table.

Each task counts into ``SIZE`` buckets and sends them in slices; slices are summed in
two steps, so no task ever adds up the slices of all others. What reaches the driver,
and what is broadcast from there, has the same size for any input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 1 << 20
SLICES = 64
SCHEMA = "slice int, part int, counts binary"


def buckets(values: np.ndarray) -> np.ndarray:
    """The bucket of each unsigned 64-bit hash."""
    return (values >> np.uint64(64 - SIZE.bit_length() + 1)).astype(np.int64)


def slices(counts: np.ndarray) -> tuple[list[int], list[int], list[bytes]]:
    """One task's counts as rows of SCHEMA; slices that are all zero are left out."""
    rows = counts.astype("<u4").reshape(SLICES, -1)
    full = np.flatnonzero(rows.any(axis=1)).tolist()
    return full, [TaskContext.get().partitionId()] * len(full), [rows[k].tobytes() for k in full]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, first = np.zeros(SIZE // SLICES, "<u4"), None
    for batch in batches:
        first = first or batch.slice(0, 1)
        for row in batch.column("counts"):
            total += np.frombuffer(row.as_buffer(), "<u4")
    yield pa.RecordBatch.from_arrays([first.column("slice"), first.column("part"), pa.array([total.tobytes()], pa.binary())], ["slice", "part", "counts"])


def total_counts(sliced: DataFrame) -> np.ndarray:
    """The sum over all tasks, as one array on the driver."""
    some = sliced.select("slice", (F.col("part") % 64).alias("part"), "counts")
    some = some.groupBy("slice", "part").applyInArrow(_summed, SCHEMA)
    rows = some.groupBy("slice").applyInArrow(_summed, SCHEMA).collect()
    total = np.zeros((SLICES, SIZE // SLICES), np.int64)
    for row in rows:
        total[row["slice"]] = np.frombuffer(row["counts"], "<u4")
    return total.reshape(-1)
