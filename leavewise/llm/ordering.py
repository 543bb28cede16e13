"""Places and digests of rows in order, for groups of any size.

A window over a group puts all of it into one task. :func:`running` cuts the ordered
rows into ranges instead, counts within each range, and carries totals over from range
to range. Only a group that crosses a border needs that, so what is carried has at most
one row for each range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.storage import written

RANGE = "range_no"


def running(rows: DataFrame, group: str, order: Sequence[str], totals: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, the number of earlier rows in the same ``group``, and totals over those rows.

    Each long column ``x`` of ``totals`` gives ``x_before``. Rows are ordered by ``order``, nulls
    first; rows equal in all of it may take any order among themselves. A null group is a group
    of its own. The result is written to the shared folder and read from there.
    """
    keys = [F.col(name).asc_nulls_first() for name in (group, *order)]
    added = ["position", *[f"{name}_before" for name in totals]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = None, np.zeros(len(added), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = pc.dictionary_encode(batch.column(group), null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            new = np.r_[last is None or not batch.column(group)[0].as_py() == last[0], codes[1:] != codes[:-1]]
            run = np.cumsum(new)
            ones = np.ones(batch.num_rows, np.int64)
            for k, values in enumerate([ones, *[batch.column(name).to_numpy(zero_copy_only=False) for name in totals]]):
                through = np.cumsum(values)
                # What was counted before each run starts; a run that goes on from the last batch has a debt.
                starts = np.r_[-carried[k], (through - values)[new]]
                before = through - values - starts[run]
                carried[k] = before[-1] + values[-1]
                batch = batch.append_column(added[k], pa.array(before, pa.int64()))
            last = (batch.column(group)[-1].as_py(),)
            yield batch

    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(RANGE, F.spark_partition_id())
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in ranged.schema] + [f"{name} bigint" for name in added])
    counted = written(ranged.mapInArrow(count, schema), "ordered")
    sizes = counted.groupBy(F.col(group).alias("of"), F.col(RANGE).alias("at")).agg(
        F.count(F.lit(1)).alias("add_position"), *[F.sum(name).alias(f"add_{name}_before") for name in totals]
    )
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    over = sizes.select("of", "at", *[F.sum(f"add_{name}").over(earlier).alias(f"add_{name}") for name in added])
    # One row at most for each range: only the group that it starts with can have begun earlier.
    over = F.broadcast(over.where("add_position is not null"))
    joined = counted.join(over, F.col(group).eqNullSafe(F.col("of")) & (F.col(RANGE) == F.col("at")), "left")
    whole = [(F.col(name) + F.coalesce(f"add_{name}", F.lit(0))).alias(name) for name in added]
    return joined.select(*rows.columns, *whole)


def run_digests(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], texts: Sequence[str], sums: Sequence[str] = (), between: str = ""
) -> DataFrame:
    """For each group, the SHA-256 of each of ``texts`` joined in order, and the totals of ``sums``.

    ``between`` stands between the texts of two rows. ``group`` columns are longs or strings. SHA-256
    reads its input from front to back, so one task streams a group, but it never holds one.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hashes, totals, done = None, [], [], []
        for batch in batches:
            keys = zip(*[batch.column(name).to_pylist() for name in group])
            added = zip(*[batch.column(name).to_pylist() for name in sums]) if sums else ((),) * batch.num_rows
            for row, (found, add) in enumerate(zip(keys, added)):
                if found != key:
                    if key is not None:
                        done.append((*key, *[h.hexdigest() for h in hashes], *totals))
                    key, hashes, totals = found, [hashlib.sha256() for _ in texts], [0] * len(sums)
                elif between:
                    for h in hashes:
                        h.update(between.encode())
                for h, name in zip(hashes, texts):
                    h.update(batch.column(name)[row].as_py().encode())
                totals = [a + b for a, b in zip(totals, add)]
            yield from packed(done)
            done = []
        if key is not None:
            yield from packed([(*key, *[h.hexdigest() for h in hashes], *totals)])

    def packed(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*done), kinds)], names)

    names = [*group, *texts, *sums]
    types = [rows.schema[name].dataType.simpleString() for name in group] + ["string"] * len(texts) + ["bigint"] * len(sums)
    kinds = [{"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}[name] for name in types]
    together = rows.select(*dict.fromkeys([*group, *order, *texts, *sums])).repartition(*group).sortWithinPartitions(*group, *order)
    return together.mapInArrow(digest, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, types)))
