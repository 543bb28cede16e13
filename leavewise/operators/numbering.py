"""Number the rows of each group in order, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.storage import written


def numbered(df: DataFrame, within: Sequence[str], order: Sequence[str], out: str, size: str = "group_rows") -> DataFrame:
    """Add ``out``, the place (from 1) of each row within ``within`` by ``order``, and ``size``, the rows of its group.

    Rows are sorted into slices of ordinary partition size. Each slice numbers its own rows and adds
    the sizes of the group's earlier slices, so a group never has to fit in one task.
    ``order`` must tell the rows of a group apart.
    """
    group = F.struct(*within).alias("_group")
    df = written(df, "unordered")  # sorting into slices reads all rows twice, first for a sample
    rows = written(df.repartitionByRange(*within, *order).select("*", group, F.spark_partition_id().alias("_slice")), "ordered")
    sizes = rows.groupBy("_group", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")
    starts = sizes.select("_group", "_slice", start, F.sum("_rows").over(Window.partitionBy("_group")).alias(size))
    own = F.row_number().over(Window.partitionBy("_group", "_slice").orderBy(*order))
    return rows.join(starts, ["_group", "_slice"]).withColumn(out, F.col("_start") + own).drop("_group", "_slice", "_start")
