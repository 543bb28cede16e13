"""Keep a result under a name for the rest of the session, replacing any earlier one.

When the session has a checkpoint directory (``spark.checkpoint.dir``), the result
is written there as Parquet, so later reports read just the columns they need, even if
executors are lost. An earlier result stays until the new one is complete. Without a directory it is persisted in memory
and on disk, and lost blocks are recomputed from the lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from leavewise.operators.storage import written


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """True when the session names a checkpoint directory."""
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def drop_result(spark: SparkSession, name: str) -> None:
    """Drop the kept result ``name``; no error if there is none."""
    if spark.catalog.tableExists(name):
        try:
            spark.catalog.uncacheTable(name)
        finally:
            spark.catalog.dropTempView(name)


def keep_result(df: DataFrame, name: str, durable: bool | None = None) -> DataFrame:
    """Materialize ``df`` once, register it as temp view ``name`` and return the kept rows.

    ``durable`` chooses Parquet in the shared folder (True) or a persisted cache (False);
    by default Parquet is used when the session has a checkpoint directory.
    An earlier result under ``name`` is replaced once the new one is complete.
    """
    spark = df.sparkSession
    if durable is None:
        durable = has_checkpoint_dir(spark)
    if durable:
        kept = written(df, name)
    else:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
    drop_result(spark, name)
    kept.createOrReplaceTempView(name)
    return spark.table(name)
