"""Data distribution: repartitioning and a per-task load report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows that one task gets to sort or to make distinct.
ROWS_PER_TASK = 1 << 21


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal about ``rows`` rows by ``keys`` over enough tasks that a longer table means more tasks, not larger ones."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)), *keys)


def repartition_by(df: DataFrame, how: str, partitions: int, key: str | None = None) -> DataFrame:
    """Redistribute rows: ``random`` (round robin), ``hash`` by ``key``, or ``global`` to one task."""
    if how == "random":
        return df.repartition(partitions)
    if how == "hash":
        return df.repartition(partitions, key)
    if how == "global":
        return df.repartition(1)
    raise ValueError(f"unknown distribution {how!r}")


def rows_per_task(df: DataFrame) -> DataFrame:
    """Rows in each task of ``df`` as it is partitioned now (one row per task)."""
    return df.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("rows"))
