"""Routing: unions of branches and ordering inside partitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame


def union_all(*frames: DataFrame, allow_missing: bool = False) -> DataFrame:
    """``UNION ALL`` by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def sort_within_partitions(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort each partition by ``order`` without a global order (no shuffle)."""
    return df.sortWithinPartitions(*order)
