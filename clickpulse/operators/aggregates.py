"""Grouped aggregates: salted two-phase counts and per-key statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salt_of(column: str, salts: int):
    """A deterministic salt in ``[0, salts)`` from ``column``'s 64-bit hash."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(salts))


def salted_count(df: DataFrame, keys: Sequence[str], salt_source: str, salts: int = 16,
                 name: str = "cnt") -> DataFrame:
    """Count rows per ``keys`` in two phases through ``salts`` sub-keys.

    Phase one counts per ``(keys, salt)``, so a hot key is spread over
    ``salts`` shuffle partitions; phase two sums the partial counts per key.
    The salt comes from a column of the row, never from a random draw, so a
    recomputed task produces the same partial counts.
    """
    keys = list(keys)
    partial = (df.withColumn("__salt", salt_of(salt_source, salts))
                 .groupBy(*keys, "__salt").agg(F.count(F.lit(1)).alias("__n")))
    return partial.groupBy(*keys).agg(F.sum("__n").cast("long").alias(name))


def count_and_average(df: DataFrame, keys: Sequence[str], value: str,
                      count_name: str = "cnt", avg_name: str = "avg_temp") -> DataFrame:
    """Rows per key (nulls in ``value`` included) and the mean of non-null values."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(avg_name))
