"""User-defined functions callable by name from SQL.

Where the function can be written in SQL it is registered as a SQL function
(``CREATE TEMPORARY FUNCTION ... RETURN``), which Spark inlines into the plan
as native expressions: no Python runs per row.  The aggregate is a pandas
function that merges partial ``(sum, count)`` accumulators, so it only ever
sees a bounded number of rows per group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: SQL body of Java's String.hashCode() times a factor, over UTF-16 code units, as a signed int.
JAVA_HASH_TIMES_SQL = """
CAST(pmod(aggregate(
       transform(regexp_extract_all(hex(encode(s, 'UTF-16BE')), '(.{4})', 1), q -> CAST(conv(q, 16, 10) AS BIGINT)),
       CAST(0 AS BIGINT), (acc, u) -> pmod(acc * 31 + u, 4294967296)) * factor + 2147483648, 4294967296) - 2147483648 AS INT)
"""


def register_hash_function(spark: SparkSession, name: str = "string_hash_times") -> str:
    """Register ``name(s STRING, factor INT) -> INT`` (Java string hash times ``factor``)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor BIGINT) RETURNS INT "
              f"RETURN {JAVA_HASH_TIMES_SQL}")
    return name


def register_split_function(spark: SparkSession, name: str = "split_prefix", width: int = 2) -> str:
    """Register the table function ``name(s)``: ``(prefix, suffix)`` of ``s`` at ``width`` characters.

    It has no filter of its own, so Spark turns a lateral call into a projection.
    Callers leave out null input in their own ``WHERE``.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
              f"RETURNS TABLE (prefix STRING, suffix STRING) "
              f"RETURN SELECT substring(s, 1, {width}), substring(s, {width + 1})")
    return name


@F.pandas_udf(T.DoubleType())
def _average_of_accumulators(sums: pd.Series, counts: pd.Series) -> float | None:
    total = counts.sum()
    return float(sums.sum() / total) if total else None


def register_average_aggregate(spark: SparkSession, name: str = "average_of_accumulators") -> str:
    """Register the aggregate ``name(acc_sum, acc_count)``: merge accumulators, then divide.

    Callers build the accumulators with native partial aggregates
    (``sum``/``count`` per key and salt); the function merges them.
    """
    spark.udf.register(name, _average_of_accumulators)
    return name


def register_scalar(spark: SparkSession, name: str, fn, return_type) -> str:
    """Register a user's vectorised scalar function (``pd.Series -> pd.Series``) by name for SQL."""
    spark.udf.register(name, F.pandas_udf(fn, return_type))
    return name


def register_table_function(spark: SparkSession, name: str, cls) -> str:
    """Register a user's Python table function class (``eval`` yielding rows) by name for SQL."""
    spark.udtf.register(name, cls)
    return name
