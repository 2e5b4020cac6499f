"""File and literal sources: text lines, typed headerless CSV, literal rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return (spark.readStream if streaming else spark.read).text(path)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """Literal rows with a declared schema (for small lookup tables and examples)."""
    return spark.createDataFrame(list(rows), schema)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str, streaming: bool = False) -> DataFrame:
    """A headerless CSV table with a declared schema; malformed rows fail the read."""
    reader = (spark.readStream if streaming else spark.read).schema(schema).option("header", "false")
    return reader.option("mode", "FAILFAST").csv(path)
