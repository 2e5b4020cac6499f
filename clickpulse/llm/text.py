"""Word patterns and small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words as runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_count(text: Column) -> Column:
    """Number of words; null counts as no text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that no letter changes its length or class."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def uniform(*keys: Column) -> Column:
    """A number strictly between 0 and 1 that depends on the keys alone.

    A retried task or a rerun draws the same number again, unlike ``rand``.
    """
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer copies an expression to wherever its column is used, also into
    functions that run per array element; a bound value stays outside them.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def marked_rows(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """All rows and columns of ``documents``, with ``_mark`` from ``marks`` where id and text agree.

    ``marks`` has ``doc_id, text_hash, mark``, at most one row per pair.  Null ids match null ids.
    """
    names = marks.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_own_id"), F.col("text_hash").alias("_own_hash"), F.col("mark").alias("_mark"))
    keyed = documents.withColumns({"_own_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "_own_hash": F.xxhash64("text")})
    return keyed.join(names, ["_own_id", "_own_hash"], "left").drop("_own_id", "_own_hash")
