"""Sessions: events of a key that follow each other closely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.running import Agg, with_time_chunks

_MERGES = {"sum": (F.sum, F.sum), "count": (F.count, F.sum), "min": (F.min, F.min), "max": (F.max, F.max)}


def sessions(df: DataFrame, by: Sequence[str], t: str, gap: int, aggs: Sequence[Agg], order: str = "seq",
             target_rows: int = 1 << 20) -> DataFrame:
    """One row per session: ``by``, ``first_t``, ``last_t`` and ``aggs`` (``sum``, ``count``, ``min`` or ``max``).

    An event more than ``gap`` after the one before it starts a new session.
    Rows have a key and a time.  Sessions are found inside chunks of equal size
    first and reduced to one row each; these are then joined across the edges of
    chunks, a second pass over sessions, not rows.
    """
    by = list(by)
    rows = with_time_chunks(df, by, t, target_rows, name="__c", order=order)
    inside = Window.partitionBy(*by, "__c").orderBy(t, order)
    starts = F.coalesce(F.col(t) - F.lag(t).over(inside) > gap, F.lit(True)).cast("int")
    local = (rows.withColumn("__new", starts)
                 .withColumn("__s", F.sum("__new").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy(*by, "__c", "__s")
                 .agg(F.min(t).alias("first_t"), F.max(t).alias("last_t"), *[_MERGES[a.kind][0](a.col()).alias(a.name) for a in aggs]))
    across = Window.partitionBy(*by).orderBy("__c", "__s")
    starts = F.coalesce(F.col("first_t") - F.lag("last_t").over(across) > gap, F.lit(True)).cast("int")
    return (local.withColumn("__new", starts)
                 .withColumn("__s", F.sum("__new").over(across.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy(*by, "__s")
                 .agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), *[_MERGES[a.kind][1](a.name).alias(a.name) for a in aggs])
                 .drop("__s"))
