"""Top-N per window and printable ranking reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
          name: str = "row_num") -> DataFrame:
    """Keep the first ``n`` rows of each ``partition`` group by ``order``.

    ``row_number`` with a ``<= n`` filter is planned by Spark as a group
    limit: each task keeps only its local top ``n`` per group before the
    shuffle, so a window holding many keys ships ``n`` rows per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def utc_text(epoch_ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch-millisecond value, in UTC.

    Built from the day number and the second of the day, so the text does not
    depend on the session time zone.
    """
    seconds = F.floor(epoch_ms / F.lit(1000)).cast("long")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / F.lit(86400)).cast("int"))
    second_of_day = F.pmod(seconds, F.lit(86400))
    return F.format_string("%s %02d:%02d:%02d", day.cast("string"), (second_of_day / 3600).cast("int"),
                           F.pmod((second_of_day / 60).cast("int"), F.lit(60)), F.pmod(second_of_day, F.lit(60)))


def ranking_report(ranked: DataFrame, key: str, label: str, window_col: str = "window_end",
                   rank_col: str = "row_num", count_col: str = "cnt") -> DataFrame:
    """One text block per window: ``window end: ...`` then ``NO r: label = key count = n``.

    Every line ends in a line feed.  ``ranked`` holds at most N rows per
    window, so the per-window list is bounded by the ranking size.
    """
    line = F.format_string(f"NO %d: {label} = %s count = %d\n", F.col(rank_col), F.col(key).cast("string"),
                           F.col(count_col))
    grouped = ranked.groupBy(window_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("__lines"))
    header = F.concat(F.lit("window end: "), utc_text(F.col(window_col)), F.lit("\n"))
    return grouped.select(window_col, F.concat(header, F.array_join(F.col("__lines.l"), "")).alias("report"))
