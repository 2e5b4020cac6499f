"""Event-time windows over epoch-millisecond longs.

Windows are half-open ``[end - size, end)`` with ``end`` a multiple of
``slide`` (epoch aligned) and are labelled by their end, in epoch ms.

Lateness is expressed per row as a ``bound`` column: a ``(row, window)``
pair counts only when ``window_end > bound`` (a null bound counts every
pair).  The jobs derive the bound from the highest earlier event time, see
:func:`with_arrival_bound`.

Sliding counts do not explode every row into all of its windows: with a one
hour window sliding every five seconds a row belongs to 720 windows.  Each row
instead adds +1 at the first window end it counts in and -1 just after the
last; partial aggregation folds these deltas per key and end, a running sum
over each key's (few) change points gives the count between them, and only
the non-empty stretches are expanded to window ends.  Work grows with the
input and with the output, not with ``size / slide`` times the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.running import chunk_of
from clickpulse.session import materialize

#: A table of windows up to this many rows (a few numbers each) is broadcast; a larger one is joined by shuffle.
BROADCAST_WINDOWS = 500_000


def floor_to(t: Column, step: int) -> Column:
    """``t`` rounded down to a multiple of ``step`` (exact on longs)."""
    return t - F.pmod(t, F.lit(step))


def tumbling_end(t: Column, size: int) -> Column:
    """End of the tumbling window of ``size`` ms holding ``t``."""
    return floor_to(t, size) + F.lit(size)


def last_window_end(t: Column, size: int, slide: int) -> Column:
    """End of the last sliding window holding ``t``."""
    return floor_to(t, slide) + F.lit(size)


def first_counted_end(t: Column, slide: int, bound: Column | None) -> Column:
    """First window end holding ``t`` that is strictly after ``bound``."""
    first = floor_to(t, slide) + F.lit(slide)
    if bound is None:
        return first
    after_bound = floor_to(bound, slide) + F.lit(slide)
    return F.when(bound.isNull(), first).otherwise(F.greatest(first, after_bound))


def in_open_windows(df: DataFrame, t: str, size: int, keep: Column, order: str = "seq") -> DataFrame:
    """Rows where ``keep`` holds that reach their tumbling window while it is open, with ``window_end``.

    A window closes when the first row with a time at or after its end arrives,
    whether or not that row is kept.  The first arrival per window, a small
    grouped minimum, tells when each window closes, so rows are neither
    sorted nor shuffled.  Rows without a time are left out.
    """
    timed = df.where(F.col(t).isNotNull()).withColumn("window_end", tumbling_end(F.col(t), size))
    later = Window.orderBy(F.desc("window_end")).rowsBetween(Window.unboundedPreceding, -1)  # a row per window
    closes = materialize(timed.groupBy("window_end").agg(F.min(order).alias("__first"))
                              .select("window_end", F.min("__first").over(later).alias("__closes")))
    if closes.count() <= BROADCAST_WINDOWS:
        closes = F.broadcast(closes)
    return (timed.where(keep).join(closes, "window_end")
                 .where(F.col("__closes").isNull() | (F.col(order) <= F.col("__closes"))).drop("__closes"))


def with_arrival_bound(df: DataFrame, t: str, step: int, order: str = "seq", name: str = "bound") -> DataFrame:
    """Add ``name``: the highest ``t`` among rows earlier in ``order``, rounded down to a multiple of ``step``.

    Windows that slide by ``step`` end at multiples of it, so the rounded bound
    leaves the same windows open as the exact one.  It only rises when the first
    row of a later step arrives.  These few arrivals, grouped by stretches of
    ``order``, form a small table in which each row finds its bound, so rows are
    neither sorted nor shuffled.  The outermost hundredths of the arrivals do not
    decide how wide a stretch is, so a position far off the others does no harm.
    Rows without a position are left out.
    """
    df = df.where(F.col(order).isNotNull())
    firsts = df.where(F.col(t).isNotNull()).groupBy(floor_to(F.col(t), step).alias("floor")).agg(F.min(order).alias("at"))
    higher = Window.orderBy(F.desc("floor")).rowsBetween(Window.unboundedPreceding, -1)  # a row per step of time
    rises = materialize(firsts.withColumn("until", F.min("at").over(higher)).where("until IS NULL OR at < until"))
    count, ends = rises.agg(F.count(F.lit(1)), F.percentile("at", F.array(F.lit(0.01), F.lit(0.99)))).first()
    if not count:
        return df.withColumn(name, F.lit(None).cast("long"))
    low, high = map(int, ends)

    def stretch(position: Column) -> Column:
        inside = F.greatest(F.least(position, F.lit(high)), F.lit(low))
        return chunk_of(inside - F.lit(low), (high - low) // count + 1)

    table = (rises.select("at", "floor", F.explode(F.sequence(stretch(F.col("at")), stretch(F.coalesce("until", F.lit(high))))).alias("__stretch"))
                  .groupBy("__stretch").agg(F.collect_list(F.struct("at", "floor")).alias("__rises")))
    if count <= BROADCAST_WINDOWS:
        table = F.broadcast(table)
    earlier = F.filter("__rises", lambda rise: rise["at"] < F.col(order))
    return (df.withColumn("__stretch", stretch(F.col(order))).join(table, "__stretch")
              .withColumn(name, F.array_max(F.transform(earlier, lambda rise: rise["floor"])))
              .drop("__stretch", "__rises"))


def tumbling_counts(df: DataFrame, keys: Sequence[str], t: str, size: int,
                    bound: str | None = None, name: str = "cnt") -> DataFrame:
    """Rows per ``keys`` and tumbling window, pairs with ``end <= bound`` dropped."""
    end = tumbling_end(F.col(t), size)
    rows = df.select(*keys, end.alias("window_end"), *( [F.col(bound).alias("__b")] if bound else []))
    if bound:
        rows = rows.where(F.col("__b").isNull() | (F.col("window_end") > F.col("__b")))
    return rows.groupBy(*keys, "window_end").agg(F.count(F.lit(1)).alias(name))


def window_pairs(df: DataFrame, t: str, size: int, slide: int, bound: str | None = None) -> DataFrame:
    """Expand rows to their counted ``(row, window_end)`` pairs.

    For operators that need every pair (non-decomposable aggregates); the
    counting operators below avoid this expansion.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    tc = F.col(t)
    first = first_counted_end(tc, slide, F.col(bound) if bound else None)
    last = last_window_end(tc, size, slide)
    return (df.where(first <= last)
              .withColumn("window_end", F.explode(F.sequence(first, last, F.lit(slide).cast("long")))))


def sliding_counts(df: DataFrame, keys: Sequence[str], t: str, size: int, slide: int,
                   bound: str | None = None, name: str = "cnt") -> DataFrame:
    """Counted ``(row, window)`` pairs per ``keys`` and sliding window end.

    ``size`` must be a multiple of ``slide``.  Returns ``keys``,
    ``window_end`` and ``name`` for every window with at least one pair.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    if size == slide:
        return tumbling_counts(df, keys, t, size, bound, name)
    keys = list(keys)
    tc = F.col(t)
    first = first_counted_end(tc, slide, F.col(bound) if bound else None)
    after_last = last_window_end(tc, size, slide) + F.lit(slide)
    rows = df.select(*keys, first.alias("__a"), after_last.alias("__b")).where(F.col("__a") < F.col("__b"))
    # Each row: +1 from its first counted end, -1 from one slide after its last end.
    deltas = rows.select(*keys, F.explode(F.array(
        F.struct(F.col("__a").alias("point"), F.lit(1).alias("delta")),
        F.struct(F.col("__b").alias("point"), F.lit(-1).alias("delta")),
    )).alias("__d")).select(*keys, "__d.point", "__d.delta")
    changes = (deltas.groupBy(*keys, "point").agg(F.sum("delta").alias("delta"))
                     .where(F.col("delta") != 0))
    w = Window.partitionBy(*keys).orderBy("point")
    level = (changes
             .withColumn("level", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("next_point", F.lead("point", 1).over(w))
             .where(F.col("level") > 0))
    return (level
            .select(*keys, F.explode(F.sequence(F.col("point"), F.col("next_point") - F.lit(slide),
                                                F.lit(slide).cast("long"))).alias("window_end"),
                    F.col("level").cast("long").alias(name)))


def window_aggregate(df: DataFrame, keys: Sequence[str], t: str, size: int, slide: int,
                     aggs: Sequence[Column], finish: Sequence[Column] = (), bound: str | None = None) -> DataFrame:
    """Caller-supplied aggregates per ``keys`` and sliding window, then finishing columns.

    ``aggs`` are aggregate columns (for example ``F.sum("v").alias("s")``);
    ``finish`` are columns computed from them and from ``window_end``.  Rows
    are expanded to their counted windows, so keep ``size / slide`` small or
    prefer :func:`sliding_counts` for plain counts.
    """
    pairs = window_pairs(df, t, size, slide, bound)
    out = pairs.groupBy(*keys, "window_end").agg(*aggs)
    return out.select("*", *finish) if finish else out
