"""Running aggregates along arrival order, computed in two levels.

Many jobs need, for every row, an aggregate over the rows that arrived
before it: the highest event time seen so far (the watermark), a running
count per sensor, the previous reading of a sensor, and so on.  A plain
``Window.partitionBy(key).orderBy(seq)`` puts a whole key -- or, with no key,
the whole table -- into one task, which does not survive a hot key or a
global order at scale.

Here the order is cut into chunks.  Level one reduces each ``(key, chunk)``
to one summary row and takes a prefix over the chunks of a key (a table with
one row per chunk, small next to the data).  Level two runs the window inside
each ``(key, chunk)`` and adds the carried-in prefix.  When the order column
is unique, a chunk of width ``w`` holds at most ``w`` rows, so no task grows
with the data or with a key's share of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import materialize

#: Width of an order chunk, in units of the order column.  With unique
#: arrival positions a chunk holds at most this many rows.
DEFAULT_CHUNK_WIDTH = 1 << 22

_KINDS = ("sum", "count", "max", "min", "last")


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` of ``column`` written to ``name``.

    ``kind`` is ``sum``, ``count`` (non-null values), ``max``, ``min`` or
    ``last`` (the value of the latest row in order, nulls included).
    ``inclusive`` overrides the call's choice of counting the current row.
    """

    name: str
    kind: str
    column: str | Column
    inclusive: bool | None = None

    def col(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column


def chunk_of(order_col: str | Column, width: int) -> Column:
    """Chunk index of an integral order column (exact for any long)."""
    c = F.col(order_col) if isinstance(order_col, str) else order_col
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")


def with_time_chunks(df: DataFrame, by: Sequence[str], t: str, target_rows: int = 1 << 20,
                     name: str = "__time_chunk", order: str | Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Add ``name``: chunks of about ``target_rows`` rows along ``by``, ``t`` and ``order``.

    Event time is not unique: a time width bounds nothing, and one busy second
    of one key may hold any number of rows.  Spark therefore cuts the rows by
    sampled ranges of all these columns.  With a unique ``order`` (one column or
    several) any stretch can be cut, without one rows of equal time stay together.  A chunk
    may hold several keys; within a key its number never falls along ``t`` and
    ``order``.  ``rows`` is the number of rows or an upper bound, if known.

    The ranges may come out differently in another run, so the result is
    written once and read from there.
    """
    rows = df.count() if rows is None else rows
    cut = df.repartitionByRange(max(1, -(-rows // target_rows)), *by, t, *([order] if isinstance(order, str) else order))
    return materialize(cut.withColumn(name, F.spark_partition_id().cast("long")))


def running(df: DataFrame, order: str | Sequence[str], aggs: Sequence[Agg], by: Sequence[str] = (),
            inclusive: bool = True, chunk_width: int = DEFAULT_CHUNK_WIDTH,
            chunk: Column | None = None) -> DataFrame:
    """Add running aggregates over rows of the same ``by`` key in ``order``.

    ``order`` is one column or a list of columns that together are unique
    within a key.  Chunks come from ``chunk`` -- any expression that does not
    decrease along ``order`` -- or else from the first order column cut into
    ``chunk_width`` wide ranges.  With ``inclusive`` the current row counts,
    otherwise only earlier rows do (the first row of a key then gets null, or
    0 for ``count``).  Rows with a null ``by`` key are not kept.
    """
    for a in aggs:
        if a.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {a.kind!r}")
    order = [order] if isinstance(order, str) else list(order)
    by = list(by)
    ck = "__chunk"
    tmp = {a.name: f"__v_{i}" for i, a in enumerate(aggs)}
    base = df.withColumn(ck, chunk if chunk is not None else chunk_of(order[0], chunk_width))
    for a in aggs:
        base = base.withColumn(tmp[a.name], a.col())
    order_key = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])

    # Level one: one summary row per (key, chunk), then a prefix over chunks.
    summary_exprs = []
    for a in aggs:
        v = F.col(tmp[a.name])
        s = f"__s_{a.name}"
        if a.kind == "sum":
            summary_exprs.append(F.sum(v).alias(s))
        elif a.kind == "count":
            summary_exprs.append(F.count(v).alias(s))
        elif a.kind == "max":
            summary_exprs.append(F.max(v).alias(s))
        elif a.kind == "min":
            summary_exprs.append(F.min(v).alias(s))
        else:
            summary_exprs.append(F.max_by(v, order_key).alias(s))
    summary = base.groupBy(*by, ck).agg(*summary_exprs)
    wc = Window.partitionBy(*by).orderBy(ck) if by else Window.orderBy(ck)
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for a in aggs:
        s = F.col(f"__s_{a.name}")
        p = f"__p_{a.name}"
        if a.kind in ("sum", "count"):
            carried.append(F.sum(s).over(before).alias(p))
        elif a.kind == "max":
            carried.append(F.max(s).over(before).alias(p))
        elif a.kind == "min":
            carried.append(F.min(s).over(before).alias(p))
        else:
            carried.append(F.lag(s, 1).over(wc).alias(p))
    prefix = summary.select(*by, ck, *carried)

    # Level two: the window inside each chunk first, then add what was carried
    # in.  Joining after the window lets a shuffle join reuse the window's
    # partitioning and sort on (key, chunk); a small prefix is broadcast.
    wl = Window.partitionBy(*by, ck).orderBy(*order)
    local = base
    for a in aggs:
        inc = inclusive if a.inclusive is None else a.inclusive
        frame = wl.rowsBetween(Window.unboundedPreceding, 0 if inc else -1)
        v = F.col(tmp[a.name])
        name = f"__l_{a.name}"
        if a.kind == "sum":
            local = local.withColumn(name, F.sum(v).over(frame))
        elif a.kind == "count":
            local = local.withColumn(name, F.count(v).over(frame))
        elif a.kind == "max":
            local = local.withColumn(name, F.max(v).over(frame))
        elif a.kind == "min":
            local = local.withColumn(name, F.min(v).over(frame))
        elif inc:
            local = local.withColumn(name, v)
        else:
            local = (local.withColumn(f"__first_{a.name}", F.row_number().over(wl) == 1)
                          .withColumn(name, F.lag(v, 1).over(wl)))
    out = local.join(prefix, on=[*by, ck], how="inner")
    for a in aggs:
        inc = inclusive if a.inclusive is None else a.inclusive
        loc = F.col(f"__l_{a.name}")
        p = F.col(f"__p_{a.name}")
        if a.kind == "sum":
            value = F.when(loc.isNull(), p).when(p.isNull(), loc).otherwise(loc + p)
        elif a.kind == "count":
            value = loc + F.coalesce(p, F.lit(0))
        elif a.kind == "max":
            value = F.greatest(loc, p)
        elif a.kind == "min":
            value = F.least(loc, p)
        elif inc:
            value = loc
        else:
            value = F.when(F.col(f"__first_{a.name}"), p).otherwise(loc)
        out = out.withColumn(a.name, value)
    drop = [ck, *tmp.values(), *(f"__p_{a.name}" for a in aggs), *(f"__l_{a.name}" for a in aggs),
            *(f"__first_{a.name}" for a in aggs if a.kind == "last")]
    return out.drop(*drop)


def prior_max(df: DataFrame, value: str | Column, order: str = "seq", name: str = "prior_max",
              chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``name``: the highest ``value`` among rows earlier in ``order``.

    This is the per-row watermark base used for lateness: null for the first
    row and for rows that only follow rows without a value.
    """
    return running(df, order, [Agg(name, "max", value)], inclusive=False, chunk_width=chunk_width)


def preceding_frame(df: DataFrame, by: Sequence[str], order: Sequence[str], k: int,
                    aggs: Callable[[Window], Sequence[Column]], chunk: Column) -> DataFrame:
    """Aggregate each row with the ``k`` rows before it, without a task per key.

    ``aggs(frame)`` returns the aggregate columns (aliased) over a window
    frame of this row and up to ``k`` before it in ``order`` within ``by``.
    Rows are cut into chunks by ``chunk`` (not decreasing along ``order``).
    The ``k`` rows before a chunk lie within the ``k`` non-empty chunks before
    it, so each chunk carries in the last ``k`` rows of those -- at most
    ``k * k`` small rows -- and the frame is evaluated inside the chunk.
    """
    by, order = list(by), list(order)
    ck, carry = "__chunk", "__carry"
    base = df.withColumn(ck, chunk).withColumn(carry, F.lit(False))
    cols = [c for c in base.columns if c not in (ck, carry)]
    desc = Window.partitionBy(*by, ck).orderBy(*[F.col(c).desc() for c in order])
    tails = (base.withColumn("__r", F.row_number().over(desc)).where(F.col("__r") <= k)
                 .groupBy(*by, ck).agg(F.collect_list(F.struct(*cols)).alias("__tail")))
    wc = Window.partitionBy(*by).orderBy(ck).rowsBetween(-k, -1)
    sort_key = [F.col(c) for c in order]
    carried = (tails.withColumn("__prev", F.flatten(F.collect_list("__tail").over(wc)))
                    .select(*by, ck, F.explode("__prev").alias("__row"))
                    .select(ck, "__row.*"))
    # Keep only the k latest carried rows per chunk.
    latest = Window.partitionBy(*by, ck).orderBy(*[c.desc() for c in sort_key])
    carried = (carried.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") <= k)
                      .drop("__r").withColumn(carry, F.lit(True)))
    rows = base.unionByName(carried.select(*base.columns))
    frame = Window.partitionBy(*by, ck).orderBy(*order).rowsBetween(-k, 0)
    return (rows.select(*cols, carry, *aggs(frame)).where(~F.col(carry)).drop(carry))
