"""Match events with earlier or later ones of the same key.

None of these pairs all events of a key: a shopper or bot with very many events
is reduced in many tasks before anything is joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.running import Agg, chunk_of, running, with_time_chunks

#: Rows of both logs in one chunk of :func:`with_latest_event`.
ROWS_PER_CHUNK = 1 << 20


def _known(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in each of ``columns``."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def with_latest_event(df: DataFrame, events: DataFrame, by: Sequence[str], t: str, values: Sequence[str],
                      order: str = "seq") -> DataFrame:
    """As-of join: add ``values`` of the latest event of the same key at or before each row's time.

    Both sides have ``by``, ``t`` and ``order``; of events at the same time the
    one with the largest ``order`` counts.  Rows without an earlier event get
    nulls.  Rows and events whose key or time is null are left out.

    Both logs are put in one order per key and cut into chunks of equal size;
    the latest event is a running maximum carried from chunk to chunk, so a busy
    key is split over many tasks.
    """
    by = list(by)
    event = F.struct(F.col(t).alias("t"), F.col(order).alias("o"), *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    rows = _known(df, [*by, t]).withColumn("__is_row", F.lit(1))
    both = rows.unionByName(_known(events, [*by, t]).select(*by, t, order, F.lit(0).alias("__is_row"), event.alias("__event")),
                            allowMissingColumns=True)
    chunked = with_time_chunks(both, by, t, ROWS_PER_CHUNK, name="__part", order=["__is_row", order])
    found = running(chunked, [t, "__is_row", order], [Agg("__latest", "max", "__event")], by=by, chunk=F.col("__part"))
    return found.where(F.col("__is_row") == 1).select(
        *df.columns, *[F.col(f"__latest.v{i}").alias(v) for i, v in enumerate(values)])


def without_follow_up(df: DataFrame, follow_ups: DataFrame, by: Sequence[str], t: str, within: int) -> DataFrame:
    """Rows that no follow-up of the same key meets from their time until ``within`` later, both included.

    Time is cut into stretches of ``within``.  A row's span then ends in the
    stretch after its own, so the last follow-up of the one and the first of the
    other decide: each key and stretch needs two numbers, however many follow-ups
    it holds.
    """
    by = list(by)
    stretch = chunk_of(t, within)
    ends = F.explode(F.array(F.struct(stretch.alias("s"), F.col(t).alias("last"), F.lit(None).cast("long").alias("first")),
                             F.struct((stretch - 1).alias("s"), F.lit(None).cast("long").alias("last"), F.col(t).alias("first"))))
    per_stretch = (_known(follow_ups, [*by, t]).select(*by, ends.alias("__e"))
                   .groupBy(*by, F.col("__e.s").alias("__stretch")).agg(F.max("__e.last").alias("__last"), F.min("__e.first").alias("__first")))
    met = (F.col("__last") >= F.col(t)) | (F.col("__first") <= F.col(t) + within)
    return (df.withColumn("__stretch", stretch).join(per_stretch, [*by, "__stretch"], "left")
              .where(~F.coalesce(met, F.lit(False))).select(*df.columns))


def stage_times(events: DataFrame, by: Sequence[str], t: str, stage: str, stages: Sequence[str]) -> DataFrame:
    """When each key reached ``stages`` in their order: columns ``by``, ``reached_0``, ``reached_1``, ...

    The first stage is reached by its first event, each later one by its first
    event at or after the stage before; a stage that is not reached is null.  Keys
    without the first stage are left out, null keys count as keys.
    """
    by = list(by)
    reached = events.where(F.col(stage) == stages[0]).groupBy(*by).agg(F.min(t).alias("reached_0"))
    for i, name in enumerate(stages[1:], 1):
        before = [f"reached_{k}" for k in range(i)]
        later = events.where(F.col(stage) == name).select(*[F.col(c).alias(f"__{c}") for c in by], F.col(t).alias("__t"))
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]
        matched = reached.join(later, reduce(lambda a, b: a & b, [*same, F.col("__t") >= F.col(before[-1])]), "left")
        reached = matched.groupBy(*by).agg(*[F.min(c).alias(c) for c in before], F.min("__t").alias(f"reached_{i}"))
    return reached
