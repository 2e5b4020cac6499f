"""Hot-items and hot-pages rankings on a stream with the exact per-row lateness rule.

Each micro-batch (through ``foreachBatch``):

1. takes the highest event time of all earlier batches from a small state
   table and combines it with the running maximum inside the batch, so every
   row gets the exact bound of the batch job;
2. counts the batch's counted (row, window) pairs per item and window and adds
   them to the counts of the windows still open, read from the previous
   batch's state folder;
3. ranks the windows whose end the highest time has now reached -- no later
   row can count in them -- and writes the still-open windows as this batch's
   state.

State holds only open windows (about an hour of items), plus one row with the
highest time.  A replayed batch reads the same earlier state and overwrites
its own, so output is idempotent.  When the input ends, :func:`flush_open_windows`
ranks what is still open, as end-of-input timers would.  Arrivals must reach
the stream in arrival order across micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.ranking import top_n
from clickpulse.operators.windows import sliding_counts
from clickpulse.streaming.lateness import with_exact_prior_max
from clickpulse.streaming.state_folders import latest_before, write_state

HOUR = 3_600_000
FIVE_MINUTES = 300_000


def rank_windows(counts: DataFrame, n: int = 5, key: str = "item_id") -> DataFrame:
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col(key).asc()], n)
    return ranked.select(key, "window_end", "cnt", "row_num")


def exact_ranking_stream(stream: DataFrame, prepare: Callable[[DataFrame], DataFrame], key: str, size: int,
                         slide: int, allowance: int, sink: Callable[[DataFrame, int], None], checkpoint: str,
                         state: str, n: int, available_now: bool = True):
    """Top ``n`` keys per sliding window on a stream, with the exact per-row lateness rule.

    ``prepare(batch)`` returns ``seq``, ``key``, event time ``t`` (ms) and
    ``counted``: every row with a time feeds the highest time ``M``, and
    counted rows count in the windows ending after ``M - allowance``.  A window
    is final once ``M - allowance`` reaches its end.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_max = latest_before(spark, f"{state}/max", batch_id)
        carried = prev_max.first()["m"] if prev_max is not None else None
        prepared = prepare(batch).persist()  # read and parsed once per batch
        rows = with_exact_prior_max(prepared, "t", carried, name="m")
        rows = rows.withColumn("bound", F.col("m") - F.lit(allowance))
        new_counts = sliding_counts(rows.where("counted"), [key], "t", size, slide, bound="bound")
        open_before = latest_before(spark, f"{state}/open", batch_id)
        if open_before is not None:
            new_counts = new_counts.unionByName(open_before)
        counts = new_counts.select(key, "window_end", F.col("cnt").cast("long").alias("cnt")) \
                           .groupBy(key, "window_end").agg(F.sum("cnt").cast("long").alias("cnt"))
        top = prepared.agg(F.max("t").alias("m")).first()["m"]
        m = max(x for x in (carried, top) if x is not None) if (carried is not None or top is not None) else None
        counts = counts.persist()  # ranked, kept open and written: computed once per batch
        try:
            closed = F.lit(m).isNotNull() & (F.col("window_end") <= F.lit(m) - F.lit(allowance))
            sink(rank_windows(counts.where(closed), n, key), batch_id)
            write_state(counts.where(~closed), f"{state}/open", batch_id)
        finally:
            counts.unpersist()
            prepared.unpersist()
        write_state(spark.createDataFrame([(m,)], "m long"), f"{state}/max", batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def behavior_rows(log: DataFrame) -> DataFrame:
    """What the ranking needs of the behaviour log."""
    return log.select("seq", "item_id", (F.col("ts") * F.lit(1000)).alias("t"),
                      (F.col("ts").isNotNull() & (F.col("behavior") == F.lit("pv"))).alias("counted"))


def exact_hot_items_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, state: str,
                           n: int = 5, available_now: bool = True, rows: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Start the exact streaming hot-items job; ``sink(rankings, batch_id)`` gets each batch's final windows.

    ``rows(batch)`` gives the log rows of a micro-batch where the stream does not carry them itself.
    """
    return exact_ranking_stream(stream, lambda batch: behavior_rows(rows(batch)), "item_id", HOUR, FIVE_MINUTES, 0, sink, checkpoint, state, n,
                                available_now)


def page_rows(lines: DataFrame) -> DataFrame:
    """What the ranking needs of the access log."""
    from clickpulse.sources.access_log import is_page_request, parse_access_log

    requests, _ = parse_access_log(lines)
    return requests.select("seq", "url", F.col("ts").alias("t"),
                           is_page_request(F.col("method"), F.col("url")).alias("counted"))


def exact_hot_pages_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, state: str,
                           n: int = 3, delay_ms: int = 1_000, lateness_ms: int = 60_000, available_now: bool = True,
                           rows: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Start the exact streaming hot-pages job (one-second delay, one-minute lateness); ``rows`` as for hot items."""
    return exact_ranking_stream(stream, lambda batch: page_rows(rows(batch)), "url", 30 * 60_000, 60_000, delay_ms + lateness_ms, sink,
                                checkpoint, state, n, available_now)


def flush_open_windows(spark: SparkSession, state: str, n: int = 5, key: str = "item_id",
                       key_type: str = "long") -> DataFrame:
    """Rankings of the windows still open when the input ended."""
    open_now = latest_before(spark, f"{state}/open", 1 << 62)
    if open_now is None:
        return spark.createDataFrame([], f"{key} {key_type}, window_end long, cnt long, row_num int")
    return rank_windows(open_now, n, key)
