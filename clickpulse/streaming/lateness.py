"""Exact per-row lateness on a stream, micro-batch by micro-batch.

Spark's watermark moves once per micro-batch.  To apply the library's
per-row rule -- a row is late against the highest event time of every row
that arrived before it -- each micro-batch is processed with
``foreachBatch``: the highest time of earlier batches is read from a small
state table (one row per batch), combined with the running maximum inside
the batch, and the batch's own maximum is written back under its batch id.
A replayed batch reads the same earlier state and overwrites its own rows,
so the output is idempotent.  Arrivals must reach the stream in arrival
order across micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.running import prior_max
from clickpulse.operators.windows import tumbling_end
from clickpulse.streaming.state_folders import latest_before, write_state


def _carried_max(spark, state_path: str, batch_id: int):
    state = latest_before(spark, state_path, batch_id)
    return state.first()["m"] if state is not None else None


def with_exact_prior_max(batch: DataFrame, value: str, carried, name: str = "m") -> DataFrame:
    """``name``: the highest ``value`` among earlier rows of this batch and of all earlier batches."""
    inside = prior_max(batch, value, name="__inside")
    prev = F.lit(carried).cast("long")
    return inside.withColumn(name, F.greatest(F.col("__inside"), prev)).drop("__inside")


def lateness_stream(stream: DataFrame, value: str, transform: Callable[[DataFrame], DataFrame],
                    sink: Callable[[DataFrame, int], None], checkpoint: str, state_path: str,
                    available_now: bool = True):
    """Run ``transform`` on each micro-batch with the exact prior maximum column ``m``."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = _carried_max(spark, state_path, batch_id)
        sink(transform(with_exact_prior_max(batch, value, carried)), batch_id)
        top = batch.agg(F.max(value).alias("m")).first()["m"]
        m = max(x for x in (carried, top) if x is not None) if (carried is not None or top is not None) else None
        write_state(spark.createDataFrame([(m,)], "m long"), state_path, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def reading_tags(delay_ms: int = 1_000, lateness_ms: int = 500, size_ms: int = 5_000):
    """A transform tagging readings ``on_time``/``late``/``dropped`` for tumbling windows."""
    def transform(rows: DataFrame) -> DataFrame:
        end = tumbling_end(F.col("ts"), size_ms)
        m = F.col("m")
        tag = (F.when(m.isNotNull() & (end + F.lit(delay_ms + lateness_ms) <= m), F.lit("dropped"))
                .when(m.isNotNull() & (end + F.lit(delay_ms) <= m), F.lit("late"))
                .otherwise(F.lit("on_time")))
        return rows.select("seq", "id", "ts", tag.alias("tag"))
    return transform


def split_by_tag_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Write tagged rows per batch into ``tag=...`` folders; ``tag=dropped`` is the side output."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("tag").parquet(f"{path}/batch_id={batch_id}")
    return write
