"""A streaming job that is stopped and restarted without loss or double counting.

The stream reads the stored readings range by range in arrival order and is
started anew for each range.  Its checkpoint tells which ranges are done.  Each
micro-batch writes the counts of its own rows to a folder of its own, so a
replayed batch overwrites itself, and the counts of all folders add up to those
of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.session import scratch_path
from clickpulse.sources.tables import read_table
from clickpulse.streaming.arrivals import StoredArrivals
from clickpulse.streaming.jobs import idempotent_batch_writer, sensor_counts_stream


def resumable_sensor_counts(spark: SparkSession, tables_dir: str, parts: int = 2) -> DataFrame:
    """Readings per sensor from a stream stopped and restarted ``parts - 1`` times."""
    base = scratch_path(spark, "resumable-sensor-counts")
    arrivals = StoredArrivals(read_table(spark, tables_dir, "readings").select("seq", "id"), parts)
    write = idempotent_batch_writer(f"{base}/counts")

    def start(stream: DataFrame) -> StreamingQuery:
        counted = stream.writeStream.foreachBatch(lambda batch, number: write(sensor_counts_stream(arrivals.rows(batch)), number))
        return counted.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()

    arrivals.run(start)
    counts = spark.read.schema("id string, cnt bigint").parquet(f"{base}/counts")
    return counts.groupBy("id").agg(F.sum("cnt").alias("cnt"))
