"""Structured Streaming forms of the jobs.

Streams carry the same columns as the tables.  Event-time operators use
``withWatermark``; Spark advances the watermark once per micro-batch, so a
stream's late set depends on how arrivals fall into batches, while the batch
jobs in :mod:`clickpulse.plans` apply the per-row rule exactly.  On in-order
input the two agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.ranking import top_n


def page_view_events(log: DataFrame) -> DataFrame:
    """``pv`` rows of a behaviour-log stream with ``event_time`` and a zero-delay watermark."""
    rows = log.where(F.col("ts").isNotNull() & (F.col("behavior") == F.lit("pv")))
    rows = rows.withColumn("event_time", F.timestamp_seconds("ts"))
    return rows.withWatermark("event_time", "0 seconds")


def item_window_counts_stream(log: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Final views per item and sliding window, emitted once when the watermark passes."""
    views = page_view_events(log)
    counts = views.groupBy(F.window("event_time", size, slide).alias("w"), "item_id").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select("item_id", F.unix_millis(F.col("w.end")).alias("window_end"), "cnt")


def rank_final_windows(counts: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` items of windows whose final counts arrived in this micro-batch.

    In append mode all counts of a window are emitted together, so ranking
    each micro-batch gives one final ranking per window.
    """
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("item_id", "window_end", "cnt", "row_num")


def hot_items_stream(log: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, n: int = 5,
                     available_now: bool = True):
    """Start the streaming hot-items job; ``sink(batch_df, batch_id)`` receives each batch's rankings."""
    counts = item_window_counts_stream(log)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sink(rank_final_windows(batch, n), batch_id)

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sensor_counts_stream(readings: DataFrame) -> DataFrame:
    """Running rows per sensor (null ids ignored), for ``update`` output mode."""
    return readings.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


def group_count_avg_stream(readings: DataFrame) -> DataFrame:
    """Rows and mean temperature per sensor, kept up to date in ``update`` mode."""
    return (readings.where(F.col("id").isNotNull()).groupBy("id")
                    .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")))


def idempotent_batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch to ``path/batch_id=N``.

    A micro-batch replayed after a failure overwrites its own folder, so the
    output never holds a batch twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_per_key(spark, path: str, key: str) -> DataFrame:
    """The last value written per key by :func:`idempotent_batch_writer` in update mode."""
    written = spark.read.parquet(path)
    value_cols = [c for c in written.columns if c not in (key, "batch_id")]
    latest = written.groupBy(key).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select(key, "v.*")


def page_views_stream(log: DataFrame) -> DataFrame:
    """Page views per one-hour tumbling window with a zero-delay watermark (append mode)."""
    views = page_view_events(log)
    counts = views.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.lit("pv").alias("label"), F.unix_millis(F.col("w.end")).alias("window_end"), "cnt")


def window_counts_with_lateness_stream(readings: DataFrame, delay_ms: int = 1_000,
                                       lateness_ms: int = 500) -> DataFrame:
    """Per-sensor 5 s window counts that late rows keep updating (``update`` mode).

    Spark keeps a window's state until the watermark passes its end plus the
    threshold, so the threshold is the out-of-order delay plus the allowed
    lateness; every late row within it re-emits its window's count.
    """
    events = (readings.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
                      .withColumn("event_time", F.timestamp_millis("ts"))
                      .withWatermark("event_time", f"{delay_ms + lateness_ms} milliseconds"))
    counts = events.groupBy("id", F.window("event_time", "5 seconds").alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select("id", F.unix_millis(F.col("w.end")).alias("window_end"), "cnt")


def tumbling_stats_stream(readings: DataFrame, view: str = "readings_events") -> DataFrame:
    """Per-sensor 5 s window count and mean, in SQL over a view with event time and a 5 s watermark."""
    events = (readings.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
                      .withColumn("event_time", F.timestamp_millis(F.col("ts") - F.pmod(F.col("ts"), F.lit(1000))))
                      .withWatermark("event_time", "5 seconds"))
    events.createOrReplaceTempView(view)
    return readings.sparkSession.sql(f"""
        SELECT id, unix_millis(window.end) AS window_end, count(*) AS cnt, avg(temperature) AS avg_temp
        FROM {view} GROUP BY id, window(event_time, '5 seconds')
    """)


def kafka_sensor_ingest(spark, bootstrap_servers: str, topic: str = "sensor") -> tuple[DataFrame, DataFrame]:
    """Typed readings and rejected messages from a live topic, subscribed from the earliest offset."""
    from clickpulse.sources.messages import decode_sensor_messages, kafka_source

    return decode_sensor_messages(kafka_source(spark, bootstrap_servers, topic, streaming=True), topic)


def kafka_sensor_relay(spark, bootstrap_servers: str, checkpoint: str, sensor: str = "1009",
                       source_topic: str = "sensor", target_topic: str = "sensor-relay"):
    """Forward one sensor's readings as JSON to a separate topic (never the one it reads)."""
    from clickpulse.functions.jsonio import to_json_object
    from clickpulse.sinks.messaging import publish_kafka

    if source_topic == target_topic:
        raise ValueError("the relay must publish to a topic other than the one it reads")
    accepted, _ = kafka_sensor_ingest(spark, bootstrap_servers, source_topic)
    payload = accepted.where(F.col("id") == F.lit(sensor)).select(
        F.col("id").alias("key"), to_json_object("id", "temperature").alias("value"))
    return publish_kafka(payload, bootstrap_servers, target_topic, checkpoint)


def page_request_events(lines: DataFrame, delay_ms: int = 1_000, lateness_ms: int = 60_000) -> DataFrame:
    """Page requests parsed from an access-log stream, watermarked by delay plus lateness."""
    from clickpulse.sources.access_log import is_page_request, parse_access_log

    requests, _ = parse_access_log(lines)
    pages = requests.where(is_page_request(F.col("method"), F.col("url")))
    return (pages.withColumn("event_time", F.timestamp_millis("ts"))
                 .withWatermark("event_time", f"{delay_ms + lateness_ms} milliseconds"))


def hot_pages_stream(lines: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, n: int = 3,
                     available_now: bool = True):
    """Start the streaming hot-pages job: final URL counts per sliding window, ranked per window."""
    pages = page_request_events(lines)
    counts = (pages.groupBy(F.window("event_time", "30 minutes", "1 minute").alias("w"), "url")
                   .agg(F.count(F.lit(1)).alias("cnt"))
                   .select("url", F.unix_millis(F.col("w.end")).alias("window_end"), "cnt"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n(batch, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
        sink(ranked.select("url", "window_end", "cnt", "row_num"), batch_id)

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def too_late_page_requests(delay_ms: int = 1_000, lateness_ms: int = 60_000, size_ms: int = 1_800_000,
                           slide_ms: int = 60_000):
    """A transform for :func:`clickpulse.streaming.lateness.lateness_stream` keeping requests too late for all windows.

    Feed it parsed requests (``m`` is the highest earlier valid time).
    """
    from clickpulse.operators.windows import last_window_end
    from clickpulse.sources.access_log import is_page_request

    def transform(requests: DataFrame) -> DataFrame:
        pages = requests.where(is_page_request(F.col("method"), F.col("url")))
        late = last_window_end(F.col("ts"), size_ms, slide_ms) + F.lit(delay_ms + lateness_ms) <= F.col("m")
        return pages.where(F.col("m").isNotNull() & late).select("seq", "ip", "user_id", "ts", "method", "url")
    return transform


def processing_time_window_stream(readings: DataFrame, size: str = "10 seconds", slide: str | None = None) -> DataFrame:
    """Count and temperature sum per sensor in windows of processing time (``update`` mode).

    Each row is stamped with the clock when its micro-batch runs; ``slide``
    gives sliding windows (for example ``"1 hour"`` every ``"5 minutes"``).
    Processing-time windows have no late rows.
    """
    rows = readings.where(F.col("id").isNotNull()).withColumn("proc_time", F.current_timestamp())
    window = F.window("proc_time", size, slide) if slide else F.window("proc_time", size)
    out = rows.groupBy("id", window.alias("w")).agg(F.count(F.lit(1)).alias("cnt"),
                                                    F.sum("temperature").alias("temperature_sum"))
    return out.select("id", F.unix_millis(F.col("w.end")).alias("window_end"), "cnt", "temperature_sum")


def session_window_stream(readings: DataFrame, gap: str = "1 minute", delay: str = "1 second") -> DataFrame:
    """Per-sensor activity sessions on a stream, closed when the watermark passes them (``append`` mode).

    Spark's session window spans ``[first ts, last ts + gap)``; rows exactly
    one gap apart share a session.
    """
    events = (readings.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
                      .withColumn("event_time", F.timestamp_millis("ts"))
                      .withWatermark("event_time", delay))
    sessions = events.groupBy("id", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
    return sessions.select("id", F.unix_millis(F.col("s.start")).alias("session_start"),
                           F.unix_millis(F.col("s.end")).alias("session_end"), "cnt", "avg_temp")


def unique_visitors_stream(log: DataFrame, size: str = "1 hour") -> DataFrame:
    """Distinct visitors per tumbling window on a stream, as two chained aggregations (``append`` mode).

    Streams have no distinct count; the first aggregation keeps one row per
    (window, user) and emits it when the window closes, the second counts
    those rows per window.  Neither holds a window's user set in one row.
    """
    views = page_view_events(log)
    pairs = views.groupBy(F.window("event_time", size).alias("w"), "user_id").agg(F.count(F.lit(1)).alias("views"))
    visitors = pairs.groupBy("w").agg(F.count(F.lit(1)).alias("visitors"))
    return visitors.select(F.lit("uv").alias("label"), F.unix_millis(F.col("w.end")).alias("window_end"), "visitors")
