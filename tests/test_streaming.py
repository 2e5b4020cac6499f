"""Streaming forms equal the batch jobs on in-order input, and survive restarts."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from clickpulse.plans import resumable, sensors
from clickpulse.sources.tables import READINGS, USER_BEHAVIOR
from clickpulse.streaming import jobs
from tests.compare import assert_same_rows


def test_hot_items_stream_equals_batch_on_ordered_arrivals(spark, scratch):
    # A small in-order log made up for the test, written as several files.
    base = 1_709_510_400
    rows = [(i, 100 + i % 7, [1, 2, 2, 3, 3, 3][i % 6], 1, "pv", base + 37 * i) for i in range(400)]
    log = spark.createDataFrame(rows, USER_BEHAVIOR)
    src = f"{scratch}/src"
    for k in range(4):  # one file per arrival range, written in arrival order
        log.where((F.col("seq") >= 100 * k) & (F.col("seq") < 100 * (k + 1))).coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.05)
    # A far-future row closes every window (the stream has no end of input).
    spark.createDataFrame([(10_000, 1, 1, 1, "pv", base + 10 * 86_400)], USER_BEHAVIOR).write.mode("append").parquet(src)
    out = f"{scratch}/out"
    stream = spark.readStream.schema(USER_BEHAVIOR).option("maxFilesPerTrigger", 1).parquet(src)
    query = jobs.hot_items_stream(stream, jobs.idempotent_batch_writer(out), f"{scratch}/ckpt")
    query.awaitTermination()
    got = spark.read.parquet(out).select("item_id", "window_end", "cnt", "row_num")
    batch = log.where(F.col("seq") < 10_000)
    counts = batch.groupBy("item_id", F.window(F.timestamp_seconds("ts"), "1 hour", "5 minutes").alias("w")).count()
    expected = jobs.rank_final_windows(counts.select("item_id", F.unix_millis("w.end").alias("window_end"),
                                                     F.col("count").alias("cnt")))
    assert_same_rows(got.collect(), expected.collect())


def test_group_count_avg_stream_updates(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    src = f"{scratch}/src"
    spark.read.parquet(f"{folder}/readings.parquet").repartitionByRange(3, "seq").write.parquet(src)
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    out = f"{scratch}/out"
    query = (jobs.group_count_avg_stream(stream).writeStream.outputMode("update")
             .option("checkpointLocation", f"{scratch}/ckpt").foreachBatch(jobs.idempotent_batch_writer(out))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = jobs.latest_per_key(spark, out, "id").select("id", "cnt", "avg_temp")
    assert_same_rows(got.collect(), sensors.group_count_avg(spark, folder).collect())


def test_resumable_counts_survive_restarts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    expected = [(r["id"], r["cnt"]) for r in sensors.group_count_avg(spark, folder).collect()]
    got = resumable.resumable_sensor_counts(spark, folder, parts=3).collect()
    assert_same_rows(got, expected)


def _ordered_files(spark, df, path, parts=4):
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for k in range(parts):
        lo = bounds[0] + k * step
        df.where((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)


def test_page_views_stream_counts_in_order_log(spark, scratch):
    # An in-order log made up for the test, closed by a far-future row.
    base = 1_709_510_400
    rows = [(i, 1, i % 5, 1, "pv" if i % 3 else "cart", base + 29 * i) for i in range(500)]
    rows.append((10_000, 1, 1, 1, "pv", base + 86_400 * 3))
    log = spark.createDataFrame(rows, USER_BEHAVIOR)
    src = f"{scratch}/src"
    _ordered_files(spark, log, src)
    stream = spark.readStream.schema(USER_BEHAVIOR).option("maxFilesPerTrigger", 1).parquet(src)
    out = f"{scratch}/out"
    (jobs.page_views_stream(stream).writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start().awaitTermination())
    got = spark.read.parquet(out).collect()
    expected = {}
    for _, _, _, _, b, ts in rows[:-1]:
        if b == "pv":
            end = (ts * 1000 // 3_600_000 + 1) * 3_600_000
            expected[end] = expected.get(end, 0) + 1
    assert_same_rows(got, [("pv", e, c) for e, c in expected.items()])


def test_tumbling_stats_stream_sql(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    src = f"{scratch}/src"
    _ordered_files(spark, readings, src)
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    out = f"{scratch}/out"
    (jobs.tumbling_stats_stream(stream).writeStream.outputMode("update")
         .option("checkpointLocation", f"{scratch}/ckpt").foreachBatch(jobs.idempotent_batch_writer(out))
         .trigger(availableNow=True).start().awaitTermination())
    got = spark.read.parquet(out)
    assert got.count() > 0
    batch = {(r["id"], r["window_end"]): r["cnt"] for r in sensors.tumbling_stats(spark, folder).collect()}
    # The stream's watermark trails the highest time seen by up to a micro-batch, so it drops a
    # subset of the rows the per-row rule drops: every batch window appears with at least its count.
    stream_counts = {(r["id"], r["window_end"]): r["cnt"]
                     for r in got.groupBy("id", "window_end").agg(F.max("cnt").alias("cnt")).collect()}
    assert all(stream_counts.get(k, 0) >= c for k, c in batch.items())


def test_hot_pages_stream_and_late_side_output(spark, data_root, scratch):
    from clickpulse.plans import pages
    from clickpulse.sources.access_log import parse_access_log
    from clickpulse.sources.tables import ACCESS_LOG
    from clickpulse.streaming import lateness

    folder = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{folder}/access_log.parquet")
    src = f"{scratch}/src"
    _ordered_files(spark, lines, src, parts=6)

    # Late side output: exact per-row rule across micro-batches equals the batch job.
    stream = spark.readStream.schema(ACCESS_LOG).option("maxFilesPerTrigger", 1).parquet(src)
    requests, _ = parse_access_log(stream)
    late_out = f"{scratch}/late"
    lateness.lateness_stream(requests, "ts", jobs.too_late_page_requests(), jobs.idempotent_batch_writer(late_out),
                             f"{scratch}/ckpt-late", f"{scratch}/state").awaitTermination()
    assert_same_rows(spark.read.parquet(late_out).drop("batch_id").collect(),
                     pages.hot_pages_late_rows(spark, folder).collect())

    # Rankings: each window ranked once, over counts the watermark kept.
    stream = spark.readStream.schema(ACCESS_LOG).option("maxFilesPerTrigger", 1).parquet(src)
    out = f"{scratch}/rank"
    jobs.hot_pages_stream(stream, jobs.idempotent_batch_writer(out), f"{scratch}/ckpt-rank").awaitTermination()
    ranked = spark.read.parquet(out)
    assert ranked.count() > 0
    assert ranked.groupBy("window_end", "row_num").count().where("count > 1").count() == 0
    # The stream's watermark trails the per-row rule, so it keeps at least the batch job's pairs.
    final = {(r["window_end"], r["url"]): r["cnt"] for r in pages.page_window_counts(spark, folder).collect()}
    streamed = {(r["window_end"], r["url"]): r["cnt"] for r in ranked.collect()}
    assert all(c >= final.get(k, 0) for k, c in streamed.items())


def test_window_counts_stream_keeps_late_updates(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    src = f"{scratch}/src"
    _ordered_files(spark, readings, src, parts=5)
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    out = f"{scratch}/out"
    (jobs.window_counts_with_lateness_stream(stream).writeStream.outputMode("update")
         .option("checkpointLocation", f"{scratch}/ckpt").foreachBatch(jobs.idempotent_batch_writer(out))
         .trigger(availableNow=True).start().awaitTermination())
    streamed = {(r["id"], r["window_end"]): r["cnt"]
                for r in spark.read.parquet(out).groupBy("id", "window_end").agg(F.max("cnt").alias("cnt")).collect()}
    batch = {(r["id"], r["window_end"]): r["cnt"] for r in sensors.window_counts_with_lateness(spark, folder).collect()}
    # The micro-batch watermark trails the per-row rule, so the stream keeps every row the batch job keeps.
    assert all(streamed.get(k, 0) >= c for k, c in batch.items())
    assert sum(streamed.values()) <= readings.where("id IS NOT NULL AND ts IS NOT NULL").count()


def test_processing_time_window_stream_counts_every_row(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    src = f"{scratch}/src"
    _ordered_files(spark, readings, src, parts=2)
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    out = f"{scratch}/out"
    (jobs.processing_time_window_stream(stream).writeStream.outputMode("update")
         .option("checkpointLocation", f"{scratch}/ckpt").foreachBatch(jobs.idempotent_batch_writer(out))
         .trigger(availableNow=True).start().awaitTermination())
    written = spark.read.parquet(out)
    final = written.groupBy("id", "window_end").agg(F.max("cnt").alias("cnt"))
    assert final.agg(F.sum("cnt")).first()[0] == readings.where("id IS NOT NULL").count()


def test_session_window_stream_on_ordered_rows(spark, scratch, monkeypatch):
    # In-order rows made up for the test, closed by a far-future row of another sensor.
    rows, ts = [], 1_000_000
    for seq in range(300):
        ts += [1_000, 20_000, 60_000, 61_000, 90_000][seq % 5]
        rows.append((seq, "s" + str(seq % 2), ts, 36.0 + seq % 3))
    rows.append((1_000, "closer", ts + 10_000_000, 36.0))
    df = spark.createDataFrame(rows, READINGS)
    src = f"{scratch}/src"
    _ordered_files(spark, df, src, parts=3)
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    out = f"{scratch}/out"
    (jobs.session_window_stream(stream).writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start().awaitTermination())
    got = spark.read.parquet(out).where("id <> 'closer'")
    monkeypatch.setattr(sensors, "readings", lambda spark_, _dir: df.where("id <> 'closer'"))
    assert_same_rows(got.collect(), sensors.session_window(spark, "unused").collect())


def test_unique_visitors_stream_chains_aggregations(spark, scratch):
    # An in-order log made up for the test, closed by a far-future row.
    base = 1_709_510_400
    rows = [(i, 100 + (i * 7) % 23, 1, 1, "pv" if i % 4 else "buy", base + 41 * i) for i in range(600)]
    rows.append((10_000, 1, 1, 1, "pv", base + 86_400 * 5))
    log = spark.createDataFrame(rows, USER_BEHAVIOR)
    src = f"{scratch}/src"
    _ordered_files(spark, log, src)
    stream = spark.readStream.schema(USER_BEHAVIOR).option("maxFilesPerTrigger", 1).parquet(src)
    out = f"{scratch}/out"
    (jobs.unique_visitors_stream(stream).writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start().awaitTermination())
    users = {}
    for _, user, _, _, b, ts in rows[:-1]:
        if b == "pv":
            users.setdefault((ts * 1000 // 3_600_000 + 1) * 3_600_000, set()).add(user)
    assert_same_rows(spark.read.parquet(out).collect(), [("uv", e, len(u)) for e, u in users.items()])


def test_exact_hot_items_stream_equals_batch(spark, data_root, scratch):
    from clickpulse.plans import behavior
    from clickpulse.streaming import hot_items_exact

    folder = os.path.join(data_root, "sf0.01")
    log = spark.read.parquet(f"{folder}/user_behavior.parquet")
    src = f"{scratch}/src"
    _ordered_files(spark, log, src, parts=6)
    stream = spark.readStream.schema(USER_BEHAVIOR).option("maxFilesPerTrigger", 1).parquet(src)
    out, state = f"{scratch}/out", f"{scratch}/state"
    hot_items_exact.exact_hot_items_stream(stream, jobs.idempotent_batch_writer(out), f"{scratch}/ckpt",
                                           state).awaitTermination()
    emitted = spark.read.parquet(out).drop("batch_id").unionByName(hot_items_exact.flush_open_windows(spark, state))
    assert_same_rows(emitted.collect(), behavior.hot_items(spark, folder).collect())
    # One final ranking per window: no window is ranked by two batches.
    assert spark.read.parquet(out).groupBy("window_end").agg(F.countDistinct("batch_id").alias("b")) \
                .where("b > 1").count() == 0


def test_stored_tables_arrive_in_ranges_and_go_on_after_a_stop(spark, scratch):
    from clickpulse.streaming.arrivals import StoredArrivals

    table = spark.createDataFrame([(seq, seq % 7) for seq in range(100, 400, 3)] + [(None, 1)], "seq long, v long")
    seen = []

    def start(arrivals):
        return lambda stream: (stream.writeStream.option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True)
                               .foreachBatch(lambda batch, _: seen.append([r["seq"] for r in arrivals.rows(batch).collect()])).start())

    first = StoredArrivals(table, 4)
    first.parts = 1  # stop after one range
    first.run(start(first))
    rest = StoredArrivals(table, 4)
    rest.parts = 3
    rest.run(start(rest))
    assert [sorted(part) for part in seen] == [list(range(a, min(a + 75, 400), 3)) for a in (100, 175, 250, 325)]
    empty = StoredArrivals(table.limit(0), 2)
    assert empty.rows(spark.createDataFrame([(0,)], "value long")).count() == 0
