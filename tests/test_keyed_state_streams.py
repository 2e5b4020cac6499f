"""Keyed-state stream operators equal the batch jobs when arrivals come in order."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import sensors
from clickpulse.sources.tables import READINGS
from clickpulse.streaming import keyed_state
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def arrivals(spark, data_root):
    """The smallest readings table as files that arrive in seq order."""
    from clickpulse.session import scratch_path

    folder = os.path.join(data_root, "sf0.001")
    src = scratch_path(spark, "arrivals")
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    bounds = readings.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // 4 + 1
    for k in range(4):
        lo = bounds[0] + k * step
        readings.where((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.05)
    return folder, src


def _run(spark, stream_df, scratch):
    out = f"{scratch}/out"
    query = (stream_df.writeStream.outputMode("append").format("parquet").option("path", out)
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


@pytest.mark.parametrize("step,job", [
    (keyed_state.RUNNING_COUNT, sensors.running_count),
    (keyed_state.ROLLING_MAX_BY, sensors.rolling_max_by),
    (keyed_state.JUMP_ALERT, sensors.jump_alert),
    (keyed_state.SLIDING_COUNT_WINDOW, sensors.sliding_count_window),
    (keyed_state.COUNT_AVERAGE_CHANGELOG, sensors.group_stats_changelog),
], ids=["running_count", "rolling_max_by", "jump_alert", "sliding_count_window", "changelog"])
def test_keyed_stream_equals_batch(spark, arrivals, scratch, step, job):
    folder, src = arrivals
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    stream = stream.where(F.col("id").isNotNull())
    got = _run(spark, keyed_state.run_keyed(stream, step), scratch)
    expected = job(spark, folder)
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_timer_followups_fire_once_per_time(spark, arrivals, scratch):
    folder, src = arrivals
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    got = _run(spark, keyed_state.timer_followups_stream(stream), scratch).collect()
    keys = [(r["id"], r["fire_ts"]) for r in got]
    assert len(keys) == len(set(keys)) and keys
    expected = {(r["id"], r["fire_ts"]) for r in sensors.keyed_timer_followups(spark, folder).collect()}
    assert set(keys) <= expected
    assert all(r["id_length"] == len(r["id"]) for r in got)


def test_rising_alerts_stream_with_end_of_input_flush(spark, scratch, monkeypatch):
    import random

    rng = random.Random(9)
    rows, ts = [], 1_000_000
    for seq in range(400):
        ts += rng.choice([1_000, 3_000, 6_000])
        rows.append((seq, rng.choice(["s1", "s2"]), ts, rng.choice([36.0, 36.5, 37.0, 37.5, 38.0])))
    df = spark.createDataFrame(rows, READINGS)
    src = f"{scratch}/src"
    for k in range(4):
        df.where((F.col("seq") >= 100 * k) & (F.col("seq") < 100 * (k + 1))).coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.05)
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    fired = _run(spark, keyed_state.rising_alert_stream(stream), scratch)
    flushed = keyed_state.pending_rising_alerts(spark, f"{scratch}/ckpt")
    got = fired.unionByName(flushed)
    monkeypatch.setattr(sensors, "readings", lambda spark_, _dir: df)
    expected = sensors.rising_alert(spark, "unused")
    assert_same_rows(got.collect(), expected.collect())


def test_pending_timers_complete_the_followups(spark, scratch):
    rows = [(i, "s" + str(i % 3), 1_000_000 + 400 * i, 36.0) for i in range(60)]
    df = spark.createDataFrame(rows, READINGS)
    src = f"{scratch}/src"
    df.coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(READINGS).parquet(src)
    fired = _run(spark, keyed_state.timer_followups_stream(stream), scratch)
    pending = keyed_state.pending_timer_followups(spark, f"{scratch}/ckpt")
    got = fired.unionByName(pending).collect()
    assert_same_rows(got, [(f"s{i % 3}", 1_000_010 + 400 * i, 2) for i in range(60)])


def test_keyed_state_profile_stream_equals_batch(spark, arrivals, scratch):
    from clickpulse.streaming.jobs import idempotent_batch_writer, latest_per_key

    folder, src = arrivals
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    out = f"{scratch}/out"
    (keyed_state.keyed_state_profile_stream(stream).writeStream.outputMode("update")
         .option("checkpointLocation", f"{scratch}/ckpt").foreachBatch(idempotent_batch_writer(out))
         .trigger(availableNow=True).start().awaitTermination())
    got = latest_per_key(spark, out, "id").select("id", "cnt", "recent_temperatures", "last_by_tag")
    expected = sensors.keyed_state_profile(spark, folder).select("id", "cnt", "recent_temperatures", "last_by_tag")
    norm = [(r[0], r[1], r[2], r[3] or {}) for r in expected.collect()]
    assert_same_rows(got.collect(), norm)


def test_top_two_stream_ends_at_batch_ranking(spark, arrivals, scratch):
    folder, src = arrivals
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    got = _run(spark, keyed_state.run_keyed(stream.where(F.col("id").isNotNull()), keyed_state.TOP_TWO), scratch)
    # Each micro-batch re-emits a sensor's ranking; ranked values only rise, so the last is the largest.
    final = {}
    for r in got.collect():
        key = (r["id"], r["rank"])
        final[key] = max(final.get(key, r["temperature"]), r["temperature"])
    expected = {(r["id"], r["rank"]): r["temperature"] for r in sensors.table_agg_top2(spark, folder).collect()}
    assert final == expected
