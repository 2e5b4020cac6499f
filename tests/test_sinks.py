"""Sinks: file round trips, pipelined hash writes, bulk indexing and a JDBC upsert."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from clickpulse.plans import connectors, marketing, sensors
from clickpulse.sinks import files, jdbc, messaging


def test_csv_sink_appends(spark, data_root, scratch):
    rows = sensors.export_sensor_csv(spark, os.path.join(data_root, "sf0.01"))
    files.append_csv(rows, scratch)
    files.append_csv(rows, scratch)
    back = spark.read.schema("id string, temperature double").csv(scratch)
    assert back.count() == 2 * rows.count()
    assert back.where(F.col("id") != "1009").count() == 0


def test_json_lines_round_trip(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    marketing.export_marketing_json_lines(spark, folder, scratch)
    lines = [r[0] for r in spark.read.text(scratch).collect()]
    events = {r["seq"]: r for r in spark.read.parquet(f"{folder}/marketing_events.parquet").collect()}
    assert len(lines) == len(events)
    parsed = [json.loads(line) for line in lines]
    assert all(None not in p.values() for p in parsed)
    by_user = {(p.get("user_id"), p.get("ts"), p.get("behavior"), p.get("channel")) for p in parsed}
    assert by_user == {(e["user_id"], e["ts"], e["behavior"], e["channel"]) for e in events.values()}


class FakeHash:
    """Stands in for a key-value client; records pipelined HSET calls in a shared file."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def bulk(self, body):
        with open(self.path, "a") as f:
            f.write(body)


def test_hash_sink_writes_latest_values(spark, data_root, tmp_path):
    latest = sensors.latest_temperature_hash(spark, os.path.join(data_root, "sf0.01"))
    log = str(tmp_path / "hash.log")
    messaging.write_hash_fields(latest, lambda: FakeHash(log), "sensor_temperature", batch_size=7)
    fields = {}
    for line in open(log):
        call = json.loads(line)
        assert call["name"] == "sensor_temperature"
        fields.update(call["mapping"])
    assert fields == {r["id"]: str(r["temperature"]) for r in latest.collect()}


def test_index_sink_appends_without_ids(spark, data_root, tmp_path):
    docs = connectors.sensor_index_documents(spark, os.path.join(data_root, "sf0.001"))
    log = str(tmp_path / "bulk.log")
    messaging.index_documents(docs, lambda: FakeHash(log), "sensor")
    lines = open(log).read().splitlines()
    metas, bodies = lines[0::2], lines[1::2]
    assert len(bodies) == docs.count()
    assert all(json.loads(m) == {"index": {"_index": "sensor"}} for m in metas)


def test_jdbc_upsert_is_idempotent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    # An in-memory Derby database inside this process stands in for the JDBC target.
    url = "jdbc:derby:memory:clickpulse_upsert;create=true"
    target = spark.read.parquet(f"{folder}/sensor_temperature.parquet")
    target.write.mode("overwrite").option("createTableColumnTypes", "sensor_id VARCHAR(64)").jdbc(
        url, "SENSOR_TEMPERATURE")
    latest = sensors.latest_temperature(spark.read.parquet(f"{folder}/readings.parquet")).select(
        F.col("id").alias("sensor_id"), "temperature")
    expected = sorted(tuple(r) for r in sensors.sensor_temperature_upsert(spark, folder).collect())
    for _ in range(2):
        jdbc.jdbc_upsert(spark, latest, url, "SENSOR_TEMPERATURE", "sensor_id", "temperature",
                         column_types="sensor_id VARCHAR(64)")
        got = sorted(tuple(r) for r in spark.read.jdbc(url, "SENSOR_TEMPERATURE").collect())
        assert got == expected


def test_split_outputs_written_in_one_pass(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    tagged = sensors.split_stream(spark, folder)
    sensors.write_split_outputs(tagged, scratch)
    high = spark.read.parquet(f"{scratch}/tag=high")
    low = spark.read.parquet(f"{scratch}/tag=low")
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    assert high.count() == readings.where("temperature > 37").count()
    assert low.count() == readings.count() - high.count()
    assert high.where("NOT (temperature > 37)").count() == 0
    assert low.where("temperature > 37").count() == 0
