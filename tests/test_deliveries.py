"""Deliveries started from the command line, with made-up clients that write down what arrives."""

from __future__ import annotations

import json
import os

import pytest

from clickpulse import cli
from clickpulse.plans import connectors, deliveries, sensors
from tests.compare import assert_same_rows


@pytest.fixture()
def deliver(spark, data_root, tmp_path, monkeypatch):
    """Run a delivery whose client appends to a file; returns the table folder and the lines written."""
    folder, log = os.path.join(data_root, "sf0.001"), tmp_path / "arrived"
    log.touch()
    module = f"clients_of_{tmp_path.name}"
    (tmp_path / f"{module}.py").write_text(
        "import json\n\n\nclass Client:\n"
        "    def hset(self, name, mapping):\n        self.note(json.dumps([name, mapping]) + '\\n')\n\n"
        "    def bulk(self, body):\n        self.note(body)\n\n"
        f"    def note(self, text):\n        with open({str(log)!r}, 'a') as lines:\n            lines.write(text)\n")
    monkeypatch.syspath_prepend(str(tmp_path))
    spark.addArtifacts(str(tmp_path / f"{module}.py"), pyfile=True)

    def run(job, target):
        assert cli.main([job, folder, target, "--client", f"{module}:Client"], spark=spark) == 0
        return folder, [json.loads(line) for line in log.read_text().splitlines()]
    return run


def test_temperatures_reach_the_hash(spark, deliver):
    folder, calls = deliver("write_temperature_hash", "temperatures")
    assert {name for name, _ in calls} == {"temperatures"}
    fields = {field: value for _, mapping in calls for field, value in mapping.items()}
    assert fields == {r["id"]: str(r["temperature"]) for r in sensors.latest_temperature_hash(spark, folder).collect()}


def test_readings_are_appended_to_the_index(spark, deliver):
    folder, lines = deliver("index_readings", "sensor")
    assert all(meta == {"index": {"_index": "sensor"}} for meta in lines[0::2])
    expected = [json.loads(r["doc"]) for r in connectors.sensor_index_documents(spark, folder).collect()]
    assert sorted(lines[1::2], key=str) == sorted(expected, key=str)


def test_sensor_documents_replace_those_of_their_id(spark, deliver):
    folder, lines = deliver("upsert_sensor_documents", "latest")
    (last,) = connectors.sensor_upsert_documents(spark, folder).collect()
    assert lines == [{"index": {"_index": "latest", "_id": last["doc_id"]}}, {"id": last["doc_id"], "temperature": last["temperature"]}]


def test_temperatures_are_merged_into_their_table(spark, data_root, monkeypatch):
    calls = []
    monkeypatch.setattr(deliveries, "jdbc_upsert", lambda _, rows, *where, **types: calls.append((rows.collect(), where)))
    folder = os.path.join(data_root, "sf0.001")
    assert cli.main(["upsert_temperatures", folder, "jdbc:shop"], spark=spark) == 0
    ((rows, where),) = calls
    assert where == ("jdbc:shop", "sensor_temperature", "sensor_id", "temperature")
    assert_same_rows(rows, sensors.latest_temperature_hash(spark, folder).collect())


def test_every_reading_is_published_as_text(spark, data_root, monkeypatch):
    sent = []
    monkeypatch.setattr(deliveries, "publish_kafka", lambda rows, *where: sent.append((rows.collect(), where)))
    folder = os.path.join(data_root, "sf0.001")
    assert cli.main(["publish_reading_texts", folder, "queue:9092"], spark=spark) == 0
    ((rows, where),) = sent
    assert where == ("queue:9092", "sensor-text")
    assert_same_rows(rows, connectors.sensor_text_messages(spark, folder).select("value").collect())
