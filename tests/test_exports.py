"""Exports write what their jobs return, read back from the files."""

from __future__ import annotations

import os

import pytest

from clickpulse import cli
from clickpulse.operators.partitioning import repartition_by, rows_per_task
from clickpulse.plans import connectors, marketing, pages, sensors
from tests.compare import assert_same_rows


@pytest.fixture()
def export(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")

    def run(name):
        assert cli.main([name, folder, scratch], spark=spark) == 0
        return folder, scratch
    return run


def test_sensor_csv_is_appended_without_header(spark, export):
    export("append_sensor_csv")
    folder, out = export("append_sensor_csv")
    once = sensors.export_sensor_csv(spark, folder)
    assert_same_rows(spark.read.schema(once.schema).csv(out).collect(), once.union(once).collect())


def test_high_and_low_readings_have_their_own_folders(spark, export):
    folder, out = export("write_high_low")
    for tag in ("high", "low"):
        expected = sensors.split_stream(spark, folder).where(f"tag = '{tag}'").drop("tag").collect()
        assert expected
        assert_same_rows(spark.read.parquet(f"{out}/tag={tag}").collect(), expected)


def test_dropped_readings(spark, export):
    folder, out = export("write_dropped_readings")
    expected = sensors.late_reading_tags(spark, folder).where("tag = 'dropped'").collect()
    assert expected
    assert_same_rows(spark.read.parquet(out).collect(), expected)


@pytest.mark.parametrize("name, good, valid, rejected", [
    ("write_sensor_lines", "readings", connectors.ingest_sensor_lines, connectors.sensor_lines_quarantine),
    ("write_access_log", "requests", pages.parse_access_log, pages.access_log_quarantine)])
def test_parsed_and_quarantined_lines(spark, export, name, good, valid, rejected):
    folder, out = export(name)
    assert_same_rows(spark.read.parquet(f"{out}/{good}").collect(), valid(spark, folder).collect())
    assert_same_rows(spark.read.parquet(f"{out}/quarantine").collect(), rejected(spark, folder).collect())


def test_marketing_json_lines(spark, export):
    folder, out = export("write_marketing_json_lines")
    assert_same_rows(spark.read.text(out).collect(), marketing.marketing_json_lines(spark, folder).select("json").collect())


def test_rows_land_where_the_distribution_says(spark):
    df = spark.range(400).selectExpr("id", "id % 5 AS k")
    assert [r["rows"] for r in rows_per_task(repartition_by(df, "global", 4)).collect()] == [400]
    assert sorted(r["rows"] for r in rows_per_task(repartition_by(df, "random", 4)).collect()) == [100] * 4
    by_key = repartition_by(df, "hash", 4, "k").selectExpr("k", "spark_partition_id() AS task").distinct()
    assert by_key.count() == 5
