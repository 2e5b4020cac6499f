"""Jobs whose output SQL cannot state exactly: checked by accuracy, totals and round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import behavior, sensors, user_functions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no table folder")
    return path


def test_approximate_visitors_within_ten_percent(spark, folder):
    exact = {r["window_end"]: r["visitors"] for r in behavior.unique_visitors(spark, folder).collect()}
    approx = {r["window_end"]: r["visitors_estimate"] for r in behavior.unique_visitors_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[w] - exact[w]) <= 0.1 * exact[w] for w in exact)


def test_bitmap_slots_never_exceed_exact(spark, folder):
    exact = {r["window_end"]: r["visitors"] for r in behavior.unique_visitors(spark, folder).collect()}
    slots = {r["window_end"]: r["slots"] for r in behavior.unique_visitors_bitmap(spark, folder).collect()}
    assert all(slots[w] <= exact[w] for w in exact)


def test_partition_skew_report_accounts_for_every_row(spark, folder):
    report = behavior.partition_skew_report(spark, folder, partitions=8).collect()
    total = spark.read.parquet(f"{folder}/user_behavior.parquet").count()
    assert sum(r["rows"] for r in report) == total
    assert abs(sum(r["share"] for r in report) - 1.0) < 1e-9
    assert max(r["load_vs_mean"] for r in report) > 1.2  # the hot item shows


def test_map_with_task_setup_maps_every_row_once(spark, folder):
    out = user_functions.map_with_task_setup(spark, folder)
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    assert out.count() == readings.count()
    assert out.select("seq").distinct().count() == readings.count()
    per_task = out.groupBy("task_index").agg(F.max("task_row").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["task_index"] >= 0 and r["m"] == r["n"] for r in per_task)


def test_processing_time_window_totals(spark, folder):
    out = sensors.processing_time_window(spark, folder).collect()
    expected = {r["id"]: r["cnt"] for r in sensors.group_count_avg(spark, folder).collect()}
    totals = {}
    for r in out:
        totals[r["id"]] = totals.get(r["id"], 0) + r["cnt"]
    assert totals == expected


def test_keyed_state_profile(spark, folder):
    profile = {r["id"]: r for r in sensors.keyed_state_profile(spark, folder).collect()}
    counts = {r["id"]: r["cnt"] for r in sensors.group_count_avg(spark, folder).collect()}
    assert {k: v["cnt"] for k, v in profile.items()} == counts
    readings = spark.read.parquet(f"{folder}/readings.parquet").where("id = '1001' AND temperature IS NOT NULL")
    last5 = [r["temperature"] for r in readings.orderBy(F.col("seq").desc()).limit(5).collect()][::-1]
    assert profile["1001"]["recent_temperatures"] == last5
    assert set(profile["1001"]["last_by_tag"]) <= {"high", "low"}


def test_reading_map_round_trip(spark, folder):
    out = user_functions.reading_map_roundtrip(spark, folder)
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    joined = out.join(readings.withColumnRenamed("id", "id0").withColumnRenamed("ts", "ts0")
                      .withColumnRenamed("temperature", "t0"), "seq")
    same = (F.col("id").eqNullSafe(F.col("id0")) & F.col("ts").eqNullSafe(F.col("ts0"))
            & F.col("temperature").eqNullSafe(F.col("t0")))
    assert joined.where(~same).count() == 0
    assert joined.count() == readings.count()
    assert out.where(F.col("id").isNull() & F.map_contains_key("fields", "id")).count() == 0
