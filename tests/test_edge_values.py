"""Values at the edges: trailing text after JSON, extreme numbers, stray times, several files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.jsonio import parse_object
from clickpulse.operators.partitioning import repartition_by, rows_per_task
from clickpulse.operators.running import with_time_chunks
from clickpulse.plans import behavior, user_functions
from clickpulse.plans.connectors import decimal_text


def test_json_with_anything_after_the_object_is_rejected(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,2]}}\n', "{}"]
    bad = ['{"a":1} {"b":2}', '{"a":1} junk }', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}], [{"b":2}', "[1]", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r["t"] for r in rows if r["ok"]} == set(good)


@pytest.mark.parametrize("value, text", [
    (1e-25, "0." + "0" * 24 + "1"), (1e20, "1" + "0" * 20 + ".0"), (-1.25e-7, "-0.000000125"), (12345678.5, "12345678.5"),
    (36.0, "36.0"), (-273.15, "-273.15"), (1e7, "10000000.0"), (0.0, "0.0")])
def test_doubles_are_written_as_plain_decimals(spark, value, text):
    assert spark.createDataFrame([(value,)], "x double").select(decimal_text(F.col("x"))).first()[0] == text


def test_stray_times_do_not_gather_rows_in_one_chunk(spark):
    times = [0, 1_709_712_000_000_000, *range(1_709_712_000_000, 1_709_715_600_000, 10_000)]
    rows = spark.createDataFrame([("a", t) for t in times], "id string, t long")
    sizes = with_time_chunks(rows, ["id"], "t", target_rows=10, name="chunk").groupBy("chunk").agg(F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("chunk").collect()
    assert max(r["n"] for r in sizes) <= 11 and sum(r["n"] for r in sizes) == len(times)
    assert all(a["hi"] < b["lo"] for a, b in zip(sizes, sizes[1:]))


def test_streamed_ranking_over_several_files_equals_the_batch_ranking(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/user_behavior.parquet").repartition(6).write.parquet(f"{scratch}/user_behavior.parquet")
    batch, stream = behavior.hot_items(spark, scratch), behavior.hot_items_streamed(spark, scratch)
    columns = ["item_id", "window_end", "cnt", "row_num"]
    assert sorted(map(tuple, stream.select(columns).collect())) == sorted(map(tuple, batch.select(columns).collect()))


def test_splitting_ids_is_a_projection(spark, data_root):
    plan = user_functions.split_sensor_id(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("how, tasks", [("random", 4), ("hash", 4), ("global", 1)])
def test_rows_land_where_the_mode_says(spark, how, tasks):
    rows = repartition_by(spark.range(1000).withColumn("k", F.col("id") % 7), how, tasks, "k").withColumn("task", F.spark_partition_id())
    places = rows.select("k", "task").distinct().groupBy("k").count().collect()
    loads = [r["rows"] for r in rows_per_task(rows).collect()]
    assert sum(loads) == 1000 and len(loads) <= tasks
    assert how == "random" and max(loads) <= 300 or all(r["count"] == 1 for r in places)
