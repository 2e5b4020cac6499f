"""The streaming lateness tagger equals the batch rule across micro-batches."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from clickpulse.plans import sensors
from clickpulse.sources.tables import READINGS
from clickpulse.streaming import lateness
from tests.compare import assert_same_rows


def test_reading_tags_stream_equals_batch(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    readings = spark.read.parquet(f"{folder}/readings.parquet").where(F.col("ts").isNotNull())
    src = f"{scratch}/src"
    bounds = readings.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // 5 + 1
    for k in range(5):
        lo = bounds[0] + k * step
        readings.where((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.05)
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
    out = f"{scratch}/out"
    query = lateness.lateness_stream(stream, "ts", lateness.reading_tags(), lateness.split_by_tag_writer(out),
                                     f"{scratch}/ckpt", f"{scratch}/state")
    query.awaitTermination()
    got = spark.read.parquet(out).select("seq", "id", "ts", "tag")
    assert_same_rows(got.collect(), sensors.late_reading_tags(spark, folder).collect())
    dropped = spark.read.parquet(out).where("tag = 'dropped'").count()
    assert dropped > 0
