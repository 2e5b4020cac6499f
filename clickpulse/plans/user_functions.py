"""Jobs that exercise user functions: scalar, table, aggregate and per-task map."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import udfs
from clickpulse.functions.maps import from_string_map, to_string_map
from clickpulse.operators.aggregates import salt_of
from clickpulse.sources.tables import read_table


def sensor_id_hash(spark: SparkSession, tables_dir: str, factor: int = 13) -> DataFrame:
    """Every reading with ``hash``: the Java string hash of its id times ``factor``."""
    name = udfs.register_hash_function(spark)
    read_table(spark, tables_dir, "readings").createOrReplaceTempView("readings_for_hash")
    return spark.sql(f"SELECT seq, id, ts, {name}(id, :factor) AS hash FROM readings_for_hash",
                     args={"factor": factor})


def split_sensor_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings joined laterally with the table function splitting their id in two."""
    name = udfs.register_split_function(spark)
    read_table(spark, tables_dir, "readings").createOrReplaceTempView("readings_for_split")
    return spark.sql(f"SELECT r.seq, r.id, p.prefix, p.suffix FROM readings_for_split r, LATERAL {name}(r.id) p "
                     "WHERE r.id IS NOT NULL")


def udaf_average_temperature(spark: SparkSession, tables_dir: str, salts: int = 16) -> DataFrame:
    """Average temperature per sensor through the registered accumulator aggregate.

    Native partial aggregates build ``(sum, count)`` accumulators per sensor
    and salt; the registered function merges at most ``salts`` of them per
    sensor, so no group grows with the data.
    """
    name = udfs.register_average_aggregate(spark)
    rows = read_table(spark, tables_dir, "readings").where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
    rows.withColumn("part", salt_of("seq", salts)).createOrReplaceTempView("readings_for_average")
    return spark.sql(f"""
        SELECT id, {name}(acc_sum, acc_count) AS avg_temp
        FROM (SELECT id, part, sum(temperature) AS acc_sum, count(temperature) AS acc_count
              FROM readings_for_average GROUP BY id, part) accumulators
        GROUP BY id
    """)


def reading_map_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as a string map of its fields, and the typed columns read back from it."""
    rows = read_table(spark, tables_dir, "readings")
    with_map = rows.select("seq", to_string_map(["id", "ts", "temperature"]).alias("fields"))
    return with_map.select("seq", "fields",
                           *from_string_map(F.col("fields"), {"id": "string", "ts": "bigint", "temperature": "double"}))


def _map_with_setup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Open per-task state once, map every batch, and close it when the task ends."""
    ctx = TaskContext.get()
    task = ctx.partitionId() if ctx is not None else -1
    state = {"rows": 0}  # opened once per task
    try:
        for pdf in batches:
            state["rows"] += len(pdf)
            yield pd.DataFrame({"seq": pdf["seq"], "id": pdf["id"], "task_index": task,
                                "task_row": range(state["rows"] - len(pdf) + 1, state["rows"] + 1)})
    finally:
        state.clear()  # closed when the task's input ends


def map_with_task_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading mapped to its id and the index of the task that mapped it.

    The map runs in ``mapInPandas`` with setup before a task's first batch
    and teardown after its last, the lifecycle of a rich map function.
    """
    rows = read_table(spark, tables_dir, "readings").select("seq", "id")
    return rows.mapInPandas(_map_with_setup, "seq long, id string, task_index int, task_row long")
