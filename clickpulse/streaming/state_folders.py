"""Small per-batch state tables kept in ``<path>/batch_id=N`` folders.

A ``foreachBatch`` job writes its state for batch ``N`` under its own folder
and reads the latest folder before ``N``.  Finding that folder lists folder
names through the Hadoop file system, so the cost does not grow with the
number of batches already written, and only that one folder is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def latest_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The state written by the latest batch before ``batch_id`` under ``path``, if any."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            n = int(name.split("=", 1)[1])
            if n < batch_id:
                ids.append(n)
    if not ids:
        return None
    return spark.read.parquet(f"{path}/batch_id={max(ids)}")


def write_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the state of ``batch_id`` (a replayed batch overwrites its own)."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
