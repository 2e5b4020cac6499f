"""Spark session and checkpoint-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC session time, AQE for runtime re-planning
#: and skew splitting, and local merging of session windows before the shuffle.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str | None = None, app_name: str = "clickpulse",
                shuffle_partitions: int | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    On a cluster pass ``master=None`` and let the launcher decide; the
    settings above are applied either way.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    Reads ``spark.checkpoint.dir`` from the session (or the SparkContext's
    own checkpoint folder) and never invents a machine-local one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder.

    Used for tables the jobs write to cut lineage or to hold a stream's
    checkpoint.  On a cluster the session must name ``spark.checkpoint.dir``;
    only a single-machine ``local`` master, which has no other machine to
    share with, falls back to a new folder under the system temp folder.
    """
    base = checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="clickpulse-")
        spark.conf.set("spark.checkpoint.dir", base)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point the SparkContext at ``spark.checkpoint.dir`` so ``checkpoint()`` works."""
    base = checkpoint_dir(spark)
    if base and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Two-level operators read their input twice; when that input is itself an
    expensive plan (another two-level operator), nesting them would evaluate
    it again and again.  A reliable checkpoint cuts the lineage there, and it
    survives executor loss, unlike a local checkpoint.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        base = checkpoint_dir(spark) or os.path.dirname(scratch_path(spark, "checkpoints"))
        sc.setCheckpointDir(base)
    return df.checkpoint(eager=True)
