"""The command-line runner writes a job's result."""

from __future__ import annotations

import os

from clickpulse import cli
from clickpulse.plans import behavior


def test_cli_writes_job_output(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    assert cli.main(["hot_items", folder, scratch], spark=spark) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(scratch).collect())
    assert written == sorted(tuple(r) for r in behavior.hot_items(spark, folder).collect())


def test_cli_knows_every_job():
    assert len(cli.JOBS) >= 60 and all(callable(f) for f in cli.JOBS.values())
