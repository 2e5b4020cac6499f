"""Jobs that write their result to an output folder in its final form."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clickpulse.plans import connectors, daily, marketing, pages, sensors
from clickpulse.sinks.files import append_csv


def append_sensor_csv(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Append one sensor's readings to headerless CSV files; earlier files stay."""
    append_csv(sensors.export_sensor_csv(spark, tables_dir), out_dir)


def write_high_low(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Readings as Parquet, high and low ones in folders of their own."""
    sensors.write_split_outputs(sensors.split_stream(spark, tables_dir), out_dir)


def write_dropped_readings(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Readings that came after their window had closed for good, as Parquet."""
    tagged = sensors.late_reading_tags(spark, tables_dir)
    tagged.where(F.col("tag") == "dropped").write.mode("overwrite").parquet(out_dir)


#: Every export by name: functions of (session, table folder, output folder).
EXPORTS = {
    "append_sensor_csv": append_sensor_csv,
    "write_high_low": write_high_low,
    "write_dropped_readings": write_dropped_readings,
    "write_sensor_lines": connectors.write_sensor_lines,
    "write_access_log": pages.ingest_access_log,
    "load_behavior_tables": daily.load_behavior_tables,
    "write_marketing_json_lines": marketing.export_marketing_json_lines,
}
