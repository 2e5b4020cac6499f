"""File sinks: headerless CSV (append only), JSON lines, Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_csv(df: DataFrame, path: str) -> None:
    """Append rows to headerless CSV files under ``path``; nulls are written as empty fields."""
    df.write.mode("append").option("header", "false").csv(path)


def write_json_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one JSON text per line from ``column``."""
    df.select(column).write.mode(mode).text(path)


def stream_csv(df: DataFrame, path: str, checkpoint: str, trigger_available_now: bool = True):
    """Append a streaming DataFrame to CSV files; the file sink is exactly-once with a checkpoint."""
    writer = df.writeStream.format("csv").option("header", "false").option("path", path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
