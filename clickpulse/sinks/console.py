"""Console sink: print rows with a label, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_console(df: DataFrame, label: str, rows: int = 20, truncate: bool = False):
    """Show ``df`` with a leading ``label`` column; a streaming frame starts a console query."""
    labelled = df.select(F.lit(label).alias("label"), "*")
    if df.isStreaming:
        return labelled.writeStream.format("console").option("truncate", truncate).start()
    labelled.show(rows, truncate=truncate)
    return None
