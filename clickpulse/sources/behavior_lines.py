"""Parse headerless ``user_id,item_id,category_id,behavior,ts`` behaviour-log lines.

``ts`` is in epoch seconds; ``event_time`` (epoch ms) is added.  Lines whose
numeric fields do not parse are returned separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.sources.sensor_lines import INTEGER_PATTERN


def parse_behavior_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split lines into (typed behaviour rows, rejects with their text)."""
    parts = F.split(F.col(line), ",", -1)

    def integral(i, t):
        text = F.get(parts, i)
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(t))

    typed = lines.select(
        "*", integral(0, "long").alias("user_id"), integral(1, "long").alias("item_id"),
        integral(2, "int").alias("category_id"), F.get(parts, 3).alias("behavior"), integral(4, "long").alias("ts"),
        (F.size(parts) == 5).alias("__five"))
    ok = F.col("__five") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts").isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    rows = typed.where(ok).withColumn("event_time", F.col("ts") * F.lit(1000)).drop("__five", line)
    rejects = typed.where(~ok).select(*[c for c in lines.columns])
    return rows, rejects
