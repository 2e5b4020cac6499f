"""Jobs over the app-promotion events: channel counts and JSON-lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.jsonio import to_json_object
from clickpulse.operators.windows import sliding_counts, with_arrival_bound
from clickpulse.sources.tables import read_table

HOUR = 3_600_000
FIVE_SECONDS = 5_000


def channel_counts(spark: SparkSession, tables_dir: str, size: int = HOUR, slide: int = FIVE_SECONDS) -> DataFrame:
    """Events per (channel, behavior) in one-hour windows sliding every five seconds.

    ``UNINSTALL`` (exactly) is left out; other spellings and nulls are their
    own groups.  A pair counts when its window ends after the highest time of
    every earlier event.  With 720 windows per event, counting goes through
    the change-point form of :func:`sliding_counts`, not a per-window explode.
    """
    events = read_table(spark, tables_dir, "marketing_events").select("seq", "channel", "behavior", "ts")
    events = with_arrival_bound(events, "ts", slide)
    kept = events.where(~F.col("behavior").eqNullSafe(F.lit("UNINSTALL")))
    return sliding_counts(kept, ["channel", "behavior"], "ts", size, slide, bound="bound")


def marketing_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON object per event (``seq``, ``json``), null members left out."""
    events = read_table(spark, tables_dir, "marketing_events")
    return events.select("seq", to_json_object("user_id", "behavior", "channel", "ts").alias("json"))


def export_marketing_json_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the events as JSON-lines text files to ``out_dir``."""
    marketing_json_lines(spark, tables_dir).select("json").write.mode("overwrite").text(out_dir)
    return out_dir
