"""Keep the shop behaviour log in a table of days that holds every event once.

The log delivers some events again, even days later, and a load may be run again
after a failure.  A load therefore adds only events that the table does not hold
yet; it looks for them in the days that it brings rows for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clickpulse.plans.journeys import dated
from clickpulse.session import scratch_path
from clickpulse.sources.tables import USER_BEHAVIOR, read_table

#: Rows equal in these are one event delivered again.
EVENT = ("user_id", "item_id", "category_id", "behavior", "ts")
COLUMNS = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in USER_BEHAVIOR)


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows before its first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_behavior(rows: DataFrame, table: str, quarantine: str) -> None:
    """Add the events of ``rows`` to the table of days, and rows without a usable time to ``quarantine``.

    Of repeated deliveries the one that arrived first stays, so loads follow the
    order of arrival.  Loading the same rows again adds nothing to either table.
    """
    spark = rows.sparkSession
    first = dated(rows).groupBy(*EVENT).agg(F.min("seq").alias("seq"))
    first = first.withColumn("day", F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int")))
    days = [r["day"] for r in first.select("day").distinct().collect()]  # only their folders are read
    held = stored(spark, table, f"{COLUMNS}, day date").where(F.col("day").isin(days)).select([F.col(c).alias(f"__{c}") for c in EVENT])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in EVENT])
    fresh = first.join(held, same, "left_anti").select(*USER_BEHAVIOR.names, "day")
    fresh.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(table)
    undated = rows.where(~F.coalesce(F.col("ts") > 0, F.lit(False))).select(*USER_BEHAVIOR.names)
    undated.join(stored(spark, quarantine, COLUMNS).select("seq"), "seq", "left_anti").write.mode("append").parquet(quarantine)


def load_behavior_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Load the behaviour log into ``events`` (a folder per UTC day) and ``quarantine`` under ``out_dir``."""
    load_behavior(read_table(spark, tables_dir, "user_behavior"), f"{out_dir}/events", f"{out_dir}/quarantine")


def behavior_daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events of a new table of days after loading the behaviour log."""
    folder = scratch_path(spark, "behavior-by-day")
    load_behavior_tables(spark, tables_dir, folder)
    return stored(spark, f"{folder}/events", f"{COLUMNS}, day date").drop("day")
