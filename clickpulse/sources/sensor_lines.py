"""Parse the raw ``id,ts,temperature`` sensor text feed.

Lines are split on commas with trailing empty fields dropped (a trailing comma
adds nothing).  A line is valid with at least three fields, an integral
``ts`` within 64-bit range and a plain ASCII decimal ``temperature``, both
without spaces; fields after the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def comma_fields(line: Column) -> Column:
    """Fields of ``line`` split on commas, trailing empty fields removed.

    A line without a comma is one field, even when empty.
    """
    stripped = F.regexp_replace(line, r",+\z", "")
    return (F.when(~line.contains(","), F.array(line))
             .when(stripped == F.lit(""), F.array().cast("array<string>"))
             .otherwise(F.split(stripped, ",", -1)))


def with_parsed_reading(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id, ts, temperature`` and ``valid`` to every line."""
    fields = comma_fields(F.col(line))
    ts_text, temp_text = F.get(fields, 1), F.get(fields, 2)
    ts = F.when(ts_text.rlike(INTEGER_PATTERN), ts_text.try_cast("long"))
    temp = F.when(temp_text.rlike(DECIMAL_PATTERN), temp_text.try_cast("double"))
    valid = (F.size(fields) >= 3) & ts.isNotNull() & temp.isNotNull()
    return lines.select("*", F.get(fields, 0).alias("id"), ts.alias("ts"), temp.alias("temperature"),
                        F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_sensor_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (readings, rejects): typed rows and ``seq, line`` of bad ones."""
    tagged = with_parsed_reading(lines)
    readings = tagged.where("valid").select("seq", "id", "ts", "temperature")
    rejects = tagged.where(~F.col("valid")).select("seq", "line")
    return readings, rejects
