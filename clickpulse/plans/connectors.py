"""Ingest and delivery jobs: sensor text feed, message-queue JSON, payloads for sinks.

Each job returns the DataFrame that its sink receives; the ``write_*`` and
``publish_*`` functions in :mod:`clickpulse.sinks` deliver it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.jsonio import to_json_object
from clickpulse.sources.messages import decode_sensor_messages
from clickpulse.sources.sensor_lines import parse_sensor_lines
from clickpulse.sources.tables import read_table

INPUT_TOPIC = "sensor"
RELAY_SENSOR = "1009"


def ingest_sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the valid lines of the raw sensor feed."""
    return parse_sensor_lines(read_table(spark, tables_dir, "sensor_lines"))[0]


def sensor_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sensor lines that do not parse, with their ``seq`` and text."""
    return parse_sensor_lines(read_table(spark, tables_dir, "sensor_lines"))[1]


def write_sensor_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write typed readings and the quarantined lines as two Parquet tables."""
    readings, rejects = parse_sensor_lines(read_table(spark, tables_dir, "sensor_lines"))
    paths = {"readings": f"{out_dir}/readings", "quarantine": f"{out_dir}/quarantine"}
    readings.write.mode("overwrite").parquet(paths["readings"])
    rejects.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_messages")


def kafka_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages of the ``sensor`` topic as typed readings."""
    accepted, _ = decode_sensor_messages(sensor_messages(spark, tables_dir), INPUT_TOPIC)
    return accepted.select("kafka_partition", "kafka_offset", "id", "ts", "temperature")


def kafka_json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages of the ``sensor`` topic: partition, offset and raw value."""
    return decode_sensor_messages(sensor_messages(spark, tables_dir), INPUT_TOPIC)[1]


def sensor_json_relay(spark: SparkSession, tables_dir: str, sensor: str = RELAY_SENSOR) -> DataFrame:
    """Messages of one sensor to forward: source partition and offset, id, temperature."""
    accepted, _ = decode_sensor_messages(sensor_messages(spark, tables_dir), INPUT_TOPIC)
    kept = accepted.where(F.col("id") == F.lit(sensor))
    return kept.select(F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
                       "id", "temperature")


def relay_payload(relayed: DataFrame) -> DataFrame:
    """Message ``key``/``value`` for the output topic: the JSON object of id and temperature."""
    return relayed.select(F.col("id").alias("key"), to_json_object("id", "temperature").alias("value"))


def sensor_upsert_documents(spark: SparkSession, tables_dir: str, sensor: str = RELAY_SENSOR) -> DataFrame:
    """The final search document of one sensor after upserting its messages in broker order."""
    accepted, _ = decode_sensor_messages(sensor_messages(spark, tables_dir), INPUT_TOPIC)
    kept = accepted.where(F.col("id") == F.lit(sensor))
    order = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    return kept.groupBy(F.col("id").alias("doc_id")).agg(F.max_by("temperature", order).alias("temperature"))


def decimal_text(x):
    """Shortest plain decimal of a double that reads back the same, with a digit after the point.

    Spark writes doubles like Java (``36.0``, ``-273.15``) but switches to
    exponent form below 0.001 and from 10^7; those are re-written as plain
    decimals from the same shortest digits.
    """
    text = x.cast("string")
    part = lambda k: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", k)
    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    power = part(4).try_cast("int")
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(part(1), whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(text.contains("E"), F.when(power < 0, small).otherwise(large)).otherwise(text)


def reading_text(id_col, ts_col, temp_col):
    """``SensorReading{id='…', timestamp=…, temperature=…}`` with nulls written as ``null``."""
    def text(c):
        return F.coalesce(c, F.lit("null"))
    return F.concat(F.lit("SensorReading{id='"), text(id_col), F.lit("', timestamp="), text(ts_col.cast("string")),
                    F.lit(", temperature="), text(decimal_text(temp_col)), F.lit("}"))


def sensor_text_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text payload of every reading for the output topic."""
    rows = read_table(spark, tables_dir, "readings")
    return rows.select("seq", reading_text(F.col("id"), F.col("ts"), F.col("temperature")).alias("value"))


def sensor_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON search document per reading (``id``, ``ts``, ``temperature``; nulls left out)."""
    rows = read_table(spark, tables_dir, "readings")
    return rows.select("seq", to_json_object("id", "ts", "temperature").alias("doc"))
