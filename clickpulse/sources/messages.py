"""Message-queue sources: Kafka subscription and typed JSON sensor messages.

``kafka_source`` is the real subscription.  The decoding functions take any
DataFrame with the Kafka record columns -- a live stream, a batch read of a
topic, or a stored copy of one -- so the same code serves all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.jsonio import integer_member, number_member, parse_object, string_member


def kafka_source(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets``; values and keys as text.

    Returns the library's message columns: ``topic, kafka_partition,
    kafka_offset, msg_key, value, broker_ts``.  Needs the Spark Kafka
    connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                 .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("broker_ts"))


def decode_sensor_messages(messages: DataFrame, topic: str = "sensor") -> tuple[DataFrame, DataFrame]:
    """Split one topic's messages into (readings, rejects).

    A value is accepted when it is one JSON object.  ``id`` is taken if a
    string, ``ts`` if an integer and ``temperature`` if a number; anything
    else -- missing, null or another type -- is null.  Unknown members are
    ignored.  Rejects keep partition, offset and the raw value.
    """
    own = messages.where(F.col("topic") == F.lit(topic))
    v = parse_object(F.col("value"))
    tagged = own.select("kafka_partition", "kafka_offset", "broker_ts", "value", v.alias("__v"))
    accepted = tagged.where(F.col("__v").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_ts",
        string_member(F.col("__v"), "id").alias("id"),
        integer_member(F.col("__v"), "ts").alias("ts"),
        number_member(F.col("__v"), "temperature").alias("temperature"))
    rejects = tagged.where(F.col("__v").isNull()).select("kafka_partition", "kafka_offset", "value")
    return accepted, rejects
