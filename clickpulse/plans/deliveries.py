"""Jobs that bring their result to another system: a database, a key-value hash, a search index, a message queue.

Each takes the session, the table folder, the target, and where Spark has no
writer of its own a function that makes a client.  Tasks call that function, so
it must be importable where they run.  Replaying a delivery after a failure
leaves hashes, keyed documents and database rows as they are; messages and
documents without an id come twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.jsonio import to_json_object
from clickpulse.plans import connectors, sensors
from clickpulse.sinks.jdbc import jdbc_upsert
from clickpulse.sinks.messaging import index_documents, publish_kafka, write_hash_fields

Client = Callable[[], object]

#: The database table of temperatures, and the topic of reading texts.
TEMPERATURES, TEXT_TOPIC = "sensor_temperature", "sensor-text"


def upsert_temperatures(spark: SparkSession, tables_dir: str, url: str, client: Client | None = None) -> None:
    """Update the stored temperature of each sensor that reported, and insert new sensors, in the database at ``url``."""
    latest = sensors.latest_temperature(sensors.readings(spark, tables_dir)).withColumnRenamed("id", "sensor_id")
    jdbc_upsert(spark, latest, url, TEMPERATURES, "sensor_id", "temperature", column_types="sensor_id VARCHAR(64)")


def write_temperature_hash(spark: SparkSession, tables_dir: str, name: str, client: Client) -> None:
    """Set one field per sensor, its last temperature, in the hash ``name``."""
    write_hash_fields(sensors.latest_temperature_hash(spark, tables_dir), client, name)


def index_readings(spark: SparkSession, tables_dir: str, index: str, client: Client) -> None:
    """Append every reading to the search index as a document without an id."""
    index_documents(connectors.sensor_index_documents(spark, tables_dir), client, index)


def upsert_sensor_documents(spark: SparkSession, tables_dir: str, index: str, client: Client) -> None:
    """Replace the search document of each selected sensor by its last message."""
    latest = connectors.sensor_upsert_documents(spark, tables_dir).withColumn("id", F.col("doc_id"))
    index_documents(latest.select("doc_id", to_json_object("id", "temperature").alias("doc")), client, index, doc_id="doc_id")


def publish_reading_texts(spark: SparkSession, tables_dir: str, servers: str, client: Client | None = None) -> None:
    """Send every reading as one text message to the topic of texts at ``servers``."""
    publish_kafka(connectors.sensor_text_messages(spark, tables_dir).select("value"), servers, TEXT_TOPIC)


#: Every delivery by name: functions of (session, table folder, target, client factory).
DELIVERIES = {
    "upsert_temperatures": upsert_temperatures,
    "write_temperature_hash": write_temperature_hash,
    "index_readings": index_readings,
    "upsert_sensor_documents": upsert_sensor_documents,
    "publish_reading_texts": publish_reading_texts,
}
