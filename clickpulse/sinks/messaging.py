"""Message-queue, key-value and search-index sinks.

Kafka delivery uses Spark's Kafka sink.  The key-value hash and the search
index are written per partition through a client made on the executor by a
caller-supplied factory, with one pipelined or bulk request per batch of
rows, so the driver never holds the data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Send ``key``/``value`` columns to ``topic``; streaming frames need a ``checkpoint``."""
    if df.isStreaming:
        return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic).option("checkpointLocation", checkpoint).start())
    df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    return None


def write_hash_fields(df: DataFrame, client_factory: Callable[[], object], hash_name: str,
                      field: str = "id", value: str = "temperature", batch_size: int = 1000) -> None:
    """``HSET hash_name field value`` for every row, pipelined per batch.

    Feed it one row per field (for example the latest value per sensor) so
    the result does not depend on the order tasks run in.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        pending: dict[str, str] = {}
        for row in rows:
            pending[str(row[field])] = str(row[value])
            if len(pending) >= batch_size:
                client.hset(hash_name, mapping=pending)
                pending = {}
        if pending:
            client.hset(hash_name, mapping=pending)

    df.select(field, value).foreachPartition(send)


def index_documents(df: DataFrame, client_factory: Callable[[], object], index: str, doc: str = "doc",
                    doc_id: str | None = None, batch_size: int = 500) -> None:
    """Bulk-index JSON documents from column ``doc``.

    Without ``doc_id`` every document is appended (no id, so replays
    duplicate); with it each document replaces the one with that id.
    """
    cols = [doc] + ([doc_id] if doc_id else [])

    def send(rows: Iterable) -> None:
        client = client_factory()
        actions = []
        for row in rows:
            meta = {"index": {"_index": index}}
            if doc_id:
                meta["index"]["_id"] = row[doc_id]
            actions.append(json.dumps(meta))
            actions.append(row[doc])
            if len(actions) >= 2 * batch_size:
                client.bulk("\n".join(actions) + "\n")
                actions = []
        if actions:
            client.bulk("\n".join(actions) + "\n")

    df.select(*cols).foreachPartition(send)
