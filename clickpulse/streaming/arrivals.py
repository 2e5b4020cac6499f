"""Stream a stored table in arrival order, reading it where it lies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class StoredArrivals:
    """A table as a stream of ``parts`` consecutive ranges of ``order``, its arrival position.

    The stream itself carries only the number of the next range, which its
    checkpoint keeps.  Each micro-batch reads the rows of its range from the
    table, so no copy is written and a stream that stops goes on with the range
    it had not finished.  Rows without a position do not arrive.
    """

    def __init__(self, table: DataFrame, parts: int, order: str = "seq"):
        self._table, self._order, self.parts = table, order, parts
        self._low, high = table.agg(F.min(order), F.max(order)).first()
        self._step = None if high is None else (high - self._low) // parts + 1

    def rows(self, batch: DataFrame) -> DataFrame:
        """The table's rows that arrive with a micro-batch of the stream."""
        if self._step is None:
            return self._table.limit(0)
        start = self._low + batch.first()["value"] * self._step
        return self._table.where((F.col(self._order) >= start) & (F.col(self._order) < start + self._step))

    def run(self, start: Callable[[DataFrame], StreamingQuery]) -> None:
        """Start a stream for each range in turn and wait for it; every start goes on from the checkpoint."""
        for _ in range(self.parts):
            source = self._table.sparkSession.readStream.format("rate-micro-batch")
            start(source.option("rowsPerBatch", 1).option("numPartitions", 1).load()).awaitTermination()
