"""clickpulse: clickstream and sensor-stream analytics on Spark DataFrames.

The library is organised by role:

* ``sources``   typed readers and parsers for the raw inputs (tables, text lines,
  access-log lines, CSV feeds, message-queue records);
* ``operators`` DataFrame -> DataFrame building blocks (arrival-order running
  aggregates, event-time windows with lateness, ranking, alerts, routing);
* ``functions`` column expressions and user-function registration
  (hashes, JSON, maps, scalar / table / aggregate functions);
* ``sinks``     writers for files, message queues, key-value hashes, search
  indexes and JDBC upserts;
* ``streaming`` Structured Streaming forms of the jobs;
* ``plans``     the named end-to-end jobs, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
"""

import sys

from pyspark import cloudpickle

# Python tasks (pandas functions, per-task maps, state functions) are shipped
# with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
