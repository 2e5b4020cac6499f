"""Jobs over raw access-log lines: parsing, hot pages and their late side output.

Lines are parsed natively (see :mod:`clickpulse.sources.access_log`).  The
lateness bound of a line is the highest time among earlier valid lines; a
``(line, window)`` pair counts while ``window_end + delay + lateness``
exceeds it, and a line with no counting window left goes to the side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.ranking import ranking_report, top_n
from clickpulse.operators.windows import last_window_end, sliding_counts, with_arrival_bound
from clickpulse.session import scratch_path
from clickpulse.sources.access_log import is_page_request, parse_access_log as split_lines
from clickpulse.sources.tables import read_table
from clickpulse.streaming.arrivals import StoredArrivals
from clickpulse.streaming.hot_items_exact import exact_hot_pages_stream, flush_open_windows
from clickpulse.streaming.jobs import idempotent_batch_writer

MINUTE = 60_000
WINDOW = 30 * MINUTE
#: Out-of-order delay and allowed lateness: a window takes late lines until M passes end + both.
DELAY_MS = 1_000
LATENESS_MS = 60_000


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of the valid lines (the rejects go to quarantine)."""
    return split_lines(read_table(spark, tables_dir, "access_log"))[0]


def access_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse, with their ``seq`` and text, for inspection."""
    return split_lines(read_table(spark, tables_dir, "access_log"))[1]


def ingest_access_log(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write parsed requests and quarantined lines as two Parquet tables under ``out_dir``."""
    requests, rejects = split_lines(read_table(spark, tables_dir, "access_log"))
    paths = {"requests": f"{out_dir}/requests", "quarantine": f"{out_dir}/quarantine"}
    requests.write.mode("overwrite").parquet(paths["requests"])
    rejects.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted page requests with their lateness bound ``bound``.

    ``bound`` is ``M - delay - lateness``, rounded down to the slide of a
    minute, where ``M`` is the highest time of earlier valid lines; a pair
    counts when ``window_end > bound``.
    """
    requests = parse_access_log(spark, tables_dir).withColumn("__due", F.col("ts") - F.lit(DELAY_MS + LATENESS_MS))
    requests = with_arrival_bound(requests, "__due", MINUTE).drop("__due")
    return requests.where(is_page_request(F.col("method"), F.col("url")))


def page_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per URL and 30-minute window sliding by a minute, after late updates."""
    return sliding_counts(page_requests(spark, tables_dir), ["url"], "ts", WINDOW, MINUTE, bound="bound")


def hot_pages(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most requested URLs per window: url, window_end, cnt, row_num."""
    ranked = top_n(page_window_counts(spark, tables_dir), ["window_end"],
                   [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("url", "window_end", "cnt", "row_num")


def hot_pages_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output: page requests whose every window had closed when they arrived."""
    pages = page_requests(spark, tables_dir)
    too_late = last_window_end(F.col("ts"), WINDOW, MINUTE) <= F.col("bound")
    return pages.where(too_late).select("seq", "ip", "user_id", "ts", "method", "url")


def hot_pages_streamed(spark: SparkSession, tables_dir: str, n: int = 3, parts: int = 4) -> DataFrame:
    """The hot-pages ranking computed by the exact stream over the log lines in arrival order.

    The rows equal :func:`hot_pages`: each micro-batch carries the highest
    valid time and the open windows' counts, ranks windows whose end plus
    delay and lateness the highest time has reached, and the windows still
    open at the end are ranked last.
    """
    base = scratch_path(spark, "hot-pages-stream")
    arrivals = StoredArrivals(read_table(spark, tables_dir, "access_log"), parts)
    arrivals.run(lambda stream: exact_hot_pages_stream(stream, idempotent_batch_writer(f"{base}/rankings"), f"{base}/checkpoint", f"{base}/state", n,
                                                       rows=arrivals.rows))
    closed = spark.read.schema("url string, window_end long, cnt long, row_num int").parquet(f"{base}/rankings").drop("batch_id")
    return closed.unionByName(flush_open_windows(spark, f"{base}/state", n, key="url", key_type="string"))


def hot_pages_report(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Printable ranking text of the most requested pages, one row per window."""
    return ranking_report(hot_pages(spark, tables_dir, n), key="url", label="url")
