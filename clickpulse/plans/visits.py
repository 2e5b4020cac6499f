"""Jobs that follow visitors through the web server's log: visits and moves between pages.

A visitor is a client address.  Its page requests are taken by time, then arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.running import Agg, running, with_time_chunks
from clickpulse.operators.sessions import sessions
from clickpulse.plans.pages import parse_access_log
from clickpulse.sources.access_log import is_page_request

#: A visit ends when nothing is requested for longer than this.
PAUSE_MS = 30 * 60_000


def visited_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, ip, ts, url`` of every page request."""
    requests = parse_access_log(spark, tables_dir)
    return requests.where(is_page_request(F.col("method"), F.col("url"))).select("seq", "ip", "ts", "url")


def web_sessions(spark: SparkSession, tables_dir: str, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Visits per client address with their first and last time, number of pages, entry page and exit page."""
    page = F.struct("ts", "seq", "url")
    visits = sessions(visited_pages(spark, tables_dir), ["ip"], "ts", pause_ms,
                      [Agg("pages", "count", F.lit(1)), Agg("entry", "min", page), Agg("exit", "max", page)])
    return visits.select("ip", F.col("first_t").alias("session_start"), F.col("last_t").alias("session_end"), "pages",
                         F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url"))


def page_flow(spark: SparkSession, tables_dir: str, pause_ms: int = PAUSE_MS) -> DataFrame:
    """How often visitors go from one page to the next, and the share of the page's requests that go on so."""
    pages = with_time_chunks(visited_pages(spark, tables_dir), ["ip"], "ts", name="part", order="seq")
    before = [Agg("from_url", "last", "url", inclusive=False), Agg("from_ts", "last", "ts", inclusive=False)]
    steps = running(pages, ["ts", "seq"], before, by=["ip"], chunk=F.col("part"))
    moves = (steps.where(F.col("ts") - F.col("from_ts") <= pause_ms)
                  .groupBy("from_url", F.col("url").alias("to_url")).agg(F.count(F.lit(1)).alias("moves")))
    requests = pages.groupBy(F.col("url").alias("from_url")).agg(F.count(F.lit(1)).alias("requests"))
    return moves.join(requests, "from_url").select("from_url", "to_url", "moves", (F.col("moves") / F.col("requests")).alias("share"))
