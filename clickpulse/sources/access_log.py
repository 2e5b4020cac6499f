"""Parse raw web-server access-log lines into typed request rows.

A line is ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url`` split on single
spaces.  Empty fields at its end are dropped, others stay, and nothing else is
trimmed.  It is valid when at least seven fields remain and field 3 is a real calendar time in UTC; fields 2 and 4 are ignored.
Everything is native column expressions, so parsing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
#: The time field read as UTC whatever the session time zone: an explicit offset is appended.
TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss Z"
#: URL endings of static files that the page ranking leaves out (case-sensitive).
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def log_time_ms(text: Column) -> Column:
    """Epoch ms of ``dd/MM/yyyy:HH:mm:ss`` in UTC, null unless exactly that form and a real time."""
    parsed = F.unix_millis(F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIME_FORMAT)))
    return F.when(text.rlike(TIME_PATTERN), parsed)


def with_parsed_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``ip, user_id, ts, method, url`` and ``valid`` to every line."""
    parts = F.split(F.rtrim(F.col(line)), " ", -1)
    ts = log_time_ms(F.get(parts, 3))
    valid = (F.size(parts) >= 7) & ts.isNotNull()
    return lines.select(
        "*",
        F.get(parts, 0).alias("ip"), F.get(parts, 1).alias("user_id"), ts.alias("ts"),
        F.get(parts, 5).alias("method"), F.get(parts, 6).alias("url"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_access_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (requests, rejects).

    ``requests`` has ``seq, ip, user_id, ts, method, url``; ``rejects`` keeps
    the ``seq`` and text of every line that does not parse.
    """
    tagged = with_parsed_fields(lines)
    requests = tagged.where("valid").select("seq", "ip", "user_id", "ts", "method", "url")
    rejects = tagged.where(~F.col("valid")).select("seq", "line")
    return requests, rejects


def is_page_request(method: Column, url: Column) -> Column:
    """``GET`` requests whose URL does not end in a static-file suffix."""
    static = None
    for suffix in STATIC_SUFFIXES:
        ends = url.endswith(suffix)
        static = ends if static is None else (static | ends)
    return (method == F.lit("GET")) & ~static
