"""Jobs over the shop behaviour log: hot items, page views, unique visitors.

Event time is ``ts`` seconds as epoch ms.  Rows are read in arrival order
(``seq``); a row's lateness bound is the highest event time among rows that
arrived before it, over the whole log before any filter, so a
``(row, window)`` pair counts only when its window ends after that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.hashing import bitmap_slot
from clickpulse.operators.aggregates import salted_count
from clickpulse.operators.ranking import ranking_report, top_n
from clickpulse.operators.running import Agg, chunk_of, running
from clickpulse.operators.windows import in_open_windows, sliding_counts, with_arrival_bound
from clickpulse.session import materialize, scratch_path
from clickpulse.sources.tables import read_table
from clickpulse.streaming.arrivals import StoredArrivals
from clickpulse.streaming.hot_items_exact import exact_hot_items_stream, flush_open_windows
from clickpulse.streaming.jobs import idempotent_batch_writer
from clickpulse.streaming.state_folders import latest_before, write_state

HOUR = 3_600_000
FIVE_MINUTES = 300_000
PAGE_VIEW = "pv"


def page_view_rows(spark: SparkSession, tables_dir: str, columns=("user_id", "item_id")) -> DataFrame:
    """``pv`` rows with event time ``t`` (ms) and lateness bound ``bound``.

    ``bound`` is the highest event time among earlier arrivals, rounded down
    to the slide of five minutes; only rows whose behaviour is exactly ``pv``
    and that have a time are returned.
    """
    log = read_table(spark, tables_dir, "user_behavior")
    log = log.select("seq", *columns, "behavior", (F.col("ts") * F.lit(1000)).alias("t"))
    log = with_arrival_bound(log, "t", FIVE_MINUTES)
    return log.where(F.col("t").isNotNull() & (F.col("behavior") == F.lit(PAGE_VIEW))).drop("behavior")


def hourly_views(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``seq``, ``t``, ``window_end`` and ``columns`` of the ``pv`` rows that arrive before their hour closes."""
    log = read_table(spark, tables_dir, "user_behavior")
    log = log.select("seq", *columns, "behavior", (F.col("ts") * F.lit(1000)).alias("t"))
    return in_open_windows(log, "t", HOUR, F.col("behavior") == F.lit(PAGE_VIEW)).drop("behavior")


def item_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of every item in every one-hour window sliding by five minutes."""
    views = page_view_rows(spark, tables_dir, columns=("item_id",))
    return sliding_counts(views, ["item_id"], "t", HOUR, FIVE_MINUTES, bound="bound")


def hot_items(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most viewed items per sliding hour: item_id, window_end, cnt, row_num."""
    counts = item_view_counts(spark, tables_dir)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("item_id", "window_end", "cnt", "row_num")


def hot_items_sql(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The hot-items ranking as one SQL query over a declared view.

    The view declares the computed event-time column ``event_time`` and the
    watermark base ``bound`` (highest earlier event time).  The SQL first
    counts rows per item, five-minute pane and first counted window -- so a hot
    item's rows fold before anything is expanded -- then expands each of those
    groups to its (at most 12) window ends, sums, and ranks with
    ``ROW_NUMBER``.  It returns the same rows as :func:`hot_items`.
    """
    log = read_table(spark, tables_dir, "user_behavior").select(
        "seq", "item_id", "behavior", (F.col("ts") * F.lit(1000)).alias("t"))
    log = with_arrival_bound(log, "t", FIVE_MINUTES)
    log.select("item_id", "behavior", "bound", F.timestamp_millis("t").alias("event_time")) \
       .createOrReplaceTempView("user_behavior_events")
    return spark.sql(HOT_ITEMS_SQL, args={"n": n, "behavior": PAGE_VIEW})


HOT_ITEMS_SQL = """
WITH counted AS (
    -- A row counts in the windows ending from its first end after the bound to its pane + 1 h.
    SELECT item_id, pane,
           CASE WHEN bound IS NULL THEN pane + 300000
                ELSE greatest(pane + 300000, bound - pmod(bound, 300000) + 300000) END AS first_end
    FROM (SELECT item_id, bound, unix_millis(event_time) - pmod(unix_millis(event_time), 300000) AS pane
          FROM user_behavior_events
          WHERE behavior = :behavior AND event_time IS NOT NULL) rows
),
panes AS (
    -- Rows of one item, pane and first end count alike: fold them before expanding.
    SELECT item_id, pane, first_end, count(*) AS n
    FROM counted WHERE first_end <= pane + 3600000
    GROUP BY item_id, pane, first_end
),
counts AS (
    SELECT item_id, window_end, sum(n) AS cnt
    FROM panes LATERAL VIEW explode(sequence(first_end, pane + 3600000, 300000L)) ends AS window_end
    GROUP BY item_id, window_end
)
SELECT item_id, window_end, cnt, row_num FROM (
    SELECT item_id, window_end, cnt,
           ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS row_num
    FROM counts
) ranked
WHERE row_num <= :n
"""


def hot_items_retract_stream(spark: SparkSession, tables_dir: str, n: int = 5,
                             batch_width: int = 1 << 20) -> DataFrame:
    """Changelog of the top-``n`` ranking per sliding hour as arrivals are processed.

    Arrivals are taken in micro-batches of ``batch_width`` consecutive
    ``seq`` values.  After each batch, every window that received counted
    pairs is ranked again over its counts so far; where the row at a rank
    changed, the old row is retracted (``is_add = false``) and the new one
    inserted.  Replaying the log per window and rank ends in :func:`hot_items`.

    Counts per (item, window, batch) come from the change-point sliding count.
    Counts only grow, so an item's rank can only fall until its own count
    changes.  An item that ranks therefore ranked in the batch of its last
    change, among the ``n`` best of those that changed with it; only these are
    followed through the later batches.
    """
    views = page_view_rows(spark, tables_dir, columns=("item_id",)).withColumn(
        "batch", chunk_of("seq", batch_width))
    per_batch = materialize(sliding_counts(views, ["item_id", "batch"], "t", HOUR, FIVE_MINUTES, bound="bound"))
    w_item = Window.partitionBy("item_id", "window_end").orderBy("batch")
    states = (per_batch
              .withColumn("cnt", F.sum("cnt").over(w_item.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("valid_to", F.lead("batch", 1).over(w_item))
              .withColumnRenamed("batch", "valid_from"))
    touched = materialize(per_batch.select("window_end", "batch").distinct())
    best_first = [F.col("cnt").desc(), F.col("item_id").asc()]
    able = top_n(states, ["window_end", "valid_from"], best_first, n, name="__place").drop("__place")
    at_batch = touched.join(able, "window_end").where(
        (F.col("valid_from") <= F.col("batch")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("batch"))))
    ranked = top_n(at_batch, ["window_end", "batch"], best_first, n)
    ranked = ranked.select("window_end", "batch", "row_num", "item_id", "cnt")
    w_touch = Window.partitionBy("window_end").orderBy("batch")
    steps = touched.withColumn("prev_batch", F.lag("batch", 1).over(w_touch))
    previous = (steps.join(ranked.withColumnRenamed("batch", "prev_batch"), ["window_end", "prev_batch"])
                     .select("window_end", "batch", "row_num", F.col("item_id").alias("old_item"),
                             F.col("cnt").alias("old_cnt")))
    both = ranked.join(previous, ["window_end", "batch", "row_num"], "full_outer")
    changed = (F.col("item_id").isNull() | F.col("old_item").isNull() | (F.col("item_id") != F.col("old_item"))
               | (F.col("cnt") != F.col("old_cnt")))
    diffs = both.where(changed)
    retract = diffs.where(F.col("old_item").isNotNull()).select(
        "window_end", "batch", F.lit(False).alias("is_add"), "row_num",
        F.col("old_item").alias("item_id"), F.col("old_cnt").alias("cnt"))
    insert = diffs.where(F.col("item_id").isNotNull()).select(
        "window_end", "batch", F.lit(True).alias("is_add"), "row_num", "item_id", "cnt")
    return retract.unionByName(insert)


def hot_items_streamed(spark: SparkSession, tables_dir: str, n: int = 5, parts: int = 4) -> DataFrame:
    """The hot-items ranking computed by the exact stream over the log in arrival order.

    The stream takes the log in ``parts`` ranges of ``seq``; each micro-batch
    carries the highest event time and the open windows' counts, ranks the windows
    that closed, and the windows still open at the end are ranked last.  The rows
    equal :func:`hot_items`.
    """
    base = scratch_path(spark, "hot-items-stream")
    arrivals = StoredArrivals(read_table(spark, tables_dir, "user_behavior"), parts)
    arrivals.run(lambda stream: exact_hot_items_stream(stream, idempotent_batch_writer(f"{base}/rankings"), f"{base}/checkpoint", f"{base}/state", n,
                                                       rows=arrivals.rows))
    closed = spark.read.schema("item_id long, window_end long, cnt long, row_num int").parquet(f"{base}/rankings").drop("batch_id")
    return closed.unionByName(flush_open_windows(spark, f"{base}/state", n))


def hot_items_report(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Printable ranking text of the hottest items, one row per window."""
    return ranking_report(hot_items(spark, tables_dir, n), key="item_id", label="item_id")


def page_views(spark: SparkSession, tables_dir: str, parts: int = 2) -> DataFrame:
    """Counted page views per one-hour tumbling window, labelled ``pv``, from a stream over the log.

    The watermark has no delay and moves with every row: a window closes when the
    first row at or after its end arrives.  Each micro-batch takes a range of
    ``seq``, starts from the highest time before it and writes the views that it
    counts, so a replayed batch overwrites itself.
    """
    base = scratch_path(spark, "page-views-stream")
    log = read_table(spark, tables_dir, "user_behavior").select("seq", "behavior", (F.col("ts") * F.lit(1000)).alias("t"))
    arrivals = StoredArrivals(log, parts)
    write = idempotent_batch_writer(f"{base}/views")

    def count(batch: DataFrame, number: int) -> None:
        rows, before = arrivals.rows(batch), latest_before(spark, f"{base}/watermark", number)
        watermark = before.first()["t"] if before else None
        views = in_open_windows(rows, "t", HOUR, F.col("behavior") == F.lit(PAGE_VIEW))
        views = views if watermark is None else views.where(F.col("window_end") > watermark)
        write(views.groupBy("window_end").agg(F.count(F.lit(1)).alias("cnt")), number)
        write_state(rows.agg(F.greatest(F.max("t"), F.lit(watermark).cast("long")).alias("t")), f"{base}/watermark", number)

    arrivals.run(lambda stream: stream.writeStream.foreachBatch(count).option("checkpointLocation", f"{base}/checkpoint")
                                      .trigger(availableNow=True).start())
    views = spark.read.schema("window_end long, cnt long").parquet(f"{base}/views")
    return views.groupBy("window_end").agg(F.sum("cnt").alias("cnt")).select(F.lit("pv").alias("label"), "window_end", "cnt")


def item_window_views(spark: SparkSession, tables_dir: str, salts: int = 16) -> DataFrame:
    """Views per item and tumbling hour, counted in two salted phases.

    A hot item is spread over ``salts`` sub-keys derived from ``seq`` (so a
    retried task salts the same way), counted, and summed back per item.
    """
    counted = hourly_views(spark, tables_dir, "item_id")
    return salted_count(counted, ["item_id", "window_end"], salt_source="seq", salts=salts)


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per one-hour window, labelled ``uv``.

    Deduplicates ``(window, user)`` first -- a partial aggregate on both
    keys -- then counts per window, so no task holds a window's user set.
    """
    counted = hourly_views(spark, tables_dir, "user_id")
    pairs = counted.select("window_end", "user_id").distinct()
    return (pairs.groupBy("window_end").agg(F.count(F.lit(1)).alias("visitors"))
                 .select(F.lit("uv").alias("label"), "window_end", "visitors"))


def unique_visitors_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors seen since the start, read at each window's last arrival.

    For every window, ``s`` is the largest ``seq`` of its counted rows; the
    figure is the number of users whose first counted view has ``seq <= s``.
    First views per user are a grouped minimum; the count up to ``s`` is a
    running count over those first views, in two levels along ``seq``.
    """
    counted = materialize(hourly_views(spark, tables_dir, "user_id").select("seq", "user_id", "window_end"))
    last_seq = counted.groupBy("window_end").agg(F.max("seq").alias("s"))
    first_seen = counted.groupBy("user_id").agg(F.min("seq").alias("seq"))
    marks = (first_seen.select("seq", F.lit(1).alias("new_user"), F.lit(None).cast("long").alias("window_end"))
             .unionByName(last_seq.select(F.col("s").alias("seq"), F.lit(0).alias("new_user"), "window_end")))
    # A window's last row may also be a user's first view; order users first.
    marks = marks.withColumn("__o", F.col("seq") * F.lit(2) + (F.lit(1) - F.col("new_user")))
    totals = running(marks, "__o", [Agg("visitors", "sum", "new_user")], chunk_width=1 << 23)
    return (totals.where(F.col("window_end").isNotNull())
                  .select("window_end", F.col("visitors").cast("long").alias("visitors")))


def unique_visitors_bitmap(spark: SparkSession, tables_dir: str, bits: int = 29) -> DataFrame:
    """Occupied slots of a hashed bitmap per one-hour window.

    The slot of a user hashes the decimal text of ``user_id``; slots are
    deduplicated per window like users are, so colliding users count once.
    """
    counted = hourly_views(spark, tables_dir, "user_id")
    slots = counted.select("window_end", bitmap_slot(F.col("user_id").cast("string"), bits).alias("slot")).distinct()
    return slots.groupBy("window_end").agg(F.count(F.lit(1)).alias("slots"))


def unique_visitors_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per one-hour window.

    The sketch is merged across tasks, so the shuffle carries one sketch per
    window and task, whatever the number of users.
    """
    counted = hourly_views(spark, tables_dir, "user_id")
    return counted.groupBy("window_end").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors_estimate"))


def unique_visitors_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors of the current hour after every counted page view.

    A row raises the count only when it is its user's first counted view in
    that window; the figure is the running sum of those marks per window
    along ``seq``, computed in two levels so a busy hour is split.
    """
    counted = materialize(hourly_views(spark, tables_dir, "user_id").select("seq", "user_id", "window_end"))
    first = counted.groupBy("window_end", "user_id").agg(F.min("seq").alias("__first"))
    marked = materialize(counted.join(first, ["window_end", "user_id"])
                                .select("seq", "window_end", (F.col("seq") == F.col("__first")).cast("int").alias("__new")))
    totals = running(marked, "seq", [Agg("visitors", "sum", "__new")], by=["window_end"])
    return totals.select("seq", "window_end", F.col("visitors").cast("long").alias("visitors"))


def partition_skew_report(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Rows per task after hash-keying the behaviour log by item.

    Each row is sent to the task ``pmod(hash(item_id), partitions)`` -- the
    placement a keyed shuffle gives -- and rows are counted per task, with the
    share of all rows and the ratio to the mean load.
    """
    log = read_table(spark, tables_dir, "user_behavior").select("item_id")
    task = F.pmod(F.hash(F.col("item_id")), F.lit(partitions))
    per_task = log.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())  # one row per task: bounded
    return per_task.select("task", "rows", (F.col("rows") / total).alias("share"),
                           (F.col("rows") * F.lit(partitions) / total).alias("load_vs_mean"))
