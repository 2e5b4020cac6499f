"""Jobs over the typed sensor readings.

``readings`` arrive in ascending ``seq``, which differs from event-time order.
Ids compare exactly as stored (`` 1001`` is not ``1001``).  Every per-sensor
running operator goes through the two-level helpers of
:mod:`clickpulse.operators.running`, so a sensor that reports far more often
than others is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.changelog import changelog
from clickpulse.operators.ranking import top_n
from clickpulse.operators.running import Agg, chunk_of, preceding_frame, prior_max, running, with_time_chunks
from clickpulse.operators.sessions import sessions
from clickpulse.operators.windows import floor_to, tumbling_end
from clickpulse.session import materialize, scratch_path
from clickpulse.sources.tables import read_table
from clickpulse.streaming.arrivals import StoredArrivals
from clickpulse.streaming.state_folders import latest_before, write_state

THRESHOLD = 37.0
HIGH, LOW = "high", "low"
FIVE_SECONDS = 5_000
#: Rows per event-time chunk when a sensor's rows are split by time.
ROWS_PER_CHUNK = 1 << 20


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def known_sensor(df: DataFrame, *required: str) -> DataFrame:
    """Rows with an id and with every ``required`` column present."""
    cond = F.col("id").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


# --- projections, filters and routing -------------------------------------------------

def filter_threshold(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Readings strictly hotter than ``threshold``; null temperatures are not."""
    return readings(spark, tables_dir).where(F.col("temperature") > F.lit(threshold))


def tag_high_low(df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``tag``: ``high`` above the threshold, otherwise (null included) ``low``."""
    return df.withColumn("tag", F.when(F.col("temperature") > F.lit(threshold), F.lit(HIGH)).otherwise(F.lit(LOW)))


def split_stream(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """The main output: every reading with its ``high``/``low`` tag.

    The side outputs are the two tag values; :func:`write_split_outputs`
    writes them in one pass as a table partitioned by tag.
    """
    return tag_high_low(readings(spark, tables_dir), threshold)


def write_split_outputs(tagged: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the high and low side outputs (``tag=high`` / ``tag=low`` folders) in one job."""
    tagged.write.mode(mode).partitionBy("tag").parquet(path)


def connect_streams(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """High readings as warnings with their temperature, the rest as ``normal`` notices.

    Both branches come from one tag, so the table is scanned once.
    """
    tagged = tag_high_low(readings(spark, tables_dir), threshold)
    high = F.col("tag") == F.lit(HIGH)
    return tagged.select(
        "seq", "id",
        F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, F.lit("high temperature warning!")).otherwise(F.lit("normal")).alias("message"))


def union_high_low_all(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """``high UNION ALL low UNION ALL all``: every reading exactly twice.

    High and low partition the readings, so the union is produced in one
    scan by emitting each row once for its branch and once for ``all``.
    """
    tagged = tag_high_low(readings(spark, tables_dir), threshold)
    branches = tagged.withColumn("__branch", F.explode(F.array(F.col("tag"), F.lit("all"))))
    return branches.select("seq", "id", "ts", "temperature")


def select_sensor_rows(spark: SparkSession, tables_dir: str, sensor: str = "1001") -> DataFrame:
    """Readings of one sensor, selected in SQL through a named view."""
    readings(spark, tables_dir).createOrReplaceTempView("readings")
    return spark.sql("SELECT seq, id, ts, temperature FROM readings WHERE id = :sensor", args={"sensor": sensor})


# --- aggregations ----------------------------------------------------------------------

def group_count_avg(spark: SparkSession, tables_dir: str, parts: int = 2) -> DataFrame:
    """Rows and mean non-null temperature per sensor, kept up to date by a stream over the readings.

    Each micro-batch reduces its own readings to a row per sensor and adds these
    to the table that the batch before it left, so the result so far can be read
    at any time and a replayed batch overwrites itself.
    """
    base = scratch_path(spark, "sensor-averages")
    arrivals = StoredArrivals(readings(spark, tables_dir).select("seq", "id", "temperature"), parts)

    def update(batch: DataFrame, number: int) -> None:
        new = known_sensor(arrivals.rows(batch)).select("id", F.lit(1).cast("long").alias("cnt"), F.col("temperature").alias("total"),
                                                        F.col("temperature").isNotNull().cast("long").alias("measured"))
        before = latest_before(spark, f"{base}/sums", number)
        sums = (new if before is None else new.unionByName(before)).groupBy("id").agg(*[F.sum(c).alias(c) for c in ("cnt", "total", "measured")])
        write_state(sums, f"{base}/sums", number)

    arrivals.run(lambda stream: stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{base}/checkpoint")
                                      .trigger(availableNow=True).start())
    return latest_before(spark, f"{base}/sums", parts).select("id", "cnt", (F.col("total") / F.nullif("measured", F.lit(0))).alias("avg_temp"))


def table_agg_top2(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` highest temperatures per sensor as ranked rows, duplicates counted."""
    rows = known_sensor(readings(spark, tables_dir), "temperature")
    ranked = top_n(rows, ["id"], [F.col("temperature").desc(), F.col("seq").asc()], n, name="rank")
    return ranked.select("id", "rank", "temperature")


def latest_temperature(df: DataFrame) -> DataFrame:
    """Temperature of each id's latest arrival among rows with a temperature."""
    rows = known_sensor(df, "temperature")
    return rows.groupBy("id").agg(F.max_by("temperature", "seq").alias("temperature"))


def latest_temperature_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the ``sensor_temperature`` hash after writing every reading in order."""
    return latest_temperature(readings(spark, tables_dir))


def merge_latest(target: DataFrame, latest: DataFrame) -> DataFrame:
    """``target`` after upserting ``latest`` by sensor id: update known, insert new.

    Both sides hold one row per sensor, so this is a join of two small
    tables; replaying the same ``latest`` gives the same table again.
    """
    t = target.alias("t")
    n = latest.alias("n")
    merged = t.join(n, F.col("t.sensor_id") == F.col("n.id"), "full_outer")
    return merged.select(
        F.coalesce(F.col("t.sensor_id"), F.col("n.id")).alias("sensor_id"),
        F.when(F.col("n.id").isNotNull(), F.col("n.temperature")).otherwise(F.col("t.temperature"))
         .alias("temperature"))


def sensor_temperature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sensor temperature table after merging each sensor's latest reading."""
    target = read_table(spark, tables_dir, "sensor_temperature")
    return merge_latest(target, latest_temperature(readings(spark, tables_dir)))


def export_sensor_csv(spark: SparkSession, tables_dir: str, sensor: str = "1009") -> DataFrame:
    """The rows one sensor appends to the CSV sink: id and temperature."""
    return readings(spark, tables_dir).where(F.col("id") == F.lit(sensor)).select("id", "temperature")


# --- running operators along arrival order --------------------------------------------

def running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1, 2, 3, ... per sensor in arrival order."""
    rows = known_sensor(readings(spark, tables_dir)).select("seq", "id")
    out = running(rows, "seq", [Agg("running_cnt", "count", F.lit(1))], by=["id"])
    return out.select("seq", "id", F.col("running_cnt").cast("long").alias("running_cnt"))


def rolling_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole hottest reading of the sensor so far; the earliest arrival wins ties."""
    rows = known_sensor(readings(spark, tables_dir), "temperature")
    best = F.struct(F.col("temperature").alias("t"), (-F.col("seq")).alias("neg_seq"), F.col("ts").alias("ts"))
    out = running(rows, "seq", [Agg("__best", "max", best)], by=["id"])
    return out.select("seq", "id", (-F.col("__best.neg_seq")).alias("max_seq"), F.col("__best.ts").alias("max_ts"),
                      F.col("__best.t").alias("max_temperature"))


def rolling_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature so far, reported with the current reading's own ``ts``."""
    rows = known_sensor(readings(spark, tables_dir), "temperature")
    out = running(rows, "seq", [Agg("max_temperature", "max", "temperature")], by=["id"])
    return out.select("seq", "id", "ts", "max_temperature")


def with_previous_temperature(rows: DataFrame) -> DataFrame:
    """Add ``prev_temperature``: the temperature of the sensor's previous row."""
    return running(rows, "seq", [Agg("prev_temperature", "last", "temperature")], by=["id"], inclusive=False)


def jump_alert(spark: SparkSession, tables_dir: str, jump: float = 2.0) -> DataFrame:
    """Readings that differ from the sensor's previous one by strictly more than ``jump``."""
    rows = known_sensor(readings(spark, tables_dir), "temperature").select("seq", "id", "temperature")
    prev = with_previous_temperature(rows)
    return (prev.where(F.abs(F.col("temperature") - F.col("prev_temperature")) > F.lit(jump))
                .select("seq", "id", "prev_temperature", "temperature"))


def rising_alert(spark: SparkSession, tables_dir: str, interval_ms: int = 10_000) -> DataFrame:
    """One alert per run of rises that lasts ``interval_ms`` of event time without a fall.

    A sensor's rows are cut into runs ending at each fall; the run's first
    rise arms a timer at its ``ts + interval_ms``, and the alert fires unless
    the fall ending the run comes at or before then.  Runs are numbered by a
    running count of falls, so each run is a grouped aggregate.
    """
    rows = known_sensor(readings(spark, tables_dir), "ts", "temperature").select("seq", "id", "ts", "temperature")
    prev = materialize(with_previous_temperature(rows))
    flagged = (prev.withColumn("rise", F.col("temperature") > F.col("prev_temperature"))
                   .withColumn("fall", F.col("temperature") < F.col("prev_temperature")))
    runs = running(flagged, "seq", [Agg("run", "sum", F.col("fall").cast("long"))], by=["id"], inclusive=False)
    per_run = runs.groupBy("id", F.coalesce(F.col("run"), F.lit(0)).alias("run")).agg(
        F.min(F.when(F.col("rise"), F.struct("seq", "ts"))).alias("arm"),
        F.max(F.when(F.col("fall"), F.col("ts"))).alias("fall_ts"))
    alerts = (per_run.where(F.col("arm").isNotNull())
                     .select("id", "fall_ts", F.col("arm.seq").alias("arm_seq"),
                             (F.col("arm.ts") + F.lit(interval_ms)).alias("alert_ts")))
    return (alerts.where(F.col("fall_ts").isNull() | (F.col("fall_ts") > F.col("alert_ts")))
                  .select("id", "arm_seq", "alert_ts"))


def keyed_timer_followups(spark: SparkSession, tables_dir: str, delay_ms: int = 10) -> DataFrame:
    """One follow-up per sensor and distinct timer time ``ts + delay_ms``, with the id's length."""
    rows = known_sensor(readings(spark, tables_dir), "ts")
    timers = rows.select("id", (F.col("ts") + F.lit(delay_ms)).alias("fire_ts")).distinct()
    return timers.select("id", "fire_ts", F.char_length("id").cast("int").alias("id_length"))


def keyed_state_profile(spark: SparkSession, tables_dir: str, recent: int = 5) -> DataFrame:
    """Per-sensor state as a keyed job would hold it: a value, a list and a map.

    ``cnt`` (value state) counts the sensor's readings; ``recent_temperatures``
    (list state) holds its last ``recent`` temperatures in arrival order;
    ``last_by_tag`` (map state) maps ``high``/``low`` to the last temperature
    seen with that tag.  The list is built from a group limit, so no task
    collects a sensor's whole history.
    """
    rows = tag_high_low(known_sensor(readings(spark, tables_dir)))
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
    latest = top_n(rows.where(F.col("temperature").isNotNull()), ["id"], [F.col("seq").desc()], recent, name="__r")
    recent_list = latest.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "temperature"))), lambda s: s["temperature"])
         .alias("recent_temperatures"))
    by_tag = (rows.where(F.col("temperature").isNotNull()).groupBy("id", "tag")
                  .agg(F.max_by("temperature", "seq").alias("last"))
                  .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("tag", "last"))).alias("last_by_tag")))
    return counts.join(recent_list, "id", "left").join(by_tag, "id", "left")


def group_stats_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retract-and-add changelog of the running per-sensor count and average.

    After each row the sensor's result is ``cnt`` and ``avg_temp`` so far;
    the row emits a retraction of the previous result (unless it is the
    sensor's first) and the new result.  The retraction carries the very number
    that was added before, not one summed up again.
    """
    rows = known_sensor(readings(spark, tables_dir)).select("seq", "id", "temperature")
    stats = running(rows, "seq", [Agg("cnt", "count", F.lit(1)), Agg("s", "sum", "temperature"), Agg("n", "count", "temperature")], by=["id"])
    results = stats.select("seq", "id", F.col("cnt").cast("long").alias("cnt"), (F.col("s") / F.nullif(F.col("n"), F.lit(0))).alias("avg_temp"))
    return changelog(materialize(results), ["id"], "seq", ["cnt", "avg_temp"]).select("seq", "is_add", "id", "cnt", "avg_temp")


def event_time_watermark(spark: SparkSession, tables_dir: str, delay_ms: int = 1_000) -> DataFrame:
    """The watermark after every reading: highest ``ts`` so far minus the delay, minus 1 ms."""
    rows = readings(spark, tables_dir).where(F.col("ts").isNotNull()).select("seq", "ts")
    out = running(rows, "seq", [Agg("__max", "max", "ts")])
    return out.select("seq", (F.col("__max") - F.lit(delay_ms + 1)).alias("watermark"))


def moving_stats(spark: SparkSession, tables_dir: str, rows_before: int = 2, delay_ms: int = 5_000) -> DataFrame:
    """Count and mean over each reading and the two before it, in event time per sensor.

    Event time is ``ts`` cut to whole seconds; a row below the watermark of
    the rows before it (their highest time minus ``delay_ms``) is dropped.
    The frame is evaluated inside chunks of equal size along event time, with the
    last rows of the previous chunks carried in, so neither a busy sensor nor a
    busy second lands in one task.
    """
    rows = known_sensor(readings(spark, tables_dir), "ts").select(
        "seq", "id", floor_to(F.col("ts"), 1000).alias("t"), "temperature")
    rows = running(rows, "seq", [Agg("__m", "max", "t")], by=[], inclusive=False)
    kept = rows.where(F.col("__m").isNull() | (F.col("t") >= F.col("__m") - F.lit(delay_ms))).drop("__m")

    def frame_aggs(frame):
        return [F.count(F.lit(1)).over(frame).alias("cnt"), F.avg("temperature").over(frame).alias("avg_temp")]

    kept = with_time_chunks(kept, ["id"], "t", ROWS_PER_CHUNK, name="__tc", order="seq", rows=readings(spark, tables_dir).count())
    out = preceding_frame(kept, ["id"], ["t", "seq"], rows_before, frame_aggs, chunk=F.col("__tc"))
    return out.select("seq", "id", "t", F.col("cnt").cast("long").alias("cnt"), "avg_temp")


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``n``: the row's number 1, 2, 3, ... within its sensor in arrival order."""
    out = running(rows, "seq", [Agg("n", "count", F.lit(1))], by=["id"])
    return out.withColumn("n", F.col("n").cast("long"))


def sliding_count_window(spark: SparkSession, tables_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """At every ``slide``-th reading of a sensor, the mean of its last ``size`` readings."""
    rows = known_sensor(readings(spark, tables_dir), "temperature").select("seq", "id", "temperature")

    def frame_aggs(frame):
        return [F.avg("temperature").over(frame).alias("avg_temp")]

    avg = materialize(preceding_frame(rows, ["id"], ["seq"], size - 1, frame_aggs, chunk=chunk_of("seq", 1 << 22)))
    return (numbered(avg).where(F.pmod(F.col("n"), F.lit(slide)) == 0)
                         .select("id", "seq", "n", "avg_temp"))


def tumbling_count_window(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Mean temperature of each complete block of ``size`` consecutive readings per sensor."""
    rows = numbered(known_sensor(readings(spark, tables_dir), "temperature").select("seq", "id", "temperature"))
    blocks = rows.withColumn("block", ((F.col("n") - F.lit(1)) / F.lit(size)).cast("long") + F.lit(1))
    per_block = blocks.groupBy("id", "block").agg(
        F.count(F.lit(1)).alias("__c"), F.max("seq").alias("last_seq"), F.avg("temperature").alias("avg_temp"))
    return per_block.where(F.col("__c") == size).select("id", "block", "last_seq", "avg_temp")


def session_window(spark: SparkSession, tables_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Per-sensor sessions: a gap of more than ``gap_ms`` between readings starts a new one."""
    rows = known_sensor(readings(spark, tables_dir), "ts")
    found = sessions(rows, ["id"], "ts", gap_ms, [Agg("cnt", "count", F.lit(1)), Agg("total", "sum", "temperature"), Agg("n", "count", "temperature")],
                     target_rows=ROWS_PER_CHUNK)
    return found.select("id", F.col("first_t").alias("session_start"), (F.col("last_t") + gap_ms).alias("session_end"), "cnt",
                        (F.col("total") / F.nullif(F.col("n"), F.lit(0))).alias("avg_temp"))


def sensor_minute_series(spark: SparkSession, tables_dir: str, step_ms: int = 60_000, reach_ms: int = 600_000) -> DataFrame:
    """One temperature per sensor and minute mark: the latest reading at or before it and less than ten minutes old.

    A sensor's readings between two marks are reduced to the latest first, which
    then stands for the marks it reaches, so no sensor's history is sorted.
    """
    rows = known_sensor(readings(spark, tables_dir), "ts", "temperature")
    next_mark = floor_to(F.col("ts") + (step_ms - 1), step_ms)
    latest = rows.groupBy("id", next_mark.alias("mark")).agg(F.max(F.struct("ts", "seq", "temperature")).alias("r"))
    marks = F.sequence(F.col("mark"), floor_to(F.col("r.ts") + (reach_ms - 1), step_ms), F.lit(step_ms).cast("long"))
    series = latest.select("id", "r", F.explode(marks).alias("minute_ts")).groupBy("id", "minute_ts").agg(F.max("r").alias("r"))
    return series.select("id", "minute_ts", "r.temperature", F.col("r.ts").alias("reading_ts"))


# --- event-time windows with lateness ------------------------------------------------

def _five_second_rows(spark: SparkSession, tables_dir: str, *required: str) -> DataFrame:
    """Kept rows with ``window_end`` (5 s by ts) and ``m``: the highest earlier kept ts."""
    rows = known_sensor(readings(spark, tables_dir), "ts", *required)
    rows = prior_max(rows, "ts", name="m")
    return rows.withColumn("window_end", tumbling_end(F.col("ts"), FIVE_SECONDS))


def lateness_tag(window_end, m, delay_ms: int, lateness_ms: int):
    """``dropped`` / ``late`` / ``on_time`` of a row against the highest earlier time ``m``."""
    return (F.when(m.isNotNull() & (window_end + F.lit(delay_ms + lateness_ms) <= m), F.lit("dropped"))
             .when(m.isNotNull() & (window_end + F.lit(delay_ms) <= m), F.lit("late"))
             .otherwise(F.lit("on_time")))


def late_reading_tags(spark: SparkSession, tables_dir: str, delay_ms: int = 1_000, lateness_ms: int = 500) -> DataFrame:
    """Every reading tagged on time, late (within the allowed lateness) or dropped."""
    rows = readings(spark, tables_dir).where(F.col("ts").isNotNull())
    rows = prior_max(rows, "ts", name="m").withColumn("window_end", tumbling_end(F.col("ts"), FIVE_SECONDS))
    return rows.select("seq", "id", "ts", lateness_tag(F.col("window_end"), F.col("m"), delay_ms, lateness_ms).alias("tag"))


def window_counts_with_lateness(spark: SparkSession, tables_dir: str, delay_ms: int = 1_000,
                                lateness_ms: int = 500) -> DataFrame:
    """Final count per sensor and 5 s window, late rows within the lateness included."""
    rows = _five_second_rows(spark, tables_dir)
    tag = lateness_tag(F.col("window_end"), F.col("m"), delay_ms, lateness_ms)
    kept = rows.withColumn("tag", tag).where(F.col("tag") != "dropped")
    return kept.groupBy("id", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.count(F.when(F.col("tag") == "late", 1)).alias("late_cnt"))


def tumbling_max_by_outputs(spark: SparkSession, tables_dir: str, delay_ms: int = 1_000,
                            lateness_ms: int = 500) -> tuple[DataFrame, DataFrame]:
    """(hottest reading per sensor and 5 s window, rows diverted as too late)."""
    rows = _five_second_rows(spark, tables_dir, "temperature")
    tagged = rows.withColumn("tag", lateness_tag(F.col("window_end"), F.col("m"), delay_ms, lateness_ms))
    counted = tagged.where(F.col("tag") != "dropped")
    best = counted.groupBy("id", "window_end").agg(F.max_by(
        F.struct("seq", "ts", "temperature"), F.struct(F.col("temperature"), -F.col("seq"))).alias("b"))
    result = best.select("id", "window_end", "b.seq", "b.ts", "b.temperature")
    late = tagged.where(F.col("tag") == "dropped").select("seq", "id", "ts", "temperature")
    return result, late


def tumbling_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hottest reading per sensor per 5 s window after all late updates."""
    return tumbling_max_by_outputs(spark, tables_dir)[0]


def tumbling_max_by_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output of :func:`tumbling_max_by`: readings too late for their window."""
    return tumbling_max_by_outputs(spark, tables_dir)[1]


def tumbling_stats(spark: SparkSession, tables_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Count and mean per sensor and 5 s window, written in SQL over a declared view.

    The view declares the computed event-time column ``t`` (``ts`` cut to
    whole seconds) and the watermark base ``m``; the SQL drops rows whose
    window closed ``delay_ms`` before ``m``.
    """
    rows = known_sensor(readings(spark, tables_dir), "ts").withColumn("t", floor_to(F.col("ts"), 1000))
    prior_max(rows, "t", name="m").createOrReplaceTempView("readings_with_event_time")
    return spark.sql("""
        SELECT id, unix_millis(window.end) AS window_end, count(*) AS cnt, avg(temperature) AS avg_temp
        FROM (SELECT id, temperature, m, window(timestamp_millis(t), '5 seconds') AS window
              FROM readings_with_event_time) w
        WHERE m IS NULL OR unix_millis(window.end) + :delay > m
        GROUP BY id, window.end
    """, args={"delay": delay_ms})


def processing_time_window(spark: SparkSession, tables_dir: str, size: str = "10 seconds") -> DataFrame:
    """Count and temperature sum per sensor in tumbling windows of processing time.

    Processing time is the clock when the row is processed
    (``current_timestamp()``); in a stream each micro-batch gets its own.
    """
    rows = known_sensor(readings(spark, tables_dir)).withColumn("proc_time", F.current_timestamp())
    out = rows.groupBy("id", F.window("proc_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("temperature").alias("temperature_sum"))
    return out.select("id", F.unix_millis(F.col("w.end")).alias("window_end"), "cnt", "temperature_sum")
