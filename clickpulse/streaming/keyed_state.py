"""Per-key running operators on streams, with bounded state between micro-batches.

``applyInPandasWithState`` hands each key's new rows of a micro-batch to a
vectorised step together with the key's state; the step sorts them by
arrival position, computes its outputs with pandas, and keeps only what the
next rows need (a count, a running maximum, the last value, the last few
values).  Arrivals must reach the stream in arrival order across micro-batches
(as files or topic offsets do); within a micro-batch any order is fine.

The step functions mirror the batch operators of :mod:`clickpulse.plans.sensors`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


@dataclass(frozen=True)
class KeyedStep:
    """A vectorised step: ``(rows sorted by seq, state or None) -> (output rows, new state)``."""

    fn: Callable[[pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]]
    output_schema: str
    state_schema: str
    columns: tuple[str, ...]


def run_keyed(stream: DataFrame, step: KeyedStep, key: str = "id") -> DataFrame:
    """Apply ``step`` per key with state carried across micro-batches (append output)."""
    def func(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        out, new_state = step.fn(rows.reset_index(drop=True), state.get if state.exists else None)
        state.update(new_state)
        yield out

    return (stream.select(key, *[c for c in step.columns if c != key])
                  .groupBy(key)
                  .applyInPandasWithState(func, step.output_schema, step.state_schema, "append",
                                          GroupStateTimeout.NoTimeout))


def _running_count(rows: pd.DataFrame, state):
    before = state[0] if state else 0
    n = before + np.arange(1, len(rows) + 1)
    return pd.DataFrame({"seq": rows["seq"], "id": rows["id"], "running_cnt": n}), (int(n[-1]),)


RUNNING_COUNT = KeyedStep(_running_count, "seq long, id string, running_cnt long", "cnt long", ("id", "seq"))


def _rolling_max_by(rows: pd.DataFrame, state):
    rows = rows[rows["temperature"].notna()].reset_index(drop=True)
    best_t, best_seq, best_ts = state if state else (-np.inf, None, None)
    out_seq, out_ts, out_t = [], [], []
    for seq, ts, t in zip(rows["seq"], rows["ts"], rows["temperature"]):
        if t > best_t:
            best_t, best_seq, best_ts = float(t), int(seq), None if pd.isna(ts) else int(ts)
        out_seq.append(best_seq)
        out_ts.append(best_ts)
        out_t.append(best_t)
    out = pd.DataFrame({"seq": rows["seq"], "id": rows["id"], "max_seq": out_seq,
                        "max_ts": pd.array(out_ts, dtype="Int64"), "max_temperature": out_t})
    return out, (float(best_t), best_seq, best_ts)


ROLLING_MAX_BY = KeyedStep(_rolling_max_by, "seq long, id string, max_seq long, max_ts long, max_temperature double",
                           "t double, seq long, ts long", ("id", "seq", "ts", "temperature"))


def _jump_alert(rows: pd.DataFrame, state, jump: float = 2.0):
    rows = rows[rows["temperature"].notna()].reset_index(drop=True)
    temps = rows["temperature"].to_numpy(dtype=float)
    prev = np.concatenate([[state[0] if state else np.nan], temps[:-1]])
    hit = np.abs(temps - prev) > jump
    out = pd.DataFrame({"seq": rows["seq"][hit], "id": rows["id"][hit], "prev_temperature": prev[hit],
                        "temperature": temps[hit]})
    return out, ((float(temps[-1]),) if len(temps) else state or (float("nan"),))


JUMP_ALERT = KeyedStep(_jump_alert, "seq long, id string, prev_temperature double, temperature double",
                       "last double", ("id", "seq", "temperature"))


def _sliding_count_window(rows: pd.DataFrame, state, size: int = 10, slide: int = 2):
    rows = rows[rows["temperature"].notna()].reset_index(drop=True)
    n0, recent = (state[0], list(state[1])) if state else (0, [])
    temps = recent + list(rows["temperature"])
    out = {"id": [], "seq": [], "n": [], "avg_temp": []}
    for i, (seq, ident) in enumerate(zip(rows["seq"], rows["id"])):
        n = n0 + i + 1
        if n % slide == 0:
            window = temps[max(0, len(recent) + i + 1 - size): len(recent) + i + 1]
            out["id"].append(ident)
            out["seq"].append(seq)
            out["n"].append(n)
            out["avg_temp"].append(float(np.mean(window)))
    return pd.DataFrame(out), (n0 + len(rows), temps[-(size - 1):] if size > 1 else [])


SLIDING_COUNT_WINDOW = KeyedStep(_sliding_count_window, "id string, seq long, n long, avg_temp double",
                                 "n long, recent array<double>", ("id", "seq", "temperature"))


def _count_average_changelog(rows: pd.DataFrame, state):
    cnt, total, n = state if state else (0, 0.0, 0)
    out = {"seq": [], "is_add": [], "id": [], "cnt": [], "avg_temp": []}
    for seq, ident, t in zip(rows["seq"], rows["id"], rows["temperature"]):
        if cnt:
            out["seq"].append(seq)
            out["is_add"].append(False)
            out["id"].append(ident)
            out["cnt"].append(cnt)
            out["avg_temp"].append(total / n if n else None)
        cnt += 1
        if pd.notna(t):
            total, n = total + float(t), n + 1
        out["seq"].append(seq)
        out["is_add"].append(True)
        out["id"].append(ident)
        out["cnt"].append(cnt)
        out["avg_temp"].append(total / n if n else None)
    return pd.DataFrame(out), (cnt, total, n)


COUNT_AVERAGE_CHANGELOG = KeyedStep(_count_average_changelog,
                                    "seq long, is_add boolean, id string, cnt long, avg_temp double",
                                    "cnt long, total double, n long", ("id", "seq", "temperature"))


def _top_two(rows: pd.DataFrame, state, n: int = 2):
    temps = sorted((list(state[0]) if state else []) + list(rows["temperature"].dropna().astype(float)),
                   reverse=True)[:n]
    ident = rows["id"].iloc[0]
    out = pd.DataFrame({"id": [ident] * len(temps), "rank": list(range(1, len(temps) + 1)), "temperature": temps})
    return out, (temps,)


TOP_TWO = KeyedStep(_top_two, "id string, rank int, temperature double", "top array<double>",
                    ("id", "seq", "temperature"))


def timer_followups_stream(stream: DataFrame, delay_ms: int = 10, watermark_delay: str = "1 second") -> DataFrame:
    """Follow-up events from event-time timers set ``delay_ms`` after each reading.

    Each sensor's state holds its pending timer times, deduplicated.  Rows
    behind the watermark are dropped by Spark before they reach the state
    function, so a new timer always lies ahead of the watermark and fires
    once, when the watermark passes it.
    """
    events = (stream.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
                    .withColumn("event_time", F.timestamp_millis("ts"))
                    .withWatermark("event_time", watermark_delay))

    def func(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending = set(state.get[0]) if state.exists else set()
        for pdf in batches:
            pending |= {int(t) + delay_ms for t in pdf["ts"]}
        mark = state.getCurrentWatermarkMs()
        due = sorted(t for t in pending if t <= mark)
        pending -= set(due)
        if pending:
            state.update((sorted(pending),))
            state.setTimeoutTimestamp(min(pending))
        else:
            state.remove()
        yield pd.DataFrame({"id": [k[0]] * len(due), "fire_ts": due, "id_length": [len(k[0])] * len(due)})

    return (events.groupBy("id").applyInPandasWithState(
        func, "id string, fire_ts long, id_length int", "pending array<long>", "append",
        GroupStateTimeout.EventTimeTimeout))


def pending_timer_followups(spark, checkpoint: str) -> DataFrame:
    """Timers still pending in a stopped follow-up stream: they fire when the input ends."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.id").alias("id"), F.explode("value.groupState.pending").alias("fire_ts")) \
                .withColumn("id_length", F.char_length("id").cast("int"))


def rising_alert_stream(stream: DataFrame, interval_ms: int = 10_000, watermark_delay: str = "1 second") -> DataFrame:
    """Alerts when a sensor keeps rising for ``interval_ms`` of event time, with event-time timers.

    The first rise after a fall arms a timer at ``ts + interval_ms``; a fall
    at or before that time cancels it, a later fall or the watermark passing
    it fires the alert, once per run.  Compare with
    :func:`clickpulse.plans.sensors.rising_alert`: rows behind the watermark
    are dropped here, so on out-of-order input the stream can miss a fall.
    """
    events = (stream.where(F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
                    .withColumn("event_time", F.timestamp_millis("ts"))
                    .withWatermark("event_time", watermark_delay))

    def func(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, arm_seq, alert_ts, fired = state.get if state.exists else (None, None, None, False)
        alerts = []
        for pdf in batches:
            for seq, ts, temp in pdf.sort_values("seq")[["seq", "ts", "temperature"]].itertuples(index=False):
                if last is not None and temp < last:
                    if arm_seq is not None and not fired and ts > alert_ts:
                        alerts.append((arm_seq, alert_ts))
                    arm_seq, alert_ts, fired = None, None, False
                elif last is not None and temp > last and arm_seq is None:
                    arm_seq, alert_ts = int(seq), int(ts) + interval_ms
                last = float(temp)
        if arm_seq is not None and not fired and alert_ts <= state.getCurrentWatermarkMs():
            alerts.append((arm_seq, alert_ts))
            fired = True
        state.update((last, arm_seq, alert_ts, fired))
        if arm_seq is not None and not fired:
            state.setTimeoutTimestamp(alert_ts)
        yield pd.DataFrame({"id": [k[0]] * len(alerts), "arm_seq": [a[0] for a in alerts],
                            "alert_ts": [a[1] for a in alerts]})

    return (events.groupBy("id").applyInPandasWithState(
        func, "id string, arm_seq long, alert_ts long", "last double, arm_seq long, alert_ts long, fired boolean",
        "append", GroupStateTimeout.EventTimeTimeout))


def pending_rising_alerts(spark, checkpoint: str) -> DataFrame:
    """Armed alerts of a stopped rising-alert stream that fire when the input ends."""
    state = spark.read.format("statestore").load(checkpoint).select("key.id", "value.groupState.*")
    return state.where(F.col("arm_seq").isNotNull() & ~F.col("fired")).select("id", "arm_seq", "alert_ts")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keyed_state_profile_stream(stream: DataFrame, recent: int = 5, threshold: float = 37.0) -> DataFrame:
    """Per-sensor profile kept in value, list and map state (``update`` output).

    ``cnt`` is a value state, the last ``recent`` temperatures a list state and
    the last temperature per ``high``/``low`` tag a map state, all bounded per
    sensor.  ``transformWithStateInPandas`` needs the RocksDB state store,
    which this sets for the session.
    """
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor

    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    class Profile(StatefulProcessor):
        def init(self, handle) -> None:
            self.count = handle.getValueState("count", "cnt long")
            self.recent = handle.getListState("recent", "seq long, temperature double")
            self.last_by_tag = handle.getMapState("last_by_tag", "tag string", "seq long, temperature double")

        def handleInputRows(self, key, rows, timerValues):
            n = self.count.get()[0] if self.count.exists() else 0
            kept = [(int(a), float(b)) for a, b in self.recent.get()] if self.recent.exists() else []
            for pdf in rows:
                n += len(pdf)
                with_temp = pdf[pdf["temperature"].notna()].sort_values("seq")
                kept = (kept + list(zip(with_temp["seq"].astype(int), with_temp["temperature"].astype(float))))
                kept = sorted(kept)[-recent:]
                for seq, temp in zip(with_temp["seq"], with_temp["temperature"]):
                    tag = "high" if temp > threshold else "low"
                    old = self.last_by_tag.getValue((tag,)) if self.last_by_tag.containsKey((tag,)) else None
                    if old is None or int(seq) > old[0]:
                        self.last_by_tag.updateValue((tag,), (int(seq), float(temp)))
            self.count.update((n,))
            self.recent.clear()
            if kept:
                self.recent.put(kept)
            by_tag = {k[0]: v[1] for k, v in self.last_by_tag.iterator()} if self.last_by_tag.exists() else {}
            yield pd.DataFrame({"id": [key[0]], "cnt": [n], "recent_temperatures": [[t for _, t in kept]],
                                "last_by_tag": [by_tag]})

        def close(self) -> None:
            pass

    return stream.where(F.col("id").isNotNull()).groupBy("id").transformWithStateInPandas(
        statefulProcessor=Profile(),
        outputStructType="id string, cnt long, recent_temperatures array<double>, last_by_tag map<string,double>",
        outputMode="Update", timeMode="None")
