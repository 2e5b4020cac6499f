"""Matching by key and time, sessions and repeated loads against plain Python over made-up rows."""

from __future__ import annotations

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import matching, partitioning
from clickpulse.operators.running import Agg, with_time_chunks
from clickpulse.operators.sessions import sessions
from clickpulse.plans import daily, journeys, sensors
from clickpulse.sources.tables import READINGS, USER_BEHAVIOR, read_table
from tests.compare import assert_same_rows


def made_up_events(seed: int, count: int, busy: float = 0.6) -> list[tuple]:
    """``seq, k, t``: one key and one time hold many events, some keys and times are null."""
    rng = random.Random(seed)
    return [(seq, "busy" if rng.random() < busy else rng.choice(["a", "b", "c", None]), rng.choice([7, 7, None, *range(60)])) for seq in range(count)]


@pytest.mark.parametrize("chunk", [1 << 20, 20])
def test_latest_event_at_or_before(spark, monkeypatch, chunk):
    monkeypatch.setattr(matching, "ROWS_PER_CHUNK", chunk)
    rows, events = made_up_events(1, 300), made_up_events(2, 200)
    left = spark.createDataFrame([(*r, "x") for r in rows], "seq long, k string, t long, extra string")
    right = spark.createDataFrame([(*e, f"v{e[0]}" if e[0] % 3 else None) for e in events], "seq long, k string, t long, v string")
    expected = []
    for seq, k, t in rows:
        if k is not None and t is not None:
            before = [(et, es) for es, ek, et in events if ek == k and et is not None and et <= t]
            found = max(before, default=None)
            expected.append((seq, k, t, "x", f"v{found[1]}" if found and found[1] % 3 else None))
    assert_same_rows(matching.with_latest_event(left, right, ["k"], "t", ["v"]).collect(), expected)


def test_rows_without_follow_up(spark):
    rows, later = made_up_events(3, 200, busy=0.2), made_up_events(4, 60, busy=0.2)
    schema = "seq long, k string, t long"
    for within in (1, 5, 1000):
        found = matching.without_follow_up(spark.createDataFrame(rows, schema), spark.createDataFrame(later, schema), ["k"], "t", within)
        expected = [(s, k, t) for s, k, t in rows
                    if k is None or t is None or not any(fk == k and ft is not None and t <= ft <= t + within for _, fk, ft in later)]
        assert_same_rows(found.collect(), expected)


def test_stages_count_in_their_order(spark):
    rows = [("u", "one", 5), ("u", "two", 4), ("u", "two", 5), ("u", "three", 5), ("v", "one", 9), ("v", "two", 8), ("v", "three", 10),
            ("w", "two", 1), (None, "one", 1), (None, "two", 2), ("u", "one", 7)]
    found = matching.stage_times(spark.createDataFrame(rows, "k string, stage string, t long"), ["k"], "t", "stage", ["one", "two", "three"])
    assert_same_rows(found.collect(), [("u", 5, 5, 5), ("v", 9, None, None), (None, 1, 2, None)])


@pytest.mark.parametrize("size", [1 << 20, 10])
def test_sessions_across_chunks(spark, size):
    rows = [(s, k, t * 3) for s, k, t in made_up_events(5, 300) if k is not None and t is not None]
    expected = []
    for key in {k for _, k, _ in rows}:
        mine = sorted((t, s) for s, k, t in rows if k == key)
        cuts = [0, *[i for i in range(1, len(mine)) if mine[i][0] - mine[i - 1][0] > 4], len(mine)]
        expected += [(key, mine[a][0], mine[b - 1][0], b - a, mine[a][1], sum(s for _, s in mine[a:b])) for a, b in zip(cuts, cuts[1:])]
    first = F.struct("t", "seq")
    found = sessions(spark.createDataFrame(rows, "seq long, k string, t long"), ["k"], "t", 4,
                     [Agg("n", "count", F.lit(1)), Agg("first", "min", first), Agg("total", "sum", "seq")], target_rows=size)
    assert_same_rows(found.select("k", "first_t", "last_t", "n", "first.seq", "total").collect(), expected)


def test_one_busy_second_is_split(spark):
    df = spark.range(2000).selectExpr("id AS seq", "'hot' AS k", "CASE WHEN id % 10 = 0 THEN id ELSE 5 END AS t")
    chunks = with_time_chunks(df, ["k"], "t", target_rows=100, order="seq").groupBy("__time_chunk").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("t", "seq")).alias("low"), F.max(F.struct("t", "seq")).alias("high")).orderBy("__time_chunk").collect()
    assert max(c["n"] for c in chunks) <= 120
    assert all(a["high"] < b["low"] for a, b in zip(chunks, chunks[1:]))


def test_loads_add_each_event_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    log = read_table(spark, folder, "user_behavior")
    half = log.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    table, quarantine = f"{scratch}/events", f"{scratch}/quarantine"
    for part in (log.where(F.col("seq") < half), log.where(F.col("seq") >= half), log, log.limit(0)):
        daily.load_behavior(part, table, quarantine)
    assert_same_rows(spark.read.parquet(table).select(*USER_BEHAVIOR.names).collect(), daily.behavior_daily_table(spark, folder).collect())
    assert_same_rows(spark.read.parquet(quarantine).collect(), log.where("ts IS NULL OR ts <= 0").collect())
    days = [name for name in os.listdir(table.removeprefix("file:")) if name.startswith("day=")]
    assert len(days) == log.where("ts > 0").selectExpr("floor(ts / 86400)").distinct().count()


def test_changelog_of_tiny_huge_and_undefined_temperatures(spark, monkeypatch):
    tiny, huge = [1.23456789e-6, 1.26543211e-6], [1e25, 3e25]
    temperatures = {"tiny": tiny, "huge": huge, "undefined": [2.0, math.nan, 1.0], "none": [None, 4.0]}
    rows = [(10 * i + j, k, j, v) for i, (k, values) in enumerate(temperatures.items()) for j, v in enumerate(values)]
    monkeypatch.setattr(sensors, "readings", lambda *_: spark.createDataFrame(rows, READINGS))
    found = {(r["id"], r["cnt"], r["is_add"]): r["avg_temp"] for r in sensors.group_stats_changelog(spark, "unused").collect()}
    assert found["tiny", 2, True] == pytest.approx(1.25e-6, rel=1e-12) and found["tiny", 1, False] == tiny[0]
    assert found["huge", 2, True] == pytest.approx(2e25) and found["huge", 1, True] == 1e25
    assert found["undefined", 1, True] == 2.0 and math.isnan(found["undefined", 2, True]) and math.isnan(found["undefined", 3, True])
    assert found["none", 1, True] is None and found["none", 2, True] == 4.0


def test_report_deals_a_longer_log_over_more_tasks(spark, monkeypatch, scratch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    rng = random.Random(5)
    rows = [(seq, rng.randrange(20), rng.randrange(5), rng.choice([1, 2, 3, None]), rng.choice(["pv", "pv", "buy", "PV", None]),
             rng.choice([None, 0, *range(1, 4 * journeys.DAY_S, 40_000)])) for seq in range(3000)]
    spark.createDataFrame(rows, USER_BEHAVIOR).write.parquet(os.path.join(scratch, "user_behavior.parquet"))
    found: dict[tuple, tuple[set, set, set]] = {}
    for _, user, item, category, behavior, ts in rows:
        if ts and behavior in ("pv", "buy"):
            day = ts // journeys.DAY_S
            for group in (("category", day, category), ("day", day, None), ("all", None, None)):
                viewers, buyers, purchases = found.setdefault(group, (set(), set(), set()))
                (viewers if behavior == "pv" else buyers).add(user)
                if behavior == "buy":
                    purchases.add((user, item, ts))
    report = journeys.category_report(spark, scratch)
    assert_same_rows(report.collect(), [(*group, *map(len, things)) for group, things in found.items()])
    plan = report._jdf.queryExecution().executedPlan().toString()
    tasks = [int(number) for keys, number in re.findall(r"hashpartitioning\((.*?), (\d+)\)", plan) if "user_id" in keys]
    assert tasks and min(tasks) >= 30
