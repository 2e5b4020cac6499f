"""Operators on small frames the tests build, against brute-force Python."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpulse.operators.ranking import ranking_report, top_n
from clickpulse.operators.running import Agg, chunk_of, preceding_frame, prior_max, running
from clickpulse.operators.windows import in_open_windows, sliding_counts, tumbling_end, window_pairs, with_arrival_bound
from tests.compare import assert_same_rows


def _random_rows(n=300, keys=("a", "b", "c"), seed=7):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(10_000), n):
        key = rng.choice(keys + keys[:1] * 4)  # key "a" is hot
        value = None if rng.random() < 0.1 else rng.randint(-50, 50)
        rows.append((seq, key, value))
    return rows


def test_running_matches_brute_force_across_chunks(spark):
    rows = _random_rows()
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    aggs = [Agg("s", "sum", "v"), Agg("c", "count", "v"), Agg("mx", "max", "v"), Agg("mn", "min", "v"),
            Agg("last", "last", "v"), Agg("prev", "last", "v", inclusive=False), Agg("pmax", "max", "v", inclusive=False)]
    got = running(df, "seq", aggs, by=["k"], chunk_width=97).select("seq", "s", "c", "mx", "mn", "last", "prev", "pmax")
    expected = []
    for seq, k, v in rows:
        before = sorted((s, x) for s, kk, x in rows if kk == k and s < seq)
        upto = [x for _, x in before] + [v]
        vals = [x for x in upto if x is not None]
        prev_vals = [x for _, x in before if x is not None]
        expected.append((seq, sum(vals) if vals else None, len(vals), max(vals, default=None), min(vals, default=None),
                         v, before[-1][1] if before else None, max(prev_vals, default=None)))
    assert_same_rows(got.collect(), expected)


def test_prior_max_is_global_and_exclusive(spark):
    rows = [(1, 10), (2, None), (3, 5), (250, 30), (251, 20), (999, None)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = prior_max(df, "t", chunk_width=100).select("seq", "prior_max").collect()
    assert_same_rows(got, [(1, None), (2, 10), (3, 10), (250, 10), (251, 30), (999, 30)])


def test_preceding_frame_matches_plain_window(spark):
    rows = _random_rows(seed=11)
    df = spark.createDataFrame(rows, "seq long, k string, v long")

    def aggs(frame):
        return [F.count(F.lit(1)).over(frame).alias("n"), F.sum("v").over(frame).alias("s")]

    got = preceding_frame(df, ["k"], ["seq"], 3, aggs, chunk=chunk_of("seq", 53)).select("seq", "n", "s")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(-3, 0)
    expected = df.select("seq", F.count(F.lit(1)).over(w).alias("n"), F.sum("v").over(w).alias("s"))
    assert_same_rows(got.collect(), expected.collect())


def test_sliding_counts_equal_explicit_pairs(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "y", None]), rng.randint(0, 100_000), rng.choice([None, rng.randint(0, 100_000)]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k string, t long, bound long")
    got = sliding_counts(df, ["k"], "t", 10_000, 1_000, bound="bound")
    pairs = window_pairs(df, "t", 10_000, 1_000, bound="bound")
    expected = pairs.groupBy("k", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
    assert_same_rows(got.collect(), expected.collect())
    brute = {}
    for _, k, t, b in rows:
        for end in range((t // 1000 + 1) * 1000, (t // 1000) * 1000 + 10_000 + 1, 1000):
            if b is None or end > b:
                brute[(k, end)] = brute.get((k, end), 0) + 1
    assert_same_rows(got.collect(), [(k, e, c) for (k, e), c in brute.items()])


def test_window_boundaries_are_half_open(spark):
    # A row exactly on a window end belongs to the next window.
    df = spark.createDataFrame([(1, "k", 5_000, None), (2, "k", 4_999, None)], "seq long, k string, t long, bound long")
    got = sliding_counts(df, ["k"], "t", 5_000, 5_000).collect()
    assert_same_rows(got, [("k", 5_000, 1), ("k", 10_000, 1)])


def test_pair_exactly_at_bound_is_dropped(spark):
    df = spark.createDataFrame([(1, "k", 1_000, 3_000)], "seq long, k string, t long, bound long")
    got = sliding_counts(df, ["k"], "t", 3_000, 1_000, bound="bound").collect()
    assert_same_rows(got, [("k", 4_000, 1)])  # ends 2000 and 3000 are <= bound


def test_top_n_breaks_ties_and_handles_few_keys(spark):
    rows = [(1, "b", 5), (1, "a", 5), (1, "c", 4), (2, "z", 1)]
    df = spark.createDataFrame(rows, "w long, key string, cnt long")
    got = top_n(df, ["w"], [F.col("cnt").desc(), F.col("key").asc()], 2).select("w", "key", "row_num").collect()
    assert_same_rows(got, [(1, "a", 1), (1, "b", 2), (2, "z", 1)])


def test_ranking_report_text(spark):
    rows = [(3_600_000, 7, 2, 1), (3_600_000, 3, 1, 2)]
    df = spark.createDataFrame(rows, "window_end long, item_id long, cnt long, row_num int")
    got = ranking_report(df, key="item_id", label="item_id").collect()
    assert got[0]["report"] == ("window end: 1970-01-01 01:00:00\n"
                                "NO 1: item_id = 7 count = 2\nNO 2: item_id = 3 count = 1\n")


def test_time_chunks_split_a_dense_key(spark):
    from clickpulse.operators.running import with_time_chunks

    rows = [(i, "hot", i // 10) for i in range(1000)] + [(2000 + i, "quiet", i * 1000) for i in range(5)]
    df = spark.createDataFrame(rows, "seq long, k string, t long")
    chunked = with_time_chunks(df, ["k"], "t", target_rows=100)
    sizes = {(r["k"], r["__time_chunk"]): r["n"] for r in
             chunked.groupBy("k", "__time_chunk").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert max(n for (k, _), n in sizes.items() if k == "hot") <= 110
    assert len([1 for (k, _) in sizes if k == "hot"]) >= 9


def test_session_and_moving_frames_with_small_chunks(spark, monkeypatch):
    import clickpulse.plans.sensors as sensors_mod
    from clickpulse.sources.tables import READINGS

    rng = random.Random(5)
    rows, t = [], 0
    for seq in range(600):
        t += rng.choice([1, 500, 30_000, 60_000, 60_001, 200_000])
        rows.append((seq, rng.choice(["a", "a", "b"]), t, rng.choice([None, 36.5, 37.25, 38.0])))
    df = spark.createDataFrame(rows, READINGS)
    monkeypatch.setattr(sensors_mod, "ROWS_PER_CHUNK", 16)
    monkeypatch.setattr(sensors_mod, "readings", lambda spark_, _dir: df)
    sessions = sensors_mod.session_window(spark, "unused").collect()
    moving = sensors_mod.moving_stats(spark, "unused").collect()
    expected_sessions = []
    for key in ("a", "b"):
        mine = sorted((ts, seq, temp) for seq, k, ts, temp in rows if k == key)
        start, last, temps, n = None, None, [], 0
        for ts, _, temp in mine:
            if last is not None and ts - last > 60_000:
                expected_sessions.append((key, start, last + 60_000, n, sum(temps) / len(temps) if temps else None))
                start, temps, n = None, [], 0
            start = ts if start is None else start
            last, n = ts, n + 1
            temps += [temp] if temp is not None else []
        expected_sessions.append((key, start, last + 60_000, n, sum(temps) / len(temps) if temps else None))
    assert_same_rows(sessions, expected_sessions)
    assert len(moving) == len(rows)  # times only grow, so nothing is behind the watermark


def test_open_windows_match_the_bound_of_every_row(spark, monkeypatch):
    rows = [(seq, k, v) for seq, k, v in _random_rows(seed=3)]
    df = spark.createDataFrame(rows, "seq long, k string, t long")
    bounded = prior_max(df, "t", name="bound").where("t IS NOT NULL AND k = 'a'").withColumn("window_end", tumbling_end(F.col("t"), 20))
    expected = bounded.where("bound IS NULL OR window_end > bound").select("seq", "window_end").collect()
    assert 0 < len(expected) < bounded.count()
    for most in (0, 100):
        monkeypatch.setattr("clickpulse.operators.windows.BROADCAST_WINDOWS", most)
        assert_same_rows(in_open_windows(df, "t", 20, F.col("k") == "a").select("seq", "window_end").collect(), expected)


def test_arrival_bound_is_the_rounded_prior_maximum(spark, monkeypatch):
    stray = [(5_001, "a", 10_000), (20_000, "a", None), (20_001, "b", 3)]
    for rows in (_random_rows(seed=4), _random_rows(seed=5) + stray, [(1, "a", None), (2, "b", None)]):
        df = spark.createDataFrame([r for r in {r[0]: r for r in rows}.values()], "seq long, k string, t long")
        for step in (1, 20):
            expected = prior_max(df, "t", name="m").select("seq", (F.col("m") - F.pmod("m", F.lit(step))).alias("bound")).collect()
            for most in (0, 1000):
                monkeypatch.setattr("clickpulse.operators.windows.BROADCAST_WINDOWS", most)
                assert_same_rows(with_arrival_bound(df, "t", step).select("seq", "bound").collect(), expected)


def test_arrival_bound_with_positions_far_off_the_others(spark):
    seqs = [-(10 ** 15), *range(300), 10 ** 15, 10 ** 15 + 1]
    rows = [(seq, (i * 7919) % 500 + i * 10) for i, seq in enumerate(seqs)]
    highest, expected = None, []
    for seq, t in rows:
        expected.append((seq, highest))
        highest = t // 10 * 10 if highest is None else max(highest, t // 10 * 10)
    found = with_arrival_bound(spark.createDataFrame(rows, "seq long, t long"), "t", 10)
    assert_same_rows(found.select("seq", "bound").collect(), expected)
