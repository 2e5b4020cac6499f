"""Changelogs replay to the final results."""

from __future__ import annotations

import os
from collections import Counter

from clickpulse.operators.changelog import changelog
from clickpulse.operators.windows import window_pairs
from clickpulse.plans import behavior


def replay(rows, key_fields, order_fields):
    state = {}
    for r in sorted(rows, key=lambda r: tuple(r[f] for f in order_fields) + (r["is_add"],)):
        k = tuple(r[f] for f in key_fields)
        if r["is_add"]:
            state[k] = r
        else:
            assert k in state, f"retraction of {k} without an earlier insert"
            del state[k]
    return state


def test_hot_items_changelog_replays_to_final_ranking(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    log = behavior.hot_items_retract_stream(spark, folder, batch_width=1 << 19).collect()
    state = replay(log, ["window_end", "row_num"], ["batch"])
    final = sorted((r["item_id"], r["window_end"], r["cnt"], r["row_num"]) for r in state.values())
    expected = sorted(tuple(r) for r in behavior.hot_items(spark, folder).collect())
    assert final == expected
    assert any(not r["is_add"] for r in log), "the ranking never changed"


def test_generic_changelog(spark):
    updates = spark.createDataFrame([(1, "a", 10), (2, "b", 1), (5, "a", 11), (9, "a", 12)],
                                    "seq long, k string, v long")
    rows = changelog(updates, ["k"], "seq", ["v"]).collect()
    got = sorted((r["seq"], r["is_add"], r["k"], r["v"]) for r in rows)
    assert got == [(1, True, "a", 10), (2, True, "b", 1), (5, False, "a", 10), (5, True, "a", 11),
                   (9, False, "a", 11), (9, True, "a", 12)]


def test_hot_items_changelog_holds_the_ranking_after_every_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    views = behavior.page_view_rows(spark, folder, columns=("item_id",))
    pairs = window_pairs(views, "t", behavior.HOUR, behavior.FIVE_MINUTES, bound="bound").select("seq", "item_id", "window_end").collect()
    width = max(r["seq"] for r in pairs) // 40
    counts, rankings = {}, {}
    for r in sorted(pairs, key=lambda r: r["seq"]):
        window = counts.setdefault(r["window_end"], Counter())
        window[r["item_id"]] += 1
        rankings[r["window_end"], r["seq"] // width] = sorted(window.items(), key=lambda x: (-x[1], x[0]))[:5]
    log = {}
    for r in behavior.hot_items_retract_stream(spark, folder, batch_width=width).collect():
        log.setdefault((r["window_end"], r["batch"]), []).append(r)
    shown = {}
    for (window, batch), expected in sorted(rankings.items()):
        places = shown.setdefault(window, {})
        for r in sorted(log.get((window, batch), []), key=lambda r: r["is_add"]):
            if r["is_add"]:
                places[r["row_num"]] = (r["item_id"], r["cnt"])
            else:
                assert places.pop(r["row_num"]) == (r["item_id"], r["cnt"])
        assert [places[k] for k in sorted(places)] == expected
