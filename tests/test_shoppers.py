"""Who buys tomorrow, held against who did, and that later events play no part."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import shoppers
from clickpulse.sources.tables import USER_BEHAVIOR, read_table


def test_likely_buyers_do_buy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    log = read_table(spark, folder, "user_behavior")
    bought = {r[0] for r in log.where((F.col("behavior") == "buy") & F.col("ts").between(shoppers.TODAY, shoppers.TODAY + 86_399)).select("user_id").distinct().collect()}
    scores = {r["user_id"]: r["score"] for r in shoppers.next_day_buyers(spark, folder).collect()}
    assert set(scores) == {r[0] for r in log.where((F.col("ts") > 0) & (F.col("ts") < shoppers.TODAY)).select("user_id").distinct().collect()}
    buyers = sorted(s for u, s in scores.items() if u in bought)
    others = sorted(s for u, s in scores.items() if u not in bought)
    assert len(buyers) >= 50 and all(0 <= s <= 1 for s in scores.values())
    ranks = {}
    for place, score in enumerate(sorted(scores.values()), 1):
        ranks.setdefault(score, []).append(place)
    area = (sum(sum(ranks[s]) / len(ranks[s]) for s in buyers) - len(buyers) * (len(buyers) + 1) / 2) / (len(buyers) * len(others))
    assert area >= 0.72, area
    assert abs(sum(scores.values()) / len(scores) - len(buyers) / len(scores)) <= 0.06


def test_later_events_play_no_part(spark, scratch):
    day = 86_400
    early = [(i, i % 20, 1, 1, "buy" if i % 20 < 4 else "pv", shoppers.TODAY - day * (1 + i // 20 % 5) + i) for i in range(200)]
    late = [(1000 + i, i % 30, 1, 1, "buy", shoppers.TODAY + i) for i in range(60)]
    found = []
    for name, rows in (("early", early), ("all", early + late)):
        spark.createDataFrame(rows, USER_BEHAVIOR).coalesce(1).write.parquet(f"{scratch}/{name}/user_behavior.parquet")
        found.append({r["user_id"]: r["score"] for r in shoppers.next_day_buyers(spark, f"{scratch}/{name}").collect()})
    assert found[0] == pytest.approx(found[1]) and min(found[0][u] for u in range(4)) > max(found[0][u] for u in range(4, 20))
    spark.createDataFrame(late, USER_BEHAVIOR).write.parquet(f"{scratch}/late/user_behavior.parquet")
    assert shoppers.next_day_buyers(spark, f"{scratch}/late").count() == 0
