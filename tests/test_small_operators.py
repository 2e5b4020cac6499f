"""Small operators: behaviour-line parsing, unions, windowed aggregates, user function registration."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

from clickpulse.functions import udfs
from clickpulse.operators.routing import sort_within_partitions, union_all
from clickpulse.operators.windows import window_aggregate
from clickpulse.sources.behavior_lines import parse_behavior_lines
from tests.compare import assert_same_rows


def test_behavior_lines(spark):
    # Lines made up for the test.
    lines = spark.createDataFrame([(1, "543462,1715,1464116,pv,1511658000"), (2, "1,2,3,buy"),
                                   (3, "x,2,3,pv,5"), (4, "1,2,,cart,7")], "seq long, line string")
    rows, rejects = parse_behavior_lines(lines)
    got = [(r["seq"], r["user_id"], r["category_id"], r["behavior"], r["event_time"]) for r in rows.collect()]
    assert sorted(got) == [(1, 543462, 1464116, "pv", 1511658000000), (4, 1, None, "cart", 7000)]
    assert sorted(r["seq"] for r in rejects.collect()) == [2, 3]


def test_union_all_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    assert union_all(a, a, a).count() == 3
    b = spark.createDataFrame([(2,)], "k long")
    assert sorted(tuple(r) for r in union_all(a, b, allow_missing=True).collect()) == [(1, "x"), (2, None)]


def test_sort_within_partitions_has_no_exchange(spark):
    df = spark.range(100).repartition(4)
    plan = sort_within_partitions(df, F.col("id").desc())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_window_aggregate_with_finish(spark):
    df = spark.createDataFrame([(1, "a", 500, 2.0), (2, "a", 1500, 4.0)], "seq long, k string, t long, v double")
    out = window_aggregate(df, ["k"], "t", 2000, 1000, [F.sum("v").alias("s"), F.count(F.lit(1)).alias("n")],
                           [(F.col("s") / F.col("n")).alias("mean")])
    assert_same_rows(out.select("k", "window_end", "mean").collect(),
                     [("a", 1000, 2.0), ("a", 2000, 3.0), ("a", 3000, 4.0)])


def test_user_function_registration(spark):
    udfs.register_scalar(spark, "twice", lambda s: s * 2, T.LongType())

    @udtf(returnType="piece string")
    class Pieces:
        def eval(self, text: str):
            for p in (text or "").split("-"):
                yield (p,)

    udfs.register_table_function(spark, "pieces", Pieces)
    assert spark.sql("SELECT twice(21) AS x").first()["x"] == 42
    assert [r[0] for r in spark.sql("SELECT * FROM pieces('a-b')").collect()] == ["a", "b"]


def test_latest_state_folder(spark, scratch):
    from clickpulse.streaming.state_folders import latest_before, write_state

    assert latest_before(spark, f"{scratch}/state", 5) is None
    for n in (0, 2, 7):
        write_state(spark.createDataFrame([(n,)], "m long"), f"{scratch}/state", n)
    assert latest_before(spark, f"{scratch}/state", 5).first()["m"] == 2
    assert latest_before(spark, f"{scratch}/state", 0) is None
    assert latest_before(spark, f"{scratch}/state", 100).first()["m"] == 7
