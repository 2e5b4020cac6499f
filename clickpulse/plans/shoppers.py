"""Jobs that look ahead for the shop: what goes with an item, and who is likely to buy tomorrow."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.ranking import top_n
from clickpulse.plans.journeys import DAY_S, dated, day_number
from clickpulse.sources.tables import read_table

#: 2024-03-11 00:00 UTC.
TODAY = 1_710_115_200

#: Behaviours that tell about a shopper, and the numbers of past days over which they are counted.
BEHAVIORS, SPANS = ("pv", "fav", "cart", "buy"), (1, 2, 4)

#: Days before the current one whose buyers the model learns from.
LESSONS = 3


def bought_together(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For every item the ``n`` items that most often share a basket with it; a basket is what one shopper buys in a day.

    Each pair is counted once and turned round only after counting.
    """
    purchases = dated(read_table(spark, tables_dir, "user_behavior")).where(F.col("behavior") == "buy")
    items = purchases.select("user_id", day_number(F.col("ts")).alias("day"), "item_id").distinct()
    pairs = items.join(items.withColumnRenamed("item_id", "other_id"), ["user_id", "day"]).where(F.col("item_id") < F.col("other_id"))
    counts = pairs.groupBy("item_id", "other_id").agg(F.count(F.lit(1)).alias("together"))
    way = lambda item, companion: F.struct(F.col(item).alias("item_id"), F.col(companion).alias("companion_id"))
    both = counts.select(F.explode(F.array(way("item_id", "other_id"), way("other_id", "item_id"))).alias("p"), "together").select("p.*", "together")
    ranked = top_n(both, ["item_id"], [F.col("together").desc(), F.col("companion_id").asc()], n)
    return ranked.select("item_id", "row_num", "companion_id", "together")


def habits(log: DataFrame, now: int) -> DataFrame:
    """What each shopper seen before ``now`` did lately: one row per user, with the vector ``habits``."""
    past = log.where(F.col("ts") < now)
    age = (F.lit(now - 1) - F.col("ts")) / DAY_S
    counts = {f"{b}_{days}": F.log1p(F.count(F.when((F.col("behavior") == b) & (age < days), 1)).cast("double")) for b in BEHAVIORS for days in SPANS}
    recency = {f"since_{b}": F.coalesce(F.exp(-F.min(F.when(F.col("behavior") == b, age))), F.lit(0.0)) for b in BEHAVIORS}
    features = {**counts, **recency}
    users = past.groupBy("user_id").agg(*[column.alias(name) for name, column in features.items()])
    return VectorAssembler(inputCols=list(features), outputCol="habits").transform(users).select("user_id", "habits")


def next_day_buyers(spark: SparkSession, tables_dir: str, now: int = TODAY) -> DataFrame:
    """The probability that each known shopper buys within a day from ``now`` (epoch seconds).

    A logistic regression learns from the last few days: what shoppers had done
    before each of them, and who bought on it.  Nothing at or after ``now`` is
    read.  Without any such day every score is 0.
    """
    log = dated(read_table(spark, tables_dir, "user_behavior")).where(F.col("ts") < now).select("user_id", "behavior", "ts")

    def lesson(start: int) -> DataFrame:
        bought = log.where((F.col("behavior") == "buy") & F.col("ts").between(start, start + DAY_S - 1)).select("user_id").distinct()
        return habits(log, start).join(bought.withColumn("label", F.lit(1.0)), "user_id", "left").fillna(0.0, ["label"])

    lessons = reduce(DataFrame.unionByName, [lesson(now - day * DAY_S) for day in range(1, LESSONS + 1)])
    users = habits(log, now)
    if lessons.isEmpty():
        return users.select("user_id", F.lit(0.0).alias("score"))
    model = LogisticRegression(featuresCol="habits", regParam=0.01, maxIter=20, tol=1e-4).fit(lessons)
    return model.transform(users).select("user_id", vector_to_array("probability")[1].alias("score"))
