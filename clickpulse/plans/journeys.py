"""Jobs that follow shoppers and app users over time: attribution, funnels, carts, retention, click floods.

Event times decide, not arrival order; nothing is dropped as late.  Behaviours
and channels compare exactly, case and spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators.matching import stage_times, with_latest_event, without_follow_up
from clickpulse.operators.partitioning import spread
from clickpulse.operators.ranking import top_n
from clickpulse.operators.windows import floor_to
from clickpulse.sources.tables import read_table

DAY_S = 86_400
DAY_MS = 1000 * DAY_S
#: The steps of an app promotion, in their order.
STAGES = ("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL")


def dated(log: DataFrame) -> DataFrame:
    """Rows of the behaviour log with a usable time: ``ts`` is known and after 1970 began."""
    return log.where(F.col("ts") > 0)


def day_number(ts: Column) -> Column:
    """UTC day of epoch seconds, 1970-01-01 being day 0."""
    return (floor_to(ts, DAY_S) / DAY_S).cast("long")


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the channel its buyer last responded to before, and when (epoch ms).

    Any promotion event but an uninstall counts as a response, however long ago.
    """
    log = read_table(spark, tables_dir, "user_behavior")
    purchases = log.where(F.col("behavior") == "buy").select("seq", "user_id", "item_id", (F.col("ts") * 1000).alias("t"))
    events = read_table(spark, tables_dir, "marketing_events")
    contacts = events.where(F.col("channel").isNotNull() & ~F.col("behavior").eqNullSafe("UNINSTALL")).select(
        "seq", "user_id", "channel", F.col("ts").alias("t"), F.col("ts").alias("contact_ts"))
    credited = with_latest_event(purchases, contacts, ["user_id"], "t", ["channel", "contact_ts"])
    return credited.select("seq", "user_id", "item_id", "channel", "contact_ts")


def channel_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per channel who clicked, then downloaded, then installed, then uninstalled the app."""
    events = read_table(spark, tables_dir, "marketing_events").where(F.col("channel").isNotNull() & F.col("user_id").isNotNull())
    users = stage_times(events, ["user_id", "channel"], "ts", "behavior", STAGES)
    names = ("clicked", "downloaded", "installed", "uninstalled")
    return users.groupBy("channel").agg(*[F.count(f"reached_{i}").alias(name) for i, name in enumerate(names)])


def abandoned_carts(spark: SparkSession, tables_dir: str, within: int = DAY_S) -> DataFrame:
    """Items put into a cart that their shopper did not buy within a day."""
    log = read_table(spark, tables_dir, "user_behavior").where(F.col("ts").isNotNull())
    pick = lambda behavior: log.where(F.col("behavior") == behavior).select("user_id", "item_id", F.col("ts").alias("cart_ts"))
    return without_follow_up(pick("cart").distinct(), pick("buy"), ["user_id", "item_id"], "cart_ts", within)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New visitors of each day who come back on each later day; 0 days later is the size of the group."""
    views = dated(read_table(spark, tables_dir, "user_behavior")).where(F.col("behavior") == "pv")
    days = views.select("user_id", day_number(F.col("ts")).alias("day")).distinct()  # bounds a user's rows by the log's days
    first = F.min("day").over(Window.partitionBy("user_id"))
    return (days.select(first.alias("first_day"), (F.col("day") - first).alias("days_later"))
                .groupBy("first_day", "days_later").agg(F.count(F.lit(1)).alias("visitors")))


def click_flood_alert(spark: SparkSession, tables_dir: str, allowed: int = 5) -> DataFrame:
    """Users with more than ``allowed`` clicks on a channel in one UTC day, and the time of the first click too many."""
    events = read_table(spark, tables_dir, "marketing_events")
    clicks = events.where((F.col("behavior") == "CLICK") & F.col("channel").isNotNull()).select("user_id", "channel", "ts").distinct()
    clicks = clicks.withColumn("day_start", floor_to(F.col("ts"), DAY_MS))
    group = ["user_id", "channel", "day_start"]
    counts = clicks.groupBy(*group).agg(F.count(F.lit(1)).alias("clicks")).where(F.col("clicks") > allowed)
    earliest = top_n(clicks, group, [F.col("ts").asc()], allowed + 1, name="place").where(F.col("place") == allowed + 1)
    return counts.join(earliest, group).select(*group, "clicks", F.col("ts").alias("alert_ts"))


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, buyers and purchases per day and category, per day, and for the whole log, told apart by ``level``.

    A viewer of two days is one viewer of the log, so totals are counted afresh:
    of all rows about one person or purchase, one counts for each day and one for
    the whole log.  No row is repeated for the totals.
    """
    table = read_table(spark, tables_dir, "user_behavior")
    rows, buy = table.count(), F.col("behavior") == "buy"
    person, purchase = F.lit(None).cast("struct<item_id: bigint, ts: bigint>"), F.struct("item_id", "ts")
    counted = F.explode(F.when(buy, F.array(person, purchase)).otherwise(F.array(person)))
    log = dated(table).where(F.col("behavior").isin("pv", "buy")).select(
        day_number(F.col("ts")).alias("day"), "category_id", "user_id", buy.alias("bought"), counted.alias("counted"))
    thing = ["user_id", "bought", "item_id", "ts"]  # without item and time it is the person, with them a purchase
    things = spread(log.select("day", "category_id", "user_id", "bought", "counted.*"), rows, "day", "category_id", *thing).distinct()
    by_day = Window.partitionBy(*thing).orderBy("day")
    things = spread(things, rows, *thing).select("*", F.row_number().over(by_day).alias("place"), F.rank().over(by_day).alias("day_place"))
    bought, is_person = F.col("bought"), F.col("ts").isNull()
    kinds = {"viewers": ~bought, "buyers": bought & is_person, "purchases": ~is_person}
    levels = {"category": F.lit(True), "day": F.col("place") == F.col("day_place"), "all": F.col("place") == 1}
    counts = things.groupBy("day", "category_id").agg(
        *[F.count_if(kind & counts_here).alias(f"{level}_{name}") for level, counts_here in levels.items() for name, kind in kinds.items()])
    group = lambda level, day, category: F.struct(F.lit(level).alias("level"), day.alias("day"), category.alias("category_id"),
                                                  *[F.col(f"{level}_{name}").alias(name) for name in kinds])
    no_day, no_category = F.lit(None).cast("long"), F.lit(None).cast("int")
    groups = F.array(group("category", F.col("day"), F.col("category_id")), group("day", F.col("day"), no_category), group("all", no_day, no_category))
    return counts.select(F.inline(groups)).groupBy("level", "day", "category_id").agg(*[F.sum(name).alias(name) for name in kinds])
