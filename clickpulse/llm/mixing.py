"""Mix sources to target weights by Pareto order sampling.

Every source gets a number of words to contribute.  Within a source a document
has an expected number of copies, larger for preferred documents and at most
``max_copies``.  The whole part of that number is taken for certain.  The
fractional part is an inclusion probability, and documents compete for the
words still missing: each draws random odds, divides them by its inclusion
odds, and the smallest quotients win until the source's target is met.

The order is never built for a whole source.  Words are summed per source and
slice of the quotient's range, which finds the slice that holds the cut, and
only that slice is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.text import uniform, word_count
from clickpulse.session import materialize

#: Slices of the quotient's range; one task sorts one slice of one source.
SLICES = 1 << 16

#: A plan of up to this many sources (a few numbers each) is broadcast; a larger one is joined by shuffle.
BROADCAST_SOURCES = 100_000


def length_preference(size: Column) -> Column:
    """Prefer longer documents gently: 1 for an empty one, one more for each doubling."""
    return F.length(F.bin(size)).cast("double")


def measured(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id, source, size`` and the document's own random number ``draw``.

    Rows equal in id and text draw the same number, so they are taken or left together.
    """
    size = word_count(F.col(text))
    return documents.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"),
                            uniform(F.col(doc_id), F.col(text)).alias("draw"))


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sizes.withColumn("weight", F.element_at(weights, (place % len(cycle) + 1).cast("int")))


def source_targets(sizes: DataFrame, total_ratio: float, max_copies: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight`` (one row per source).

    The targets add up to ``total_ratio`` times all words.  A source gives at most
    ``max_copies`` times its words; what it cannot give is shared among the others by weight.
    """
    limit = F.col("source_size") * F.lit(float(max_copies))
    full_at = limit / F.col("weight")
    order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(total_ratio)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (sizes.withColumn("_limit", limit).withColumn("_full_at", full_at).withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything))
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("weight"), F.col("_limit"))))
            .drop("_limit", "_full_at", "_level"))


def copies_plan(sized: DataFrame, targets: DataFrame, max_copies: float) -> DataFrame:
    """Per source: the rate that turns preference into expected copies, and where the order is cut."""
    classes = sized.groupBy("source", length_preference(F.col("size")).alias("preference")).agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy(F.desc("preference"))
    capped = F.coalesce(F.sum(F.col("words") * F.lit(float(max_copies))).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_words = F.sum(F.col("words") * F.col("preference")).over(order.rowsBetween(0, Window.unboundedFollowing))
    rate = F.when(open_words > 0, (F.col("target") - capped) / open_words)
    rates = (_by_source(classes, targets.select("source", "source_size", "target"))
             .withColumn("_rate", rate)
             .groupBy("source", "source_size", "target")
             .agg(F.coalesce(F.max(F.when(F.col("_rate") * F.col("preference") <= max_copies, F.col("_rate"))),
                             max_copies / F.min("preference")).alias("rate")))

    ranked = _ranked(_by_source(sized, rates), max_copies)
    slices = ranked.groupBy("source", "source_size", "target", "rate", "slice").agg(
        F.sum("size").alias("words"), F.sum(F.col("whole") * F.col("size")).alias("certain"))
    upto = Window.partitionBy("source").orderBy(F.col("slice").asc_nulls_last())
    slices = (slices.withColumn("missing", F.col("target") - F.sum("certain").over(Window.partitionBy("source")))
              .withColumn("reached", F.sum("words").over(upto)))
    cut = slices.groupBy("source", "source_size", "target", "rate").agg(
        F.min(F.when(F.col("slice").isNotNull() & (F.col("reached") > F.col("missing")),
                     F.struct("slice", (F.col("missing") - F.col("reached") + F.col("words")).alias("missing")))).alias("cut"))
    cut = cut.select("source", "source_size", "target", "rate", F.coalesce("cut.slice", F.lit(SLICES)).alias("cut_slice"), F.col("cut.missing").alias("missing"))

    last = (_by_source(ranked.select("source", "size", "rank", "slice"), cut.select("source", "cut_slice", "missing"))
            .where("slice = cut_slice")
            .withColumn("taken", F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
            .where(F.col("taken") - F.col("size") / 2 <= F.col("missing"))
            .groupBy("source").agg(F.max("rank").alias("cut_rank")))
    return _by_source(cut.drop("missing"), last, how="left")


def with_copies(sized: DataFrame, plan: DataFrame, max_copies: float) -> DataFrame:
    """Add ``copies``, the number of times each row of ``sized`` is taken."""
    chosen = (F.col("slice") < F.col("cut_slice")) | ((F.col("slice") == F.col("cut_slice")) & (F.col("rank") <= F.col("cut_rank")))
    return (_ranked(_by_source(sized, plan), max_copies)
            .withColumn("copies", (F.col("whole") + F.when(chosen, 1).otherwise(0)).cast("int"))
            .drop("whole", "rank", "slice", "cut_slice", "cut_rank", "rate"))


def _planned(sized: DataFrame, weights: tuple[float, ...], total_ratio: float, max_copies: int) -> DataFrame:
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(sizes, weights), total_ratio, max_copies)
    return materialize(copies_plan(sized, targets, max_copies))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_ratio: float = 1.5,
                max_copies: int = 2) -> DataFrame:
    """``doc_id, source, size, draw, source_size, target, copies`` for every row of ``documents``.

    A null or empty text has size 0 and is taken 0 to ``max_copies`` times, which
    adds no words.  A null source is a source of its own.  No rows give no rows.
    """
    sized = materialize(measured(documents))
    return with_copies(sized, _planned(sized, weights, total_ratio, max_copies), max_copies)


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_ratio: float = 1.5,
                    max_copies: int = 2) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as it is taken, numbered by ``copy`` from 1.

    A column of ``documents`` that is named ``copy`` itself is replaced.  The plan has
    one row per source; unless there are very many sources, texts are not shuffled.
    """
    plan = _planned(materialize(measured(documents)), weights, total_ratio, max_copies)
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    whole = F.struct(*[F.col(f"`{name}`") for name in documents.columns if name.lower() != "copy"]).alias("_whole")
    rows = documents.select(whole, F.col("source").alias("source"), word_count(F.col("text")).alias("size"), uniform(F.col("doc_id"), F.col("text")).alias("draw"))
    taken = with_copies(rows, plan, max_copies).where("copies > 0")
    return taken.select("_whole", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).select("_whole.*", F.col("_copy").alias("copy"))


def _ranked(rows: DataFrame, max_copies: float) -> DataFrame:
    """Whole copies, and the rank (scaled to 0..1) by which a document competes for one more."""
    expected = F.least(F.lit(float(max_copies)), F.col("rate") * length_preference(F.col("size")))
    part = F.col("_expected") - F.col("whole")
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - part) / part
    return (rows.withColumn("_expected", expected).withColumn("whole", F.floor("_expected"))
            .withColumn("rank", F.when(part > 0, odds / (1 + odds))).drop("_expected")
            .withColumn("slice", F.least(F.floor(F.col("rank") * SLICES), F.lit(SLICES - 1)).cast("int")))


def _by_source(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, where null equals null."""
    right = table.withColumnRenamed("source", "_source")
    return rows.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")
