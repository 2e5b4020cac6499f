"""Find benchmark items inside documents of any length.

An item leaks when a document holds at least ``containment`` of its five-word
shingles.  Items are partitioned by size.  Each partition keeps, as an item's
MinHash signature, the shingles with the smallest hashes, and just so many that
an item found to the required share must show at least one of them: an item of
``q`` shingles can miss ``(1 - containment) * q``, so one more than that is
enough.  A document that shares a signature shingle is a candidate, long or
short, and is then checked by counting the item's shingles in its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.text import bound, marked_rows
from clickpulse.session import materialize

SHINGLE_WORDS = 5

#: Shorter items are no phrases to look for in longer texts: clean documents hold them too.
LEAST_PHRASE = 3
CONTAINMENT = 0.8

#: Up to this many pairs of document and item (three numbers each) are broadcast; more are joined by shuffle.
BROADCAST_CANDIDATES = 200_000


def plain_words(text: Column) -> Column:
    """Lower-case words of letters, marks and digits; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingle_starts(words: Column, width: int) -> Column:
    """Where shingles begin, counted from 1; one for a text of fewer words, none for no words."""
    return F.when(F.size(words) > 0, F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))).otherwise(F.array().cast("array<int>"))


def shingles_of(words: Column, width: int) -> Column:
    """Distinct shingles, space-joined."""
    return bound(words, lambda w: F.array_distinct(F.transform(
        shingle_starts(w, width), lambda start: F.array_join(F.slice(w, start, width), " "))))


def shingle_hashes(words: Column, width: int) -> Column:
    """Distinct hashes of the shingles."""
    return bound(words, lambda w: F.array_distinct(F.transform(
        shingle_starts(w, width), lambda start: F.xxhash64(*[F.get(w, start + (k - 1)) for k in range(width)]))))


def phrase_widths(benchmark: DataFrame, width: int) -> list[int]:
    """Numbers of words of the items that are shorter than a shingle and still worth finding in longer texts."""
    sizes = benchmark.select(F.size(plain_words(F.col("text"))).alias("size")).where(F.col("size").between(LEAST_PHRASE, width - 1))
    return sorted(r["size"] for r in sizes.distinct().collect())


def item_signatures(benchmark: DataFrame, containment: float, width: int) -> tuple[DataFrame, DataFrame]:
    """Items with their distinct shingles, and one row per item and signature hash."""
    words = plain_words(F.col("text"))
    items = (benchmark.select("item_id", shingles_of(words, width).alias("shingles"), shingle_hashes(words, width).alias("hashes"))
             .where(F.size("shingles") > 0).dropDuplicates(["item_id", "shingles"]))
    largest = F.pow(F.lit(2.0), F.length(F.bin(F.size("hashes").cast("long")))) - 1
    shown = (F.floor(largest * F.lit(1 - containment) + 1e-9) + 1).cast("int")
    signatures = items.select("item_id", F.size("shingles").alias("item_size"), F.explode(F.slice(F.sort_array("hashes"), F.lit(1), shown)).alias("hash"))
    return items, signatures


def leaked_items(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, item_id, item_size, shared, containment``: a row per document and item it holds.

    Items of fewer than ``width`` words are found as whole phrases.  Those of one or two
    words match only a document of just those words, as clean documents hold them too.
    In scripts without spaces a whole clause is one word, so an item of one or two
    clauses counts as that short.  Null and empty texts hold nothing and are held by nothing.
    Rows equal in id and text give one result.
    """
    docs = documents.select("doc_id", F.col("text"))
    items, signatures = item_signatures(benchmark, containment, width)
    widths = [width, *phrase_widths(benchmark, width)]
    words = plain_words(F.col("text"))
    shown = shingle_hashes(words, width)
    if len(widths) > 1:
        shown = bound(words, lambda w: F.array_distinct(F.concat(*[shingle_hashes(w, n) for n in widths])))
    # The outer form keeps the optimizer from hashing each text once more to skip empty ones.
    hashes = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), shown.alias("hashes"))
              .select("doc_id", "text_hash", F.size("hashes").alias("doc_size"), F.explode_outer("hashes").alias("hash")))
    candidates = (hashes.join(signatures, "hash")
                  .where(F.col("doc_size") >= F.col("item_size") * F.lit(containment) - 1e-9)
                  .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "item_id").distinct())
    candidates = materialize(candidates)
    if candidates.count() <= BROADCAST_CANDIDATES:  # then texts stay where they are
        candidates = F.broadcast(candidates)
    texts = docs.withColumn("text_hash", F.xxhash64("text"))
    padded = F.concat(F.lit(" "), F.array_join(plain_words(F.col("text")), " "), F.lit(" "))
    held = bound(F.col("padded"), lambda words: F.size(F.filter("shingles", lambda s: F.contains(words, F.concat(F.lit(" "), s, F.lit(" "))))))
    return (candidates.join(texts, (F.col("_hash") == F.col("text_hash")) & F.col("_id").eqNullSafe(F.col("doc_id")))
            .groupBy("doc_id", "text_hash", F.col("item_id").alias("item")).agg(F.first(padded).alias("padded"))
            .join(items, F.col("item").eqNullSafe(F.col("item_id")))
            .select("doc_id", "text_hash", "item_id", F.size("shingles").alias("item_size"), held.alias("shared"))
            .withColumn("containment", F.col("shared") / F.col("item_size"))
            .where(F.col("containment") >= containment - 1e-9))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item."""
    leaks = leaked_items(documents, benchmark).select("doc_id", "text_hash", F.lit(True).alias("mark")).distinct()
    return marked_rows(documents, leaks).where("_mark IS NULL").drop("_mark")
