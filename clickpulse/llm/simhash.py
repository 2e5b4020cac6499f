"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are searched by the generalised pigeonhole principle.  The 64 bits
are dealt into partitions, correlated ones together.  If two fingerprints
differ in at most ``d`` bits and the partitions' thresholds plus one add up to
``d + 1``, some partition differs in at most its own threshold.  A threshold of
-1 leaves a partition out.  Dynamic programming picks the thresholds with the
least probes and expected candidates, both taken from counts over all
fingerprints.  Candidates are verified on all 64 bits.

A key that very many fingerprints share would pair them all.  Those
fingerprints are linked through the values one bit away instead: two
fingerprints differ in at most two bits exactly if they share such a value (or
one is it), and everything around one value links to the smallest, which takes
65 rows a fingerprint however large the group (2,081 for a distance of three).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

#: Keys with more distinct fingerprints than this link them through shared neighbour values.
CROWD = 256

#: Numbers of partitions to choose from.
PARTITIONS = (2, 3)

WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it; 0 without words."""
    words = WORD_BYTES.findall((text or "").encode().lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - width + 1)
    stops = ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:count].tolist(), stops)), np.uint64, count)
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, count, 65536))
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` of every row."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch[["doc_id", "text_hash"]].copy()
            found["fingerprint"] = np.array([fingerprint(t, width) for t in batch["text"]], dtype=np.int64)
            yield found.astype({"doc_id": "Int64"})

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInPandas(scan, "doc_id bigint, text_hash bigint, fingerprint bigint"))


def bit_order(distinct: DataFrame) -> list[int]:
    """The 64 bits, each followed by the unused one most correlated with it over all fingerprints."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total, rows = total + bits.T @ bits, rows + len(bits)
        if rows:
            i, j = np.indices((BITS, BITS))
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "both": total.ravel(), "rows": float(rows)})

    sums = distinct.mapInPandas(products, "i int, j int, both double, rows double").groupBy("i", "j").agg(F.sum("both"), F.sum("rows"))
    both, rows = np.zeros((BITS, BITS)), 1.0
    for i, j, count, of in sums.collect():  # 64 x 64 numbers at any input size
        both[i, j], rows = count, of
    share = both.diagonal() / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / rows - np.outer(share, share)) / np.outer(spread, spread)
    order, left = [0], set(range(1, BITS))
    while left:
        order.append(max(left, key=lambda b: (correlation[order[-1], b], -b)))
        left.remove(order[-1])
    return order


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def cheapest_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds from -1 on, one per partition, whose successors add up to ``distance + 1``.

    ``costs[p][t]`` is the cost of threshold ``t`` in partition ``p``; -1 costs nothing.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                option = (total + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                step[used + t + 1] = min(step.get(used + t + 1, option), option)
        best = step
    return best[distance + 1]


def plan_search(distinct: DataFrame, distance: int) -> list[tuple[int, int]]:
    """Bit masks of the partitions to search, with their thresholds."""
    order = bit_order(distinct)
    splits = [[sum(1 << b for b in part.tolist()) for part in np.array_split(order, m)] for m in PARTITIONS]
    masks = [mask for split in splits for mask in split]
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key")) for k, m in enumerate(masks)]))
    alike = distinct.select(keys.alias("x")).groupBy("x.part", "x.key").count().groupBy("part").agg(
        F.sum("count").alias("rows"), F.sum(F.col("count").cast("double") * (F.col("count") - 1)).alias("pairs"))
    found = {part: (rows, pairs) for part, rows, pairs in alike.collect()}
    options, k = [], 0
    for split in splits:
        costs = []
        for mask in split:
            rows, pairs = found.get(k, (0, 0.0))
            variants = [sum(comb(mask.bit_count(), i) for i in range(t + 1)) for t in range(distance + 1)]
            costs.append([v * (rows + pairs) for v in variants])
            k += 1
        cost, thresholds = cheapest_thresholds(costs, distance)
        options.append((cost, [(m, t) for m, t in zip(split, thresholds) if t >= 0]))
    return min(options)[1]


def flips(mask: int, distance: int) -> list[int]:
    """All ways to flip up to ``distance`` of the mask's bits, none included."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [signed(sum(chosen)) for n in range(distance + 1) for chosen in combinations(bits, n)]


def close_pairs(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a, b`` that connect every two fingerprints at most ``distance`` bits apart."""
    plan = plan_search(distinct, distance)
    x = F.col("fingerprint")
    keyed = lambda part, mask, flip: F.struct(F.lit(part).alias("part"), x.bitwiseAND(F.lit(signed(mask))).bitwiseXOR(F.lit(flip)).alias("key"))
    own = distinct.select(x.alias("b"), F.explode(F.array(*[keyed(p, m, 0) for p, (m, _) in enumerate(plan)])).alias("at")).select("b", "at.part", "at.key")
    probes = distinct.select(x.alias("a"), F.explode(F.array(*[keyed(p, m, f) for p, (m, t) in enumerate(plan) for f in flips(m, t)])).alias("at")).select("a", "at.part", "at.key")
    crowded = materialize(own.groupBy("part", "key").count().where(F.col("count") > CROWD).select("part", "key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = (probes.join(crowded, ["part", "key"], "left_anti").alias("p")
             .join(own.alias("o"), (F.col("p.part") == F.col("o.part")) & (F.col("p.key") == F.col("o.key")) & (F.col("a") != F.col("b")) & near)
             .select("a", "b"))
    return pairs.union(_through_neighbours(probes.join(crowded, ["part", "key"], "left_semi").select("a").distinct(), distance))


def _through_neighbours(crowd: DataFrame, distance: int) -> DataFrame:
    """Links within a crowd: half of the distance is walked from either side to a shared value.

    For an odd distance one side walks a bit further, and only those that stand nearer
    to the value can be what the others link to.
    """
    half = distance // 2
    everything = (1 << BITS) - 1
    around = crowd.select("a", F.explode(F.transform(F.array(*[F.lit(f) for f in flips(everything, distance - half)]), lambda f: F.col("a").bitwiseXOR(f))).alias("value"))
    nearer = F.bit_count(F.col("a").bitwiseXOR(F.col("value"))) <= half
    centre = (around.groupBy("value").agg(F.min(F.when(nearer, F.col("a"))).alias("b"), F.min("a").alias("first"), F.max("a").alias("last"))
              .where("b IS NOT NULL AND first < last").select("value", "b"))
    return around.join(centre, "value").where("a != b").select("a", "b").distinct()


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component, component_id`` for every row of ``documents``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and links
    carry on from row to row.  ``component`` is the smallest fingerprint reached and
    ``component_id`` the smallest non-null doc_id.  Null, empty and blank texts have
    fingerprint 0 and are linked like any other.
    """
    marked = materialize(fingerprints(documents, width))
    firsts = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(close_pairs(firsts.select("fingerprint"), distance))
    grouped = (firsts.join(reached, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(ids, "component").drop("first_id"), "fingerprint")


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near duplicates: of each group the one with the smallest id stays.

    Ids that are null come last.  Of rows equal in id and text one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    stays = near_duplicates(documents).groupBy("component").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    return rows_named(documents, stays)


def rows_named(documents: DataFrame, names: DataFrame) -> DataFrame:
    """One row of ``documents`` for each id and text hash in ``names`` (``_id, _hash``)."""
    keyed = documents.withColumns({"_own_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "_own_hash": F.xxhash64("text")})
    names = names.select(F.coalesce("_id", F.lit(-1)).alias("_own_id"), F.col("_hash").alias("_own_hash"))
    turn = F.row_number().over(Window.partitionBy("_own_id", "_own_hash").orderBy("_own_id"))
    return (keyed.join(names, ["_own_id", "_own_hash"], "left_semi").withColumn("_turn", turn).where("_turn = 1")
            .select(*[F.col(f"`{c}`") for c in documents.columns]))
