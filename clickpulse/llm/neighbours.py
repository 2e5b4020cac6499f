"""Approximate nearest neighbours by inner product, along shifted Hilbert curves.

Each curve projects all vectors at random to a few dimensions, shifts them and
orders them along a Hilbert curve.  Spark sorts the keys by range and numbers
them; a query meets the vectors that stand near it on any of the curves, and the
exact inner products decide.

The largest inner product is made a nearest-neighbour problem first: vectors
are scaled to at most length 1 and get one more coordinate that completes them
to length 1, which queries leave at 0.

How far a query must look along the curves depends on the vectors.  It is measured
on a sample of queries, whose true neighbours one pass over all vectors finds: the
search reaches as far as the wanted share of these needs.  Where vectors lie in
groups the reach stays small however many there are.  Where they have no structure
it grows with the table, and so does the work per query.  The vectors of a cell and
the queries that meet them at a time are bounded however far the search reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import materialize

CURVES, DIMENSIONS, DEPTH = 16, 8, 4

#: Least and most vectors in a cell; a query looks into its own cell and as many on either side as the reach asks for.
CELL, LARGEST_CELL = 1536, 16384

#: Cells whose queries meet a cell's vectors in one group; the queries of further cells meet them in groups of their own.
ASKING = 8

#: Share of the true neighbours to find, and the number of queries it is measured on.
RECALL, SAMPLE = 0.95, 256

#: Inner products held at a time.
PRODUCTS = 1 << 22


def usable(vector: Column) -> Column:
    """Vectors that are not null, not all zero, and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def hilbert_keys(cells: np.ndarray, depth: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of grid coordinates from 0 to ``2**depth - 1``."""
    axes = [cells[:, i].astype(np.uint64) for i in range(cells.shape[1])]
    for level in range(depth - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i, axis in enumerate(axes):
            upper = (axis & bit) != 0
            swapped = np.where(upper, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
            if i:
                axes[i] = axes[i] ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.uint64)
    for level in range(depth - 1, 0, -1):
        turn ^= np.where(axes[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    key = np.zeros(len(cells), np.uint64)
    for level in range(depth - 1, -1, -1):
        for axis in axes:
            key = key << np.uint64(1) | ((axis ^ turn) >> np.uint64(level)) & np.uint64(1)
    return key.astype(np.int64)


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of doubles; shorter vectors end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


class Curves:
    """Random projections and shifts, scaled to the vectors' spread."""

    def __init__(self, longest: float, mean: np.ndarray, spread: float, curves: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.width, self.longest, self.count = len(mean), longest, curves
        self.mean = np.append(mean / longest, 0.0)
        size = max(self.width + 1, DIMENSIONS)
        self.axes = [np.linalg.qr(draw.standard_normal((size, size)))[0][:self.width + 1, :DIMENSIONS] for _ in range(curves)]
        self.shifts = draw.uniform(-0.5, 0.5, (curves, DIMENSIONS))
        self.scale = max(spread / longest, 1e-12)

    def keys(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """One column of keys per curve."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        if queries:
            points = np.hstack([vectors / lengths, np.zeros_like(lengths)])
        else:
            points = np.hstack([vectors / self.longest, np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))])
        side = 1 << DEPTH
        grids = [np.clip(((points - self.mean) @ a / self.scale + s + 4) / 8 * side, 0, side - 1) for a, s in zip(self.axes, self.shifts)]
        return np.stack([hilbert_keys(g.astype(np.uint64), DEPTH) for g in grids], axis=1)


def survey(vectors: DataFrame, curves: int) -> Curves | None:
    """Mean, spread and largest length over all vectors; None without any."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = stacked(batch["vector"], max(map(len, batch["vector"]), default=0))
            if rows.size:
                yield pd.DataFrame({"place": range(rows.shape[1]), "total": rows.sum(axis=0), "squares": (rows ** 2).sum(axis=0),
                                    "count": len(rows), "longest": np.linalg.norm(rows, axis=1).max()})

    found = (vectors.select("vector").mapInPandas(sums, "place int, total double, squares double, count long, longest double")
             .groupBy("place").agg(F.sum("total"), F.sum("squares"), F.sum("count"), F.max("longest")).orderBy("place").collect())
    if not found:
        return None
    count = max(r[3] for r in found)
    mean = np.array([r[1] / count for r in found])
    spread = np.sqrt(max(sum(r[2] for r in found) / count - mean @ mean, 0) / len(found))
    return Curves(max(r[4] for r in found), mean, spread, curves)


def numbered_entries(vectors: DataFrame, curves: Curves) -> DataFrame:
    """``row, asks, curve, place``: each vector's place on each curve, once as data and once more if it is a query."""
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = stacked(batch["vector"], curves.width)
            for asks in (False, True):
                chosen = batch["asks"].to_numpy(bool) if asks else np.ones(len(batch), bool)
                if chosen.any():
                    keys = curves.keys(rows[chosen], asks)
                    yield pd.DataFrame({"row": np.repeat(batch["row"].to_numpy()[chosen], curves.count), "asks": asks,
                                        "curve": np.tile(np.arange(curves.count), chosen.sum()), "key": keys.ravel()})

    order = ["curve", "key", "row", "asks"]
    entries = vectors.select("row", "asks", "vector").mapInPandas(keyed, "row bigint, asks boolean, curve int, key bigint")
    run = materialize(entries.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("_at", F.monotonically_increasing_id())
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = run.groupBy(part.alias("part")).agg(F.count("*").alias("size"))  # a row for each task
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return run.withColumn("part", part).join(F.broadcast(before), "part").select("row", "asks", "curve", (F.col("before") + within).alias("place"))


def best_columns(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest scores of each row, best first; ties go to the smaller column."""
    count = min(count, scores.shape[1])
    least = np.partition(scores, -count, axis=1)[:, -count]
    rows, columns = np.nonzero(scores >= least[:, None])
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    stays = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return rows[stays], columns[stays]


def needed_reach(distinct: DataFrame, entries: DataFrame, width: int, k: int) -> int:
    """Places along the best curve within which ``RECALL`` of the sampled queries' true neighbours stand."""
    sample = distinct.where("asks").orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("row", "vector").toPandas()
    if sample.empty:
        return 0
    asked, sought = sample["row"].to_numpy(), stacked(sample["vector"], width)

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"asked": [], "row": [], "score": []}).astype({"asked": "int64", "row": "int64"})
        for batch in batches:
            for i in range(0, len(batch), PRODUCTS // SAMPLE):
                some = batch.iloc[i:i + PRODUCTS // SAMPLE]
                scores = sought @ stacked(some["vector"], width).T
                who, which = best_columns(scores, k + 1)
                found = pd.DataFrame({"asked": asked[who], "row": some["row"].to_numpy()[which], "score": scores[who, which]})
                best = pd.concat([best, found]).sort_values("score", ascending=False).groupby("asked").head(k + 1)
        yield best

    turn = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "row"))
    true = materialize(distinct.select("row", "vector").mapInPandas(closest, "asked bigint, row bigint, score double").where("asked != row")
                       .withColumn("turn", turn).where(F.col("turn") <= k).select("asked", "row"))
    there = entries.where("NOT asks").join(F.broadcast(true), "row").select("asked", "row", "curve", "place")
    here = entries.where("asks").join(F.broadcast(true.select(F.col("asked").alias("row")).distinct()), "row").select(F.col("row").alias("asked"), "curve", F.col("place").alias("at"))
    gaps = there.join(here, ["asked", "curve"]).groupBy("asked", "row").agg(F.min(F.abs(F.col("place") - F.col("at"))).alias("gap"))
    return int(np.ceil(gaps.agg(F.percentile("gap", F.lit(RECALL))).first()[0] or 0))


def nearest(embeddings: DataFrame, query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding", curves: int = CURVES) -> DataFrame:
    """``query_id, rank, vec_id, score``: for rows where ``query`` holds, the ``k`` other rows found nearest.

    ``score`` is the inner product in double precision; ties go to the smaller id.
    Vectors that are null, zero or not finite take no part, and ids must not be
    null.  Equal vectors are searched once and stand for all their rows, of which
    only the ``k + 1`` smallest ids can ever be among the nearest.
    """
    precision = "array<float>" if embeddings.select(vector).dtypes[0][1] == "array<float>" else "array<double>"  # what is stored suffices to move
    rows = embeddings.where(usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast(precision).alias("vector"), F.coalesce(query, F.lit(False)).alias("asks"))
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = rows.select("vector", "id").withColumn("turn", turn).where(F.col("turn") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    asked = rows.where("asks").select("vector").distinct().withColumn("asks", F.lit(True))
    distinct = materialize(first.join(asked, "vector", "left").withColumn("asks", F.coalesce("asks", F.lit(False)))).withColumn("row", F.monotonically_increasing_id())
    lines = survey(distinct, curves)
    if lines is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)

    entries = numbered_entries(distinct, lines)
    reach = needed_reach(distinct, entries, lines.width, k)
    size = min(max(reach, CELL), max(LARGEST_CELL, CELL))
    aside = max(1, -(-reach // size))
    cell = F.floor(F.col("place") / size)
    placed = entries.join(distinct.select("row", "vector", F.col("ids")[0].alias("least")), "row")
    upto = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)))
    data = placed.where("NOT asks").select("curve", cell.alias("cell"), upto(2 * aside // ASKING).alias("part"), "row", "least", "vector")
    questions = placed.where("asks").select("curve", cell.alias("own"), upto(2 * aside).alias("step"), "row", "vector").select(
        F.col("curve").alias("line"), (F.col("own") + F.col("step") - aside).alias("cell"), F.floor(F.col("step") / ASKING).cast("int").alias("part"),
        F.col("row").alias("asked"), F.col("vector").alias("sought"))

    def meet(near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if near.empty or asking.empty:
            return pd.DataFrame({"asked": [], "row": [], "least": [], "score": []}).astype({"asked": "int64", "row": "int64", "least": "int64"})
        near = near.sort_values("least")
        points, least, found = stacked(near["vector"], lines.width).T, near["least"].to_numpy(), near["row"].to_numpy()
        parts = []
        step = max(1, PRODUCTS // len(near))
        for i in range(0, len(asking), step):
            some = asking.iloc[i:i + step]
            scores = stacked(some["sought"], lines.width) @ points
            who, which = best_columns(scores, k + 1)
            parts.append(pd.DataFrame({"asked": some["asked"].to_numpy()[who], "row": found[which], "least": least[which], "score": scores[who, which]}))
        return pd.concat(parts)

    met = (data.groupBy("curve", "cell", "part").cogroup(questions.groupBy("line", "cell", "part"))
           .applyInPandas(meet, "asked bigint, row bigint, least bigint, score double")
           .groupBy("asked", "row", "least").agg(F.max("score").alias("score")))
    best = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "least"))
    top = met.withColumn("best", best).where(F.col("best") <= k + 1)
    answers = (top.join(distinct.select("row", "ids"), "row").select("asked", "score", F.explode("ids").alias("vec_id"))
               .groupBy("asked").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k + 1).alias("answers")))
    answers = answers.join(distinct.select(F.col("row").alias("asked"), "vector"), "asked").select("vector", "answers")
    mine = F.slice(F.filter("answers", lambda a: a["vec_id"] != F.col("id")), 1, k)
    return (rows.where("asks").join(answers, "vector").select(F.col("id").alias("query_id"), F.posexplode(mine))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.far")).alias("score")))
