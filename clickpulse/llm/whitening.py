"""Whiten embeddings: project them on their principal directions, each scaled to variance 1.

Vectors become whole numbers first, so that means and deviations are exact and do
not depend on how Spark deals out the rows.

1. One pass counts the vectors and sums each dimension.
2. A second pass reduces the centred rows of each task to a triangular matrix by
   blockwise QR.  Such matrices are joined in groups until one is left: it has the
   covariance of all rows and is as large as the dimensions, however many rows there are.
3. The driver finds its singular values and directions (``bidiagonal``).
4. A last pass projects the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.bidiagonal import EPS, leading_directions
from clickpulse.session import materialize

#: Steps per unit of a vector's entries, and the number that stands for 0.
STEPS, ZERO = 1024, 100_000

#: Entries of this size and more have no whole number here.
LIMIT = 2.0 ** 20

#: Triangular matrices joined at a time.
GROUP = 256


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    return np.floor(STEPS * np.stack(vectors.to_numpy()).astype(float)).astype(np.int64) + ZERO


def usable(vector: Column) -> Column:
    """Vectors that are not null and hold only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT)), F.lit(False)) & (F.size(vector) > 0)


@dataclass(frozen=True)
class Directions:
    """What whitening needs to know of all vectors."""
    count: int
    sums: np.ndarray  # per dimension, whole numbers
    variances: np.ndarray  # of the leading directions, falling
    directions: np.ndarray  # one column each
    total: float  # variance over all dimensions

    def deviations(self, numbers: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, per dimension and exact."""
        return self.count * numbers - self.sums


def fit(vectors: DataFrame, components: int) -> Directions | None:
    """Directions of a ``vector`` column whose rows are all usable and equally long; None without any row."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"place": range(len(batch["vector"].iloc[0])), "total": whole_numbers(batch["vector"]).sum(axis=0), "rows": len(batch)})

    totals = vectors.mapInPandas(sums, "place int, total bigint, rows bigint").groupBy("place").agg(F.sum("total"), F.sum("rows")).orderBy("place").collect()
    if not totals:
        return None
    model = Directions(totals[0][2], np.array([t[1] for t in totals]), np.empty(0), np.empty((len(totals), 0)), 0.0)

    def triangle(rows: list[np.ndarray]) -> list[float]:
        return np.linalg.qr(np.vstack(rows), mode="r").ravel().tolist()

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = np.empty((0, len(model.sums)))
        for batch in batches:
            if len(batch):
                factor = np.linalg.qr(np.vstack([factor, model.deviations(whole_numbers(batch["vector"])) / model.count]), mode="r")
        if len(factor):
            yield pd.DataFrame({"factor": [factor.ravel()]})

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"factor": [triangle([f.reshape(-1, len(model.sums)) for f in group["factor"]])]})

    factors = vectors.mapInPandas(reduced, "factor array<double>").withColumn("task", F.spark_partition_id())
    factors = factors.groupBy((F.col("task") / GROUP).cast("int")).applyInPandas(joined, "factor array<double>").collect()
    factor = np.linalg.qr(np.vstack([np.reshape(f["factor"], (-1, len(model.sums))) for f in factors]), mode="r")
    square = np.zeros((len(model.sums), len(model.sums)))
    square[:len(factor)] = factor
    values, directions = leading_directions(square, components)
    varied = values > values[0] * EPS
    return Directions(model.count, model.sums, values[varied] / model.count, directions[:, varied], float((square ** 2).sum()) / model.count)


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error``, a row per vector and component.

    Components count from 1 by falling variance.  ``n`` is the number of vectors,
    ``deviation`` the sum over dimensions of the squares of ``n`` times the distance
    from the mean (null beyond the range of a long), ``explained`` the component's
    share of all variance.  ``identity_error`` is the same in every row: the largest
    difference between the covariance of the whitened vectors and the identity.

    Null vectors and those that hold null, infinite or very large entries or nothing
    take no part, nor do those of another length than the most frequent one (of
    equally frequent ones the longest).  Directions along which nothing varies are
    left out: equal vectors give no row.
    """
    rows = embeddings.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector")).where(usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (length["length"] if length else 0))
    model = fit(rows.select("vector"), components)
    count = len(model.variances) if model else 0

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def projected(vectors: pd.Series) -> pd.DataFrame:
        deviations = model.deviations(whole_numbers(vectors))
        squares = (deviations.astype(object) ** 2).sum(axis=1)
        whitened = deviations / model.count @ model.directions / np.sqrt(model.variances)
        return pd.DataFrame({"deviation": pd.array([s if s < 2**63 else None for s in squares], "Int64"), "whitened": list(whitened)})

    if not count:
        empty = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return rows.where(F.lit(False)).select(F.col("key").alias(key), *[F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, empty.split(", "))])
    done = materialize(rows.select("key", projected("vector").alias("p")).select("key", "p.*"))
    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    entry = lambda i: F.col("whitened")[i]
    covariances = done.agg(*[F.covar_pop(entry(i), entry(j)) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(covariances, pairs))
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return (done.select("key", "deviation", F.posexplode("whitened").alias("place", "value"))
            .select(F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                    F.col("value").alias("whitened"), shares[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error")))
