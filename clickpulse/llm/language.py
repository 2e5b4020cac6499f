"""Identify languages with a string kernel.

Two texts are as similar as the character n-grams of one to three letters that
occur in both, relative to the n-grams each has: a blended-spectrum presence
kernel.  A bounded sample of labelled texts trains kernel ridge regression, one
language against the rest, on the kernel's values for a few landmark texts (the
Nyström approximation).  A batch of documents is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Training texts and landmarks per language: what bounds the model's memory and training time.
TEXTS_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 400, 32

UNDETERMINED = "und"

#: N-grams are numbered by hash.
GRAMS = 1 << 18
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))

ROWS_PER_PRODUCT = 256
RIDGE = 1e-2

_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def grams(text: str | None) -> np.ndarray:
    """Numbers of the text's n-grams, with repeats; words are apart by one blank.  None without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = letters()[points]
    if not letter.any():
        return np.empty(0, np.int64)
    after = np.concatenate([[False], letter[:-1]])
    points = np.where(letter, points, 32)[letter | after].astype(np.uint64)
    points = np.concatenate([[np.uint64(32)], points])
    one = points * MIX[0]
    two = one[:-1] + points[1:] * MIX[1]
    three = two[:-1] + points[2:] * MIX[2]
    return np.concatenate([(x ^ (x >> np.uint64(29))) * MIX[1] >> np.uint64(46) for x in (one, two, three)]).astype(np.int64)


@dataclass
class KernelModel:
    languages: list[str]
    column: np.ndarray  # by n-gram number: its column in ``landmarks``, or the spare last one
    landmarks: np.ndarray  # n-grams by landmarks, scaled
    weights: np.ndarray  # landmarks by languages

    def presence(self, texts: list[np.ndarray]) -> np.ndarray:
        """One scaled row per text over the landmarks' n-grams."""
        rows = np.zeros((len(texts), len(self.landmarks) + 1), np.float32)
        for row, numbers in zip(rows, texts):
            row[self.column[numbers]] = 1
        return scaled(rows[:, :-1])

    def kernel(self, texts: list[np.ndarray]) -> np.ndarray:
        return self.presence(texts) @ self.landmarks

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and a score from 0 to 1; texts without letters are undetermined."""
        found = [grams(t) for t in texts]
        values = self.kernel(found) @ self.weights
        best = values.argmax(axis=1)
        known = np.array([len(g) > 0 for g in found], bool)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, np.clip(values.max(axis=1), 0, 1), 0.0)


def scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(rows.sum(axis=1, keepdims=True)), 1)


def fit(samples: list[tuple[str, np.ndarray]]) -> KernelModel | None:
    """Train on (language, n-gram numbers) pairs; None if there are none."""
    if not samples:
        return None
    languages = sorted({lang for lang, _ in samples})
    chosen = [numbers for lang in languages for numbers in [g for name, g in samples if name == lang][:LANDMARKS_PER_LANGUAGE]]
    used = np.unique(np.concatenate(chosen))
    column = np.full(GRAMS, len(used))
    column[used] = np.arange(len(used))
    model = KernelModel(languages, column, np.zeros((len(used), 0), np.float32), np.zeros((0, len(languages))))
    model.landmarks = np.ascontiguousarray(model.presence(chosen).T)
    among, values = model.kernel(chosen).astype(float), model.kernel([g for _, g in samples]).astype(float)
    wanted = np.array([[lang == name for name in languages] for lang, _ in samples], float)
    count = wanted.sum(axis=0)[wanted.argmax(axis=1)][:, None]  # every language weighs the same
    left = values.T @ (values / count) + RIDGE / len(languages) * among + 1e-8 * np.eye(len(among))
    model.weights = np.linalg.solve(left, values.T @ (wanted / count)).astype(np.float32)
    return model


def learn(documents: DataFrame, usable: Column | bool = True) -> KernelModel | None:
    """Fit a model on texts with a language.

    Per language, the ``TEXTS_PER_LANGUAGE`` ids that hash lowest are the sample, each with one text.
    """
    labelled = documents.where(F.lit(usable) if isinstance(usable, bool) else usable).where("lang is not null")
    turn = F.dense_rank().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    sample = labelled.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= TEXTS_PER_LANGUAGE).select("doc_id", "lang").distinct()

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "grams": [np.unique(grams(t)) for t in batch["text"]]})

    # The sample has a bounded number of ids per language, so it may be broadcast and its n-grams collected.
    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(sample), ["doc_id", "lang"])
            .groupBy("doc_id", "lang").agg(F.min("text").alias("text")).select("lang", "text")
            .mapInPandas(numbered, "lang string, grams array<bigint>").where(F.size("grams") > 0).collect())
    return fit(sorted(((r["lang"], np.array(r["grams"])) for r in rows), key=lambda s: (s[0], s[1].tobytes())))


def unnamed(texts: list[str | None]) -> tuple[list[str | None], np.ndarray]:
    """What can be said without a model: texts without letters are undetermined."""
    return [None if any(map(str.isalpha, (t or "").lower())) else UNDETERMINED for t in texts], np.zeros(len(texts))


def identify(documents: DataFrame, model: KernelModel | None, keep: tuple[str, ...] = ("doc_id",), prefix: str = "") -> DataFrame:
    """The columns ``keep`` of ``documents`` with ``lang_pred`` and ``score``, their names prefixed.

    Only the text decides.  Null texts and texts without letters are ``und`` with
    score 0.  If there was nothing to learn from, the language of all others is null.
    """
    kept = [F.col(f"`{name}`") for name in keep]

    predict = unnamed if model is None else model.predict

    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, scores = [], []
            for i in range(0, len(batch), ROWS_PER_PRODUCT):
                some, marks = predict(batch.iloc[i:i + ROWS_PER_PRODUCT].tolist())
                names += some
                scores += marks.tolist()
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    judge = F.pandas_udf(scan, "lang_pred string, score double")
    return (documents.select(*kept, judge("text").alias("_found"))
            .select(*kept, F.col("_found.lang_pred").alias(f"{prefix}lang_pred"), F.col("_found.score").alias(f"{prefix}score")))
