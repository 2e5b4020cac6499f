"""Find stretches of words that repeat with a period, and collapse each to its first period.

A run is a stretch whose words equal those one period later, with no shorter
period, that neither neighbouring word continues.  It shows as equal words on a
diagonal: positions ``i`` and ``i + period``.  Runs of at least four periods and
six words are found by seeds that are extended:

1. For periods from ``2**j`` up to twice that, every run has at least so many
   equal words on its diagonal (``least_overlap``); runs of that many words are indexed.
2. Where such a run of words occurs again, the distance to its next occurrence is
   a possible period.  The indexed runs are as long as the period or longer, so no
   occurrence inside a period comes between, and only next occurrences are looked at,
   never all pairs.
3. Each seed is extended along its diagonal until words differ.  A table of how far
   each diagonal has been looked at keeps later seeds from extending it again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.text import WORD

#: Least number of periods and of words in a run.
PERIODS, WORDS = 4, 6


def least_overlap(period: int) -> int:
    """Equal words on the diagonal of any run whose period is ``period``, a power of two, up to twice that."""
    return max(WORDS - period, (PERIODS - 1) * period)


def widened(ranks: np.ndarray, step: int) -> np.ndarray:
    """Numbers of the runs of ``width + step`` words from those of ``width >= step`` words; equal ones for equal runs."""
    return np.unique(ranks[:-step] * (ranks.max() + 1) + ranks[step:], return_inverse=True)[1]


def next_occurrences(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose number occurs again later, and the distances to the next time."""
    order = np.argsort(ranks, kind="stable")
    again = ranks[order[1:]] == ranks[order[:-1]]
    return order[:-1][again], np.diff(order)[again]


def shared(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading entries agree; looks at ever larger blocks."""
    at, block, size = 0, 32, min(len(left), len(right))
    while at < size:
        differs = left[at:min(at + block, size)] != right[at:min(at + block, size)]
        if differs.any():
            return at + int(differs.argmax())
        at, block = at + block, 2 * block
    return size


def runs_in(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a sequence of word numbers, by start, then period."""
    runs, looked = [], {}
    ranks, width, period = words, 1, 1
    while len(words) >= least_overlap(period) + period:
        while width < least_overlap(period):
            step = min(width, least_overlap(period) - width)
            ranks, width = widened(ranks, step), width + step
        places, distances = next_occurrences(ranks)
        if not len(places):
            break
        fitting = (distances >= period) & (distances < 2 * period)
        places, distances = places[fitting], distances[fitting]
        order = np.lexsort((places, distances))
        places, distances = places[order], distances[order]
        fresh = np.ones(len(places), bool)  # the seed one word earlier covers this one
        fresh[1:] = (np.diff(places) != 1) | (np.diff(distances) != 0)
        for place, distance in zip(places[fresh].tolist(), distances[fresh].tolist()):
            if place >= looked.get(distance, 0):
                start = place - shared(words[:place][::-1], words[distance:place + distance][::-1])
                end = looked[distance] = place + shared(words[place:], words[place + distance:])
                if end - start + distance >= max(WORDS, PERIODS * distance):
                    runs.append((start, end - start + distance, distance))
        period *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(size: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """A mask of the words that stay: those that no run holds after its first period."""
    steps = np.zeros(size + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return steps[:-1].cumsum() == 0


def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Runs of each text, and the text with them collapsed."""
    word = re.compile(WORD)
    for batch in batches:
        rows = []
        for text in batch:
            numbers: dict[str, int] = {}
            found = word.findall(text)
            runs = runs_in(np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int64, len(found)))
            kept = compress(found, collapsed(len(found), runs).tolist()) if runs else found
            rows.append(([r[0] for r in runs], [r[1] for r in runs], [r[2] for r in runs], " ".join(kept)))
        yield pd.DataFrame(rows, columns=["starts", "lengths", "periods", "text"])


def scanned(text: Column) -> Column:
    """Struct of the starts, lengths and periods of a text's runs, and of the text with runs collapsed."""
    scanner = F.pandas_udf(scan, "starts array<bigint>, lengths array<bigint>, periods array<bigint>, text string")
    return scanner(F.coalesce(text, F.lit("")))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``documents``.

    ``runs`` lists start (words count from 0), length and period by start, then
    period.  ``collapsed`` joins the words that stay by one space; a word goes if a
    run holds it after its first period.  Null and empty texts have no run and no word.
    """
    found = documents.select("doc_id", scanned(F.col("text")).alias("found"))
    runs = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period"))
    return found.select("doc_id", runs.alias("runs"), F.col("found.text").alias("collapsed"))


def described_runs(found: DataFrame) -> DataFrame:
    """Of ``collapse_runs``: number of runs, the longest one (of equal ones the first, then that of the shorter period), and digests."""
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("under")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", F.array_max(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.under")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.under")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
