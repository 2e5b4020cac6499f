"""Remove passages of words that stand more than once in the corpus.

Consecutive windows of words that share a minimiser travel as one packed string
to the minimiser's bucket.  There the windows are sorted: words get ranks, and
ranks of short runs combine into ranks of longer ones until they cover a window,
so equal ranks mean equal windows.
"""

from __future__ import annotations

import hashlib
import re
from itertools import compress

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from clickpulse.llm.repeats import Symbols, without_repeats

WINDOW_WORDS, GRAM_WORDS = 35, 7

WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_ranks(words: list[bytes], window: int) -> np.ndarray:
    """Equal numbers for equal windows; one number per start that leaves room for a window."""
    numbers: dict[bytes, int] = {}
    ranks = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    width = 1
    while width < window:
        step = min(width, window - width)
        pairs = ranks[:-step] * (ranks.max() + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        width += step
    return ranks


def lone_word_windows(packed: list[bytes], minimisers: list[int], anchors: list[int], windows: list[int], copies: list[int], window: int = WINDOW_WORDS) -> list[np.ndarray]:
    pieces = [p.split(b" ") for p in packed]
    ranks = window_ranks([w for p in pieces for w in p], window)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    own = [ranks[s:s + n] for s, n in zip(starts, windows)]
    counts = np.bincount(np.concatenate(own), weights=np.repeat(copies, windows))
    return [counts[r] == 1 for r in own]


WORDS = Symbols(WINDOW_WORDS, GRAM_WORDS, WORD_BYTES.findall, word_hashes, b" ".join)


def _kept(words: list[bytes], removed: np.ndarray | None) -> bytes:
    return b" ".join(words if removed is None else list(compress(words, (~removed).tolist())))


def _digest(words: list[bytes], removed: np.ndarray | None) -> tuple:
    return len(words), 0 if removed is None else int(removed.sum()), hashlib.sha256(_kept(words, removed)).hexdigest()


def remove_passages(documents: DataFrame, texts: bool = True) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row of ``documents``, and ``kept`` if ``texts``.

    A word goes if a window of 35 consecutive words that covers it also starts
    anywhere else, in the same document or another.  ``kept`` joins the other
    words by one space.  Null and empty texts, and texts of fewer words than a
    window, lose nothing.
    """
    schema = "n_words bigint, n_removed bigint, kept_sha256 string"
    if texts:
        return without_repeats(documents, WORDS, lone_word_windows, lambda words, removed: (
            *_digest(words, removed), _kept(words, removed).decode("utf-8", "surrogatepass")), f"{schema}, kept string")
    return without_repeats(documents, WORDS, lone_word_windows, _digest, schema)
