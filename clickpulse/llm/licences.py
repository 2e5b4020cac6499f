"""Scan texts for licence notices with a suffix automaton over the notices' words.

The automaton holds every run of words of every notice.  A text streams through
it once; at each word the automaton knows the longest run ending there that also
stands in a notice.  Runs that cannot grow further and are long enough are
chained, in the order of the notice and with small gaps, into covered spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.licence_texts import NOTICES

#: Short names that state a licence wherever their words stand side by side.
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}

#: Words of ASCII letters and digits or anything beyond ASCII, in lower-cased UTF-8.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Shortest run worth chaining, most words that a chain may skip, and the share of a notice that states the licence.
LEAST_RUN, MOST_SKIPPED, LEAST_COVER = 5, 12, 0.7

RESULT = ("doc_id bigint, n_words bigint, "
          "spans array<struct<label: string, first_word: bigint, last_word: bigint, cover: double, named: boolean>>")


def words_of(text: str | None) -> list[bytes]:
    return WORD_BYTES.findall((text or "").encode("utf-8", "surrogatepass").lower())


class NoticeAutomaton:
    """All word runs of all notices; a state knows the notices and places where its runs end."""

    def __init__(self, notices: list[list[bytes]]):
        self.sizes = [len(n) for n in notices]
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for k, words in enumerate(notices):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].setdefault(k, place + 1)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            for k, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(k, place)
        self.known = frozenset(w for n in notices for w in n)

    def _add(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.link.append(link)
        self.ends.append({})
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the runs that end here, cut out of ``target`` if that also holds longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.steps[state][word])
        return new

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, dict[int, int]]]:
        """Runs that cannot grow: end (exclusive) and length in the text, and where they end in which notice."""
        state = size = 0
        for i, word in enumerate(words):
            before, grown = (state, size), size + 1
            while state and word not in self.steps[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.steps[state]:
                state, size = self.steps[state][word], size + 1
            else:
                state = size = 0
            if size < grown and before[1] >= LEAST_RUN:
                yield i, before[1], self.ends[before[0]]
        if size >= LEAST_RUN:
            yield len(words), size, self.ends[state]


def covered(automaton: NoticeAutomaton, words: list[bytes]) -> list[tuple[int, int, int, float]]:
    """Every chain of runs: its notice, its first and last word, and the share of the notice that it covers."""
    found: list[list[int]] = []
    latest: dict[int, list[int]] = {}
    familiar = bytes(map(automaton.known.__contains__, words))
    for stretch in re.finditer(rb"\x01{%d,}" % LEAST_RUN, familiar):
        for end, size, places in automaton.runs(words[stretch.start():stretch.end()]):
            end += stretch.start()
            for k, place in places.items():
                _, first, text_end, notice_end, total = latest.get(k, (k, 0, 0, 0, 0))
                fresh = min(size, place - notice_end)
                if total and fresh > 0 and end - size - text_end <= MOST_SKIPPED:
                    latest[k][:] = k, first, end, place, total + fresh
                else:
                    latest[k] = [k, end - size, end, place, size]
                    found.append(latest[k])
    return [(k, first, end - 1, min(1.0, total / automaton.sizes[k])) for k, first, end, _, total in found]


def phrase_places(words: list[bytes]) -> list[tuple[int, int, str]]:
    """First and last words of the short names, with their labels."""
    found, last = [], {}
    for phrase, label in PHRASES.items():
        last.setdefault(phrase[-1].encode(), []).append(([w.encode() for w in phrase], label))
    for word, phrases in last.items():
        at = -1
        for _ in range(words.count(word)):
            at = words.index(word, at + 1)
            found += [(at - len(p) + 1, at, label) for p, label in phrases if at >= len(p) - 1 and words[at - len(p) + 1:at + 1] == p]
    return sorted(found)


def scan_licences(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, spans`` per document.

    A span has a ``label``, its ``first_word`` and ``last_word`` (counted from 0) and
    ``cover``, the share of the notice that stands there.  Short names are ``named``
    and wholly covered.  Spans that cover little of a notice are listed too.  A null or
    empty text has no words and no spans.
    """
    names = [(label, words_of(text)) for label, texts in NOTICES.items() for text in texts]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = NoticeAutomaton([words for _, words in names])
        for batch in batches:
            sizes, spans = [], []
            for text in batch["text"]:
                words = words_of(text)
                found = [(label, first, last, 1.0, True) for first, last, label in phrase_places(words)]
                found += [(names[k][0], first, last, cover, False) for k, first, last, cover in covered(automaton, words)]
                sizes.append(len(words))
                spans.append([dict(zip(("label", "first_word", "last_word", "cover", "named"), s)) for s in sorted(found, key=lambda s: s[1:3])])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": sizes, "spans": spans})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, RESULT)


def stated_licences(scanned: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` from the spans of ``scan_licences``.

    ``n_base`` counts the short names, and ``first_word`` and ``last_word`` are where the
    first and the last of them start.  ``score`` is the largest covered share of a notice.
    """
    named = F.filter("spans", lambda s: s["named"])
    stated = F.filter("spans", lambda s: s["cover"] >= LEAST_COVER)
    listed = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(named["first_word"]).alias("first_word"),
        F.array_max(named["first_word"]).alias("last_word"), listed(named).alias("base_labels"), listed(stated).alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["cover"]), F.lit(0.0)).alias("score"))
