"""Runs of repeating words against all stretches tried one by one, over made-up rows."""

from __future__ import annotations

import random

import numpy as np

from clickpulse.llm import periodic


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Each stretch that no neighbour extends, with the smallest period of its words."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            smallest = next(p for p in range(1, period + 1) if stretch[p:] == stretch[:-p])
            if smallest == period and length >= max(6, 4 * period):
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_found_one_by_one():
    draw = random.Random(2)
    for _ in range(1500):
        words: list[int] = []
        for _ in range(draw.randint(0, 6)):
            unit = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 13]))]
            words += (unit * draw.randint(1, 7))[:draw.randint(1, 60)]
        assert periodic.runs_in(np.array(words, np.int64)) == every_run(words), words


def test_long_sequences_of_few_words():
    """A word repeated without end, and a word of Fibonacci letters, which holds many runs but none of four periods."""
    assert periodic.runs_in(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    a, b = [0], [0, 1]
    while len(b) < 20_000:
        a, b = b, b + a
    assert periodic.runs_in(np.array(b)) == []


def test_documents_are_collapsed(spark):
    rows = [(1, "x " + "a b c " * 5 + "d", "e"), (2, None, "e"), (3, " \n", "e"), (None, "no no no no no no", "e"), (1, "one  two\tthree", "e"), (4, "é " * 5, None)]
    found = periodic.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()), key=str) == sorted([
        (1, [(1, 15, 3)], "x a b c d"), (2, [], ""), (3, [], ""), (None, [(0, 6, 1)], "no"), (1, [], "one two three"), (4, [], "é é é é é")], key=str)
    told = {(r["start"], r["length"], r["period"], r["exponent_milli"]) for r in periodic.described_runs(found).collect()}
    assert told == {(1, 15, 3, 5000), (0, 6, 1, 6000), (None, None, None, None)}
    assert periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
