"""Remove byte strings that stand more than once in the corpus.

Strings around the same minimiser are compared by sorting what follows it and,
read backwards, what precedes it.  The order is built deep-shallow: multikey
quicksort splits the strings by a few bytes after their common beginning, and
blind tries order the groups that still agree, whose long common prefixes
quicksort would read again and again.  Neighbours in the two orders tell which
windows around the minimiser agree.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from clickpulse.llm.repeats import Symbols, runs_of, without_repeats

WINDOW_BYTES, GRAM_BYTES = 400, 40

#: Bytes that quicksort looks at before blind tries take over.
SHALLOW = 4

_BYTE_HASHES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differs = int.from_bytes(a[:size], "little") ^ int.from_bytes(b[:size], "little")
    return ((differs & -differs).bit_length() - 1) // 8


def byte_at(text: bytes, depth: int) -> int:
    return text[depth] if depth < len(text) else -1


def blind_trie_order(texts: list[bytes], group: list[int]) -> list[int]:
    """Sort a group by a trie whose inner nodes only know where their branches differ.

    A text first follows the branches without looking at the bytes between them.
    One comparison with the leaf it reaches shows where it really belongs.
    """
    top: list = [None, [group[0]]]  # a node is [depth, {byte: node}], a leaf [None, equal texts]
    for number in group[1:]:
        text, node = texts[number], top
        while node[0] is not None:
            node = node[1].get(byte_at(text, node[0])) or next(iter(node[1].values()))
        other = texts[node[1][0]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node[1].append(number)
            continue
        node = top
        while node[0] is not None and node[0] < shared:
            node = node[1][byte_at(text, node[0])]
        if node[0] != shared:
            node[:] = [shared, {byte_at(other, shared): list(node)}]
        node[1][byte_at(text, shared)] = [None, [number]]
    order, stack = [], [top]
    while stack:
        depth, inside = stack.pop()
        if depth is None:
            order += inside
        else:
            stack += [inside[b] for b in sorted(inside, reverse=True)]
    return order


def deep_shallow_order(texts: list[bytes]) -> list[int]:
    """Numbers of the texts in sorted order."""
    start = common_prefix(min(texts), max(texts))
    order: list[int] = []
    stack = [(list(range(len(texts))), start)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= start + SHALLOW:
            order += blind_trie_order(texts, group)
        else:
            keys = [byte_at(texts[i], depth) for i in group]
            pivot = keys[len(keys) // 2]
            same = [i for i, key in zip(group, keys) if key == pivot]
            stack.append(([i for i, key in zip(group, keys) if key > pivot], depth))
            stack.append((same, depth + 1 if pivot >= 0 else start + SHALLOW))
            stack.append(([i for i, key in zip(group, keys) if key < pivot], depth))
    return order


def lone_byte_windows(packed: list[bytes], minimisers: list[int], anchors: list[int], windows: list[int], copies: list[int], window: int = WINDOW_BYTES) -> list[np.ndarray]:
    """Compare the pieces of each minimiser; they come sorted by it."""
    ends = [i for i in range(1, len(packed) + 1) if i == len(packed) or minimisers[i] != minimisers[i - 1]]
    return [mask for a, b in zip([0, *ends], ends) for mask in lone_around_minimiser(packed[a:b], anchors[a:b], windows[a:b], copies[a:b], window)]


def lone_around_minimiser(packed: list[bytes], anchors: list[int], windows: list[int], copies: list[int], window: int) -> list[np.ndarray]:
    """A window that starts ``o`` bytes before the minimiser equals another if ``o`` bytes before and ``window - o`` after it agree."""
    count, last = len(packed), np.array(anchors)
    first, weights = last - np.array(windows) + 1, np.array(copies)
    sides = []
    for texts in ([p[:a][::-1] for p, a in zip(packed, anchors)], [p[a:] for p, a in zip(packed, anchors)]):
        order = deep_shallow_order(texts)
        sides.append((order, np.array([common_prefix(texts[a], texts[b]) for a, b in zip(order, order[1:])], np.int64)))
    (before, left), (after, right) = sides
    # Which windows agree changes only at these distances.
    turns = np.unique(np.concatenate([first, last + 1, left + 1, window - right]))
    lone = [np.zeros(n, bool) for n in windows]
    lefts, rights = np.zeros(count, np.int64), np.zeros(count, np.int64)
    for low, high in zip(turns[:-1].tolist(), turns[1:].tolist()):
        there = np.flatnonzero((first <= low) & (low <= last))
        if len(there):
            lefts[before] = np.concatenate([[0], np.cumsum(left < low)])
            rights[after] = np.concatenate([[0], np.cumsum(right < window - low)])
            groups, member = np.unique(lefts[there] * count + rights[there], return_inverse=True)
            alone = np.bincount(member, weights=weights[there], minlength=len(groups))[member] == 1
            for i in there[alone].tolist():
                lone[i][anchors[i] - high + 1:anchors[i] - low + 1] = True
    return lone


BYTES = Symbols(WINDOW_BYTES, GRAM_BYTES, bytes, lambda text: _BYTE_HASHES[np.frombuffer(text, np.uint8)], bytes)


def _digest(text: bytes, removed: np.ndarray | None) -> tuple:
    if removed is None:
        return len(text), 0, 0, hashlib.sha256(text).hexdigest(), text
    kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
    return len(text), len(text) - len(kept), len(runs_of(removed)) // 2, hashlib.sha256(kept).hexdigest(), kept


def remove_substrings(documents: DataFrame, texts: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``documents``, and ``kept`` if ``texts``.

    A byte of a text's UTF-8 form goes if a string of 400 bytes that covers it also
    starts anywhere else, in the same document or another.  ``kept`` holds the other
    bytes, ``n_spans`` counts the gaps.  Null and empty texts lose nothing.
    """
    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    if texts:
        return without_repeats(documents, BYTES, lone_byte_windows, _digest, f"{schema}, kept binary")
    return without_repeats(documents, BYTES, lone_byte_windows, lambda text, removed: _digest(text, removed)[:-1], schema)
