"""Find every window of ``k`` symbols that starts more than once in a corpus.

The symbols are words or bytes.  Each window has a minimiser: of its runs of
``m`` symbols the one with the smallest hash, the leftmost of equal ones.  Equal
windows have equal minimisers in equal places, so consecutive windows with the
same minimiser form a piece that only needs comparing with pieces of the same
minimiser.

1. Texts are cut into pieces, of which only hashes and places are shuffled.  A
   minimiser that occurs once has no repeated window and is done with.
2. If all pieces of a minimiser are equal, all their windows are repeated.
3. Otherwise one of each different piece is fetched as a packed string and sent
   to the minimiser's bucket, where a ``Comparer`` sorts the windows and finds those
   that occur only once.  How often a piece occurs travels with it, so copies cost
   nothing.  Buckets hold a bounded number of pieces.  The pieces of a minimiser
   with more of them are dealt over several buckets, which count their windows
   like any other; what they found is added up window by window.
4. What is left of each text is put together from its pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.session import materialize

#: Windows of a text that are cut at a time; bounds memory for very long texts.
STRETCH = 1 << 17

#: Pieces that a bucket holds on average, and pieces of one minimiser that go to the same bucket.
BUCKET = 4000

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass(frozen=True)
class Symbols:
    """How a text falls into symbols, and how symbols are packed."""
    window: int
    gram: int
    split: Callable[[bytes], object]  # the sequence that windows count in
    hashes: Callable[[object], np.ndarray]  # one 64-bit hash per symbol
    pack: Callable[[object], bytes]  # a slice of the sequence as one string


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    size = 1 << max(12, int(count).bit_length())
    if size not in _powers:
        _powers[size] = tuple(np.concatenate([[np.uint64(1)], np.full(size - 1, np.uint64(b))]).cumprod(dtype=np.uint64)
                              for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers[size]


def run_hashes(totals: np.ndarray, inverse: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of symbol runs from prefix sums: equal runs get equal hashes wherever they stand."""
    mixed = (totals[ends] - totals[starts]) * inverse[starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    return mixed ^ mixed >> np.uint64(29)


def pieces_of(hashes: np.ndarray, window: int, gram: int) -> Iterator[np.ndarray]:
    """Rows of minimiser, content, start, windows, the minimiser's place in the text, and times.

    Text that repeats a few symbols over and over gives the same piece again and again;
    pieces that follow an equal one are counted in ``times`` and not listed.
    """
    for first in range(0, len(hashes) - window + 1, STRETCH):
        part = hashes[first:first + STRETCH + window - 1]
        power, inverse = powers(len(part) + 1)
        totals = np.concatenate([[np.uint64(0)], (part * power[:len(part)]).cumsum(dtype=np.uint64)])
        count, wide = len(part) - gram + 1, window - gram + 1
        grams = run_hashes(totals, inverse, slice(0, count), slice(gram, gram + count))
        ranked = (grams >> np.uint64(18) << np.uint64(18)) | np.arange(count, dtype=np.uint64)
        padded = np.full(-(-count // wide) * wide, np.uint64(2**64 - 1))
        padded[:count] = ranked
        blocks = padded.reshape(-1, wide)
        upto = np.minimum.accumulate(blocks, axis=1).ravel()
        onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(onwards[:count - wide + 1], upto[wide - 1:count])
        starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        sizes = np.diff(np.append(starts, len(least)))
        anchors = (least[starts] & np.uint64((1 << 18) - 1)).astype(np.int64)
        content = run_hashes(totals, inverse, starts, starts + sizes + window - 1) ^ sizes.astype(np.uint64)
        rows = np.stack([grams[anchors].view(np.int64), content.view(np.int64), starts + first, sizes, anchors + first])
        fresh = np.flatnonzero(np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0) | (sizes[1:] != sizes[:-1])]))
        yield np.vstack([rows[:, fresh], np.diff(np.append(fresh, len(sizes)))])


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def cut(documents: DataFrame, symbols: Symbols) -> DataFrame:
    """One row per piece; ``id, hash`` name the row it comes from."""
    names = ["minimiser", "content", "start", "windows", "anchor", "times"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, sizes = [np.empty((6, 0), np.int64)], np.zeros(len(batch), np.int64)
            for place, text in enumerate(batch["text"]):
                sequence = symbols.split(encoded(text))
                if len(sequence) >= symbols.window:
                    rows = list(pieces_of(symbols.hashes(sequence), symbols.window, symbols.gram))
                    found += rows
                    sizes[place] = sum(r.shape[1] for r in rows)
            yield pd.DataFrame(dict(zip(names, np.concatenate(found, axis=1)))
                               | {name: np.repeat(batch[name].to_numpy(), sizes) for name in ("id", "hash")})

    return keyed(documents).select("id", "hash", "text").mapInPandas(
        scan, "minimiser bigint, content bigint, start int, windows int, anchor int, times int, id bigint, hash bigint")


def keyed(documents: DataFrame) -> DataFrame:
    """Rows with what names them: the id (-1 if null) and a hash of the text.  Rows equal in both have one result."""
    return documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("hash"))


#: Gets a bucket of packed pieces with their minimisers, the minimiser's place in each, their number of
#: windows and how often each occurs; returns for each a mask of the windows that occur only once.
Comparer = Callable[[list[bytes], list[int], list[int], list[int], list[int]], list[np.ndarray]]


def runs_of(mask: np.ndarray) -> np.ndarray:
    """Starts and ends of the stretches where the mask holds, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))


def between(start: Column, end: Column) -> Column:
    """A start and an end in one number, the end in the lower 32 bits."""
    return F.shiftleft(start.cast("long"), 32) + end


def window_digests(packed: bytes, windows: int, symbols: Symbols) -> np.ndarray:
    """Two numbers for each window of a packed piece; equal ones for equal windows."""
    sequence = symbols.split(packed)
    digests = [xxhash.xxh3_128_digest(symbols.pack(sequence[i:i + symbols.window])) for i in range(windows)]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def lone_windows(documents: DataFrame, pieces: DataFrame, symbols: Symbols, compare: Comparer) -> DataFrame:
    """``minimiser, content, lone``: the runs of windows that occur once, for pieces of minimisers with different pieces."""
    contents = materialize(pieces.groupBy("minimiser", "content")
                           .agg(F.sum("times").alias("copies"), F.min(F.struct("id", "hash", "start", "windows", "anchor")).alias("at")))
    kinds = contents.groupBy("minimiser").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    parts = F.ceil(F.col("kinds") / BUCKET)
    wanted = materialize(contents.join(kinds, "minimiser").select("minimiser", "content", "copies", "at.*", F.when(parts > 1, F.pmod("content", parts)).otherwise(-1).alias("part")))
    buckets = max(1, wanted.count() // BUCKET)
    names = ["minimiser", "content", "copies", "part", "start", "windows", "anchor"]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, *orders in zip(batch["text"], *[batch[name] for name in names]):
                sequence = symbols.split(encoded(text))
                rows += [(minimiser, content, copies, part, windows, anchor - start, symbols.pack(sequence[start:start + windows + symbols.window - 1]))
                         for minimiser, content, copies, part, start, windows, anchor in zip(*[o.tolist() for o in orders])]
            yield pd.DataFrame(rows, columns=["minimiser", "content", "copies", "part", "windows", "anchor", "packed"])

    def meet(bucket: pd.DataFrame) -> pd.DataFrame:
        """Runs of lone windows; of minimisers in several buckets, every different window by itself."""
        bucket = bucket.drop_duplicates(["minimiser", "content"]).sort_values("minimiser")
        masks = compare(*[bucket[name].tolist() for name in ("packed", "minimiser", "anchor", "windows", "copies")])
        found = []
        for minimiser, content, part, packed, windows, mask in zip(*[bucket[name] for name in ("minimiser", "content", "part", "packed", "windows")], masks):
            if part < 0:
                runs = runs_of(mask)
                rows = np.stack([runs[::2], runs[1::2], np.full(len(runs) // 2, content), runs[::2], np.ones(len(runs) // 2, np.int64)])
            else:
                rows = np.stack([places := np.arange(windows), places + 1, *window_digests(packed, windows, symbols).T, np.where(mask, 1, 2)])
            found.append(pd.DataFrame({"minimiser": minimiser, "content": content} | dict(zip(["start", "end", "a", "b", "times"], rows))))
        return pd.concat(found).drop_duplicates(["minimiser", "a", "b"])

    orders = wanted.groupBy("id", "hash").agg(F.collect_list(F.struct(*names)).alias("o"))
    # The same columns as for the final pass over the texts, so that Spark shuffles them once for both.
    return (keyed(documents).join(orders.select("id", "hash", *[F.col(f"o.{n}").alias(n) for n in names]), ["id", "hash"]).select("doc_id", "text", *names)
            .mapInPandas(fetch, "minimiser bigint, content bigint, copies bigint, part bigint, windows int, anchor int, packed binary")
            .groupBy(F.pmod(F.xxhash64("minimiser", "part"), F.lit(buckets)).alias("bucket"))
            .applyInPandas(meet, "minimiser bigint, content bigint, start bigint, end bigint, a bigint, b bigint, times bigint")
            .groupBy("minimiser", "a", "b").agg(F.sum("times").alias("times"), F.min(F.struct("content", "start", "end")).alias("at")).where("times = 1")
            .groupBy("minimiser", "at.content").agg(F.collect_list(between(F.col("at.start"), F.col("at.end"))).alias("lone")))


def repeated_windows(documents: DataFrame, symbols: Symbols, compare: Comparer) -> DataFrame:
    """``id, hash, pieces, lone``: where pieces with repeated windows stand, and the windows to leave out of them.

    Both are lists of runs of windows in the form of ``between``.
    """
    pieces = materialize(cut(documents, symbols))
    again = pieces.groupBy("minimiser").agg(F.sum("times").alias("together")).where("together > 1").select("minimiser")
    shared = materialize(pieces.join(again, "minimiser"))
    lone = lone_windows(documents, shared, symbols, compare)
    start = F.col("start")
    alone = F.transform("lone", lambda run: run + between(start, start))
    return (shared.select("minimiser", "content", "start", "windows", "times", "id", "hash").join(lone, ["minimiser", "content"], "left")
            .select("id", "hash", between(start, start + F.col("windows") * F.col("times")).alias("piece"), alone.alias("alone"))
            .groupBy("id", "hash").agg(F.collect_set("piece").alias("pieces"), F.flatten(F.collect_set("alone")).alias("lone")))


def covered_symbols(size: int, window: int, pieces: np.ndarray, lone: np.ndarray) -> np.ndarray:
    """A mask of the symbols that a repeated window covers."""
    steps = np.zeros(size + 1, np.int32)
    for runs, step in ((pieces, 1), (lone, -1)):
        np.add.at(steps, runs >> 32, step)
        np.add.at(steps, runs & 0xFFFFFFFF, -step)
    runs = runs_of(steps[:-1].cumsum() > 0)
    steps[:] = 0
    steps[runs[::2]] += 1
    np.subtract.at(steps, runs[1::2] + window - 1, 1)
    return steps[:-1].cumsum() > 0


def without_repeats(documents: DataFrame, symbols: Symbols, compare: Comparer,
                    digest: Callable[[object, np.ndarray | None], tuple], schema: str) -> DataFrame:
    """``doc_id`` and what ``digest(sequence, mask of removed symbols or None)`` makes of each row."""
    found = repeated_windows(documents, symbols, compare)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            rows = []
            for text, pieces, lone in zip(batch["text"], batch["pieces"], batch["lone"]):
                sequence = symbols.split(encoded(text))
                rows.append(digest(sequence, None if pieces is None else covered_symbols(len(sequence), symbols.window, pieces, lone)))
            out = pd.DataFrame(rows, columns=names, index=batch.index)
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    return (keyed(documents).join(found, ["id", "hash"], "left")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text", "pieces", "lone").mapInPandas(finish, f"doc_id bigint, {schema}"))
