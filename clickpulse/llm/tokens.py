"""Byte-level BPE tokens of whole texts, and the bytes that tokens stand for.

The ranks of the byte strings come from a file of a public tokenizer, one
``base64 rank`` pair per line; nothing is trained.  Tokens are kept as the usual
packed form of token files, little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: What the rank files are made for: contractions, then words, numbers and other signs with the blank before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters after which a long text is cut at the next safe place.
PART = 1 << 16

#: Rows that are converted at a time, to hold few results in memory.
ROWS = 256

#: No match of the pattern goes on from a letter or digit to a blank, a line end or a punctuation mark,
#: nor from anything but white space to a blank or line end, whatever stands around them.
SAFE = re.compile(r"(?<=[^\W_])(?=[ \n!-/:-@、。])|(?<=\S)(?=[ \n])")


def rank_file(name: str, folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts that have the same tokens alone as together."""
    start = 0
    while len(text) - start > size and (place := SAFE.search(text, start + size)):
        yield text[start:place.start()]
        start = place.start()
    yield text[start:]


class Tokenizer:
    """Columns of tokens and of decoded bytes for one rank file, which the driver reads and Spark hands to each executor once."""

    def __init__(self, spark: SparkSession, ranks: str, pattern: str = PATTERN):
        with open(ranks, "rb") as lines:
            self._lines = spark.sparkContext.broadcast(lines.read())
        self._pattern = pattern

    def _column(self, source: Column, convert: Callable[[tiktoken.Encoding, object], bytes]) -> Column:
        lines, pattern = self._lines, self._pattern

        @F.pandas_udf("binary")
        def converted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.value.splitlines())}
            encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for batch in batches:
                for start in range(0, len(batch), ROWS):
                    yield pd.Series([convert(encoding, value) for value in batch.iloc[start:start + ROWS]], dtype=object)

        return converted(source)

    def encode(self, text: Column) -> Column:
        """Packed tokens of each whole text; null and empty texts have none.  Names of special tokens are ordinary text."""
        return self._column(F.coalesce(text, F.lit("")), lambda encoding, value: b"".join(
            encoding.encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes() for part in parts(value)))

    def decode(self, tokens: Column) -> Column:
        """The bytes that packed tokens stand for, which need not be whole characters; null has none."""
        return self._column(F.coalesce(tokens, F.lit(b"")), lambda encoding, value: encoding.decode_bytes(np.frombuffer(value, "<u4").tolist()))


def token_count(tokens: Column) -> Column:
    """Number of tokens in their packed form."""
    return (F.octet_length(tokens) / 4).cast("long")
