"""Tokens of whole texts against the library on uncut texts, and back to the same bytes."""

from __future__ import annotations

import base64
import random
import sys

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from clickpulse.llm import tokens


@pytest.fixture(scope="module")
def encoding():
    with open(tokens.rank_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_texts_come_back_and_have_the_tokens_of_the_library(spark, encoding):
    texts = ["I'll say: it's 12 o'clock,\n\n  isn't it?", "", None, "漢字。かな、 한국어 🙂🙂", "<|endoftext|> is text", "x" * 300_000, " " * 5000 + "a b\x1cc", "a\x00b", "we'll go. " * 20_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tokenizer = tokens.Tokenizer(spark, tokens.rank_file("byte_bpe_multi_50k.tiktoken"))
    found = rows.select("doc_id", tokenizer.encode(F.col("text")).alias("tokens")).select("*", tokenizer.decode(F.col("tokens")).alias("bytes"), tokens.token_count(F.col("tokens")).alias("n"))
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        expected = encoding.encode_ordinary(text)
        assert np.frombuffer(row["tokens"], "<u4").tolist() == expected and row["n"] == len(expected)
        assert bytes(row["bytes"]) == text.encode()
    half = encoding.encode_ordinary("🙂")[:1]
    part = spark.createDataFrame([(np.array(half, "<u4").tobytes(),), (None,)], "tokens binary").select(tokenizer.decode(F.col("tokens")).alias("bytes")).collect()
    assert [bytes(r["bytes"]) for r in part] == [encoding.decode_bytes(half), b""]


def test_parts_have_the_tokens_of_the_whole(encoding):
    draw = random.Random(4)
    pieces = ["a", "Z", "é", "漢", "7", "½", "'", "'s", "'ll", " ", "  ", "\n", "\t", "\x1c", " ", "　", ".", ",", "。", "_", "-", "🙂", "́", "word", "don't"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 40)))
        cut = list(tokens.parts(text, size=draw.randint(1, 8)))
        assert "".join(cut) == text
        assert [t for part in cut for t in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text), cut


def test_letters_and_digits_of_safe_places_are_so_for_the_pattern():
    known = regex.compile(r"[\p{L}\p{N}]")
    unlike = [c for c in map(chr, range(sys.maxunicode + 1)) if (c.isalnum() and not known.match(c))]
    assert not unlike
