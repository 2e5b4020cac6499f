"""The corpus operators against brute force over small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from clickpulse.llm import (decontamination, language, licences, mixing, neighbours, passages, pseudonyms, repeats,
                            secrets, simhash, substrings)
from clickpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, words int, hash string"


def made_up_words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, shared and repeated passages, one repeated word, empty and null ones."""
    a, b, c = (made_up_words(i, 150) for i in range(3))
    edited = [*a]
    edited[70] = "other"
    return [" ".join(a), " ".join(a), " ".join(edited), " ".join(b[:60] + a[20:80] + b[60:]), " ".join(c[:50] * 3), "same " * 200,
            "same " * 90, " ".join(c), "", None, "  \n", "one two", "One\ttwo", *[" ".join(made_up_words(i, 40)) for i in range(9, 30)]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Two rows are wholly equal, one id is null, and extra columns have names that operators use inside."""
    rows = [(i, t, "xx", f"s{i % 3}" if i % 5 else None, 1, "h") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[7], None, "s1", 2, "h")], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeated(sequences: list, window: int) -> list[tuple]:
    starts = Counter(tuple(s[i:i + window]) for s in sequences for i in range(len(s) - window + 1))
    result = []
    for s in sequences:
        gone = np.zeros(len(s), bool)
        for i in range(len(s) - window + 1):
            if starts[tuple(s[i:i + window])] > 1:
                gone[i:i + window] = True
        result.append(gone)
    return result


@pytest.mark.parametrize("bucket", [4000, 3, 1])
def test_repeated_passages_and_strings_go(documents, monkeypatch, bucket):
    monkeypatch.setattr(repeats, "BUCKET", bucket)
    all_texts = [r["text"] for r in documents.select("text").collect()]
    words = [words_of(t) for t in all_texts]
    expected = sorted((len(w), int(g.sum()), " ".join(x for x, y in zip(w, g) if not y)) for w, g in zip(words, without_repeated(words, 35)))
    rows = passages.remove_passages(documents).collect()
    assert sorted((r["n_words"], r["n_removed"], r["kept"]) for r in rows) == expected
    assert all(hashlib.sha256(r["kept"].encode()).hexdigest() == r["kept_sha256"] for r in rows)

    data = [(t or "").encode() for t in all_texts]
    expected = sorted((len(b), int(g.sum()), bytes(np.frombuffer(b, np.uint8)[~g])) for b, g in zip(data, without_repeated(data, 400)))
    rows = substrings.remove_substrings(documents).collect()
    assert sorted((r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in rows) == expected


def test_long_texts_are_cut_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRETCH", 64)
    long, tail = made_up_words(1, 400), made_up_words(2, 30)
    rows = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(tail + long[100:300]))], "doc_id long, text string")
    found = {r["doc_id"]: r["n_removed"] for r in passages.remove_passages(rows).collect()}
    assert found == {1: 200, 2: 200}


def test_passages_just_long_enough_go(spark):
    """Shared strings of 399 and 400 bytes and shared passages of 34 and 35 words; nothing else repeats."""
    letters = lambda seed, size: "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=size))
    words = lambda seed, size: [letters(seed * 1000 + i, 8) for i in range(size)]
    rows = []
    for number, (size, count) in enumerate([(399, 34), (400, 35)]):
        string, passage = letters(number, size), words(10 + number, count)
        rows += [(4 * number + i, f"{'AB'[i]}{letters(100 + 9 * number + i, 700)}{'CD'[i]}{string}{'EF'[i]}{letters(200 + 9 * number + i, 700)}") for i in (0, 1)]
        rows += [(4 * number + 2 + i, " ".join(words(20 + 9 * number + i, 60) + passage + words(40 + 9 * number + i, 60))) for i in (0, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    strings = {r["doc_id"]: r["n_removed"] for r in substrings.remove_substrings(table).collect()}
    assert {i: strings[i] for i in (0, 1, 4, 5)} == {0: 0, 1: 0, 4: 400, 5: 400}
    found = {r["doc_id"]: r["n_removed"] for r in passages.remove_passages(table).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 35, 7: 35}


def test_deep_shallow_order_sorts():
    draw = random.Random(3)
    group = [b"common" * draw.randint(0, 3) + bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 12))) for _ in range(300)]
    assert [group[i] for i in substrings.deep_shallow_order(group)] == sorted(group)


def naive_fingerprint(text: str | None) -> int:
    words = words_of("".join(c.lower() if c < "\x80" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(texts):
    assert [simhash.fingerprint(t) % 2**64 for t in texts] == [naive_fingerprint(t) for t in texts]


@pytest.mark.parametrize("crowd", [256, 1])
def test_close_fingerprints_are_linked(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw, values = random.Random(5), set()
    for _ in range(20):
        value = draw.getrandbits(64)
        for _ in range(6):
            values.add(simhash.signed(value))
            value ^= sum(1 << b for b in draw.sample(range(64), draw.choice([1, 2, 3])))
    values = sorted(values)
    label = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if ((a ^ b) % 2**64).bit_count() <= 2:
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[a] == label[b] for a in values for b in values if ((a ^ b) % 2**64).bit_count() <= 2):
            break
    edges = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert {v: found.get(v, v) for v in values} == label


def test_one_of_each_group_stays(documents):
    kept = simhash.one_of_each_group(documents)
    assert kept.columns == documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 7, 8} <= set(ids) and not {1, 9, 10, None} & set(ids)


def test_mix_meets_its_targets(spark):
    rows = spark.createDataFrame([(i, "w " * (i % 40), f"s{i % 4}" if i % 7 else None) for i in range(4000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(rows).cache()
    per_source = mixed.groupBy("source", "source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert sum(r["target"] for r in per_source) == pytest.approx(1.5 * sum(r["source_size"] for r in per_source))
    assert all(abs(r["taken"] - r["target"]) <= 40 and r["target"] <= 2 * r["source_size"] + 1e-6 for r in per_source)
    assert mixed.where("copies > 2 or copies < 0").count() == 0
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(mixing.mix_sources(rows.repartition(7)).select("doc_id", "copies").collect())


def test_mixed_documents_replace_a_copy_column_and_leave_texts_in_place(spark):
    rows = spark.createDataFrame([(i, "w " * (i % 9), f"s{i % 3}" if i % 5 else None, "old") for i in range(300)], "doc_id long, text string, source string, copy string")
    mixed = mixing.mixed_documents(rows)
    taken = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(rows.drop("copy")).collect()}
    assert sorted((r["doc_id"], r["copy"]) for r in mixed.collect()) == [(i, c) for i in range(300) for c in range(1, taken[i] + 1)]
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_secrets_keep_their_places_and_examples_are_told_apart(spark):
    # Made-up credentials.
    live, example = "password = 'kq83hf7a2k'", "api_key: EXAMPLEKEY123"
    rows = spark.createDataFrame([(1, f"é {live} x", "a"), (2, f"{example} token=ab secret=token: abcdefgh", "a"), (3, example, "b"), (4, example, "c"),
                                  (5, None, "d"), (6, "AKIA" + "A1" * 9 + " " + "0f" * 12, None)], "doc_id long, text string, source string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["live"]) for s in r["secrets"]] for r in secrets.find_secrets(rows).collect()}
    assert found == {1: [("assign", 2, 24, True)], 2: [("assign", 0, 22, False)], 3: [("assign", 0, 22, False)], 4: [("assign", 0, 22, False)],
                     5: [], 6: [("access", 0, 22, True), ("hex", 23, 47, True)]}
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_live_secrets(rows).collect()}
    assert masked[1] == "é [SECRET]' x" and masked[3] == example and masked[5] is None


def test_leaked_items_are_found_in_long_texts(spark):
    item, other = made_up_words(50, 30), made_up_words(51, 30)
    rows = spark.createDataFrame([(1, " ".join(made_up_words(52, 3000) + item + made_up_words(53, 3000))), (2, " ".join(item[:27])), (3, " ".join(item[:15])),
                                  (4, None), (5, "a b"), (6, ", ".join(other).replace("a", "A") + "!")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "a b")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(rows, bench).collect()} == {(1, 1), (2, 1), (5, 4), (6, 2)}
    assert {r["doc_id"] for r in decontamination.without_leaks(rows, bench).collect()} == {3, 4}


def test_languages_are_told_apart_on_held_out_texts(spark):
    draw = random.Random(8)
    sound = {"aa": ["ka", "to", "mi"], "bb": ["sch", "lu", "ern"], "cc": ["ção", "ri", "que"]}
    make = lambda lang: " ".join("".join(draw.choices(sound[lang], k=draw.randint(1, 4))) for _ in range(draw.randint(5, 60)))
    rows = [(i, make(lang), lang) for i, lang in enumerate(list(sound) * 60)]
    model = language.learn(spark.createDataFrame(rows[:90], "doc_id long, text string, lang string"))
    judged = language.identify(spark.createDataFrame([*rows[90:], (900, None, "aa"), (901, "12 !", "aa")], "doc_id long, text string, lang string"), model, ("doc_id", "lang")).collect()
    assert all(r["lang_pred"] == ("und" if r["doc_id"] >= 900 else r["lang"]) and 0 <= r["score"] <= 1 for r in judged)


def test_documents_without_labels_stay_if_they_have_a_letter(spark):
    rows = spark.createDataFrame([(1, "a clean text", None), (2, "12 !", None), (3, None, None), (4, "чистый", None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, rows, "").collect()) == [1, 4]


def test_licences(spark):
    notice = licences.NOTICES["bsd"][0].upper()
    rows = spark.createDataFrame([(1, f"x {notice} y"), (2, "The MIT License, the mit license"), (3, None), (4, "GNU General Public License")], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in licences.stated_licences(licences.scan_licences(rows)).collect()}
    assert found == {1: (0, None, None, "", "bsd"), 2: (2, 1, 4, "mit", "mit"), 3: (0, None, None, "", ""), 4: (1, 1, 1, "gpl", "gpl")}


def test_pseudonyms_permute_and_keep_formats():
    key = b"k"
    assert all(sorted(pseudonyms.permuted(i, n, key, "t") for i in range(n)) == list(range(n)) for n in (1, 2, 10, 97, 365))
    # Made-up personal data.
    for text in ("4111 1111 1111 1111", "2024-02-29", "01.12.1999", "+1 (252) 555-8630", "10.0.0.1", "jo.doe9@example.com", "123-45-6789", "GB82 WEST 1234 5698 7654 32"):
        fresh, count = pseudonyms.pseudonymised(f"a {text}, b", key)
        assert count == 1 and text not in fresh and pseudonyms.pseudonymised(text, key)[0] in fresh
        assert pseudonyms.pseudonymised(fresh, key)[1] == 1
    assert pseudonyms.pseudonymised("4111 1111 1111 1112 999.1.1.1 2023-02-29", key)[1] == 0


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((400, 16)) * draw.uniform(0.5, 2, (400, 1))
    vectors[200:260] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] + [1.0] * 15)]
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    scores = (vectors @ vectors.T).round(9)
    expected = {i: [int(j) for j in np.lexsort((np.arange(400), -scores[i])) if j != i][:5] for i in range(0, 400, 20)}
    assert found == expected


def test_nearest_vectors_are_found_where_cells_hold_few_of_them(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 16)
    vectors = np.random.default_rng(6).standard_normal((3000, 24))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=10, curves=4).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    true = {(i, int(j)) for i in range(0, 3000, 20) for j in np.argsort(-scores[i])[:10]}
    assert len(found & true) >= 0.9 * len(true)


def test_a_far_search_meets_the_queries_of_many_cells_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 64)
    monkeypatch.setattr(neighbours, "LARGEST_CELL", 64)
    vectors = np.random.default_rng(8).standard_normal((2000, 24)).astype("float32")
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = []
    for asking in (2, 1000):
        monkeypatch.setattr(neighbours, "ASKING", asking)
        answers = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=10, curves=4).collect()
        found.append({(r["query_id"], r["rank"], r["vec_id"]): r["score"] for r in answers})
    assert found[0].keys() == found[1].keys()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    true = {(i, int(j)) for i in range(0, 2000, 20) for j in np.argsort(-scores[i])[:10]}
    assert len({(q, v) for q, _, v in found[0]} & true) >= 0.9 * len(true)
    assert all(abs(scores[q, v] - score) < 1e-10 for (q, _, v), score in found[0].items())


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (passages.remove_passages(none), substrings.remove_substrings(none), simhash.near_duplicates(none), mixing.mix_sources(none),
                   secrets.find_secrets(none), licences.scan_licences(none), decontamination.leaked_items(none, bench),
                   language.identify(none, language.learn(none)), pseudonyms.pseudonymise(none, b"k"),
                   neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True))):
        assert result.count() == 0
