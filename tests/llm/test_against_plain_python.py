"""Corpus operators against plain Python over many small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from clickpulse.llm import decontamination, licences, secrets, simhash


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_groups_of_near_duplicates(spark):
    """Texts that differ in a word here and there, one letter per word, so that many fingerprints are close."""
    draw, texts = random.Random(3), [None, "", " \t"]
    for _ in range(40):
        words = draw.choices("abcdefgh", k=draw.randint(1, 60))
        for _ in range(draw.randint(1, 5)):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = draw.choice("AbXy")
    rows = list(enumerate(texts))
    draw.shuffle(rows)

    def fingerprint(text):
        words = words_of((text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, group = {i: fingerprint(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i in group:
            for j in group:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= 2:
                    group[i], changed = group[j], True
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group
    assert 5 < len(set(group.values())) < len(group) - 5


def test_sure_credentials(spark):
    rules = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.I),
             ("access", r"AKIA[A-Z0-9]+", 0, 20, 0), ("hex", r"[0-9a-f]+", 0, 24, 0)]
    draw = random.Random(4)
    # Made-up credentials, whole, cut short and run together.
    parts = ["password", "PassWd = ", "secret", "token:", "api_key", "apikey='", '"', "'", " ", "=", ": ", "é", "🙂", "abcdef", "Zz9+/", "short", "AKIA", "AKIA" + "7Q" * 8,
             "0f" * 12, "0f" * 11, "\n", "x", "AKIAAKIA" + "B" * 12, "--"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(600)]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'one' AS source")).collect()
    for row in found:
        expected = []
        for place, (kind, pattern, value, least, flags) in enumerate(rules):
            expected += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, texts[row["doc_id"]], flags | re.A) if len(m[value]) >= least]
        assert [tuple(s)[:4] for s in row["secrets"] if s["place"] < len(rules)] == sorted(expected), texts[row["doc_id"]]


def test_a_value_in_very_many_repositories_is_an_example(spark):
    rows = [(i, "token = 'copied0123'" if i < 5 else "token = 'own0123456'", "one owner") for i in range(7)]  # made-up credentials
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repositories=4).collect()
    assert {r["doc_id"]: r["secrets"][0]["live"] for r in found} == {i: i >= 5 for i in range(7)}


@pytest.mark.parametrize("most", [0, 200_000])
def test_items_held_to_four_fifths(spark, monkeypatch, most):
    monkeypatch.setattr(decontamination, "BROADCAST_CANDIDATES", most)
    draw = random.Random(5)
    items = [[f"w{draw.randrange(40)}" for _ in range(draw.randint(5, 40))] for _ in range(25)]
    texts = []
    for _ in range(150):
        item = list(draw.choice(items))
        for _ in range(draw.randint(0, 2)):
            item[draw.randrange(len(item))] = "other"
        texts.append([f"w{draw.randrange(40)}" for _ in range(draw.randint(0, 80))] + item[draw.randint(0, 4):] + ["end"] * draw.randint(0, 9))
    shingles = lambda words: {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    expected = {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items)
                if len(shingles(text) & shingles(item)) >= 0.8 * len(shingles(item)) - 1e-9}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, ", ".join(item).upper()) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(docs, bench).collect()}
    assert found == expected and 20 < len(expected) < 150 * 25


def test_licence_phrases(spark):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    draw = random.Random(6)
    texts = [draw.choice([" ", "-", ", "]).join(draw.choices(["MIT", "mit", "License", "license", "Apache", "general", "PUBLIC", "x", "é", "7"], k=draw.randint(0, 30))) for _ in range(400)]
    for row in licences.stated_licences(licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), texts[row["doc_id"]]))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
