"""Where licence notices stand in a text, and which licences are known."""

from __future__ import annotations

import pytest

from clickpulse.llm import licences


def test_spans_tell_where_notices_stand(spark):
    notice = licences.NOTICES["isc"][0]
    size = len(licences.words_of(notice))
    rows = spark.createDataFrame([(1, f"one two {notice} three"), (2, "see the MIT License"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"] if s["cover"] >= licences.LEAST_COVER] for r in licences.scan_licences(rows).collect()}
    assert found == {1: [("isc", 2, size + 1, 1.0, False)], 2: [("mit", 2, 3, 1.0, True)], 3: []}


@pytest.mark.parametrize("label", sorted(licences.NOTICES))
def test_each_notice_states_its_own_licence(label):
    names = [(name, licences.words_of(text)) for name, texts in licences.NOTICES.items() for text in texts]
    automaton = licences.NoticeAutomaton([words for _, words in names])
    for words in [words for name, words in names if name == label]:
        found = {names[k][0] for k, _, _, cover in licences.covered(automaton, [b"x", *words, b"y"]) if cover >= licences.LEAST_COVER}
        assert found == {label}
