"""The sample that the language model learns from."""

from __future__ import annotations

from clickpulse.llm import language


def test_repeated_ids_give_one_text_each(spark, monkeypatch):
    monkeypatch.setattr(language, "TEXTS_PER_LANGUAGE", 3)
    monkeypatch.setattr(language, "fit", lambda samples: [lang for lang, _ in samples])
    rows = [(i % 4, f"text {chr(97 + i % 26)}", "aa") for i in range(200)] + [(i, "other", "bb") for i in range(2)]
    assert language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string")) == ["aa"] * 3 + ["bb"] * 2
