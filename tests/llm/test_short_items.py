"""Benchmark items of fewer words than a shingle."""

from __future__ import annotations

from clickpulse.llm import decontamination


def test_short_items_are_found_as_phrases(spark):
    rows = spark.createDataFrame([(1, "they say that Red green, blue mix well together"), (2, "red green and blue mix well together"), (3, "one two"),
                                  (4, "one two three and some more words"), (5, "x one two three four")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "red green blue"), (2, "one two"), (3, "one two three four")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["containment"]) for r in decontamination.leaked_items(rows, bench).collect()}
    assert found == {(1, 1, 1.0), (3, 2, 1.0), (5, 3, 1.0)}
