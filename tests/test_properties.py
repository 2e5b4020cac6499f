"""Property tests: the core operators agree with brute force on generated frames."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickpulse.operators.running import Agg, running
from clickpulse.operators.windows import sliding_counts
from tests.compare import assert_same_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40_000), st.one_of(st.none(), st.integers(0, 40_000))),
    min_size=1, max_size=40)


@SETTINGS
@given(rows=rows_strategy, slide=st.sampled_from([1_000, 2_000]), ratio=st.integers(1, 5))
def test_sliding_counts_property(spark, rows, slide, ratio):
    size = slide * ratio
    data = [(i, k, t, b) for i, (k, t, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, t long, bound long")
    got = sliding_counts(df, ["k"], "t", size, slide, bound="bound").collect()
    brute = {}
    for _, k, t, b in data:
        first = (t // slide + 1) * slide
        for end in range(first, (t // slide) * slide + size + 1, slide):
            if b is None or end > b:
                brute[(k, end)] = brute.get((k, end), 0) + 1
    assert_same_rows(got, [(k, e, c) for (k, e), c in brute.items()])


def test_sliding_counts_over_times_before_and_after_1970(spark):
    times = [-7_500, -1, 0, 999, 4_000, 4_000, 9_999, 10_000, 23_456, 90_000]
    df = spark.createDataFrame([("a", t) for t in times], "k string, t long")
    expected = {}
    for t in times:
        for end in range((t // 1_000 + 1) * 1_000, t // 1_000 * 1_000 + 5_001, 1_000):
            expected[("a", end)] = expected.get(("a", end), 0) + 1
    assert_same_rows(sliding_counts(df, ["k"], "t", 5_000, 1_000).collect(), [(k, e, c) for (k, e), c in expected.items()])


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(-9, 9))),
                       min_size=1, max_size=40),
       width=st.sampled_from([1, 3, 7, 1000]))
def test_running_property(spark, values, width):
    data = [(i * 2, k, v) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    got = running(df, "seq", [Agg("mx", "max", "v"), Agg("prev", "last", "v", inclusive=False),
                              Agg("c", "count", "v")], by=["k"], chunk_width=width).select("seq", "mx", "prev", "c")
    expected = []
    for seq, k, v in data:
        before = [x for s, kk, x in data if kk == k and s < seq]
        upto = [x for x in before + [v] if x is not None]
        expected.append((seq, max(upto, default=None), before[-1] if before else None, len(upto)))
    assert_same_rows(got.collect(), expected)
