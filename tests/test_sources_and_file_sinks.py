"""File sources and sinks round trips on rows the tests build."""

from __future__ import annotations

from clickpulse.sinks import console, files
from clickpulse.sources import files as sources
from clickpulse.sources.tables import READINGS


def test_read_lines_and_csv_table(spark, scratch):
    # Lines made up for the test.
    text = f"{scratch}/text"
    spark.createDataFrame([("hello world",), ("hello spark",), ("",)], "value string").coalesce(1).write.text(text)
    assert sorted(r["value"] for r in sources.read_lines(spark, text).collect()) == ["", "hello spark", "hello world"]
    csv = f"{scratch}/csv"
    rows = sources.from_rows(spark, [(1, "1001", 5, 36.5), (2, None, None, None)], READINGS)
    files.append_csv(rows, csv)
    back = sources.read_csv_table(spark, csv, READINGS).collect()
    assert sorted(tuple(r) for r in back) == [(1, "1001", 5, 36.5), (2, None, None, None)]


def test_csv_stream_sink_is_exactly_once(spark, scratch):
    src = f"{scratch}/src"
    rows = sources.from_rows(spark, [(i, "1009", i, 36.0 + i) for i in range(10)], READINGS)
    rows.write.parquet(src)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    stream = spark.readStream.schema(READINGS).parquet(src)
    files.stream_csv(stream, out, ckpt).awaitTermination()
    files.stream_csv(spark.readStream.schema(READINGS).parquet(src), out, ckpt).awaitTermination()
    assert spark.read.schema(READINGS).csv(out).count() == 10


def test_console_sink_labels_rows(spark, capsys):
    df = sources.from_rows(spark, [(1, "a")], "k long, v string")
    console.to_console(df, "high")
    assert "high" in capsys.readouterr().out
