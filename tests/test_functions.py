"""Scalar functions, parsers and JSON decoding on rows the tests build."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickpulse.functions.hashing import bitmap_slot, java_string_hash
from clickpulse.functions.maps import from_string_map, to_string_map
from clickpulse.sources.access_log import parse_access_log
from clickpulse.sources.messages import decode_sensor_messages
from clickpulse.sources.sensor_lines import comma_fields, parse_sensor_lines


def java_hash(s: str, factor: int) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    h = (h * factor) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_java_string_hash(spark):
    ids = ["1001", " 1001", "", "x" * 40, "１００１", "a\U0001F600b", None]
    df = spark.createDataFrame([(s,) for s in ids], "s string")
    got = [r[0] for r in df.select(java_string_hash(F.col("s"), 13)).collect()]
    assert got == [None if s is None else java_hash(s, 13) for s in ids]
    assert got[0] == 19596512


def test_bitmap_slot_collisions_count_once(spark):
    df = spark.createDataFrame([("12",), ("9",)], "s string")
    slots = [r[0] for r in df.select(bitmap_slot(F.col("s"), bits=3)).collect()]
    assert slots == [(49 * 3421 + 50) % 8, 57 % 8]


def test_access_log_parsing(spark):
    # Lines made up for the test, including broken ones.
    lines = [
        (1, "192.0.2.7 u42 - 01/01/2024:10:05:03 +0000 GET /docs/index.html"),
        (2, "192.0.2.7 - - 31/02/2024:10:05:03 +0000 GET /bad-date"),
        (3, "192.0.2.7 -  - 01/01/2024:10:05:03 +0000 GET /double-space"),
        (4, "192.0.2.7 - - 01/01/2024:10:05"),
        (5, ""),
        (6, "192.0.2.7 - - 01/01/2024:10:05:03 +0000 get /a.css?v=1 "),
    ]
    df = spark.createDataFrame(lines, "seq long, line string")
    requests, rejects = parse_access_log(df)
    got = {r["seq"]: r for r in requests.collect()}
    assert sorted(got) == [1, 6]
    assert got[1]["ts"] == 1704103503000 and got[1]["url"] == "/docs/index.html" and got[1]["user_id"] == "u42"
    assert got[6]["method"] == "get" and got[6]["url"] == "/a.css?v=1"
    assert sorted(r["seq"] for r in rejects.collect()) == [2, 3, 4, 5]


def test_sensor_line_fields_and_parsing(spark):
    # Lines made up for the test, including broken ones.
    lines = [(1, "1001,1709712000240,36.04"), (2, "1001,1709712000240,36.04,,"), (3, "id,ts,temperature"),
             (4, ""), (5, ",,,"), (6, "1001,17097, 36.5"), (7, "1001,1709712000240,36,5"),
             (8, "１００１,5,1e2"), (9, "1001,99999999999999999999,1.0")]
    df = spark.createDataFrame(lines, "seq long, line string")
    fields = {r["seq"]: r["f"] for r in df.select("seq", comma_fields(F.col("line")).alias("f")).collect()}
    assert fields[2] == ["1001", "1709712000240", "36.04"] and fields[4] == [""] and fields[5] == []
    readings, rejects = parse_sensor_lines(df)
    got = {r["seq"]: (r["id"], r["ts"], r["temperature"]) for r in readings.collect()}
    assert got == {1: ("1001", 1709712000240, 36.04), 2: ("1001", 1709712000240, 36.04),
                   7: ("1001", 1709712000240, 36.0), 8: ("１００１", 5, 100.0)}
    assert sorted(r["seq"] for r in rejects.collect()) == [3, 4, 5, 6, 9]


def test_json_messages_are_typed_strictly(spark):
    # Message values made up for the test.
    values = [
        (0, '{"id":"1001","ts":1709712001121,"temperature":36.5}'),
        (1, '{"id":1001,"ts":"17","temperature":"36"}'),
        (2, ' {\n "temperature": 36, "extra": {"a": [1]}, "id": "a\\u00e9", "ts": 5 }\n'),
        (3, '{"id":"10'),
        (4, '[1, 2]'),
        (5, ''),
        (6, '{"id": null, "ts": 1.5e3}'),
        (7, '{"id": "x"} trailing'),
    ]
    rows = [("sensor", 0, off, None, v, None) for off, v in values] + [("sensor-lab", 0, 99, None, values[0][1], None)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, msg_key string, "
                                     "value string, broker_ts timestamp")
    accepted, rejects = decode_sensor_messages(df)
    got = {r["kafka_offset"]: (r["id"], r["ts"], r["temperature"]) for r in accepted.collect()}
    assert got == {0: ("1001", 1709712001121, 36.5), 1: (None, None, None), 2: ("aé", 5, 36.0), 6: (None, None, None)}
    assert sorted(r["kafka_offset"] for r in rejects.collect()) == [3, 4, 5, 7]


def test_string_map_round_trip(spark):
    rows = [(1, "1001", 5, 36.49), (2, None, None, None), (3, " 7", -1, -273.15)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temperature double")
    back = df.select("seq", to_string_map(["id", "ts", "temperature"]).alias("m"))
    back = back.select("seq", "m", *from_string_map(F.col("m"), {"id": "string", "ts": "bigint", "temperature": "double"}))
    got = {r["seq"]: r for r in back.collect()}
    assert got[2]["m"] == {}
    assert [(r["seq"], r["id"], r["ts"], r["temperature"]) for r in sorted(got.values())] == rows


def test_reading_text_uses_plain_decimals(spark):
    from clickpulse.plans.connectors import reading_text

    rows = [("1001", 5, 36.0), ("1001", 5, 36.49), (" 7", None, -273.15), (None, 1, 1e7), ("x", 2, 0.00001),
            ("y", 3, None), ("z", 4, 123456789.125)]
    df = spark.createDataFrame(rows, "id string, ts long, temperature double")
    got = [r[0] for r in df.select(reading_text(F.col("id"), F.col("ts"), F.col("temperature"))).collect()]
    assert got == ["SensorReading{id='1001', timestamp=5, temperature=36.0}",
                   "SensorReading{id='1001', timestamp=5, temperature=36.49}",
                   "SensorReading{id=' 7', timestamp=null, temperature=-273.15}",
                   "SensorReading{id='null', timestamp=1, temperature=10000000.0}",
                   "SensorReading{id='x', timestamp=2, temperature=0.00001}",
                   "SensorReading{id='y', timestamp=3, temperature=null}",
                   "SensorReading{id='z', timestamp=4, temperature=123456789.125}"]


def test_times_do_not_depend_on_the_session_zone(spark, data_root):
    import os

    from clickpulse.plans import pages

    folder = os.path.join(data_root, "sf0.01")
    utc_rows = pages.parse_access_log(spark, folder).collect()
    utc_report = pages.hot_pages_report(spark, folder).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert pages.parse_access_log(spark, folder).collect() == utc_rows
        assert sorted(pages.hot_pages_report(spark, folder).collect()) == sorted(utc_report)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
