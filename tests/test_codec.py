"""Codecs on hand-written payloads (all made up for the tests): decoding rules,
quarantine reasons, location unpacking, ISO time text, record ids, JSON values."""

import datetime as dt
import hashlib
import json
import math

import pytest
from pyspark.sql import functions as F

from roadlake.functions.codec import (decode_json, iso_timestamp, json_object, pack_location, payload_text,
                                      record_id, unpack_location)
from roadlake.operators.decode import quarantine_reason

UTC = dt.timezone.utc
SCHEMA = "id STRING, timestamp TIMESTAMP, location STRING, speed DOUBLE, year INT"

# payload -> (id, timestamp, location, speed, year); None for an all-null row.
DECODE_CASES = [
    ('{"id": "a", "location": [40.7930, 77.82]}', ("a", None, "[40.793,77.82]", None, None)),
    ('{"id": "a", "location": {"lat": 1.5}}', ("a", None, '{"lat":1.5}', None, None)),
    ('{"timestamp": "2024-03-01T08:00:30.123456"}', (None, dt.datetime(2024, 3, 1, 8, 0, 30, 123456, UTC), None, None, None)),
    ('{"timestamp": "2024-03-01T08:00:30"}', (None, dt.datetime(2024, 3, 1, 8, 0, 30, tzinfo=UTC), None, None, None)),
    ('{"timestamp": "2024-03-01T08:00:30-05:00"}', (None, dt.datetime(2024, 3, 1, 13, 0, 30, tzinfo=UTC), None, None, None)),
    ('{"timestamp": 1709280030}', (None, dt.datetime(2024, 3, 1, 8, 0, 30, tzinfo=UTC), None, None, None)),
    ('{"id": "k", "timestamp": "soon"}', ("k", None, None, None, None)),
    ('{"id": "k", "year": "2020"}', ("k", None, None, None, None)),
    ('{"id": "k", "year": 2020.5}', ("k", None, None, None, None)),
    ('{"id": "k", "year": 3000000000}', ("k", None, None, None, None)),
    ('{"id": "k", "year": 2020}', ("k", None, None, None, 2020)),
    ('{"speed": 30}', (None, None, None, 30.0, None)),
    ('{"speed": NaN}', (None, None, None, math.nan, None)),
    ('{"speed": "30.5"}', (None, None, None, None, None)),
    ('{"ID": "x", "firmware": "1.2"}', (None, None, None, None, None)),
    ('{"id": "a", "id": "b"}', ("b", None, None, None, None)),
    ('{"id": "a"}{"id": "b"}', ("a", None, None, None, None)),
    ('{"id": "a", "speed":', None),
    ("not json", None),
    ('[{"id": "a"}]', None),
    ("{}", None),
    ("", None),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.astimezone(UTC) == b.astimezone(UTC)
    return a == b


def test_decode_rules(spark):
    rows = [(p.encode(),) for p, _ in DECODE_CASES] + [(None,)]
    df = spark.createDataFrame(rows, "value binary")
    got = df.select(decode_json(payload_text("value"), SCHEMA).alias("r")).select("r.*").toArrow().to_pylist()
    expected = [want for _, want in DECODE_CASES] + [None]
    for (payload, _), want, row in zip(DECODE_CASES + [(None, None)], expected, got):
        values = (row["id"], row["timestamp"], row["location"], row["speed"], row["year"])
        want = want or (None,) * 5
        assert all(_same(a, b) for a, b in zip(values, want)), (payload, values, want)


REASON_CASES = [
    (None, "unparseable"),
    (b"\xff\xfe not utf-8", "unparseable"),
    (b"", "unparseable"),
    (b"   ", "unparseable"),
    (b"null", "unparseable"),
    (b"[1, 2]", "unparseable"),
    (b'{"id": "a"}{"id": "b"}', "unparseable"),
    (b'{"id": "a", "deviceId":', "unparseable"),
    (b'{"id": "a", "deviceId": "d", "timestamp": 1709280030}]', "unparseable"),
    (b'{"id": "a", "deviceId": "d", "timestamp": 1709280030}] trailing', "unparseable"),
    (b'{"id": "a", "deviceId": "d", "timestamp": 1709280030},{}', "unparseable"),
    (b'{"id": "a", "deviceId": "d", "timestamp": 1709280030, "location": {"lat": 1, "lat": 2}}', None),
    (b'{"deviceId": "d", "timestamp": "2024-03-01T08:00:30"}', "missing_id"),
    (b'{"ID": "a", "deviceId": "d", "timestamp": "2024-03-01T08:00:30"}', "missing_id"),
    (b'{"id": 7, "deviceId": "d", "timestamp": "2024-03-01T08:00:30"}', "missing_id"),
    (b'{"id": null, "deviceId": "d", "timestamp": 1709280030}', "missing_id"),
    (b'{"id": "a", "timestamp": "2024-03-01T08:00:30"}', "missing_device"),
    (b'{"id": "a", "deviceId": ["d"], "timestamp": "2024-03-01T08:00:30"}', "missing_device"),
    (b'{"id": "a", "deviceId": "d"}', "bad_timestamp"),
    (b'{"id": "a", "deviceId": "d", "timestamp": "soon"}', "bad_timestamp"),
    (b'{"id": "a", "deviceId": "d", "timestamp": null}', "bad_timestamp"),
    (b'  {"id": "a", "deviceId": "d", "timestamp": "2024-03-01T08:00:30+00:00", "speed": "x"}  ', None),
    (b'{"id": "a", "deviceId": "d", "timestamp": 1709280030}', None),
    (b'{"id": 1, "id": "a", "deviceId": "d", "timestamp": 1709280030}', None),
]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(v,) for v, _ in REASON_CASES], "value binary")
    ts = decode_json(payload_text("value"), "timestamp TIMESTAMP").getField("timestamp")
    got = [r[0] for r in df.select(quarantine_reason(F.lit("t"), F.col("value"), ts)).collect()]
    assert got == [want for _, want in REASON_CASES]


def test_unpack_location_never_fails(spark):
    cases = [("[40.793,77.82]", (40.793, 77.82)), ("[1.0]", (1.0, None)), ('{"lat":1.5}', (None, None)),
             (None, (None, None)), ('[1,"2"]', (1.0, None)), ("garbage", (None, None)),
             ("[null,3]", (None, 3.0)), ("[]", (None, None)), ("[[1],2]", (None, 2.0))]
    df = spark.createDataFrame([(c,) for c, _ in cases], "location string")
    lat, lon = unpack_location("location")
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [want for _, want in cases]


def test_iso_text_and_pack(spark):
    df = spark.createDataFrame([
        (dt.datetime(2025, 3, 3, 1, 2, 3, 4, UTC), 1.5, None),
        (dt.datetime(2025, 3, 3, 1, 2, 3, tzinfo=UTC), 40.0, 74.5),
        (None, None, 2.0)], "ts timestamp, lat double, lon double")
    got = df.select(iso_timestamp("ts"), pack_location("lat", "lon")).collect()
    assert [tuple(r) for r in got] == [("2025-03-03T01:02:03.000004", None), ("2025-03-03T01:02:03", [40.0, 74.5]),
                                       (None, None)]


def test_record_id_shape(spark):
    df = spark.createDataFrame([("dev-1", 42), (None, 1)], "d string, s long")
    got = [r[0] for r in df.select(record_id("gps_data", F.col("d"), F.col("s"))).collect()]
    digest = hashlib.md5(b"gps_data:dev-1:42").hexdigest()
    assert got[0] == "-".join([digest[:8], digest[8:12], digest[12:16], digest[16:20], digest[20:]])
    assert got[1] is None


def test_json_values_keep_nulls_nan_and_text(spark):
    text = 'tab\there "quoted" \\ back, ünïcode ✓, new\nline'
    df = spark.createDataFrame([(text, math.nan, 3.0, None, 7, dt.datetime(2024, 1, 1, tzinfo=UTC), [1.0, None])],
                               "s string, d double, i double, n string, k int, t timestamp, a array<double>")
    fields = [(f.name, F.col(f.name), f.dataType) for f in df.schema.fields]
    out = df.select(json_object(fields)).first()[0]
    assert '"d":NaN' in out and '"i":3.0' in out and '"n":null' in out
    back = json.loads(out)
    assert back["s"] == text and math.isnan(back["d"]) and back["k"] == 7
    assert back["t"] == "2024-01-01T00:00:00" and back["a"] == [1.0, None]
