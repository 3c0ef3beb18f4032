"""Producer jobs: records, ids, JSON messages and the publish/ingest round trip."""

import json
from collections import Counter

import pytest

from roadlake.plans import publish as P
from tests import brute
from tests.compare import assert_same, duck

SQL_CASES = [
    (P.apply_device_defaults, P.APPLY_DEVICE_DEFAULTS_SQL),
    (P.pack_location, P.PACK_LOCATION_SQL),
    (P.format_event_time, P.FORMAT_EVENT_TIME_SQL),
    (P.record_ids, P.RECORD_IDS_SQL),
]


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_record_builders_match_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql) > 0


def _decoded(df):
    return [(r["topic"], bytes(r["key"]).decode(), json.loads(bytes(r["value"]).decode()))
            for r in df.toArrow().to_pylist()]


def test_publish_ticks_sends_five_exact_records_per_reading(spark, root):
    expected = brute.records(root)
    got = _decoded(P.publish_ticks(spark, root))
    assert len(got) == len(expected)
    for topic, key, rec in got:
        want = expected[(topic, rec["deviceId"], _seq_of(expected, topic, rec))]
        assert key == rec["id"]
        assert list(rec) == brute.SCHEMAS[topic]
        assert brute.same(rec, want), (rec, want)


def _seq_of(expected, topic, rec):
    # Find the reading by its record id (ids are unique per topic, device and seq).
    index = _seq_of.cache.get(id(expected))
    if index is None:
        index = {(t, v["id"]): s for (t, _, s), v in expected.items()}
        _seq_of.cache[id(expected)] = index
    return index[(topic, rec["id"])]


_seq_of.cache = {}


def test_multiplex_stacks_the_same_records(spark, root):
    expected = brute.records(root)
    rows = P.multiplex_feed_records(spark, root).toArrow().to_pylist()
    assert len(rows) == len(expected)
    for r in rows:
        want = expected[(r["topic"], r["deviceId"], r["seq"])]
        for field, value in want.items():
            got = brute.iso(r[field]) if field == "timestamp" else r[field]
            assert brute.same(got, value), (field, got, value)


def test_encode_weather_json_round_trips(spark, root):
    expected = brute.records(root)
    rows = P.encode_records_json(spark, root).toArrow().to_pylist()
    assert len(rows) == len({(d, s) for (_, d, s) in expected})
    for r in rows:
        text = bytes(r["value"]).decode("utf-8")
        rec = json.loads(text)
        assert brute.same(rec, expected[("weather_data", r["deviceId"], r["seq"])])


def test_keyed_trip_envelopes_round_trip(spark, root):
    trips = {t["trip_id"]: t for t in brute.rows(root, "trips")}
    rows = _decoded(P.keyed_envelopes(spark, root))
    assert len(rows) == len(trips)
    for topic, key, rec in rows:
        want = dict(trips[int(key)])
        want["departure"] = brute.iso(want["departure"])
        assert topic == "trip_plans" and brute.same(rec, want)


def test_stream_publish_repeats_stored_repeats(spark, root):
    once = Counter((t, bytes(k), bytes(v)) for t, k, v in
                   ((r["topic"], r["key"], r["value"]) for r in P.publish_ticks(spark, root).collect()))
    streamed = Counter((r["topic"], bytes(r["key"]), bytes(r["value"]))
                       for r in P.publish_ticks_stream(spark, root).collect())
    stored = Counter((r["deviceId"], r["seq"]) for r in brute.rows(root, "ticks"))
    assert sum(streamed.values()) == 5 * sum(stored.values())
    assert set(streamed) == set(once)


def test_publish_then_ingest_gives_back_the_readings(spark, root):
    expected = brute.records(root)
    for r in P.publish_ingest_roundtrip(spark, root).toArrow().to_pylist():
        want = expected[("vehicle_data", r["deviceId"], r["seq"])]
        assert r["id"] == want["id"] and brute.iso(r["timestamp"]) == want["timestamp"]
        loc = None if r["location"] is None else json.loads(r["location"])
        assert brute.same(loc, want["location"]) and brute.same(r["speed"], want["speed"])
        assert [r[c] for c in ("direction", "make", "model", "year", "fuelType")] == \
               [want[c] for c in ("direction", "make", "model", "year", "fuelType")]
