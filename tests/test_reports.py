"""Message-log reports against plain-Python restatements (and DuckDB where it can say it)."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from roadlake.operators import reports as R
from roadlake.operators.decode import distinct_all
from roadlake.plans import messages as M
from roadlake.sources.feeds import ENVELOPE
from tests import brute
from tests.compare import assert_same, duck, norm

TOPICS = list(brute.FEED_TYPES)
UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def bag(rows, digits=6):
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def check(df, expected_rows, digits=6):
    got = bag([tuple(r.values()) for r in df.toArrow().to_pylist()], digits)
    want = bag(expected_rows, digits)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def hour(ts):
    return ts.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


def valid(x):
    return x is not None and not math.isnan(x)


@pytest.mark.parametrize("job,sql", [
    (M.delivery_summary, M.DELIVERY_SUMMARY_SQL),
    (M.hourly_feed_volume, M.HOURLY_FEED_VOLUME_SQL),
    (M.dedupe_resent_messages, M.DEDUPE_RESENT_MESSAGES_SQL),
    (M.conform_device_registry, M.CONFORM_DEVICE_REGISTRY_SQL),
], ids=["delivery_summary", "hourly_feed_volume", "dedupe_resent_messages", "conform_device_registry"])
def test_envelope_reports_match_sql(spark, root, job, sql):
    assert_same(job(spark, root), duck(root), sql) > 0


def test_validation_report(spark, root):
    out = []
    for t in TOPICS:
        msgs = [m for m in brute.rows(root, "feed_messages") if m["topic"] == t]
        if not msgs:
            continue
        dec = [brute.decode(t, m["value"]) for m in msgs]
        ids = [d["id"] for d in dec if d["id"] is not None]
        out.append((t, len(msgs), sum(brute.single_object(m["value"]) is None for m in msgs),
                    sum(d["id"] is None for d in dec), sum(d["deviceId"] is None for d in dec),
                    sum(d["timestamp"] is None for d in dec), len(set(ids)), len(ids) - len(set(ids))))
    check(M.feed_validation_report(spark, root), out)


def test_schema_drift(spark, root):
    known = {t: set(f) for t, f in brute.FEED_TYPES.items()}
    counts = Counter()
    for m in brute.rows(root, "feed_messages"):
        obj = brute.single_object(m["value"]) if m["topic"] in known else None
        if obj is not None:
            for k in _keys(m["value"]):
                counts[(m["topic"], k)] += 1
    check(M.schema_drift_report(spark, root), [(t, k, n, k in known[t]) for (t, k), n in counts.items()])


def _keys(value):
    import json

    keys = []
    json.loads(bytes(value).decode(), object_pairs_hook=lambda pairs: keys.append([k for k, _ in pairs]) or {})
    return set(keys[-1])


def test_late_arrivals(spark, root):
    groups = defaultdict(list)
    for t in TOPICS:
        for d in brute.decoded(root, t):
            if d["timestamp"] is not None:
                lag = (d["broker_time"] - d["timestamp"]).total_seconds()
                groups[(t, hour(d["timestamp"]))].append(lag)
    check(M.late_arrival_report(spark, root), [
        (t, h, len(v), sum(x > 300 for x in v), sum(x < 0 for x in v), max(v), sum(v) / len(v))
        for (t, h), v in groups.items()], digits=3)


def test_orphans(spark, root):
    registered = {d["deviceId"] for d in brute.rows(root, "devices")}
    c = Counter((t, d["deviceId"]) for t in TOPICS for d in brute.decoded(root, t)
                if d["deviceId"] is not None and d["deviceId"] not in registered)
    check(M.orphan_device_report(spark, root), [(t, dev, n) for (t, dev), n in c.items()])


def test_approx_devices_within_bounds(spark, root):
    groups = defaultdict(list)
    for t in TOPICS:
        for d in brute.decoded(root, t):
            if d["deviceId"] is not None and d["timestamp"] is not None:
                groups[(t, norm(hour(d["timestamp"])))].append(d["deviceId"])
    got = {(r["topic"], norm(r["hour"])): r for r in M.approx_distinct_devices_per_hour(spark, root).collect()}
    assert set(got) == set(groups)
    for k, devs in groups.items():
        exact = len(set(devs))
        assert got[k]["messages"] == len(devs)
        assert abs(got[k]["devices_estimate"] - exact) <= 0.05 * exact


def test_percentiles_within_rank_error(spark, root):
    speeds = defaultdict(list)
    for d in brute.decoded(root, "vehicle_data"):
        if d["deviceId"] is not None and valid(d["speed"]):
            speeds[d["deviceId"]].append(d["speed"])
    rows = {r["deviceId"]: r for r in M.approx_speed_percentiles(spark, root).collect()}
    assert set(rows) == set(speeds)
    for dev, v in speeds.items():
        v.sort()
        n = len(v)
        assert rows[dev]["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want_rank = math.ceil(q * n)
            if n <= 100:
                assert rows[dev][col] == v[want_rank - 1]
            else:
                ranks = [i + 1 for i, x in enumerate(v) if x == rows[dev][col]]
                assert any(abs(r - q * n) <= 0.01 * n for r in ranks)


def test_heavy_hitters_bounds(spark, root):
    cams = Counter(d["cameraId"] for d in brute.decoded(root, "traffic_data") if d["cameraId"] is not None)
    n = sum(cams.values())
    got = {r["cameraId"]: r["count_estimate"] for r in M.heavy_hitter_cameras(spark, root).collect()}
    for cam, c in cams.items():
        if c > 0.01 * n:
            assert cam in got
        if c < 0.005 * n:
            assert cam not in got
    for cam, est in got.items():
        assert cams[cam] <= est <= cams[cam] + 0.005 * n


def test_sample_is_reproducible_and_stratified(spark, root):
    a = sorted(tuple(r) for r in M.sample_messages_per_topic(spark, root).select("topic", "partition", "offset").collect())
    b = sorted(tuple(r) for r in M.sample_messages_per_topic(spark, root)
               .select("topic", "partition", "offset").collect())
    assert a == b
    topics = {r[0] for r in a}
    present = {m["topic"] for m in brute.rows(root, "feed_messages")}
    assert topics <= present and (len(a) == 0 or len(topics) > 1 or len(present) == 1)


def test_tick_reassembly(spark, root):
    cols = {"vehicle_data": ["speed"], "gps_data": ["speed"], "traffic_data": ["cameraId"],
            "weather_data": ["temperature", "weatherCondition"], "emergency_data": ["type", "status"]}
    best = defaultdict(dict)
    for t in TOPICS:
        for d in brute.decoded(root, t, copies_once=True):
            if d["deviceId"] is None or d["timestamp"] is None:
                continue
            k = (d["deviceId"], norm(d["timestamp"]))
            cur = best[k].get(t)
            rank = (d["id"] is None, d["id"] or "")
            if cur is None or rank < cur[0]:
                best[k][t] = (rank, [d[c] for c in cols[t]])
    out = []
    for (dev, ts), feeds in best.items():
        vals = []
        for t in TOPICS:
            vals += feeds[t][1] if t in feeds else [None] * len(cols[t])
        out.append((dev, ts, *vals, len(feeds)))
    check(M.tick_reassembly(spark, root), out)


def test_speed_discrepancy(spark, root):
    v, g = defaultdict(list), defaultdict(list)
    for src, t in ((v, "vehicle_data"), (g, "gps_data")):
        for d in brute.decoded(root, t, copies_once=True):
            if d["deviceId"] is not None and d["timestamp"] is not None and valid(d["speed"]):
                src[(d["deviceId"], norm(d["timestamp"]))].append(d["speed"])
    per = defaultdict(list)
    for k in set(v) & set(g):
        per[k[0]] += [abs(b - a) for a in v[k] for b in g[k]]
    check(M.speed_discrepancy(spark, root), [(d, len(x), sum(x) / len(x), max(x)) for d, x in per.items()], 4)


def test_copies_agree_in_topic_key_and_payload(spark):
    # Messages made up for this test, each sent twice; without a key or payload is not the same as with an empty one.
    texts = (None, b"", b"a", b'{"speed": 1.0}')
    rows = [(key, value, topic, 0, n, dt.datetime(2025, 3, 3), 0) for topic in ("vehicle_data", "gps_data") for key in texts for value in texts for n in (1, 2)]
    log = spark.createDataFrame(rows, ENVELOPE)
    found = Counter(map(tuple, distinct_all(log, ("speed",)).collect()))
    assert found == {(topic, speed): n for topic in ("vehicle_data", "gps_data") for speed, n in ((None, 12), (1.0, 4))}
    traced = distinct_all(log, ("speed",), ("topic", "key", "offset")).collect()
    assert len(traced) == 32 and {r.offset for r in traced} == {1} and Counter(r.key for r in traced) == dict.fromkeys(texts, 8)


@pytest.mark.parametrize("width", [0.5, 1.0, 100.0])
def test_speed_pairs_of_ticks_with_several_records(spark, width):
    # Messages made up for this test: per device and minute the speeds of each feed.
    ticks = {("a", 0): ([5.0, 7.5, 7.5], [7.5, 1.0]), ("a", 1): ([3.0], [4.5]), ("a", 2): ([3.0], []), ("b", 0): ([], [2.0]),
             ("c", 0): ([-1.0], [-1.0]), ("d", 0): ([None, math.nan, 2.0], [math.nan, 8.0]), ("e", 0): ([math.inf], [1.0]), (None, 0): ([1.0], [2.0])}
    rows = []
    for (device, minute), feeds in ticks.items():
        for topic, speeds in zip(("vehicle_data", "gps_data"), feeds):
            for speed in speeds:
                value = json.dumps({"id": str(len(rows)), "deviceId": device, "timestamp": f"2025-03-03T00:0{minute}:00", "speed": speed}).encode()
                key = None if len(rows) % 2 else b"k"
                rows += [(key, value, topic, 0, len(rows) + n, dt.datetime(2025, 3, 3), 0) for n in range(2)]  # each is sent twice
    rows.append((b"k", None, "gps_data", 0, len(rows), dt.datetime(2025, 3, 3), 0))
    found = R.speed_discrepancy(spark.createDataFrame(rows, ENVELOPE), width)
    assert found.columns == ["deviceId", "pairs", "mean_abs_diff", "max_abs_diff"]
    assert sorted(map(tuple, found.collect())) == [
        ("a", 7, (2.5 + 0 + 0 + 4 + 6.5 + 6.5 + 1.5) / 7, 6.5), ("c", 1, 0.0, 0.0), ("d", 1, 6.0, 6.0), ("e", 1, math.inf, math.inf)]


def test_weather_hourly(spark, root):
    groups = defaultdict(list)
    for d in brute.decoded(root, "weather_data", copies_once=True):
        if d["deviceId"] is not None and d["timestamp"] is not None:
            groups[(d["deviceId"], hour(d["timestamp"]))].append(d)

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    out = []
    for (dev, h), ds in groups.items():
        winds = [d["windSpeed"] for d in ds if d["windSpeed"] is not None]
        precs = [d["precipitation"] for d in ds if d["precipitation"] is not None]
        out.append((dev, h, len(ds), mean([d["temperature"] for d in ds]), _max(winds),
                    sum(precs) if precs else None, mean([d["humidity"] for d in ds])))
    check(M.weather_hourly_by_device(spark, root), out, 4)


def _max(xs):
    # Spark orders NaN above every number.
    if not xs:
        return None
    return math.nan if any(math.isnan(x) for x in xs) else max(xs)


def test_incident_reports(spark, root):
    em = brute.decoded(root, "emergency_data", copies_once=True)
    groups = defaultdict(list)
    for d in em:
        if d["timestamp"] is not None:
            groups[(d["timestamp"].astimezone(UTC).date(), d["type"])].append(d)
    check(M.incident_counts_by_type_day(spark, root), [
        (day, t, len(ds), len({d["incidentId"] for d in ds if d["incidentId"] is not None}),
         sum(d["status"] == "Active" for d in ds)) for (day, t), ds in groups.items()])
    by_inc = defaultdict(list)
    for d in em:
        if d["incidentId"] is not None:
            by_inc[d["incidentId"]].append(d)
    out = []
    for inc, ds in by_inc.items():
        last = max(ds, key=lambda d: (d["timestamp"] is not None, norm(d["timestamp"]) or 0,
                                      norm(d["broker_time"]), d["id"] is not None, d["id"] or ""))
        seen = [d["timestamp"] for d in ds if d["timestamp"] is not None]
        out.append((inc, last["status"], last["type"], last["deviceId"], last["timestamp"],
                    min(seen) if seen else None, len(ds)))
    check(M.latest_incident_status(spark, root), out)


def test_incident_duration(spark, root):
    by_inc = defaultdict(list)
    for d in brute.decoded(root, "emergency_data"):
        if d["incidentId"] is not None and d["timestamp"] is not None:
            by_inc[d["incidentId"]].append(d)
    out = []
    for inc, ds in by_inc.items():
        active = [d for d in ds if d["status"] == "Active"]
        if not active:
            continue
        first = min(active, key=lambda d: (d["timestamp"], d["id"] is None, d["id"] or ""))
        res = [d["timestamp"] for d in ds if d["status"] == "Resolved" and d["timestamp"] >= first["timestamp"]]
        r = min(res) if res else None
        dur = None if r is None else int((norm(r) - norm(first["timestamp"])) / 1_000_000)
        out.append((inc, first["type"], first["timestamp"], r, dur))
    check(M.incident_duration(spark, root), out)


def _unpack(loc):
    import json

    try:
        arr = json.loads(loc) if loc is not None else None
    except ValueError:
        arr = None
    if not isinstance(arr, list):
        return None, None

    def at(i):
        x = arr[i] if len(arr) > i else None
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    return at(0), at(1)


def test_positions(spark, root):
    dec = brute.decoded(root, "vehicle_data")
    check(M.unpack_location(spark, root), [(d["partition"], d["offset"], *_unpack(d["location"])) for d in dec])
    best = {}
    for d in dec:
        lat, lon = _unpack(d["location"])
        if d["deviceId"] is None or d["timestamp"] is None or lat is None or lon is None:
            continue
        key = (norm(d["timestamp"]), norm(d["broker_time"]), d["id"] is not None, d["id"] or "")
        if d["deviceId"] not in best or key > best[d["deviceId"]][0]:
            best[d["deviceId"]] = (key, (d["deviceId"], d["timestamp"], lat, lon, d["speed"]))
    check(M.device_latest_position(spark, root), [v for _, v in best.values()])


def test_camera_counts(spark, root):
    roads = {c["cameraId"]: c["road"] for c in brute.rows(root, "cameras")}
    groups = defaultdict(list)
    for d in brute.decoded(root, "traffic_data", copies_once=True):
        if d["cameraId"] is not None and d["timestamp"] is not None:
            groups[(d["cameraId"], hour(d["timestamp"]))].append(d["deviceId"])
    check(M.camera_traffic_counts(spark, root), [
        (c, h, roads.get(c), len(ds), len({x for x in ds if x is not None})) for (c, h), ds in groups.items()])


def test_fleet_and_top(spark, root):
    fuel = {d["deviceId"]: d["fuelType"] for d in brute.rows(root, "devices")}
    groups = defaultdict(list)
    per_dev = defaultdict(list)
    for d in brute.decoded(root, "vehicle_data", copies_once=True):
        if d["deviceId"] is None:
            continue
        groups[fuel.get(d["deviceId"])].append(d)
        if valid(d["speed"]):
            per_dev[d["deviceId"]].append(d["speed"])
    out = []
    for f, ds in groups.items():
        sp = [d["speed"] for d in ds if valid(d["speed"])]
        out.append((f, len({d["deviceId"] for d in ds}), len(ds), sum(sp) / len(sp) if sp else None))
    check(M.fleet_speed_by_fuel(spark, root), out, 4)
    ranked = sorted(((-sum(v) / len(v), dev, len(v)) for dev, v in per_dev.items() if len(v) >= 10))[:10]
    check(M.top_fastest_devices(spark, root), [(i + 1, dev, n, -a) for i, (a, dev, n) in enumerate(ranked)], 4)


def test_sessions(spark, root):
    times = defaultdict(list)
    for d in brute.decoded(root, "vehicle_data", copies_once=True):
        if d["deviceId"] is not None and d["timestamp"] is not None:
            times[d["deviceId"]].append(d["timestamp"])
    out = []
    for dev, ts in times.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if (t - prev).total_seconds() > 300:
                out.append((dev, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((dev, start, prev, n))
    check(M.device_activity_sessions(spark, root), out)


def test_conditions(spark, root):
    names = {"sunny": "Sunny", "cloudy": "Cloudy", "rain": "Rain", "snow": "Snow"}
    check(M.normalize_weather_condition(spark, root), [
        (d["partition"], d["offset"], d["weatherCondition"],
         None if d["weatherCondition"] is None else names.get(d["weatherCondition"].strip().lower(), "Other"))
        for d in brute.decoded(root, "weather_data")])


def test_registry_mismatches(spark, root):
    reg = {d["deviceId"]: d for d in brute.rows(root, "devices")}
    c = Counter()
    for d in brute.decoded(root, "vehicle_data", copies_once=True):
        r = reg.get(d["deviceId"])
        if r is None:
            continue
        for f in ("make", "model", "fuelType", "year"):
            a, b = d[f], r[f]
            if a is None or b is None:
                continue
            differ = a != b if f == "year" else a.strip().lower() != b.strip().lower()
            if differ:
                c[(d["deviceId"], f, str(b))] += 1
    check(M.registry_mismatch_report(spark, root), [(*k, n) for k, n in c.items()])


def test_weather_grid(spark, root):
    groups = defaultdict(list)
    for d in brute.decoded(root, "weather_data", copies_once=True):
        lat, lon = _unpack(d["location"])
        if lat is None or lon is None or d["timestamp"] is None:
            continue
        groups[(math.floor(lat * 10) / 10, math.floor(lon * 10) / 10, hour(d["timestamp"]))].append(d)
    out = []
    for (a, b, h), ds in groups.items():
        temps = [d["temperature"] for d in ds if d["temperature"] is not None]
        aqi = [d["airQualityIndex"] for d in ds if d["airQualityIndex"] is not None]
        out.append((a, b, h, len(ds), len({d["deviceId"] for d in ds if d["deviceId"] is not None}),
                    sum(temps) / len(temps) if temps else None, sum(aqi) / len(aqi) if aqi else None, _max(aqi)))
    check(M.weather_grid_hourly(spark, root), out, 4)


def test_tick_completeness(spark, root):
    present = defaultdict(set)
    for t in TOPICS:
        for d in brute.decoded(root, t):
            if d["deviceId"] is not None and d["timestamp"] is not None:
                present[(d["deviceId"], norm(d["timestamp"]))].add(t)
    per = defaultdict(list)
    for (dev, _), feeds in present.items():
        per[dev].append(feeds)
    out = []
    for dev, ticks in per.items():
        complete = sum(len(f) == 5 for f in ticks)
        out.append((dev, len(ticks), complete, *[sum(t not in f for f in ticks) for t in TOPICS],
                    complete / len(ticks)))
    check(M.tick_completeness(spark, root), out)


def test_vehicle_weather_asof(spark, root):
    weather = defaultdict(dict)
    for d in brute.decoded(root, "weather_data", copies_once=True):
        if d["deviceId"] is None or d["timestamp"] is None:
            continue
        key = norm(d["timestamp"])
        rank = (d["id"] is None, d["id"] or "")
        cur = weather[d["deviceId"]].get(key)
        if cur is None or rank < cur[0]:
            weather[d["deviceId"]][key] = (rank, d)
    out = []
    for v in brute.decoded(root, "vehicle_data", copies_once=True):
        if v["deviceId"] is None or v["timestamp"] is None:
            continue
        t = norm(v["timestamp"])
        earlier = [k for k in weather[v["deviceId"]] if k <= t]
        if earlier:
            w = weather[v["deviceId"]][max(earlier)][1]
            out.append((v["partition"], v["offset"], v["deviceId"], v["timestamp"], v["speed"], w["timestamp"],
                        (t - max(earlier)) / 1e6, w["temperature"], w["weatherCondition"], w["precipitation"]))
        else:
            out.append((v["partition"], v["offset"], v["deviceId"], v["timestamp"], v["speed"],
                        None, None, None, None, None))
    check(M.vehicle_weather_asof(spark, root), out)
