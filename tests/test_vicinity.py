"""Vehicles near incidents against all pairs, and closeness on a globe."""

import datetime as dt
from collections import defaultdict

import pytest

from roadlake.operators.vicinity import near_in_space_and_time
from roadlake.plans import network
from tests import brute
from tests.test_fleet import km
from tests.test_reports import _unpack


def expected(root):
    found, active, resolved = {}, {}, defaultdict(list)
    for r in brute.decoded(root, "emergency_data"):
        if r["incidentId"] is not None and r["timestamp"] is not None:
            if r["status"] == "Active":
                rank = (r["timestamp"], r["id"] is None, r["id"] or "")
                if r["incidentId"] not in active or rank < active[r["incidentId"]][0]:
                    active[r["incidentId"]] = rank, r
            elif r["status"] == "Resolved":
                resolved[r["incidentId"]].append(r["timestamp"])
    readings = [(r["timestamp"], r["deviceId"], place) for r in brute.decoded(root, "vehicle_data", copies_once=True)
                if r["timestamp"] and r["deviceId"] is not None and None not in (place := _unpack(r["location"]))]
    for incident, (_, r) in active.items():
        place, since = _unpack(r["location"]), r["timestamp"]
        if r["type"] == "None" or None in place:
            continue
        until = min([since + dt.timedelta(minutes=30), *(t for t in resolved[incident] if t >= since)])
        for at, device, where in readings:
            if since <= at <= until and device != r["deviceId"] and (d := km(place, where)) <= 1:
                found.setdefault((incident, device), []).append((d, at, r["type"], since))
    return {key: (rows[0][2], rows[0][3], len(rows), min(rows)[0], min(rows)[1]) for key, rows in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vehicles_near_incidents_equal_all_pairs(spark, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    df = network.incident_nearby_vehicles(spark, root)
    found = {(r.incidentId, r.deviceId): tuple(r)[2:] for r in df.toArrow().to_pandas().itertuples(index=False)}
    want = expected(root)
    assert found.keys() == want.keys() and want
    for key, (kind, opened, n, near, at) in want.items():
        assert found[key][:3] == (kind, opened, n) and found[key][3] == pytest.approx(near, abs=1e-6), key
        assert found[key][4] == at
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_closeness_holds_at_the_poles_and_where_longitudes_wrap(spark):
    places = [(0.0, 180.0), (0.0, -179.999), (0.0, 179.9), (90.0, 0.0), (89.999, 90.0), (89.999, -90.0), (10.0, 10.0), (10.001, 10.008)]
    at = dt.datetime(2025, 3, 3)
    readings = spark.createDataFrame([(i, at, *p) for i, p in enumerate(places)], "n int, timestamp timestamp, latitude double, longitude double")
    events = spark.createDataFrame([(i, at, at, *p) for i, p in enumerate(places)],
                                   "event int, since timestamp, until timestamp, place_latitude double, place_longitude double")
    found = near_in_space_and_time(readings, events, 1.0, 10).collect()
    assert sorted((r.event, r.n) for r in found) == sorted(
        (a, b) for a, p in enumerate(places) for b, q in enumerate(places) if km(p, q) <= 1)
