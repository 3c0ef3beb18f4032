"""Journey jobs against their DuckDB statements, on the sf0.01 and odd tables."""

import pytest

from roadlake.plans import journeys as P
from tests.compare import assert_same, duck

CASES = [
    (P.dedupe_ticks, P.DEDUPE_TICKS_SQL),
    (P.arrival_flags, P.ARRIVAL_FLAGS_SQL),
    (P.running_clock, P.RUNNING_CLOCK_SQL),
    (P.running_position, P.RUNNING_POSITION_SQL),
    (P.until_arrival, P.UNTIL_ARRIVAL_SQL),
    (P.reconstruct_journeys, P.RECONSTRUCT_JOURNEYS_SQL),
    (P.journey_summary, P.JOURNEY_SUMMARY_SQL),
    (P.reporting_gaps, P.REPORTING_GAPS_SQL),
    (P.device_daily_distance, P.DEVICE_DAILY_DISTANCE_SQL),
    (P.interpolate_routes, P.INTERPOLATE_ROUTES_SQL),
    (P.trip_progress, P.TRIP_PROGRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_journey_job_matches_sql(spark, job, sql, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, root), duck(root), sql) >= 0


def test_trip_progress_matches_a_direct_search(spark, sf001):
    import math
    from collections import defaultdict

    from tests import brute

    trips = defaultdict(list)
    for t in brute.rows(sf001, "trips"):
        if t["departure"] is not None:
            trips[t["deviceId"]].append(t)

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    got = {(r.deviceId, r.seq): r for r in P.trip_progress(spark, sf001).collect()}
    checked = 0
    for r in brute.readings(sf001):
        lat, lon, ts = r["latitude"], r["longitude"], r["timestamp"]
        if lat is None or lon is None or math.isnan(lat) or math.isnan(lon) or ts is None:
            assert (r["deviceId"], r["seq"]) not in got
            continue
        g = got[(r["deviceId"], r["seq"])]
        before = [t for t in trips[r["deviceId"]] if t["departure"] <= ts]
        if not before:
            assert g.trip_id is None
            continue
        latest = max(t["departure"] for t in before)
        cands = [t for t in before if t["departure"] == latest]
        if len(cands) > 1:
            continue  # equal departures: either trip is a valid match
        t = cands[0]
        assert g.trip_id == t["trip_id"]
        if None in (t["origin_lat"], t["origin_lon"], t["dest_lat"], t["dest_lon"]):
            assert g.progress is None
            continue
        dx, dy = t["dest_lat"] - t["origin_lat"], t["dest_lon"] - t["origin_lon"]
        l2 = dx * dx + dy * dy
        if l2 == 0:
            assert g.progress is None
        else:
            f = min(1.0, max(0.0, ((lat - t["origin_lat"]) * dx + (lon - t["origin_lon"]) * dy) / l2))
            assert abs(g.progress - f) < 1e-9
            assert abs(g.off_route_km - hav(lat, lon, t["origin_lat"] + f * dx, t["origin_lon"] + f * dy)) < 1e-6
        assert abs(g.remaining_km - hav(lat, lon, t["dest_lat"], t["dest_lon"])) < 1e-6
        checked += 1
    assert checked > 0
