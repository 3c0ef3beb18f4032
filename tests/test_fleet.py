"""The daily fleet table against a plain restatement, and its runs against one over everything."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadlake.plans import fleet as P
from roadlake.sources.feeds import ENVELOPE
from roadlake.sources.tables import messages
from roadlake.streaming import fleet
from roadlake.streaming.batches import committed_folders
from tests import brute
from tests.compare import spark_rows
from tests.test_plans import final_plan
from tests.test_reports import _unpack


def km(a, b):
    la, lo, lb, lp = (math.radians(x) for x in (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1, math.sqrt(h)))


def expected(root):
    days, tracks = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for topic in brute.FEED_TYPES:
        for r in brute.decoded(root, topic, copies_once=True):
            if r["deviceId"] is None or r["timestamp"] is None:
                continue
            day = days[r["deviceId"], r["timestamp"].date()]
            for c in ("cameraId", "incidentId", "airQualityIndex"):
                day[c].append(r.get(c))
            day["speed"].append(r["speed"] if topic == "vehicle_data" else None)
            if topic == "vehicle_data" and None not in (place := _unpack(r["location"])):
                tracks[r["deviceId"]].append((r["timestamp"], r["id"] is not None, r["id"] or "", *place))
    for device, track in tracks.items():
        track.sort()
        for a, b in zip(track, track[1:]):
            days[device, b[0].date()]["km"].append(km(a[3:], b[3:]))

    def real(xs):
        return [x for x in xs if x is not None and not math.isnan(x)]

    return {key: (len(d["speed"]), len(set(d["cameraId"]) - {None}), len(set(d["incidentId"]) - {None}),
                  sum(s) / len(s) if (s := real(d["speed"])) else None, max(real(d["airQualityIndex"]), default=None), sum(d["km"]))
            for key, d in days.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_device_days_match_a_plain_restatement(spark, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    found = {(r.deviceId, r.day): tuple(r)[2:] for r in P.refresh_daily_fleet_table(spark, root).collect()}
    want = expected(root)
    assert found.keys() == want.keys()
    for key, row in want.items():
        assert found[key] == pytest.approx(row, rel=1e-9), key


def test_a_late_message_touches_only_its_device_days(spark, sf001, tmp_path):
    log, root = messages(spark, sf001), str(tmp_path)
    days = [r.d for r in log.select(F.to_date("timestamp").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        fleet.refresh_device_days(log, root, day)
    before = spark_rows(fleet.read_device_days(spark, root))
    fleet.refresh_device_days(log, root, days[0])  # once more: nothing changes
    # The next day's broker log: messages of the first day sent again, and one late new message.
    late = log.where(F.to_date("timestamp") == days[0]).limit(50)
    next_day = days[-1] + dt.timedelta(days=1)
    value = b'{"id": "late", "deviceId": "veh-made-up", "timestamp": "2025-03-04T12:00:00", "speed": 5.0}'
    new = spark.createDataFrame([(b"late", value, "vehicle_data", 0, 1 << 40, dt.datetime(2025, 1, 1), 0)], log.schema)
    again = late.unionByName(new).withColumn("timestamp", F.lit(next_day).cast("timestamp"))
    fleet.refresh_device_days(again, root, next_day)
    changed = spark.read.parquet(list(committed_folders(spark, f"{root}/days").values())[-1]).collect()
    assert [(r.deviceId, r.day, r.found.messages) for r in changed] == [("veh-made-up", dt.date(2025, 3, 4), 1)]
    after = fleet.read_device_days(spark, root)
    assert after.where("deviceId = 'veh-made-up'").count() == 1
    assert spark_rows(after.where("deviceId != 'veh-made-up'")) == before


def test_a_daily_run_is_given_only_what_arrived_that_day(spark, tmp_path, monkeypatch):
    # Messages made up for this test; the first is sent again on the second day.
    rows = [(f"k{i}".encode(), b'{"id": "%d", "deviceId": "d", "timestamp": "2025-03-03T0%d:00:00", "speed": 5.0}' % (i, i), "vehicle_data", 0, n,
             dt.datetime(2025, 3, day, 12), 0) for n, (i, day) in enumerate([(1, 3), (2, 3), (1, 4), (3, 4)])]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_path}/feed_messages.parquet")
    given, refresh = [], P.refresh_device_days

    def run(log, root, day):
        given.append((day.day, sorted(r.offset for r in log.select("offset").collect())))
        refresh(log, root, day)

    monkeypatch.setattr(P, "refresh_device_days", run)
    found = P.refresh_daily_fleet_table(spark, str(tmp_path)).select("deviceId", "day", "messages").collect()
    assert given == [(3, [0, 1]), (4, [2, 3])]
    assert list(map(tuple, found)) == [("d", dt.date(2025, 3, 3), 3)]


def test_a_run_reads_only_stored_messages_of_event_days_that_it_met(spark, tmp_path):
    def arrived(day, *times):  # messages made up for this test
        rows = [(time.encode(), b'{"id": "a", "deviceId": "d", "timestamp": "%s", "speed": 5.0}' % time.encode(), "vehicle_data", 0, n,
                 dt.datetime(2025, 3, day, 12), 0) for n, time in enumerate(times)]
        fleet.refresh_device_days(spark.createDataFrame(rows, ENVELOPE), str(tmp_path), dt.date(2025, 3, day))

    arrived(3, "2025-03-03T01:00:00")
    arrived(4, "2025-03-04T01:00:00", "+12025-03-04T01:00:00")
    # Spoilt on purpose: a run that opens this day's file fails.
    for file in tmp_path.glob("messages/*/day=2025-03-03/*.parquet"):
        file.write_bytes(b"not a table")
    arrived(5, "2025-03-04T01:00:00", "2025-03-04T02:00:00", "2025-03-05T01:00:00", "+12025-03-04T01:00:00")
    arrived(6)
    found = fleet.read_device_days(spark, str(tmp_path)).select(F.col("day").cast("string"), "messages").collect()
    assert sorted(map(tuple, found)) == [("+12025-03-04", 1), ("2025-03-03", 1), ("2025-03-04", 2), ("2025-03-05", 1)]


def test_all_counts_of_device_days_come_from_one_scan(spark, tmp_path):
    day, nan = dt.date(2025, 3, 3), math.nan
    rows = [("a", "d", "cam", None, 4.0, None), ("b", "d", "cam", "i", nan, nan), ("c", "d", None, "j", 6.0, 7.0),
            ("d", "d", "", "i", None, 9.0), ("e", "", None, None, None, nan)]
    spark.createDataFrame([(copy, device, dt.datetime(2025, 3, 3), None, camera, incident, speed, aqi, 1.0, 2.0, day)
                           for copy, device, camera, incident, speed, aqi in rows], fleet.RECORDS).write.parquet(f"{tmp_path}/records")
    days = fleet.summarise_days(spark.read.schema(fleet.RECORDS).parquet(f"{tmp_path}/records"), 1)
    found = days.select("deviceId", "found.messages", "found.cameras", "found.incidents", "found.avg_speed", "found.max_aqi", "found.km")
    assert sorted(map(tuple, found.collect())) == [("", 1, 0, 0, None, None, 0.0), ("d", 4, 2, 2, 5.0, 9.0, 0.0)]
    # Two more scans are for the way: one for positions in order, one for the last of each hour.
    assert final_plan(days).count("FileScan parquet") == 3
