"""Streaming jobs: final outputs against batch jobs and plain-Python restatements,
including runs split over several micro-batches and restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from roadlake.plans import journeys as J
from roadlake.streaming.ingest import drain, start_feed_sink
from roadlake.streaming.tracking import track_journeys
from tests import brute
from tests.compare import norm, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def expected_reason(topic, value):
    obj = brute.single_object(value)
    if obj is None:
        return "unparseable"
    if not isinstance(obj.get("id"), str):
        return "missing_id"
    if not isinstance(obj.get("deviceId"), str):
        return "missing_device"
    if brute.decode(topic, value)["timestamp"] is None:
        return "bad_timestamp"
    return None


def _steps(spark, folder, rows):
    """A file of readings: device, number, seconds and micro-degrees since the one before."""
    import time

    spark.createDataFrame(rows, STEPS).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # distinct modification times keep the delivery order


STEPS = "deviceId string, seq long, gap_s int, d_lat_e6 long, d_lon_e6 long"


def _track(spark, folder, **options):
    stream = spark.readStream.schema(STEPS).option("maxFilesPerTrigger", "1").parquet(f"{folder}/in")
    drain([start_feed_sink(track_journeys(stream, **options), f"{folder}/out", f"{folder}/ckpt", {"availableNow": True})])
    return spark.read.parquet(f"{folder}/out")


def test_tracks_go_on_across_batches_and_restarts(spark, sf001, tmp_path):
    """Readings sent in order, some twice, in several batches before and after a restart, give the
    journeys that the batch job finds."""
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet").select(*[c.split()[0] for c in STEPS.split(", ")])
    for part in range(4):
        _steps(spark, f"{tmp_path}/in", ticks.where((F.col("seq") >= 300 * part) & (
            (F.col("seq") < 300 * part + 320) | F.lit(part == 3))).collect())
        if part == 1:
            _track(spark, tmp_path)
    assert spark_rows(_track(spark, tmp_path)) == spark_rows(J.reconstruct_journeys(spark, sf001))


def test_late_readings_count_when_they_come_and_arrival_ends_a_track(spark, tmp_path):
    hour = 3600
    _steps(spark, f"{tmp_path}/in", [("a", 1, hour, 10, 0), ("a", 3, hour, 10, 0), ("b", 1, 0, 0, -4_000_000)])
    _steps(spark, f"{tmp_path}/in", [("a", 2, hour, 10, 0), ("a", 3, hour, 10, 0), ("b", 2, 0, -90_000, 0), ("b", 3, 0, 90_000, 0)])
    _steps(spark, f"{tmp_path}/in", [("a", 4, hour, 10, 0), ("b", 4, 0, 90_000, 0), ("b", 0, 0, 0, 0)])
    found = _track(spark, tmp_path).selectExpr("deviceId", "seq", "round(1e6 * (latitude - 40.7934)) d", "hour(clock) - hour(min(clock) over (partition by deviceId)) h")
    assert sorted(map(tuple, found.collect())) == [("a", 1, 10, 0), ("a", 2, 30, 2), ("a", 3, 20, 1), ("a", 4, 40, 3), ("b", 1, 0, 0)]


def test_a_track_keeps_one_small_row_per_device(spark, tmp_path):
    for batch in range(3):
        _steps(spark, f"{tmp_path}/in", [(d, 100 * batch + i, 1, 0, 0) for d in "abc" for i in range(100)])
        assert _track(spark, tmp_path, remembered=10).count() == 300 * (batch + 1)
    state = spark.read.format("statestore").option("stateVarName", "journey").load(f"{tmp_path}/ckpt")
    assert [len(r.value.recent) for r in state.collect()] == [10, 10, 10]


def test_publish_stream_uses_configured_topics(spark, odd):
    from roadlake.plans.publish import publish_ticks_stream

    names = {"vehicle_data": "v", "gps_data": "g", "traffic_data": "t", "weather_data": "w",
             "emergency_data": "e"}
    got = {r.topic for r in publish_ticks_stream(spark, odd, topics=names).select("topic").distinct().collect()}
    assert got == set(names.values())
