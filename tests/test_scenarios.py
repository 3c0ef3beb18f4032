"""Small hand-built scenarios (all messages and readings are made up for the tests)."""

import datetime as dt
import time

from pyspark.sql import functions as F
from roadlake.operators.journeys import until_arrival
from roadlake.sources.feeds import VEHICLE
from roadlake.sources.lake import LakeLayout
from roadlake.sources.transport import MessageLog
from roadlake.streaming.ingest import drain, start_ingest

ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    return spark.createDataFrame(
        [(k, v, "vehicle_data", 0, off, T0 + dt.timedelta(seconds=off), 0) for k, v, off in rows], ENVELOPE)


def _deliver(spark, folder, rows):
    _messages(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def _ingest(spark, folder, lake, starting="earliest"):
    drain([start_ingest(spark, MessageLog.files(folder), VEHICLE, lake, {"availableNow": True}, starting)])
    return spark.read.parquet(lake.data(VEHICLE.topic)).count()


def test_repeats_and_junk_land_once_per_message_across_restarts(spark, tmp_path):
    inbox, lake = str(tmp_path / "inbox"), LakeLayout(str(tmp_path / "lake"))
    same = (b"k1", b'{"id": "k1", "deviceId": "d"}')
    _deliver(spark, inbox, [(*same, 0), (*same, 1), (b"k2", b"not json", 2)])
    assert _ingest(spark, inbox, lake) == 3
    assert _ingest(spark, inbox, lake) == 3
    _deliver(spark, inbox, [(b"k3", b'{"id": "k3"}', 3)])
    assert _ingest(spark, inbox, lake) == 4


def test_latest_skips_what_was_there_and_reads_what_came_while_down(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    _deliver(spark, inbox, [(b"a", b'{"id": "a"}', 0), (b"b", b'{"id": "b"}', 1)])
    latest, earliest = LakeLayout(str(tmp_path / "latest")), LakeLayout(str(tmp_path / "earliest"))
    assert _ingest(spark, inbox, latest, "latest") == 0
    assert _ingest(spark, inbox, earliest, "earliest") == 2
    _deliver(spark, inbox, [(b"c", b'{"id": "c"}', 2)])
    # Restarted on its checkpoint, the 'latest' query reads the message sent while it was down.
    assert _ingest(spark, inbox, latest, "latest") == 1
    assert {r.id for r in spark.read.parquet(latest.data(VEHICLE.topic)).collect()} == {"c"}


def test_rows_kept_before_first_arrival(spark):
    # Flag sequences per device and how many leading rows must be kept.
    cases = {"a": ([False, False, True, False], 2), "b": ([True, False], 0), "c": ([False, False], 2),
             "d": ([False, None, False], 3)}
    rows = [(dev, seq, flag) for dev, (flags, _) in cases.items() for seq, flag in enumerate(flags)]
    df = spark.createDataFrame(rows, "deviceId string, seq long, arrived boolean").withColumn(
        "arrived", F.coalesce("arrived", F.lit(False)))
    kept = {r.deviceId: r.n for r in until_arrival(df).groupBy("deviceId").agg(F.count("*").alias("n")).collect()}
    assert {dev: kept.get(dev, 0) for dev in cases} == {dev: n for dev, (_, n) in cases.items()}


def test_latest_reads_partitions_that_appear_later_from_their_start(spark, tmp_path):
    inbox, lake = str(tmp_path / "inbox"), LakeLayout(str(tmp_path / "lake"))
    _deliver(spark, inbox, [(b"a", b'{"id": "a"}', 0), (b"b", b'{"id": "b"}', 1)])
    assert _ingest(spark, inbox, lake, "latest") == 0
    # Made-up messages: one more on partition 0, and two on a partition new since the first start.
    later = _messages(spark, [(b"c", b'{"id": "c"}', 2)]).unionByName(
        _messages(spark, [(b"d", b'{"id": "d"}', 0), (b"e", b'{"id": "e"}', 1)]).withColumn("partition", F.lit(1)))
    later.coalesce(1).write.mode("append").parquet(inbox)
    time.sleep(1.1)
    _ingest(spark, inbox, lake, "latest")
    assert sorted(r.id for r in spark.read.parquet(lake.data(VEHICLE.topic)).collect()) == ["c", "d", "e"]
