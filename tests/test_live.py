"""Producer and ingests together: every message accounted for, restarts, failures and topic names."""

import os
from collections import Counter, defaultdict

import pytest

from roadlake.__main__ import main
from roadlake.plans import publish
from roadlake.sources.lake import LakeLayout
from roadlake.sources.transport import MessageLog
from roadlake.streaming import live
from roadlake.streaming.ingest import watch
from tests import brute

NAMES = {"vehicle_data": "cars", "gps_data": "gps_data", "traffic_data": "traffic_data", "weather_data": "sky", "emergency_data": "help"}
OPTIONS = ["--topic", "vehicle=cars", "--topic", "weather=sky", "--topic", "emergency=help"]


def expected(root, topics):
    rows, seqs, times = Counter(), defaultdict(set), defaultdict(set)
    for r in brute.rows(root, "ticks"):
        rows[r["deviceId"]] += 1
        seqs[r["deviceId"]].add(r["seq"])
        times[r["deviceId"]].add(r["timestamp"])
    return {(t, d, n, n, len(seqs[d]), max(times[d] - {None}, default=None)) for t in topics for d, n in rows.items()}


def found(df):
    return {tuple(r.values()) for r in df.toArrow().to_pylist()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_messages_are_published_and_stored(spark, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert found(publish.produce_and_ingest_live(spark, root)) == expected(root, [f"fleet_{t}" for t in NAMES])


def test_cli_runs_both_under_chosen_names_and_goes_on_after_a_stop(spark, odd, tmp_path):
    log, lake = str(tmp_path / "log"), LakeLayout(str(tmp_path / "lake"))
    for _ in range(2):
        assert main(["live", "--once", "--files", log, "--lake", lake.root, "--ticks", os.path.join(odd, "ticks.parquet"),
                     "--devices", os.path.join(odd, "devices.parquet"), *OPTIONS]) == 0
    assert set(os.listdir(f"{lake.root}/data")) == set(NAMES.values())
    assert set(os.listdir(f"{lake.root}/checkpoints")) == {*NAMES.values(), "producer"}
    assert found(live.account(spark, MessageLog.files(log), lake, NAMES)) == expected(odd, NAMES.values())


def test_a_failing_part_stops_the_others(spark, odd, tmp_path):
    ticks = spark.readStream.format("rate").load().selectExpr("'a' AS deviceId", "value AS seq", "timestamp")
    for column, kind in [(c.name, c.dataType) for c in spark.read.parquet(f"{odd}/ticks.parquet").schema if c.name not in ticks.columns]:
        ticks = ticks.selectExpr("*", f"cast(null AS {kind.simpleString()}) AS `{column}`")
    failing = ticks.selectExpr("* except (vehicleType)", "if(seq > 2, raise_error('made-up failure'), '') AS vehicleType")
    queries = live.start_live(failing, spark.read.parquet(f"{odd}/devices.parquet"), MessageLog.files(str(tmp_path / "log")),
                              LakeLayout(str(tmp_path / "lake")), NAMES, {"processingTime": "1 second"})
    with pytest.raises(Exception, match="made-up failure"):
        watch(spark, queries, poll_seconds=1.0, timeout_seconds=120)
    assert len(queries) == 6 and not any(q.isActive for q in queries)


def test_two_feeds_cannot_share_a_topic():
    with pytest.raises(ValueError):
        live.feeds_on({"vehicle_data": "gps_data"})
