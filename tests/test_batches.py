"""Write-once batch folders: replays change nothing, crashed attempts are ignored and kept."""

import os

import pytest
from roadlake.sources.transport import MessageLog
from roadlake.streaming import batches
from roadlake.streaming.batches import committed_batches, read_appended, write_batch


def test_crashed_attempt_is_ignored_and_replay_is_skipped(spark, tmp_path):
    table = str(tmp_path / "t")
    schema = "n long"
    write_batch(spark.createDataFrame([(1,), (2,)], schema), table, 0)
    # A half-written attempt of batch 1, as a crash would leave it (no _SUCCESS).
    crashed = os.path.join(table, "batch=000000000001")
    os.makedirs(crashed)
    with open(os.path.join(crashed, "part-00000.parquet"), "wb") as f:
        f.write(b"made-up partial bytes")
    assert committed_batches(spark, table) == [0]
    assert sorted(r.n for r in read_appended(spark, table, schema).collect()) == [1, 2]
    first = write_batch(spark.createDataFrame([(3,)], schema), table, 1)
    assert first.endswith("batch=000000000001.1") and os.path.isdir(crashed)
    # A replay of batch 1 with the same input writes nothing new.
    assert write_batch(spark.createDataFrame([(3,)], schema), table, 1) == first
    assert sorted(r.n for r in read_appended(spark, table, schema).collect()) == [1, 2, 3]


def test_a_batch_costs_the_same_however_many_came_before(spark, tmp_path, monkeypatch):
    table, calls, cost = str(tmp_path / "t"), [], {}
    for name in ("path_exists", "list_names"):
        monkeypatch.setattr(batches, name, lambda *a, f=getattr(batches, name): calls.append(a) or f(*a))
    rows = spark.createDataFrame([(1,)], "n long").coalesce(1)
    for i in range(12):
        calls.clear()
        write_batch(rows, table, i)
        cost[i] = len(calls)
    assert cost[11] == cost[2]


def test_messages_published_after_a_latest_start_all_arrive(spark, tmp_path):
    log, now = MessageLog.files(str(tmp_path / "log")), {"availableNow": True}
    batch = spark.range(20).selectExpr("'gps_data' AS topic", "cast(cast(id AS string) AS binary) AS key", "cast('x' AS binary) AS value")

    def start():
        stream = log.stream(spark, starting="latest", start_marker=str(tmp_path / "start"))
        stream.writeStream.format("parquet").option("path", str(tmp_path / "out")).option(
            "checkpointLocation", str(tmp_path / "checkpoint")).trigger(**now).start().awaitTermination()
        return spark.read.schema(stream.schema).parquet(str(tmp_path / "out")).count()

    log.publish(batch)
    assert start() == 0
    log.publish(batch)
    assert start() == 20
    places = log.read(spark).select("topic", "partition", "offset")
    assert places.distinct().count() == 40
