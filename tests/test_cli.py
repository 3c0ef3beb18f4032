"""The command line drives the same jobs: a bounded ingest and a backfill from envelope files."""

import os

import pytest

from roadlake.__main__ import main


def test_cli_ingest_once_and_backfill(spark, sf001, tmp_path):
    # Envelope files for the command line: the retained log, copied under a folder.
    log = str(tmp_path / "log")
    spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")).write.parquet(log)
    lake = str(tmp_path / "lake")
    assert main(["ingest", "--files", log, "--lake", lake, "--once", "--starting", "earliest"]) == 0
    total = sum(spark.read.parquet(f"{lake}/data/{t}").count() for t in
                ("vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data"))
    assert total == spark.read.parquet(log).count()
    with pytest.raises(Exception):
        main(["backfill", "--files", log, "--lake", lake])
    assert main(["backfill", "--files", log, "--lake", str(tmp_path / "fresh")]) == 0


def test_cli_publish_to_files(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    with pytest.raises(SystemExit):
        main(["publish", "--files", out, "--ticks", "t", "--devices", "d"])
    assert main(["publish", "--once", "--files", out, "--ticks", os.path.join(odd, "ticks.parquet"),
                 "--devices", os.path.join(odd, "devices.parquet")]) == 0
    distinct = spark.read.parquet(os.path.join(odd, "ticks.parquet")).dropDuplicates(["deviceId", "seq"]).count()
    assert spark.read.parquet(out).count() == 5 * distinct
