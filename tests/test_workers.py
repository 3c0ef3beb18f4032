"""Executor-side Python (the frequent-items summary, journey tracking, message repair) must run
where executors cannot import this package: only the driver has it on its path."""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(f'''
    import sys, tempfile
    sys.path.insert(0, {REPO!r})
    from roadlake.session import build_session
    from roadlake.operators.sketches import frequent_items
    spark = build_session("workers", master="local[2]",
                          conf={{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": tempfile.mkdtemp()}})
    df = spark.createDataFrame([("a",)] * 5 + [("b",)], "item string")
    assert {{r.item for r in frequent_items(df, "item", 3).collect()}} == {{"a", "b"}}

    from roadlake.streaming.ingest import drain, start_feed_sink
    from roadlake.streaming.repair import recovered_messages
    from roadlake.streaming.tracking import track_journeys
    folder = tempfile.mkdtemp()
    steps = spark.range(9).selectExpr("'a' AS deviceId", "id AS seq", "1 AS gap_s", "0L AS d_lat_e6", "0L AS d_lon_e6")
    steps.write.parquet(folder + "/in")
    tracks = track_journeys(spark.readStream.schema(steps.schema).parquet(folder + "/in"))
    drain([start_feed_sink(tracks, folder + "/out", folder + "/ckpt", {{"availableNow": True}})])
    assert spark.read.parquet(folder + "/out").count() == 9
    glued = spark.sql("""SELECT 'gps_data' AS topic, 0 AS partition, 0L AS offset, binary('k') AS key,
        binary(repeat('{{"id": "a", "deviceId": "d", "timestamp": 1}}', 2)) AS value""")
    assert recovered_messages(glued).count() == 1
    print("ok")
''')


def test_executor_code_runs_without_the_package_installed(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=tmp_path, env=env, capture_output=True,
                         text=True, timeout=600)
    assert out.returncode == 0 and out.stdout.strip().endswith("ok"), out.stderr[-3000:]
