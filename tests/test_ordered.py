"""Blocked per-key order operators equal a single-window computation, at any block width."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlake.operators.ordered import previous_row, running_sums, sessions
from tests.compare import spark_rows

# Small hand-built readings: a hot key spanning many blocks, a key with one row,
# gaps in seq, and null values to sum.
ROWS = ([("hot", s, (s * 7) % 11 if s % 5 else None) for s in range(0, 200, 3)]
        + [("one", 4, 9), ("cold", 1, 1), ("cold", 50, -3), ("cold", 51, None)])


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(ROWS, "k string, seq long, v long")


@pytest.mark.parametrize("width", [1, 2, 7, 64, 1 << 16])
def test_running_sums_any_width(spark, readings, width):
    got = running_sums(readings, ["k"], "seq", {"total": F.col("v")}, width)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = readings.withColumn("total", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert spark_rows(got.select("k", "seq", "v", "total")) == spark_rows(want)


@pytest.mark.parametrize("width", [1, 5, 64, 1 << 16])
def test_previous_row_any_width(spark, readings, width):
    got = previous_row(readings, ["k"], "seq", ["seq", "v"], width)
    w = Window.partitionBy("k").orderBy("seq")
    want = readings.withColumn("prev_seq", F.lag("seq").over(w)).withColumn("prev_v", F.lag("v").over(w))
    assert spark_rows(got.select("k", "seq", "v", "prev_seq", "prev_v")) == spark_rows(want)


@pytest.mark.parametrize("width", [60, 600, 3600, 86400])
def test_sessions_any_width(spark, width):
    t0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    offsets = [0, 10, 10, 400, 401, 2000, 2000, 2301, 9000, 9300, 9601]
    rows = [("a", t0 + dt.timedelta(seconds=s)) for s in offsets] + [("b", t0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = sessions(df, ["k"], "ts", 300, width).groupBy("k", "session").agg(F.sum("rows").alias("n"))
    # Sessions by hand: [0,10,10], [400,401], [2000,2000], [2301], [9000,9300], [9601]; b: [0]
    assert sorted((r.k, r.session, r.n) for r in got.collect()) == [
        ("a", 1, 3), ("a", 2, 2), ("a", 3, 2), ("a", 4, 1), ("a", 5, 2), ("a", 6, 1), ("b", 1, 1)]


@pytest.mark.parametrize("width", [1, 3, 50, 1 << 20])
def test_asof_join_any_width(spark, width):
    from roadlake.operators.ordered import asof_join

    t0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)

    def at(seconds):
        return t0 + dt.timedelta(seconds=seconds)

    left = spark.createDataFrame([("a", 1, at(5)), ("a", 2, at(10)), ("a", 3, at(200)), ("a", 4, at(2)),
                                  ("b", 1, at(7)), ("c", 1, at(1)), ("a", 5, None)],
                                 "k string, n long, ts timestamp")
    right = spark.createDataFrame([("a", 10, at(3)), ("a", 11, at(10)), ("a", 12, at(150)), ("b", 20, at(8)),
                                   ("a", 13, None)], "k string, trip long, dep timestamp")
    got = asof_join(left, right, ["k"], "ts", "dep", ["trip", "dep"], width=width)
    rows = {(r.k, r.n): r.trip for r in got.collect()}
    assert rows == {("a", 1): 10, ("a", 2): 11, ("a", 3): 12, ("a", 4): None, ("b", 1): None,
                    ("c", 1): None, ("a", 5): None}


def test_hot_key_is_spread_over_many_tasks(spark):
    # Made-up readings: one device holds 60,000 of 60,100 rows.
    rows = spark.range(60_000).select(F.lit("hot").alias("k"), F.col("id").alias("seq"), F.lit(1).alias("v"))
    rows = rows.unionByName(spark.range(100).select(F.lit("cold").alias("k"), F.col("id").alias("seq"),
                                                    F.lit(1).alias("v")))
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = running_sums(rows, ["k"], "seq", {"total": F.col("v")}, width=1000)
        tasks = out.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
        # A single window partition per key would put every hot row in one task.
        assert tasks > 1
        assert out.where(F.col("k") == "hot").agg(F.max("total")).first()[0] == 60_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)


def test_hot_key_previous_row_and_asof_are_spread_and_exact(spark):
    from roadlake.operators.ordered import asof_join

    # Made-up rows: one key holds 30,000 readings and 300 reference points.
    t0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    left = spark.range(30_000).select(F.lit("hot").alias("k"), F.col("id").alias("seq"),
                                      F.timestamp_seconds(F.lit(int(t0.timestamp())) + F.col("id")).alias("ts"))
    right = spark.range(300).select(F.lit("hot").alias("k"), (F.col("id") * 100).alias("ref"),
                                    F.timestamp_seconds(F.lit(int(t0.timestamp())) + F.col("id") * 100).alias("at"))
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        prev = previous_row(left, ["k"], "seq", ["seq"], width=500)
        assert prev.select(F.spark_partition_id()).distinct().count() > 1
        assert prev.where(F.col("prev_seq") != F.col("seq") - 1).count() == 0
        assert prev.where(F.col("prev_seq").isNull()).count() == 1
        matched = asof_join(left, right, ["k"], "ts", "at", ["ref"], width=3600)
        assert matched.where(F.col("ref") != F.floor(F.col("seq") / 100) * 100).count() == 0
        assert matched.count() == 30_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
