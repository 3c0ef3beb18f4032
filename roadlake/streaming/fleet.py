"""A table of each device's day, kept up to date by runs that take in what arrived since the last.

A run stores its distinct messages by event day, and works out anew only the device days that they
touch, from the messages of those days.  Distances across midnight join two days, so they are added
when the table is read, from each day's first and last position.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.codec import unpack_location
from roadlake.functions.geo import haversine_km
from roadlake.operators.decode import decode_all
from roadlake.operators.ordered import previous_row
from roadlake.sources.feeds import VEHICLE
from roadlake.streaming.batches import committed_folders, write_batch
from roadlake.streaming.deltas import DeltaTable

RECORDS = ("copy string, deviceId string, timestamp timestamp, id string, cameraId string, incidentId string, "
           "speed double, airQualityIndex double, latitude double, longitude double, day date")
PLACE = ["micros", "id", "latitude", "longitude"]  # positions of a day come in this order
PLACE_TYPE = "struct<micros: long, id: string, latitude: double, longitude: double>"
HOUR = 3_600_000_000


def device_days(path: str) -> DeltaTable:
    """For each device and day what the latest run found."""
    found = (f"struct<run: long, messages: long, cameras: long, incidents: long, avg_speed: double, max_aqi: double, "
             f"km: double, first: {PLACE_TYPE}, last: {PLACE_TYPE}>")
    return DeltaTable(path, f"deviceId string, day date, found {found}", ("deviceId", "day"), {"found": F.max})


def fleet_records(envelopes: DataFrame) -> DataFrame:
    """What the table needs of each message with a device and a time; speed and position of the vehicle
    feed only.  Copies (same topic, key and payload) have the same ``copy``."""
    copy = F.sha2(F.concat_ws("/", "topic", F.sha2("key", 256), F.sha2("value", 256)), 256)
    rows = decode_all(envelopes.withColumn("copy", copy), (
        "id", "deviceId", "timestamp", "location", "speed", "cameraId", "incidentId", "airQualityIndex"), ("topic", "copy"))
    lat, lon = unpack_location("location")
    rows = rows.dropna(subset=["deviceId", "timestamp"]).withColumns({
        "latitude": lat, "longitude": lon, "day": F.to_date("timestamp")})
    of_vehicle = {c: F.when(F.col("topic") == VEHICLE.topic, F.col(c)) for c in ("speed", "latitude", "longitude")}
    return rows.withColumns(of_vehicle).select(*[c.split()[0] for c in RECORDS.split(", ")])


def summarise_days(records: DataFrame, run: int) -> DataFrame:
    """``deviceId, day, found`` from all distinct messages of these device days."""
    keys = ["deviceId", "day"]

    def number(c: str):
        return F.when(~F.isnan(c), F.col(c))

    counts = records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("cameraId").alias("cameras"), F.count_distinct("incidentId").alias("incidents"),
        F.avg(number("speed")).alias("avg_speed"), F.max(number("airQualityIndex")).alias("max_aqi"))
    placed = records.where("latitude is not null and longitude is not null").select(
        *keys, F.unix_micros("timestamp").alias("micros"), "id", "latitude", "longitude")
    legs = previous_row(placed, keys, PLACE, ["latitude", "longitude"], HOUR)
    km = F.when(F.col("prev_latitude").isNotNull(), haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude"))
    ways = legs.groupBy(*keys).agg(F.sum(km).alias("km"), F.min(F.struct(*PLACE)).alias("first"), F.max(F.struct(*PLACE)).alias("last"))
    found = F.struct(F.lit(run).cast("long").alias("run"), "messages", "cameras", "incidents",
                     "avg_speed", "max_aqi", F.coalesce("km", F.lit(0.0)).alias("km"), "first", "last")
    return counts.join(ways, keys, "left").select(*keys, found.alias("found"))


def refresh_device_days(messages: DataFrame, root: str, arrived: date) -> None:
    """Take in the messages that the broker received on the UTC date ``arrived``.

    Runs go from day to day.  A run that was done before changes nothing, and one that broke off is
    finished when it is repeated.
    """
    spark, run = messages.sparkSession, (arrived - date(1970, 1, 1)).days
    start = datetime(arrived.year, arrived.month, arrived.day, tzinfo=timezone.utc)
    came = fleet_records(messages.where((F.col("timestamp") >= start) & (F.col("timestamp") < start + timedelta(days=1))))
    # Stored before they are compared with earlier ones, so that messages are read and decoded once.
    came = spark.read.schema(RECORDS).parquet(write_batch(came, f"{root}/arrived", run))

    folder = f"{root}/messages"
    before = [f for i, f in committed_folders(spark, folder).items() if i < run]
    earlier = spark.read.schema(RECORDS).option("basePath", folder).parquet(*before) if before else spark.createDataFrame([], RECORDS)
    # A copy has the event day of the first one, so only the folders of those days are read.  Days are
    # collected as numbers, as Python has no dates after the year 9999.
    days = [r.day for r in came.select(F.unix_date("day").alias("day")).distinct().collect()]
    earlier = earlier.where(F.unix_date("day").isin(days))
    stored = write_batch(came.dropDuplicates(["copy"]).join(earlier.select("copy"), "copy", "left_anti"), folder, run, ("day",))

    new = spark.read.schema(RECORDS).parquet(stored)
    touched = new.select("deviceId", "day").distinct()
    records = new.unionByName(earlier.join(touched, ["deviceId", "day"], "left_semi").select(*new.columns))
    device_days(f"{root}/days").append(summarise_days(records, run), run)


def read_device_days(spark: SparkSession, root: str) -> DataFrame:
    """``deviceId, day, messages, cameras, incidents, avg_speed, max_aqi, km`` after the last run; the way
    from the last position before a day to its first counts for that day."""
    days = device_days(f"{root}/days").read(spark).select("deviceId", "day", "found.*")
    earlier = Window.partitionBy("deviceId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.last("last", ignorenulls=True).over(earlier))
    leg = haversine_km("before.latitude", "before.longitude", "first.latitude", "first.longitude")
    leg = F.when(F.col("before").isNotNull() & F.col("first").isNotNull(), leg).otherwise(0.0)
    return days.select("deviceId", "day", "messages", "cameras", "incidents", "avg_speed", "max_aqi", (F.col("km") + leg).alias("km"))
