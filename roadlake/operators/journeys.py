"""Journeys: arrival, event clock, dead reckoning and route steps per device.

A journey is a device's readings in ``seq`` order.  The producer advances position and
clock before it publishes a reading and stops before publishing the reading that
arrives, so neither end of a journey is published.  Arrival is a quadrant test
(``functions.geo.has_arrived``), not a distance.

All per-device order work goes through ``operators.ordered`` so a device holding a
large share of the readings is still spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import has_arrived, haversine_km, usable
from roadlake.operators.ordered import SEQ_BLOCK, asof_join, previous_row, running_sums
from roadlake.sources.feeds import DESTINATION, ORIGIN

KEY = "deviceId"
ORDER = "seq"
# Journey clock start used when none is given.
JOURNEY_START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def distinct_readings(ticks: DataFrame) -> DataFrame:
    """One row per (deviceId, seq): readings stored twice are identical, keep one."""
    return ticks.dropDuplicates([KEY, ORDER])


def _micros(start: datetime) -> int:
    if start.tzinfo is None:
        start = start.replace(tzinfo=timezone.utc)
    return int(start.timestamp()) * 1_000_000 + start.microsecond


def arrival_flags(readings: DataFrame, destination: tuple[float, float] = DESTINATION) -> DataFrame:
    """``deviceId, seq, arrived`` for every reading, testing the stored position."""
    return readings.select(KEY, ORDER, has_arrived("latitude", "longitude", destination).alias("arrived"))


def running_clock(readings: DataFrame, start: datetime = JOURNEY_START, gap: str = "gap_s",
                  width: int = SEQ_BLOCK) -> DataFrame:
    """Add ``clock`` = start + all reporting gaps so far (this row's included)."""
    d = running_sums(readings, [KEY], ORDER, {"_gap_total": F.col(gap).cast("long")}, width)
    clock = F.timestamp_micros(F.lit(_micros(start)) + F.col("_gap_total") * F.lit(1_000_000))
    return d.withColumn("clock", clock).drop("_gap_total")


def running_position(readings: DataFrame, origin: tuple[float, float] = ORIGIN,
                     d_lat: str = "d_lat_e6", d_lon: str = "d_lon_e6",
                     width: int = SEQ_BLOCK, names: tuple[str, str] = ("latitude", "longitude")) -> DataFrame:
    """Dead reckoning: origin + all displacements so far (micro-degrees), this row's included.

    Sums stay in integer micro-degrees and are divided once, so positions are exact.
    """
    d = running_sums(readings, [KEY], ORDER,
                     {"_s_lat": F.col(d_lat).cast("long"), "_s_lon": F.col(d_lon).cast("long")}, width)
    lat0, lon0 = round(origin[0] * 1_000_000), round(origin[1] * 1_000_000)
    return (d.withColumn(names[0], (F.lit(lat0) + F.col("_s_lat")) / F.lit(1_000_000))
            .withColumn(names[1], (F.lit(lon0) + F.col("_s_lon")) / F.lit(1_000_000))
            .drop("_s_lat", "_s_lon"))


def first_arrival(flagged: DataFrame, arrived: str = "arrived") -> DataFrame:
    """``deviceId, arrival_seq``: each device's first arrived reading (devices that
    never arrive are absent).  A map-side-combined min per device."""
    return flagged.where(F.col(arrived)).groupBy(KEY).agg(F.min(ORDER).alias("arrival_seq"))


def until_arrival(flagged: DataFrame, arrived: str = "arrived") -> DataFrame:
    """Keep each device's readings strictly before its first arrived one.

    The arriving reading and every later one are dropped, even those that leave the
    quadrant again; a device that never arrives keeps everything.
    """
    cut = first_arrival(flagged, arrived)
    kept = flagged.join(cut, KEY, "left")
    return kept.where(F.col("arrival_seq").isNull() | (F.col(ORDER) < F.col("arrival_seq"))).drop("arrival_seq")


def reconstruct_journeys(readings: DataFrame, start: datetime = JOURNEY_START,
                         origin: tuple[float, float] = ORIGIN,
                         destination: tuple[float, float] = DESTINATION,
                         width: int = SEQ_BLOCK) -> DataFrame:
    """Clock and dead-reckoned position per reading, cut before the first arrival of
    the reconstructed position.  Stored times and positions are ignored."""
    base = readings.select(KEY, ORDER, "gap_s", "d_lat_e6", "d_lon_e6")
    d = running_sums(base, [KEY], ORDER, {
        "_gap_total": F.col("gap_s").cast("long"),
        "_s_lat": F.col("d_lat_e6").cast("long"),
        "_s_lon": F.col("d_lon_e6").cast("long")}, width)
    lat0, lon0 = round(origin[0] * 1_000_000), round(origin[1] * 1_000_000)
    d = d.select(
        KEY, ORDER,
        F.timestamp_micros(F.lit(_micros(start)) + F.col("_gap_total") * F.lit(1_000_000)).alias("clock"),
        ((F.lit(lat0) + F.col("_s_lat")) / F.lit(1_000_000)).alias("latitude"),
        ((F.lit(lon0) + F.col("_s_lon")) / F.lit(1_000_000)).alias("longitude"))
    d = d.withColumn("arrived", has_arrived("latitude", "longitude", destination))
    return until_arrival(d).drop("arrived")


def journey_summary(readings: DataFrame, destination: tuple[float, float] = DESTINATION) -> DataFrame:
    """Per device: readings, seq and time span, first arrival and readings before it."""
    flagged = readings.select(KEY, ORDER, "timestamp",
                              has_arrived("latitude", "longitude", destination).alias("arrived"))
    stats = flagged.groupBy(KEY).agg(
        F.count(ORDER).alias("readings"), F.min(ORDER).alias("first_seq"), F.max(ORDER).alias("last_seq"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.min(F.when(F.col("arrived"), F.col(ORDER))).alias("arrival_seq"))
    before = (flagged.join(stats.select(KEY, "arrival_seq").where(F.col("arrival_seq").isNotNull()), KEY)
              .where(F.col(ORDER) < F.col("arrival_seq")).groupBy(KEY).agg(F.count(F.lit(1)).alias("_before")))
    out = stats.join(before, KEY, "left")
    return out.select(
        KEY, "readings", "first_seq", "last_seq", "first_time", "last_time",
        F.col("arrival_seq").isNotNull().alias("arrived"), "arrival_seq",
        F.when(F.col("arrival_seq").isNull(), F.col("readings"))
        .otherwise(F.coalesce(F.col("_before"), F.lit(0))).cast("bigint").alias("readings_before_arrival"))


def reporting_gaps(readings: DataFrame, threshold_seconds: int = 600, width: int = SEQ_BLOCK) -> DataFrame:
    """Consecutive readings (by seq, among those with a time) whose clock jumps forward
    more than ``threshold_seconds`` or runs backwards."""
    timed = readings.where(F.col("timestamp").isNotNull()).select(KEY, ORDER, "timestamp")
    pairs = previous_row(timed, [KEY], ORDER, [ORDER, "timestamp"], width)
    gap = F.expr("(unix_micros(timestamp) - unix_micros(prev_timestamp)) div 1000000")
    pairs = pairs.where(F.col("prev_seq").isNotNull()).withColumn("gap_seconds", gap)
    return pairs.where((F.col("gap_seconds") > threshold_seconds) | (F.col("gap_seconds") < 0)).select(
        KEY, ORDER, "timestamp", "prev_seq", F.col("prev_timestamp").alias("prev_time"), "gap_seconds")


def daily_distance(readings: DataFrame, width: int = SEQ_BLOCK) -> DataFrame:
    """Great-circle km per device and UTC day between consecutive usable positions.

    A leg joins a reading to the previous usable one by seq and belongs to the day of
    its later reading.
    """
    ok = readings.where(usable("latitude", "longitude") & F.col("timestamp").isNotNull()).select(
        KEY, ORDER, "timestamp", "latitude", "longitude")
    legs = previous_row(ok, [KEY], ORDER, ["latitude", "longitude"], width).where(
        F.col("prev_latitude").isNotNull())
    legs = legs.select(KEY, F.to_date("timestamp").alias("day"),
                       haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude").alias("km"))
    return legs.groupBy(KEY, "day").agg(F.count(F.lit(1)).alias("legs"), F.sum("km").alias("km"))


def interpolate_routes(trips: DataFrame, steps: int = 100) -> DataFrame:
    """Split each trip into ``steps`` equal steps in degrees, origin excluded.

    Step k is ``origin + k * ((dest - origin) / steps)``; trips with any null
    coordinate give no rows.  ``explode(sequence)`` generates steps in the JVM.
    """
    n = F.lit(steps)
    complete = trips.where(F.col("origin_lat").isNotNull() & F.col("origin_lon").isNotNull()
                           & F.col("dest_lat").isNotNull() & F.col("dest_lon").isNotNull())
    stepped = complete.select("trip_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon",
                              F.explode(F.sequence(F.lit(1), n)).alias("step"))
    k = F.col("step").cast("double")
    return stepped.select(
        "trip_id", F.col("step").cast("int").alias("step"),
        (F.col("origin_lat") + k * ((F.col("dest_lat") - F.col("origin_lat")) / n)).alias("latitude"),
        (F.col("origin_lon") + k * ((F.col("dest_lon") - F.col("origin_lon")) / n)).alias("longitude"))


def trip_progress(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Each positioned reading with its planned trip and how far along it the device is.

    The trip is the device's latest trip departed at or before the reading (an as-of
    join on device and time).  ``progress`` is the reading's position projected onto
    the straight origin-destination line, as a fraction clamped to [0, 1] (null when
    origin and destination coincide or a coordinate is missing); ``off_route_km`` is the
    great-circle distance to that projected point and ``remaining_km`` the distance to
    the destination.  Readings before any departure keep their row with nulls.
    """
    r = readings.where(usable("latitude", "longitude") & F.col("timestamp").isNotNull()).select(
        KEY, ORDER, "timestamp", "latitude", "longitude")
    plans = ["trip_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon"]
    j = asof_join(r, trips, [KEY], "timestamp", "departure", plans)
    dx, dy = F.col("dest_lat") - F.col("origin_lat"), F.col("dest_lon") - F.col("origin_lon")
    length2 = dx * dx + dy * dy
    raw = ((F.col("latitude") - F.col("origin_lat")) * dx + (F.col("longitude") - F.col("origin_lon")) * dy) / length2
    frac = F.when(length2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw)))
    on_lat, on_lon = F.col("origin_lat") + frac * dx, F.col("origin_lon") + frac * dy
    return j.select(KEY, ORDER, "timestamp", "trip_id", frac.alias("progress"),
                    haversine_km("latitude", "longitude", on_lat, on_lon).alias("off_route_km"),
                    haversine_km("latitude", "longitude", "dest_lat", "dest_lon").alias("remaining_km"))
