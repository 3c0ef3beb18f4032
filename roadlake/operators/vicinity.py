"""Who was near what, and when: a join on closeness in space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.codec import unpack_location
from roadlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from roadlake.operators.reports import incident_spans


def _axes(lat: str, lon: str) -> list[Column]:
    """A place in km from the centre of the earth.  Two places differ in none of these by more than
    their distance, also at the poles and where longitudes wrap around."""
    a, b = F.radians(lat), F.radians(lon)
    return [EARTH_RADIUS_KM * c for c in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))]


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / size).cast("long")


def near_in_space_and_time(readings: DataFrame, events: DataFrame, km: float, minutes: float) -> DataFrame:
    """Every pair of an event and a reading within ``km`` of it and between its ``since`` and ``until``,
    both included, with all columns and their distance ``km``.

    ``readings`` have ``timestamp, latitude, longitude``, events have ``since, until, place_latitude,
    place_longitude`` and last ``minutes`` at most.  A reading lies in one cell of a grid over space and
    time, and an event is copied to the few cells that it reaches, so only rows of one cell meet.
    """
    step = minutes * 60_000_000
    size = 4 * km  # an event seldom reaches beyond one cell then
    names = ["_x", "_y", "_z"]
    located = readings.withColumns({
        "_t": _cell(F.unix_micros("timestamp"), step),
        **{n: _cell(c, size) for n, c in zip(names, _axes("latitude", "longitude"), strict=True)}})
    reach = km * (1 + 1e-9) + 1e-6  # rounding must not lose a neighbour
    spread = events.withColumn("_t", F.explode(F.sequence(_cell(F.unix_micros("since"), step), _cell(F.unix_micros("until"), step))))
    for name, c in zip(names, _axes("place_latitude", "place_longitude"), strict=True):
        spread = spread.withColumn(name, F.explode(F.sequence(_cell(c - reach, size), _cell(c + reach, size))))
    met = located.join(spread, ["_t", *names]).where("timestamp between since and until")
    distance = haversine_km("latitude", "longitude", "place_latitude", "place_longitude")
    return met.withColumn("km", distance).where(F.col("km") <= km).drop("_t", *names)


def vehicles_near_incidents(emergency: DataFrame, vehicle: DataFrame, km: float = 1.0, minutes: int = 30) -> DataFrame:
    """For every incident the other vehicles that passed within ``km`` while it was active, ``minutes``
    from its opening on at most: how often, how near, and when they were nearest first."""
    lat, lon = unpack_location("location")
    incidents = incident_spans(emergency).where("type is null or type != 'None'").select(
        "incidentId", "type", F.col("deviceId").alias("reporter"), "opened", F.col("opened").alias("since"),
        F.least(F.col("opened") + F.make_dt_interval(mins=F.lit(minutes)), F.col("resolved")).alias("until"),
        lat.alias("place_latitude"), lon.alias("place_longitude")).dropna(subset=["place_latitude", "place_longitude"])
    readings = vehicle.where("deviceId is not null and timestamp is not null").select(
        "deviceId", "timestamp", lat.alias("latitude"), lon.alias("longitude")).dropna(subset=["latitude", "longitude"])
    near = near_in_space_and_time(readings, incidents, km, minutes).where("reporter is null or deviceId != reporter")
    nearest = F.min(F.struct("km", "timestamp"))
    return near.groupBy("incidentId", "deviceId").agg(
        F.first("type").alias("type"), F.first("opened").alias("opened"), F.count(F.lit(1)).alias("readings"),
        nearest.alias("_n")).select("incidentId", "deviceId", "type", "opened", "readings",
                                    F.col("_n.km").alias("nearest_km"), F.col("_n.timestamp").alias("nearest_at"))
