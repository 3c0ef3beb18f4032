"""Jobs on the road network: nearest cameras, convoys and camera importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.geo import usable
from roadlake.operators import graphs as G
from roadlake.operators.decode import TRACE, distinct_feed_rows, feed_rows
from roadlake.operators.journeys import distinct_readings
from roadlake.operators.spatial import nearest
from roadlake.operators.vicinity import vehicles_near_incidents
from roadlake.session import use_utc
from roadlake.sources.feeds import EMERGENCY, TRAFFIC, VEHICLE
from roadlake.sources.tables import messages, table


def _sightings(spark: SparkSession, root: str, copies_once: bool) -> DataFrame:
    use_utc(spark)
    env = messages(spark, root)
    rows = distinct_feed_rows(env, TRAFFIC, TRACE) if copies_once else feed_rows(env, TRAFFIC, TRACE)
    return rows.where(F.col("deviceId").isNotNull() & F.col("cameraId").isNotNull()
                      & F.col("timestamp").isNotNull())


def incident_nearby_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """The other vehicles that passed within 1 km of each incident in its first half hour, to warn
    them or to find witnesses."""
    use_utc(spark)
    env = messages(spark, root)
    return vehicles_near_incidents(feed_rows(env, EMERGENCY), distinct_feed_rows(env, VEHICLE), km=1.0, minutes=30)


def nearest_camera(spark: SparkSession, root: str) -> DataFrame:
    """The closest traffic camera to every positioned reading, with its distance."""
    use_utc(spark)
    readings = distinct_readings(table(spark, root, "ticks")).where(usable("latitude", "longitude"))
    return nearest(readings, table(spark, root, "cameras"), ["deviceId", "seq"])


NEAREST_CAMERA_SQL = """
WITH r AS (SELECT DISTINCT ON (deviceId, seq) deviceId, seq, latitude, longitude FROM ticks
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
d AS (SELECT r.deviceId, r.seq, c.cameraId,
             2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(c.latitude) - radians(r.latitude)) / 2), 2)
               + cos(radians(r.latitude)) * cos(radians(c.latitude))
                 * pow(sin((radians(c.longitude) - radians(r.longitude)) / 2), 2)))) AS distance_km
      FROM r, cameras c)
SELECT deviceId, seq, arg_min(cameraId, {'d': distance_km, 'c': cameraId}) AS cameraId,
       min(distance_km) AS distance_km
FROM d GROUP BY deviceId, seq
"""


def convoy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Devices grouped into convoys: linked when passing the same camera within a
    minute, closed transitively; group_id is the smallest device id in the group."""
    return G.convoys(_sightings(spark, root, copies_once=False))


def camera_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of cameras in the graph of device movements from camera to camera."""
    edges = G.transitions(_sightings(spark, root, copies_once=True))
    return G.pagerank(edges).select(F.col("node").alias("cameraId"), "rank")
