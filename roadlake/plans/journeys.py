"""Journey jobs over the ``ticks`` table (wide readings) and ``trips`` (planned routes).

Each job removes readings stored twice first (one row per ``(deviceId, seq)``).  Next
to each job is a DuckDB query over the same tables that states its result
independently, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from roadlake.functions.geo import has_arrived
from roadlake.operators import journeys as J
from roadlake.session import use_utc
from roadlake.sources.tables import table

# Shared SQL fragment: the arrival test on stored coordinates, never null.
_ARRIVED_SQL = ("coalesce(latitude <= 40.7128 AND longitude <= 74.0060 "
                "AND NOT isnan(latitude) AND NOT isnan(longitude), false)")


def _readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return J.distinct_readings(table(spark, root, "ticks"))


def dedupe_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Readings stored twice removed: one row per (deviceId, seq), columns unchanged."""
    ticks = table(spark, root, "ticks")
    use_utc(spark)
    return J.distinct_readings(ticks).select(*ticks.columns)


DEDUPE_TICKS_SQL = "SELECT DISTINCT ON (deviceId, seq) * FROM ticks"


def arrival_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each reading's stored position lies in the destination quadrant."""
    return J.arrival_flags(_readings(spark, root))


ARRIVAL_FLAGS_SQL = f"SELECT DISTINCT ON (deviceId, seq) deviceId, seq, {_ARRIVED_SQL} AS arrived FROM ticks"


def running_clock(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's event clock: journey start plus all reporting gaps so far."""
    return J.running_clock(_readings(spark, root).select("deviceId", "seq", "gap_s")).select(
        "deviceId", "seq", "clock")


RUNNING_CLOCK_SQL = """
WITH r AS (SELECT DISTINCT ON (deviceId, seq) deviceId, seq, gap_s FROM ticks)
SELECT deviceId, seq,
       TIMESTAMPTZ '2025-03-03 00:00:00+00'
         + to_seconds(CAST(sum(gap_s) OVER (PARTITION BY deviceId ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)) AS clock
FROM r
"""


def running_position(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's dead-reckoned position: origin plus all displacements so far."""
    return J.running_position(_readings(spark, root).select("deviceId", "seq", "d_lat_e6", "d_lon_e6")).select(
        "deviceId", "seq", "latitude", "longitude")


RUNNING_POSITION_SQL = """
WITH r AS (SELECT DISTINCT ON (deviceId, seq) deviceId, seq, d_lat_e6, d_lon_e6 FROM ticks)
SELECT deviceId, seq,
       (40793400 + sum(d_lat_e6) OVER w) / 1000000 AS latitude,
       (77860000 + sum(d_lon_e6) OVER w) / 1000000 AS longitude
FROM r
WINDOW w AS (PARTITION BY deviceId ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def until_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Each device's readings strictly before its first arrival (stored positions)."""
    r = _readings(spark, root)
    flagged = r.select("deviceId", "seq", "timestamp", "latitude", "longitude").withColumn(
        "arrived", has_arrived("latitude", "longitude"))
    return J.until_arrival(flagged).select("deviceId", "seq", "timestamp")


UNTIL_ARRIVAL_SQL = f"""
WITH f AS (SELECT DISTINCT ON (deviceId, seq) deviceId, seq, timestamp, {_ARRIVED_SQL} AS arrived FROM ticks),
a AS (SELECT deviceId, min(seq) AS arrival_seq FROM f WHERE arrived GROUP BY deviceId)
SELECT f.deviceId, f.seq, f.timestamp FROM f LEFT JOIN a USING (deviceId)
WHERE a.arrival_seq IS NULL OR f.seq < a.arrival_seq
"""


def reconstruct_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Clock and dead-reckoned position per reading, cut before the reconstructed
    position first arrives."""
    return J.reconstruct_journeys(_readings(spark, root))


RECONSTRUCT_JOURNEYS_SQL = """
WITH r AS (SELECT DISTINCT ON (deviceId, seq) deviceId, seq, gap_s, d_lat_e6, d_lon_e6 FROM ticks),
p AS (
  SELECT deviceId, seq,
         TIMESTAMPTZ '2025-03-03 00:00:00+00' + to_seconds(CAST(sum(gap_s) OVER w AS BIGINT)) AS clock,
         (40793400 + sum(d_lat_e6) OVER w) / 1000000 AS latitude,
         (77860000 + sum(d_lon_e6) OVER w) / 1000000 AS longitude
  FROM r WINDOW w AS (PARTITION BY deviceId ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT deviceId, min(seq) AS arrival_seq FROM p
      WHERE latitude <= 40.7128 AND longitude <= 74.0060 GROUP BY deviceId)
SELECT p.deviceId, p.seq, p.clock, p.latitude, p.longitude FROM p LEFT JOIN a USING (deviceId)
WHERE a.arrival_seq IS NULL OR p.seq < a.arrival_seq
"""


def journey_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device: readings, seq and time span, whether and when it first arrived."""
    return J.journey_summary(_readings(spark, root))


JOURNEY_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (deviceId, seq) deviceId, seq, timestamp, {_ARRIVED_SQL} AS arrived FROM ticks),
s AS (SELECT deviceId, count(*) AS readings, min(seq) AS first_seq, max(seq) AS last_seq,
             min(timestamp) AS first_time, max(timestamp) AS last_time,
             min(seq) FILTER (WHERE arrived) AS arrival_seq
      FROM r GROUP BY deviceId)
SELECT s.deviceId, s.readings, s.first_seq, s.last_seq, s.first_time, s.last_time,
       s.arrival_seq IS NOT NULL AS arrived, s.arrival_seq,
       (SELECT count(*) FROM r WHERE r.deviceId = s.deviceId
          AND (s.arrival_seq IS NULL OR r.seq < s.arrival_seq)) AS readings_before_arrival
FROM s
"""


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive readings whose clock jumps forward over ten minutes or runs backwards."""
    return J.reporting_gaps(_readings(spark, root))


REPORTING_GAPS_SQL = """
WITH r AS (SELECT DISTINCT ON (deviceId, seq) deviceId, seq, timestamp FROM ticks WHERE timestamp IS NOT NULL),
p AS (SELECT deviceId, seq, timestamp, lag(seq) OVER w AS prev_seq, lag(timestamp) OVER w AS prev_time
      FROM r WINDOW w AS (PARTITION BY deviceId ORDER BY seq)),
g AS (SELECT *, CAST(trunc((epoch_us(timestamp) - epoch_us(prev_time)) / 1000000) AS BIGINT) AS gap_seconds
      FROM p WHERE prev_seq IS NOT NULL)
SELECT deviceId, seq, timestamp, prev_seq, prev_time, gap_seconds FROM g
WHERE gap_seconds > 600 OR gap_seconds < 0
"""


def device_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle km each device travels per UTC day between consecutive positions."""
    return J.daily_distance(_readings(spark, root))


DEVICE_DAILY_DISTANCE_SQL = """
WITH r AS (SELECT DISTINCT ON (deviceId, seq) deviceId, seq, timestamp, latitude, longitude FROM ticks
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude)
             AND NOT isnan(longitude) AND timestamp IS NOT NULL),
p AS (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
      FROM r WINDOW w AS (PARTITION BY deviceId ORDER BY seq))
SELECT deviceId, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS legs,
       sum(2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(latitude) - radians(plat)) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude))
             * pow(sin((radians(longitude) - radians(plon)) / 2), 2))))) AS km
FROM p WHERE plat IS NOT NULL GROUP BY 1, 2
"""


def interpolate_routes(spark: SparkSession, root: str) -> DataFrame:
    """Each planned trip split into 100 equal steps between origin and destination."""
    use_utc(spark)
    return J.interpolate_routes(table(spark, root, "trips"))


INTERPOLATE_ROUTES_SQL = """
SELECT trip_id, CAST(k AS INTEGER) AS step,
       origin_lat + k * ((dest_lat - origin_lat) / 100) AS latitude,
       origin_lon + k * ((dest_lon - origin_lon) / 100) AS longitude
FROM trips, range(1, 101) AS t(k)
WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL
"""


def trip_progress(spark: SparkSession, root: str) -> DataFrame:
    """Each positioned reading matched to its device's current planned trip, with the
    fraction of the route covered, distance off the route and distance still to go."""
    return J.trip_progress(_readings(spark, root), table(spark, root, "trips"))


TRIP_PROGRESS_SQL = """
WITH r AS (SELECT DISTINCT ON (deviceId, seq) deviceId, seq, timestamp, latitude, longitude FROM ticks
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
             AND timestamp IS NOT NULL),
t AS (SELECT * FROM trips WHERE departure IS NOT NULL),
j AS (SELECT r.*, t.trip_id, t.origin_lat, t.origin_lon, t.dest_lat, t.dest_lon,
             t.dest_lat - t.origin_lat AS dx, t.dest_lon - t.origin_lon AS dy
      FROM r ASOF LEFT JOIN t ON r.deviceId = t.deviceId AND r.timestamp >= t.departure),
f AS (SELECT *, CASE WHEN dx * dx + dy * dy > 0 THEN
                  least(1.0, greatest(0.0, ((latitude - origin_lat) * dx + (longitude - origin_lon) * dy)
                                            / (dx * dx + dy * dy))) END AS progress FROM j)
SELECT deviceId, seq, timestamp, trip_id, progress,
       2 * 6371.0 * asin(least(1.0, sqrt(
         pow(sin((radians(origin_lat + progress * dx) - radians(latitude)) / 2), 2)
         + cos(radians(latitude)) * cos(radians(origin_lat + progress * dx))
           * pow(sin((radians(origin_lon + progress * dy) - radians(longitude)) / 2), 2)))) AS off_route_km,
       2 * 6371.0 * asin(least(1.0, sqrt(
         pow(sin((radians(dest_lat) - radians(latitude)) / 2), 2)
         + cos(radians(latitude)) * cos(radians(dest_lat))
           * pow(sin((radians(dest_lon) - radians(longitude)) / 2), 2)))) AS remaining_km
FROM f
"""
