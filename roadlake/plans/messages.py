"""Reports over the retained message log (``feed_messages``) and the registries.

Reports on raw envelopes decode nothing.  Reports on a feed decode its messages as the
feed's ingest does; "copies count once" reports first drop byte-identical re-sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import reports as R
from roadlake.operators.decode import TRACE, distinct_feed_rows, feed_rows
from roadlake.session import use_utc
from roadlake.sources.feeds import EMERGENCY, TRAFFIC, VEHICLE, WEATHER, Feed
from roadlake.sources.tables import messages, table


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return messages(spark, root)


def _feed(spark: SparkSession, root: str, feed: Feed, copies_once: bool) -> DataFrame:
    env = _log(spark, root)
    return distinct_feed_rows(env, feed, TRACE) if copies_once else feed_rows(env, feed, TRACE)


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic partition, with offset range, null keys and broker time span."""
    return R.delivery_summary(_log(spark, root))


DELIVERY_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min(timestamp) AS first_broker_time, max(timestamp) AS last_broker_time
FROM feed_messages GROUP BY topic, "partition"
"""


def hourly_feed_volume(spark: SparkSession, root: str) -> DataFrame:
    """Message volume and payload bytes per topic and broker hour."""
    return R.hourly_volume(_log(spark, root))


HOURLY_FEED_VOLUME_SQL = """
SELECT topic, date_trunc('hour', timestamp) AS hour, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes,
       CAST(coalesce(sum(octet_length(key)), 0) AS BIGINT) AS key_bytes,
       count(DISTINCT key) AS distinct_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM feed_messages GROUP BY 1, 2
"""


def dedupe_resent_messages(spark: SparkSession, root: str) -> DataFrame:
    """One message per group of byte-identical re-sends, with the number of copies."""
    return R.resent_groups(_log(spark, root))


DEDUPE_RESENT_MESSAGES_SQL = """
SELECT topic, min({'p': "partition", 'o': "offset"}).p AS "partition",
       min({'p': "partition", 'o': "offset"}).o AS "offset", key, value, count(*) AS copies
FROM feed_messages GROUP BY topic, key, value
"""


def feed_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: unparseable payloads, missing identity fields and repeated ids."""
    return R.validation_report(_log(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-level JSON keys seen per topic, marking those the feed schema does not know."""
    return R.schema_drift(_log(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Event-to-broker lag per topic and event hour, with late and early counts."""
    return R.late_arrivals(_log(spark, root))


def orphan_device_report(spark: SparkSession, root: str) -> DataFrame:
    """Device ids sending messages but missing from the device registry, per topic."""
    return R.orphan_devices(_log(spark, root), table(spark, root, "devices"))


def approx_distinct_devices_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting devices per topic and event hour."""
    return R.approx_devices_per_hour(_log(spark, root))


def approx_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile vehicle speed per device, bounded rank error."""
    return R.approx_speed_percentiles(_feed(spark, root, VEHICLE, copies_once=False))


def heavy_hitter_cameras(spark: SparkSession, root: str) -> DataFrame:
    """Cameras taking more than 1% of all snapshots, with their snapshot counts."""
    return R.heavy_hitters(_feed(spark, root, TRAFFIC, copies_once=False))


def sample_messages_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible stratified sample of about 100 messages per topic."""
    return R.sample_per_topic(_log(spark, root))


def tick_reassembly(spark: SparkSession, root: str) -> DataFrame:
    """The five decoded feeds joined back into one wide row per device and event time."""
    return R.tick_reassembly(_log(spark, root))


def speed_discrepancy(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle against GPS speed for records of the same tick, per device."""
    return R.speed_discrepancy(_log(spark, root))


def weather_hourly_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Each device's weather readings in hourly event-time windows."""
    return R.weather_hourly_by_device(_feed(spark, root, WEATHER, copies_once=True))


def weather_grid_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Air quality and temperature on a tenth-of-a-degree grid per hour."""
    return R.weather_grid_hourly(_feed(spark, root, WEATHER, copies_once=True))


def incident_counts_by_type_day(spark: SparkSession, root: str) -> DataFrame:
    """Incident messages, distinct incidents and active messages per type and day."""
    return R.incident_counts(_feed(spark, root, EMERGENCY, copies_once=True))


def latest_incident_status(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every incident from its latest message."""
    use_utc(spark)
    return R.latest_incident_status(R.copies_of_incidents(messages(spark, root)))


def incident_duration(spark: SparkSession, root: str) -> DataFrame:
    """How long each incident stayed active before first reported resolved."""
    return R.incident_duration(_feed(spark, root, EMERGENCY, copies_once=False))


def device_latest_position(spark: SparkSession, root: str) -> DataFrame:
    """Last known position and speed of every device."""
    return R.latest_positions(_feed(spark, root, VEHICLE, copies_once=False))


def camera_traffic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots and distinct passing devices per camera and hour, with the road."""
    return R.camera_traffic(_feed(spark, root, TRAFFIC, copies_once=True), table(spark, root, "cameras"))


def fleet_speed_by_fuel(spark: SparkSession, root: str) -> DataFrame:
    """Driving speed per registry fuel type."""
    return R.fleet_speed_by_fuel(_feed(spark, root, VEHICLE, copies_once=True), table(spark, root, "devices"))


def top_fastest_devices(spark: SparkSession, root: str) -> DataFrame:
    """The ten devices with the highest mean speed among those with ten readings."""
    return R.top_fastest(_feed(spark, root, VEHICLE, copies_once=True))


def device_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each device's vehicle messages cut into sessions after five idle minutes."""
    return R.activity_sessions(_feed(spark, root, VEHICLE, copies_once=True))


def normalize_weather_condition(spark: SparkSession, root: str) -> DataFrame:
    """Raw weather condition text mapped onto the four known conditions."""
    return R.conditions(_feed(spark, root, WEATHER, copies_once=False))


def unpack_location(spark: SparkSession, root: str) -> DataFrame:
    """Typed latitude and longitude out of vehicle messages' location text."""
    return R.unpacked_positions(_feed(spark, root, VEHICLE, copies_once=False))


def conform_device_registry(spark: SparkSession, root: str) -> DataFrame:
    """One canonical make spelling per registered device."""
    use_utc(spark)
    return R.canonical_makes(table(spark, root, "devices"))


CONFORM_DEVICE_REGISTRY_SQL = r"""
WITH d AS (SELECT deviceId, make AS raw_make,
                  regexp_replace(make, '^\s+|\s+$', '', 'g') AS t,
                  lower(regexp_replace(make, '^\s+|\s+$', '', 'g')) AS fam FROM devices),
c AS (SELECT fam, t, count(*) AS n FROM d WHERE t IS NOT NULL AND t <> '' GROUP BY fam, t),
b AS (SELECT fam, arg_min(t, {'n': -n, 't': t}) AS best FROM c GROUP BY fam)
SELECT d.deviceId, d.raw_make, CASE WHEN d.t IS NULL OR d.t = '' THEN NULL ELSE b.best END AS make
FROM d LEFT JOIN b ON d.fam = b.fam
"""


def registry_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose vehicle messages disagree with the registry on make, model, year or fuel."""
    return R.registry_mismatches(_feed(spark, root, VEHICLE, copies_once=True), table(spark, root, "devices"))


def tick_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per device: how many ticks arrived with all five feed records, and which feeds
    are missing from how many ticks."""
    return R.tick_completeness(_log(spark, root))


def vehicle_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle message enriched with its device's most recent weather reading."""
    return R.vehicle_weather_asof(_feed(spark, root, VEHICLE, copies_once=True),
                                  _feed(spark, root, WEATHER, copies_once=True))
