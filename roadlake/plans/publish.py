"""Producer jobs: readings (``ticks``) and the device registry -> feed records and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.codec import iso_timestamp, pack_location as pack, record_id
from roadlake.operators import publish as P
from roadlake.operators.decode import feed_rows
from roadlake.operators.journeys import distinct_readings
from roadlake.session import fresh_folder, use_utc
from roadlake.sources.feeds import INCIDENT_NAMESPACE, TOPICS, VEHICLE
from roadlake.sources.lake import LakeLayout
from roadlake.sources.tables import stream_table, table
from roadlake.sources.transport import MessageLog

# Record-id namespaces: the five topics, then emergency incidents.
ID_NAMESPACES = (*TOPICS, INCIDENT_NAMESPACE)


def _readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return distinct_readings(table(spark, root, "ticks"))


def _defaulted(spark: SparkSession, root: str) -> DataFrame:
    return P.apply_defaults(_readings(spark, root), table(spark, root, "devices"))


def apply_device_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's fixed vehicle attributes: reading, else registry, else constant."""
    return _defaulted(spark, root).select("deviceId", "seq", "vehicleType", "direction", "make", "model",
                                          "year", "fuelType", "cameraId")


APPLY_DEVICE_DEFAULTS_SQL = """
WITH r AS (SELECT DISTINCT ON (deviceId, seq) deviceId, seq, vehicleType, cameraId FROM ticks)
SELECT r.deviceId, r.seq,
       coalesce(r.vehicleType, d.vehicleType, 'private') AS vehicleType,
       coalesce(d.direction, 'East') AS direction,
       coalesce(d.make, 'Toyota') AS make,
       coalesce(d.model, 'Camry') AS model,
       CAST(coalesce(d.year, 2020) AS INTEGER) AS year,
       coalesce(d.fuelType, 'Hybrid') AS fuelType,
       coalesce(r.cameraId, d.homeCameraId, 'Traffic-Cam-123') AS cameraId
FROM r LEFT JOIN devices d ON r.deviceId = d.deviceId
"""


def pack_location(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's position as the ``[latitude, longitude]`` pair the feeds carry."""
    return _readings(spark, root).select("deviceId", "seq", pack("latitude", "longitude").alias("location"))


PACK_LOCATION_SQL = """
SELECT DISTINCT ON (deviceId, seq) deviceId, seq,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL ELSE [latitude, longitude] END AS location
FROM ticks
"""


def format_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's event time as zone-less ISO-8601 UTC text."""
    return _readings(spark, root).select("deviceId", "seq", iso_timestamp("timestamp").alias("event_time"))


FORMAT_EVENT_TIME_SQL = """
SELECT DISTINCT ON (deviceId, seq) deviceId, seq,
       CASE WHEN timestamp IS NULL THEN NULL
            WHEN epoch_us(timestamp) % 1000000 = 0
              THEN strftime(timezone('UTC', timestamp), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(timezone('UTC', timestamp), '%Y-%m-%dT%H:%M:%S.%f') END AS event_time
FROM ticks
"""


def record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic UUID-shaped ids of every record (and incident) of every reading."""
    r = _readings(spark, root).select("deviceId", "seq")
    names = F.explode(F.array(*[F.lit(n) for n in ID_NAMESPACES])).alias("name")
    return r.select("deviceId", "seq", names).withColumn(
        "id", record_id(F.col("name"), F.col("deviceId"), F.col("seq")))


RECORD_IDS_SQL = """
WITH r AS (SELECT DISTINCT deviceId, seq FROM ticks),
n AS (SELECT unnest(['vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data',
                     'incident']) AS name),
h AS (SELECT deviceId, seq, name, md5(name || ':' || deviceId || ':' || CAST(seq AS VARCHAR)) AS d FROM r, n)
SELECT deviceId, seq, name,
       substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-' || substr(d, 13, 4) || '-' || substr(d, 17, 4)
         || '-' || substr(d, 21, 12) AS id
FROM h
"""


def multiplex_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Five typed feed records per reading, stacked in one relation (one scan)."""
    return P.multiplex(_defaulted(spark, root))


def encode_records_json(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's weather record as UTF-8 JSON bytes, as the producer sends it."""
    from roadlake.sources.feeds import WEATHER

    records = P.feed_record(_readings(spark, root), WEATHER)
    return records.select("deviceId", "seq", F.encode(P.record_json(WEATHER), "UTF-8").alias("value"))


def keyed_envelopes(spark: SparkSession, root: str, topic: str = "trip_plans") -> DataFrame:
    """Every trip addressed to a topic as a keyed JSON message, keyed by trip id."""
    use_utc(spark)
    return P.keyed(table(spark, root, "trips"), topic, "trip_id")


def publish_ticks(spark: SparkSession, root: str, log: MessageLog | None = None,
                  topics: dict[str, str] | None = None) -> DataFrame:
    """The producer job: five keyed JSON messages per reading, published to the five
    topics (envelope folders per topic when no broker is given); returns the
    published messages read back as ``topic, key, value``."""
    log = log or MessageLog.files(fresh_folder(spark, "published"))
    log.publish(P.envelopes(_defaulted(spark, root), topics))
    if log.kind != "files":
        return P.envelopes(_defaulted(spark, root), topics)
    return spark.read.parquet(log.location).select("topic", "key", "value")


def publish_ticks_stream(spark: SparkSession, root: str, log: MessageLog | None = None,
                         topics: dict[str, str] | None = None) -> DataFrame:
    """The producer run continuously: readings read as a stream, five messages each.

    Readings are not de-duplicated on the stream: a reading stored twice is sent
    twice, with identical key and value, so consumers can recognise the repeat.
    """
    from roadlake.streaming.ingest import AVAILABLE_NOW, drain

    use_utc(spark)
    work = fresh_folder(spark, "publish-stream")
    log = log or MessageLog.files(f"{work}/messages")
    ticks = table(spark, root, "ticks")
    stream = stream_table(spark, root, "ticks")
    defaulted = P.apply_defaults(stream, table(spark, root, "devices"))
    query = log.publish_stream(P.envelopes(defaulted, topics), f"{work}/checkpoint", trigger=AVAILABLE_NOW)
    drain([query])
    if log.kind != "files":
        return P.envelopes(P.apply_defaults(ticks, table(spark, root, "devices")), topics)
    return spark.read.parquet(log.location).select("topic", "key", "value")


def produce_and_ingest_live(spark: SparkSession, root: str, prefix: str = "fleet_") -> DataFrame:
    """Producer and ingests run side by side on topics of their own, until all readings are stored;
    returns what was published and stored of each device."""
    from roadlake.streaming.live import account, catch_up, start_live

    use_utc(spark)
    lake = LakeLayout(fresh_folder(spark, "live"))
    log, topics = MessageLog.files(f"{lake.root}/messages"), {t: prefix + t for t in TOPICS}
    catch_up(start_live(stream_table(spark, root, "ticks"), table(spark, root, "devices"), log, lake, topics,
                        {"processingTime": "1 second"}))
    return account(spark, log, lake, topics)


def publish_ingest_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Publish readings as messages and decode the vehicle messages with the vehicle
    ingest, proving that encoding and decoding agree."""
    msgs = P.envelopes(_defaulted(spark, root), carry=("seq",)).where(F.col("topic") == VEHICLE.topic)
    msgs = msgs.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long")).withColumn(
        "timestamp", F.current_timestamp())
    decoded = feed_rows(msgs, VEHICLE, trace=("seq",))
    return decoded.select("deviceId", "seq", "id", "timestamp", "location", "speed", "direction", "make",
                          "model", "year", "fuelType")
