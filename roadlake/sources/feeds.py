"""The feed registry: one entry per telemetry feed, shared by producers and ingests.

Each feed has a topic and a fixed, hand-written schema that is applied on read.  Every
field is nullable; keys in the JSON payload must match the field names' case exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


@dataclass(frozen=True)
class Feed:
    name: str
    topic: str
    ddl: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# The five feed schemas, column order as stored in the feed tables.
VEHICLE = Feed("vehicle", "vehicle_data",
               "id STRING, deviceId STRING, timestamp TIMESTAMP, location STRING, speed DOUBLE, "
               "direction STRING, make STRING, model STRING, year INT, fuelType STRING")
GPS = Feed("gps", "gps_data",
           "id STRING, deviceId STRING, timestamp TIMESTAMP, speed DOUBLE, direction STRING, "
           "vehicleType STRING")
TRAFFIC = Feed("traffic", "traffic_data",
               "id STRING, deviceId STRING, cameraId STRING, location STRING, timestamp TIMESTAMP, "
               "snapshot STRING")
WEATHER = Feed("weather", "weather_data",
               "id STRING, deviceId STRING, location STRING, timestamp TIMESTAMP, "
               "temperature DOUBLE, weatherCondition STRING, precipitation DOUBLE, "
               "windSpeed DOUBLE, humidity INT, airQualityIndex DOUBLE")
EMERGENCY = Feed("emergency", "emergency_data",
                 "id STRING, deviceId STRING, incidentId STRING, type STRING, timestamp TIMESTAMP, "
                 "location STRING, status STRING, description STRING")

FEEDS: tuple[Feed, ...] = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
TOPICS: tuple[str, ...] = tuple(f.topic for f in FEEDS)
BY_TOPIC: dict[str, Feed] = {f.topic: f for f in FEEDS}
BY_NAME: dict[str, Feed] = {f.name: f for f in FEEDS}

# Record-id namespace of emergency incident ids (the other namespaces are the topics).
INCIDENT_NAMESPACE = "incident"

# Fixed vehicle attributes a producer falls back on when neither the reading nor the
# device registry has a value.
DEVICE_CONSTANTS = {
    "vehicleType": "private",
    "direction": "East",
    "make": "Toyota",
    "model": "Camry",
    "year": 2020,
    "fuelType": "Hybrid",
    "cameraId": "Traffic-Cam-123",
}

# Journey geometry: every journey starts at ORIGIN and ends when a position enters the
# quadrant at or below DESTINATION on both axes.  Western longitudes are positive.
ORIGIN = (40.7934, 77.8600)
DESTINATION = (40.7128, 74.0060)

# Kafka's envelope columns, as a Kafka source delivers them.
ENVELOPE = StructType([
    StructField("key", BinaryType()), StructField("value", BinaryType()),
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType())])


def feed(name_or_topic: str) -> Feed:
    """Look a feed up by short name (``vehicle``) or topic (``vehicle_data``)."""
    if name_or_topic in BY_TOPIC:
        return BY_TOPIC[name_or_topic]
    return BY_NAME[name_or_topic]
