"""The producer side: wide readings -> five typed feed records -> keyed JSON messages.

A reading (one ``ticks`` row) carries every feed's measurements.  It becomes five
records that share device and time, each addressed to its feed's topic, keyed by a
deterministic record id so re-sends are recognisable.  One scan of the readings feeds
all five topics: the records are built side by side and unfolded with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.codec import encode_json, json_object, key_bytes, pack_location, record_id
from roadlake.sources.feeds import (DEVICE_CONSTANTS, FEEDS, GPS, INCIDENT_NAMESPACE, TRAFFIC, VEHICLE, WEATHER,
                                    Feed)

# Attributes a reading may lack, with where they come from: (reading column or None,
# registry column).  The constant in DEVICE_CONSTANTS is the last resort.
DEFAULTED = {
    "vehicleType": ("vehicleType", "vehicleType"),
    "direction": (None, "direction"),
    "make": (None, "make"),
    "model": (None, "model"),
    "year": (None, "year"),
    "fuelType": (None, "fuelType"),
    "cameraId": ("cameraId", "homeCameraId"),
}

# Wide record layout shared by every feed when records are stacked in one relation.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("topic", T.StringType()), ("id", T.StringType()), ("deviceId", T.StringType()),
    ("seq", T.LongType()), ("timestamp", T.TimestampType()), ("location", T.ArrayType(T.DoubleType())),
    ("speed", T.DoubleType()), ("direction", T.StringType()), ("make", T.StringType()),
    ("model", T.StringType()), ("year", T.IntegerType()), ("fuelType", T.StringType()),
    ("vehicleType", T.StringType()), ("cameraId", T.StringType()), ("snapshot", T.StringType()),
    ("temperature", T.DoubleType()), ("weatherCondition", T.StringType()),
    ("precipitation", T.DoubleType()), ("windSpeed", T.DoubleType()), ("humidity", T.IntegerType()),
    ("airQualityIndex", T.DoubleType()), ("incidentId", T.StringType()), ("type", T.StringType()),
    ("status", T.StringType()), ("description", T.StringType()),
]
_TYPES = dict(RECORD_FIELDS)


def apply_defaults(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the fixed vehicle attributes: the reading's own value, else the device
    registry's, else the producer constant.  Values are taken as stored.

    The registry is joined on ``deviceId`` (left join: unregistered devices use the
    constants).  Adaptive execution broadcasts the registry when it is small and
    splits a hot device's partition otherwise.
    """
    reg_cols = sorted({r for _, r in DEFAULTED.values()})
    reg = devices.select("deviceId", *[F.col(c).alias(f"_reg_{c}") for c in reg_cols])
    own = {c: F.col(c) for c, (r, _) in DEFAULTED.items() if r is not None and r in readings.columns}
    joined = readings.drop(*[c for c in DEFAULTED if c not in own]).join(reg, "deviceId", "left")
    for name, (_, reg_col) in DEFAULTED.items():
        const = F.lit(DEVICE_CONSTANTS[name]).cast(_TYPES[name])
        choices = ([own[name]] if name in own else []) + [F.col(f"_reg_{reg_col}"), const]
        joined = joined.withColumn(name, F.coalesce(*choices))
    return joined.drop(*[f"_reg_{c}" for c in reg_cols])


def _record(feed_topic: str, fields: dict[str, Column]) -> Column:
    """One stacked record: every RECORD_FIELDS column, null where the feed lacks it."""
    return F.struct(*[(fields[n] if n in fields else F.lit(None)).cast(t).alias(n)
                      for n, t in RECORD_FIELDS])


def feed_fields(feed: Feed, topic: str | None = None) -> dict[str, Column]:
    """Where each of ``feed``'s fields comes from in a defaulted reading."""
    topic = topic or feed.topic
    loc = pack_location("latitude", "longitude")
    common = {"topic": F.lit(topic), "id": record_id(feed.topic, F.col("deviceId"), F.col("seq")),
              "deviceId": F.col("deviceId"), "seq": F.col("seq"), "timestamp": F.col("timestamp")}
    if feed is VEHICLE:
        own = {"location": loc, "speed": F.col("vehicleSpeed"), "direction": F.col("direction"),
               "make": F.col("make"), "model": F.col("model"), "year": F.col("year"),
               "fuelType": F.col("fuelType")}
    elif feed is GPS:
        own = {"speed": F.col("gpsSpeed"), "direction": F.col("direction"),
               "vehicleType": F.col("vehicleType")}
    elif feed is TRAFFIC:
        own = {"cameraId": F.col("cameraId"), "location": loc, "snapshot": F.col("snapshot")}
    elif feed is WEATHER:
        own = {"location": loc, **{c: F.col(c) for c in ("temperature", "weatherCondition", "precipitation",
                                                        "windSpeed", "humidity", "airQualityIndex")}}
    else:
        own = {"location": loc, "incidentId": record_id(INCIDENT_NAMESPACE, F.col("deviceId"), F.col("seq")),
               "type": F.col("type"), "status": F.col("status"), "description": F.col("description")}
    return {**common, **own}


def feed_record(readings: DataFrame, feed: Feed, carry: tuple[str, ...] = ()) -> DataFrame:
    """One feed's records from readings: ``topic``, the feed's fields (typed as in the
    stacked layout) and ``seq``.  Needs only the reading columns that feed uses."""
    fields = feed_fields(feed)
    names = ["topic", *feed.columns, *([] if "seq" in feed.columns else ["seq"])]
    return readings.select(*carry, *[fields[n].cast(_TYPES[n]).alias(n) for n in names])


def multiplex(defaulted: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """Five records per reading, stacked in the wide record layout (one scan)."""
    topics = topics or {}
    records = [_record(f.topic, feed_fields(f, topics.get(f.topic))) for f in FEEDS]
    return defaulted.select(F.inline(F.array(*records)))


def record_json(feed: Feed) -> Column:
    """JSON text of a stacked record, with ``feed``'s fields in schema order.

    Location is the ``[lat, lon]`` array, the timestamp zone-less ISO text.
    """
    fields = []
    for f in feed.schema.fields:
        dtype = _TYPES[f.name] if f.name != "timestamp" else T.TimestampType()
        fields.append((f.name, F.col(f.name), dtype))
    return json_object(fields)


def envelopes(defaulted: DataFrame, topics: dict[str, str] | None = None,
              carry: tuple[str, ...] = ()) -> DataFrame:
    """``topic, key, value`` messages: five per reading, keyed by record id.

    ``topics`` maps a feed's default topic to the topic to publish to.  ``carry``
    keeps record columns (e.g. ``deviceId``, ``seq``) next to each message for
    tracing; they are not published.
    """
    topics = topics or {}
    stacked = defaulted.select(F.inline(F.array(*[_record(f.topic, feed_fields(f)) for f in FEEDS])))
    value = F.lit(None).cast("string")
    for f in FEEDS:
        value = F.when(F.col("topic") == f.topic, record_json(f)).otherwise(value)
    topic = F.col("topic")
    for default, chosen in topics.items():
        topic = F.when(F.col("topic") == default, F.lit(chosen)).otherwise(topic)
    return stacked.select(*carry, topic.alias("topic"), key_bytes("id").alias("key"),
                          encode_json(value).alias("value"))


def keyed(df: DataFrame, topic: str, key: str) -> DataFrame:
    """Address every row of ``df`` to ``topic`` as a keyed JSON message of all its
    columns in order (nulls written as null, times as zone-less ISO text)."""
    from roadlake.functions.codec import json_of

    return df.select(F.lit(topic).alias("topic"), key_bytes(key).alias("key"),
                     encode_json(json_of(df)).alias("value"))
