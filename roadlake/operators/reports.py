"""Reports over the message log: delivery, volume, validity, lateness, feeds and incidents.

Every report is an aggregate or a join of aggregates.  Aggregates combine map-side
before their shuffle, so a hot device, camera or incident costs one partial row per
task, never one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.codec import json_object_map, payload_text, unpack_location
from roadlake.functions.geo import grid_cell
from roadlake.functions.text import fold, normalize_condition, strip_space
from roadlake.operators.decode import decode_all, distinct_all, feed_rows
from roadlake.operators.ordered import running_sums, sessions
from roadlake.sources.feeds import EMERGENCY, FEEDS, GPS, TRAFFIC, VEHICLE, WEATHER


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts`` (epoch-aligned tumbling window)."""
    return F.window(ts, "1 hour").start


def valid_speed(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def single_object(value: Column | str) -> Column:
    """The payload as a key map when it is valid UTF-8 holding exactly one JSON object."""
    value = F.col(value) if isinstance(value, str) else value
    text = payload_text(value)
    return F.when(value.isNotNull() & F.is_valid_utf8(text), json_object_map(text))


# -- envelope-level reports (nothing decoded) ----------------------------------------

def delivery_summary(envelopes: DataFrame) -> DataFrame:
    """Messages per topic partition with offset range, null keys and broker time span."""
    return envelopes.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("timestamp").alias("first_broker_time"), F.max("timestamp").alias("last_broker_time"))


def hourly_volume(envelopes: DataFrame) -> DataFrame:
    """Messages, payload and key bytes, distinct keys and null values per topic and broker hour."""
    return envelopes.groupBy("topic", hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sum(F.octet_length("key")), F.lit(0)).cast("bigint").alias("key_bytes"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"))


def resent_groups(envelopes: DataFrame) -> DataFrame:
    """One row per group of byte-identical (topic, key, value) messages: the copy at
    the smallest (partition, offset) and the number of copies."""
    first = F.min(F.struct("partition", "offset")).alias("_first")
    grouped = envelopes.groupBy("topic", "key", "value").agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select("topic", F.col("_first.partition").alias("partition"),
                          F.col("_first.offset").alias("offset"), "key", "value", "copies")


def validation_report(envelopes: DataFrame) -> DataFrame:
    """Per topic: messages, unparseable payloads, missing identity fields, repeated ids."""
    decoded = decode_all(envelopes, ("id", "deviceId", "timestamp"), trace=("topic", "value"))
    bad = single_object("value").isNull()
    per_topic = decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(bad).alias("unparseable"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("deviceId").isNull()).alias("null_device"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count("id").alias("_with_id"), F.count_distinct("id").alias("distinct_ids"))
    return per_topic.select("topic", "messages", "unparseable", "null_id", "null_device", "null_timestamp",
                            "distinct_ids", (F.col("_with_id") - F.col("distinct_ids")).alias("repeated_ids"))


def schema_drift(envelopes: DataFrame) -> DataFrame:
    """Top-level keys seen per topic (exact spelling), messages carrying each, and
    whether the topic's feed schema knows the key.  One scan serves all topics."""
    env = envelopes.where(F.col("topic").isin([f.topic for f in FEEDS]))
    keys = env.select("topic", F.explode(F.array_distinct(F.map_keys(single_object("value")))).alias("field"))
    known = F.lit(False)
    for feed in FEEDS:
        known = F.when(F.col("topic") == feed.topic, F.col("field").isin(feed.columns)).otherwise(known)
    return keys.groupBy("topic", "field").agg(F.count(F.lit(1)).alias("messages"), F.first(known).alias("known"))


# -- decoded-feed reports -------------------------------------------------------------

def late_arrivals(envelopes: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Broker-minus-event lag per topic and event hour: messages, late, early, max, mean."""
    d = decode_all(envelopes, ("timestamp",)).where(F.col("timestamp").isNotNull())
    lag = (F.unix_micros("broker_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    d = d.select("topic", hour_start("timestamp").alias("event_hour"), lag.alias("lag"))
    return d.groupBy("topic", "event_hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("lag") > threshold_seconds).alias("late"),
        F.count_if(F.col("lag") < 0).alias("early"), F.max("lag").alias("max_lag_s"),
        F.avg("lag").alias("avg_lag_s"))


def orphan_devices(envelopes: DataFrame, devices: DataFrame) -> DataFrame:
    """Device ids sending messages on a topic but missing from the registry."""
    d = decode_all(envelopes, ("deviceId",)).where(F.col("deviceId").isNotNull())
    counts = d.groupBy("topic", "deviceId").agg(F.count(F.lit(1)).alias("messages"))
    return counts.join(devices.select("deviceId"), "deviceId", "left_anti").select("topic", "deviceId", "messages")


def approx_devices_per_hour(envelopes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic and event hour: exact messages and a HyperLogLog++ distinct-device estimate."""
    d = decode_all(envelopes, ("deviceId", "timestamp")).where(
        F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    return d.groupBy("topic", hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("deviceId", rsd).cast("double").alias("devices_estimate"))


def approx_speed_percentiles(vehicle: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device: readings and the median, 90th and 99th percentile speed.

    ``percentile_approx`` keeps a mergeable quantile summary of bounded size per device
    (rank error at most n / accuracy), combined map-side; with up to ``accuracy`` / 100
    readings the answer is the exact value at rank ceil(q * n).
    """
    ok = vehicle.where(F.col("deviceId").isNotNull() & valid_speed("speed"))
    pct = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("deviceId").agg(F.count(F.lit(1)).alias("readings"), pct.alias("_p")).select(
        "deviceId", "readings", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"))


def heavy_hitters(traffic: DataFrame, share: float = 0.01) -> DataFrame:
    """Cameras taking more than ``share`` of all snapshots, from a bounded-memory
    frequent-items summary (at most 2 / share counters per task); each count estimate
    is at least the exact count and at most ``share / 2`` of all snapshots above it."""
    from roadlake.operators.sketches import heavy_hitters as frequent

    snaps = traffic.where(F.col("cameraId").isNotNull()).select("cameraId")
    return frequent(snaps, "cameraId", share).select(F.col("item").alias("cameraId"), "count_estimate")


def sample_per_topic(envelopes: DataFrame, per_topic: int = 100, seed: int = 42) -> DataFrame:
    """A reproducible stratified sample: about ``per_topic`` messages from each topic.

    Each message is kept when a seeded hash of its (topic, partition, offset) falls
    under its topic's rate, so the same log and seed always give the same sample,
    however the data is partitioned.
    """
    counts = envelopes.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    rate = F.least(F.lit(1.0), F.lit(float(per_topic)) / F.col("_n"))
    u = (F.pmod(F.xxhash64("topic", "partition", "offset", F.lit(seed)), F.lit(1 << 30))
         / F.lit(float(1 << 30)))
    # One row per topic: a bounded broadcast side.
    return (envelopes.join(F.broadcast(counts), "topic").where(u < rate)
            .select("topic", "partition", "offset", "key", "value", "timestamp"))


def tick_reassembly(envelopes: DataFrame) -> DataFrame:
    """One wide row per (deviceId, event time) from the five decoded feeds.

    One scan and one parse serve all feeds; the records are grouped once (one
    shuffle) instead of four full outer joins.  Per feed the record with the smallest
    id (null ids last) is used.
    """
    fields = {VEHICLE: [("speed", "vehicle_speed")], GPS: [("speed", "gps_speed")],
              TRAFFIC: [("cameraId", "camera_id")],
              WEATHER: [("temperature", "temperature"), ("weatherCondition", "weather_condition")],
              EMERGENCY: [("type", "incident_type"), ("status", "incident_status")]}
    rows = distinct_all(envelopes, ("id", "deviceId", "timestamp", "speed", "cameraId", "temperature",
                                    "weatherCondition", "type", "status"))
    rows = rows.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    aggs = []
    for feed, cols in fields.items():
        rec = F.struct(F.col("id").isNull().alias("_null_id"), F.col("id").alias("_id"),
                       *[F.col(src).alias(out) for src, out in cols])
        aggs.append(F.min(F.when(F.col("topic") == feed.topic, rec)).alias(f"_{feed.name}"))
    g = rows.groupBy("deviceId", "timestamp").agg(*aggs)
    out = [F.col("deviceId"), F.col("timestamp")]
    for feed, cols in fields.items():
        out += [F.col(f"_{feed.name}.{o}").alias(o) for _, o in cols]
    present = sum((F.col(f"_{feed.name}").isNotNull().cast("int") for feed in fields), F.lit(0))
    return g.select(*out, present.alias("feeds"))


def speed_discrepancy(envelopes: DataFrame, width: float = 1.0) -> DataFrame:
    """Per device: vehicle/gps record pairs of the same tick, mean and max |gps - vehicle|.

    A pair is any vehicle record and gps record with the same device and event time.
    Pairs are never materialised: within a (device, time) group the sum of |g - v| over
    all pairs comes from prefix sums of vehicle speeds in speed order and the group's
    totals, and the largest difference from its extremes, all in one aggregate.  Prefix
    sums use the blocked running sum, so one huge group is still spread over many tasks.
    """
    both = distinct_all(envelopes.where(F.col("topic").isin(VEHICLE.topic, GPS.topic)),
                        ("deviceId", "timestamp", "speed"))
    both = both.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & valid_speed("speed")).select(
        "deviceId", "timestamp", "speed", (F.col("topic") == VEHICLE.topic).alias("is_v"))
    keys = ["deviceId", "timestamp"]
    ordered = running_sums(both, keys, "speed", {
        "_cv": F.col("is_v").cast("long"), "_sv": F.when(F.col("is_v"), F.col("speed")).otherwise(0.0)},
        width=width)
    v, g = F.when(F.col("is_v"), F.col("speed")), F.when(~F.col("is_v"), F.col("speed"))
    groups = ordered.groupBy(*keys).agg(
        F.count(v).alias("_nv"), F.count(g).alias("_ng"), F.sum(v).alias("_sumv"), F.sum(g).alias("_sumg"),
        F.min(v).alias("_minv"), F.max(v).alias("_maxv"), F.min(g).alias("_ming"), F.max(g).alias("_maxg"),
        F.sum(g * F.col("_cv") - F.when(~F.col("is_v"), F.col("_sv"))).alias("_above")).where(
        (F.col("_nv") > 0) & (F.col("_ng") > 0))
    # v - g summed over all pairs; pairs with g above v count the other way round, so twice their g - v is added.
    total = F.col("_ng") * F.col("_sumv") - F.col("_nv") * F.col("_sumg") + 2 * F.col("_above")
    per_device = groups.groupBy("deviceId").agg(
        F.sum(F.col("_nv") * F.col("_ng")).alias("pairs"), F.sum(total).alias("_total"),
        F.max(F.greatest(F.col("_maxg") - F.col("_minv"), F.col("_maxv") - F.col("_ming"))).alias("max_abs_diff"))
    return per_device.select("deviceId", "pairs", (F.col("_total") / F.col("pairs")).alias("mean_abs_diff"),
                             "max_abs_diff")


def weather_hourly_by_device(weather: DataFrame) -> DataFrame:
    """Hourly tumbling windows of each device's weather readings."""
    w = weather.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    return w.groupBy("deviceId", hour_start("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"),
        F.max("windSpeed").alias("max_wind_speed"), F.sum("precipitation").alias("total_precipitation"),
        F.avg("humidity").alias("avg_humidity"))


def weather_grid_hourly(weather: DataFrame, cell: float = 0.1) -> DataFrame:
    """Air quality and temperature on a ``cell``-degree grid per UTC hour."""
    lat, lon = unpack_location("location")
    w = weather.select("*", lat.alias("_lat"), lon.alias("_lon")).where(
        F.col("_lat").isNotNull() & F.col("_lon").isNotNull() & F.col("timestamp").isNotNull())
    return w.groupBy(grid_cell("_lat", cell).alias("cell_lat"), grid_cell("_lon", cell).alias("cell_lon"),
                     hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("deviceId").alias("devices"),
        F.avg("temperature").alias("avg_temperature"), F.avg("airQualityIndex").alias("avg_aqi"),
        F.max("airQualityIndex").alias("max_aqi"))


def incident_counts(emergency: DataFrame) -> DataFrame:
    """Messages, distinct incidents and active messages per event day and incident type."""
    e = emergency.where(F.col("timestamp").isNotNull())
    return e.groupBy(F.to_date("timestamp").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("incidentId").alias("incidents"),
        F.count_if(F.col("status") == "Active").alias("active"))


# The order that decides which message of an incident is the latest, then what is shown of it.
INCIDENT_ORDER = ("struct<has_time: boolean, timestamp: timestamp, broker_time: timestamp, has_id: boolean, id: string, "
                  "status: string, type: string, deviceId: string>")


def copies_of_incidents(envelopes: DataFrame) -> DataFrame:
    """``incidentId, copy, latest, first_seen`` of each emergency message that names an incident.

    Re-sent copies (same key and payload) have the same ``copy``, and each its own broker time.
    """
    copy = F.concat_ws("/", F.sha2("key", 256), F.sha2("value", 256))
    rows = feed_rows(envelopes.withColumn("copy", copy), EMERGENCY, ("copy", "broker_time"))
    latest = F.struct(F.col("timestamp").isNotNull().alias("has_time"), "timestamp", "broker_time",
                      F.col("id").isNotNull().alias("has_id"), "id", "status", "type", "deviceId")
    return rows.where("incidentId is not null").select("incidentId", "copy", latest.alias("latest"),
                                                       F.col("timestamp").alias("first_seen"))


def latest_incident_status(copies: DataFrame) -> DataFrame:
    """Current state of each incident from the latest of its messages, all copies included.

    Latest = greatest event time (null earliest), then broker time, then id (null smallest): the
    maximum of a struct led by those fields.  ``updates`` counts copies once.
    """
    once = copies.groupBy("incidentId", "copy").agg(F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"))
    g = once.groupBy("incidentId").agg(F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"),
                                       F.count(F.lit(1)).alias("updates"))
    return g.select("incidentId", "latest.status", "latest.type", "latest.deviceId", "latest.timestamp", "first_seen", "updates")


def incident_spans(emergency: DataFrame) -> DataFrame:
    """``incidentId, type, deviceId, location, opened, resolved``: from the earliest Active message of
    each incident (of equal times the smallest id) to the earliest Resolved one from then on."""
    e = emergency.where(F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull())
    first_active = F.min(F.struct("timestamp", F.col("id").isNull().alias("_null_id"), "id", "type", "deviceId", "location"))
    opened = e.where(F.col("status") == "Active").groupBy("incidentId").agg(first_active.alias("_a")).select(
        "incidentId", "_a.type", "_a.deviceId", "_a.location", F.col("_a.timestamp").alias("opened"))
    resolved = (e.where(F.col("status") == "Resolved").select("incidentId", F.col("timestamp").alias("_r"))
                .join(opened.select("incidentId", "opened"), "incidentId")
                .where(F.col("_r") >= F.col("opened")).groupBy("incidentId").agg(F.min("_r").alias("resolved")))
    return opened.join(resolved, "incidentId", "left")


def incident_duration(emergency: DataFrame) -> DataFrame:
    """How long each incident stayed active before it was first reported resolved."""
    secs = F.expr("(unix_micros(resolved) - unix_micros(opened)) div 1000000")
    return incident_spans(emergency).select("incidentId", "type", "opened", "resolved", secs.alias("duration_s"))


# The order that decides which position of a device is the latest, then what is shown of it.
POSITION_ORDER = ("struct<timestamp: timestamp, broker_time: timestamp, has_id: boolean, id: string, latitude: double, "
                  "longitude: double, speed: double>")


def positions_in_order(vehicle: DataFrame) -> DataFrame:
    """``deviceId, latest`` of each vehicle message with a time and a position."""
    lat, lon = unpack_location("location")
    v = vehicle.select("deviceId", "timestamp", "broker_time", "id", "speed", lat.alias("latitude"),
                       lon.alias("longitude")).dropna(subset=["deviceId", "timestamp"]).where(
        "latitude is not null and longitude is not null")
    return v.select("deviceId", F.struct("timestamp", "broker_time", F.col("id").isNotNull().alias("has_id"), "id",
                                         "latitude", "longitude", "speed").alias("latest"))


def latest_positions(vehicle: DataFrame) -> DataFrame:
    """Last known position and speed per device (greatest event time, then broker
    time, then id with null smallest)."""
    return positions_in_order(vehicle).groupBy("deviceId").agg(F.max("latest").alias("latest")).select(
        "deviceId", "latest.timestamp", "latest.latitude", "latest.longitude", "latest.speed")


def camera_traffic(traffic: DataFrame, cameras: DataFrame) -> DataFrame:
    """Snapshots and distinct passing devices per camera and hour, with the camera's road.

    The camera registry is joined after aggregating, so the join sees one row per
    camera and hour; adaptive execution broadcasts the registry when it is small.
    """
    t = traffic.where(F.col("cameraId").isNotNull() & F.col("timestamp").isNotNull())
    g = t.groupBy("cameraId", hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("deviceId").alias("devices"))
    return g.join(cameras.select("cameraId", "road"), "cameraId", "left").select(
        "cameraId", "hour", "road", "snapshots", "devices")


def fleet_speed_by_fuel(vehicle: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices, messages and mean valid speed per registry fuel type (null: unknown)."""
    v = vehicle.where(F.col("deviceId").isNotNull()).select("deviceId", "speed")
    per_device = v.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("_m"), F.sum(F.when(valid_speed("speed"), F.col("speed"))).alias("_s"),
        F.count_if(valid_speed("speed")).alias("_k"))
    j = per_device.join(devices.select("deviceId", F.col("fuelType").alias("fuel_type")), "deviceId", "left")
    g = j.groupBy("fuel_type").agg(F.count(F.lit(1)).alias("devices"), F.sum("_m").alias("messages"),
                                   F.sum("_s").alias("_s"), F.sum("_k").alias("_k"))
    return g.select("fuel_type", "devices", "messages",
                    F.when(F.col("_k") > 0, F.col("_s") / F.col("_k")).alias("avg_speed"))


def top_fastest(vehicle: DataFrame, k: int = 10, min_readings: int = 10) -> DataFrame:
    """The ``k`` devices with the highest mean valid speed among those with enough
    readings (ties by deviceId).  The limit is the report: a top-k, computed per
    partition and merged."""
    v = vehicle.where(F.col("deviceId").isNotNull() & valid_speed("speed"))
    g = v.groupBy("deviceId").agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"))
    top = g.where(F.col("readings") >= min_readings).orderBy(F.desc("avg_speed"), F.asc("deviceId")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("avg_speed"), F.asc("deviceId"))).cast("int"))
    return ranked.select("rank", "deviceId", "readings", "avg_speed")


def activity_sessions(vehicle: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Each device's messages cut into sessions separated by more than ``gap_seconds``."""
    v = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select(
        "deviceId", "timestamp")
    s = sessions(v, ["deviceId"], "timestamp", gap_seconds)
    return s.groupBy("deviceId", "session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.sum("rows").alias("messages")).drop("session")


def conditions(weather: DataFrame) -> DataFrame:
    """Raw weather condition text and its normalised condition, per message."""
    return weather.select("partition", "offset", F.col("weatherCondition").alias("raw"),
                          normalize_condition("weatherCondition").alias("condition"))


def unpacked_positions(vehicle: DataFrame) -> DataFrame:
    """Typed coordinates out of each message's location text."""
    lat, lon = unpack_location("location")
    return vehicle.select("partition", "offset", lat.alias("latitude"), lon.alias("longitude"))


def canonical_makes(devices: DataFrame) -> DataFrame:
    """One canonical make spelling per device, the registry's most frequent trimmed
    spelling of the make's family (ties: smallest spelling in binary order)."""
    d = devices.select("deviceId", F.col("make").alias("raw_make"), strip_space("make").alias("_trim"),
                       fold("make").alias("_family"))
    spelled = d.where(F.col("_trim").isNotNull() & (F.col("_trim") != ""))
    counts = spelled.groupBy("_family", "_trim").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("_family").agg(F.min(F.struct((-F.col("_n")).alias("_neg"), "_trim")).alias("_b"))
    return d.join(best, "_family", "left").select(
        "deviceId", "raw_make",
        F.when(F.col("_trim").isNull() | (F.col("_trim") == ""), F.lit(None).cast("string"))
        .otherwise(F.col("_b._trim")).alias("make"))


def registry_mismatches(vehicle: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device and field, messages whose make, model, year or fuel type disagree
    with the registry (text compared trimmed and case-folded; year as an integer)."""
    # Messages collapse map-side to one row per device and reported attribute values,
    # so the join sees a handful of rows per device, not every message.
    v = vehicle.where(F.col("deviceId").isNotNull()).groupBy("deviceId", "make", "model", "year", "fuelType").agg(
        F.count(F.lit(1)).alias("_n"))
    reg = devices.select("deviceId", *[F.col(c).alias(f"_r_{c}") for c in ("make", "model", "year", "fuelType")])
    j = v.join(reg, "deviceId")
    checks = []
    for c in ("make", "model", "fuelType"):
        differ = fold(c) != fold(f"_r_{c}")
        checks.append(F.struct(F.lit(c).alias("field"), F.col(f"_r_{c}").alias("registry_value"),
                               (F.col(c).isNotNull() & F.col(f"_r_{c}").isNotNull() & differ).alias("bad")))
    checks.append(F.struct(F.lit("year").alias("field"), F.col("_r_year").cast("string").alias("registry_value"),
                           (F.col("year").isNotNull() & F.col("_r_year").isNotNull()
                            & (F.col("year") != F.col("_r_year"))).alias("bad")))
    e = j.select("deviceId", "_n", F.inline(F.array(*checks))).where(F.col("bad"))
    return e.groupBy("deviceId", "field", "registry_value").agg(F.sum("_n").alias("mismatches"))


def tick_completeness(envelopes: DataFrame) -> DataFrame:
    """Per device: ticks seen (distinct event times across the five feeds), ticks with
    a record from every feed, and per feed the ticks it is missing from.

    One parse of the log serves all feeds; presence is combined map-side per (device,
    time), then per device.
    """
    d = decode_all(envelopes, ("deviceId", "timestamp"), trace=("topic",)).where(
        F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    flags = [F.max((F.col("topic") == f.topic).cast("int")).alias(f"_has_{f.name}") for f in FEEDS]
    ticks = d.groupBy("deviceId", "timestamp").agg(*flags)
    present = sum((F.col(f"_has_{f.name}") for f in FEEDS), F.lit(0))
    per_device = ticks.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if(present == len(FEEDS)).alias("complete"),
        *[F.count_if(F.col(f"_has_{f.name}") == 0).alias(f"missing_{f.name}") for f in FEEDS])
    return per_device.withColumn("completeness", F.col("complete") / F.col("ticks"))


def vehicle_weather_asof(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Each vehicle message with its device's latest weather reading at or before it.

    Weather readings sharing a device and time are reduced to the one with the smallest
    id (null ids last) first, so the as-of match is well defined.  ``weather_age_s`` is
    how old that reading is; messages without an earlier reading keep nulls.
    """
    from roadlake.operators.ordered import asof_join

    v = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select(
        "partition", "offset", "deviceId", "timestamp", "speed")
    w = weather.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    pick = F.min(F.struct(F.col("id").isNull().alias("_no_id"), F.col("id").alias("_id"), "temperature",
                          "weatherCondition", "precipitation"))
    w = w.groupBy("deviceId", F.col("timestamp").alias("weather_time")).agg(pick.alias("_w")).select(
        "deviceId", "weather_time", F.col("_w.temperature").alias("temperature"),
        F.col("_w.weatherCondition").alias("weather_condition"), F.col("_w.precipitation").alias("precipitation"))
    j = asof_join(v, w, ["deviceId"], "timestamp", "weather_time",
                  ["weather_time", "temperature", "weather_condition", "precipitation"])
    age = (F.unix_micros("timestamp") - F.unix_micros("weather_time")) / F.lit(1_000_000.0)
    return j.select("partition", "offset", "deviceId", "timestamp", "speed", "weather_time", age.alias("weather_age_s"),
                    "temperature", "weather_condition", "precipitation")
