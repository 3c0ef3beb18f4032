"""Decoding feed messages into typed records, and sorting out bad messages.

Ingest is a narrow, shuffle-free projection: read bytes as UTF-8, one permissive
``from_json`` per message, flatten.  One message always gives one row; junk gives an
all-null row rather than being dropped, which keeps row counts equal to message counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.codec import decode_json, json_object_map, payload_text
from roadlake.sources.feeds import FEEDS, Feed

# Envelope columns carried next to a decoded record (broker time renamed).
TRACE = ("topic", "partition", "offset", "key", "broker_time")

# Quarantine reasons, in the order they are tested.
UNPARSEABLE, MISSING_ID, MISSING_DEVICE, BAD_TIMESTAMP = (
    "unparseable", "missing_id", "missing_device", "bad_timestamp")


def of_topic(envelopes: DataFrame, feed: Feed) -> DataFrame:
    """Messages of one feed's topic (pushed down to the scan on Parquet logs)."""
    return envelopes.where(F.col("topic") == feed.topic)


# Copies decode alike; these columns tell them apart.
_PLACE = ("partition", "offset")


def _place(trace: tuple[str, ...]) -> tuple[str, ...]:
    return _PLACE if {"partition", "offset", "broker_time"} & set(trace) else ()


def _first_copies(rows: DataFrame, copy_key: list[str], trace: tuple[str, ...]) -> DataFrame:
    """One row per ``copy_key``: that of the smallest partition and offset, where a traced column shows which."""
    if not _place(trace):
        return rows.dropDuplicates(copy_key)
    # An aggregate per column, so that columns nobody reads are not parsed or read either.
    placed = ("partition", "offset", "broker_time")
    return rows.groupBy(*copy_key).agg(*[
        (F.min_by(c, F.struct(*_PLACE)) if c in placed else F.first(c)).alias(c) for c in rows.columns if c not in copy_key])


def distinct_feed_rows(envelopes: DataFrame, feed: Feed, trace: tuple[str, ...] = ()) -> DataFrame:
    """The feed's decoded rows with re-sent copies (same key and payload) counted once.

    Messages are decoded first (a narrow projection, pruned to the fields the caller
    uses) and copies are then recognised by key and a SHA-256 digest of the payload,
    so the shuffle carries decoded fields and a 32-byte digest, not whole payloads.
    """
    env = of_topic(envelopes, feed).withColumn("_payload_digest", F.sha2(F.col("value"), 256))
    rows = decode_feed(env, feed, tuple(dict.fromkeys((*trace, *_place(trace), "key", "_payload_digest"))))
    kept = _first_copies(rows, ["key", "_payload_digest"], trace).drop("_payload_digest")
    return kept.select(*[c for c in rows.columns if c in trace or c not in ("key", "_payload_digest", *_PLACE)])


def decode_feed(envelopes: DataFrame, feed: Feed, trace: tuple[str, ...] = TRACE) -> DataFrame:
    """Decode one feed's messages: trace columns, then the feed's columns in order.

    ``envelopes`` must hold only that feed's topic (see ``of_topic``).  Selecting a
    subset of the result narrows the parsed schema, so unused fields are never built.
    """
    env = envelopes.withColumnRenamed("timestamp", "broker_time")
    record = decode_json(payload_text("value"), feed.schema).alias("_record")
    return env.select(*trace, record).select(*trace, *[F.col(f"_record.{c}").alias(c) for c in feed.columns])


def feed_rows(envelopes: DataFrame, feed: Feed, trace: tuple[str, ...] = ()) -> DataFrame:
    """The feed table rows of ``envelopes``: exactly what the ingest appends, as a
    relation named after the feed."""
    return decode_feed(of_topic(envelopes, feed), feed, trace).alias(feed.name)


def decode_all(envelopes: DataFrame, columns: tuple[str, ...] = ("id", "deviceId", "timestamp"),
               trace: tuple[str, ...] = TRACE) -> DataFrame:
    """Decode messages of all five feeds into one relation of the requested columns.

    One scan and one parse serve all topics: every feed that has a field gives it the
    same type, and decoding is per field, so parsing with just these fields equals
    decoding with each topic's full schema.  A column is null for topics whose feed
    lacks it; messages on other topics are dropped.
    """
    types = {}
    for feed in FEEDS:
        for f in feed.schema.fields:
            types.setdefault(f.name, f.dataType.simpleString())
    ddl = ", ".join(f"`{c}` {types[c]}" for c in columns)
    env = envelopes.where(F.col("topic").isin([f.topic for f in FEEDS])).withColumnRenamed(
        "timestamp", "broker_time")
    record = decode_json(payload_text("value"), ddl)
    out = []
    for c in columns:
        owners = [f.topic for f in FEEDS if c in f.columns]
        field = record.getField(c)
        if len(owners) < len(FEEDS):
            field = F.when(F.col("topic").isin(owners), field)
        out.append(field.alias(c))
    return env.select(*trace, *out)


def distinct_all(envelopes: DataFrame, columns: tuple[str, ...], trace: tuple[str, ...] = ("topic",)) -> DataFrame:
    """``decode_all`` with re-sent copies (same topic, key and payload) counted once.

    One scan and one parse serve all five feeds; copies are found after decoding by one
    32-byte digest of key and payload, so the shuffle carries neither.
    """
    parts = ("key", "value")
    # The lengths (-1: null) tell where the key ends.
    lengths = F.concat_ws("/", *[F.coalesce(F.length(c), F.lit(-1)).cast("string") for c in parts], F.lit(""))
    message = F.concat(lengths.cast("binary"), *[F.coalesce(c, F.lit(b"")) for c in parts])
    env = envelopes.withColumn("_copy", F.unhex(F.sha2(message, 256)))
    keep = tuple(dict.fromkeys((*trace, *_place(trace), "topic", "_copy")))
    rows = decode_all(env, columns, keep)
    kept = _first_copies(rows, ["topic", "_copy"], trace)
    return kept.select(*[c for c in rows.columns if c in trace or c in columns])


def quarantine_reason(feed_topic: Column, value: Column, decoded_timestamp: Column) -> Column:
    """Why a message must be kept aside, or null when it is good.

    ``unparseable``: value null, not valid UTF-8, or not exactly one JSON object;
    ``missing_id`` / ``missing_device``: that key (exact case) absent, null or not a
    string (the last of repeated keys counts); ``bad_timestamp``: the decoded event time
    is null.  Mistyped measurements do not quarantine a message.
    """
    text = payload_text(value)
    obj = json_object_map(text)

    def string_field(name: str) -> Column:
        last = F.try_element_at(F.map_values(F.map_filter(obj, lambda k, v: k == F.lit(name))), F.lit(-1))
        return F.coalesce(F.schema_of_variant(last) == F.lit("STRING"), F.lit(False))

    return (F.when(value.isNull() | ~F.is_valid_utf8(text) | obj.isNull(), F.lit(UNPARSEABLE))
            .when(~string_field("id"), F.lit(MISSING_ID))
            .when(~string_field("deviceId"), F.lit(MISSING_DEVICE))
            .when(decoded_timestamp.isNull(), F.lit(BAD_TIMESTAMP)))


def classify(envelopes: DataFrame) -> DataFrame:
    """Every message of the five feeds with ``reason`` (null for good messages).

    Keeps all envelope columns.  One scan serves all topics: the event time has the
    same type in every feed.
    """
    env = envelopes.where(F.col("topic").isin([f.topic for f in FEEDS]))
    ts = decode_json(payload_text("value"), "timestamp TIMESTAMP").getField("timestamp")
    return env.withColumn("reason", quarantine_reason(F.col("topic"), F.col("value"), ts))

