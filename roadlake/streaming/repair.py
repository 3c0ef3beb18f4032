"""Records recovered from quarantined messages and added to their feed tables.

Glued objects are parted, miscased ids are taken for what they mean, and the message key stands in
for a lost record id.  An object counts as recovered if it is then a good message.  Times, arrays and
truncated text are never guessed at.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.operators.decode import classify, feed_rows
from roadlake.sources.feeds import FEEDS
from roadlake.sources.lake import LakeLayout
from roadlake.streaming.ingest import start_feed_sink
from roadlake.streaming.router import QUARANTINE_SCHEMA, read_quarantine

PLACE = ("partition", "offset", "position")


def _mend(value: str, key: str) -> Column:
    """The distinct objects of payloads that hold nothing else, with found ids added at their ends,
    where they count."""

    # Defined here so that it is shipped with the job: executors need not have this package.
    @F.pandas_udf("array<struct<position: int, text: string>>")
    def mended(values: pd.Series, keys: pd.Series) -> pd.Series:
        import json

        # Objects become tuples of pairs, and so differ from arrays.
        decoder, names = json.JSONDecoder(object_pairs_hook=tuple), ("id", "deviceId")

        def text_of(data: bytes | None) -> str | None:
            try:
                return None if data is None else bytes(data).decode()
            except UnicodeDecodeError:
                return None

        def objects(text: str) -> dict[str, tuple[int, tuple]]:
            found, at, position = {}, 0, 0
            while text[at:].strip(" \t\r\n"):
                at += len(text[at:]) - len(text[at:].lstrip(" \t\r\n"))
                pairs, end = decoder.raw_decode(text, at)
                if not isinstance(pairs, tuple):
                    return {}
                position += 1
                found.setdefault(text[at:end], (position, pairs))
                at = end
            return found

        def mend(value: bytes | None, key: bytes | None) -> list[dict]:
            try:
                found = objects(text_of(value) or "")
            except (ValueError, RecursionError):
                return []
            out = []
            for text, (position, pairs) in found.items():
                added = {}
                for name in names:
                    own = [v for k, v in pairs if k == name]
                    if own and isinstance(own[-1], str):
                        continue
                    meant = [v for k, v in pairs if k != name and k.lower() == name.lower() and isinstance(v, str)]
                    if meant:
                        added[name] = meant[-1]
                    elif name == "id" and len(found) == 1 and text_of(key) is not None:
                        added[name] = text_of(key)
                if added:
                    text = text[:-1] + ("," if pairs else "") + json.dumps(added)[1:]
                out.append({"position": position, "text": text})
            return out

        return pd.Series([mend(value, key) for value, key in zip(values, keys)])

    return mended(value, key)


def recovered_messages(quarantined: DataFrame) -> DataFrame:
    """``topic, partition, offset, position, key, value``: a good message for each object that can be
    recovered, with its place among the message's objects (from 1; copies in one message count once)."""
    objects = quarantined.select("topic", "partition", "offset", "key", F.inline(_mend("value", "key")))
    mended = objects.select("topic", *PLACE, "key", F.col("text").cast("binary").alias("value"))
    return classify(mended).where(F.col("reason").isNull()).drop("reason")


def start_repair(spark: SparkSession, lake: LakeLayout, trigger: dict | None = None) -> list[StreamingQuery]:
    """Add what can be recovered from the lake's quarantine to the feed tables, now and as more comes.

    Every quarantined message is tried once, whatever restarts happen.  Recovered rows lie beside the
    ingests' own files, and ``read_table`` reads both.
    """
    quarantined = spark.readStream.schema(QUARANTINE_SCHEMA).parquet(lake.quarantine())
    good = recovered_messages(quarantined)
    return [start_feed_sink(feed_rows(good, feed, PLACE), lake.repaired(feed.topic), lake.checkpoint(f"repair-{feed.topic}"), trigger)
            for feed in FEEDS]


def read_repaired(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """``topic, partition, offset, position, id, deviceId, timestamp`` of all recovered records."""
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(lake.repaired(feed.topic)).select(F.lit(feed.topic).alias("topic"), *PLACE, "id", "deviceId", "timestamp")
        for feed in FEEDS])


def read_unrepaired(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """The quarantined messages of which nothing could be recovered, with their reasons."""
    return read_quarantine(spark, lake).join(read_repaired(spark, lake), ["topic", "partition", "offset"], "left_anti")
