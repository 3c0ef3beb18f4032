"""The producer and the five feed ingests run side by side, and every message accounted for."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.operators.decode import feed_rows
from roadlake.operators.publish import apply_defaults, envelopes
from roadlake.sources.feeds import FEEDS, Feed
from roadlake.sources.lake import LakeLayout
from roadlake.sources.transport import MessageLog
from roadlake.streaming.ingest import drain, start_ingest


def feeds_on(topics: dict[str, str]) -> tuple[Feed, ...]:
    """The five feeds under chosen topic names, ``{default topic: name}``; unnamed ones keep theirs."""
    chosen = tuple(replace(f, topic=topics.get(f.topic, f.topic)) for f in FEEDS)
    if len({f.topic for f in chosen}) < len(chosen):
        raise ValueError(f"feeds need a topic each: {[f.topic for f in chosen]}")
    return chosen


def start_producer(ticks: DataFrame, devices: DataFrame, log: MessageLog, checkpoint: str,
                   topics: dict[str, str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish five messages for each reading of the stream ``ticks``, for as long as it runs.  Topic names
    change where messages go, not what they say."""
    return log.publish_stream(envelopes(apply_defaults(ticks, devices), topics), checkpoint, trigger)


def start_live(ticks: DataFrame, devices: DataFrame, log: MessageLog, lake: LakeLayout,
               topics: dict[str, str] | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the producer, then the ingests of its topics; the producer comes first in the list.  ``watch``
    keeps them together: if one fails, the others stop.  Restarted, each goes on from its checkpoint."""
    spark, feeds, queries = ticks.sparkSession, feeds_on(topics or {}), []
    log.create_topics(spark, [f.topic for f in feeds])
    try:
        queries.append(start_producer(ticks, devices, log, lake.checkpoint("producer"), topics, trigger))
        for feed in feeds:
            queries.append(start_ingest(spark, log, feed, lake, trigger))
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries


def catch_up(queries: list[StreamingQuery]) -> None:
    """Wait until all readings that are there now are published and stored, then stop."""
    try:
        queries[0].processAllAvailable()
    finally:
        drain(queries)


def account(spark: SparkSession, log: MessageLog, lake: LakeLayout, topics: dict[str, str] | None = None) -> DataFrame:
    """``topic, deviceId, published, stored, records, last_timestamp``: a device's messages on each topic, its
    rows in the topic's table, and the distinct ids and latest time among those."""
    feeds = feeds_on(topics or {})
    sent = log.read(spark, [f.topic for f in feeds])
    both = [rows.select(F.lit(feed.topic).alias("topic"), "deviceId", F.lit(side).alias("side"), "id", "timestamp")
            for feed in feeds
            for side, rows in (("sent", feed_rows(sent, feed)), ("stored", spark.read.parquet(lake.data(feed.topic))))]
    stored = F.col("side") == "stored"
    return reduce(DataFrame.unionByName, both).groupBy("topic", "deviceId").agg(
        F.count_if(~stored).alias("published"), F.count_if(stored).alias("stored"),
        F.count_distinct(F.when(stored, F.col("id"))).alias("records"), F.max(F.when(stored, F.col("timestamp"))).alias("last_timestamp"))
