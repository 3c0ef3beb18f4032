"""Feed ingest: topic -> decode -> checkpointed Parquet table, one query per feed.

Each query is a narrow projection (no shuffle, no Python): bytes to UTF-8 text, one
permissive ``from_json``, flatten, append.  The file sink's commit log together with
the checkpoint writes every offset exactly once across stops and restarts.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlake.operators.decode import feed_rows
from roadlake.sources.feeds import FEEDS, Feed
from roadlake.sources.lake import LakeLayout, guard_fresh_root, guard_sink
from roadlake.sources.transport import MessageLog

# The ingest's micro-batch period.
EVERY_5_SECONDS = {"processingTime": "5 seconds"}
# Bounded run: process what is there now, then stop.
AVAILABLE_NOW = {"availableNow": True}


def start_feed_sink(rows: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None, partition_by: tuple[str, ...] = (),
                    query_name: str | None = None) -> StreamingQuery:
    """Append a stream of rows to a Parquet folder under a checkpoint (refusing a new
    checkpoint on an output folder that another checkpoint wrote)."""
    guard_sink(rows.sparkSession, checkpoint, output)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_5_SECONDS)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(output)


def start_ingest(spark: SparkSession, log: MessageLog, feed: Feed, lake: LakeLayout,
                 trigger: dict | None = None, starting: str = "earliest",
                 trace: tuple[str, ...] = (), partition_by: tuple[str, ...] = (),
                 max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest of one feed into ``lake``; returns the running query.

    ``trace`` adds envelope columns (e.g. ``partition``, ``offset``) before the feed's
    columns so every row traces to one message.  ``max_offsets_per_trigger`` (Kafka) and
    ``max_files_per_trigger`` (envelope files) bound a micro-batch, so a backlog is
    worked off in batches of known size rather than in one.
    """
    stream = log.stream(spark, [feed.topic], starting=starting,
                        start_marker=lake.state(f"start-offsets/{feed.topic}"),
                        max_files_per_trigger=max_files_per_trigger,
                        max_offsets_per_trigger=max_offsets_per_trigger)
    rows = feed_rows(stream, feed, trace)
    return start_feed_sink(rows, lake.data(feed.topic), lake.checkpoint(feed.topic), trigger,
                           partition_by, query_name=None)


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until every query has processed all available input, then stop them all.

    Queries are waited on side by side.  If one fails, the others are stopped and
    its error is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    try:
        with ThreadPoolExecutor(max_workers=max(1, len(queries))) as pool:
            for future in [pool.submit(q.processAllAvailable) for q in queries]:
                future.result()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def watch(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 5.0,
          timeout_seconds: float | None = None) -> None:
    """Block on all queries, not just one; when any fails, stop the rest and raise."""
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            if deadline is not None and time.monotonic() > deadline:
                return
            spark.streams.resetTerminated()
            spark.streams.awaitAnyTermination(poll_seconds)
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def ingest_all(spark: SparkSession, log: MessageLog, lake: LakeLayout,
               feeds: tuple[Feed, ...] = FEEDS, trigger: dict | None = None,
               starting: str = "earliest", until_caught_up: bool = False,
               timeout_seconds: float | None = None,
               max_offsets_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Run the five feed ingests side by side under one lake root.

    Long-running by default (a micro-batch every 5 seconds, blocking until one query
    fails, which stops the others and raises).  ``until_caught_up`` returns once all
    queries have drained their input.
    """
    queries = []
    try:
        for feed in feeds:
            queries.append(start_ingest(spark, log, feed, lake, trigger, starting,
                                        max_offsets_per_trigger=max_offsets_per_trigger))
    except Exception:
        for q in queries:
            q.stop()
        raise
    if until_caught_up:
        drain(queries)
    else:
        watch(spark, queries, timeout_seconds=timeout_seconds)
    return queries


def backfill(spark: SparkSession, log: MessageLog, lake: LakeLayout,
             feeds: tuple[Feed, ...] = FEEDS, trace: tuple[str, ...] = ()) -> None:
    """Rebuild the feed tables from the whole retained log in one bounded run.

    Fresh checkpoints per topic, starting at the earliest offset, stopping when the
    log is drained.  A root that already holds data or checkpoints is refused, so a
    second run cannot append the same messages twice.  ``trace`` keeps envelope columns
    (e.g. ``partition``, ``offset``) in the tables.
    """
    guard_fresh_root(spark, lake.root)
    queries = [start_ingest(spark, log, feed, lake, AVAILABLE_NOW, "earliest", trace=trace) for feed in feeds]
    watch(spark, queries)
