"""Command line: run the long-lived jobs with spark-submit or ``python -m roadlake``.

    roadlake ingest   --kafka host:9092 --lake s3a://bucket/lake [--starting latest]
    roadlake ingest   --files /landing/messages --lake /lake --once
    roadlake publish  --ticks /data/ticks.parquet --devices /data/devices.parquet --kafka host:9092 --checkpoint /state
    roadlake live     --ticks /data/ticks.parquet --devices /data/devices.parquet --kafka host:9092 --lake /lake
    roadlake backfill --files /archive/messages --lake /fresh-lake

The broker address (or envelope folder) and the lake root are arguments; credentials
for S3 or Kafka come from the usual Spark and Hadoop settings.  ``ingest``, ``publish`` and
``live`` run until they are stopped or fail, unless told ``--once``.  All of them take the feeds'
topic names, e.g. ``--topic vehicle=cars --topic gps=cars_gps``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from roadlake.session import build_session, use_utc
from roadlake.sources.feeds import BY_NAME
from roadlake.sources.lake import LakeLayout
from roadlake.sources.tables import stream_table
from roadlake.sources.transport import MessageLog
from roadlake.streaming.ingest import AVAILABLE_NOW, EVERY_5_SECONDS, backfill, ingest_all, watch
from roadlake.streaming.live import catch_up, feeds_on, start_live, start_producer


def _log(args: argparse.Namespace) -> MessageLog:
    if args.kafka:
        return MessageLog.kafka(args.kafka)
    return MessageLog.files(args.files)


def _topic(text: str) -> tuple[str, str]:
    """``feed=topic`` as the feed's default topic and the chosen one."""
    name, _, topic = text.partition("=")
    if name not in BY_NAME or not topic:
        raise argparse.ArgumentTypeError(f"not feed=topic with a feed of {', '.join(BY_NAME)}: {text}")
    return BY_NAME[name].topic, topic


def _readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings table at ``path`` as a stream of its files."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return stream_table(spark, folder or ".", name.removesuffix(".parquet"))


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roadlake", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("ingest", "publish", "backfill", "live"):
        c = sub.add_parser(name)
        src = c.add_mutually_exclusive_group(required=True)
        src.add_argument("--kafka", help="bootstrap servers of the Kafka cluster")
        src.add_argument("--files", help="folder of envelope Parquet files")
        c.add_argument("--topic", action="append", type=_topic, default=[], metavar="FEED=TOPIC",
                       help="topic of a feed, if not its default one")
        if name != "publish":
            c.add_argument("--lake", required=True, help="lake root (any Hadoop filesystem URI)")
        if name != "backfill":
            c.add_argument("--once", action="store_true", help="process what is available, then stop")
        if name in ("publish", "live"):
            c.add_argument("--ticks", required=True, help="readings table (Parquet)")
            c.add_argument("--devices", required=True, help="device registry (Parquet)")
    ingest = sub.choices["ingest"]
    ingest.add_argument("--starting", choices=("earliest", "latest"), default="latest",
                        help="where a new query starts; a restart follows its checkpoint")
    ingest.add_argument("--max-offsets-per-trigger", type=int, default=None)
    sub.choices["publish"].add_argument("--checkpoint", help="folder for the producer's progress (not with --once)")
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "publish" and not (args.once or args.checkpoint):
        parser.error("publish needs --checkpoint, to go on where it stopped, or --once")
    topics = dict(args.topic)
    spark = use_utc(build_session(f"roadlake-{args.command}"))
    if args.command == "ingest":
        ingest_all(spark, _log(args), LakeLayout(args.lake), feeds_on(topics), trigger=AVAILABLE_NOW if args.once else EVERY_5_SECONDS,
                   starting=args.starting, until_caught_up=args.once,
                   max_offsets_per_trigger=args.max_offsets_per_trigger)
    elif args.command == "backfill":
        backfill(spark, _log(args), LakeLayout(args.lake), feeds_on(topics))
    elif args.command == "live":
        queries = start_live(_readings(spark, args.ticks), spark.read.parquet(args.devices), _log(args), LakeLayout(args.lake),
                             topics, EVERY_5_SECONDS)
        catch_up(queries) if args.once else watch(spark, queries)
    elif not args.once:
        watch(spark, [start_producer(_readings(spark, args.ticks), spark.read.parquet(args.devices), _log(args),
                                     args.checkpoint, topics)])
    else:
        from roadlake.operators.journeys import distinct_readings
        from roadlake.operators.publish import apply_defaults, envelopes

        readings = distinct_readings(spark.read.parquet(args.ticks))
        _log(args).publish(envelopes(apply_defaults(readings, spark.read.parquet(args.devices)), topics))
    return 0


if __name__ == "__main__":
    sys.exit(main())
