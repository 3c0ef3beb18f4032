"""Message logs: where keyed feed messages are read from and published to.

Two transports share one interface:

* ``kafka``: a Kafka cluster (needs the ``spark-sql-kafka`` connector on the classpath).
* ``files``: a folder of Parquet files with Kafka's envelope columns, for offline runs,
  replays of retained logs, and tests.  New files dropped into the folder are picked
  up by a running stream, like new messages on a topic.

Both deliver envelope rows ``key, value, topic, partition, offset, timestamp,
timestampType``, so everything downstream is transport-agnostic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.sources.feeds import ENVELOPE, TOPICS


@dataclass(frozen=True)
class MessageLog:
    kind: str
    location: str
    file_glob: str | None = None
    options: dict = field(default_factory=dict)

    @classmethod
    def kafka(cls, bootstrap_servers: str, **options: str) -> "MessageLog":
        """A Kafka cluster; ``options`` are passed to the connector (``kafka.*`` settings)."""
        return cls("kafka", bootstrap_servers, None, dict(options))

    @classmethod
    def files(cls, folder: str, file_glob: str | None = None) -> "MessageLog":
        """Envelope Parquet files under ``folder`` (optionally only names matching a glob)."""
        return cls("files", folder.rstrip("/"), file_glob, {})

    # -- reading -------------------------------------------------------------------
    def _file_source(self, spark: SparkSession, reader):
        """Reader and path: a named table that is a folder is read whole; a single file
        is picked out of its parent folder by name (streams read folders)."""
        from roadlake.session import is_directory

        reader = reader.schema(ENVELOPE)
        if not self.file_glob:
            return reader, self.location
        named = f"{self.location}/{self.file_glob}"
        if is_directory(spark, named):
            return reader, named
        return reader.option("pathGlobFilter", self.file_glob), self.location

    def _kafka_reader(self, reader, topics):
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", self.location)
                  .option("subscribe", ",".join(topics)))
        for key, value in self.options.items():
            reader = reader.option(key, value)
        return reader

    def read(self, spark: SparkSession, topics: tuple[str, ...] | list[str] | None = TOPICS) -> DataFrame:
        """Every retained message of ``topics`` as a bounded DataFrame (earliest to latest)."""
        if self.kind == "kafka":
            return (self._kafka_reader(spark.read, topics).option("startingOffsets", "earliest")
                    .option("endingOffsets", "latest").load())
        reader, path = self._file_source(spark, spark.read)
        df = reader.parquet(path)
        return df if topics is None else df.where(F.col("topic").isin(list(topics)))

    def stream(self, spark: SparkSession, topics: tuple[str, ...] | list[str] | None = TOPICS,
               starting: str = "earliest", start_marker: str | None = None,
               max_files_per_trigger: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
        """Messages of ``topics`` as an unbounded stream.

        ``starting`` applies to a query's first start only; afterwards its checkpoint
        decides.  ``latest`` skips what is already in the topic.  Kafka does that itself;
        the file transport records the per-partition end offsets it saw at first start
        in ``start_marker`` (a small table, one row per topic partition) and filters on
        them, so restarts keep the same cut.
        """
        if self.kind == "kafka":
            reader = self._kafka_reader(spark.readStream, topics).option("startingOffsets", starting)
            if max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
            return reader.load()
        reader, path = self._file_source(spark, spark.readStream)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(path)
        if topics is not None:
            df = df.where(F.col("topic").isin(list(topics)))
        if starting == "earliest":
            return df
        if starting != "latest" or not start_marker:
            raise ValueError("the file transport needs start_marker for starting='latest'")
        cut = self._start_offsets(spark, topics, start_marker)
        # One row per topic partition: a bounded side, broadcast to every task.
        joined = df.join(F.broadcast(cut), ["topic", "partition"], "left")
        return (joined.where(F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset")))
                .select(*ENVELOPE.fieldNames()))

    def _start_offsets(self, spark: SparkSession, topics, marker: str) -> DataFrame:
        from roadlake.streaming.batches import committed_folders, write_batch

        saved = committed_folders(spark, marker).get(0)
        if saved is None:
            cut = self.read(spark, topics).groupBy("topic", "partition").agg(F.max("offset").alias("start_offset"))
            saved = write_batch(cut, marker, 0)
        return spark.read.parquet(saved)

    # -- publishing ----------------------------------------------------------------
    def create_topics(self, spark: SparkSession, topics: list[str]) -> None:
        """Make sure that streams started now will see messages that come on ``topics`` later.

        A broker creates topics by itself.  A stream of files learns its topic folders when it
        starts, so each missing one gets a file without messages.
        """
        from roadlake.session import list_names

        if self.kind == "kafka":
            return
        there = list_names(spark, self.location)
        for topic in topics:
            if f"topic={topic}" not in there:
                none = spark.createDataFrame([], ENVELOPE).drop("topic")
                none.write.mode("append").parquet(f"{self.location}/topic={topic}")

    def publish(self, envelopes: DataFrame, partitions: int = 6) -> None:
        """Publish ``topic, key, value`` rows (bounded).  Send failures fail the job."""
        if self.kind == "kafka":
            writer = envelopes.select("topic", "key", "value").write.format("kafka")
            writer = writer.option("kafka.bootstrap.servers", self.location)
            for key, value in self.options.items():
                writer = writer.option(key, value)
            writer.save()
            return
        rows = self.file_envelopes(envelopes, partitions)
        ends = self._end_offsets(envelopes.sparkSession)
        if ends is not None:
            # One row per topic partition: a bounded side, broadcast to every task.
            rows = rows.join(F.broadcast(ends), ["topic", "partition"], "left").withColumn(
                "offset", F.col("offset") + F.coalesce(F.col("_end") + 1, F.lit(0))).select(*rows.columns)
        rows.write.mode("append").partitionBy("topic").parquet(self.location)

    def _end_offsets(self, spark: SparkSession) -> DataFrame | None:
        """The highest offset present in each topic partition (None: no messages yet)."""
        from roadlake.session import list_names

        if not [n for n in list_names(spark, self.location) if n.startswith("topic=")]:
            return None
        return self.read(spark, None).groupBy("topic", "partition").agg(F.max("offset").alias("_end"))

    def publish_stream(self, envelopes: DataFrame, checkpoint: str, trigger: dict | None = None,
                       partitions: int = 6, query_name: str | None = None):
        """Start a streaming publisher of ``topic, key, value`` rows; returns the query.

        Either transport may publish a micro-batch again if the query died while sending it;
        record ids make such copies recognisable.
        """
        trigger = trigger or {"processingTime": "5 seconds"}
        if self.kind == "kafka":
            writer = (envelopes.select("topic", "key", "value").writeStream.format("kafka")
                      .option("kafka.bootstrap.servers", self.location))
            for key, value in self.options.items():
                writer = writer.option(key, value)
        else:
            writer = envelopes.writeStream.foreachBatch(lambda batch, _: self.publish(batch, partitions))
        writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    @staticmethod
    def file_envelopes(envelopes: DataFrame, partitions: int = 6) -> DataFrame:
        """Envelope rows for the file transport: partition by key hash, write time as
        broker time, offsets from 0, unique and increasing per write task (not contiguous)."""
        partition = F.when(F.col("key").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int")
        offset = F.monotonically_increasing_id()
        return envelopes.select(
            "key", "value", "topic", partition.alias("partition"), offset.alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
