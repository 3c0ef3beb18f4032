"""Compaction of feed tables that a streaming ingest keeps appending to.

The ingest's sink folder (``data/<topic>``) is left exactly as the sink wrote it, so
its checkpoint and commit log stay valid and the ingest can keep appending.  A
compaction writes a new *version* under ``compacted/<topic>``: all rows of the
previous version plus the sink files it has not consumed yet, rewritten into files of
about the target size, together with a manifest of the sink files now covered.  A
version becomes visible only when its ``_SUCCESS`` marker is written, so readers see
either the old version or the new one, never both or neither.

``read_table`` returns the latest version plus the sink rows in files that version
has not consumed: every row exactly once, repeats and NaN kept.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.session import path_exists
from roadlake.sources.lake import LakeLayout
from roadlake.streaming.batches import committed_folders, free_attempt

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _compacted(lake: LakeLayout, topic: str) -> str:
    return f"{lake.root.rstrip('/')}/compacted/{topic}"


def _size_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def _latest(spark: SparkSession, lake: LakeLayout, topic: str) -> str | None:
    versions = committed_folders(spark, _compacted(lake, topic))
    return list(versions.values())[-1] if versions else None


def _pending(spark: SparkSession, lake: LakeLayout, topic: str, version: str | None) -> DataFrame:
    """Sink rows (with their file) in files the given version has not consumed."""
    sink = spark.read.parquet(lake.data(topic)).withColumn("_file", F.input_file_name())
    if version is None:
        return sink
    consumed = spark.read.parquet(f"{version}/_manifest")
    # The manifest holds one row per consumed sink file.
    return sink.join(F.broadcast(consumed), "_file", "left_anti")


def read_table(spark: SparkSession, lake: LakeLayout, topic: str) -> DataFrame:
    """The feed table: latest compacted version, not-yet-compacted sink rows, and repaired ones."""
    version = _latest(spark, lake, topic)
    pending = _pending(spark, lake, topic, version).drop("_file")
    if path_exists(spark, lake.repaired(topic)):
        pending = pending.unionByName(spark.read.parquet(lake.repaired(topic)).select(*pending.columns))
    if version is None:
        return pending
    return spark.read.schema(pending.schema).parquet(f"{version}/rows").unionByName(pending)


def compact(spark: SparkSession, lake: LakeLayout, topic: str,
            target_file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Write a new compacted version of a feed table; returns its folder."""
    folder = _compacted(lake, topic)
    versions = committed_folders(spark, folder)
    previous = list(versions.values())[-1] if versions else None
    pending = _pending(spark, lake, topic, previous).persist()
    try:
        rows = pending.drop("_file")
        manifest = pending.select("_file").distinct()
        total = _size_bytes(spark, lake.data(topic))
        if previous is not None:
            rows = spark.read.schema(rows.schema).parquet(f"{previous}/rows").unionByName(rows)
            manifest = spark.read.parquet(f"{previous}/_manifest").unionByName(manifest).distinct()
            total += _size_bytes(spark, f"{previous}/rows")
        files = max(1, math.ceil(total / target_file_bytes))
        # A crashed attempt at this version is left as it is; a new attempt folder is used.
        target = free_attempt(spark, folder, (max(versions) + 1) if versions else 0)
        rows.repartition(files).write.mode("errorifexists").parquet(f"{target}/rows")
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{target}/_manifest")
        # The version's marker comes last: until it exists, readers keep the old one.
        jvm = spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")
        marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
        return target
    finally:
        pending.unpersist()
