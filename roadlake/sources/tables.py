"""Batch tables stored as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.sources.transport import MessageLog

MESSAGE_TABLE = "feed_messages"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def message_log(root: str) -> MessageLog:
    """The retained message log stored as an envelope table under ``root``."""
    return MessageLog.files(root, f"{MESSAGE_TABLE}.parquet")


def messages(spark: SparkSession, root: str) -> DataFrame:
    """All retained messages (every topic) from the envelope table under ``root``."""
    return table(spark, root, MESSAGE_TABLE)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` read as a stream of its files (a folder table is
    read whole; a single-file table is picked out of ``root`` by name)."""
    from roadlake.session import is_directory

    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(table(spark, root, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
