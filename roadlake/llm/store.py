"""Intermediate results that several jobs of one operator read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadlake.session import fresh_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared checkpoint folder and
    read back: later jobs neither repeat its work nor depend on the executors that did it."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
