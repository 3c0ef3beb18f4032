"""Jobs that keep tables about the fleet from the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.session import fresh_folder, use_utc
from roadlake.sources.tables import messages
from roadlake.streaming.fleet import read_device_days, refresh_device_days


def refresh_daily_fleet_table(spark: SparkSession, root: str) -> DataFrame:
    """Each device's day across all five feeds, brought up to date once for every day on which the
    broker received messages."""
    use_utc(spark)
    log, table = messages(spark, root).withColumn("arrived", F.to_date("timestamp")), fresh_folder(spark, "fleet-days")
    # The log is laid out by day of arrival once, so that a day's run reads that day's messages only.
    by_day = f"{table}/log"
    log.write.partitionBy("arrived").parquet(by_day)
    log = spark.read.schema(log.schema).parquet(by_day)
    for row in log.select("arrived").distinct().orderBy("arrived").collect():  # a row per day
        refresh_device_days(log.where(F.col("arrived") == row["arrived"]), table, row["arrived"])
    return read_device_days(spark, table)
