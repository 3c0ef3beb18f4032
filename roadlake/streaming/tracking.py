"""Journeys followed live: each device's clock and position carried from batch to batch."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadlake.operators.journeys import JOURNEY_START, _micros
from roadlake.session import DEFAULT_CONF
from roadlake.sources.feeds import DESTINATION, ORIGIN
from roadlake.streaming.ingest import start_feed_sink

TRACK_SCHEMA = "deviceId string, seq long, clock timestamp, latitude double, longitude double"
# What is kept of a device between batches: sums of its steps, whether it has arrived, and the
# numbers of its newest readings, by which readings sent again are known.
STATE_SCHEMA = "gap long, lat long, lon long, arrived boolean, recent array<long>"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def track_journeys(readings: DataFrame, start: datetime = JOURNEY_START, origin: tuple[float, float] = ORIGIN,
                   destination: tuple[float, float] = DESTINATION, remembered: int = 1000) -> DataFrame:
    """``deviceId, seq, clock, latitude, longitude`` of each reading of a stream, up to its device's
    arrival.

    A device's state is one small row, however long its journey.  In a batch, readings count in
    order of ``seq``.  One that comes in a later batch than readings after it counts when it comes,
    from where the device is then.  Readings sent again count once while they are among the device's
    ``remembered`` newest; older ones than those are taken for copies.

    The query must run with the RocksDB state store; ``start_tracks`` sees to that.
    """
    import pandas as pd
    from pyspark.sql.streaming import StatefulProcessor

    start_us, lat0, lon0 = _micros(start), round(origin[0] * 1_000_000), round(origin[1] * 1_000_000)
    state_schema = STATE_SCHEMA

    # Defined here so that it is shipped with the job: executors need not have this package.
    class Journey(StatefulProcessor):
        def init(self, handle) -> None:
            self.state = handle.getValueState("journey", state_schema)

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
            gap, lat, lon, arrived, recent = self.state.get() or (0, 0, 0, False, [])
            if arrived:
                return
            steps = pd.concat(rows).drop_duplicates("seq").sort_values("seq")
            recent = sorted(recent)
            new = ~steps["seq"].isin(recent)
            if len(recent) >= remembered:
                new &= steps["seq"] > recent[0]
            steps = steps[new]
            sums = steps[["gap_s", "d_lat_e6", "d_lon_e6"]].astype("int64").cumsum() + [gap, lat, lon]
            clock = pd.to_datetime(start_us + sums["gap_s"] * 1_000_000, unit="us")
            out = pd.DataFrame({"deviceId": key[0], "seq": steps["seq"], "clock": clock,
                                "latitude": (lat0 + sums["d_lat_e6"]) / 1_000_000,
                                "longitude": (lon0 + sums["d_lon_e6"]) / 1_000_000})
            there = ((out["latitude"] <= destination[0]) & (out["longitude"] <= destination[1])).cummax()
            if there.any():
                self.state.update((0, 0, 0, True, []))
            elif len(out):
                recent = sorted([*recent, *steps["seq"].tolist()])[-remembered:]
                self.state.update((*map(int, sums.iloc[-1]), False, recent))
            yield out[~there]

        def close(self) -> None:
            pass

    steps = readings.select("deviceId", "seq", "gap_s", "d_lat_e6", "d_lon_e6")
    return steps.groupBy("deviceId").transformWithStateInPandas(
        Journey(), outputStructType=TRACK_SCHEMA, outputMode="Append", timeMode="None")


def start_tracks(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, **options) -> StreamingQuery:
    """Append ``track_journeys`` of a stream to a Parquet folder under a checkpoint.

    Spark's default state store can't hold this state, so the query gets the RocksDB store.  A query
    copies the session's settings when it starts; the session's own store is set again after that.
    """
    conf = readings.sparkSession.conf
    store = conf.get(STATE_STORE)
    conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        return start_feed_sink(track_journeys(readings, **options), output, checkpoint, trigger)
    finally:
        conf.set(STATE_STORE, store)
