"""Lake layout: one data folder and one checkpoint folder per feed under one root.

``<root>/data/<topic>``        the feed's Parquet table (a streaming file sink)
``<root>/checkpoints/<topic>`` the streaming query's progress for that table
``<root>/quarantine/topic=<topic>`` messages kept aside with a reason
``<root>/repaired/<topic>``    records recovered from those, part of the feed's table

The root may be any Hadoop filesystem URI (``hdfs://``, ``s3a://``, a local path).
A checkpoint and its output folder belong together: pointing a new checkpoint at an
output folder that already holds a sink log would silently skip batch ids the sink has
seen and lose rows, so ``guard_sink`` refuses that combination.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from roadlake.session import list_names


class LakeError(RuntimeError):
    """Raised when a lake folder is used in a way that would lose or repeat rows."""


@dataclass(frozen=True)
class LakeLayout:
    root: str

    def data(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/data/{topic}"

    def checkpoint(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{topic}"

    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    def repaired(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/repaired/{topic}"

    def state(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/state/{name}"


def checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming checkpoint has recorded at least one batch."""
    return bool(list_names(spark, f"{checkpoint}/offsets"))


def sink_used(spark: SparkSession, output: str) -> bool:
    """True when a file-sink output folder already has committed batches."""
    return bool([n for n in list_names(spark, f"{output}/_spark_metadata") if not n.startswith(".")])


def guard_sink(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Refuse a fresh checkpoint on an output folder that another checkpoint wrote."""
    if sink_used(spark, output) and not checkpoint_started(spark, checkpoint):
        raise LakeError(f"output {output} already holds a sink log from another checkpoint; "
                        f"refusing to start a new checkpoint at {checkpoint}")


def guard_fresh_root(spark: SparkSession, root: str) -> None:
    """Refuse a root that already holds data or checkpoints (bounded rebuilds)."""
    for sub in ("data", "checkpoints"):
        if list_names(spark, f"{root.rstrip('/')}/{sub}"):
            raise LakeError(f"lake root {root} already holds {sub}; use a fresh root")

