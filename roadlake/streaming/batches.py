"""Write-once micro-batch output for ``foreachBatch`` sinks and versioned tables.

A micro-batch may be replayed after a failure (same batch id, same input).  Each batch
id owns a folder name; a write goes to the first attempt folder not used yet
(``batch=<id>``, then ``batch=<id>.1``, ...) and commits when Spark writes its
``_SUCCESS`` marker.  A batch id that already has a committed attempt is not written
again, so a replay changes nothing, and an attempt left half-written by a crash is
never read and never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.session import list_names, path_exists
from roadlake.sources.lake import LakeError, checkpoint_started, sink_used

BATCH_PREFIX = "batch="


def batch_folder(table: str, batch_id: int, attempt: int = 0) -> str:
    base = f"{table.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"
    return base if attempt == 0 else f"{base}.{attempt}"


def _attempts(spark: SparkSession, table: str, after: int) -> dict[int, list[tuple[int, bool]]]:
    """Per batch id over ``after``: its attempts as (attempt number, committed), in attempt order."""
    found: dict[int, list[tuple[int, bool]]] = {}
    for name in list_names(spark, table):
        if not name.startswith(BATCH_PREFIX):
            continue
        stem, _, attempt = name[len(BATCH_PREFIX):].partition(".")
        if not stem.isdigit() or (attempt and not attempt.isdigit()) or int(stem) <= after:
            continue
        committed = path_exists(spark, f"{table.rstrip('/')}/{name}/_SUCCESS")
        found.setdefault(int(stem), []).append((int(attempt or 0), committed))
    return {k: sorted(v) for k, v in found.items()}


def committed_folders(spark: SparkSession, table: str, after: int = -1) -> dict[int, str]:
    """Per batch id (over ``after``) with a committed attempt: the folder of its first committed attempt."""
    out = {}
    for batch_id, attempts in _attempts(spark, table, after).items():
        done = [a for a, ok in attempts if ok]
        if done:
            out[batch_id] = batch_folder(table, batch_id, done[0])
    return dict(sorted(out.items()))


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of batches with a committed attempt, in order."""
    return list(committed_folders(spark, table))


def find_batch(spark: SparkSession, table: str, batch_id: int) -> tuple[str | None, str]:
    """The committed folder of one batch (None: not committed) and its next free one.

    Looks at that batch's own folders only, so a batch costs the same however many came before.
    """
    attempt = 0
    while path_exists(spark, folder := batch_folder(table, batch_id, attempt)):
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder, batch_folder(table, batch_id, attempt + 1)
        attempt += 1
    return None, folder


def free_attempt(spark: SparkSession, table: str, batch_id: int) -> str:
    """The first attempt folder of ``batch_id`` that does not exist yet."""
    committed, free = find_batch(spark, table, batch_id)
    while committed and path_exists(spark, free):
        free = batch_folder(table, batch_id, int(free.rpartition(".")[2]) + 1)
    return free


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write one batch's rows once; returns the committed folder for ``batch_id``."""
    committed, target = find_batch(df.sparkSession, table, batch_id)
    if committed:
        return committed
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def guard_batches(spark: SparkSession, checkpoint: str, *tables: str) -> None:
    """Refuse a fresh checkpoint on tables that hold batches already: it numbers its batches
    from 0 again, and those would be taken for replays and skipped."""
    if checkpoint_started(spark, checkpoint):
        return
    for table in tables:
        if sink_used(spark, table) or any(n.startswith(BATCH_PREFIX) for n in list_names(spark, table)):
            raise LakeError(f"table {table} already holds batches of another checkpoint; "
                            f"refusing to start a new checkpoint at {checkpoint}")


def read_appended(spark: SparkSession, table: str, schema) -> DataFrame:
    """All committed batches of an append-only batch-folder table."""
    folders = list(committed_folders(spark, table).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
