"""Tables that micro-batches keep current by appending what they change.

A batch appends one row for each key that it has news of.  Rows of one key are merged by
aggregates (the latest, the sum, ...) when the table is read, so a batch reads nothing and
rewrites nothing.  Now and then the merged rows are written as one, a fold, from which later
readers go on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.streaming.batches import committed_folders, write_batch


@dataclass(frozen=True)
class DeltaTable:
    """The table at ``path`` with ``keys`` and, for each other column, the aggregate that merges it.

    Aggregates must give the same whether rows are merged at once or in parts.  Every batch id
    counts once, also when it is appended again after a crash.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    merge: dict[str, Callable[[str], Column]]
    fold_every: int = 100

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[how(c).alias(c) for c, how in self.merge.items()])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's news; every ``fold_every`` batches the table is folded."""
        write_batch(self._merged(rows), self.path, batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            write_batch(self.read(rows.sparkSession, upto=batch_id), f"{self.path}/folds", batch_id)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The table's rows, one per key (as of batch ``upto``)."""
        folds = [(i, f) for i, f in committed_folders(spark, f"{self.path}/folds").items() if upto is None or i < upto]
        last, fold = folds[-1] if folds else (-1, None)
        news = [f for i, f in committed_folders(spark, self.path, after=last).items() if upto is None or i <= upto]
        parts = [*([fold] if fold else []), *news]
        rows = spark.read.schema(self.schema).parquet(*parts) if parts else spark.createDataFrame([], self.schema)
        return self._merged(rows)

