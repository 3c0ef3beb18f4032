"""Search of vectors in blocks: what exact and approximate search share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES = 1024  # vectors in a block of queries, on average
CANDIDATES = 4096  # and in one of candidates
HELD = 1_000_000  # results that a task holds at most before it passes them on


def finite(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, vec`` of the rows that can be compared: the others lack an id or a vector, or have
    null, NaN or infinite components."""
    def sound(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is above all numbers here

    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vec"))
    return rows.where(F.col("id").isNotNull() & (F.size("vec") > 0) & F.forall("vec", sound))


def in_blocks(rows: DataFrame, key: str, size: int, name: str) -> DataFrame:
    """``key`` and an array ``name`` of its ``id, vec`` structs: about ``size`` of them at most,
    and several such rows for a key that has more, so that none outgrows a task."""
    large = rows.groupBy(key).count().where(F.col("count") > size).select(
        key, F.ceil(F.col("count") / size).alias("_parts"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("_parts", F.lit(1)))
    return rows.join(large, key, "left").groupBy(key, part.alias(f"{name}_part")).agg(
        F.collect_list(F.struct("id", "vec")).alias(name))


def unpacked(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors (as rows, in double precision) of a block; each id once."""
    ids = block.values.field("id").to_numpy(zero_copy_only=False)
    vectors = block.values.field("vec").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    ids, first = np.unique(ids, return_index=True)
    return ids, vectors[first]


class Best:
    """The ``k`` best candidates of each query met so far."""

    def __init__(self, k: int):
        self.k, self.held = k, []

    def add(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> bool:
        """True if there are too many results to hold on to them."""
        self.held.append((query, vec, score))
        if sum(len(x[0]) for x in self.held) <= HELD:
            return False
        self.held = [self.result()]
        return len(self.held[0][0]) > HELD // 2

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.held:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        query, vec, score = (np.concatenate(x) for x in zip(*self.held, strict=True))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        new = np.append(True, (query[1:] != query[:-1]) | (vec[1:] != vec[:-1]))[:len(query)]
        query, vec, score = query[new], vec[new], score[new]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return tuple(x[rank < self.k] for x in (query, vec, score))

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, self.result())), names=["query_id", "vec_id", "score"])


def rows_of(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name) for name in names), strict=True)


def best_of_all(found: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest scores, ties to the smaller
    ``vec_id``, from what the tasks found."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
