"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.store import saved
from roadlake.llm.vectors import CANDIDATES, QUERIES, Best, best_of_all, finite, in_blocks, rows_of, unpacked


def _hashes(width: int, tables: int, functions: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions drawn from the normal distribution, which is 2-stable, offsets, and factors
    that make one number of a bucket's coordinates."""
    random = np.random.default_rng([seed, width])
    return (random.normal(size=(tables, width, functions)), random.uniform(size=(tables, functions)),
            random.integers(1, 1 << 62, size=(tables, functions)))


def buckets(vectors: np.ndarray, probes: int, tables: int, functions: int, bucket_width: float, seed: int) -> np.ndarray:
    """For each vector, ``tables * probes`` buckets: per table the one it lies in and the
    neighbouring ones that most likely hold near vectors.

    A near vector's coordinate may lie one step lower or higher.  The likelihood of a set of
    steps falls with the sum of the squared distances to the edges crossed.
    """
    directions, offsets, factors = _hashes(vectors.shape[1], tables, functions, seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.array(sorted(product((-1, 0, 1), repeat=functions), key=lambda s: sum(map(abs, s))))
    found = []
    for table in range(tables):
        place = unit @ directions[table] / bucket_width + offsets[table]
        corner = np.floor(place).astype(np.int64)
        taken = np.zeros((len(vectors), 1, functions), np.int64)
        if probes > 1:
            inside = place - corner
            cost = inside ** 2 @ (steps == -1).T + (1 - inside) ** 2 @ (steps == 1).T
            taken = steps[np.argsort(cost, axis=1, kind="stable")[:, :probes]]
        found.append(((corner[:, None] + taken) * factors[table]).sum(axis=2) ^ (table + 1))
    return np.concatenate(found, axis=1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 8, functions: int = 8,
                       probes: int = 128, bucket_width: float = 2.0, seed: int = 0) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row of ``queries``, the ``k`` rows of ``vectors``
    with other ids that are nearest by cosine (``score``, double) among those found, ties to the
    smaller id.

    Both have ``vec_id, embedding``.  Ids are unique; of rows that repeat one, one counts.
    Vectors that are null, empty or zero, or have null or non-finite components, take no part,
    nor do those of other lengths than the query's.  A query whose buckets hold fewer than ``k`` is
    compared with all vectors, so it gets fewer rows only if there are no more.

    Every row is hashed to a bucket in each table.  A query visits ``probes`` buckets per table,
    likeliest first, and all rows there are compared exactly, however many share a bucket.
    Buckets are ``bucket_width`` wide, where the coordinates of unit vectors deviate by 1.
    """
    def sound(rows: DataFrame) -> DataFrame:
        return finite(rows).where(F.exists("vec", lambda x: x != 0))

    def hashed(rows: DataFrame, probes: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                widths = np.diff(batch.column("vec").offsets.to_numpy())
                for width in np.unique(widths):
                    part = batch.take(pa.array(np.flatnonzero(widths == width)))
                    own = part.column("vec").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    keys = buckets(own.reshape(-1, width), probes, tables, functions, bucket_width, seed)
                    lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["id", "vec", "buckets"])

        schema = sound(rows).select("id", "vec", F.array(F.lit(0).cast("long")).alias("buckets")).schema
        placed = sound(rows).mapInArrow(run, schema)
        return placed.select("id", "vec", F.explode("buckets").alias("bucket"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k)
        for queries, candidates in rows_of(batches, "queries", "candidates"):
            (query_ids, asked), (ids, near) = unpacked(queries), unpacked(candidates)
            lengths = np.linalg.norm(asked, axis=1)[:, None] * np.linalg.norm(near, axis=1)
            score = np.where(query_ids[:, None] == ids, -np.inf, asked @ near.T / lengths)
            if score.shape[1] > k:
                least = -np.partition(-score, k - 1, axis=1)[:, k - 1:k]
                query, vec = np.nonzero((score >= least) & (score > -np.inf))
            else:
                query, vec = np.nonzero(score > -np.inf)
            if best.add(query_ids[query], ids[vec], score[query, vec]):
                yield best.batch()
                best = Best(k)
        yield best.batch()

    def compared(candidates: DataFrame, asked: DataFrame) -> DataFrame:
        met = in_blocks(candidates, "bucket", CANDIDATES, "candidates").join(
            in_blocks(asked, "bucket", QUERIES, "queries"), "bucket").select("queries", "candidates")
        return best_of_all(met.mapInArrow(search, "query_id long, vec_id long, score double"), k)

    found = saved(compared(hashed(vectors, 1), hashed(queries, probes)), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = sound(queries).join(full, "id", "left_anti")
    if short.isEmpty():
        return found
    # These few queries are copied to every part of the table.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.size("vec").cast("long") * parts
    everything = sound(vectors).withColumn("bucket", part + F.pmod(F.xxhash64("id"), F.lit(parts)))
    asked = short.withColumn("bucket", F.explode(F.sequence(part, part + parts - 1)))
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(compared(everything, asked))
