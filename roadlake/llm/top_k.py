"""Exact search for the largest inner products, with bounds from segment statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.vectors import CANDIDATES, QUERIES, Best, best_of_all, finite, in_blocks, rows_of, unpacked

LEVELS = (2, 8, 16)  # segments per vector, coarse to fine


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that the inner product of two
    vectors' features is at least that of the vectors.

    In a segment of n components, the product is n * mean * mean and that of the differences
    from the means, which is at most n * deviation * deviation.
    """
    starts = np.arange(segments) * vectors.shape[1] // segments
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    squares = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
    return np.hstack([means * np.sqrt(sizes), np.sqrt(squares)])


def search_block(ids: np.ndarray, queries: np.ndarray, candidate_ids: np.ndarray, candidates: np.ndarray, k: int,
                 known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, candidate, score) that hold each query's ``k`` best of a block.  ``known``
    has the score that a query's candidates have to reach, and is raised."""
    own = ids[:, None] == candidate_ids
    for segments in [s for s in LEVELS if s < queries.shape[1]]:
        bound = segment_features(queries, segments) @ segment_features(candidates, segments).T
        bound += 1e-9 * (1 + np.abs(bound))  # for rounding
        bound[own] = -np.inf
        if bound.shape[1] > k + 1:
            # The most promising ones' true scores show what the others have to reach.
            likely = np.argpartition(-bound, k, axis=1)[:, :k]
            true = np.einsum("qd,qkd->qk", queries, candidates[likely])
            true[np.take_along_axis(own, likely, axis=1)] = -np.inf
            np.maximum(known, true.min(axis=1), out=known)
        left = (bound >= known[:, None]).any(axis=0)
        candidate_ids, candidates, own = candidate_ids[left], candidates[left], own[:, left]
        if not len(candidate_ids):
            return ids[:0], ids[:0], known[:0]
    score = queries @ candidates.T
    score[own] = -np.inf
    if score.shape[1] > k:
        np.maximum(known, -np.partition(-score, k - 1, axis=1)[:, k - 1], out=known)
    query, candidate = np.nonzero((score >= known[:, None]) & ~own)
    return ids[query], candidate_ids[candidate], score[query, candidate]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """``query_id, rank, vec_id, score`` (long): for every row of ``queries``, the ``k`` rows of
    ``vectors`` with other ids whose inner product with it is largest, ties to the smaller id.

    Both have ``vec_id, embedding``; each component x counts as floor(scale * x).  Ids are
    unique; of rows that repeat one, one counts.  Vectors that are null or empty, or have null or
    non-finite components, take no part, nor do those of other lengths than the query's.  Scores
    are exact up to 2**53.

    Every block of queries meets every block of candidates once.
    """
    session = vectors.sparkSession
    slots = int(session.conf.get("spark.sql.shuffle.partitions"))

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        whole = F.transform("vec", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return in_blocks(finite(rows).select("id", F.size("vec").alias("width"), whole.alias("vec")), "width", size, name)

    # Candidates' blocks are dealt to slots, and each slot gets all queries.
    candidates = blocks(vectors, CANDIDATES, "candidates").withColumn("slot", F.pmod("candidates_part", F.lit(slots)))
    asked = blocks(queries, QUERIES, "queries").withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    met = candidates.join(asked, ["width", "slot"]).select("width", "queries_part", "queries", "candidates")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, known = Best(k), {}
        for width, part, queries, candidates in rows_of(batches, "width", "queries_part", "queries", "candidates"):
            ids, asked = unpacked(queries)
            reach = known.setdefault((width.as_py(), part.as_py()), np.full(len(ids), -np.inf))
            if best.add(*search_block(ids, asked, *unpacked(candidates), k, reach)):
                yield best.batch()
                best = Best(k)
        yield best.batch()

    found = met.mapInArrow(search, "query_id long, vec_id long, score double")
    return best_of_all(found, k).withColumn("score", F.col("score").cast("long"))
