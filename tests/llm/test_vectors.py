"""Vector searches against brute force."""

import numpy as np

from roadlake.llm import neighbours, top_k

SCHEMA = "vec_id long, embedding array<float>, score string, bucket int"
ODD = [(None, [1.0] * 8), (9001, None), (9002, []), (9003, [1.0, None] * 4), (9004, [float("nan")] * 8),
       (9005, [float("inf")] * 8), (9006, [1.0] * 3)]


def table(spark, vectors):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + ODD
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def brute(scores, asked, k):
    found = []
    for q in asked:
        others = [i for i in range(len(scores)) if i != q]
        found += [(q, n + 1, i, scores[q, i]) for n, i in enumerate(sorted(others, key=lambda i: (-scores[q, i], i))[:k])]
    return found


def test_largest_products_are_exact_with_ties_and_odd_rows(spark):
    # Few distinct values make ties; one vector is repeated often.
    vectors = np.random.default_rng(0).integers(-3, 4, (600, 32)) / 7
    vectors[100:300] = vectors[100]
    vectors = vectors.astype(np.float32)
    whole = np.floor(256 * vectors.astype(float))
    docs = table(spark, vectors)
    found = top_k.largest_products(docs, docs.where("vec_id % 50 = 0"), k=5).collect()
    assert sorted(map(tuple, found)) == brute(whole @ whole.T, range(0, 600, 50), 5)
    few = docs.where("vec_id < 3")
    assert top_k.largest_products(few, few, k=5).count() == 6
    assert top_k.largest_products(docs.limit(0), docs.limit(0)).count() == 0


def test_segment_features_bound_the_inner_product():
    a, b = np.random.default_rng(1).normal(size=(2, 200, 19))
    for segments in (1, 2, 8, 19):
        assert (top_k.segment_features(a, segments) @ top_k.segment_features(b, segments).T >= a @ b.T - 1e-9).all()


def test_neighbours_reach_a_recall_of_nine_tenths(spark):
    rand = np.random.default_rng(2)
    vectors = (rand.normal(size=(40, 64))[rand.integers(0, 40, 3000)] + rand.normal(size=(3000, 64))).astype(np.float32)
    vectors[7] = 0
    unit = vectors.astype(float) / np.maximum(np.linalg.norm(vectors.astype(float), axis=1, keepdims=True), 1e-30)
    docs = table(spark, vectors)
    found = neighbours.nearest_neighbours(docs, docs.where("vec_id % 50 = 0"), k=5).collect()
    expected = {(q, i) for q, _, i, _ in brute(unit @ unit.T, range(0, 3000, 50), 5)}
    assert len({(r.query_id, r.vec_id) for r in found} & expected) >= 0.9 * len(expected)
    assert all(abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12 and r.vec_id != 7 for r in found)
    assert neighbours.nearest_neighbours(docs.limit(0), docs.limit(0)).count() == 0


def test_queries_with_empty_buckets_are_compared_with_all_vectors(spark):
    # Vectors far apart, two of them equal.
    vectors = np.array([[1, 0, 0, 0], [-1, 0, 0, 0], [0, 1, 0, 0], [0, 1, 0, 0]], np.float32)
    docs = table(spark, vectors)
    found = neighbours.nearest_neighbours(docs, docs, k=5, probes=1).where("query_id < 9000 and vec_id < 9000").collect()
    scores = vectors.astype(float) @ vectors.T.astype(float)
    assert sorted(map(tuple, found)) == brute(scores, range(4), 5)
