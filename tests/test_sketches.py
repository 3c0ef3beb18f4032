"""The frequent-items summary keeps its error bound, on skewed rows the test builds."""

import random
from collections import Counter

import pytest

from roadlake.operators.sketches import frequent_items, heavy_hitters


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_frequent_items_error_bound(spark, partitions):
    rnd = random.Random(partitions)
    # One item takes a third of all rows, a few are common, many are rare; some nulls.
    values = (["hot"] * 3000 + [f"warm-{i}" for i in range(20) for _ in range(150)]
              + [f"rare-{rnd.randint(0, 5000)}" for _ in range(3000)] + [None] * 50)
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "item string").repartition(partitions)
    exact = Counter(v for v in values if v is not None)
    n = sum(exact.values())
    k = 49
    got = {r.item: r for r in frequent_items(df, "item", k).collect()}
    assert len(got) <= k
    for item, r in got.items():
        assert exact[item] <= r.count_estimate <= exact[item] + r.delta
        assert r.delta <= n / (k + 1) and r.total == n
    for item, c in exact.items():
        if c > n / (k + 1):
            assert item in got


def test_heavy_hitter_thresholds(spark):
    values = ["a"] * 500 + ["b"] * 90 + ["c"] * 30 + [f"x{i}" for i in range(9380)]
    df = spark.createDataFrame([(v,) for v in values], "item string").repartition(7)
    got = {r.item: r.count_estimate for r in heavy_hitters(df, "item", 0.01).collect()}
    n = len(values)
    assert "a" in got and "c" not in got
    for item, est in got.items():
        exact = values.count(item)
        assert exact <= est <= exact + 0.005 * n
