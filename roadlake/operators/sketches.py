"""Frequent items in bounded memory: a mergeable Misra-Gries summary.

Each partition streams its Arrow batches through a summary of at most ``k`` counters:
batch counts are added, and whenever more than ``k`` items are held, the (k+1)-th
largest count is subtracted from every counter and non-positive ones are dropped.
Partition summaries (at most ``k`` rows each) are merged by summing counters and
reducing once more.  If ``delta`` is the total of all subtractions, every item's exact
count ``f`` satisfies ``count <= f <= count + delta`` and ``delta <= N / (k + 1)``
(mergeable summaries, Agarwal et al., 2012), so ``count + delta`` over-estimates by at
most ``N / (k + 1)``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.graphs import cut_lineage

SUMMARY_SCHEMA = "item string, count long, decrement long"


def _partition_summary(column: str, k: int):
    """The per-partition summary function.  It is self-contained (numpy and pandas
    only), so executors run it without importing this package."""
    def reduce(counts: dict) -> tuple[dict, int]:
        if len(counts) <= k:
            return counts, 0
        held = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
        cut = int(np.partition(held, -(k + 1))[-(k + 1)])
        return {item: c - cut for item, c in counts.items() if c > cut}, cut

    def summarize(batches):
        counts: dict = {}
        decrement = total = 0
        for pdf in batches:
            for item, c in pdf[column].value_counts(dropna=True).items():
                counts[item] = counts.get(item, 0) + int(c)
                total += int(c)
            counts, cut = reduce(counts)
            decrement += cut
        rows = pd.DataFrame({"item": list(counts), "count": np.fromiter(counts.values(), dtype=np.int64),
                             "decrement": np.zeros(len(counts), dtype=np.int64)})
        yield pd.concat([rows, pd.DataFrame({"item": [None], "count": [total], "decrement": [decrement]})])

    return summarize


def frequent_items(values: DataFrame, column: str, k: int) -> DataFrame:
    """``item, count_estimate, delta, total``: a Misra-Gries summary of ``column``
    (nulls ignored) with at most ``k`` items, each estimate an upper bound on its
    exact count that exceeds it by at most ``delta`` (itself at most total / (k+1))."""
    # The summaries are small and read several times, the values once.
    summaries = cut_lineage(values.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _partition_summary(column, k), SUMMARY_SCHEMA))
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("count"))
    local_cut, total = summaries.where(F.col("item").isNull()).agg(
        F.coalesce(F.sum("decrement"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
    # The global reduction needs only the (k+1)-th largest merged counter: a top-k.
    top = merged.orderBy(F.desc("count")).limit(k + 1).agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("m"))
    held, smallest = top.first()
    cut = int(smallest) if held == k + 1 else 0
    delta = int(local_cut) + cut
    return merged.where(F.col("count") > cut).select(
        F.col("item"), (F.col("count") - cut + delta).alias("count_estimate"),
        F.lit(delta).alias("delta"), F.lit(total).alias("total"))


def heavy_hitters(values: DataFrame, column: str, share: float) -> DataFrame:
    """Items whose estimated count exceeds ``share`` of all non-null values.

    With ``k + 1 >= 2 / share`` counters the estimate is within ``share / 2`` of the
    total above the exact count: every item above ``share`` is reported, none below
    ``share / 2`` is, and each estimate is at most ``share / 2`` of the total too high.
    """
    k = math.ceil(2 / share) - 1
    items = frequent_items(values, column, k)
    return items.where(F.col("count_estimate") > F.col("total") * F.lit(share))
