"""Tables kept current by appended changes: small batches, replays, folds, and which copy counts."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from roadlake.streaming.batches import committed_folders
from roadlake.streaming.deltas import DeltaTable


def test_a_batch_appends_only_what_it_changes(spark, tmp_path):
    table = DeltaTable(str(tmp_path), "k string, n long, last long", ("k",), {"n": F.sum, "last": F.max}, fold_every=3)
    expected = {}
    for batch in range(8):
        rows = [("a", 1, batch)] if batch % 2 else [(k, 1, batch) for k in "abc"]
        for _ in range(2):  # the second time is a replay, as after a crash
            table.append(spark.createDataFrame(rows, "k string, n long, last long"), batch)
        for k, n, last in rows:
            expected[k] = (expected.get(k, (0,))[0] + n, last)
        assert {r.k: (r.n, r["last"]) for r in table.read(spark).collect()} == expected
    assert spark.read.parquet(committed_folders(spark, str(tmp_path))[7]).count() == 1
    assert list(committed_folders(spark, f"{tmp_path}/folds")) == [2, 5]
    # After a fold, older batches are not read.
    assert not [f for f in table.read(spark).inputFiles() if "/batch=000000000004/" in f and "folds" not in f]
