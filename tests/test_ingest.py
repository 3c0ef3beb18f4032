"""Feed ingest: one row per message, decoded exactly as the permissive rules say."""

import pytest
from tests.compare import norm


def _bag(records, columns):
    from collections import Counter

    return Counter(tuple(norm(r[c], 9) for c in columns) for r in records)


def test_one_failing_query_stops_the_others(spark, tmp_path):
    from roadlake.streaming.ingest import watch

    healthy = [spark.readStream.format("rate").option("rowsPerSecond", "5").load()
               .writeStream.format("noop").option("checkpointLocation", str(tmp_path / f"ok{i}")).start()
               for i in range(4)]

    def explode(df, batch_id):
        if batch_id >= 1:
            raise RuntimeError("made-up failure for the test")

    failing = (spark.readStream.format("rate").option("rowsPerSecond", "5").load().writeStream
               .foreachBatch(explode).option("checkpointLocation", str(tmp_path / "bad"))
               .trigger(processingTime="1 second").start())
    with pytest.raises(Exception, match="made-up failure"):
        watch(spark, [*healthy, failing], poll_seconds=1.0, timeout_seconds=120)
    assert not any(q.isActive for q in healthy)
