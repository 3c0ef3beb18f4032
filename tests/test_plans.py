"""Physical plan properties that matter at scale: no shuffle or Python in the ingest,
filters and columns pushed into the scan, one scan for blocked windows, bounded
broadcasts."""

from roadlake.operators.decode import distinct_all, feed_rows
from roadlake.plans import journeys as J
from roadlake.plans import messages as M
from roadlake.plans import network as N
from roadlake.sources.feeds import VEHICLE
from roadlake.sources.tables import messages


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The plan adaptive execution ran (its initial plan is left out)."""
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


def test_ingest_projection_is_narrow(spark, sf001):
    rows = feed_rows(messages(spark, sf001), VEHICLE)
    text = plan(rows)
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert text.count("from_json") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,vehicle_data)]" in text
    assert "ReadSchema: struct<value:binary,topic:string>" in text


def test_report_reads_only_what_it_needs(spark, sf001):
    text = plan(M.weather_hourly_by_device(spark, sf001))
    assert "EqualTo(topic,weather_data)" in text
    assert "ReadSchema: struct<key:binary,value:binary,topic:string>" in text


def test_blocked_running_sum_scans_the_readings_once(spark, sf001):
    text = final_plan(J.running_clock(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert "ReusedExchange" in text
    # Block totals are combined map-side before their shuffle.
    assert "partial_sum" in text


def test_nearest_camera_never_pairs_points_with_cameras(spark, sf001):
    text = final_plan(N.nearest_camera(spark, sf001))
    # The registry arrives as one broadcast row folded per reading; no cartesian product.
    assert "BroadcastNestedLoopJoin" in text and "BroadcastExchange" in text
    assert "CartesianProduct" not in text
    assert "aggregate(" in text


def test_sample_broadcasts_one_row_per_topic(spark, sf001):
    text = plan(M.sample_messages_per_topic(spark, sf001))
    assert "BroadcastExchange" in text


def test_multi_feed_reports_scan_the_log_once(spark, sf001):
    for job in (M.schema_drift_report, M.tick_reassembly, M.speed_discrepancy, M.late_arrival_report,
                M.feed_validation_report, M.tick_completeness):
        assert final_plan(job(spark, sf001)).count("FileScan parquet") == 1, job.__name__


def test_speed_pairs_are_aggregated_without_joining_records_to_their_totals(spark, sf001):
    text = final_plan(M.speed_discrepancy(spark, sf001))
    # The only join brings the running sums of earlier blocks.
    assert text.count("Join ") == 1


def test_copies_of_all_feeds_are_shuffled_by_a_digest_without_their_keys(spark, sf001):
    shuffles = [line for line in plan(distinct_all(messages(spark, sf001), ("deviceId", "speed"))).splitlines() if "Exchange" in line]
    assert len(shuffles) == 1 and "key#" not in shuffles[0]
