"""Missing lakes, empty histories and empty snapshots give empty answers,
not errors."""

import datetime as dt

from roadlens import jobs
from roadlens.operators import history, serving
from roadlens.schema import SNAPSHOT_LINE_SCHEMA, ZONE_HISTORY_SCHEMA


def test_missing_lake(spark, scratch):
    assert jobs.lake_scan(spark, scratch).count() == 0
    assert jobs.zone_stats(spark, scratch).count() == 0
    check = jobs.input_check(spark, scratch).first()
    assert (check.check, check.observed, check.passed) == ("raw_lake_has_data", 0, False)
    assert jobs.lake_refresh(spark, scratch).count() == 0


def test_empty_history(spark):
    zones = spark.createDataFrame([], ZONE_HISTORY_SCHEMA)
    out = history.output_check(zones, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)).first()
    assert (out.run_rows, out.total_rows, out.passed) == (0, 0, False)
    assert history.zone_timeline(zones, dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)).count() == 0
    assert history.latest_history_block(zones, spark.createDataFrame([], "road_id string, road_type string, "
                                                                         "avg_speed double, processing_time timestamp"),
                                        spark.createDataFrame([], "zone string, congestion_events bigint, "
                                                                  "processing_time timestamp")).count() == 0


def test_empty_snapshots(spark):
    # Only a checksum file and a stale copy: no part file, so no records.
    lines = spark.createDataFrame([("zone_stats", ".part-00000.json.crc", 1, "crc 1"),
                                   ("zone_stats", "part-00000.json.old", 1, '{"zone":"A"}')],
                                  SNAPSHOT_LINE_SCHEMA)
    records = serving.snapshot_scan(lines)
    assert records.count() == 0
    assert serving.alert_feed(records).count() == 0
    assert serving.zone_chart_data(records).count() == 0
    kpi = serving.dashboard_kpis(records).first()
    assert (kpi.traffic_intensity_index, kpi.global_avg_speed, kpi.speed_label, kpi.active_zones) == \
        (0, 0.0, "0.00 km/h", 0)
