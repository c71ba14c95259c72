"""Every job with an exact answer agrees with its DuckDB reference SQL."""

import pytest

from roadlens import jobs
from roadlens.operators import alerts as AL
from roadlens.operators import cubes as CU
from roadlens.operators import history as HI
from roadlens.operators import messages as ME
from roadlens.operators import metrics as MT
from roadlens.operators import quality as QU
from roadlens.operators import rankings as RK
from roadlens.operators import sequences as SQ
from roadlens.operators import serving as SV
from roadlens.operators import timeviews as TV
from roadlens.operators import zone_fill as ZF
from roadlens.plans import backfill as BF
from roadlens.plans import compaction as CP
from roadlens.plans import curated as CU_PLAN
from roadlens.plans import ingest as IN
from roadlens.plans import refresh as RF
from roadlens.plans import repair as RP
from roadlens.plans import retention as RT
from roadlens.streaming import current as CM
from tests.support import assert_rows_match, data_dir, duck

CASES = {
    "zone_stats": (jobs.zone_stats, MT.ZONE_STATS_SQL),
    "road_stats": (jobs.road_stats, MT.ROAD_STATS_SQL),
    "congestion_counts": (jobs.congestion_counts, MT.CONGESTION_COUNTS_SQL),
    "congested_readings": (jobs.congested_readings, MT.CONGESTED_READINGS_SQL),
    "lake_scan": (jobs.lake_scan, MT.LAKE_SCAN_SQL),
    "congestion_rate": (jobs.congestion_rate, MT.CONGESTION_RATE_SQL),
    "reading_time_fields": (jobs.reading_time_fields, TV.READING_TIME_FIELDS_SQL),
    "windowed_zone_stats": (jobs.windowed_zone_stats, TV.WINDOWED_ZONE_STATS_SQL),
    "sliding_zone_volume": (jobs.sliding_zone_volume, TV.SLIDING_ZONE_VOLUME_SQL),
    "congestion_heatmap": (jobs.congestion_heatmap, TV.CONGESTION_HEATMAP_SQL),
    "daily_zone_stats": (jobs.daily_zone_stats, TV.DAILY_ZONE_STATS_SQL),
    "hourly_road_speed": (jobs.hourly_road_speed, TV.HOURLY_ROAD_SPEED_SQL),
    "rush_offpeak_zone_stats": (jobs.rush_offpeak_zone_stats, TV.RUSH_OFFPEAK_ZONE_STATS_SQL),
    "peak_hours": (jobs.peak_hours, TV.PEAK_HOURS_SQL),
    "recurring_congestion": (jobs.recurring_congestion, TV.RECURRING_CONGESTION_SQL),
    "offset_date_mismatch": (jobs.offset_date_mismatch, TV.OFFSET_DATE_MISMATCH_SQL),
    "zone_period_stats": (jobs.zone_period_stats, TV.ZONE_PERIOD_STATS_SQL),
    "zone_label_variants": (jobs.zone_label_variants, QU.ZONE_LABEL_VARIANTS_SQL),
    "canonical_zone_stats": (jobs.canonical_zone_stats, QU.CANONICAL_ZONE_STATS_SQL),
    "measure_quality": (jobs.measure_quality, QU.MEASURE_QUALITY_SQL),
    "quarantine_readings": (jobs.quarantine_readings, QU.QUARANTINE_READINGS_SQL),
    "lake_file_stats": (jobs.lake_file_stats, QU.LAKE_FILE_STATS_SQL),
    "arrival_lag": (jobs.arrival_lag, QU.ARRIVAL_LAG_SQL),
    "late_readings": (jobs.late_readings, QU.LATE_READINGS_SQL),
    "duplicate_readings": (jobs.duplicate_readings, QU.DUPLICATE_READINGS_SQL),
    "dedup_readings": (jobs.dedup_readings, QU.DEDUP_READINGS_SQL),
    "road_type_conflicts": (jobs.road_type_conflicts, QU.ROAD_TYPE_CONFLICTS_SQL),
    "sensor_zone_changes": (jobs.sensor_zone_changes, QU.SENSOR_ZONE_CHANGES_SQL),
    "slowest_roads": (jobs.slowest_roads, RK.SLOWEST_ROADS_SQL),
    "busiest_sensors": (jobs.busiest_sensors, RK.BUSIEST_SENSORS_SQL),
    "busiest_roads": (jobs.busiest_roads, RK.BUSIEST_ROADS_SQL),
    "zone_road_type_speed_matrix": (jobs.zone_road_type_speed_matrix, CU.ZONE_ROAD_TYPE_SPEED_MATRIX_SQL),
    "zone_road_type_rollup": (jobs.zone_road_type_rollup, CU.ZONE_ROAD_TYPE_ROLLUP_SQL),
    "speed_ewma": (jobs.speed_ewma, SQ.SPEED_EWMA_SQL),
    "congestion_episodes": (jobs.congestion_episodes, SQ.CONGESTION_EPISODES_SQL),
    "sensor_gaps": (jobs.sensor_gaps, SQ.SENSOR_GAPS_SQL),
    "stale_sensors": (jobs.stale_sensors, SQ.STALE_SENSORS_SQL),
    "sensor_daily_activity": (jobs.sensor_daily_activity, SQ.SENSOR_DAILY_ACTIVITY_SQL),
    "zone_traffic_latest_first": (jobs.zone_traffic_latest_first, HI.ZONE_TRAFFIC_LATEST_FIRST_SQL),
    "zone_timeline": (jobs.zone_timeline, HI.ZONE_TIMELINE_SQL),
    "speed_in_range": (jobs.speed_in_range, HI.SPEED_IN_RANGE_SQL),
    "congestion_in_range": (jobs.congestion_in_range, HI.CONGESTION_IN_RANGE_SQL),
    "congestion_growth": (jobs.congestion_growth, HI.CONGESTION_GROWTH_SQL),
    "latest_history_block": (jobs.latest_history_block, HI.LATEST_HISTORY_BLOCK_SQL),
    "history_run_audit": (jobs.history_run_audit, HI.HISTORY_RUN_AUDIT_SQL),
    "history_daily_rollup": (jobs.history_daily_rollup, HI.HISTORY_DAILY_ROLLUP_SQL),
    "output_check": (jobs.output_check, HI.OUTPUT_CHECK_SQL),
    "snapshot_scan": (jobs.snapshot_scan, SV.SNAPSHOT_SCAN_SQL),
    "dashboard_kpis": (jobs.dashboard_kpis, SV.DASHBOARD_KPIS_SQL),
    "zone_chart_data": (jobs.zone_chart_data, SV.ZONE_CHART_DATA_SQL),
    "alert_feed": (jobs.alert_feed, SV.ALERT_FEED_SQL),
    "decode_messages": (jobs.decode_messages, ME.DECODE_MESSAGES_SQL),
    "route_messages": (jobs.route_messages, ME.ROUTE_MESSAGES_SQL),
    "rejected_messages": (jobs.rejected_messages, ME.REJECTED_MESSAGES_SQL),
    "landing_counts": (jobs.landing_counts, ME.LANDING_COUNTS_SQL),
    "landing_reconciliation": (jobs.landing_reconciliation, ME.LANDING_RECONCILIATION_SQL),
    "topic_offset_audit": (jobs.topic_offset_audit, ME.TOPIC_OFFSET_AUDIT_SQL),
    "message_delay": (jobs.message_delay, ME.MESSAGE_DELAY_SQL),
    "batch_landing": (jobs.batch_landing, ME.LANDED_LAKE_SQL),
    "stream_landing": (jobs.stream_landing, ME.LANDED_LAKE_SQL),
    "stream_dedup": (jobs.stream_dedup, ME.DEDUP_LANDED_LAKE_SQL),
    "live_landing_counts": (jobs.live_landing_counts, ME.LIVE_LANDING_COUNTS_SQL),
    "live_zone_stats": (jobs.live_zone_stats, ME.LIVE_ZONE_STATS_SQL),
    "live_road_speed": (jobs.live_road_speed, ME.LIVE_ROAD_SPEED_SQL),
    "live_windowed_zone_stats": (jobs.live_windowed_zone_stats, ME.LIVE_WINDOWED_ZONE_STATS_SQL),
    "live_congestion_counts": (jobs.live_congestion_counts, ME.LIVE_CONGESTION_COUNTS_SQL),
    "input_check": (jobs.input_check, RF.INPUT_CHECK_SQL),
    "lake_refresh": (jobs.lake_refresh, RF.LAKE_REFRESH_SQL),
    "incremental_refresh": (jobs.incremental_refresh, RF.LAKE_REFRESH_SQL),
    "history_backfill": (jobs.history_backfill, BF.HISTORY_BACKFILL_SQL),
    "lake_compaction": (jobs.lake_compaction, CP.LAKE_COMPACTION_SQL),
    "road_congestion_rate": (jobs.road_congestion_rate, AL.ROAD_CONGESTION_RATE_SQL),
    "zone_hourly_profile": (jobs.zone_hourly_profile, AL.ZONE_HOURLY_PROFILE_SQL),
    "speed_drop_alerts": (jobs.speed_drop_alerts, AL.SPEED_DROP_ALERTS_SQL),
    "payload_fields": (jobs.payload_fields, ME.PAYLOAD_FIELDS_SQL),
    "late_landing_impact": (jobs.late_landing_impact, QU.LATE_LANDING_IMPACT_SQL),
    "road_incidents": (jobs.road_incidents, AL.ROAD_INCIDENTS_SQL),
    "live_congestion_alerts": (jobs.live_congestion_alerts, ME.LIVE_CONGESTION_ALERTS_SQL),
    "landing_repair": (jobs.landing_repair, RP.LANDING_REPAIR_SQL),
    "lake_retention": (jobs.lake_retention, RT.LAKE_RETENTION_SQL),
    "ingest_and_refresh": (jobs.ingest_and_refresh, IN.INGEST_AND_REFRESH_SQL),
    "zone_weekday_profile": (jobs.zone_weekday_profile, AL.ZONE_WEEKDAY_PROFILE_SQL),
    "period_metrics": (jobs.period_metrics, TV.PERIOD_METRICS_SQL),
    "dashboard_reconciliation": (jobs.dashboard_reconciliation, SV.DASHBOARD_RECONCILIATION_SQL),
    "clean_refresh": (jobs.clean_refresh, CU_PLAN.CLEAN_REFRESH_SQL),
    "missing_zone_fill": (jobs.missing_zone_fill, ZF.MISSING_ZONE_FILL_SQL),
    "current_metrics": (jobs.current_metrics, CM.CURRENT_METRICS_SQL),
    "refresh_checks": (jobs.refresh_checks, RF.REFRESH_CHECKS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    root = data_dir(folder)
    df = job(spark, root)
    con = duck(root)
    expected = con.execute(sql)
    cols = [d[0] for d in expected.description]
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_rows_match(df.collect(), expected.fetchall(), label=name)
