"""Physical plans: no Python evaluation, filters and projections reach the
Parquet scan, aggregates combine map-side."""

import pytest

from roadlens import jobs
from tests.support import data_dir

PURE_JOBS = [
    "zone_stats", "road_stats", "congestion_counts", "congested_readings", "lake_scan", "congestion_rate",
    "reading_time_fields", "windowed_zone_stats", "sliding_zone_volume", "congestion_heatmap",
    "daily_zone_stats", "hourly_road_speed", "rush_offpeak_zone_stats", "peak_hours",
    "recurring_congestion", "offset_date_mismatch", "zone_period_stats", "zone_label_variants",
    "canonical_zone_stats", "measure_quality", "lake_file_stats", "arrival_lag", "late_readings",
    "duplicate_readings", "road_type_conflicts", "sensor_zone_changes", "slowest_roads",
    "busiest_sensors", "busiest_roads", "zone_road_type_speed_matrix", "zone_road_type_rollup",
    "approx_distinct_sensors", "approx_speed_quantiles", "approx_arrival_lag_quantiles",
    "approx_heavy_roads", "speed_ewma", "congestion_episodes", "sensor_gaps", "stale_sensors",
    "sensor_daily_activity", "zone_volume_forecast", "zone_traffic_latest_first", "zone_timeline",
    "speed_in_range", "congestion_in_range", "congestion_growth", "latest_history_block",
    "history_run_audit", "history_daily_rollup", "output_check", "snapshot_scan", "dashboard_kpis",
    "alert_feed", "zone_chart_data", "decode_messages", "route_messages", "rejected_messages",
    "landing_counts", "landing_reconciliation", "topic_offset_audit", "message_delay", "topic_publish",
    "input_check",
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas", "AggregateInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_congestion_filter_and_columns_reach_scan(spark):
    plan = plan_text(jobs.congestion_counts(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(occupancy_rate), GreaterThan(occupancy_rate,20.0)]" in plan
    assert "ReadSchema: struct<zone:string,occupancy_rate:double>" in plan


def test_zone_stats_combines_map_side(spark):
    plan = plan_text(jobs.zone_stats(spark, data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2 and "partial_avg" in plan


def test_panel_range_reaches_scan(spark):
    plan = plan_text(jobs.speed_in_range(spark, data_dir("sf0.001")))
    # Spark truncates the filter list in the plan text after the first bound.
    assert "PushedFilters: [IsNotNull(processing_time), GreaterThanOrEqual(processing_time" in plan
    assert "ReadSchema: struct<avg_speed:double,processing_time:timestamp>" in plan
