"""Runnable jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that publish
output write below the session's checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.timefields import event_ts
from roadlens.operators import alerts as AL
from roadlens.operators import approx as A
from roadlens.operators import cubes as C
from roadlens.operators import forecast as FC
from roadlens.operators import history as H
from roadlens.operators import messages as M
from roadlens.operators import metrics, timeviews
from roadlens.operators import quality as Q
from roadlens.operators import rankings as R
from roadlens.operators import sequences as SQ
from roadlens.operators import serving as V
from roadlens.operators.zone_fill import fill_zones
from roadlens.plans import backfill, compaction, curated, incremental, ingest, landing, repair, retention
from roadlens.plans import refresh as refresh_plan
from roadlens.plans.store import HistoryStore
from roadlens.schema import METRIC_ROW_SCHEMA
from roadlens.session import fresh_folder
from roadlens.sources import tables, topic
from roadlens.sources.lake import scan_landed_lake
from roadlens.streaming import current, live
from roadlens.streaming import landing as s_landing

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def zone_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.zone_stats(tables.lake_readings(spark, root))


def road_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.road_stats(tables.lake_readings(spark, root))


def congestion_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.congestion_counts(tables.lake_readings(spark, root))


def congested_readings(spark: SparkSession, root: str) -> DataFrame:
    return metrics.congested_readings(tables.lake_readings(spark, root))


def lake_scan(spark: SparkSession, root: str) -> DataFrame:
    return metrics.lake_scan(tables.lake_readings(spark, root))


def congestion_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.congestion_rate(tables.lake_readings(spark, root))


def reading_time_fields(spark: SparkSession, root: str) -> DataFrame:
    return timeviews.reading_time_fields(tables.lake_readings(spark, root))


def windowed_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    return timeviews.windowed_zone_stats(tables.lake_readings(spark, root))


def sliding_zone_volume(spark: SparkSession, root: str) -> DataFrame:
    return timeviews.sliding_zone_volume(tables.lake_readings(spark, root))


def congestion_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return timeviews.congestion_heatmap(tables.lake_readings(spark, root))


def daily_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    return timeviews.daily_zone_stats(tables.lake_readings(spark, root))


def hourly_road_speed(spark: SparkSession, root: str) -> DataFrame:
    return timeviews.hourly_road_speed(tables.lake_readings(spark, root))


def rush_offpeak_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    return timeviews.rush_offpeak_zone_stats(tables.lake_readings(spark, root))


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return timeviews.peak_hours(tables.lake_readings(spark, root))


def recurring_congestion(spark: SparkSession, root: str) -> DataFrame:
    return timeviews.recurring_congestion(tables.lake_readings(spark, root))


def offset_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return timeviews.offset_date_mismatch(tables.lake_readings(spark, root))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.decode_messages(tables.sensor_messages(spark, root))


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.route_messages(tables.sensor_messages(spark, root))


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    return M.payload_fields(tables.sensor_messages(spark, root))


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Writes the unlandable messages to a quarantine table and returns it."""
    out = fresh_folder(spark, "rejected_messages")
    M.rejected_messages(tables.sensor_messages(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def landing_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.landing_counts(tables.sensor_messages(spark, root))


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return M.landing_reconciliation(tables.sensor_messages(spark, root))


def topic_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    return M.topic_offset_audit(tables.sensor_messages(spark, root))


def message_delay(spark: SparkSession, root: str) -> DataFrame:
    return M.message_delay(tables.sensor_messages(spark, root))


# ---- data quality ------------------------------------------------------------

def zone_label_variants(spark: SparkSession, root: str) -> DataFrame:
    return Q.zone_label_variants(tables.lake_readings(spark, root))


def canonical_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    return Q.canonical_zone_stats(tables.lake_readings(spark, root))


def measure_quality(spark: SparkSession, root: str) -> DataFrame:
    return Q.measure_quality(tables.lake_readings(spark, root))


def lake_file_stats(spark: SparkSession, root: str) -> DataFrame:
    return Q.lake_file_stats(tables.lake_readings(spark, root))


def arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return Q.arrival_lag(tables.lake_readings(spark, root))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_readings(tables.lake_readings(spark, root))


def late_landing_impact(spark: SparkSession, root: str) -> DataFrame:
    """What every run in the zone history counted, and what it missed by up to an hour."""
    return Q.late_landing_impact(tables.zone_history(spark, root), tables.lake_readings(spark, root))


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_readings(tables.lake_readings(spark, root))


def road_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Q.road_type_conflicts(tables.lake_readings(spark, root))


def sensor_zone_changes(spark: SparkSession, root: str) -> DataFrame:
    return Q.sensor_zone_changes(tables.lake_readings(spark, root))


# ---- rankings, cubes, approximations -------------------------------------------

def slowest_roads(spark: SparkSession, root: str) -> DataFrame:
    return R.slowest_roads(tables.lake_readings(spark, root))


def busiest_sensors(spark: SparkSession, root: str) -> DataFrame:
    return R.busiest_sensors(tables.lake_readings(spark, root))


def busiest_roads(spark: SparkSession, root: str) -> DataFrame:
    return R.busiest_roads(tables.lake_readings(spark, root))


def zone_road_type_speed_matrix(spark: SparkSession, root: str) -> DataFrame:
    return C.zone_road_type_speed_matrix(tables.lake_readings(spark, root))


def zone_road_type_rollup(spark: SparkSession, root: str) -> DataFrame:
    return C.zone_road_type_rollup(tables.lake_readings(spark, root))


def approx_distinct_sensors(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_sensors(tables.lake_readings(spark, root))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_speed_quantiles(tables.lake_readings(spark, root))


def approx_arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_arrival_lag_quantiles(tables.lake_readings(spark, root))


def approx_heavy_roads(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_heavy_roads(tables.lake_readings(spark, root))


# ---- ordered per-sensor views and the forecast ----------------------------------

def speed_ewma(spark: SparkSession, root: str) -> DataFrame:
    return SQ.speed_ewma(tables.lake_readings(spark, root))


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    return SQ.congestion_episodes(tables.lake_readings(spark, root))


def sensor_gaps(spark: SparkSession, root: str) -> DataFrame:
    return SQ.sensor_gaps(tables.lake_readings(spark, root))


def stale_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Silent sensors as of the latest event time in the lake."""
    return SQ.stale_sensors(tables.lake_readings(spark, root))


def sensor_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return SQ.sensor_daily_activity(tables.lake_readings(spark, root))


def zone_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return FC.zone_volume_forecast(tables.lake_readings(spark, root))


def zone_period_stats(spark: SparkSession, root: str) -> DataFrame:
    """Zone metrics for the week starting the day after the first event day."""
    lake = tables.lake_readings(spark, root)
    start, _ = event_span(lake)
    if start is None:
        start = _EPOCH
    start = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    return timeviews.zone_period_stats(lake, start, start + dt.timedelta(days=7))


def period_metrics(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc),
                   end: dt.datetime = dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The refresh's figures for one event-time period."""
    return timeviews.period_metrics(tables.lake_readings(spark, root), start, end)


def event_span(lake: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Earliest and latest valid event time of a lake (UTC)."""
    return _span(lake.select(event_ts(F.col("event_time")).alias("t")), "t")


def _span(df: DataFrame, col: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    row = df.agg(F.min(F.unix_micros(col)).alias("lo"), F.max(F.unix_micros(col)).alias("hi")).first()
    return _from_micros(row["lo"]), _from_micros(row["hi"])


def _from_micros(us: int | None) -> dt.datetime | None:
    if us is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


# ---- history panels ------------------------------------------------------------

def history_span(df: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """First and last processing_time of a history table (UTC)."""
    lo, hi = _span(df, "processing_time")
    return (lo or _EPOCH), (hi or _EPOCH)


def zone_traffic_latest_first(spark: SparkSession, root: str) -> DataFrame:
    """Zone traffic panel over every run in the history."""
    zones = tables.zone_history(spark, root)
    return H.zone_traffic_latest_first(zones, *history_span(zones))


def zone_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Zone timeline panel over every run in the history."""
    zones = tables.zone_history(spark, root)
    return H.zone_timeline(zones, *history_span(zones))


def speed_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Average speed panel over every run in the history."""
    roads = tables.road_history(spark, root)
    return H.speed_in_range(roads, *history_span(roads))


def congestion_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Congestion panel over every run in the history."""
    cong = tables.congestion_history(spark, root)
    return H.congestion_in_range(cong, *history_span(cong))


def congestion_growth(spark: SparkSession, root: str) -> DataFrame:
    return H.congestion_growth(tables.congestion_history(spark, root))


def latest_history_block(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_history_block(tables.zone_history(spark, root), tables.road_history(spark, root),
                                  tables.congestion_history(spark, root))


def history_run_audit(spark: SparkSession, root: str) -> DataFrame:
    return H.history_run_audit(tables.zone_history(spark, root), tables.road_history(spark, root),
                               tables.congestion_history(spark, root))


def history_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return H.history_daily_rollup(tables.zone_history(spark, root))


def output_check(spark: SparkSession, root: str) -> DataFrame:
    """Check of the latest run stamped in the zone history."""
    zones = tables.zone_history(spark, root)
    return H.output_check(zones, history_span(zones)[1])


# ---- dashboard -------------------------------------------------------------------

def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    return V.snapshot_scan(tables.snapshot_lines(spark, root))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return V.dashboard_kpis(V.snapshot_scan(tables.snapshot_lines(spark, root)))


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    return V.alert_feed(V.snapshot_scan(tables.snapshot_lines(spark, root)))


def dashboard_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Figures that differ between the snapshots and the history's newest run."""
    return V.dashboard_reconciliation(snapshot_scan(spark, root), latest_history_block(spark, root))


def zone_chart_data(spark: SparkSession, root: str) -> DataFrame:
    return V.zone_chart_data(V.snapshot_scan(tables.snapshot_lines(spark, root)))


# ---- publishing ------------------------------------------------------------------

def topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the stored readings as topic records below the checkpoint
    folder (``roadlens.operators.messages.publish`` writes to a broker) and
    returns the published key and value."""
    out = fresh_folder(spark, "topic_publish")
    M.publish_records(M.encode_readings(tables.lake_readings(spark, root)), out)
    return spark.read.parquet(out).select("key", "value")


# ---- refresh, backfill and curated tables (write below the checkpoint folder) ----

def _lake_or_none(spark: SparkSession, root: str) -> DataFrame | None:
    if not tables.path_exists(spark, tables.table_path(root, "lake_readings")):
        return None
    return tables.lake_readings(spark, root)


def input_check(spark: SparkSession, root: str) -> DataFrame:
    return refresh_plan.input_check(spark, _lake_or_none(spark, root))


def lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh stamped with the latest landing time, published below a fresh
    folder of the checkpoint root."""
    lake = _lake_or_none(spark, root)
    if lake is None:
        return spark.createDataFrame([], METRIC_ROW_SCHEMA)
    _, run_time = _span(lake, "landed_at")
    out = fresh_folder(spark, "lake_refresh")
    targets = refresh_plan.PublishTargets(
        json_root=f"{out}/snapshots/json", parquet_root=f"{out}/snapshots/parquet",
        history=HistoryStore(spark, f"{out}/history"))
    return refresh_plan.refresh(spark, lake, run_time or _EPOCH, targets)


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """History of five-minute runs from the first landing to the last."""
    lake = tables.lake_readings(spark, root)
    first, last = _span(lake, "landed_at")
    if first is None:
        return spark.createDataFrame([], METRIC_ROW_SCHEMA)
    start = first - dt.timedelta(microseconds=(first - _EPOCH) // dt.timedelta(microseconds=1) % 300_000_000)
    store = HistoryStore(spark, fresh_folder(spark, "history_backfill"))
    return backfill.backfill_history(lake, store, start, last)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Three incremental runs (a third, two thirds and all of the landing
    span); returns the last, which equals a full refresh of the lake."""
    lake = tables.lake_readings(spark, root)
    first, last = _span(lake, "landed_at")
    if first is None:
        return spark.createDataFrame([], METRIC_ROW_SCHEMA)
    out = fresh_folder(spark, "incremental_refresh")
    targets = refresh_plan.PublishTargets(
        json_root=f"{out}/snapshots/json", parquet_root=f"{out}/snapshots/parquet",
        history=HistoryStore(spark, f"{out}/history"))
    span = last - first
    rows = None
    for run_time in (first + span / 3, first + 2 * span / 3, last):
        rows = incremental.incremental_refresh(lake, f"{out}/state", run_time, targets)
    return rows


def lake_retention(spark: SparkSession, root: str) -> DataFrame:
    """Takes folders before 17 March 2025 out of the lake and refreshes the metrics from the rest and the totals."""
    lake = tables.lake_readings(spark, root)
    _, run_time = _span(lake, "landed_at")
    state = fresh_folder(spark, "lake_retention")
    retention.expire(lake, state, dt.date(2025, 3, 17))
    return retention.metrics_with_totals(lake, state, run_time or _EPOCH)


def ingest_and_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Lands all messages in an empty lake and publishes its metrics, stamped with the newest message's time."""
    messages = tables.sensor_messages(spark, root)
    _, run_time = _span(messages, "timestamp")
    out = fresh_folder(spark, "ingest_and_refresh")
    names = {"zone_stats": "zone_metrics", "road_stats": "road_metrics", "congestion_stats": "congestion_alerts"}
    targets = refresh_plan.PublishTargets(
        json_root=f"{out}/snapshots/json", parquet_root=f"{out}/snapshots/parquet",
        history=HistoryStore(spark, f"{out}/history", names=names))
    return ingest.ingest_and_refresh(messages, out, run_time or _EPOCH, targets)


def landing_repair(spark: SparkSession, root: str) -> DataFrame:
    """Lands the messages that the lake lacks beside it and returns them."""
    out = fresh_folder(spark, "landing_repair")
    return repair.repair_landing(tables.sensor_messages(spark, root), tables.lake_readings(spark, root), f"{out}/lake", f"{out}/missing")


def landed_lake_scan(spark: SparkSession, root: str) -> DataFrame:
    """Lands all messages in an empty lake and reads it with folder, file and landing time."""
    out = fresh_folder(spark, "landed_lake_scan")
    landing.land_batch(tables.sensor_messages(spark, root), f"{out}/lake", f"{out}/rejects")
    return scan_landed_lake(spark, f"{out}/lake")


def batch_landing(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "batch_landing")
    landing.land_batch(tables.sensor_messages(spark, root), f"{out}/lake", f"{out}/rejects")
    return landing.read_text_lake(spark, f"{out}/lake")


def lake_compaction(spark: SparkSession, root: str) -> DataFrame:
    return compaction.compact(tables.lake_readings(spark, root), fresh_folder(spark, "lake_compaction"))


def quarantine_readings(spark: SparkSession, root: str) -> DataFrame:
    """Writes clean and quarantined readings; returns the quarantined ones."""
    out = fresh_folder(spark, "quarantine_readings")
    curated.write_quarantine(tables.lake_readings(spark, root), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def clean_refresh(spark: SparkSession, root: str, run_time: dt.datetime = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Refreshes the metrics from clean, distinct readings below a fresh folder."""
    out = fresh_folder(spark, "clean_refresh")
    targets = refresh_plan.PublishTargets(
        json_root=f"{out}/snapshots/json", parquet_root=f"{out}/snapshots/parquet", history=HistoryStore(spark, f"{out}/history"))
    return curated.clean_refresh(tables.lake_readings(spark, root), run_time, f"{out}/run", targets)


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """Writes the deduplicated reading table and returns it."""
    out = fresh_folder(spark, "dedup_readings")
    curated.write_dedup(tables.lake_readings(spark, root), f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


def missing_zone_fill(spark: SparkSession, root: str) -> DataFrame:
    """Writes all readings with missing zones filled and returns the rows that lacked one."""
    out = fresh_folder(spark, "missing_zone_fill")
    fill_zones(tables.lake_readings(spark, root)).write.parquet(f"{out}/readings")
    return spark.read.parquet(f"{out}/readings").filter("lacked_zone").select(
        "lake_date", "lake_zone", "file_name", "sensor_id", "event_time", F.col("sent_zone").alias("zone"), "known_at", "filled_zone")


# ---- streams over the stored topic records ------------------------------------------

def _messages_stream(spark: SparkSession, root: str) -> DataFrame:
    return topic.record_stream(spark, tables.table_path(root, "sensor_messages"))


def stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic stream until drained; returns the landed lake."""
    out = fresh_folder(spark, "stream_landing")
    s_landing.drain(s_landing.start_landing(_messages_stream(spark, root), f"{out}/lake",
                                            f"{out}/rejects", f"{out}/checkpoints", trigger=None))
    return landing.read_text_lake(spark, f"{out}/lake")


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic stream with resends removed; returns the landed lake."""
    out = fresh_folder(spark, "stream_dedup")
    s_landing.drain(s_landing.start_dedup_landing(_messages_stream(spark, root), f"{out}/lake",
                                                  f"{out}/rejects", f"{out}/checkpoints", trigger=None))
    return landing.read_text_lake(spark, f"{out}/lake")


def _live(spark: SparkSession, root: str, name: str, view, **options) -> DataFrame:
    out = fresh_folder(spark, name)
    q = live.start_table(view(_messages_stream(spark, root)), f"{out}/table", f"{out}/checkpoint", trigger=None, **options)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def live_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, "live_zone_stats", live.zone_stats_view)


def live_road_speed(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, "live_road_speed", live.road_speed_view)


def live_windowed_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, "live_windowed_zone_stats", live.windowed_zone_stats_view)


def live_congestion_counts(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, "live_congestion_counts", live.congestion_counts_view)


def live_congestion_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "live_congestion_alerts")
    live.start_alerts(_messages_stream(spark, root), f"{out}/table", f"{out}/checkpoint", trigger=None).awaitTermination()
    return spark.read.parquet(f"{out}/table")


def current_metrics(spark: SparkSession, root: str,
                    batch_time: dt.datetime = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Metrics over the lake as of ``batch_time`` and the topic's messages that it lacks."""
    out = fresh_folder(spark, "current_metrics")
    current.start_current_metrics(_messages_stream(spark, root), tables.lake_readings(spark, root), batch_time, out, trigger=None).awaitTermination()
    return current.read_current_metrics(spark, out)


def live_landing_counts(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root, "live_landing_counts", live.landing_counts_view, finish=live.with_rejects_row)


# ---- alerts -------------------------------------------------------------------------------

def road_congestion_rate(spark: SparkSession, root: str) -> DataFrame:
    return AL.road_congestion_rate(tables.lake_readings(spark, root))


def zone_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return AL.zone_hourly_profile(tables.lake_readings(spark, root))


def zone_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return AL.zone_weekday_profile(tables.lake_readings(spark, root))


def speed_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    return AL.speed_drop_alerts(tables.lake_readings(spark, root))


def road_incidents(spark: SparkSession, root: str) -> DataFrame:
    return AL.road_incidents(tables.lake_readings(spark, root))


def refresh_checks(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh stamped with the latest landing time, then report its
    input check (lake holds readings) and output check (the run reached the
    zone history) as check rows."""
    lake = _lake_or_none(spark, root)
    run_time = (_span(lake, "landed_at")[1] if lake is not None else None) or _EPOCH
    history = HistoryStore(spark, f"{fresh_folder(spark, 'refresh_checks')}/history")
    refresh_plan.refresh(spark, lake, run_time, refresh_plan.PublishTargets(history=history))
    return refresh_plan.refresh_checks(spark, lake, history, run_time)
