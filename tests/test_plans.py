"""Publishing jobs: refresh, incremental refresh, backfill, batch landing,
compaction and curated tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from roadlens.operators import metrics
from roadlens.operators import quality as Q
from roadlens.plans import backfill, compaction, curated, incremental
from roadlens.plans.refresh import CheckFailed, PublishTargets, input_check, refresh
from roadlens.plans.store import HistoryStore
from roadlens.schema import LAKE_SCHEMA, MESSAGE_SCHEMA, METRIC_ROW_SCHEMA
from roadlens.sources import tables
from tests.support import assert_rows_match, data_dir

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def lake(spark):
    return tables.lake_readings(spark, data_dir("odd"))


def _targets(spark, root):
    return PublishTargets(json_root=f"{root}/json", parquet_root=f"{root}/parquet",
                          history=HistoryStore(spark, f"{root}/history"))


def test_refresh_publishes_once_per_run_time(spark, lake, scratch):
    targets = _targets(spark, scratch)
    t1 = dt.datetime(2025, 4, 1, 12, 0, tzinfo=UTC)
    rows = refresh(spark, lake, t1, targets, strict=True)
    expected = metrics.metrics_from_sums(metrics.group_sums(lake), t1)
    assert_rows_match(rows.collect(), expected.collect(), label="refresh")
    refresh(spark, lake, t1, targets)
    hist = targets.history
    assert hist.zone_history().count() == metrics.zone_stats(lake).count()
    refresh(spark, lake, t1 + dt.timedelta(minutes=5), targets)
    assert hist.zone_history().select("processing_time").distinct().count() == 2
    assert hist.congestion_history().count() == 2 * metrics.congestion_counts(lake).count()
    snap = spark.read.schema("zone string, avg_vehicle_count double").json(f"{scratch}/json/zone_stats")
    assert snap.count() == metrics.zone_stats(lake).count()
    for name in ("zone_stats", "road_stats", "congestion_stats"):
        assert spark.read.parquet(f"{scratch}/parquet/{name}").count() > 0


def test_empty_lake_writes_nothing(spark, lake, scratch):
    targets = _targets(spark, scratch)
    refresh(spark, lake, dt.datetime(2025, 4, 1, tzinfo=UTC), targets)
    before = spark.read.parquet(f"{scratch}/parquet/zone_stats").count()
    empty = spark.createDataFrame([], LAKE_SCHEMA)
    assert refresh(spark, empty, dt.datetime(2025, 4, 2, tzinfo=UTC), targets).count() == 0
    assert refresh(spark, None, dt.datetime(2025, 4, 2, tzinfo=UTC), targets).count() == 0
    assert spark.read.parquet(f"{scratch}/parquet/zone_stats").count() == before
    assert input_check(spark, empty).first().passed is False
    with pytest.raises(CheckFailed):
        input_check(spark, None, strict=True)


def _landed_by(lake, t):
    return lake.filter(F.col("landed_at") <= F.lit(t))


@pytest.mark.parametrize("fractions", [(1.0,), (0.2, 0.5, 1.0), (0.5, 0.5, 0.9, 1.0)])
def test_incremental_equals_full_refresh(spark, lake, scratch, fractions):
    lo, hi = lake.agg(F.min("landed_at"), F.max("landed_at")).first()
    lo, hi = lo.replace(tzinfo=UTC), hi.replace(tzinfo=UTC)
    state = os.path.join(scratch, "state")
    for f in fractions:
        t = lo + (hi - lo) * f
        rows = incremental.incremental_refresh(lake, state, t)
        full = metrics.metrics_from_sums(metrics.group_sums(_landed_by(lake, t)), t)
        assert_rows_match(rows.collect(), full.collect(), label=f"run at {f}")


def test_backfill_restart_continues(spark, lake, scratch):
    lo = lake.agg(F.min("landed_at")).first()[0].replace(tzinfo=UTC)
    start = lo.replace(minute=0, second=0, microsecond=0)
    store = HistoryStore(spark, os.path.join(scratch, "history"))
    mid, end = start + dt.timedelta(hours=6), start + dt.timedelta(hours=12)
    first = backfill.backfill_history(lake, store, start, mid)
    second = backfill.backfill_history(lake, store, start, end)
    assert first.count() > 0 and second.count() > 0
    assert second.agg(F.min("processing_time")).first()[0] > first.agg(F.max("processing_time")).first()[0]
    stamps = store.zone_history().select("processing_time").distinct().count()
    # Runs every five minutes over twelve hours; the run at `start` comes
    # before the first landing and yields no rows.
    assert stamps == 12 * 12
    # The run at `mid` equals a refresh over what had landed by then.
    at_mid = store.zone_history().filter(F.col("processing_time") == F.lit(mid)).select(
        "zone", "avg_vehicle_count", "avg_occupancy_rate")
    assert_rows_match(at_mid.collect(), metrics.zone_stats(_landed_by(lake, mid)).collect(), label="mid")


def _message(offset, payload):
    return (None, payload.encode(), "sensors", 0, offset, dt.datetime(2025, 1, 1), 0)


def test_backfill_reads_the_lake_once(spark, lake):
    start = dt.datetime(2025, 3, 1, tzinfo=UTC)
    plan = backfill.backfill_rows(lake, start, start + dt.timedelta(days=60))._jdf.queryExecution().optimizedPlan().toString()
    assert "lake_readings" not in plan and "Relation [" not in plan
    assert backfill.backfill_rows(lake, start, start - dt.timedelta(days=1)).schema == METRIC_ROW_SCHEMA


def test_backfill_repeats_totals_per_run_without_a_shuffle(spark, lake):
    start = dt.datetime(2025, 3, 1, tzinfo=UTC)
    plan = backfill.backfill_rows(lake, start, start + dt.timedelta(days=60))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan and "Window" not in plan


def test_compaction_keeps_readings(spark, lake, scratch):
    root = os.path.join(scratch, "compact")
    stats = compaction.compact(lake, root, rows_per_file=100)
    for r in stats.collect():
        assert 1 <= r.files_after <= r.files_before
    after = compaction.read_current(spark, root).drop("file_name")
    before = lake.drop("file_name").select(*after.columns)
    assert_rows_match(after.collect(), before.collect(), label="compacted")
    # A second compaction becomes the only visible version.
    compaction.compact(compaction.read_current(spark, root), root, rows_per_file=1000)
    assert compaction.read_current(spark, root).count() == lake.count()


def test_quarantine_split_is_whole(spark, lake, scratch):
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "q")
    curated.write_quarantine(lake, clean, quarantine)
    c, q = spark.read.parquet(clean), spark.read.parquet(quarantine)
    assert c.count() + q.count() == lake.count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"all_null", "bad_event_time", "bad_measure"}
    assert_rows_match(c.collect(), Q.clean_readings(lake).collect(), label="clean")


def test_dedup_copies_sum_to_rows(spark, lake, scratch):
    path = os.path.join(scratch, "dedup")
    curated.write_dedup(lake, path)
    d = spark.read.parquet(path)
    not_all_null = lake.filter(F.coalesce(*[F.col(c).isNotNull() for c in
                                            ["sensor_id", "road_id", "road_type", "zone", "vehicle_count",
                                             "average_speed", "occupancy_rate", "event_time"]]))
    assert d.agg(F.sum("copies")).first()[0] == lake.dropna(how="all", subset=[
        "sensor_id", "road_id", "road_type", "zone", "vehicle_count", "average_speed",
        "occupancy_rate", "event_time"]).count()
    assert not_all_null.count() > 0


def test_failed_incremental_run_leaves_state_as_before(spark, lake, scratch, monkeypatch):
    lo, hi = lake.agg(F.min("landed_at"), F.max("landed_at")).first()
    lo, hi = lo.replace(tzinfo=UTC), hi.replace(tzinfo=UTC)
    state = os.path.join(scratch, "state")
    first = lo + (hi - lo) * 0.3
    incremental.incremental_refresh(lake, state, first)

    real_parquet = DataFrameWriter.parquet

    def crash_on_commit(self, path, *args, **kwargs):
        # Simulates a run that dies after writing its sums and folds.
        if path.endswith("/commits"):
            raise RuntimeError("simulated crash before commit")
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", crash_on_commit)
    with pytest.raises(RuntimeError):
        incremental.incremental_refresh(lake, state, lo + (hi - lo) * 0.7)
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)

    rows = incremental.incremental_refresh(lake, state, hi)
    full = metrics.metrics_from_sums(metrics.group_sums(_landed_by(lake, hi)), hi)
    assert_rows_match(rows.collect(), full.collect(), label="after failed run")


def test_incremental_runs_in_any_order_with_late_and_mixed_files(spark, scratch):
    def reading(file, hour):
        return ("2025-01-01", "Suburb", file, dt.datetime(2025, 1, 1, hour), "s", "r", "Street", "Suburb", 1, 30.0, 25.0, "2025-01-01")

    def run(readings, hour):
        lake, at = spark.createDataFrame(readings, LAKE_SCHEMA), dt.datetime(2025, 1, 1, hour, tzinfo=UTC)
        found = incremental.incremental_refresh(lake, os.path.join(scratch, "state"), at)
        full = metrics.metrics_from_sums(metrics.group_sums(_landed_by(lake, at)), at)
        assert_rows_match(found.collect(), full.collect(), label=f"run at {hour}")

    early = [reading("a.json", 1), reading("a.json", 3), reading("b.json", 2)]
    run(early, 2)
    run(early, 3)
    run(early, 1)
    run([*early, reading("late.json", 1)], 4)
    run([*early, reading("late.json", 1)], 2)


def test_refresh_scans_the_lake_once(spark, lake):
    plan = metrics.refresh_metrics(lake, None)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
