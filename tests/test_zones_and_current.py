"""Filled zones, period figures, dashboards compared, and metrics up to the newest message."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from roadlens.operators import serving, timeviews
from roadlens.operators.zone_fill import fill_zones, known_zones
from roadlens.plans.curated import clean_refresh
from roadlens.plans.refresh import PublishTargets
from roadlens.plans.store import HistoryStore
from roadlens.schema import LAKE_SCHEMA, METRIC_ROW_SCHEMA
from roadlens.sources import tables
from tests.support import assert_rows_match, data_dir

UTC = dt.timezone.utc
LANDED = dt.datetime(2025, 3, 1, tzinfo=UTC)


def readings(spark, rows):
    """Lake rows of one sensor each from made-up (sensor_id, zone, event_time)."""
    names = [field.name for field in LAKE_SCHEMA.fields]
    filled = [{"lake_date": "2025-03-01", "lake_zone": "x", "file_name": "f", "landed_at": LANDED,
               "sensor_id": sensor, "zone": zone, "event_time": time} for sensor, zone, time in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in filled], LAKE_SCHEMA)


def test_zone_comes_from_the_last_known_reading_else_the_next(spark):
    lake = readings(spark, [
        ("a", None, "2025-03-01T09:00:00"), ("a", " downtown\t", "2025-03-01T10:00:00"), ("a", "?", "2025-03-01T10:00:30"),
        ("a", "Suburb", "2025-03-01T10:00:40"), ("a", "", "2025-03-01T18:00:00"), ("a", "Industrial", "2025-03-01T18:00:01"),
        ("a", "Downtown", "2025-03-01T20:00:00"), ("a", "Suburb", "2025-03-01T20:00:00"), ("a", None, "2025-03-01T20:00:00"),
        ("b", None, "2025-03-01T10:00:00"), (None, None, "2025-03-01T10:00:00"), ("a", None, "no time")])
    for rows in (lake, lake.unionAll(lake)):  # landing the readings again changes nothing
        filled = fill_zones(rows)
        assert filled.count() == rows.count()
        found = {(row["sensor_id"], row["event_time"][11:19]): (row["zone"], row["filled_zone"]) for row in filled.filter("lacked_zone").collect()}
        assert found == {("a", "09:00:00"): ("Downtown",) * 2, ("a", "10:00:30"): ("Downtown",) * 2, ("a", "18:00:00"): ("Suburb",) * 2,
                         ("a", "20:00:00"): ("Downtown",) * 2, ("b", "10:00:00"): (None, None)}
        assert {row["zone"] for row in filled.filter("NOT lacked_zone AND sensor_id = 'a'").collect()} == {
            " downtown\t", "Suburb", "Industrial", "Downtown", None}


def test_known_zones_read_no_frame_to_its_end_for_every_row(spark):
    plan = known_zones(readings(spark, [("a", None, "2025-03-01T09:00:00")]))._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_congestion_of_a_period_cut_in_two_adds_up(spark):
    lake = tables.lake_readings(spark, data_dir("sf0.001"))
    first, middle, last = (dt.datetime(2025, 3, day, tzinfo=UTC) for day in (10, 13, 17))

    def events(start, end):
        return {row["zone"]: row["congestion_events"] for row in timeviews.period_metrics(lake, start, end).filter("result = 'congestion'").collect()}

    whole, one, other = events(first, last), events(first, middle), events(middle, last)
    assert whole and whole == {zone: one.get(zone, 0) + other.get(zone, 0) for zone in whole}
    assert timeviews.period_metrics(lake, last, first).count() == 0


def test_equal_dashboards_have_nothing_to_reconcile(spark):
    nan = float("nan")
    newest = spark.createDataFrame([("zone", "Suburb", None, None, 1.5, nan, None, None, LANDED), ("congestion", None, None, None, None, None, None, 3, LANDED)],
                                   METRIC_ROW_SCHEMA)
    snapshots = newest.unionAll(newest).withColumn("snapshot", F.concat("result", F.lit("_stats"))).drop("result")
    assert serving.dashboard_reconciliation(snapshots, newest).count() == 0
    changed = snapshots.withColumn("congestion_events", F.col("congestion_events") + 1)
    assert sorted((row["found_in"], row["congestion_events"]) for row in serving.dashboard_reconciliation(changed, newest).collect()) == [
        ("history", 3), ("snapshot", 4)]
    assert serving.dashboard_reconciliation(snapshots.limit(0), newest).count() == 2


def test_clean_refresh_ignores_repeats_spellings_and_faults(spark, scratch):
    lake = readings(spark, [("a", "Suburb", "2025-03-01T09:00:00"), ("b", "?", "2025-03-01T09:00:00")]).fillna(
        {"vehicle_count": 10, "occupancy_rate": 30.0, "average_speed": 50.0})
    spelt = lake.withColumn("zone", F.concat(F.lit(" "), F.upper("zone")))
    faulty = lake.withColumn("occupancy_rate", F.lit(float("nan")))
    run_time, history = dt.datetime(2025, 5, 1, tzinfo=UTC), HistoryStore(spark, f"{scratch}/history")
    targets = PublishTargets(json_root=f"{scratch}/json", history=history)
    once = clean_refresh(lake, run_time, f"{scratch}/one", targets).collect()
    again = clean_refresh(lake.unionAll(lake).unionAll(spelt).unionAll(faulty), run_time, f"{scratch}/two", targets).collect()
    assert_rows_match(again, once)
    assert {(row["zone"], row["congestion_events"]) for row in once if row["result"] == "congestion"} == {("Suburb", 1), (None, 1)}
    assert history.zone_history().count() == 2
    assert spark.read.parquet(f"{scratch}/two/quarantine").count() == 2
    assert clean_refresh(faulty, run_time, f"{scratch}/three", targets).isEmpty()
    assert spark.read.json(f"{scratch}/json/zone_stats").count() == 2
