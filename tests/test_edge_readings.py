"""Hand-worked answers on a few edge-case readings (made up for the test)."""

import math

import pytest
from pyspark.sql import functions as F

from roadlens.operators import metrics, serving, timeviews
from roadlens.schema import READING_SCHEMA

ROWS = [
    ("sensor_000", "road_001", "Highway", "Downtown", 10, 80.0, 20.0, "2024-01-01T06:59:59.999999+00:00"),
    ("sensor_000", "road_001", "Highway", "Downtown", 60, 20.0, 70.0, "2024-01-01T07:00:00+00:00"),
    ("sensor_000", "road_001", "Highway", "Downtown", 51, 50.0, 60.0, "2024-01-01T09:59:59.500000+00:00"),
    ("sensor_001", "road_001", "Street", "Suburb", 5, 40.0, 20.1, "2024-01-01T10:00:00+00:00"),
    ("sensor_001", "road_001", "Street", "Suburb", None, None, None, "2024-01-02T00:00:00+00:00"),
    ("sensor_002", "road_002", "Avenue", "Industrial", 0, 90.0, 0.0, "2024-01-01T23:30:00-05:00"),
    ("sensor_003", "road_003", "Boulevard", None, 7, 60.0, 30.0, "2024-01-02T12:00:00+00:00"),
    ("sensor_003", "road_003", "Boulevard", None, 8, 70.0, 10.0, "2024-01-02T12:00:02+00:00"),
]


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(ROWS, READING_SCHEMA)


def as_dict(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


def test_zone_stats(readings):
    got = as_dict(metrics.zone_stats(readings), "zone", "avg_vehicle_count", "avg_occupancy_rate")
    assert got.keys() == {"Downtown", "Suburb", "Industrial", None}
    assert got["Downtown"][0] == pytest.approx(121 / 3) and got["Downtown"][1] == pytest.approx(50.0)
    assert got["Suburb"] == pytest.approx((5.0, 20.1))
    assert got["Industrial"] == pytest.approx((0.0, 0.0))
    assert got[None] == pytest.approx((7.5, 20.0))


def test_road_stats(readings):
    got = {(r.road_id, r.road_type): r.avg_speed for r in metrics.road_stats(readings).collect()}
    assert got == {("road_001", "Highway"): 50.0, ("road_001", "Street"): 40.0,
                   ("road_002", "Avenue"): 90.0, ("road_003", "Boulevard"): 65.0}


def test_congestion_counts_strict_threshold(readings):
    got = as_dict(metrics.congestion_counts(readings), "zone", "congestion_events")
    assert got == {"Downtown": (2,), "Suburb": (1,), None: (1,)}


def test_dashboard_figures_from_snapshot_records(spark, readings):
    zones = metrics.zone_stats(readings).withColumn("snapshot", F.lit("zone_stats"))
    roads = metrics.road_stats(readings).withColumn("snapshot", F.lit("road_stats"))
    records = zones.unionByName(roads, allowMissingColumns=True)
    kpi = serving.dashboard_kpis(records).first()
    assert kpi.traffic_intensity_index == 52
    assert kpi.global_avg_speed == pytest.approx(61.25)
    assert kpi.speed_label == "61.25 km/h"
    assert kpi.active_zones == 4


def test_rush_hour_flag(readings):
    flags = [r.is_rush for r in timeviews.reading_time_fields(
        readings.withColumn("lake_date", F.lit("x"))).collect()]
    assert flags == [False, True, True, False, False, False, False, False]


def test_own_offset_date_and_utc_instant(readings):
    rows = timeviews.reading_time_fields(readings).collect()
    industrial = rows[5]
    assert str(industrial.local_date) == "2024-01-01"
    assert industrial.utc_hour == 4


def test_empty_input(spark):
    empty = spark.createDataFrame([], READING_SCHEMA)
    assert metrics.zone_stats(empty).count() == 0
    assert metrics.road_stats(empty).count() == 0
    assert metrics.congestion_counts(empty).count() == 0
    records = spark.createDataFrame([], "snapshot string, avg_vehicle_count double, avg_speed double")
    kpi = serving.dashboard_kpis(records).first()
    assert (kpi.traffic_intensity_index, kpi.global_avg_speed, kpi.speed_label, kpi.active_zones) == \
        (0, 0.0, "0.00 km/h", 0)


def test_nan_propagates_and_counts_as_congested(spark):
    rows = [("s", "r", "Highway", "Industrial", 1, float("nan"), float("nan"), "2024-01-01")]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    z = metrics.zone_stats(df).first()
    assert math.isnan(z.avg_occupancy_rate)
    assert metrics.congestion_counts(df).first().congestion_events == 1


EVENT_TIMES = [
    ("2024-01-01T08:00:00+00:00", "2024-01-01 08:00:00"),
    ("2024-01-01T23:30:00-05:00", "2024-01-02 04:30:00"),
    ("2024-01-02", "2024-01-02 00:00:00"),
    ("2024-01-01T08:00:00Z", "2024-01-01 08:00:00"),
    ("2024-01-01 08:00", "2024-01-01 08:00:00"),
    ("2024-01-01T08:00:00.123Z", "2024-01-01 08:00:00.123000"),
    # A date then six characters reads as separator plus HH:MM, not an offset.
    ("2024-01-01+02:00", "2024-01-01 02:00:00"),
    ("2024-01-01T02:00+02:00", "2024-01-01 00:00:00"),
    ("2024-01-01Z", "2024-01-01 00:00:00"),
    ("2024-02-30T00:00:00", None),
    ("2024", None),
    ("2024-1-1", None),
    ("2024-01-01T24:00", None),
    ("2024-01-01T08:00:60", None),
    ("2024-01-01T08:00:00.1Z", None),
    ("2024-01-01T08:00:00+0000", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", EVENT_TIMES)
def test_event_time_rule(spark, text, expected):
    df = spark.createDataFrame([("s", text)], "sensor_id string, event_time string")
    got = timeviews.reading_time_fields(df).select(
        F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first().t
    if expected is None:
        assert got is None
    else:
        assert got.startswith(expected.split(".")[0]) and (
            "." not in expected or got == expected)
