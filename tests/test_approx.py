"""Approximate statistics stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from roadlens.functions.timefields import event_ts, seconds_between, utc_date
from roadlens.operators import approx
from roadlens.sources import tables
from tests.support import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def lake(spark, request):
    return tables.lake_readings(spark, data_dir(request.param))


def test_distinct_sensors_within_bounds(lake):
    got = {(r.zone, r.day): (r.readings, r.sensors) for r in approx.approx_distinct_sensors(lake).collect()}
    base = lake.select("zone", "sensor_id", event_ts(F.col("event_time")).alias("t")).filter(
        F.col("sensor_id").isNotNull() & F.col("t").isNotNull())
    exact = {(r.zone, r.day): (r.n, r.d) for r in base.groupBy("zone", utc_date(F.col("t")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sensor_id").alias("d")).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for key, (n, d) in exact.items():
        readings, est = got[key]
        assert readings == n and 1 <= est <= readings
        assert abs(est - d) <= 0.15 * d
        close += abs(est - d) <= 0.05 * d
    assert close >= 0.95 * len(exact)


def _check_quantiles(values, qs, estimates):
    values = sorted(values)
    n = len(values)
    for q, est in zip(qs, estimates):
        positions = [i + 1 for i, v in enumerate(values) if v == est]
        assert positions, f"{est} is not one of the values"
        target = math.ceil(q * n)
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_speed_quantiles_within_rank_error(lake):
    rows = approx.approx_speed_quantiles(lake).collect()
    vals = {}
    for r in lake.filter(F.col("average_speed").isNotNull() & ~F.isnan("average_speed")).select(
            "road_type", "average_speed").collect():
        vals.setdefault(r.road_type, []).append(r.average_speed)
    assert {r.road_type for r in rows} == set(vals)
    for r in rows:
        assert r.readings == len(vals[r.road_type]) and r.p50 <= r.p90 <= r.p99
        _check_quantiles(vals[r.road_type], [0.5, 0.9, 0.99], [r.p50, r.p90, r.p99])


def test_lag_quantiles_within_rank_error(lake):
    rows = approx.approx_arrival_lag_quantiles(lake).collect()
    lag = seconds_between(F.col("landed_at"), event_ts(F.col("event_time")))
    vals = {}
    for r in lake.select("zone", lag.alias("lag")).filter(F.col("lag").isNotNull()).collect():
        vals.setdefault(r.zone, []).append(r.lag)
    for r in rows:
        assert r.timed == len(vals[r.zone]) and r.p50 <= r.p95 <= r.p99
        _check_quantiles(vals[r.zone], [0.5, 0.95, 0.99], [r.p50, r.p95, r.p99])


def test_heavy_roads_bounds(lake):
    got = {r.road_id: r.est_share for r in approx.approx_heavy_roads(lake).collect()}
    roads = lake.filter(F.col("road_id").isNotNull())
    total = roads.count()
    share = {r.road_id: r.n / total for r in roads.groupBy("road_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for road, s in share.items():
        if s >= 0.01:
            assert road in got
        if s < 0.005:
            assert road not in got
    for road, est in got.items():
        assert abs(est - share[road]) <= 0.002
