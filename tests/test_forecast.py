"""The zone volume forecast beats the same-hour-yesterday baseline and uses
only readings from before each forecast's cut-off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.functions.timefields import event_ts
from roadlens.operators import forecast as FC
from roadlens.sources import tables
from tests.support import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def lake(spark, request):
    return tables.lake_readings(spark, data_dir(request.param))


def test_shape_and_quality(lake):
    rows = FC.zone_volume_forecast(lake).collect()
    assert len(rows) == 4 * 7 * 24
    assert all(r.predicted is not None for r in rows)
    actual = {(r.zone, r.hour_start): r.actual for r in rows}
    hourly = {(r.zone, r.hour_start): r.vc_sum / r.vc_n for r in FC.hourly_zone_volume(lake).collect()}
    zone_mean = {}
    for (z, _), v in hourly.items():
        zone_mean.setdefault(z, []).append(v)
    err_model = err_base = 0.0
    n = 0
    for r in rows:
        if r.actual is None:
            continue
        base = hourly.get((r.zone, r.hour_start - dt.timedelta(hours=24)))
        if base is None:
            base = sum(zone_mean[r.zone]) / len(zone_mean[r.zone])
        err_model += abs(r.predicted - r.actual)
        err_base += abs(base - r.actual)
        n += 1
    assert n > 0 and actual
    assert err_model / n <= err_base / n


def test_uses_only_past_readings(lake):
    full = {(r.zone, r.hour_start): r.predicted for r in FC.zone_volume_forecast(lake).collect()}
    # Forecasts of the horizon's last day, from a lake that keeps the readings
    # before each cut-off and drops everything later.
    hours = sorted({h for _, h in full})
    for h in (hours[-24], hours[-1]):
        cut = h - dt.timedelta(hours=1)
        past = lake.filter(event_ts(F.col("event_time")) < F.lit(cut))
        # Keep the latest readings, which lie after every cut-off, so the
        # horizon stays the same.
        newest = lake.select(F.max(event_ts(F.col("event_time")))).first()[0]
        latest = lake.filter(event_ts(F.col("event_time")) == F.lit(newest))
        cut_rows = {(r.zone, r.hour_start): r.predicted
                    for r in FC.zone_volume_forecast(past.unionByName(latest)).collect()}
        for z in ("Downtown", "Suburb", "Industrial", "Residential"):
            assert cut_rows[(z, h)] == pytest.approx(full[(z, h)])
