"""One-hour-ahead forecast of each zone's mean vehicle count.

The model is a pooled seasonal profile: the forecast for hour h is the mean
vehicle count over the same hour of day on the previous ``days`` days.
Pooling several days damps the noise of any single day, which is what lets it
beat the plain "same hour yesterday" forecast.  All inputs of a forecast lie
at least 24 hours before h, so every forecast uses only readings from before
its cut-off h - 1 hour.  Where no same-hour history exists, the zone's mean
over everything before the earliest cut-off is used, then the mean over all
zones, then 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.timefields import event_ts, hour_start
from roadlens.functions.zones import canonical_zone
from roadlens.schema import ZONES
from roadlens.session import checkpoint_root
from roadlens.functions.rows import keep_rows

_DAY_S = 86400


def hourly_zone_volume(lake: DataFrame) -> DataFrame:
    """Sum and count of vehicle counts per canonical zone and UTC hour."""
    rows = lake.select(canonical_zone(F.col("zone")).alias("zone"), "vehicle_count",
                       event_ts(F.col("event_time")).alias("event_ts"))
    rows = keep_rows(rows, F.col("zone").isNotNull() & F.col("event_ts").isNotNull()
                     & F.col("vehicle_count").isNotNull())
    return (rows.groupBy("zone", hour_start(F.col("event_ts")).alias("hour_start"))
            .agg(F.sum("vehicle_count").cast("double").alias("vc_sum"),
                 F.count(F.lit(1)).alias("vc_n"),
                 F.max("event_ts").alias("last_ts")))


def zone_volume_forecast(lake: DataFrame, days: int = 7, horizon_days: int = 7) -> DataFrame:
    """Forecast and actual mean vehicle count per canonical zone and hour over
    the ``horizon_days`` days before the UTC midnight that starts the day of
    the latest reading."""
    # One row per zone and hour: tiny next to the lake, and read by every
    # branch below, so it is checkpointed once instead of rescanning the lake
    # per branch.
    checkpoint_root(lake.sparkSession)
    hourly = hourly_zone_volume(lake).checkpoint(eager=True)
    # D: midnight starting the day of the latest event (one-row aggregate).
    ref = hourly.agg(F.max("last_ts").alias("_last")).select(
        F.timestamp_seconds(F.floor(F.unix_seconds("_last") / _DAY_S) * _DAY_S).alias("d"))
    zones = lake.sparkSession.createDataFrame([(z,) for z in ZONES], "zone string")
    grid = (ref.select(F.explode(F.sequence(
                F.col("d") - F.expr(f"INTERVAL {horizon_days} DAYS"),
                F.col("d") - F.expr("INTERVAL 1 HOURS"),
                F.expr("INTERVAL 1 HOURS"))).alias("hour_start"),
                F.col("d"))
            .crossJoin(F.broadcast(zones)))
    # Same hour on each of the previous days.
    lags = grid.select("zone", "hour_start",
                       F.explode(F.sequence(F.lit(1), F.lit(days))).alias("k"))
    lags = lags.withColumn("src", F.col("hour_start") - F.make_dt_interval(days=F.col("k")))
    profile = (lags.join(hourly.select("zone", F.col("hour_start").alias("src"), "vc_sum", "vc_n"),
                         ["zone", "src"], "left")
               .groupBy("zone", "hour_start")
               .agg((F.sum("vc_sum") / F.sum("vc_n")).alias("seasonal")))
    # Fallbacks use only readings before the earliest cut-off of the horizon.
    first_cut = grid.agg(F.min("hour_start").alias("h0")).select(
        (F.col("h0") - F.expr("INTERVAL 1 HOURS")).alias("cut"))
    early = hourly.crossJoin(F.broadcast(first_cut)).filter(F.col("last_ts") < F.col("cut"))
    zone_mean = early.groupBy("zone").agg((F.sum("vc_sum") / F.sum("vc_n")).alias("zone_mean"))
    all_mean = early.agg((F.sum("vc_sum") / F.sum("vc_n")).alias("all_mean"))
    actual = hourly.select("zone", "hour_start", (F.col("vc_sum") / F.col("vc_n")).alias("actual"))
    out = (grid.join(profile, ["zone", "hour_start"], "left")
           .join(zone_mean, ["zone"], "left")
           .crossJoin(F.broadcast(all_mean))
           .join(actual, ["zone", "hour_start"], "left"))
    predicted = F.coalesce("seasonal", "zone_mean", "all_mean", F.lit(0.0))
    return out.select("zone", "hour_start", predicted.alias("predicted"), "actual")
