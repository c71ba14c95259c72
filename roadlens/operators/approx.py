"""Approximate statistics with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.timefields import event_ts, seconds_between, utc_date
from roadlens.functions.rows import keep_rows


def approx_distinct_sensors(lake: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors per zone and UTC day (HyperLogLog++)."""
    base = lake.select("zone", "sensor_id", event_ts(F.col("event_time")).alias("event_ts"))
    base = keep_rows(base, F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    out = (base.groupBy("zone", utc_date(F.col("event_ts")).alias("day"))
           .agg(F.count(F.lit(1)).alias("readings"),
                F.approx_count_distinct("sensor_id", rsd).alias("_est")))
    sensors = F.greatest(F.lit(1), F.least(F.col("_est"), F.col("readings")))
    return out.select("zone", "day", "readings", sensors.cast("long").alias("sensors"))


def approx_speed_quantiles(lake: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 speed per road type (Greenwald-Khanna sketch)."""
    base = lake.filter(F.col("average_speed").isNotNull() & ~F.isnan("average_speed"))
    q = F.percentile_approx("average_speed", [0.5, 0.9, 0.99], accuracy)
    return (base.groupBy("road_type")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("road_type", "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_arrival_lag_quantiles(lake: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 landing delay per zone."""
    lag = seconds_between(F.col("landed_at"), event_ts(F.col("event_time")))
    base = keep_rows(lake.select("zone", lag.alias("lag")), F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (base.groupBy("zone")
            .agg(F.count(F.lit(1)).alias("timed"), q.alias("_q"))
            .select("zone", "timed", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def approx_heavy_roads(lake: DataFrame, report_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Roads carrying a large share of all readings, with their estimated share.

    A frequency sketch keeps at most ``tracked`` roads per task, however many there
    are, and loses track only of rare ones: an estimate is off by less than
    four readings in ``tracked``.  Roads at or above ``report_share`` are reported.
    """
    roads = lake.filter(F.col("road_id").isNotNull())
    # No more roads than this can have the share.
    most = int(1 / report_share) + 1
    found = roads.agg(F.call_function("approx_top_k", F.col("road_id"), F.lit(most), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select(F.explode("top").alias("road"), "total")
            .select(F.col("road.item").alias("road_id"), (F.col("road.count") / F.col("total")).alias("est_share"))
            .filter(F.col("est_share") >= F.lit(report_share)))
