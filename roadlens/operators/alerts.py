"""Road and sensor alerts built on the core metrics: how often roads jam,
the usual hourly volume of each zone, sensors whose latest speed drops far
below their smoothed baseline, and hours in which a road was unusually slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.measures import congested, count_true
from roadlens.functions.rows import keep_rows
from roadlens.functions.timefields import TIMED_LAKE_DUCKDB, event_ts, hour_start, utc_date, utc_hour
from roadlens.functions.zones import CANONICAL_ZONE_DUCKDB, canonical_zone
from roadlens.operators.sequences import speed_ewma
from roadlens.schema import CONGESTION_THRESHOLD, MEASURE_BOUNDS


def road_congestion_rate(lake: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Per (road_id, road_type): congested readings over readings with an
    occupancy, to rank roads by how often they jam rather than by mean speed."""
    return (lake.groupBy("road_id", "road_type")
            .agg(count_true(congested(F.col("occupancy_rate"), threshold)).alias("congested"),
                 F.count("occupancy_rate").alias("measured"))
            .withColumn("rate", F.try_divide(F.col("congested").cast("double"), F.col("measured"))))


def zone_hourly_profile(lake: DataFrame) -> DataFrame:
    """Mean vehicle count per canonical zone and UTC hour of day, all days
    pooled: the daily shape of each zone's traffic."""
    rows = lake.select(canonical_zone(F.col("zone")).alias("zone"), "vehicle_count",
                       event_ts(F.col("event_time")).alias("event_ts"))
    rows = keep_rows(rows, F.col("zone").isNotNull() & F.col("event_ts").isNotNull())
    return (rows.groupBy("zone", utc_hour(F.col("event_ts")).alias("utc_hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("vehicle_count").alias("mean_vehicle_count")))


def zone_weekday_profile(lake: DataFrame) -> DataFrame:
    """Mean vehicle count per canonical zone, weekday (1 is Monday) and UTC hour over
    all weeks, to see whether weekends need a forecast profile of their own."""
    rows = lake.select(canonical_zone(F.col("zone")).alias("zone"), "vehicle_count", event_ts(F.col("event_time")).alias("event_ts"))
    rows = keep_rows(rows, F.col("zone").isNotNull() & F.col("event_ts").isNotNull() & F.col("vehicle_count").isNotNull())
    return (rows.groupBy("zone", (F.weekday(utc_date(F.col("event_ts"))) + 1).alias("weekday"), utc_hour(F.col("event_ts")).alias("utc_hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("vehicle_count").alias("mean_vehicle_count")))


def speed_drop_alerts(lake: DataFrame, alpha: float = 0.3, ratio: float = 0.5) -> DataFrame:
    """Sensors whose latest speed is below ``ratio`` times their smoothed speed.

    The latest speed is the last reading in the smoothing order (event time,
    landing time, speed), so it is the reading the baseline ends on.
    """
    baseline = speed_ewma(lake, alpha)
    rows = lake.select("sensor_id", "landed_at", "average_speed",
                       event_ts(F.col("event_time")).alias("event_ts"))
    rows = keep_rows(rows, F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull()
                     & F.col("average_speed").isNotNull() & ~F.isnan("average_speed"))
    latest = rows.groupBy("sensor_id").agg(F.max_by(
        "average_speed", F.struct("event_ts", "landed_at", "average_speed")).alias("latest_speed"))
    return (baseline.join(latest, "sensor_id")
            .filter(F.col("latest_speed") < F.lit(ratio) * F.col("ewma_speed"))
            .select("sensor_id", "last_event_ts", "latest_speed", "ewma_speed",
                    (F.col("latest_speed") / F.col("ewma_speed")).alias("ratio")))


def road_incidents(lake: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Hours in which a road was slower than ``ratio`` times what is usual there at that hour of day.

    A road's usual speed is the mean over its other windows at the same UTC hour,
    each weighing the same.  It is taken from the total of all of them less the
    window itself, so no window is joined to the others.
    """
    low, high = MEASURE_BOUNDS["average_speed"]
    rows = lake.filter(F.col("road_id").isNotNull() & F.col("average_speed").between(low, high)).select(
        "road_id", "average_speed", event_ts(F.col("event_time")).alias("event_ts"))
    windows = (keep_rows(rows, F.col("event_ts").isNotNull()).groupBy("road_id", hour_start(F.col("event_ts")).alias("hour_start"))
               .agg(F.count(F.lit(1)).alias("readings"), F.avg("average_speed").alias("avg_speed")))
    alike = Window.partitionBy("road_id", utc_hour(F.col("hour_start")))
    others = F.count(F.lit(1)).over(alike) - 1
    usual = F.when(others > 0, (F.sum("avg_speed").over(alike) - F.col("avg_speed")) / others)
    return windows.withColumn("usual_speed", usual).filter(F.col("avg_speed") < F.col("usual_speed") * ratio)


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

ROAD_CONGESTION_RATE_SQL = """
SELECT road_id, road_type,
       count(*) FILTER (WHERE occupancy_rate > 20)::BIGINT AS congested,
       count(occupancy_rate)::BIGINT AS measured,
       CASE WHEN count(occupancy_rate) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE occupancy_rate > 20))::DOUBLE / count(occupancy_rate) END AS rate
FROM lake_readings GROUP BY ALL
"""

ZONE_HOURLY_PROFILE_SQL = "WITH " + TIMED_LAKE_DUCKDB + f"""
, c AS (SELECT {CANONICAL_ZONE_DUCKDB} AS z, vehicle_count, CAST((event_us // 3600000000) % 24 AS INTEGER) AS utc_hour
        FROM tl WHERE event_us IS NOT NULL)
SELECT z AS zone, utc_hour, count(*)::BIGINT AS readings, avg(vehicle_count) AS mean_vehicle_count
FROM c WHERE z IS NOT NULL GROUP BY ALL
"""

ZONE_WEEKDAY_PROFILE_SQL = "WITH " + TIMED_LAKE_DUCKDB + f"""
, c AS (SELECT {CANONICAL_ZONE_DUCKDB} AS z, vehicle_count, make_timestamp(event_us) AS t FROM tl WHERE event_us IS NOT NULL)
SELECT z AS zone, isodow(t)::INTEGER AS weekday, hour(t)::INTEGER AS utc_hour, count(*)::BIGINT AS readings,
       avg(vehicle_count) AS mean_vehicle_count
FROM c WHERE z IS NOT NULL AND vehicle_count IS NOT NULL GROUP BY ALL
"""

SPEED_DROP_ALERTS_SQL = "WITH " + TIMED_LAKE_DUCKDB + """
, x AS (SELECT sensor_id, event_ts, landed_at, average_speed AS v,
               row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts, landed_at, average_speed) AS i,
               count(*) OVER (PARTITION BY sensor_id) AS n
        FROM tl WHERE sensor_id IS NOT NULL AND event_us IS NOT NULL
          AND average_speed IS NOT NULL AND NOT isnan(average_speed)),
e AS (SELECT sensor_id, max(event_ts) AS last_event_ts,
             arg_max(v, (event_ts, landed_at, v)) AS latest_speed,
             sum(CASE WHEN i = 1 THEN pow(0.7, n - 1) ELSE 0.3 * pow(0.7, n - i) END * v) AS ewma_speed
      FROM x GROUP BY sensor_id)
SELECT sensor_id, last_event_ts, latest_speed, ewma_speed, latest_speed / ewma_speed AS ratio
FROM e WHERE latest_speed < 0.5 * ewma_speed
"""

ROAD_INCIDENTS_SQL = "WITH " + TIMED_LAKE_DUCKDB + """
, w AS (SELECT road_id, event_us // 3600000000 AS h, count(*)::BIGINT AS readings, avg(average_speed) AS avg_speed
        FROM tl WHERE road_id IS NOT NULL AND event_us IS NOT NULL AND average_speed BETWEEN 0 AND 250
          AND NOT isnan(average_speed) GROUP BY ALL),
u AS (SELECT a.road_id, a.h, any_value(a.readings) AS readings, any_value(a.avg_speed) AS avg_speed, avg(b.avg_speed) AS usual_speed
      FROM w a JOIN w b ON a.road_id = b.road_id AND a.h % 24 = b.h % 24 AND a.h <> b.h GROUP BY a.road_id, a.h)
SELECT road_id, timezone('UTC', make_timestamp(h * 3600000000)) AS hour_start, readings, avg_speed, usual_speed
FROM u WHERE avg_speed < usual_speed / 2
"""
