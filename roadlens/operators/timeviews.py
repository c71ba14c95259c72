"""Event-time views of the readings: parsed time fields, windows, hours and days.

Windows come from ``F.window``, which aligns to the epoch and therefore to UTC
midnight for every length that divides a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.measures import congested, count_true
from roadlens.functions.rows import keep_rows
from roadlens.functions.timefields import (
    TIMED_LAKE_DUCKDB, event_ts, hour_start, is_rush, utc_date, utc_hour, with_time_fields)
from roadlens.operators.metrics import refresh_metrics
from roadlens.schema import CONGESTION_THRESHOLD


def reading_time_fields(lake: DataFrame) -> DataFrame:
    """sensor_id and event_time with the parsed instant, own-offset date,
    UTC hour and rush-hour flag of every reading."""
    return with_time_fields(lake.select("sensor_id", "event_time")).select(
        "sensor_id", "event_time", "event_ts", "local_date", "utc_hour", "is_rush")


def timed(readings: DataFrame, *columns: str) -> DataFrame:
    """Readings that carry a valid event time, with event_ts added."""
    cols = list(dict.fromkeys(columns)) if columns else list(readings.columns)
    parsed = readings.select(*cols, event_ts(F.col("event_time")).alias("event_ts"))
    return keep_rows(parsed, F.col("event_ts").isNotNull())


def _zone_means() -> list:
    return [
        F.count(F.lit(1)).alias("readings"),
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.avg("occupancy_rate").alias("avg_occupancy_rate"),
    ]


def windowed_zone_stats(readings: DataFrame, window: str = "1 hour") -> DataFrame:
    """Readings and zone means per zone and tumbling event-time window."""
    base = timed(readings, "zone", "vehicle_count", "occupancy_rate", "event_time")
    return (base.groupBy("zone", F.window("event_ts", window).alias("w"))
            .agg(*_zone_means())
            .select("zone", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "avg_vehicle_count", "avg_occupancy_rate"))


def sliding_zone_volume(readings: DataFrame, length: str = "15 minutes",
                        slide: str = "5 minutes") -> DataFrame:
    """Readings and vehicles per zone in sliding event-time windows."""
    base = timed(readings, "zone", "vehicle_count", "event_time")
    return (base.groupBy("zone", F.window("event_ts", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("vehicle_count").cast("long").alias("total_vehicles"))
            .select("zone", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "total_vehicles"))


def congestion_heatmap(readings: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Total and congested readings per zone and UTC hour of day, days pooled."""
    base = timed(readings, "zone", "occupancy_rate", "event_time")
    return (base.groupBy("zone", utc_hour(F.col("event_ts")).alias("utc_hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 count_true(congested(F.col("occupancy_rate"), threshold)).alias("congested")))


def daily_zone_stats(readings: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Per zone and UTC day: readings, vehicles, means and congested readings."""
    base = timed(readings, "zone", "vehicle_count", "occupancy_rate", "event_time")
    return (base.groupBy(utc_date(F.col("event_ts")).alias("day"), "zone")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("vehicle_count").cast("long").alias("total_vehicles"),
                 F.avg("vehicle_count").alias("avg_vehicle_count"),
                 F.avg("occupancy_rate").alias("avg_occupancy_rate"),
                 count_true(congested(F.col("occupancy_rate"), threshold)).alias("congestion_events")))


def hourly_road_speed(readings: DataFrame) -> DataFrame:
    """Mean speed per road and UTC hour window."""
    base = timed(readings, "road_id", "average_speed", "event_time").filter(F.col("road_id").isNotNull())
    return (base.groupBy("road_id", hour_start(F.col("event_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("average_speed").alias("avg_speed")))


def rush_offpeak_zone_stats(readings: DataFrame) -> DataFrame:
    """Zone means in rush hours against the rest of the day."""
    base = timed(readings, "zone", "vehicle_count", "average_speed", "occupancy_rate", "event_time")
    return (base.groupBy("zone", is_rush(utc_hour(F.col("event_ts"))).alias("is_rush"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("vehicle_count").alias("avg_vehicle_count"),
                 F.avg("average_speed").alias("avg_speed"),
                 F.avg("occupancy_rate").alias("avg_occupancy_rate")))


def zone_period_stats(readings: DataFrame, start: dt.datetime, end: dt.datetime,
                      threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Zone metrics over readings whose event time lies in [start, end)."""
    base = timed(readings, "zone", "vehicle_count", "occupancy_rate", "event_time")
    base = base.filter((F.col("event_ts") >= F.lit(start).cast("timestamp"))
                       & (F.col("event_ts") < F.lit(end).cast("timestamp")))
    return (base.groupBy("zone")
            .agg(*_zone_means(),
                 count_true(congested(F.col("occupancy_rate"), threshold)).alias("congestion_events")))


def period_metrics(readings: DataFrame, start: dt.datetime, end: dt.datetime,
                   threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """The refresh's zone, road and congestion rows over readings whose event time
    lies in [start, end), whenever they landed.  All-time figures hide last week's."""
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    rows = readings.select("zone", "road_id", "road_type", "vehicle_count", "average_speed", "occupancy_rate",
                           event_ts(F.col("event_time")).alias("event_ts"))
    inside = keep_rows(rows, (F.col("event_ts") >= first) & (F.col("event_ts") < last))
    return (refresh_metrics(inside, None, threshold).drop("processing_time")
            .withColumns({"period_start": first, "period_end": last}))


def peak_hours(readings: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest UTC hours of each zone by mean vehicle count.

    The ranking window holds at most 24 rows per zone, so it never gathers an
    unbounded group.
    """
    base = timed(readings, "zone", "vehicle_count", "event_time")
    hourly = (base.groupBy("zone", utc_hour(F.col("event_ts")).alias("utc_hour"))
              .agg(F.avg("vehicle_count").alias("mean_vehicle_count"))
              .filter(F.col("mean_vehicle_count").isNotNull()))
    order = Window.partitionBy("zone").orderBy(F.desc("mean_vehicle_count"), F.asc("utc_hour"))
    return (hourly.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("zone", "rank", "utc_hour", "mean_vehicle_count",
                    is_rush(F.col("utc_hour")).alias("is_rush")))


def recurring_congestion(readings: DataFrame, limit: float = 0.5,
                         threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Zone days whose congestion rate exceeds the limit, with the zone's count
    of such days."""
    base = timed(readings, "zone", "occupancy_rate", "event_time")
    daily = (base.groupBy("zone", utc_date(F.col("event_ts")).alias("day"))
             .agg(count_true(congested(F.col("occupancy_rate"), threshold)).alias("c"),
                  F.count("occupancy_rate").alias("m"))
             .filter(F.col("m") > 0)
             .withColumn("rate", F.col("c").cast("double") / F.col("m"))
             .filter(F.col("rate") > F.lit(float(limit))))
    per_zone = Window.partitionBy("zone")
    return daily.select("zone", "day", "rate",
                        F.count(F.lit(1)).over(per_zone).alias("problem_days"))


def offset_date_mismatch(lake: DataFrame) -> DataFrame:
    """Readings whose lake folder date differs from the UTC date of their event."""
    base = timed(lake, "lake_date", "event_time")
    utc_text = F.date_format(utc_date(F.col("event_ts")), "yyyy-MM-dd")
    return (base.select("lake_date", utc_text.alias("utc_date"))
            .filter(~F.col("lake_date").eqNullSafe(F.col("utc_date")))
            .groupBy("lake_date", "utc_date").agg(F.count(F.lit(1)).alias("readings")))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

_T = "WITH " + TIMED_LAKE_DUCKDB + " "
_US_HOUR = "3600000000"
_US_DAY = "86400000000"

READING_TIME_FIELDS_SQL = _T + f"""
SELECT sensor_id, event_time, event_ts,
       CASE WHEN event_us IS NOT NULL THEN CAST(substr(event_time, 1, 10) AS DATE) END AS local_date,
       CAST((event_us // {_US_HOUR}) % 24 AS INTEGER) AS utc_hour,
       ((event_us // {_US_HOUR}) % 24) IN (7, 8, 9, 17, 18, 19) AS is_rush
FROM tl
"""

WINDOWED_ZONE_STATS_SQL = _T + f"""
SELECT zone, timezone('UTC', make_timestamp((event_us // {_US_HOUR}) * {_US_HOUR})) AS window_start,
       timezone('UTC', make_timestamp((event_us // {_US_HOUR} + 1) * {_US_HOUR})) AS window_end,
       count(*)::BIGINT AS readings, avg(vehicle_count) AS avg_vehicle_count,
       avg(occupancy_rate) AS avg_occupancy_rate
FROM tl WHERE event_us IS NOT NULL GROUP BY ALL
"""

SLIDING_ZONE_VOLUME_SQL = _T + """
, w AS (SELECT zone, vehicle_count, (event_us // 300000000 - k) * 300000000 AS s
        FROM tl, range(0, 3) AS r(k) WHERE event_us IS NOT NULL)
SELECT zone, timezone('UTC', make_timestamp(s)) AS window_start,
       timezone('UTC', make_timestamp(s + 900000000)) AS window_end,
       count(*)::BIGINT AS readings, sum(vehicle_count)::BIGINT AS total_vehicles
FROM w GROUP BY ALL
"""

CONGESTION_HEATMAP_SQL = _T + f"""
SELECT zone, CAST((event_us // {_US_HOUR}) % 24 AS INTEGER) AS utc_hour, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE occupancy_rate > 20)::BIGINT AS congested
FROM tl WHERE event_us IS NOT NULL GROUP BY ALL
"""

DAILY_ZONE_STATS_SQL = _T + """
SELECT CAST(make_timestamp(event_us) AS DATE) AS day, zone, count(*)::BIGINT AS readings,
       sum(vehicle_count)::BIGINT AS total_vehicles, avg(vehicle_count) AS avg_vehicle_count,
       avg(occupancy_rate) AS avg_occupancy_rate,
       count(*) FILTER (WHERE occupancy_rate > 20)::BIGINT AS congestion_events
FROM tl WHERE event_us IS NOT NULL GROUP BY ALL
"""

HOURLY_ROAD_SPEED_SQL = _T + f"""
SELECT road_id, timezone('UTC', make_timestamp((event_us // {_US_HOUR}) * {_US_HOUR})) AS hour_start,
       count(*)::BIGINT AS readings, avg(average_speed) AS avg_speed
FROM tl WHERE event_us IS NOT NULL AND road_id IS NOT NULL GROUP BY ALL
"""

RUSH_OFFPEAK_ZONE_STATS_SQL = _T + f"""
SELECT zone, ((event_us // {_US_HOUR}) % 24) IN (7, 8, 9, 17, 18, 19) AS is_rush, count(*)::BIGINT AS readings,
       avg(vehicle_count) AS avg_vehicle_count, avg(average_speed) AS avg_speed,
       avg(occupancy_rate) AS avg_occupancy_rate
FROM tl WHERE event_us IS NOT NULL GROUP BY ALL
"""

PEAK_HOURS_SQL = _T + f"""
, h AS (SELECT zone, CAST((event_us // {_US_HOUR}) % 24 AS INTEGER) AS utc_hour,
               avg(vehicle_count) AS mean_vehicle_count
        FROM tl WHERE event_us IS NOT NULL GROUP BY ALL HAVING avg(vehicle_count) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY mean_vehicle_count DESC, utc_hour)
                     AS INTEGER) AS rank FROM h)
SELECT zone, rank, utc_hour, mean_vehicle_count, utc_hour IN (7, 8, 9, 17, 18, 19) AS is_rush
FROM r WHERE rank <= 3
"""

RECURRING_CONGESTION_SQL = _T + """
, d AS (SELECT zone, CAST(make_timestamp(event_us) AS DATE) AS day,
               (count(*) FILTER (WHERE occupancy_rate > 20))::DOUBLE / count(occupancy_rate) AS rate
        FROM tl WHERE event_us IS NOT NULL GROUP BY ALL HAVING count(occupancy_rate) > 0),
p AS (SELECT * FROM d WHERE rate > 0.5)
SELECT zone, day, rate, count(*) OVER (PARTITION BY zone)::BIGINT AS problem_days FROM p
"""

OFFSET_DATE_MISMATCH_SQL = _T + """
, u AS (SELECT lake_date, strftime(CAST(make_timestamp(event_us) AS DATE), '%Y-%m-%d') AS utc_date
        FROM tl WHERE event_us IS NOT NULL)
SELECT lake_date, utc_date, count(*)::BIGINT AS readings FROM u
WHERE lake_date IS DISTINCT FROM utc_date GROUP BY ALL
"""

# zone_period_stats with start = midnight after the first event day, end = start + 7 days.
ZONE_PERIOD_STATS_SQL = _T + f"""
, b AS (SELECT (min(event_us) // {_US_DAY} + 1) * {_US_DAY} AS lo FROM tl)
SELECT zone, count(*)::BIGINT AS readings, avg(vehicle_count) AS avg_vehicle_count,
       avg(occupancy_rate) AS avg_occupancy_rate,
       count(*) FILTER (WHERE occupancy_rate > 20)::BIGINT AS congestion_events
FROM tl WHERE event_us >= (SELECT lo FROM b) AND event_us < (SELECT lo FROM b) + 7 * {_US_DAY}
GROUP BY zone
"""

# period_metrics for the week from 2025-03-10 00:00 UTC.
PERIOD_METRICS_SQL = _T + """
, p AS (SELECT *, TIMESTAMPTZ '2025-03-10 00:00:00+00' AS period_start, TIMESTAMPTZ '2025-03-17 00:00:00+00' AS period_end FROM tl),
w AS (SELECT * FROM p WHERE event_ts >= period_start AND event_ts < period_end)
SELECT 'zone' AS result, zone, NULL::VARCHAR AS road_id, NULL::VARCHAR AS road_type, avg(vehicle_count) AS avg_vehicle_count,
       avg(occupancy_rate) AS avg_occupancy_rate, NULL::DOUBLE AS avg_speed, NULL::BIGINT AS congestion_events, period_start, period_end
FROM w GROUP BY zone, period_start, period_end
UNION ALL
SELECT 'road', NULL, road_id, road_type, NULL, NULL, avg(average_speed), NULL, period_start, period_end
FROM w GROUP BY road_id, road_type, period_start, period_end
UNION ALL
SELECT 'congestion', zone, NULL, NULL, NULL, NULL, NULL, count(*)::BIGINT, period_start, period_end
FROM w WHERE occupancy_rate > 20 GROUP BY zone, period_start, period_end
"""
