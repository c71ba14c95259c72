"""Per-sensor ordered computations: smoothed speed, congestion episodes,
reporting gaps, silence and daily activity.

One sensor may send a large share of all readings, so an ordered window over
a whole sensor would put that share into one task.  These operators scan in
two levels instead: rows are ordered inside small epoch-aligned event-time
buckets per sensor (a window over ``(sensor, bucket)``), and only one summary
row per bucket is ordered across the sensor.  The per-sensor window then
holds as many rows as the sensor has active buckets, which is bounded by the
time span covered, not by the volume of readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.measures import congested
from roadlens.functions.timefields import (
    TIMED_LAKE_DUCKDB, event_ts, floor_seconds, seconds_between, utc_date)
from roadlens.schema import CONGESTION_THRESHOLD
from roadlens.session import checkpoint_root
from roadlens.functions.rows import keep_rows

DEFAULT_BUCKET_S = 60


def _sensor_times(lake: DataFrame, *extra: str) -> DataFrame:
    rows = lake.select("sensor_id", *extra, event_ts(F.col("event_time")).alias("event_ts"))
    return keep_rows(rows, F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())


def speed_ewma(lake: DataFrame, alpha: float = 0.3, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Each sensor's exponentially smoothed speed after all its readings.

    With x1..xn in (event_ts, landed_at, speed) order, e1 = x1 and
    ei = alpha*xi + (1-alpha)*e(i-1).  Unrolled, en = alpha * sum_i
    (1-alpha)^(n-i) * xi + (1-alpha)^n * x1, so each reading only needs the
    number of readings after it.  That count is the position from the end
    inside its bucket plus the readings of later buckets.
    """
    keep = 1.0 - alpha
    rows = (_sensor_times(lake, "landed_at", "average_speed")
            .filter(F.col("average_speed").isNotNull() & ~F.isnan("average_speed"))
            .withColumn("b", floor_seconds(F.col("event_ts"), bucket_s)))
    from_end = Window.partitionBy("sensor_id", "b").orderBy(
        F.desc("event_ts"), F.desc("landed_at"), F.desc("average_speed"))
    rows = rows.withColumn("after_in_b", F.row_number().over(from_end) - 1)
    buckets = (rows.groupBy("sensor_id", "b")
               .agg(F.count(F.lit(1)).alias("m"),
                    F.sum(F.pow(F.lit(keep), F.col("after_in_b")) * F.col("average_speed")).alias("s"),
                    F.min_by("average_speed", F.struct("event_ts", "landed_at", "average_speed")).alias("x_first"),
                    F.max("event_ts").alias("last_ts")))
    later = Window.partitionBy("sensor_id").orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("after_b", F.coalesce(F.sum("m").over(later), F.lit(0)))
    per_sensor = (buckets.groupBy("sensor_id")
                  .agg(F.sum("m").alias("readings"),
                       F.sum(F.pow(F.lit(keep), F.col("after_b")) * F.col("s")).alias("ws"),
                       F.min_by("x_first", "b").alias("x1"),
                       F.max("last_ts").alias("last_event_ts")))
    ewma = F.lit(alpha) * F.col("ws") + F.pow(F.lit(keep), F.col("readings")) * F.col("x1")
    return per_sensor.select("sensor_id", "readings", "last_event_ts", ewma.alias("ewma_speed"))


def congestion_episodes(lake: DataFrame, threshold: float = CONGESTION_THRESHOLD,
                        bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Maximal runs of consecutive congested readings per sensor.

    Readings are the distinct (sensor, event_ts, occupancy) triples ordered by
    time then occupancy.  A congested reading's global position minus its
    position among congested readings is constant along a run (gaps and
    islands), and both positions are bucket offsets plus in-bucket ranks.
    """
    rows = (_sensor_times(lake, "occupancy_rate")
            .filter(F.col("occupancy_rate").isNotNull())
            .select("sensor_id", "event_ts", "occupancy_rate").distinct()
            .withColumn("b", floor_seconds(F.col("event_ts"), bucket_s))
            .withColumn("hot", congested(F.col("occupancy_rate"), threshold).cast("long")))
    in_b = Window.partitionBy("sensor_id", "b").orderBy("event_ts", "occupancy_rate")
    rows = (rows.withColumn("pos_in_b", F.row_number().over(in_b))
                .withColumn("hot_in_b", F.sum("hot").over(in_b.rowsBetween(Window.unboundedPreceding, 0))))
    buckets = rows.groupBy("sensor_id", "b").agg(F.count(F.lit(1)).alias("m"), F.sum("hot").alias("h"))
    before = Window.partitionBy("sensor_id").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("sensor_id", "b",
                             F.coalesce(F.sum("m").over(before), F.lit(0)).alias("m_before"),
                             F.coalesce(F.sum("h").over(before), F.lit(0)).alias("h_before"))
    hot = rows.filter(F.col("hot") == 1).join(buckets, ["sensor_id", "b"])
    island = (F.col("m_before") + F.col("pos_in_b")) - (F.col("h_before") + F.col("hot_in_b"))
    return (hot.groupBy("sensor_id", island.alias("island"))
            .agg(F.min("event_ts").alias("episode_start"), F.max("event_ts").alias("episode_end"),
                 F.count(F.lit(1)).alias("readings"))
            .select("sensor_id", "episode_start", "episode_end", "readings"))


def sensor_gaps(lake: DataFrame, limit_s: float = 900.0, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Silences longer than limit_s between neighbouring distinct event times
    of each sensor."""
    times = (_sensor_times(lake).select("sensor_id", "event_ts").distinct()
             .withColumn("b", floor_seconds(F.col("event_ts"), bucket_s)))
    in_b = Window.partitionBy("sensor_id", "b").orderBy("event_ts")
    inner = (times.withColumn("gap_start", F.lag("event_ts").over(in_b))
             .filter(F.col("gap_start").isNotNull())
             .select("sensor_id", "gap_start", F.col("event_ts").alias("gap_end")))
    buckets = times.groupBy("sensor_id", "b").agg(F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi"))
    across = Window.partitionBy("sensor_id").orderBy("b")
    between = (buckets.withColumn("gap_start", F.lag("hi").over(across))
               .filter(F.col("gap_start").isNotNull())
               .select("sensor_id", "gap_start", F.col("lo").alias("gap_end")))
    gaps = inner.unionByName(between).withColumn("gap_s", seconds_between(F.col("gap_end"), F.col("gap_start")))
    return gaps.filter(F.col("gap_s") > F.lit(limit_s))


def stale_sensors(lake: DataFrame, as_of: dt.datetime | None = None, limit_s: float = 3600.0) -> DataFrame:
    """Sensors whose latest event at or before as_of is older than limit_s.

    Without as_of, the latest event time in the data is used.  Every event is
    then at or before as_of, so one scan gives each sensor's latest event
    (one row per sensor, checkpointed) and as_of is their maximum, joined
    back as a one-row broadcast.
    """
    rows = _sensor_times(lake)
    if as_of is None:
        checkpoint_root(lake.sparkSession)
        per_sensor = (rows.groupBy("sensor_id").agg(F.max("event_ts").alias("last_event_ts"))
                      .checkpoint(eager=True))
        ref = per_sensor.agg(F.max("last_event_ts").alias("_as_of"))
        last = per_sensor.crossJoin(F.broadcast(ref))
    else:
        ref = rows.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
        last = (rows.crossJoin(F.broadcast(ref)).filter(F.col("event_ts") <= F.col("_as_of"))
                .groupBy("sensor_id", "_as_of").agg(F.max("event_ts").alias("last_event_ts")))
    silent = seconds_between(F.col("_as_of"), F.col("last_event_ts"))
    return (last.withColumn("silent_s", silent).filter(F.col("silent_s") > F.lit(limit_s))
            .select("sensor_id", "last_event_ts", "silent_s"))


def sensor_daily_activity(lake: DataFrame) -> DataFrame:
    """Per sensor and UTC day: readings, vehicles, first and last report."""
    rows = _sensor_times(lake, "vehicle_count")
    return (rows.groupBy("sensor_id", utc_date(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("vehicle_count").cast("long").alias("total_vehicles"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts")))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------
# Straightforward whole-sensor windows: fine for checking, not how the jobs run.

_T = "WITH " + TIMED_LAKE_DUCKDB + " "

SPEED_EWMA_SQL = _T + """
, x AS (SELECT sensor_id, event_ts, average_speed AS v,
               row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts, landed_at, average_speed) AS i,
               count(*) OVER (PARTITION BY sensor_id) AS n
        FROM tl WHERE sensor_id IS NOT NULL AND event_us IS NOT NULL
          AND average_speed IS NOT NULL AND NOT isnan(average_speed))
SELECT sensor_id, max(n)::BIGINT AS readings, max(event_ts) AS last_event_ts,
       sum(CASE WHEN i = 1 THEN pow(0.7, n - 1) ELSE 0.3 * pow(0.7, n - i) END * v) AS ewma_speed
FROM x GROUP BY sensor_id
"""

CONGESTION_EPISODES_SQL = _T + """
, d AS (SELECT DISTINCT sensor_id, event_ts, occupancy_rate FROM tl
        WHERE sensor_id IS NOT NULL AND event_us IS NOT NULL AND occupancy_rate IS NOT NULL),
o AS (SELECT *, occupancy_rate > 20 AS hot,
             row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts, occupancy_rate) AS pos FROM d),
h AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts, occupancy_rate) AS hpos
      FROM o WHERE hot)
SELECT sensor_id, min(event_ts) AS episode_start, max(event_ts) AS episode_end, count(*)::BIGINT AS readings
FROM h GROUP BY sensor_id, pos - hpos
"""

SENSOR_GAPS_SQL = _T + """
, d AS (SELECT DISTINCT sensor_id, event_us FROM tl WHERE sensor_id IS NOT NULL AND event_us IS NOT NULL),
g AS (SELECT sensor_id, lag(event_us) OVER (PARTITION BY sensor_id ORDER BY event_us) AS a, event_us AS b FROM d)
SELECT sensor_id, timezone('UTC', make_timestamp(a)) AS gap_start, timezone('UTC', make_timestamp(b)) AS gap_end,
       (b - a) / 1000000.0 AS gap_s
FROM g WHERE a IS NOT NULL AND b - a > 900000000
"""

STALE_SENSORS_SQL = _T + """
, s AS (SELECT max(event_us) AS as_of FROM tl WHERE sensor_id IS NOT NULL),
l AS (SELECT sensor_id, max(event_us) AS last_us FROM tl, s
      WHERE sensor_id IS NOT NULL AND event_us <= as_of GROUP BY sensor_id)
SELECT sensor_id, timezone('UTC', make_timestamp(last_us)) AS last_event_ts,
       (as_of - last_us) / 1000000.0 AS silent_s
FROM l, s WHERE as_of - last_us > 3600000000
"""

SENSOR_DAILY_ACTIVITY_SQL = _T + """
SELECT sensor_id, CAST(make_timestamp(event_us) AS DATE) AS day, count(*)::BIGINT AS readings,
       sum(vehicle_count)::BIGINT AS total_vehicles, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM tl WHERE sensor_id IS NOT NULL AND event_us IS NOT NULL GROUP BY ALL
"""
