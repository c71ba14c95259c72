"""Top-k reports: slowest roads, busiest sensors, busiest roads.

Each ranks an already aggregated table (one row per road or sensor).  The
global ordering uses a range-partitioned sort and a global row number over
that bounded table, never over raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.metrics import road_stats


def _top(df: DataFrame, k: int, *order) -> DataFrame:
    # orderBy + limit plans as TakeOrderedAndProject: each task keeps its k
    # best rows and only those meet, so no task sees more than k per input
    # partition.  The rank is then numbered over at most k rows.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def slowest_roads(lake: DataFrame, k: int = 10) -> DataFrame:
    """The k road groups with the lowest mean speed (NaN ranks last)."""
    stats = road_stats(lake).filter(F.col("avg_speed").isNotNull())
    ranked = _top(stats, k, F.asc("avg_speed"), F.asc_nulls_first("road_id"),
                  F.asc_nulls_first("road_type"))
    return ranked.select("rank", "road_id", "road_type", "avg_speed")


def busiest_sensors(lake: DataFrame, k: int = 10) -> DataFrame:
    """The k sensors with the most readings and their share of all readings."""
    per_sensor = (lake.filter(F.col("sensor_id").isNotNull())
                  .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings")))
    # The total sums the per-sensor counts, so it reuses their shuffle
    # instead of scanning the readings again.
    total = per_sensor.agg(F.sum("readings").alias("_total"))
    ranked = _top(per_sensor, k, F.desc("readings"), F.asc("sensor_id"))
    # The total is one row, so joining it is a broadcast of one row.
    return (ranked.crossJoin(F.broadcast(total))
            .select("rank", "sensor_id", "readings",
                    (F.col("readings") / F.col("_total")).alias("share")))


def busiest_roads(lake: DataFrame, k: int = 10) -> DataFrame:
    """The k roads that carried the most vehicles in total."""
    per_road = (lake.filter(F.col("road_id").isNotNull())
                .groupBy("road_id")
                .agg(F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("long").alias("total_vehicles"),
                     F.count(F.lit(1)).alias("readings")))
    ranked = _top(per_road, k, F.desc("total_vehicles"), F.asc("road_id"))
    return ranked.select("rank", "road_id", "total_vehicles", "readings")


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

SLOWEST_ROADS_SQL = """
WITH s AS (SELECT road_id, road_type, avg(average_speed) AS avg_speed FROM lake_readings
           GROUP BY ALL HAVING avg(average_speed) IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY avg_speed, road_id NULLS FIRST, road_type NULLS FIRST)
                  AS INTEGER) AS rank, road_id, road_type, avg_speed FROM s)
SELECT * FROM r WHERE rank <= 10
"""

BUSIEST_SENSORS_SQL = """
WITH s AS (SELECT sensor_id, count(*)::BIGINT AS readings FROM lake_readings
           WHERE sensor_id IS NOT NULL GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY readings DESC, sensor_id) AS INTEGER) AS rank,
             sensor_id, readings, readings / sum(readings) OVER () AS share FROM s)
SELECT * FROM r WHERE rank <= 10
"""

BUSIEST_ROADS_SQL = """
WITH s AS (SELECT road_id, coalesce(sum(vehicle_count), 0)::BIGINT AS total_vehicles,
                  count(*)::BIGINT AS readings
           FROM lake_readings WHERE road_id IS NOT NULL GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_vehicles DESC, road_id) AS INTEGER) AS rank,
             road_id, total_vehicles, readings FROM s)
SELECT * FROM r WHERE rank <= 10
"""
