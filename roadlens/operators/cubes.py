"""Cross tabulations: zone by road type, as a pivot and as a rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schema import ROAD_TYPES


def zone_road_type_speed_matrix(lake: DataFrame, road_types: list[str] | None = None) -> DataFrame:
    """One row per zone, one mean-speed column per known road type.

    The pivot values are given, so Spark needs no extra pass to find them, and
    the pivot becomes conditional aggregates in one hash aggregation.
    """
    names = list(road_types or ROAD_TYPES)
    aggs = [F.avg(F.when(F.col("road_type") == name, F.col("average_speed"))).alias(name)
            for name in names]
    return lake.groupBy("zone").agg(*aggs)


def zone_road_type_rollup(lake: DataFrame) -> DataFrame:
    """Readings and mean speed per (zone, road_type), per zone and overall."""
    return (lake.rollup("zone", "road_type")
            .agg(F.grouping_id().alias("_gid"),
                 F.count(F.lit(1)).alias("readings"),
                 F.avg("average_speed").alias("avg_speed"))
            .select(F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).alias("level"),
                    "zone", "road_type", "readings", "avg_speed"))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

ZONE_ROAD_TYPE_SPEED_MATRIX_SQL = """
SELECT zone,
       avg(average_speed) FILTER (WHERE road_type = 'Highway') AS Highway,
       avg(average_speed) FILTER (WHERE road_type = 'Avenue') AS Avenue,
       avg(average_speed) FILTER (WHERE road_type = 'Street') AS Street,
       avg(average_speed) FILTER (WHERE road_type = 'Boulevard') AS Boulevard
FROM lake_readings GROUP BY zone
"""

ZONE_ROAD_TYPE_ROLLUP_SQL = """
SELECT CAST(grouping(zone) + grouping(road_type) AS INTEGER) AS level, zone, road_type,
       count(*)::BIGINT AS readings, avg(average_speed) AS avg_speed
FROM lake_readings GROUP BY ROLLUP (zone, road_type)
"""
