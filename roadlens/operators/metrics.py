"""The core refresh metrics: zone, road and congestion statistics.

Every group-by here aggregates partially on the map side before the shuffle,
so a hot zone or road (one sensor may send a large share of all readings)
shrinks to one partial row per task before it moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.measures import congested, count_true
from roadlens.schema import CONGESTION_THRESHOLD, METRIC_COLUMNS, READING_FIELDS


def lake_scan(lake: DataFrame) -> DataFrame:
    """The eight reading fields of every landed row, folder names ignored."""
    return lake.select(*READING_FIELDS)


def zone_stats(readings: DataFrame) -> DataFrame:
    """Mean vehicle count and occupancy per zone (exact text, null a group)."""
    return readings.groupBy("zone").agg(
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.avg("occupancy_rate").alias("avg_occupancy_rate"),
    )


def road_stats(readings: DataFrame) -> DataFrame:
    """Mean speed per (road_id, road_type), every reading weighing the same."""
    return readings.groupBy("road_id", "road_type").agg(
        F.avg("average_speed").alias("avg_speed"))


def congested_readings(readings: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Readings whose occupancy is strictly above the threshold (NaN included)."""
    return readings.filter(congested(F.col("occupancy_rate"), threshold))


def congestion_counts(readings: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Congested readings per zone; zones with none have no row."""
    return (congested_readings(readings.select("zone", "occupancy_rate"), threshold)
            .groupBy("zone").agg(F.count(F.lit(1)).alias("congestion_events")))


def congestion_rate(readings: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Share of congested readings among readings with an occupancy, per zone."""
    return (readings.groupBy("zone")
            .agg(count_true(congested(F.col("occupancy_rate"), threshold)).alias("congested"),
                 F.count("occupancy_rate").alias("measured"))
            .withColumn("rate", F.try_divide(F.col("congested").cast("double"), F.col("measured"))))


def group_sums(readings: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Sums and counts per (zone, road_id, road_type), from which zone, road and
    congestion statistics all roll up.  One scan serves all three results."""
    return readings.groupBy("zone", "road_id", "road_type").agg(
        F.sum("vehicle_count").cast("long").alias("vc_sum"),
        F.count("vehicle_count").alias("vc_n"),
        F.sum("occupancy_rate").alias("occ_sum"),
        F.count("occupancy_rate").alias("occ_n"),
        F.sum("average_speed").alias("speed_sum"),
        F.count("average_speed").alias("speed_n"),
        count_true(congested(F.col("occupancy_rate"), threshold)).alias("congested"),
        F.count(F.lit(1)).alias("rows"),
    )


def _mean(total: str, n: str):
    return F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))


def metrics_from_sums(sums: DataFrame, run_time: dt.datetime | None) -> DataFrame:
    """The three refresh results in one shape, stamped with run_time.

    ``sums`` has the columns of :func:`group_sums`, possibly already summed over
    a coarser key; zone, road and congestion rows roll up from it.
    """
    stamp = F.lit(run_time).cast("timestamp") if run_time is not None else F.lit(None).cast("timestamp")
    zones = (sums.groupBy("zone")
             .agg(F.sum("vc_sum").alias("vc_sum"), F.sum("vc_n").alias("vc_n"),
                  F.sum("occ_sum").alias("occ_sum"), F.sum("occ_n").alias("occ_n"),
                  F.sum("congested").alias("congested")))
    roads = (sums.groupBy("road_id", "road_type")
             .agg(F.sum("speed_sum").alias("speed_sum"), F.sum("speed_n").alias("speed_n")))
    zone_rows = zones.select(
        F.lit("zone").alias("result"), "zone",
        F.lit(None).cast("string").alias("road_id"), F.lit(None).cast("string").alias("road_type"),
        _mean("vc_sum", "vc_n").alias("avg_vehicle_count"),
        _mean("occ_sum", "occ_n").alias("avg_occupancy_rate"),
        F.lit(None).cast("double").alias("avg_speed"),
        F.lit(None).cast("long").alias("congestion_events"),
        stamp.alias("processing_time"))
    road_rows = roads.select(
        F.lit("road").alias("result"), F.lit(None).cast("string").alias("zone"),
        "road_id", "road_type",
        F.lit(None).cast("double").alias("avg_vehicle_count"),
        F.lit(None).cast("double").alias("avg_occupancy_rate"),
        _mean("speed_sum", "speed_n").alias("avg_speed"),
        F.lit(None).cast("long").alias("congestion_events"),
        stamp.alias("processing_time"))
    congestion_rows = zones.filter(F.col("congested") > 0).select(
        F.lit("congestion").alias("result"), "zone",
        F.lit(None).cast("string").alias("road_id"), F.lit(None).cast("string").alias("road_type"),
        F.lit(None).cast("double").alias("avg_vehicle_count"),
        F.lit(None).cast("double").alias("avg_occupancy_rate"),
        F.lit(None).cast("double").alias("avg_speed"),
        F.col("congested").cast("long").alias("congestion_events"),
        stamp.alias("processing_time"))
    return zone_rows.unionByName(road_rows).unionByName(congestion_rows).select(*METRIC_COLUMNS)


def refresh_metrics(readings: DataFrame, run_time: dt.datetime | None,
                    threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Zone, road and congestion results from one scan, in metric-row shape.

    Grouping sets aggregate each reading into its zone group and its road
    group in the same pass, so every mean is taken straight over the
    readings, exactly as the separate group-bys would take it.
    """
    stamp = F.lit(run_time).cast("timestamp") if run_time is not None else F.lit(None).cast("timestamp")
    sets = readings.groupingSets([["zone"], ["road_id", "road_type"]], "zone", "road_id", "road_type").agg(
        F.grouping_id().alias("_gid"),
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.avg("occupancy_rate").alias("avg_occupancy_rate"),
        F.avg("average_speed").alias("avg_speed"),
        count_true(congested(F.col("occupancy_rate"), threshold)).alias("_congested"))
    # grouping_id has one bit per grouping column: zone sets leave road_id and
    # road_type out (bits 1 and 0), road sets leave zone out (bit 2).
    def result(name: str, **values: str):
        fields = {"zone": "string", "road_id": "string", "road_type": "string", "avg_vehicle_count": "double",
                  "avg_occupancy_rate": "double", "avg_speed": "double", "congestion_events": "long"}
        return F.struct(F.lit(name).alias("result"), *(
            (F.col(values[field]) if field in values else F.lit(None)).cast(kind).alias(field) for field, kind in fields.items()))

    of_zone = F.col("_gid") == 3
    rows = F.array_compact(F.array(
        F.when(of_zone, result("zone", zone="zone", avg_vehicle_count="avg_vehicle_count", avg_occupancy_rate="avg_occupancy_rate")),
        F.when(F.col("_gid") == 4, result("road", road_id="road_id", road_type="road_type", avg_speed="avg_speed")),
        F.when(of_zone & (F.col("_congested") > 0), result("congestion", zone="zone", congestion_events="_congested"))))
    # One group gives up to two rows; a union of three selections would scan the readings three times.
    return sets.select(F.inline(rows)).withColumn("processing_time", stamp).select(*METRIC_COLUMNS)


def split_metrics(rows: DataFrame) -> dict[str, DataFrame]:
    """The zone, road and congestion tables inside a metric-row frame."""
    return {
        "zone_stats": rows.filter(F.col("result") == "zone").select(
            "zone", "avg_vehicle_count", "avg_occupancy_rate", "processing_time"),
        "road_stats": rows.filter(F.col("result") == "road").select(
            "road_id", "road_type", "avg_speed", "processing_time"),
        "congestion_stats": rows.filter(F.col("result") == "congestion").select(
            "zone", "congestion_events", "processing_time"),
    }


ZONE_STATS_SQL = """
SELECT zone, avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate
FROM lake_readings GROUP BY zone
"""

ROAD_STATS_SQL = """
SELECT road_id, road_type, avg(average_speed) AS avg_speed
FROM lake_readings GROUP BY road_id, road_type
"""

CONGESTION_COUNTS_SQL = """
SELECT zone, count(*)::BIGINT AS congestion_events
FROM lake_readings WHERE occupancy_rate > 20 GROUP BY zone
"""

CONGESTED_READINGS_SQL = """
SELECT lake_date, lake_zone, file_name, landed_at, sensor_id, road_id, road_type, zone,
       vehicle_count, average_speed, occupancy_rate, event_time
FROM lake_readings WHERE occupancy_rate > 20
"""

LAKE_SCAN_SQL = """
SELECT sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time
FROM lake_readings
"""

CONGESTION_RATE_SQL = """
SELECT zone,
       count(*) FILTER (WHERE occupancy_rate > 20)::BIGINT AS congested,
       count(occupancy_rate)::BIGINT AS measured,
       CASE WHEN count(occupancy_rate) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE occupancy_rate > 20))::DOUBLE / count(occupancy_rate) END AS rate
FROM lake_readings GROUP BY zone
"""
