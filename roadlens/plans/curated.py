"""Curated reading tables: clean and quarantined readings, deduplicated
readings, and metrics refreshed from clean readings only.

The clean/quarantine split writes each side in its own pass over the lake.
The classification is deterministic, so the two sides are exact
complements.  A second scan costs less than checkpointing the whole
classified lake, which would write every row once more just to split it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.rows import keep_rows
from roadlens.functions.zones import CANONICAL_ZONE_DUCKDB, canonical_zone
from roadlens.operators.quality import CLASSIFIED_READINGS_DUCKDB, dedup_readings, with_quarantine_reason
from roadlens.plans.refresh import PublishTargets, refresh
from roadlens.schema import CONGESTION_THRESHOLD, READING_FIELDS


def write_quarantine(lake: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean readings and quarantined readings (with reason) apart, to
    new folders (existing ones are refused, never replaced)."""
    classified = with_quarantine_reason(lake)
    keep_rows(classified, F.col("reason").isNull()).drop("reason").write.parquet(clean_path)
    keep_rows(classified, F.col("reason").isNotNull()).write.parquet(quarantine_path)


def write_dedup(lake: DataFrame, path: str) -> None:
    """Write each distinct reading once with its first landing and copy count."""
    dedup_readings(lake).write.parquet(path)


def clean_refresh(lake: DataFrame, run_time: dt.datetime, folder: str, targets: PublishTargets,
                  threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Publish the metrics of clean readings only; returns the metric rows.

    Faulty readings go to ``quarantine`` below ``folder``, a new one, with their
    reason.  The others get their canonical zone, or none, and count once however
    often they landed; they are written to ``readings``.  Without any, nothing is
    published.
    """
    spark, classified = lake.sparkSession, with_quarantine_reason(lake)
    keep_rows(classified, F.col("reason").isNotNull()).write.parquet(f"{folder}/quarantine")
    clean = keep_rows(classified, F.col("reason").isNull()).withColumn("zone", canonical_zone(F.col("zone")))
    clean.select(*READING_FIELDS).distinct().write.parquet(f"{folder}/readings")
    return refresh(spark, spark.read.parquet(f"{folder}/readings"), run_time, targets, threshold)


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

# The run is stamped 2025-05-01 00:00 UTC.
CLEAN_REFRESH_SQL = CLASSIFIED_READINGS_DUCKDB + f""",
c AS (SELECT DISTINCT {CANONICAL_ZONE_DUCKDB} AS zone, {", ".join(name for name in READING_FIELDS if name != "zone")} FROM q WHERE reason IS NULL),
p AS (SELECT *, TIMESTAMPTZ '2025-05-01 00:00:00+00' AS processing_time FROM c)
SELECT 'zone' AS result, zone, NULL::VARCHAR AS road_id, NULL::VARCHAR AS road_type, avg(vehicle_count) AS avg_vehicle_count,
       avg(occupancy_rate) AS avg_occupancy_rate, NULL::DOUBLE AS avg_speed, NULL::BIGINT AS congestion_events, processing_time
FROM p GROUP BY zone, processing_time
UNION ALL
SELECT 'road', NULL, road_id, road_type, NULL, NULL, avg(average_speed), NULL, processing_time
FROM p GROUP BY road_id, road_type, processing_time
UNION ALL
SELECT 'congestion', zone, NULL, NULL, NULL, NULL, NULL, count(*)::BIGINT, processing_time
FROM p WHERE occupancy_rate > 20 GROUP BY zone, processing_time
"""
