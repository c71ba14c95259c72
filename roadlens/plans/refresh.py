"""The scheduled refresh: check the lake, compute the metrics, publish them.

One scan of the lake computes zone, road and congestion results together
(grouping sets); the small result is checkpointed once and read by every
write.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.history import output_check
from roadlens.operators.metrics import refresh_metrics, split_metrics
from roadlens.plans.store import HistoryStore, utc, write_snapshots
from roadlens.schema import CONGESTION_THRESHOLD, METRIC_ROW_SCHEMA
from roadlens.session import checkpoint_root


class CheckFailed(RuntimeError):
    """A strict pipeline check did not pass."""


@dataclass
class PublishTargets:
    """Where a refresh publishes: JSON and Parquet snapshot folders and the
    history store.  Any of them may be left out."""
    json_root: str | None = None
    parquet_root: str | None = None
    history: HistoryStore | None = None


def input_check(spark: SparkSession, lake: DataFrame | None, strict: bool = False) -> DataFrame:
    """One row: does the raw lake exist and hold readings.  ``lake`` is None
    when the lake path is missing."""
    if lake is None:
        observed = spark.range(1).select(F.lit(0).cast("long").alias("observed"))
    else:
        observed = lake.agg(F.count(F.lit(1)).alias("observed"))
    result = observed.select(F.lit("raw_lake_has_data").alias("check"), "observed",
                             (F.col("observed") > 0).alias("passed"))
    if strict:
        row = result.first()
        if not row["passed"]:
            raise CheckFailed("raw lake is missing or empty")
    return result


def refresh(spark: SparkSession, lake: DataFrame | None, run_time: dt.datetime,
            targets: PublishTargets, threshold: float = CONGESTION_THRESHOLD,
            strict: bool = False) -> DataFrame:
    """Compute zone, road and congestion metrics over the whole lake, stamp
    them with run_time, publish them and return them in metric-row shape.

    A missing or empty lake publishes nothing, so earlier snapshots survive,
    and returns no rows.  History appends skip a run time already present.
    """
    empty = spark.createDataFrame([], METRIC_ROW_SCHEMA)
    if lake is None:
        return empty
    # One row per zone and per road group: checkpointing it cuts the lineage
    # back to the lake, so the writes below never rescan it and a lost
    # executor does not force a rescan either.
    checkpoint_root(spark)
    rows = refresh_metrics(lake, utc(run_time), threshold).checkpoint(eager=True)
    if rows.isEmpty():
        return empty
    publish(rows, targets)
    if targets.history is not None:
        check = output_check(targets.history.zone_history(), utc(run_time)).first()
        if strict and not check["passed"]:
            raise CheckFailed(f"run {run_time} did not reach the zone history")
    return rows


def publish(rows: DataFrame, targets: PublishTargets) -> None:
    """Write metric rows to every configured snapshot and history target."""
    results = split_metrics(rows)
    write_snapshots(results, targets.json_root, targets.parquet_root)
    if targets.history is not None:
        targets.history.append_metrics(results)


def refresh_checks(spark: SparkSession, lake: DataFrame | None, history: HistoryStore,
                   run_time: dt.datetime) -> DataFrame:
    """The input and output checks of a run side by side, as check rows."""
    inp = input_check(spark, lake)
    out = output_check(history.zone_history(), utc(run_time)).select(
        F.lit("run_reached_history").alias("check"), F.col("run_rows").alias("observed"), "passed")
    return inp.unionByName(out)


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

# Checks of a refresh over every landed reading: the lake holds rows, and the
# run (stamped with the latest landing time) reached the zone history.
REFRESH_CHECKS_SQL = """
SELECT 'raw_lake_has_data' AS "check", count(*)::BIGINT AS observed, count(*) > 0 AS passed FROM lake_readings
UNION ALL
SELECT 'run_reached_history', count(DISTINCT zone)::BIGINT + max(CASE WHEN zone IS NULL THEN 1 ELSE 0 END),
       count(*) > 0 FROM lake_readings
"""

INPUT_CHECK_SQL = """
SELECT 'raw_lake_has_data' AS "check", count(*)::BIGINT AS observed, count(*) > 0 AS passed FROM lake_readings
"""

# The refresh over every landed reading, stamped with the latest landing time.
LAKE_REFRESH_SQL = """
WITH t AS (SELECT max(landed_at) AS run_time FROM lake_readings)
SELECT 'zone' AS result, zone, NULL::VARCHAR AS road_id, NULL::VARCHAR AS road_type,
       avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate,
       NULL::DOUBLE AS avg_speed, NULL::BIGINT AS congestion_events, any_value(t.run_time) AS processing_time
FROM lake_readings, t GROUP BY zone
UNION ALL
SELECT 'road', NULL, road_id, road_type, NULL, NULL, avg(average_speed), NULL, any_value(t.run_time)
FROM lake_readings, t GROUP BY road_id, road_type
UNION ALL
SELECT 'congestion', zone, NULL, NULL, NULL, NULL, NULL, count(*)::BIGINT, any_value(t.run_time)
FROM lake_readings, t WHERE occupancy_rate > 20 GROUP BY zone
"""
