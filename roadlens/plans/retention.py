"""Lake retention: take old folders out of the raw lake but keep their totals.

The all-time metrics need sums and counts of old readings, not the readings.
State lies under one folder:

* ``totals/<attempt>``   sums and counts of the readings an attempt took out
* ``expired/<attempt>``  the landings (folder, file and time) these came from
* ``commits``            one row per attempt, appended last

The commit row moves readings from the lake to the totals in one step: before it
they count as lake rows, after it as totals, and never as both.  Files are not
deleted here.  ``expired_files`` lists those that a lifecycle rule of the storage
may delete, at any time after the commit and in any order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.metrics import group_sums, metrics_from_sums
from roadlens.plans.incremental import LANDING, SUM_SCHEMA
from roadlens.plans.store import read_or_empty, utc
from roadlens.schema import CONGESTION_THRESHOLD, LAKE_SCHEMA, METRIC_COLUMNS

EXPIRED_SCHEMA = T.StructType([LAKE_SCHEMA[name] for name in LANDING])
COMMIT_SCHEMA = "attempt string, cutoff date"


def _committed(spark: SparkSession, state_root: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows that finished attempts wrote to one of the state's tables."""
    attempts = read_or_empty(spark, f"{state_root}/commits", COMMIT_SCHEMA).collect()
    paths = [f"{state_root}/{table}/{row['attempt']}" for row in attempts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def expired_files(spark: SparkSession, state_root: str) -> DataFrame:
    """The landings that are no longer part of the lake; their files may be deleted."""
    return _committed(spark, state_root.rstrip("/"), "expired", EXPIRED_SCHEMA)


def remaining_lake(lake: DataFrame, state_root: str) -> DataFrame:
    """The lake without the landings taken out of it, whether or not their files still exist."""
    return lake.join(expired_files(lake.sparkSession, state_root), LANDING, "left_anti")


def is_before(folder_date: Column, cutoff: dt.date) -> Column:
    """Whether a folder name is a real date before the cutoff."""
    real = folder_date.rlike(r"^\d{4}-\d{2}-\d{2}\z") & folder_date.try_cast("date").isNotNull()
    return F.coalesce((folder_date < cutoff.isoformat()) & real, F.lit(False))


def expire(lake: DataFrame, state_root: str, cutoff: dt.date, threshold: float = CONGESTION_THRESHOLD) -> None:
    """Move the readings of folders before the cutoff from the lake to the totals.

    Readings that landed there since the last run are moved as well.
    """
    spark, root = lake.sparkSession, state_root.rstrip("/")
    old = remaining_lake(lake.filter(is_before(F.col("lake_date"), cutoff)), root)
    attempt = uuid.uuid4().hex
    # The list of landings comes first and bounds the sums: a file that lands
    # between the two steps is in neither and waits for the next run.
    old.select(*LANDING).distinct().write.parquet(f"{root}/expired/{attempt}")
    taken = spark.read.schema(EXPIRED_SCHEMA).parquet(f"{root}/expired/{attempt}")
    if taken.isEmpty():
        return
    sums = group_sums(lake.filter(is_before(F.col("lake_date"), cutoff)).join(taken, LANDING, "left_semi"), threshold)
    sums.select(*[F.col(field.name).cast(field.dataType) for field in SUM_SCHEMA]).write.parquet(f"{root}/totals/{attempt}")
    spark.createDataFrame([(attempt, cutoff)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def metrics_with_totals(lake: DataFrame, state_root: str, run_time: dt.datetime,
                        threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """The refresh's metrics over the remaining lake and the totals, as if no folder had gone.

    ``expired`` is the number of a group's rows that are in the totals only; for
    congestion rows, of its congested ones.
    """
    totals = _committed(lake.sparkSession, state_root.rstrip("/"), "totals", SUM_SCHEMA)
    sums = group_sums(remaining_lake(lake, state_root), threshold).select(*SUM_SCHEMA.names)
    rows = metrics_from_sums(sums.unionByName(totals), utc(run_time))
    gone = (totals.groupingSets([["zone"], ["road_id", "road_type"]], "zone", "road_id", "road_type")
            .agg(F.grouping_id().alias("_of"), F.sum("rows").alias("_rows"), F.sum("congested").alias("_congested")))

    def group(result: str, rows: str):
        return F.struct(F.lit(result).alias("_result"), F.col(rows).alias("expired"))

    of_zone = F.array(group("zone", "_rows"), group("congestion", "_congested"))
    gone = gone.select(*[F.col(name).alias(f"_{name}") for name in ("zone", "road_id", "road_type")],
                       F.inline(F.when(F.col("_of") == 3, of_zone).otherwise(F.array(group("road", "_rows")))))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in ("zone", "road_id", "road_type")]
    return rows.join(gone, [F.col("result") == F.col("_result"), *same], "left").select(
        *METRIC_COLUMNS[:-1], F.coalesce("expired", F.lit(0)).cast("long").alias("expired"), METRIC_COLUMNS[-1])


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------
# With folders before 17 March 2025 taken out, stamped with the latest landing time.

LAKE_RETENTION_SQL = """
WITH l AS (SELECT *, coalesce(regexp_full_match(lake_date, '\\d{4}-\\d{2}-\\d{2}')
                              AND try_cast(lake_date AS DATE) < DATE '2025-03-17', false) AS gone,
                  max(landed_at) OVER () AS run_time FROM lake_readings)
SELECT 'zone' AS result, zone, NULL::VARCHAR AS road_id, NULL::VARCHAR AS road_type,
       avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate, NULL::DOUBLE AS avg_speed,
       NULL::BIGINT AS congestion_events, count(*) FILTER (WHERE gone)::BIGINT AS expired, any_value(run_time) AS processing_time
FROM l GROUP BY zone
UNION ALL
SELECT 'road', NULL, road_id, road_type, NULL, NULL, avg(average_speed), NULL, count(*) FILTER (WHERE gone), any_value(run_time)
FROM l GROUP BY road_id, road_type
UNION ALL
SELECT 'congestion', zone, NULL, NULL, NULL, NULL, NULL, count(*), count(*) FILTER (WHERE gone), any_value(run_time)
FROM l WHERE occupancy_rate > 20 GROUP BY zone
"""
