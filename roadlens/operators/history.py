"""Panels and audits over the append-only metric history.

History tables hold one block of rows per refresh run, stamped with the run's
processing_time.  Values are running all-time figures, so sums over several
runs count a reading once per run; the panels keep that meaning on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.timefields import utc_date
from roadlens.schema import METRIC_COLUMNS


def _in_range(df: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return df.filter(F.col("processing_time").between(F.lit(start).cast("timestamp"),
                                                      F.lit(end).cast("timestamp")))


def zone_traffic_latest_first(zones: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Zone history rows in [start, end], newest run first."""
    return (_in_range(zones, start, end)
            .select(F.col("processing_time").alias("time"), "zone", "avg_vehicle_count")
            .orderBy(F.desc("time"), F.asc_nulls_first("zone")))


def zone_timeline(zones: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Zone history rows in [start, end], oldest run first."""
    return (_in_range(zones, start, end)
            .select(F.col("processing_time").alias("time"), "avg_vehicle_count", "zone")
            .orderBy(F.asc("time"), F.asc_nulls_first("zone")))


def speed_in_range(roads: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Mean of stored road speeds over all runs in [start, end]."""
    return _in_range(roads, start, end).agg(F.avg("avg_speed").alias("avg_speed"))


def congestion_in_range(congestion: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Sum of stored congestion counts per zone over all runs in [start, end]."""
    return (_in_range(congestion, start, end).groupBy("zone")
            .agg(F.sum("congestion_events").cast("long").alias("congestion_events")))


def congestion_growth(congestion: DataFrame) -> DataFrame:
    """Per-run increase of each zone's running congestion count.

    The window holds one zone's history rows: one per run, so its size grows
    with the number of runs, not with readings.
    """
    order = Window.partitionBy("zone").orderBy("processing_time")
    return congestion.select(
        "zone", "processing_time", "congestion_events",
        (F.col("congestion_events") - F.lag("congestion_events").over(order)).alias("increase"))


def as_metric_rows(result: str, df: DataFrame) -> DataFrame:
    """A history table in the shared metric-row shape."""
    cols = []
    for name in METRIC_COLUMNS:
        if name == "result":
            cols.append(F.lit(result).alias("result"))
        elif name in df.columns:
            cols.append(F.col(name))
        else:
            kind = {"avg_vehicle_count": "double", "avg_occupancy_rate": "double",
                    "avg_speed": "double", "congestion_events": "bigint"}.get(name, "string")
            cols.append(F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def latest_block(df: DataFrame) -> DataFrame:
    """Rows stamped with the table's largest processing_time.

    The newest stamp is a one-row aggregate joined back by broadcast.
    """
    newest = df.agg(F.max("processing_time").alias("_newest"))
    return (df.join(F.broadcast(newest), F.col("processing_time") == F.col("_newest"))
            .drop("_newest"))


def latest_history_block(zones: DataFrame, roads: DataFrame, congestion: DataFrame) -> DataFrame:
    """The newest run's rows of each history table, in one shape."""
    return (as_metric_rows("zone", latest_block(zones))
            .unionByName(as_metric_rows("road", latest_block(roads)))
            .unionByName(as_metric_rows("congestion", latest_block(congestion))))


def history_run_audit(zones: DataFrame, roads: DataFrame, congestion: DataFrame) -> DataFrame:
    """Every run block of each history table with its size and repeated keys."""
    def audit(result: str, df: DataFrame, keys: list[str]) -> DataFrame:
        # Distinct keys counted with nulls as a value: group on the keys first.
        per_key = df.groupBy("processing_time", *keys).agg(F.count(F.lit(1)).alias("n"))
        return (per_key.groupBy("processing_time")
                .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"))
                .select(F.lit(result).alias("result"), "processing_time", "rows", "distinct_keys",
                        (F.col("rows") - F.col("distinct_keys")).alias("repeated")))
    return (audit("zone", zones, ["zone"])
            .unionByName(audit("road", roads, ["road_id", "road_type"]))
            .unionByName(audit("congestion", congestion, ["zone"])))


def history_daily_rollup(zones: DataFrame) -> DataFrame:
    """Zone history summarised per zone and UTC day of processing_time."""
    day = utc_date(F.col("processing_time"))
    return (zones.groupBy("zone", day.alias("day"))
            .agg(F.count_distinct("processing_time").alias("runs"),
                 F.count(F.lit(1)).alias("rows"),
                 F.avg("avg_vehicle_count").alias("mean_vehicle_count"),
                 # Spark orders NaN above every number, so min skips it; a NaN
                 # taking part must still make the minimum NaN.
                 F.when(F.count_if(F.isnan("avg_vehicle_count")) > 0, F.lit(float("nan")))
                  .otherwise(F.min("avg_vehicle_count")).alias("min_vehicle_count"),
                 F.max("avg_vehicle_count").alias("max_vehicle_count"),
                 # Rows sharing the latest stamp: the largest value is taken.
                 F.max_by("avg_vehicle_count", F.struct("processing_time", "avg_vehicle_count"))
                  .alias("last_vehicle_count"),
                 F.avg("avg_occupancy_rate").alias("mean_occupancy_rate")))


def output_check(zones: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Did the run reach the zone history, and how large is the history."""
    stamp = F.lit(run_time).cast("timestamp")
    return (zones.agg(F.count_if(F.col("processing_time") == stamp).cast("long").alias("run_rows"),
                      F.count(F.lit(1)).alias("total_rows"))
            .select(stamp.alias("run_time"), "run_rows", "total_rows",
                    (F.col("run_rows") > 0).alias("passed")))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------
# The panels' range is every run in the table: first to last processing_time.

ZONE_TRAFFIC_LATEST_FIRST_SQL = """
SELECT processing_time AS time, zone, avg_vehicle_count FROM zone_history
WHERE processing_time BETWEEN (SELECT min(processing_time) FROM zone_history)
                          AND (SELECT max(processing_time) FROM zone_history)
ORDER BY time DESC
"""

ZONE_TIMELINE_SQL = """
SELECT processing_time AS time, avg_vehicle_count, zone FROM zone_history
WHERE processing_time BETWEEN (SELECT min(processing_time) FROM zone_history)
                          AND (SELECT max(processing_time) FROM zone_history)
ORDER BY time
"""

SPEED_IN_RANGE_SQL = """
SELECT avg(avg_speed) AS avg_speed FROM road_history
WHERE processing_time BETWEEN (SELECT min(processing_time) FROM road_history)
                          AND (SELECT max(processing_time) FROM road_history)
"""

CONGESTION_IN_RANGE_SQL = """
SELECT zone, sum(congestion_events)::BIGINT AS congestion_events FROM congestion_history
WHERE processing_time BETWEEN (SELECT min(processing_time) FROM congestion_history)
                          AND (SELECT max(processing_time) FROM congestion_history)
GROUP BY zone
"""

CONGESTION_GROWTH_SQL = """
SELECT zone, processing_time, congestion_events,
       congestion_events - lag(congestion_events) OVER (PARTITION BY zone ORDER BY processing_time) AS increase
FROM congestion_history
"""

LATEST_HISTORY_BLOCK_SQL = """
SELECT 'zone' AS result, zone, NULL::VARCHAR AS road_id, NULL::VARCHAR AS road_type, avg_vehicle_count,
       avg_occupancy_rate, NULL::DOUBLE AS avg_speed, NULL::BIGINT AS congestion_events, processing_time
FROM zone_history WHERE processing_time = (SELECT max(processing_time) FROM zone_history)
UNION ALL
SELECT 'road', NULL, road_id, road_type, NULL, NULL, avg_speed, NULL, processing_time
FROM road_history WHERE processing_time = (SELECT max(processing_time) FROM road_history)
UNION ALL
SELECT 'congestion', zone, NULL, NULL, NULL, NULL, NULL, congestion_events, processing_time
FROM congestion_history WHERE processing_time = (SELECT max(processing_time) FROM congestion_history)
"""

HISTORY_RUN_AUDIT_SQL = """
WITH z AS (SELECT processing_time, count(*) AS n FROM zone_history GROUP BY processing_time, zone),
r AS (SELECT processing_time, count(*) AS n FROM road_history GROUP BY processing_time, road_id, road_type),
c AS (SELECT processing_time, count(*) AS n FROM congestion_history GROUP BY processing_time, zone)
SELECT 'zone' AS result, processing_time, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_keys,
       (sum(n) - count(*))::BIGINT AS repeated FROM z GROUP BY processing_time
UNION ALL
SELECT 'road', processing_time, sum(n)::BIGINT, count(*)::BIGINT, (sum(n) - count(*))::BIGINT
FROM r GROUP BY processing_time
UNION ALL
SELECT 'congestion', processing_time, sum(n)::BIGINT, count(*)::BIGINT, (sum(n) - count(*))::BIGINT
FROM c GROUP BY processing_time
"""

HISTORY_DAILY_ROLLUP_SQL = """
SELECT zone, CAST(timezone('UTC', processing_time) AS DATE) AS day,
       count(DISTINCT processing_time)::BIGINT AS runs, count(*)::BIGINT AS rows,
       avg(avg_vehicle_count) AS mean_vehicle_count,
       CASE WHEN count(*) FILTER (WHERE isnan(avg_vehicle_count)) > 0 THEN 'NaN'::DOUBLE
            ELSE min(avg_vehicle_count) END AS min_vehicle_count,
       max(avg_vehicle_count) AS max_vehicle_count,
       arg_max(avg_vehicle_count, (processing_time, avg_vehicle_count)) AS last_vehicle_count,
       avg(avg_occupancy_rate) AS mean_occupancy_rate
FROM zone_history GROUP BY ALL
"""

OUTPUT_CHECK_SQL = """
WITH t AS (SELECT max(processing_time) AS run_time FROM zone_history)
SELECT t.run_time, count(*) FILTER (WHERE h.processing_time = t.run_time)::BIGINT AS run_rows,
       count(h.processing_time)::BIGINT AS total_rows,
       count(*) FILTER (WHERE h.processing_time = t.run_time) > 0 AS passed
FROM t LEFT JOIN zone_history h ON true GROUP BY t.run_time
"""
