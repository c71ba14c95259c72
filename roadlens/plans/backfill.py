"""Rebuild the metric history as if the refresh had run on a fixed schedule.

For run k at time start + k*every, the refresh would have aggregated every
reading landed by then.  Instead of one full scan per run, each reading is
assigned to the first run that sees it, sums and counts are aggregated per
(group, first run), and running totals over the runs give every run's figures.
A group's running window holds one row per run, so it is bounded by the
schedule, not by the volume of readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.measures import congested, count_true
from pyspark.sql import types as T

from roadlens.operators.history import as_metric_rows
from roadlens.operators.metrics import split_metrics
from roadlens.plans.store import HistoryStore, micros, read_or_empty
from roadlens.schema import CONGESTION_THRESHOLD, METRIC_ROW_SCHEMA
from roadlens.session import checkpoint_root

RUN_LOG_SCHEMA = T.StructType([T.StructField("processing_time", T.TimestampType())])


def _running(partials: DataFrame, keys: list[str], measures: list[str], last_run: int) -> DataFrame:
    """Running totals per key, one row per run ``k`` that saw new readings of the key.

    They hold up to, not including, run ``next_k``.  The rows are kept: every
    table written and every use of the result repeats them per run, which is
    many times their number.  Grouping and windows treat a null key as a key.
    """
    order = Window.partitionBy(*keys).orderBy("k")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return partials.select(
        *keys, "k", F.lead("k", 1, last_run + 1).over(order).alias("next_k"),
        *[F.sum(m).over(upto).alias(m) for m in measures]).checkpoint()


def backfill_rows(lake: DataFrame, start: dt.datetime, end: dt.datetime, every_s: int = 300,
                  threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """The metric rows every scheduled run between start and end would have
    produced, in metric-row shape."""
    start_us, end_us = micros(start), micros(end)
    if end_us < start_us:
        return lake.sparkSession.createDataFrame([], METRIC_ROW_SCHEMA)
    step = every_s * 1_000_000
    last_run = (end_us - start_us) // step
    landed = F.unix_micros("landed_at")
    first_run = F.greatest(F.lit(0), F.ceil((landed - F.lit(start_us)) / F.lit(step))).cast("int")
    # Readings landed after the last run time are seen by no run.
    rows = lake.withColumn("k", first_run).filter(F.col("k") <= F.lit(last_run))
    # Kept, so that the three results below share one scan of the lake.
    checkpoint_root(lake.sparkSession)
    partials = rows.groupBy("zone", "road_id", "road_type", "k").agg(
        F.sum("vehicle_count").cast("double").alias("vc_sum"), F.count("vehicle_count").alias("vc_n"),
        F.sum("occupancy_rate").alias("occ_sum"), F.count("occupancy_rate").alias("occ_n"),
        F.sum("average_speed").alias("speed_sum"), F.count("average_speed").alias("speed_n"),
        count_true(congested(F.col("occupancy_rate"), threshold)).alias("congested")).checkpoint()
    zone_part = partials.groupBy("zone", "k").agg(
        *[F.sum(c).alias(c) for c in ["vc_sum", "vc_n", "occ_sum", "occ_n", "congested"]])
    road_part = partials.groupBy("road_id", "road_type", "k").agg(
        *[F.sum(c).alias(c) for c in ["speed_sum", "speed_n"]])
    zones = _running(zone_part, ["zone"], ["vc_sum", "vc_n", "occ_sum", "occ_n", "congested"], last_run)
    roads = _running(road_part, ["road_id", "road_type"], ["speed_sum", "speed_n"], last_run)

    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    def every_run(totals, *columns):
        """Figures of each run, without a shuffle."""
        figures = totals.select(*columns, "k", "next_k")
        runs = figures.select(*figures.columns[:-2], F.explode(F.sequence("k", F.col("next_k") - 1)).alias("k"))
        return runs.withColumn("processing_time", F.timestamp_micros(F.lit(start_us) + F.col("k").cast("long") * step))

    zone_rows = as_metric_rows("zone", every_run(
        zones, "zone", mean("vc_sum", "vc_n").alias("avg_vehicle_count"), mean("occ_sum", "occ_n").alias("avg_occupancy_rate")))
    road_rows = as_metric_rows("road", every_run(
        roads, "road_id", "road_type", mean("speed_sum", "speed_n").alias("avg_speed")))
    cong_rows = as_metric_rows("congestion", every_run(
        zones.filter(F.col("congested") > 0), "zone", F.col("congested").cast("long").alias("congestion_events")))
    return zone_rows.unionByName(road_rows).unionByName(cong_rows)


def backfill_history(lake: DataFrame, history: HistoryStore, start: dt.datetime, end: dt.datetime,
                     every_s: int = 300, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Append the scheduled runs' rows to the history store.

    A run log records completed run times after all three tables are written.
    A restart continues after the last logged run; tables skip stamps they
    already hold, so a run interrupted between table writes is completed
    without doubling.  Returns the rows of the runs appended now.
    """
    spark = lake.sparkSession
    log_path = f"{history.root}/_backfill_runs"
    done = (read_or_empty(spark, log_path, RUN_LOG_SCHEMA)
            .agg(F.max(F.unix_micros("processing_time")).alias("t")).first()["t"])
    rows = backfill_rows(lake, start, end, every_s, threshold)
    if done is not None:
        rows = rows.filter(F.unix_micros("processing_time") > F.lit(done))
    history.append_metrics(split_metrics(rows))
    # Every run with any row has a zone row.
    rows.filter("result = 'zone'").select("processing_time").distinct().write.mode("append").parquet(log_path)
    return rows


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------
# Runs every 300 s from the first landing (floored to the 300 s grid) to the
# last landing; each run aggregates the rows landed by then.

HISTORY_BACKFILL_SQL = """
WITH b AS (SELECT (epoch_us(min(landed_at)) // 300000000) * 300000000 AS s, epoch_us(max(landed_at)) AS e
           FROM lake_readings),
runs AS (SELECT s + k * 300000000 AS t FROM b, range(0, (e - s) // 300000000 + 1) AS r(k)),
l AS (SELECT *, epoch_us(landed_at) AS lu FROM lake_readings),
z AS (SELECT runs.t, zone, avg(vehicle_count) AS vc, avg(occupancy_rate) AS occ,
             count(*) FILTER (WHERE occupancy_rate > 20) AS cong
      FROM runs JOIN l ON l.lu <= runs.t GROUP BY runs.t, zone),
r AS (SELECT runs.t, road_id, road_type, avg(average_speed) AS sp
      FROM runs JOIN l ON l.lu <= runs.t GROUP BY runs.t, road_id, road_type)
SELECT 'zone' AS result, zone, NULL::VARCHAR AS road_id, NULL::VARCHAR AS road_type, vc AS avg_vehicle_count,
       occ AS avg_occupancy_rate, NULL::DOUBLE AS avg_speed, NULL::BIGINT AS congestion_events,
       timezone('UTC', make_timestamp(t)) AS processing_time FROM z
UNION ALL
SELECT 'road', NULL, road_id, road_type, NULL, NULL, sp, NULL, timezone('UTC', make_timestamp(t)) FROM r
UNION ALL
SELECT 'congestion', zone, NULL, NULL, NULL, NULL, NULL, cong::BIGINT, timezone('UTC', make_timestamp(t))
FROM z WHERE cong > 0
"""
