"""The whole chain as one job: land messages, refresh the metrics, publish them.

A run is one commit.  Landing before it is repeatable: messages that have landed
are known by offset.  The commit holds the run's sums, computed from the files the
run landed and those of earlier runs.  Publishing after it is repeatable too,
from the committed sums.  A run that dies anywhere is finished by running it again,
and a finished run changes nothing when repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from roadlens.operators.history import output_check
from roadlens.operators.messages import LIVE_READINGS_SQL
from roadlens.plans.incremental import committed_metrics, incremental_refresh
from roadlens.plans.landing import land_batch
from roadlens.plans.refresh import CheckFailed, PublishTargets, publish
from roadlens.plans.store import utc
from roadlens.schema import CONGESTION_THRESHOLD, METRIC_ROW_SCHEMA
from roadlens.sources.lake import landed_files


def ingest_and_refresh(messages: DataFrame, root: str, run_time: dt.datetime, targets: PublishTargets,
                       threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Land the messages under ``root``, refresh all metrics and publish them; returns the metric rows.

    ``root`` holds the ``lake``, the ``rejects`` with their reasons and the ``state``
    of the refresh.  Each run opens only the files that no earlier run has folded.
    Without a routable message there are no rows, and nothing is published.
    """
    spark, root = messages.sparkSession, root.rstrip("/")
    rows = committed_metrics(spark, f"{root}/state", run_time)
    if rows is None:
        land_batch(messages, f"{root}/lake", f"{root}/rejects")
        if landed_files(spark, f"{root}/lake").isEmpty():
            return spark.createDataFrame([], METRIC_ROW_SCHEMA)
        rows = incremental_refresh(f"{root}/lake", f"{root}/state", run_time, threshold=threshold, whole_lake=True, spark=spark)
    publish(rows, targets)
    if targets.history is not None and not output_check(targets.history.zone_history(), utc(run_time)).first()["passed"]:
        raise CheckFailed(f"run {run_time} did not reach the zone history")
    return rows


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------
# The run is stamped with the newest message's time.

INGEST_AND_REFRESH_SQL = LIVE_READINGS_SQL + """
, t AS (SELECT max("timestamp") AS run_time FROM sensor_messages)
SELECT 'zone' AS result, zone, NULL::VARCHAR AS road_id, NULL::VARCHAR AS road_type,
       avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate,
       NULL::DOUBLE AS avg_speed, NULL::BIGINT AS congestion_events, any_value(t.run_time) AS processing_time
FROM rd, t GROUP BY zone
UNION ALL
SELECT 'road', NULL, road_id, road_type, NULL, NULL, avg(average_speed), NULL, any_value(t.run_time)
FROM rd, t GROUP BY road_id, road_type
UNION ALL
SELECT 'congestion', zone, NULL, NULL, NULL, NULL, NULL, count(*)::BIGINT, any_value(t.run_time)
FROM rd, t WHERE occupancy_rate > 20 GROUP BY zone
"""
