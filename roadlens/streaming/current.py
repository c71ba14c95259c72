"""Metrics up to the newest message: the last batch result plus what still waits in the topic.

The sums of the batch part are stored once.  The stream then adds the sums of the
messages that the batch part lacks, one small part per trigger; readers merge both,
so the figures are as new as the last trigger and no reading is scanned twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.payload import DECODED_FIELDS_DUCKDB, ROUTED_MESSAGES_DUCKDB, parsed, reading_columns
from roadlens.operators.metrics import group_sums, metrics_from_sums
from roadlens.plans.repair import unlanded_messages
from roadlens.plans.store import read_or_empty
from roadlens.schema import CONGESTION_THRESHOLD, READING_FIELDS
from roadlens.sources.tables import path_exists

TRIGGER_LOG = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("part", T.StringType())])
_GROUP = ["result", "zone", "road_id", "road_type"]


def start_current_metrics(messages: DataFrame, lake: DataFrame, batch_time: dt.datetime, root: str, trigger: str | None = "10 seconds",
                          threshold: float = CONGESTION_THRESHOLD) -> StreamingQuery:
    """Keep the sums below ``root`` current from the topic stream.

    The batch part is every row of ``lake`` landed by ``batch_time``; a message
    counts only if its reading is not in there, and resent messages count again.
    After a restart the stored batch part is used again.  A trigger counts once its
    row is in the log, which is written last; one that is replayed after that adds
    nothing, and what a broken one left behind is never read.
    """
    batch = lake.filter(F.col("landed_at") <= F.lit(batch_time))
    if not path_exists(lake.sparkSession, f"{root}/batch/_SUCCESS"):
        group_sums(batch, threshold).write.mode("append").parquet(f"{root}/batch")

    def add(arrived: DataFrame, epoch: int) -> None:
        spark = arrived.sparkSession
        if not read_or_empty(spark, f"{root}/triggers", TRIGGER_LOG).filter(F.col("epoch") == epoch).isEmpty():
            return
        waiting = unlanded_messages(arrived, batch).select(parsed(F.col("payload")).alias("_doc"))
        part = uuid.uuid4().hex
        group_sums(waiting.select(*reading_columns(F.col("_doc"))), threshold).write.parquet(f"{root}/live/part={part}")
        spark.createDataFrame([(epoch, part)], TRIGGER_LOG).coalesce(1).write.mode("append").parquet(f"{root}/triggers")

    writer = messages.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_current_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Zone, road and congestion rows over both parts, with the group's ``live_readings`` from the topic."""
    batch = spark.read.parquet(f"{root}/batch")
    parts = read_or_empty(spark, f"{root}/live", T.StructType([*batch.schema.fields, T.StructField("part", T.StringType())]))
    live = parts.join(read_or_empty(spark, f"{root}/triggers", TRIGGER_LOG), "part", "left_semi").drop("part")
    counts = (live.groupingSets([["zone"], ["road_id", "road_type"]], "zone", "road_id", "road_type")
              .agg(F.grouping_id().alias("_set"), F.sum("rows").alias("_rows"), F.sum("congested").alias("_congested"))
              .withColumn("_of", F.explode(F.when(F.col("_set") == 4, F.array(F.struct(F.lit("road").alias("result"), F.col("_rows").alias("n"))))
                                           .otherwise(F.array(F.struct(F.lit("zone").alias("result"), F.col("_rows").alias("n")),
                                                              F.struct(F.lit("congestion").alias("result"), F.col("_congested").alias("n"))))))
              .select("_of.result", "zone", "road_id", "road_type", "_of.n")
              .toDF(*[f"_{name}" for name in _GROUP], "live_readings"))
    merged = metrics_from_sums(batch.unionByName(live), None).drop("processing_time")
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in _GROUP]
    return merged.join(counts, same, "left").select(*merged.columns, F.coalesce("live_readings", F.lit(0)).cast("long").alias("live_readings"))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

_FIELDS = ", ".join(READING_FIELDS)

# The batch part ends at 2025-03-24 00:00 UTC.
CURRENT_METRICS_SQL = "WITH " + ROUTED_MESSAGES_DUCKDB + f""",
sent AS (SELECT {DECODED_FIELDS_DUCKDB} FROM routed WHERE reason IS NULL),
batch AS (SELECT {_FIELDS} FROM lake_readings WHERE landed_at <= TIMESTAMPTZ '2025-03-24 00:00:00+00'),
every AS (SELECT {_FIELDS}, 0 AS live FROM batch
      UNION ALL
      SELECT {_FIELDS}, 1 FROM sent WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE """ + " AND ".join(
    f"b.{name} IS NOT DISTINCT FROM sent.{name}" for name in READING_FIELDS) + """))
SELECT 'zone' AS result, zone, NULL::VARCHAR AS road_id, NULL::VARCHAR AS road_type, avg(vehicle_count) AS avg_vehicle_count,
       avg(occupancy_rate) AS avg_occupancy_rate, NULL::DOUBLE AS avg_speed, NULL::BIGINT AS congestion_events, sum(live)::BIGINT AS live_readings
FROM every GROUP BY zone
UNION ALL
SELECT 'road', NULL, road_id, road_type, NULL, NULL, avg(average_speed), NULL, sum(live)::BIGINT FROM every GROUP BY road_id, road_type
UNION ALL
SELECT 'congestion', zone, NULL, NULL, NULL, NULL, NULL, count(*)::BIGINT, sum(live)::BIGINT FROM every WHERE occupancy_rate > 20 GROUP BY zone
"""
