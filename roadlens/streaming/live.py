"""Live metric tables kept current from the topic stream.

Each is a streaming aggregation in complete mode whose result table is
replaced every trigger through ``foreachBatch``.  Their state is bounded by
the number of groups (zones, roads, or zones times event windows), not by the
number of readings; no watermark is set, because late readings must still
count in their own window.  The state partitioning is fixed at a query's first
start, so set ``spark.sql.shuffle.partitions`` before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.measures import congested, count_true
from roadlens.functions.payload import reading_columns
from roadlens.operators.messages import landed_side, routed_frame
from roadlens.schema import CONGESTION_THRESHOLD


def live_readings(messages: DataFrame) -> DataFrame:
    """Routable messages decoded into readings with their event_ts."""
    routed = routed_frame(messages)
    readings = routed.select(*reading_columns(F.col("_doc")), "event_ts", "reason")
    return landed_side(readings).drop("reason")


def zone_stats_view(messages: DataFrame) -> DataFrame:
    return (live_readings(messages).groupBy("zone")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("vehicle_count").alias("avg_vehicle_count"),
                 F.avg("occupancy_rate").alias("avg_occupancy_rate")))


def road_speed_view(messages: DataFrame) -> DataFrame:
    return (live_readings(messages).groupBy("road_id", "road_type")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("average_speed").alias("avg_speed")))


def windowed_zone_stats_view(messages: DataFrame, window: str = "1 hour",
                             watermark: str | None = None) -> DataFrame:
    """Zone metrics per event-time window.  Without a watermark every window
    stays open, so readings days late still count; with one, state for
    windows older than the watermark is dropped and late readings for them
    are discarded (use :func:`start_append_table`)."""
    readings = live_readings(messages)
    if watermark:
        readings = readings.withWatermark("event_ts", watermark)
    return (readings.groupBy("zone", F.window("event_ts", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("vehicle_count").alias("avg_vehicle_count"),
                 F.avg("occupancy_rate").alias("avg_occupancy_rate"))
            .select("zone", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "avg_vehicle_count", "avg_occupancy_rate"))


def congestion_counts_view(messages: DataFrame, window: str = "5 minutes",
                           threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    return (live_readings(messages).filter(congested(F.col("occupancy_rate"), threshold))
            .groupBy("zone", F.window("event_ts", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("congestion_events"))
            .select("zone", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "congestion_events"))


def congestion_share_view(messages: DataFrame, window: str = "5 minutes",
                          threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Measured and congested readings per zone and window, the state behind the alerts."""
    readings = live_readings(messages).filter(F.col("occupancy_rate").isNotNull())
    return (readings.groupBy("zone", F.window("event_ts", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("measured"), count_true(congested(F.col("occupancy_rate"), threshold)).alias("congested")))


def congestion_alerts(shares: DataFrame, limit: float = 0.5) -> DataFrame:
    """One alert per unbroken run of windows in which more than ``limit`` of a zone's readings were congested.

    Every window that starts where the zone's last congested one ended belongs to
    its run.  A late reading changes its own window only; runs are found anew from
    all windows, so it may extend, join, split or remove them in any order.
    """
    order = Window.partitionBy("zone").orderBy("w.start")
    jams = shares.filter(F.col("congested") > F.col("measured") * limit)
    begins = F.coalesce(F.col("w.start") != F.lag("w.end").over(order), F.lit(True)).cast("int")
    runs = jams.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order))
    return (runs.groupBy("zone", "_run")
            .agg(F.min("w.start").alias("raised_at"), F.max("w.end").alias("cleared_at"), F.sum("congested").alias("congestion_events"))
            .drop("_run"))


def landing_counts_view(messages: DataFrame) -> DataFrame:
    """Messages per lake folder; rejected messages count in the row whose
    date and zone are null."""
    return (routed_frame(messages).groupBy("date", "zone")
            .agg(F.count(F.lit(1)).alias("messages")))


def with_rejects_row(counts: DataFrame) -> DataFrame:
    """Landing counts with the row of rejected messages even when there are none."""
    none = counts.sparkSession.createDataFrame([(None, None, 0)], counts.schema)
    return counts.unionAll(none).groupBy("date", "zone").agg(F.sum("messages").alias("messages"))


def start_append_table(view: DataFrame, result_path: str, checkpoint: str,
                       trigger: str | None = "10 seconds") -> StreamingQuery:
    """Append each window of a watermarked view once it is final, through the
    exactly-once Parquet file sink."""
    writer = (view.writeStream.outputMode("append").format("parquet")
              .option("path", result_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def start_table(view: DataFrame, result_path: str, checkpoint: str,
                trigger: str | None = "10 seconds",
                finish: Callable[[DataFrame], DataFrame] = lambda table: table) -> StreamingQuery:
    """Keep ``view`` materialised at result_path, replaced every trigger.

    ``finish`` turns the view's whole table into the one that is written."""
    def replace(batch: DataFrame, _epoch: int) -> None:
        finish(batch).write.mode("overwrite").parquet(result_path)

    writer = (view.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def start_alerts(messages: DataFrame, result_path: str, checkpoint: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Keep the table of congestion alerts current.

    The stream's state is one row per zone and window, so finding the runs anew
    costs the same however many readings the windows hold."""
    return start_table(congestion_share_view(messages), result_path, checkpoint, trigger, congestion_alerts)
