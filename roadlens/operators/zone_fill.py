"""Readings without a usable zone get the zone their sensor was in at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.rows import keep_rows
from roadlens.functions.timefields import TIMED_LAKE_DUCKDB, event_ts, floor_seconds
from roadlens.functions.zones import CANONICAL_ZONE_DUCKDB, canonical_zone

BUCKET_S = 60


def known_zones(lake: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Where a sensor was at each instant at which it sent a reading without a zone.

    ``sensor_id``, ``event_ts``, and ``known``: the time and zone of its last
    reading with a known zone up to then, else of the first one after it.  Of
    several zones at one instant the alphabetically first counts.

    One sensor may send a large share of all readings.  Its instants are therefore
    ordered inside short buckets; only one row per bucket is ordered across them,
    and only buckets with a reading to fill are looked into.  The next known reading
    is the last one in reverse order: a frame that starts at the current row would be
    read to its end for every row.
    """
    rows = keep_rows(lake.select("sensor_id", canonical_zone(F.col("zone")).alias("zone"), event_ts(F.col("event_time")).alias("event_ts")),
                     F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    moments = (rows.groupBy("sensor_id", "event_ts").agg(F.min("zone").alias("zone"), F.bool_or(F.col("zone").isNull()).alias("lacking"))
               .withColumn("bucket", floor_seconds(F.col("event_ts"), bucket_s))
               # True of all; the join asks for it on one side only, and Spark shares the scan of equal sides.
               .filter(F.col("sensor_id").isNotNull() & F.col("bucket").isNotNull())
               .withColumn("point", F.when(F.col("zone").isNotNull(), F.struct(F.col("event_ts").alias("known_at"), "zone"))))
    inside, across = Window.partitionBy("sensor_id", "bucket"), Window.partitionBy("sensor_id")
    start, here = Window.unboundedPreceding, Window.currentRow
    buckets = (moments.groupBy("sensor_id", "bucket")
               .agg(F.min("point").alias("first"), F.max("point").alias("last"), F.bool_or("lacking").alias("needed"))
               .select("sensor_id", "bucket", "needed",
                       F.last("last", True).over(across.orderBy("bucket").rowsBetween(start, -1)).alias("earlier"),
                       F.last("first", True).over(across.orderBy(F.desc("bucket")).rowsBetween(start, -1)).alias("later"))
               .filter("needed"))
    return (moments.join(buckets, ["sensor_id", "bucket"])
            .withColumn("before", F.last("point", True).over(inside.orderBy("event_ts").rowsBetween(start, here)))
            .withColumn("after", F.last("point", True).over(inside.orderBy(F.desc("event_ts")).rowsBetween(start, here)))
            .filter("lacking")
            .select("sensor_id", "event_ts", F.coalesce("before", "earlier", "after", "later").alias("known")))


def fill_zones(lake: DataFrame) -> DataFrame:
    """All readings, ``zone`` filled where it named none and the sensor's zone is known.

    Adds ``sent_zone``, the text as stored, ``known_at`` and ``filled_zone``, and
    ``lacked_zone``, true for rows that have a sensor and a time but no zone.  Only
    rows with a sensor and no zone are parsed and shuffled; the others pass straight
    through.
    """
    unplaced = F.col("sensor_id").isNotNull() & canonical_zone(F.col("zone")).isNull()
    known = known_zones(lake).select(F.col("sensor_id").alias("_sensor"), F.col("event_ts").alias("_at"), "known")
    lacking = lake.filter(unplaced).withColumn("_ts", event_ts(F.col("event_time"))).withColumn("lacked_zone", F.col("_ts").isNotNull())
    lacking = lacking.join(known, (lacking["sensor_id"] == known["_sensor"]) & (lacking["_ts"] == known["_at"]), "left")
    others = lake.filter(~unplaced).withColumns({"lacked_zone": F.lit(False), "known": F.lit(None).cast(known.schema["known"].dataType)})
    kept = [name for name in lake.columns if name != "zone"]
    return lacking.select(*others.columns).unionByName(others).select(
        *kept, F.coalesce("known.zone", "zone").alias("zone"), F.col("zone").alias("sent_zone"), "known.known_at",
        F.col("known.zone").alias("filled_zone"), "lacked_zone")


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

MISSING_ZONE_FILL_SQL = "WITH " + TIMED_LAKE_DUCKDB + f"""
, z AS (SELECT *, {CANONICAL_ZONE_DUCKDB} AS canon
        FROM tl WHERE sensor_id IS NOT NULL AND event_us IS NOT NULL),
k AS (SELECT sensor_id AS s, event_ts AS t, min(canon) AS filled_zone FROM z WHERE canon IS NOT NULL GROUP BY ALL),
m AS (SELECT *, row_number() OVER () AS n FROM z WHERE canon IS NULL),
a AS (SELECT n, coalesce(max(t) FILTER (WHERE t <= event_ts), min(t)) AS known_at FROM m LEFT JOIN k ON s = sensor_id GROUP BY n)
SELECT lake_date, lake_zone, file_name, sensor_id, event_time, zone, known_at, filled_zone
FROM m JOIN a USING (n) LEFT JOIN k ON s = sensor_id AND t = known_at
"""
