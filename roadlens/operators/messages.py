"""Topic messages: decoding, routing to lake folders, rejects and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.payload import (
    DECODED_FIELDS_DUCKDB, ROUTED_MESSAGES_DUCKDB, folder_zone, is_object, parsed, payload_text,
    reading_columns, with_routing)
from roadlens.functions.rows import keep_rows
from roadlens.functions.timefields import seconds_between, utc_date
from roadlens.schema import READING_FIELDS, TOPIC


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed readings from the payloads that are one JSON object."""
    doc = parsed(payload_text(F.col("value")))
    docs = messages.select("partition", "offset", doc.alias("_doc"))
    return (keep_rows(docs, is_object(F.col("_doc")))
            .select("partition", "offset", *reading_columns(F.col("_doc"))))


def routed_frame(messages: DataFrame, *keep: str) -> DataFrame:
    """Every message with its routing decision: folder date and zone for the
    routable ones, a reason for the rest."""
    cols = list(dict.fromkeys(["partition", "offset", "value", *keep]))
    df = with_routing(messages.select(*cols))
    return (df.withColumn("date", F.when(F.col("reason").isNull(), F.substring("_event_time", 1, 10)))
              .withColumn("zone", F.when(F.col("reason").isNull(), folder_zone(F.col("_doc")))))


def landed_side(routed: DataFrame) -> DataFrame:
    """The routable rows of a routed frame."""
    return keep_rows(routed, F.col("reason").isNull())


def rejected_side(routed: DataFrame) -> DataFrame:
    """The unroutable rows of a routed frame."""
    return keep_rows(routed, F.col("reason").isNotNull())


def payload_fields(messages: DataFrame) -> DataFrame:
    """Every top-level field that payloads hold, with its JSON types and when each was seen.

    Objects are taken apart into their fields, so a field needs no place in the
    reading schema to be found.  If an object repeats a name, one of its values counts.
    """
    docs = messages.select("timestamp", parsed(payload_text(F.col("value"))).alias("doc"))
    docs = keep_rows(docs, is_object(F.col("doc")))
    fields = docs.lateralJoin(docs.sparkSession.tvf.variant_explode(F.col("doc").outer()))
    kind = F.schema_of_variant("value")
    json_type = (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
                 .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))
    return (fields.groupBy(F.col("key").alias("field"), json_type.alias("json_type"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .withColumn("in_schema", F.col("field").isin(READING_FIELDS)))


def route_messages(messages: DataFrame) -> DataFrame:
    """Routable messages with their lake folder date and zone, instant and payload."""
    routed = routed_frame(messages).select("partition", "offset", "date", "zone", "event_ts", "payload", "reason")
    return landed_side(routed).drop("reason")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be landed, with the reason."""
    return rejected_side(routed_frame(messages).select("partition", "offset", "payload", "reason"))


def landing_counts(messages: DataFrame) -> DataFrame:
    """Routable messages per (date, zone) lake folder."""
    return (route_messages(messages).groupBy("date", "zone")
            .agg(F.count(F.lit(1)).alias("messages")))


def landing_reconciliation(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, landed, rejected and whether they balance.

    Landed and rejected come from one routing expression over one scan, so the
    partition split is exact by construction and the check states it.
    """
    routed = routed_frame(messages)
    return (routed.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("reason").isNull()).cast("long").alias("landed"),
                 F.count_if(F.col("reason").isNotNull()).cast("long").alias("rejected"))
            .withColumn("balanced", (F.col("landed") + F.col("rejected")) == F.col("messages")))


def topic_offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, missing offsets and time range."""
    return (messages.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.count_distinct("offset").alias("_distinct"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .select("partition", "messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing_offsets"),
                    "first_timestamp", "last_timestamp"))


def message_delay(messages: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Delay from event time to topic time of routable messages, per UTC event day."""
    routed = landed_side(routed_frame(messages, "timestamp").select("timestamp", "event_ts", "reason"))
    delay = seconds_between(F.col("timestamp"), F.col("event_ts"))
    return (routed.select(utc_date(F.col("event_ts")).alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.avg("delay").alias("mean_delay_s"),
                 F.max("delay").alias("max_delay_s"),
                 F.count_if(F.col("delay") > F.lit(late_after_s)).cast("long").alias("late_messages")))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as unkeyed topic messages in the sensors' wire format.

    The value is one JSON object with the eight reading fields in wire order;
    null fields are written as JSON null and measures carry at most one
    decimal.  JSON has no number for NaN, so a NaN measure is written as null.
    """
    fields = []
    for name in READING_FIELDS:
        col = F.col(name)
        if name in ("average_speed", "occupancy_rate"):
            col = F.when(~F.isnan(col), F.bround(col, 1))
        fields.append(col.alias(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return readings.select(F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"))


def publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write messages to a topic (needs the Spark Kafka connector on the classpath)."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def publish_records(messages: DataFrame, path: str, topic: str = TOPIC, partitions: int = 8) -> None:
    """Append messages as topic records under a folder that
    :func:`roadlens.sources.topic.record_stream` replays.

    Records are spread over ``partitions`` by a hash of the value, like an
    unkeyed producer; offsets are unique and increase within a write task.
    """
    (messages.select(
        "key", "value", F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
     .write.mode("append").parquet(path))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

_R = "WITH " + ROUTED_MESSAGES_DUCKDB + " "

DECODE_MESSAGES_SQL = _R + f"""
SELECT "partition", "offset", {DECODED_FIELDS_DUCKDB} FROM routed WHERE is_obj
"""

PAYLOAD_FIELDS_SQL = _R + f"""
, f AS (SELECT "timestamp" AS t, e.key AS field, CASE e.type
          WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
          WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
        FROM (SELECT * FROM routed WHERE is_obj) r, json_each(r.payload) e)
SELECT field, json_type, count(*)::BIGINT AS messages, min(t) AS first_seen, max(t) AS last_seen,
       field IN ({", ".join(repr(name) for name in READING_FIELDS)}) AS in_schema
FROM f GROUP BY field, json_type
"""

ROUTE_MESSAGES_SQL = _R + """
SELECT "partition", "offset", date, folder_zone AS zone, event_ts, payload FROM routed WHERE reason IS NULL
"""

REJECTED_MESSAGES_SQL = _R + """
SELECT "partition", "offset", payload, reason FROM routed WHERE reason IS NOT NULL
"""

LANDING_COUNTS_SQL = _R + """
SELECT date, folder_zone AS zone, count(*)::BIGINT AS messages FROM routed WHERE reason IS NULL GROUP BY ALL
"""

LANDING_RECONCILIATION_SQL = _R + """
SELECT "partition", count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS landed,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected,
       count(*) FILTER (WHERE reason IS NULL) + count(*) FILTER (WHERE reason IS NOT NULL) = count(*) AS balanced
FROM routed GROUP BY ALL
"""

TOPIC_OFFSET_AUDIT_SQL = """
SELECT "partition", count(*)::BIGINT AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing_offsets,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM sensor_messages GROUP BY ALL
"""

MESSAGE_DELAY_SQL = _R + """
, d AS (SELECT CAST(make_timestamp(event_us) AS DATE) AS day,
               (epoch_us("timestamp") - event_us) / 1000000.0 AS delay FROM routed WHERE reason IS NULL)
SELECT day, count(*)::BIGINT AS messages, avg(delay) AS mean_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_messages
FROM d GROUP BY ALL
"""

# Landed lake lines of routable messages, as the batch and streaming landings
# write them and read them back.
LANDED_LAKE_SQL = _R + """
SELECT date, folder_zone AS zone, regexp_replace(payload, '[\\r\\n]', ' ', 'g') AS payload
FROM routed WHERE reason IS NULL
"""

# Landing with producer resends removed: one row per distinct routable value.
DEDUP_LANDED_LAKE_SQL = _R + """
SELECT DISTINCT date, folder_zone AS zone, regexp_replace(payload, '[\\r\\n]', ' ', 'g') AS payload
FROM routed WHERE reason IS NULL
"""

LIVE_LANDING_COUNTS_SQL = _R + """
SELECT date, folder_zone AS zone, count(*)::BIGINT AS messages FROM routed GROUP BY ALL
"""

LIVE_READINGS_SQL = _R + f", rd AS (SELECT {DECODED_FIELDS_DUCKDB}, event_us FROM routed WHERE reason IS NULL) "

LIVE_ZONE_STATS_SQL = LIVE_READINGS_SQL + """
SELECT zone, count(*)::BIGINT AS readings, avg(vehicle_count) AS avg_vehicle_count,
       avg(occupancy_rate) AS avg_occupancy_rate FROM rd GROUP BY zone
"""

LIVE_ROAD_SPEED_SQL = LIVE_READINGS_SQL + """
SELECT road_id, road_type, count(*)::BIGINT AS readings, avg(average_speed) AS avg_speed FROM rd GROUP BY ALL
"""

LIVE_WINDOWED_ZONE_STATS_SQL = LIVE_READINGS_SQL + """
SELECT zone, timezone('UTC', make_timestamp((event_us // 3600000000) * 3600000000)) AS window_start,
       timezone('UTC', make_timestamp((event_us // 3600000000 + 1) * 3600000000)) AS window_end,
       count(*)::BIGINT AS readings, avg(vehicle_count) AS avg_vehicle_count,
       avg(occupancy_rate) AS avg_occupancy_rate
FROM rd GROUP BY ALL
"""

LIVE_CONGESTION_COUNTS_SQL = LIVE_READINGS_SQL + """
SELECT zone, timezone('UTC', make_timestamp((event_us // 300000000) * 300000000)) AS window_start,
       timezone('UTC', make_timestamp((event_us // 300000000 + 1) * 300000000)) AS window_end,
       count(*)::BIGINT AS congestion_events
FROM rd WHERE occupancy_rate > 20 GROUP BY ALL
"""

# Gaps between congested windows split them into runs.
LIVE_CONGESTION_ALERTS_SQL = LIVE_READINGS_SQL + """
, w AS (SELECT zone, event_us // 300000000 AS n, count(*) FILTER (WHERE occupancy_rate > 20) AS jammed, count(*) AS measured
        FROM rd WHERE occupancy_rate IS NOT NULL GROUP BY ALL),
jams AS (SELECT *, n - row_number() OVER (PARTITION BY zone ORDER BY n) AS run FROM w WHERE jammed > 0.5 * measured)
SELECT zone, timezone('UTC', make_timestamp(min(n) * 300000000)) AS raised_at,
       timezone('UTC', make_timestamp((max(n) + 1) * 300000000)) AS cleared_at, sum(jammed)::BIGINT AS congestion_events
FROM jams GROUP BY zone, run
"""
