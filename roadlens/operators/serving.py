"""The dashboard's view of the published JSON snapshots: records, headline
figures, chart data and the congestion alert feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.payload import double_field, is_object, parsed, string_field
from roadlens.functions.timefields import duckdb_event_us, duckdb_ts, event_ts
from roadlens.functions.rows import keep_rows
from roadlens.operators.history import LATEST_HISTORY_BLOCK_SQL
from roadlens.schema import METRIC_COLUMNS

SNAPSHOTS = ["zone_stats", "road_stats", "congestion_stats"]


def _long_field(doc, name: str):
    kinds = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
    return F.when(F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant")).isin(kinds),
                  F.try_variant_get(doc, f"$.{name}", "bigint"))


def _mean_field(doc, name: str):
    """A mean as written in a snapshot: a number, or the text NaN, which JSON has no number for."""
    return F.when(string_field(doc, name) == "NaN", F.lit(float("nan"))).otherwise(double_field(doc, name))


def snapshot_scan(lines: DataFrame) -> DataFrame:
    """Records of the snapshot part files; other files and unparseable lines
    are skipped, absent fields are null."""
    part_files = lines.filter(F.col("file_name").startswith("part-") & F.col("file_name").endswith(".json"))
    doc = F.col("_doc")
    docs = part_files.select("snapshot", parsed(F.col("line")).alias("_doc"))
    return (keep_rows(docs, is_object(doc))
            .select("snapshot",
                    string_field(doc, "zone").alias("zone"),
                    string_field(doc, "road_id").alias("road_id"),
                    string_field(doc, "road_type").alias("road_type"),
                    _mean_field(doc, "avg_vehicle_count").alias("avg_vehicle_count"),
                    _mean_field(doc, "avg_occupancy_rate").alias("avg_occupancy_rate"),
                    _mean_field(doc, "avg_speed").alias("avg_speed"),
                    _long_field(doc, "congestion_events").alias("congestion_events"),
                    event_ts(string_field(doc, "processing_time")).alias("processing_time")))


def dashboard_kpis(records: DataFrame) -> DataFrame:
    """Traffic intensity index, global average speed with its label, and
    active zones, from snapshot records.

    The index is a sum of zone means and the speed a mean of road means, as
    the dashboard has always shown them; empty snapshots give zeros.
    """
    zone = F.col("snapshot") == "zone_stats"
    road = F.col("snapshot") == "road_stats"
    kpis = records.agg(
        F.sum(F.when(zone, F.col("avg_vehicle_count"))).alias("_vc"),
        F.avg(F.when(road, F.col("avg_speed"))).alias("_speed"),
        F.count_if(zone).cast("long").alias("active_zones"))
    speed = F.coalesce(F.col("_speed"), F.lit(0.0))
    return kpis.select(
        F.coalesce(F.col("_vc").try_cast("long"), F.when(F.col("_vc").isNull(), F.lit(0)))
         .cast("long").alias("traffic_intensity_index"),
        speed.alias("global_avg_speed"),
        F.format_string("%.2f km/h", speed).alias("speed_label"),
        "active_zones")


def zone_chart_data(records: DataFrame) -> DataFrame:
    """Zone means behind the volume and occupancy charts."""
    return (records.filter(F.col("snapshot") == "zone_stats")
            .select("zone", "avg_vehicle_count", "avg_occupancy_rate"))


def alert_feed(records: DataFrame) -> DataFrame:
    """One alert message per congestion record; no rows means all clear."""
    cong = records.filter(F.col("snapshot") == "congestion_stats")
    message = F.concat(
        F.lit("High Congestion detected in **"), F.coalesce(F.col("zone"), F.lit("nan")),
        F.lit("**! ("), F.coalesce(F.col("congestion_events").cast("string"), F.lit("nan")),
        F.lit(" high occupancy events logged)"))
    return cong.select("zone", "congestion_events", message.alias("message"))




def dashboard_reconciliation(records: DataFrame, newest: DataFrame) -> DataFrame:
    """Figures that only one dashboard shows: snapshot records against the history's newest run.

    Both sides are grouped together by all their figures, so nulls and NaN equal
    themselves and repeated rows count once; what one side alone holds remains.
    """
    named = F.create_map(*[F.lit(text) for pair in zip(SNAPSHOTS, ("zone", "road", "congestion")) for text in pair])
    figures = [name for name in METRIC_COLUMNS if name != "processing_time"]
    shown = records.withColumn("result", F.try_element_at(named, F.col("snapshot"))).filter("result IS NOT NULL")
    both = (shown.select(F.lit("snapshot").alias("found_in"), *figures)
            .unionByName(newest.select(F.lit("history").alias("found_in"), *figures)))
    return (both.groupBy(*figures).agg(F.min("found_in").alias("found_in"), F.max("found_in").alias("_other"))
            .filter(F.col("found_in") == F.col("_other")).select("found_in", *figures))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

_SNAPSHOT_RECORDS = """
WITH f AS (SELECT snapshot, line FROM snapshot_lines
           WHERE starts_with(file_name, 'part-') AND ends_with(file_name, '.json')),
o AS (SELECT snapshot, line AS payload FROM f
      WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)),
rec AS (
  SELECT snapshot,
    CASE WHEN json_type(payload, '$.zone') = 'VARCHAR' THEN payload->>'$.zone' END AS zone,
    CASE WHEN json_type(payload, '$.road_id') = 'VARCHAR' THEN payload->>'$.road_id' END AS road_id,
    CASE WHEN json_type(payload, '$.road_type') = 'VARCHAR' THEN payload->>'$.road_type' END AS road_type,
    CASE WHEN json_type(payload, '$.avg_vehicle_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (payload->>'$.avg_vehicle_count')::DOUBLE END AS avg_vehicle_count,
    CASE WHEN json_type(payload, '$.avg_occupancy_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (payload->>'$.avg_occupancy_rate')::DOUBLE END AS avg_occupancy_rate,
    CASE WHEN json_type(payload, '$.avg_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (payload->>'$.avg_speed')::DOUBLE END AS avg_speed,
    CASE WHEN json_type(payload, '$.congestion_events') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(payload->>'$.congestion_events' AS BIGINT) END AS congestion_events,
    CASE WHEN json_type(payload, '$.processing_time') = 'VARCHAR'
         THEN payload->>'$.processing_time' END AS pt
  FROM o),
recs AS (SELECT * EXCLUDE (pt), __PT__ AS processing_time FROM rec)
"""


def _records_sql() -> str:
    return _SNAPSHOT_RECORDS.replace("__PT__", duckdb_ts(duckdb_event_us("pt")))


SNAPSHOT_SCAN_SQL = _records_sql() + "SELECT * FROM recs"

DASHBOARD_KPIS_SQL = _records_sql() + """
, k AS (SELECT sum(avg_vehicle_count) FILTER (WHERE snapshot = 'zone_stats') AS vc,
               coalesce(avg(avg_speed) FILTER (WHERE snapshot = 'road_stats'), 0.0) AS speed,
               count(*) FILTER (WHERE snapshot = 'zone_stats')::BIGINT AS active_zones FROM recs)
SELECT coalesce(trunc(vc), 0)::BIGINT AS traffic_intensity_index, speed AS global_avg_speed,
       printf('%.2f km/h', speed) AS speed_label, active_zones FROM k
"""

ZONE_CHART_DATA_SQL = _records_sql() + """
SELECT zone, avg_vehicle_count, avg_occupancy_rate FROM recs WHERE snapshot = 'zone_stats'
"""

ALERT_FEED_SQL = _records_sql() + """
SELECT zone, congestion_events,
       'High Congestion detected in **' || coalesce(zone, 'nan') || '**! ('
       || coalesce(congestion_events::VARCHAR, 'nan') || ' high occupancy events logged)' AS message
FROM recs WHERE snapshot = 'congestion_stats'
"""

DASHBOARD_RECONCILIATION_SQL = _records_sql() + f"""
, s AS (SELECT CASE snapshot WHEN 'zone_stats' THEN 'zone' WHEN 'road_stats' THEN 'road' WHEN 'congestion_stats' THEN 'congestion' END AS result,
               * EXCLUDE (snapshot, processing_time) FROM recs),
snap AS (SELECT * FROM s WHERE result IS NOT NULL),
newest AS (SELECT * EXCLUDE (processing_time) FROM ({LATEST_HISTORY_BLOCK_SQL}))
SELECT 'snapshot' AS found_in, * FROM (SELECT * FROM snap EXCEPT SELECT * FROM newest)
UNION ALL
SELECT 'history', * FROM (SELECT * FROM newest EXCEPT SELECT * FROM snap)
"""
