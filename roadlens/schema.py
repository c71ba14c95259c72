"""Schemas and fixed vocabularies of the road-sensor data model."""

from pyspark.sql import types as T

# The eight fields of one sensor reading, in wire order.
READING_FIELDS = [
    "sensor_id", "road_id", "road_type", "zone",
    "vehicle_count", "average_speed", "occupancy_rate", "event_time",
]
STRING_FIELDS = ["sensor_id", "road_id", "road_type", "zone", "event_time"]
MEASURES = ["vehicle_count", "average_speed", "occupancy_rate"]

READING_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("road_id", T.StringType()),
    T.StructField("road_type", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("vehicle_count", T.IntegerType()),
    T.StructField("average_speed", T.DoubleType()),
    T.StructField("occupancy_rate", T.DoubleType()),
    T.StructField("event_time", T.StringType()),
])

# Folder and file columns the lake adds to each landed reading.
LAKE_FIELDS = ["lake_date", "lake_zone", "file_name", "landed_at"]
LAKE_COLUMNS = LAKE_FIELDS + READING_FIELDS

LAKE_SCHEMA = T.StructType([
    T.StructField("lake_date", T.StringType()),
    T.StructField("lake_zone", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
] + READING_SCHEMA.fields)

# Topic records as a topic source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ZONE_HISTORY_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("avg_vehicle_count", T.DoubleType()),
    T.StructField("avg_occupancy_rate", T.DoubleType()),
    T.StructField("processing_time", T.TimestampType()),
])
ROAD_HISTORY_SCHEMA = T.StructType([
    T.StructField("road_id", T.StringType()),
    T.StructField("road_type", T.StringType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("processing_time", T.TimestampType()),
])
CONGESTION_HISTORY_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("congestion_events", T.LongType()),
    T.StructField("processing_time", T.TimestampType()),
])

SNAPSHOT_LINE_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# One record of any of the three JSON snapshots, as the dashboard reads it.
SNAPSHOT_RECORD_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("road_id", T.StringType()),
    T.StructField("road_type", T.StringType()),
    T.StructField("avg_vehicle_count", T.DoubleType()),
    T.StructField("avg_occupancy_rate", T.DoubleType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("congestion_events", T.LongType()),
    T.StructField("processing_time", T.StringType()),
])

# Shape shared by the refresh result and the three history tables side by side.
METRIC_ROW_SCHEMA = T.StructType([
    T.StructField("result", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("road_id", T.StringType()),
    T.StructField("road_type", T.StringType()),
    T.StructField("avg_vehicle_count", T.DoubleType()),
    T.StructField("avg_occupancy_rate", T.DoubleType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("congestion_events", T.LongType()),
    T.StructField("processing_time", T.TimestampType()),
])
METRIC_COLUMNS = [f.name for f in METRIC_ROW_SCHEMA.fields]

# The four city zones, as sensors name them.
ZONES = ["Downtown", "Suburb", "Industrial", "Residential"]
# The four road types, as sensors name them.
ROAD_TYPES = ["Highway", "Avenue", "Street", "Boulevard"]
# Rush hours in UTC: 07:00-09:59 and 17:00-19:59.
RUSH_HOURS = [7, 8, 9, 17, 18, 19]
# Occupancy, in percent, above which a reading counts as congested.
CONGESTION_THRESHOLD = 20.0
# Physically possible ranges of the measures, bounds inclusive.
MEASURE_BOUNDS = {
    "vehicle_count": (0, 1000),
    "average_speed": (0.0, 250.0),
    "occupancy_rate": (0.0, 100.0),
}
# Topic the sensors publish to.
TOPIC = "traffic-events"
