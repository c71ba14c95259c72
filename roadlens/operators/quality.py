"""Data-quality views of the lake: zone text variants, bad measures,
quarantine, repeats, lateness and conflicting attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.measures import bad_measure, congested, count_true, out_of_range
from roadlens.functions.timefields import TIMED_LAKE_DUCKDB, event_ts, seconds_between
from roadlens.functions.zones import CANONICAL_ZONE_DUCKDB, canonical_zone, normalised_zone
from roadlens.schema import CONGESTION_THRESHOLD, LAKE_COLUMNS, MEASURES, READING_FIELDS
from roadlens.functions.rows import keep_rows


def zone_label_variants(lake: DataFrame) -> DataFrame:
    """Every raw zone text with its canonical zone and reading count."""
    return (lake.groupBy(F.col("zone").alias("raw_zone"))
            .agg(F.count(F.lit(1)).alias("readings"))
            .withColumn("canonical", canonical_zone(F.col("raw_zone")))
            .withColumn("is_canonical", F.coalesce(F.col("raw_zone") == F.col("canonical"), F.lit(False)))
            .select("raw_zone", "canonical", "is_canonical", "readings"))


def canonical_zone_stats(lake: DataFrame, threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Zone metrics after folding case and white-space variants into their zone."""
    return (lake.select(canonical_zone(F.col("zone")).alias("zone"), "vehicle_count", "occupancy_rate")
            .groupBy("zone")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("vehicle_count").alias("avg_vehicle_count"),
                 F.avg("occupancy_rate").alias("avg_occupancy_rate"),
                 count_true(congested(F.col("occupancy_rate"), threshold)).alias("congestion_events")))


def measure_quality(lake: DataFrame) -> DataFrame:
    """Per measure: total, null, NaN, out-of-range and valid counts, in one scan."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for name in MEASURES:
        col = F.col(name)
        aggs += [
            count_true(col.isNull()).alias(f"{name}__nulls"),
            (count_true(F.isnan(col.cast("double"))) if name != "vehicle_count"
             else F.lit(0).cast("long")).alias(f"{name}__nans"),
            count_true(out_of_range(name, col)).alias(f"{name}__oor"),
        ]
    wide = lake.select(*MEASURES).agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("measure"), F.col(f"{name}__nulls").alias("nulls"),
                 F.col(f"{name}__nans").alias("nans"), F.col(f"{name}__oor").alias("out_of_range"))
        for name in MEASURES
    ]
    return (wide.select("total", F.explode(F.array(*rows)).alias("m"))
            .select(F.col("m.measure").alias("measure"), "total",
                    F.col("m.nulls").alias("nulls"), F.col("m.nans").alias("nans"),
                    F.col("m.out_of_range").alias("out_of_range"))
            .withColumn("valid", F.col("total") - F.col("nulls") - F.col("nans") - F.col("out_of_range")))


def with_quarantine_reason(lake: DataFrame) -> DataFrame:
    """Every lake row with the first quarantine reason that applies, or null."""
    all_null = F.lit(True)
    for name in READING_FIELDS:
        all_null = all_null & F.col(name).isNull()
    any_bad = F.lit(False)
    for name in MEASURES:
        any_bad = any_bad | bad_measure(name, F.col(name))
    reason = (F.when(all_null, F.lit("all_null"))
               .when(F.col("_event_ts").isNull(), F.lit("bad_event_time"))
               .when(any_bad, F.lit("bad_measure")))
    # Parsed once per row: inside the branches the parser would run again for each use.
    timed = keep_rows(lake.withColumn("_event_ts", event_ts(F.col("event_time"))), F.lit(True))
    return timed.select(*LAKE_COLUMNS, reason.alias("reason"))


def quarantine_readings(lake: DataFrame) -> DataFrame:
    """The quarantined lake rows, each with one reason."""
    return keep_rows(with_quarantine_reason(lake), F.col("reason").isNotNull())


def clean_readings(lake: DataFrame) -> DataFrame:
    """The lake rows no quarantine reason applies to."""
    return keep_rows(with_quarantine_reason(lake), F.col("reason").isNull()).drop("reason")


def lake_file_stats(lake: DataFrame) -> DataFrame:
    """Per lake folder: files, readings, readings per file and landing span."""
    return (lake.groupBy("lake_date", "lake_zone")
            .agg(F.count_distinct("file_name").alias("files"),
                 F.count(F.lit(1)).alias("readings"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"))
            .withColumn("rows_per_file", F.col("readings") / F.col("files"))
            .select("lake_date", "lake_zone", "files", "readings", "rows_per_file",
                    "first_landed_at", "last_landed_at"))


def arrival_lag(lake: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per lake folder: how late readings landed after their event time."""
    ts = event_ts(F.col("event_time"))
    lag = seconds_between(F.col("landed_at"), ts)
    return (lake.select("lake_date", "lake_zone", lag.alias("lag"))
            .groupBy("lake_date", "lake_zone")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("lag").alias("timed"),
                 F.avg("lag").alias("mean_lag_s"),
                 F.max("lag").alias("max_lag_s"),
                 count_true(F.col("lag") > F.lit(late_after_s)).alias("late")))


def late_readings(lake: DataFrame, limit_s: float = 3600.0) -> DataFrame:
    """Readings that landed more than limit_s seconds after their event."""
    df = lake.select("sensor_id", "zone", "event_time", "landed_at",
                     event_ts(F.col("event_time")).alias("event_ts"))
    df = df.withColumn("lag_s", seconds_between(F.col("landed_at"), F.col("event_ts")))
    return (keep_rows(df, F.col("event_ts").isNotNull() & (F.col("lag_s") > F.lit(limit_s)))
            .select("sensor_id", "zone", "event_time", "event_ts", "landed_at", "lag_s"))


def _not_all_null() -> F.Column:
    cond = F.lit(False)
    for name in READING_FIELDS:
        cond = cond | F.col(name).isNotNull()
    return cond


def reading_copies(lake: DataFrame) -> DataFrame:
    """Distinct readings (eight fields, null equal to null, NaN equal to NaN)
    with their copy count, file count and first landing.

    Spark's grouping treats nulls as one value and normalises NaN, so a plain
    group-by on the eight fields is the equality the lake needs.  All-null
    readings (broken lines) are left out.
    """
    return (lake.filter(_not_all_null())
            .groupBy(*READING_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("file_name").alias("files"),
                 F.min("landed_at").alias("first_landed_at")))


def duplicate_readings(lake: DataFrame) -> DataFrame:
    """Readings that landed more than once."""
    return (reading_copies(lake).filter(F.col("copies") >= 2)
            .select(*READING_FIELDS, "copies", "files"))


def dedup_readings(lake: DataFrame) -> DataFrame:
    """Each distinct reading once, with its first landing and copy count."""
    return reading_copies(lake).select(*READING_FIELDS, "first_landed_at", "copies")


def road_type_conflicts(lake: DataFrame) -> DataFrame:
    """Roads recorded under more than one road type."""
    return (lake.filter(F.col("road_id").isNotNull() & F.col("road_type").isNotNull())
            .groupBy("road_id", "road_type").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("road_id")
            .agg(F.sort_array(F.collect_list("road_type")).alias("road_types"),
                 F.sum("n").cast("long").alias("readings"))
            .filter(F.size("road_types") >= 2))


def sensor_zone_changes(lake: DataFrame) -> DataFrame:
    """Sensors seen in more than one zone after zone text is normalised."""
    return (lake.filter(F.col("sensor_id").isNotNull() & F.col("zone").isNotNull())
            .groupBy("sensor_id", normalised_zone(F.col("zone")).alias("z"))
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("sensor_id")
            .agg(F.sort_array(F.collect_list("z")).alias("zones"),
                 F.sum("n").cast("long").alias("readings"))
            .filter(F.size("zones") >= 2))


def late_landing_impact(runs: DataFrame, lake: DataFrame, delay_s: int = 3600) -> DataFrame:
    """Per refresh run, the readings it counted and the past ones that a run ``delay_s`` later would have added.

    A run at time T misses a reading while T lies between the later of its event
    and ``delay_s`` before its landing, and the landing itself.  Each reading
    therefore adds one at the first of these times and takes it off at the second;
    a run's figures are the sums up to its time.  Sums run inside minutes and over
    the minutes' totals, so no run meets single readings of another minute.
    """
    readings = lake.select(F.unix_micros("landed_at").alias("landed"), F.unix_micros(event_ts(F.col("event_time"))).alias("event"))
    since = F.greatest("event", F.col("landed") - delay_s * 1_000_000)
    missable = (F.col("event").isNotNull() & (since < F.col("landed"))).cast("long")

    def step(at, counted, missed):
        return F.struct(at.alias("at"), F.lit(counted).cast("long").alias("counted"), missed.alias("missed"))

    steps = readings.select(F.inline(F.array(step(F.col("landed"), 1, -missable), step(since, 0, missable))))
    steps = steps.groupBy("at").agg(F.sum("counted").alias("counted"), F.sum("missed").alias("missed"), F.lit(False).alias("is_run"))
    times = runs.select(F.unix_micros("processing_time").alias("at")).distinct().select(
        "at", F.lit(0).cast("long").alias("counted"), F.lit(0).cast("long").alias("missed"), F.lit(True).alias("is_run"))
    marks = steps.unionByName(times).withColumn("minute", F.floor(F.col("at") / 60_000_000))
    inside = Window.partitionBy("minute").orderBy("at", "is_run").rowsBetween(Window.unboundedPreceding, 0)
    found = marks.select("minute", "at", "is_run", *[F.sum(name).over(inside).alias(name) for name in ("counted", "missed")]).filter("is_run")
    # One row per minute with data: half a million a year, however many readings.
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    totals = marks.groupBy("minute").agg(F.sum("counted").alias("_counted"), F.sum("missed").alias("_missed"))
    earlier = totals.select("minute", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in ("_counted", "_missed")])
    return found.join(earlier, "minute").select(
        F.timestamp_micros("at").alias("run_time"), (F.col("counted") + F.col("_counted")).alias("counted"),
        (F.col("missed") + F.col("_missed")).alias("missed"))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

_T = "WITH " + TIMED_LAKE_DUCKDB + " "

ZONE_LABEL_VARIANTS_SQL = f"""
SELECT zone AS raw_zone, {CANONICAL_ZONE_DUCKDB} AS canonical, coalesce(zone = {CANONICAL_ZONE_DUCKDB}, false) AS is_canonical,
       count(*)::BIGINT AS readings
FROM lake_readings GROUP BY zone
"""

CANONICAL_ZONE_STATS_SQL = f"""
SELECT {CANONICAL_ZONE_DUCKDB} AS zone, count(*)::BIGINT AS readings, avg(vehicle_count) AS avg_vehicle_count,
       avg(occupancy_rate) AS avg_occupancy_rate,
       count(*) FILTER (WHERE occupancy_rate > 20)::BIGINT AS congestion_events
FROM lake_readings GROUP BY 1
"""

MEASURE_QUALITY_SQL = """
SELECT 'vehicle_count' AS measure, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE vehicle_count IS NULL)::BIGINT AS nulls, 0::BIGINT AS nans,
       count(*) FILTER (WHERE vehicle_count < 0 OR vehicle_count > 1000)::BIGINT AS out_of_range,
       (count(*) - count(*) FILTER (WHERE vehicle_count IS NULL)
        - count(*) FILTER (WHERE vehicle_count < 0 OR vehicle_count > 1000))::BIGINT AS valid
FROM lake_readings
UNION ALL
SELECT 'average_speed', count(*), count(*) FILTER (WHERE average_speed IS NULL),
       count(*) FILTER (WHERE isnan(average_speed)),
       count(*) FILTER (WHERE NOT isnan(average_speed) AND (average_speed < 0 OR average_speed > 250)),
       count(*) - count(*) FILTER (WHERE average_speed IS NULL) - count(*) FILTER (WHERE isnan(average_speed))
       - count(*) FILTER (WHERE NOT isnan(average_speed) AND (average_speed < 0 OR average_speed > 250))
FROM lake_readings
UNION ALL
SELECT 'occupancy_rate', count(*), count(*) FILTER (WHERE occupancy_rate IS NULL),
       count(*) FILTER (WHERE isnan(occupancy_rate)),
       count(*) FILTER (WHERE NOT isnan(occupancy_rate) AND (occupancy_rate < 0 OR occupancy_rate > 100)),
       count(*) - count(*) FILTER (WHERE occupancy_rate IS NULL) - count(*) FILTER (WHERE isnan(occupancy_rate))
       - count(*) FILTER (WHERE NOT isnan(occupancy_rate) AND (occupancy_rate < 0 OR occupancy_rate > 100))
FROM lake_readings
"""

_BAD = ("(coalesce(isnan(average_speed), false) OR coalesce(isnan(occupancy_rate), false)"
        " OR coalesce(vehicle_count < 0 OR vehicle_count > 1000, false)"
        " OR coalesce(NOT isnan(average_speed) AND (average_speed < 0 OR average_speed > 250), false)"
        " OR coalesce(NOT isnan(occupancy_rate) AND (occupancy_rate < 0 OR occupancy_rate > 100), false))")
_ALL_NULL = ("(sensor_id IS NULL AND road_id IS NULL AND road_type IS NULL AND zone IS NULL"
             " AND vehicle_count IS NULL AND average_speed IS NULL AND occupancy_rate IS NULL"
             " AND event_time IS NULL)")

# Every reading with the reason that sets it aside, or null.
CLASSIFIED_READINGS_DUCKDB = _T + f"""
, q AS (SELECT lake_date, lake_zone, file_name, landed_at, sensor_id, road_id, road_type, zone,
               vehicle_count, average_speed, occupancy_rate, event_time,
               CASE WHEN {_ALL_NULL} THEN 'all_null' WHEN event_us IS NULL THEN 'bad_event_time'
                    WHEN {_BAD} THEN 'bad_measure' END AS reason FROM tl)
"""

QUARANTINE_READINGS_SQL = CLASSIFIED_READINGS_DUCKDB + "SELECT * FROM q WHERE reason IS NOT NULL"

LAKE_FILE_STATS_SQL = """
SELECT lake_date, lake_zone, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS readings,
       count(*) / count(DISTINCT file_name) AS rows_per_file,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM lake_readings GROUP BY ALL
"""

ARRIVAL_LAG_SQL = _T + """
, l AS (SELECT lake_date, lake_zone, (epoch_us(landed_at) - event_us) / 1000000.0 AS lag FROM tl)
SELECT lake_date, lake_zone, count(*)::BIGINT AS readings, count(lag)::BIGINT AS timed,
       avg(lag) AS mean_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 3600)::BIGINT AS late
FROM l GROUP BY ALL
"""

LATE_READINGS_SQL = _T + """
, l AS (SELECT sensor_id, zone, event_time, event_ts, landed_at,
               (epoch_us(landed_at) - event_us) / 1000000.0 AS lag_s FROM tl WHERE event_us IS NOT NULL)
SELECT * FROM l WHERE lag_s > 3600
"""

_FIELDS = "sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time"

DUPLICATE_READINGS_SQL = f"""
SELECT {_FIELDS}, count(*)::BIGINT AS copies, count(DISTINCT file_name)::BIGINT AS files
FROM lake_readings WHERE NOT {_ALL_NULL} GROUP BY ALL HAVING count(*) >= 2
"""

DEDUP_READINGS_SQL = f"""
SELECT {_FIELDS}, min(landed_at) AS first_landed_at, count(*)::BIGINT AS copies
FROM lake_readings WHERE NOT {_ALL_NULL} GROUP BY ALL
"""

ROAD_TYPE_CONFLICTS_SQL = """
SELECT road_id, list_sort(list(DISTINCT road_type)) AS road_types, count(*)::BIGINT AS readings
FROM lake_readings WHERE road_id IS NOT NULL AND road_type IS NOT NULL
GROUP BY road_id HAVING count(DISTINCT road_type) >= 2
"""

SENSOR_ZONE_CHANGES_SQL = f"""
WITH n AS (SELECT sensor_id, coalesce({CANONICAL_ZONE_DUCKDB}, regexp_replace(zone, '^[ \\t]+|[ \\t]+$', '', 'g')) AS z
           FROM lake_readings WHERE sensor_id IS NOT NULL AND zone IS NOT NULL)
SELECT sensor_id, list_sort(list(DISTINCT z)) AS zones, count(*)::BIGINT AS readings
FROM n GROUP BY sensor_id HAVING count(DISTINCT z) >= 2
"""

# With the default delay of one hour.
LATE_LANDING_IMPACT_SQL = "WITH " + TIMED_LAKE_DUCKDB + """
, r AS (SELECT DISTINCT processing_time AS t FROM zone_history)
SELECT t AS run_time, count(*) FILTER (WHERE landed_at <= t)::BIGINT AS counted,
       count(*) FILTER (WHERE event_ts <= t AND landed_at > t AND landed_at <= t + INTERVAL 1 HOUR)::BIGINT AS missed
FROM r LEFT JOIN tl ON true GROUP BY t
"""
