"""Incremental refresh: fold newly landed lake files into stored running sums.

State lives under one folder:

* ``sums/<attempt>``  sums and counts per (zone, road_id, road_type) after a run
* ``folds``           the landings (folder, file and landing time) each attempt added
* ``commits``         run time, attempt and the attempt it builds on, appended last

Every attempt writes under an id of its own, and only its commit row makes it
visible, so a failed run leaves the state as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import schema as S
from roadlens.operators.metrics import group_sums, metrics_from_sums
from roadlens.plans.refresh import PublishTargets, publish
from roadlens.plans.store import micros, read_or_empty, utc
from roadlens.schema import CONGESTION_THRESHOLD, METRIC_ROW_SCHEMA
from roadlens.sources.lake import as_readings, landed_files, lines_of

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("run_time", T.TimestampType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("parent", T.StringType()),
])
LANDING = ["lake_date", "lake_zone", "file_name", "landed_at"]
FOLD_SCHEMA = T.StructType([
    T.StructField("attempt", T.StringType()), *(S.LAKE_SCHEMA[name] for name in LANDING)])
SUM_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("road_id", T.StringType()),
    T.StructField("road_type", T.StringType()),
    T.StructField("vc_sum", T.LongType()),
    T.StructField("vc_n", T.LongType()),
    T.StructField("occ_sum", T.DoubleType()),
    T.StructField("occ_n", T.LongType()),
    T.StructField("speed_sum", T.DoubleType()),
    T.StructField("speed_n", T.LongType()),
    T.StructField("congested", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def unread(lake: DataFrame | str, folded: DataFrame, landed_by: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    """The landings that are not folded yet, and their readings.

    For a raw lake, given by its folder, only the file listing is compared and
    only unread files are opened.  The driver holds the names of the unread files,
    as Spark's own file index does for any scan.
    """
    def new(rows: DataFrame) -> DataFrame:
        in_time = rows if landed_by is None else rows.filter(F.col("landed_at") <= F.lit(landed_by))
        return in_time.join(folded, LANDING, "left_anti")

    if isinstance(lake, DataFrame):
        readings = new(lake)
        return readings.select(*LANDING).distinct(), readings
    spark = folded.sparkSession
    listed = landed_files(spark, lake)
    files = new(listed).collect()
    in_batches, beside = [], []
    for file in files:
        (in_batches if "/landing=" in file["path"] else beside).append(file["path"])
    readings = as_readings(lines_of(spark, lake, [paths for paths in (in_batches, beside) if paths]))
    return spark.createDataFrame(files, listed.schema).select(*LANDING), readings


def commits_of(spark: SparkSession, state_root: str) -> dict[str, Row]:
    """All commits by attempt, with their run time in microseconds as ``run_us``."""
    commits = read_or_empty(spark, f"{state_root.rstrip('/')}/commits", COMMIT_SCHEMA)
    return {row["attempt"]: row for row in commits.withColumn("run_us", F.unix_micros("run_time")).collect()}


def committed_metrics(spark: SparkSession, state_root: str, run_time: dt.datetime) -> DataFrame | None:
    """The metric rows of the first run committed with this run time, if there is one."""
    runs = [row for row in commits_of(spark, state_root).values() if row["run_us"] == micros(run_time)]
    if not runs:
        return None
    first = min(runs, key=lambda row: row["version"])
    sums = spark.read.schema(SUM_SCHEMA).parquet(f"{state_root.rstrip('/')}/sums/{first['attempt']}")
    return metrics_from_sums(sums, utc(run_time))


def incremental_refresh(lake: DataFrame | str, state_root: str, run_time: dt.datetime,
                        targets: PublishTargets | None = None,
                        threshold: float = CONGESTION_THRESHOLD, whole_lake: bool = False,
                        spark: SparkSession | None = None) -> DataFrame:
    """Fold new landings into the stored sums and return this run's metric
    rows, equal to a full refresh over readings landed by run_time.

    ``lake`` is a table of readings or the folder of a raw lake; a folder needs the
    session as well.  Of a folder only unread files are opened; of a table the
    landing columns are scanned in full and only unread rows are aggregated.

    A run builds on the newest commit that is not later than itself, so runs may
    come in any order.  What a commit holds is known by file and landing time:
    files that show up late are still counted, and so are later landings inside
    a known file.  Folds of a run that never committed belong to no commit.
    ``whole_lake`` counts readings that landed after run_time too, for run times
    that are not the clock the files were written by.
    """
    spark = spark or lake.sparkSession
    root = state_root.rstrip("/")
    commits = commits_of(spark, root)
    stamp = utc(run_time)
    earlier = [row for row in commits.values() if row["run_us"] <= micros(run_time)]
    base = max(earlier, key=lambda row: (row["run_us"], row["version"]), default=None)

    folded, old = spark.createDataFrame([], FOLD_SCHEMA), spark.createDataFrame([], SUM_SCHEMA)
    if base is not None:
        attempts, at = [], base
        while at is not None:
            attempts.append((at["attempt"],))
            at = commits.get(at["parent"])
        folded = (spark.read.schema(FOLD_SCHEMA).parquet(f"{root}/folds")
                  .join(spark.createDataFrame(attempts, "attempt string"), "attempt", "left_semi"))
        old = spark.read.schema(SUM_SCHEMA).parquet(f"{root}/sums/{base['attempt']}")
    landings, new_rows = unread(lake, folded, None if whole_lake else stamp)
    new_sums = group_sums(new_rows, threshold).select(*[F.col(f.name).cast(f.dataType) for f in SUM_SCHEMA])
    keys = ["zone", "road_id", "road_type"]
    combined = (old.unionByName(new_sums).groupBy(*keys)
                .agg(*[F.sum(c).cast(SUM_SCHEMA[c].dataType).alias(c) for c in SUM_SCHEMA.names[3:]]))

    attempt = uuid.uuid4().hex
    sums_path = f"{root}/sums/{attempt}"
    combined.write.parquet(sums_path)
    landings.select(F.lit(attempt).alias("attempt"), *LANDING).write.mode("append").parquet(f"{root}/folds")
    version = 1 + max((row["version"] for row in commits.values()), default=0)
    (spark.createDataFrame([(version, stamp, attempt, base and base["attempt"])], COMMIT_SCHEMA)
     .write.mode("append").parquet(f"{root}/commits"))

    sums = spark.read.schema(SUM_SCHEMA).parquet(sums_path)
    if sums.isEmpty():
        return spark.createDataFrame([], METRIC_ROW_SCHEMA)
    rows = metrics_from_sums(sums, utc(run_time))
    if targets is not None:
        publish(rows, targets)
    return rows
