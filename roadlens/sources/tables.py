"""Readers for tables stored as Parquet under one folder.

Each table lives at ``<root>/<name>.parquet``.  Reads are lazy and declare no
projection themselves: the jobs select what they need and Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadlens import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               empty_schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table; a missing table gives an empty frame when a
    schema for it is known."""
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException as err:
        if empty_schema is not None and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], empty_schema)
        raise


def lake_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_readings", S.LAKE_SCHEMA)


def sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_messages", S.MESSAGE_SCHEMA)


def zone_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zone_history", S.ZONE_HISTORY_SCHEMA)


def road_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "road_history", S.ROAD_HISTORY_SCHEMA)


def congestion_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "congestion_history", S.CONGESTION_HISTORY_SCHEMA)


def snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_lines", S.SNAPSHOT_LINE_SCHEMA)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system; ``*``
    in its last part stands for any text."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if hpath.getName().endswith("*"):
        return bool(fs.globStatus(hpath))
    return bool(fs.exists(hpath))
