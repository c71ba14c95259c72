"""Publishing helpers: snapshots, append-only history and small logs.

History tables are append-only Parquet folders (or JDBC tables).  An append
skips every processing_time the table already holds, so re-running a job for
the same run time adds nothing.  Snapshots are replaced with Spark's
overwrite mode.
"""

from __future__ import annotations

import datetime as dt

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.schema import (
    CONGESTION_HISTORY_SCHEMA, ROAD_HISTORY_SCHEMA, ZONE_HISTORY_SCHEMA)
from roadlens.sources.tables import path_exists

HISTORY_TABLES = {
    "zone_stats": ("zone_history", ZONE_HISTORY_SCHEMA),
    "road_stats": ("road_history", ROAD_HISTORY_SCHEMA),
    "congestion_stats": ("congestion_history", CONGESTION_HISTORY_SCHEMA),
}


def utc(moment: dt.datetime) -> dt.datetime:
    """A datetime as an aware UTC datetime; naive values are taken as UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(moment: dt.datetime) -> int:
    """Exact epoch microseconds of a datetime (naive values are UTC)."""
    return (utc(moment) - _EPOCH) // dt.timedelta(microseconds=1)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder, or an empty frame with its schema if it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class HistoryStore:
    """The three append-only metric history tables under one folder, or in a
    JDBC database when ``jdbc_url`` is given.

    ``names`` gives a result's table another name, for panels that expect one.
    JDBC reads go through ``read_tasks`` connections, each with its own range of
    run times.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 jdbc_url: str | None = None, jdbc_properties: dict | None = None,
                 names: dict[str, str] | None = None, read_tasks: int = 16):
        if root is None and jdbc_url is None:
            raise ValueError("a history folder or a JDBC url is needed")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.jdbc_url = jdbc_url
        self.jdbc_properties = dict(jdbc_properties or {})
        self.names = {result: table for result, (table, _) in HISTORY_TABLES.items()} | dict(names or {})
        self.read_tasks = read_tasks

    def _query(self, sql: str) -> DataFrame:
        """The result of a small query that the database runs itself."""
        return self.spark.read.format("jdbc").options(url=self.jdbc_url, query=sql, **self.jdbc_properties).load()

    def jdbc_read_options(self, table: str, first, last) -> dict[str, str]:
        """Options of a read split by run time between the first and the last run of a table."""
        options = {"url": self.jdbc_url, "dbtable": table, **self.jdbc_properties}
        if first is not None and first < last:
            options |= {"partitionColumn": "processing_time", "lowerBound": str(first), "upperBound": str(last),
                        "numPartitions": str(self.read_tasks)}
        return options

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        if not self.jdbc_url:
            return read_or_empty(self.spark, f"{self.root}/{table}", schema)
        try:
            span = self._query(f"SELECT min(processing_time) AS first, max(processing_time) AS last FROM {table}").first()
        except Exception as err:  # a table is created by its first append
            if missing_table(self.spark, err):
                return self.spark.createDataFrame([], schema)
            raise
        return self.spark.read.format("jdbc").options(**self.jdbc_read_options(table, *span)).load()

    def stamps(self, table: str, schema: T.StructType) -> DataFrame:
        """The run times a table holds; a database sends only these, not its rows."""
        if not self.jdbc_url:
            return self.read(table, schema).select("processing_time").distinct()
        try:
            return self._query(f"SELECT DISTINCT processing_time FROM {table}")
        except Exception as err:
            if missing_table(self.spark, err):
                return self.spark.createDataFrame([], schema).select("processing_time")
            raise

    def append(self, table: str, rows: DataFrame, schema: T.StructType) -> None:
        """Append rows, skipping run stamps the table already holds.

        The stamps, one value per run, go to the rows, which are not shuffled.
        """
        fresh = rows.join(F.broadcast(self.stamps(table, schema)), ["processing_time"], "left_anti").select(*schema.names)
        if self.jdbc_url:
            fresh.write.jdbc(self.jdbc_url, table, mode="append", properties=self.jdbc_properties)
        else:
            fresh.write.mode("append").parquet(f"{self.root}/{table}")

    def append_metrics(self, results: dict[str, DataFrame]) -> None:
        for name, frame in results.items():
            self.append(self.names[name], frame, HISTORY_TABLES[name][1])

    def zone_history(self) -> DataFrame:
        return self.read(self.names["zone_stats"], ZONE_HISTORY_SCHEMA)

    def road_history(self) -> DataFrame:
        return self.read(self.names["road_stats"], ROAD_HISTORY_SCHEMA)

    def congestion_history(self) -> DataFrame:
        return self.read(self.names["congestion_stats"], CONGESTION_HISTORY_SCHEMA)


def missing_table(spark: SparkSession, err: Exception) -> bool:
    """Whether a database error says that the table does not exist.

    Databases report it with an SQL state: 42P01 in PostgreSQL, 42S02 in most
    others.  Any other error, a missing column included, is not one.
    """
    cause = getattr(err, "java_exception", None) or getattr(err, "_origin", None)
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState() in ("42P01", "42S02")
        cause = cause.getCause()
    return False


def write_snapshots(results: dict[str, DataFrame], json_root: str | None,
                    parquet_root: str | None) -> None:
    """Replace the JSON and Parquet snapshots of the three results."""
    for name, frame in results.items():
        if json_root:
            (frame.write.mode("overwrite")
             .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
             .json(f"{json_root.rstrip('/')}/{name}"))
        if parquet_root:
            frame.write.mode("overwrite").parquet(f"{parquet_root.rstrip('/')}/{name}")
