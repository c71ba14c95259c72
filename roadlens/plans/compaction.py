"""Lake compaction: rewrite many small landed files into fewer large ones.

The compacted lake is written as a new version folder; a version log makes it
visible in one append, so readers that go through :func:`read_current` see the
old version or the new one, never both and never neither.  Each folder's
rows are spread over ``ceil(rows / rows_per_file)`` files (never more than it
had before) by salting the shuffle key, so one hot folder is written by
several tasks instead of one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.zones import zone_folder, zone_of_folder
from roadlens.plans.store import read_or_empty
from roadlens.schema import LAKE_SCHEMA, READING_FIELDS
from roadlens.session import checkpoint_root

VERSION_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                               T.StructField("path", T.StringType())])
COMPACT_SCHEMA = T.StructType(
    [f for f in LAKE_SCHEMA.fields if f.name != "file_name"])


def current_version(spark: SparkSession, root: str):
    """(version, folder) of the newest committed version, or None."""
    return (read_or_empty(spark, f"{root}/_versions", VERSION_SCHEMA)
            .agg(F.max_by(F.struct("version", "path"), "version").alias("v")).first()["v"])


def read_current(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """The lake as of its newest committed version, with the file each row
    lives in.  Before the first version that is ``source``, the lake that is
    being compacted."""
    current = current_version(spark, root)
    if current is None:
        if source is not None:
            return source.select(*COMPACT_SCHEMA.names, "file_name")
        return spark.createDataFrame([], COMPACT_SCHEMA).withColumn("file_name", F.lit(None).cast("string"))
    return (spark.read.schema(COMPACT_SCHEMA).parquet(current["path"])
            .withColumn("lake_zone", zone_of_folder(F.col("lake_zone")))
            .withColumn("file_name", F.element_at(F.split(F.input_file_name(), "/"), -1)))


def compact(lake: DataFrame, root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write a compacted copy of ``lake`` as the next version under root and
    return per-folder rows, files before and files after."""
    spark = lake.sparkSession
    folder = ["lake_date", "lake_zone"]
    checkpoint_root(spark)
    # One row per folder, used for the split and again for the report.
    before = lake.groupBy(*folder).agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct("file_name").alias("files_before")).checkpoint()
    target = before.select(*folder, F.least(
        F.col("files_before"), F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(rows_per_file)))
    ).alias("n_files"))
    salt = F.pmod(F.xxhash64(*READING_FIELDS, "landed_at"), F.col("n_files"))
    target = target.toDF("_date", "_zone", "n_files")
    same_folder = F.col("lake_date").eqNullSafe(F.col("_date")) & F.col("lake_zone").eqNullSafe(F.col("_zone"))
    rows = lake.join(target, same_folder).withColumn("_salt", salt)
    current = current_version(spark, root)
    version = (current["version"] if current else 0) + 1
    # Each attempt writes a folder of its own; only the version row makes it
    # current, so an attempt that fails part-way is never seen and nothing is
    # overwritten.
    out = f"{root}/v{version}-{uuid.uuid4().hex}"
    (rows.repartition(*folder, "_salt")
     .select(*COMPACT_SCHEMA.names).withColumn("lake_zone", zone_folder(F.col("lake_zone")))
     .write.partitionBy(*folder).parquet(out))
    spark.createDataFrame([(version, out)], VERSION_SCHEMA).write.mode("append").parquet(f"{root}/_versions")
    after = (read_current(spark, root).groupBy(*folder)
             .agg(F.count_distinct("file_name").alias("files_after")))
    after = after.toDF("_date", "_zone", "files_after")
    return before.join(after, same_folder, "left").select(
        *folder, "rows", "files_before", F.coalesce("files_after", F.lit(0)).cast("long").alias("files_after"))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------
# With the default target of 1,000,000 rows per file.

LAKE_COMPACTION_SQL = """
SELECT lake_date, lake_zone, count(*)::BIGINT AS rows, count(DISTINCT file_name)::BIGINT AS files_before,
       least(count(DISTINCT file_name), greatest(1, ceil(count(*) / 1000000)))::BIGINT AS files_after
FROM lake_readings GROUP BY ALL
"""
