"""Reader for published JSON snapshot folders, in the shape of stored
snapshot lines, so :func:`roadlens.operators.serving.snapshot_scan` and the
dashboard jobs work on either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.serving import SNAPSHOTS
from roadlens.schema import SNAPSHOT_LINE_SCHEMA
from roadlens.sources.tables import path_exists


def snapshot_lines_from_folders(spark: SparkSession, json_root: str) -> DataFrame:
    """(snapshot, file_name, line_no, line) for every line of every file in
    the snapshot folders under json_root; missing folders give no rows.
    ``line_no`` is left null: files are read in parallel without numbering."""
    frames = []
    for name in SNAPSHOTS:
        folder = f"{json_root.rstrip('/')}/{name}"
        if not path_exists(spark, folder):
            continue
        frames.append(spark.read.text(folder).select(
            F.lit(name).alias("snapshot"),
            F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
            F.lit(None).cast("int").alias("line_no"),
            F.col("value").alias("line")))
    if not frames:
        return spark.createDataFrame([], SNAPSHOT_LINE_SCHEMA)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
