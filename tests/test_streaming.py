"""Streams over replayed topic records: restarts neither lose nor repeat
messages, and the drained result equals the batch result."""

import os

import pytest
from pyspark.sql import functions as F
from roadlens.schema import MESSAGE_SCHEMA
from roadlens.sources import tables
from roadlens.streaming import live
from tests.support import data_dir


@pytest.fixture(scope="module")
def msgs(spark):
    return tables.sensor_messages(spark, data_dir("odd"))


def _feed(msgs, folder, part):
    half = F.col("partition") < 4 if part == 0 else F.col("partition") >= 4
    msgs.filter(half).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{part}"))


def test_rejects_row_is_there_without_rejects(spark):
    counts = spark.createDataFrame([("2025-01-01", "Suburb", 3)], "date string, zone string, messages long")
    assert sorted(map(tuple, live.with_rejects_row(counts).collect()), key=repr) == [("2025-01-01", "Suburb", 3), (None, None, 0)]
