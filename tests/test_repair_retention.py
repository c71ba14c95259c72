"""Landing repair, retention, ingest as one commit, and refresh by unread files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from roadlens.operators import metrics
from roadlens.plans import retention
from roadlens.plans.ingest import ingest_and_refresh
from roadlens.plans.refresh import PublishTargets
from roadlens.plans.repair import repair_landing
from roadlens.plans.store import HistoryStore, missing_table
from roadlens.schema import LAKE_SCHEMA
from roadlens.sources import tables
from tests.support import assert_rows_match, data_dir

UTC = dt.timezone.utc
RUN = dt.datetime(2025, 4, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def msgs(spark):
    return tables.sensor_messages(spark, data_dir("odd"))


def dies_at(monkeypatch, ending):
    """Writes to paths with this ending fail, as if the job died there."""
    write = DataFrameWriter.parquet

    def dying(self, path, *args, **kwargs):
        if path.endswith(ending):
            raise RuntimeError("simulated crash")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", dying)


def reading(date, file, hour, zone="Suburb", occupancy=25.0):
    return (date, zone, file, dt.datetime(2025, 1, 1, hour), "s", "r", "Street", zone, hour, 30.0, occupancy, date)


def retained(lake, state, cutoff):
    retention.expire(lake, state, cutoff)
    return retention.metrics_with_totals(lake, state, RUN)


def test_retention_changes_only_what_is_expired(spark, scratch, monkeypatch):
    state, may, june = f"{scratch}/state", dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    rows = [reading("2025-04-30", "a", 1), reading("2025-04-30", "a", 1), reading("2025-05-02", "b", 2, occupancy=float("nan")),
            reading("2025-02-30", "c", 3), reading("None", "d", 4, "Downtown", None), reading("2025-06-01", "e", 5)]

    def check(readings, cutoff, expired):
        lake = spark.createDataFrame(readings, LAKE_SCHEMA)
        found = retained(lake, state, cutoff)
        assert_rows_match(found.drop("expired").collect(), metrics.refresh_metrics(lake, RUN).collect())
        assert {row["expired"] for row in found.filter("result = 'road'").collect()} == {expired}

    with monkeypatch.context() as patch:
        dies_at(patch, "/commits")
        with pytest.raises(RuntimeError):
            retention.expire(spark.createDataFrame(rows, LAKE_SCHEMA), state, may)
    check(rows, may, 2)
    check(rows, may, 2)
    check([*rows, reading("2025-04-30", "late", 6)], may, 3)
    check([*rows, reading("2025-04-30", "late", 6)], june, 4)
    check([*rows, reading("2025-04-30", "late", 6)], may, 4)
    # The expired files may be deleted: the figures stay.
    lake = spark.createDataFrame([*rows, reading("2025-04-30", "late", 6)], LAKE_SCHEMA)
    left = spark.createDataFrame([row for row in rows if row[2] not in "ab"], LAKE_SCHEMA)
    assert {row["file_name"] for row in retention.expired_files(spark, state).collect()} == {"a", "b", "late"}
    assert_rows_match(retained(left, state, june).collect(), retained(lake, state, june).collect())


def test_ingest_without_routable_messages_publishes_nothing(spark, msgs, scratch):
    targets = PublishTargets(json_root=f"{scratch}/json")
    broken = msgs.limit(3).withColumn("value", F.lit("no reading").cast("binary"))
    assert ingest_and_refresh(broken, scratch, RUN, targets).isEmpty()
    assert ingest_and_refresh(msgs.limit(0), f"{scratch}/none", RUN, targets).isEmpty()
    assert not os.path.exists(f"{scratch}/json")


def test_history_in_a_database_is_read_in_ranges(spark):
    store = HistoryStore(spark, jdbc_url="jdbc:none:history", jdbc_properties={"user": "reader"}, read_tasks=4)
    first, last = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    options = store.jdbc_read_options("zone_history", first, last)
    assert options["partitionColumn"] == "processing_time" and options["numPartitions"] == "4"
    assert (options["lowerBound"], options["upperBound"], options["user"]) == ("2025-01-01 00:00:00", "2025-02-01 00:00:00", "reader")
    assert "partitionColumn" not in store.jdbc_read_options("zone_history", None, None)


@pytest.mark.parametrize("state,missing", [("42P01", True), ("42S02", True), ("42703", False), (None, False)])
def test_only_a_missing_table_counts_as_an_empty_history(spark, state, missing):
    error = RuntimeError('column "zone" does not exist')
    error.java_exception = spark._jvm.java.lang.RuntimeException(spark._jvm.java.sql.SQLException("does not exist", state))
    assert missing_table(spark, error) is missing
