"""Properties that hold for any input: partitioning does not change results,
the one-scan refresh equals the separate group-bys, zone case and white space
do not change canonical names."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.functions.zones import canonical_zone
from roadlens.operators import metrics, quality
from roadlens.schema import ZONES
from roadlens.sources import tables
from tests.support import assert_rows_match, data_dir


@pytest.fixture(scope="module")
def lake(spark):
    return tables.lake_readings(spark, data_dir("odd"))


@pytest.mark.parametrize("op", [metrics.zone_stats, metrics.road_stats, metrics.congestion_counts,
                                quality.canonical_zone_stats, quality.lake_file_stats])
def test_repartitioning_changes_nothing(lake, op):
    assert_rows_match(op(lake.repartition(7)).collect(), op(lake).collect(), label=op.__name__)


def test_one_scan_refresh_equals_separate_group_bys(lake):
    rows = metrics.split_metrics(metrics.metrics_from_sums(metrics.group_sums(lake), None))
    assert_rows_match(rows["zone_stats"].drop("processing_time").collect(),
                      metrics.zone_stats(lake).collect(), label="zones")
    assert_rows_match(rows["road_stats"].drop("processing_time").collect(),
                      metrics.road_stats(lake).collect(), label="roads")
    assert_rows_match(rows["congestion_stats"].drop("processing_time").collect(),
                      metrics.congestion_counts(lake).collect(), label="congestion")


_variant = st.tuples(
    st.sampled_from(ZONES),
    st.lists(st.booleans(), min_size=12, max_size=12),
    st.text(alphabet=" \t", max_size=3),
    st.text(alphabet=" \t", max_size=3),
).map(lambda t: (t[0], t[2] + "".join(c.upper() if up else c.lower() for c, up in zip(t[0], t[1])) + t[3]))


@settings(max_examples=25, deadline=None)
@given(st.lists(_variant, min_size=1, max_size=8))
def test_zone_case_and_blanks_do_not_change_canonical_name(spark, variants):
    df = spark.createDataFrame([(raw,) for _, raw in variants], "zone string")
    got = [r.c for r in df.select(canonical_zone(F.col("zone")).alias("c")).collect()]
    assert got == [name for name, _ in variants]
