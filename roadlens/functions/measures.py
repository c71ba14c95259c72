"""Measure predicates and aggregate helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.schema import CONGESTION_THRESHOLD, MEASURE_BOUNDS


def congested(occupancy: Column, threshold: float = CONGESTION_THRESHOLD) -> Column:
    """Occupancy strictly above the threshold.  Spark orders NaN above every
    number, so NaN counts as congested; the threshold itself does not.  Null
    occupancy gives null, which filters and ``count_if`` treat as not
    congested; kept as a plain comparison so it can reach the Parquet scan."""
    return occupancy > F.lit(float(threshold))


def count_true(cond: Column) -> Column:
    """Number of rows where a predicate holds, as bigint."""
    return F.count_if(cond).cast("long")


def out_of_range(name: str, value: Column) -> Column:
    """A non-null, non-NaN value outside the column's physical bounds."""
    low, high = MEASURE_BOUNDS[name]
    finite = value.isNotNull() & ~F.isnan(value.cast("double"))
    return finite & ((value < F.lit(low)) | (value > F.lit(high)))


def bad_measure(name: str, value: Column) -> Column:
    """NaN or outside the physical bounds."""
    return F.coalesce(F.isnan(value.cast("double")), F.lit(False)) | out_of_range(name, value)
