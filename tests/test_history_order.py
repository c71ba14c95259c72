"""Row order of the zone panels."""

import datetime as dt

from roadlens.operators.history import zone_timeline, zone_traffic_latest_first
from roadlens.schema import ZONE_HISTORY_SCHEMA


def test_panels_sort_by_run_then_zone(spark):
    runs = [dt.datetime(2025, 1, 1, hour) for hour in (1, 2, 3)]
    rows = [(zone, 1.0, 2.0, run) for run in (runs[1], runs[0], runs[2]) for zone in ("b", None, "a")]
    history = spark.createDataFrame(rows, ZONE_HISTORY_SCHEMA)
    newest = [(row.time, row.zone) for row in zone_traffic_latest_first(history, runs[0], runs[1]).collect()]
    oldest = [(row.time, row.zone) for row in zone_timeline(history, runs[0], runs[1]).collect()]
    assert oldest == [(run, zone) for run in runs[:2] for zone in (None, "a", "b")]
    assert newest == [(run, zone) for run in runs[1::-1] for zone in (None, "a", "b")]
