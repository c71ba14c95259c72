"""Readers of the raw JSON lake and of published snapshot folders."""

import datetime as dt
import os

from pyspark.sql import functions as F
from roadlens.operators import metrics, serving
from roadlens.plans.refresh import PublishTargets, refresh
from roadlens.sources import tables
from roadlens.sources.snapshots import snapshot_lines_from_folders
from tests.support import data_dir


def test_dashboard_from_published_folders(spark, scratch):
    lake = tables.lake_readings(spark, data_dir("odd"))
    targets = PublishTargets(json_root=os.path.join(scratch, "json"))
    rows = refresh(spark, lake, dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc), targets)
    records = serving.snapshot_scan(snapshot_lines_from_folders(spark, targets.json_root))
    kpi = serving.dashboard_kpis(records).first()
    zones = metrics.split_metrics(rows)["zone_stats"]
    assert kpi.active_zones == zones.count()
    total = zones.agg(F.sum("avg_vehicle_count")).first()[0]
    assert kpi.traffic_intensity_index == (int(total) if total == total else None)
    assert serving.alert_feed(records).count() == metrics.split_metrics(rows)["congestion_stats"].count()
