"""Per-sensor ordered operators against plain-Python versions, on made-up
readings that cross bucket boundaries and tie on time."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from roadlens.functions.timefields import event_ts
from roadlens.operators import sequences as SQ
from roadlens.schema import LAKE_SCHEMA
from roadlens.sources import tables
from tests.support import assert_rows_match, data_dir


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        sensor = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        t = base + dt.timedelta(seconds=rnd.choice([0, 30, 59, 60, 61, 120, 1000, 2000, 5000]) + 7 * (i // 5))
        et = t.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00") if rnd.random() > 0.05 else "junk"
        occ = rnd.choice([5.0, 20.0, 20.1, 55.0, None, float("nan")])
        speed = rnd.choice([30.0, 45.5, 60.0, None, float("nan")])
        landed = t + dt.timedelta(seconds=rnd.randint(0, 100))
        rows.append(("2025-03-03", "Downtown", "f", landed, sensor, "r", "Highway", "Downtown",
                     1, speed, occ, et))
    # Exact repeats of a few rows.
    return rows + rows[:20]


@pytest.fixture(scope="module")
def lake(spark):
    return spark.createDataFrame(_rows(), LAKE_SCHEMA)


def _parsed(rows):
    out = []
    for r in rows:
        if r[4] is None or r[11] == "junk":
            continue
        t = dt.datetime.strptime(r[11], "%Y-%m-%dT%H:%M:%S.%f+00:00")
        out.append((r[4], t, r[3].replace(tzinfo=None), r[9], r[10]))
    return out


@pytest.mark.parametrize("bucket_s", [1, 60, 3600])
def test_ewma(lake, bucket_s):
    got = {r.sensor_id: (r.readings, r.ewma_speed) for r in SQ.speed_ewma(lake, 0.3, bucket_s).collect()}
    seqs = {}
    for s, t, landed, speed, _ in _parsed(_rows()):
        if speed is not None and speed == speed:
            seqs.setdefault(s, []).append((t, landed, speed))
    assert got.keys() == seqs.keys()
    for s, items in seqs.items():
        xs = [x for _, _, x in sorted(items)]
        e = xs[0]
        for x in xs[1:]:
            e = 0.3 * x + 0.7 * e
        assert got[s][0] == len(xs)
        assert got[s][1] == pytest.approx(e, rel=1e-9)


@pytest.mark.parametrize("bucket_s", [1, 60, 3600])
def test_congestion_episodes(lake, bucket_s):
    got = sorted((r.sensor_id, r.episode_start.replace(tzinfo=None) if r.episode_start.tzinfo else r.episode_start,
                  r.readings) for r in SQ.congestion_episodes(lake, 20.0, bucket_s).collect())
    triples = sorted({(s, t, occ) for s, t, _, _, occ in _parsed(_rows()) if occ is not None},
                     key=lambda x: (x[0], x[1], float("inf") if x[2] != x[2] else x[2]))
    want = []
    for s, group in itertools.groupby(triples, key=lambda x: x[0]):
        run = []
        for _, t, occ in list(group) + [(s, None, 0.0)]:
            hot = occ != occ or occ > 20
            if hot and t is not None:
                run.append(t)
            elif run:
                want.append((s, run[0], len(run)))
                run = []
    assert [(s, t.replace(tzinfo=None), n) for s, t, n in got] == sorted(want)


@pytest.mark.parametrize("bucket_s", [1, 60, 3600])
def test_sensor_gaps(lake, bucket_s):
    got = sorted((r.sensor_id, r.gap_s) for r in SQ.sensor_gaps(lake, 900.0, bucket_s).collect())
    times = {}
    for s, t, *_ in _parsed(_rows()):
        times.setdefault(s, set()).add(t)
    want = []
    for s, ts in times.items():
        ts = sorted(ts)
        want += [(s, (b - a).total_seconds()) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 900]
    assert got == sorted(want)


def test_stale_sensors_explicit_as_of_matches_latest(spark):
    lake = tables.lake_readings(spark, data_dir("odd"))
    latest = lake.select(F.max(event_ts(F.col("event_time")))).first()[0]
    implicit = SQ.stale_sensors(lake).collect()
    explicit = SQ.stale_sensors(lake, as_of=latest.replace(tzinfo=dt.timezone.utc)).collect()
    assert implicit
    assert_rows_match(explicit, implicit, label="as_of")
    # An earlier as_of ignores later readings.
    earlier = SQ.stale_sensors(lake, as_of=latest.replace(tzinfo=dt.timezone.utc) - dt.timedelta(days=3))
    assert earlier.filter(F.col("last_event_ts") > F.lit(latest - dt.timedelta(days=3))).count() == 0
