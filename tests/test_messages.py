"""Topic decoding, routing and rejects, against hand-worked cases and a
plain-Python implementation of the routing rule."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from roadlens.functions.payload import is_object, parsed, payload_text
from roadlens.functions.timefields import event_ts
from roadlens.operators import messages as M
from roadlens.schema import MESSAGE_SCHEMA
from roadlens.sources import tables
from tests.support import data_dir

# Payloads made up for the test, one per landing case.
CASES = [
    ('{"zone":"A","event_time":"2024-01-01T08:00:00+00:00","extra":1}', ("2024-01-01", "A")),
    ('{"zone":"A","event_time":"2024-01-01T23:30:00-05:00"}', ("2024-01-01", "A")),
    ('{"zone":"A","event_time":"2024-01-02"}', ("2024-01-02", "A")),
    ('{"zone":"A","event_time":"2024-01-01T08:00:00Z"}', ("2024-01-01", "A")),
    ('{"event_time":"2024-01-01T08:00:00+00:00"}', ("2024-01-01", "unknown")),
    ('{"zone":null,"event_time":"2024-01-01T08:00:00+00:00"}', ("2024-01-01", "None")),
    ('{"zone":"B","vehicle_count":"7","event_time":"2024-01-01T08:00:00+00:00"}', ("2024-01-01", "B")),
    ('{"zone":"A","event_time":"2024-02-30T00:00:00"}', "bad_event_time"),
    ('{"zone":"A","event_time":"2024"}', "bad_event_time"),
    ('{"zone":"A"}', "bad_event_time"),
    ('{"zone":"A","event_time":7}', "bad_event_time"),
    ('{broken', "bad_json"),
    ('[1, 2]', "bad_json"),
    ('ping', "bad_json"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(None, p.encode(), "traffic-events", 0, i, dt.datetime(2024, 1, 1), 0) for i, (p, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_routing_cases(messages):
    routed = {r.offset: (r.date, r.zone) for r in M.route_messages(messages).collect()}
    rejected = {r.offset: r.reason for r in M.rejected_messages(messages).collect()}
    for i, (_, expected) in enumerate(CASES):
        if isinstance(expected, tuple):
            assert routed.get(i) == expected, CASES[i]
        else:
            assert rejected.get(i) == expected, CASES[i]
    assert len(routed) + len(rejected) == len(CASES)


def test_decode_types(spark):
    # A payload made up for the test, with fields of the wrong JSON type.
    payload = ('{"sensor_id":12,"road_id":"r","road_type":"Street","zone":"Z","vehicle_count":7.5,'
               '"average_speed":"52.8","occupancy_rate":3,"event_time":"2024-01-01","x":{"y":1}}')
    df = spark.createDataFrame([(None, payload.encode(), "t", 0, 0, dt.datetime(2024, 1, 1), 0)], MESSAGE_SCHEMA)
    r = M.decode_messages(df).first()
    assert (r.sensor_id, r.road_id, r.zone, r.vehicle_count, r.average_speed, r.occupancy_rate) == \
        (None, "r", "Z", None, None, 3.0)


_RULE = re.compile(r"(\d{4}-\d{2}-\d{2})(?:.(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{3}|\d{6}))?)?)?(Z|[+-]\d{2}:\d{2})?")


def python_instant(text):
    """The event-time rule written out in plain Python."""
    m = _RULE.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None
    hh, mi, ss = (int(g) if g else 0 for g in m.group(2, 3, 4))
    frac = int((m.group(5) or "").ljust(6, "0"))
    if hh > 23 or mi > 59 or ss > 59:
        return None
    off = m.group(6) or "Z"
    delta = dt.timedelta(0)
    if off != "Z":
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 23 or om > 59:
            return None
        delta = dt.timedelta(hours=oh, minutes=om) * (-1 if off[0] == "-" else 1)
    local = dt.datetime(day.year, day.month, day.day, hh, mi, ss, frac)
    return local - delta


def python_route(value: bytes):
    text = value.decode("utf-8", "replace")
    try:
        doc = json.loads(text)
    except ValueError:
        return ("bad_json",)
    if not isinstance(doc, dict):
        return ("bad_json",)
    et = doc.get("event_time")
    instant = python_instant(et) if isinstance(et, str) else None
    if instant is None:
        return ("bad_event_time",)
    if "zone" not in doc:
        zone = "unknown"
    elif doc["zone"] is None:
        zone = "None"
    else:
        zone = doc["zone"]
    return (et[:10], zone, instant)


def test_routing_matches_python_rule_on_odd_data(spark):
    msgs = tables.sensor_messages(spark, data_dir("odd"))
    expected = {(r.partition, r.offset): python_route(r.value) for r in msgs.select("partition", "offset", "value").collect()}
    routed = {(r.partition, r.offset): (r.date, r.zone, r.t)
              for r in M.route_messages(msgs).select(
                  "partition", "offset", "date", "zone",
                  F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()}
    rejected = {(r.partition, r.offset): (r.reason,) for r in M.rejected_messages(msgs).collect()}
    assert routed.keys().isdisjoint(rejected.keys())
    assert len(routed) + len(rejected) == len(expected)
    for key, want in expected.items():
        if len(want) == 1:
            assert rejected[key] == want, key
        else:
            date, zone, t = routed[key]
            assert (date, zone) == want[:2], key
            assert t == want[2].strftime("%Y-%m-%d %H:%M:%S.%f"), key


def test_reconciliation_balances(spark):
    out = M.landing_reconciliation(tables.sensor_messages(spark, data_dir("odd"))).collect()
    assert out and all(r.balanced for r in out)


def test_publish_round_trip(spark):
    lake = tables.lake_readings(spark, data_dir("odd"))
    encoded = M.encode_readings(lake.limit(500))
    back = M.decode_messages(encoded.select(
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "value"))
    originals = lake.limit(500).collect()
    decoded = back.collect()
    assert len(decoded) == len(originals)
    for o, d in zip(originals, decoded):
        for c in ("sensor_id", "road_id", "road_type", "zone", "vehicle_count", "event_time"):
            assert o[c] == d[c]
        for c in ("average_speed", "occupancy_rate"):
            if o[c] is None or o[c] != o[c]:
                # NaN has no JSON number form and is published as null.
                assert d[c] is None
            else:
                assert abs(o[c] - d[c]) <= 0.05


def test_payload_is_exactly_one_json_object(spark):
    # Made-up payloads, some of them deliberately broken.
    cases = {'{"a":1}': True, ' {"a":1} ': True, '{"a":1} trailing': False, '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False,
             '{"a":1}} x': False, '{"a":1}] {}': False, '{"a":1,"a":2}': True, '{"a":1},"b":{}': False, '[1]': False, '': False}
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    found = {row[0]: row[1] for row in rows.select("text", is_object(parsed(F.col("text")))).collect()}
    assert found == cases


def test_invalid_utf8_and_trailing_line_break(spark):
    # Made up: a payload with a broken byte, and a time followed by a line break.
    row = spark.range(1).select(payload_text(F.lit(bytearray(b"a\xffb"))), event_ts(F.lit("2025-01-01\n")), event_ts(F.lit("2025-01-01"))).first()
    assert row[0] == "a�b" and row[1] is None and row[2] is not None
