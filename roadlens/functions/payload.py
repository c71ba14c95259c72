"""Decoding of topic payloads.

Payloads are parsed once into Spark's VARIANT type, which keeps the JSON type
of every field.  That lets a field of the wrong JSON type (a number sent as a
string, a fraction where an integer belongs, a number where text belongs)
become null while the rest of the reading survives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.functions.timefields import duckdb_event_us, duckdb_ts, event_ts
from roadlens.schema import READING_FIELDS

_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def payload_text(value: Column) -> Column:
    """The message value as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parsed(text: Column) -> Column:
    """The payload as a VARIANT, or null when it is not exactly one JSON value.

    The parser stops after the first value.  Text after it breaks the payload as
    an object's field or as an array's only element, so both must parse.
    """
    field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(element.isNotNull(), F.variant_get(field, "$.value", "variant"))


def is_object(doc: Column) -> Column:
    """True when the parsed payload is one JSON object."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "variant")


def _kind(doc: Column, name: str) -> Column:
    return F.schema_of_variant(_field(doc, name))


def field_present(doc: Column, name: str) -> Column:
    return _field(doc, name).isNotNull()


def field_is_null(doc: Column, name: str) -> Column:
    return F.is_variant_null(_field(doc, name))


def string_field(doc: Column, name: str) -> Column:
    """A text field; null when absent, JSON null or not a JSON string."""
    return F.when(_kind(doc, name) == "STRING", F.variant_get(doc, f"$.{name}", "string"))


def int_field(doc: Column, name: str) -> Column:
    """An integer field; null when absent, null, not a JSON integer or out of range."""
    return F.when(_kind(doc, name).isin(_INTEGER_KINDS),
                  F.try_variant_get(doc, f"$.{name}", "int"))


def double_field(doc: Column, name: str) -> Column:
    """A numeric field; null when absent, null or not a JSON number."""
    kind = _kind(doc, name)
    numeric = kind.isin(_INTEGER_KINDS + ["DOUBLE", "FLOAT"]) | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(doc, f"$.{name}", "double"))


def reading_columns(doc: Column) -> list[Column]:
    """The eight reading fields of a parsed payload, typed by the reading schema."""
    out = []
    for name in READING_FIELDS:
        if name == "vehicle_count":
            out.append(int_field(doc, name).alias(name))
        elif name in ("average_speed", "occupancy_rate"):
            out.append(double_field(doc, name).alias(name))
        else:
            out.append(string_field(doc, name).alias(name))
    return out


def folder_zone(doc: Column) -> Column:
    """The zone folder a payload lands in: the zone text as sent, 'unknown'
    when the field is absent and 'None' when it is JSON null."""
    zone = _field(doc, "zone")
    return (F.when(zone.isNull(), F.lit("unknown"))
             .when(F.is_variant_null(zone), F.lit("None"))
             .when(F.schema_of_variant(zone) == "STRING", F.variant_get(doc, "$.zone", "string"))
             .otherwise(F.to_json(zone)))


def with_routing(messages, value_col: str = "value"):
    """Add payload, doc, is_json_object, event_time text and event_ts.

    The result feeds both the landed and the rejected side of landing, so a
    message's fate is decided by one expression set.
    """
    df = messages.withColumn("payload", payload_text(F.col(value_col)))
    df = df.withColumn("_doc", parsed(F.col("payload")))
    df = df.withColumn("_is_object", is_object(F.col("_doc")))
    df = df.withColumn("_event_time", string_field(F.col("_doc"), "event_time"))
    df = df.withColumn("event_ts", event_ts(F.col("_event_time")))
    return df.withColumn(
        "reason",
        F.when(~F.col("_is_object"), F.lit("bad_json"))
         .when(F.col("event_ts").isNull(), F.lit("bad_event_time")))


# Reference SQL fragment: topic messages with payload text, object check,
# event_time text, event_us / event_ts and the routing decision (DuckDB).
ROUTED_MESSAGES_DUCKDB = (
    "m AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", decode(value) AS payload"
    " FROM sensor_messages), "
    "j AS (SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)"
    " AS is_obj FROM m), "
    "r AS (SELECT *, CASE WHEN is_obj AND json_type(payload, '$.event_time') = 'VARCHAR'"
    " THEN payload->>'$.event_time' END AS et FROM j), "
    "rt AS (SELECT *, __EVENT_US__ AS event_us FROM r), "
    "routed AS (SELECT *, __EVENT_TS__ AS event_ts,"
    " CASE WHEN NOT is_obj THEN 'bad_json' WHEN event_us IS NULL THEN 'bad_event_time' END AS reason,"
    " CASE WHEN is_obj AND event_us IS NOT NULL THEN substr(et, 1, 10) END AS date,"
    " CASE WHEN NOT is_obj OR event_us IS NULL THEN NULL"
    " WHEN json_type(payload, '$.zone') IS NULL THEN 'unknown'"
    " WHEN json_type(payload, '$.zone') = 'NULL' THEN 'None'"
    " WHEN json_type(payload, '$.zone') = 'VARCHAR' THEN payload->>'$.zone'"
    " ELSE json_extract(payload, '$.zone')::VARCHAR END AS folder_zone FROM rt)"
)


def _fill_routed() -> str:
    return (ROUTED_MESSAGES_DUCKDB.replace("__EVENT_US__", duckdb_event_us("et"))
            .replace("__EVENT_TS__", duckdb_ts("event_us")))


ROUTED_MESSAGES_DUCKDB = _fill_routed()

# Reference SQL: the eight reading fields of a payload that is a JSON object.
DECODED_FIELDS_DUCKDB = (
    "CASE WHEN json_type(payload, '$.sensor_id') = 'VARCHAR' THEN payload->>'$.sensor_id' END AS sensor_id, "
    "CASE WHEN json_type(payload, '$.road_id') = 'VARCHAR' THEN payload->>'$.road_id' END AS road_id, "
    "CASE WHEN json_type(payload, '$.road_type') = 'VARCHAR' THEN payload->>'$.road_type' END AS road_type, "
    "CASE WHEN json_type(payload, '$.zone') = 'VARCHAR' THEN payload->>'$.zone' END AS zone, "
    "CASE WHEN json_type(payload, '$.vehicle_count') IN ('BIGINT', 'UBIGINT')"
    " THEN try_cast(payload->>'$.vehicle_count' AS INTEGER) END AS vehicle_count, "
    "CASE WHEN json_type(payload, '$.average_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    " THEN try_cast(payload->>'$.average_speed' AS DOUBLE) END AS average_speed, "
    "CASE WHEN json_type(payload, '$.occupancy_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    " THEN try_cast(payload->>'$.occupancy_rate' AS DOUBLE) END AS occupancy_rate, "
    "CASE WHEN json_type(payload, '$.event_time') = 'VARCHAR' THEN payload->>'$.event_time' END AS event_time"
)
