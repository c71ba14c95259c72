"""Landing repair: land the topic messages that never reached the raw lake.

A write that fails silently leaves no trace in the topic or in the lake.  The
two are compared by what a reading says, since the lake keeps no offsets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.payload import DECODED_FIELDS_DUCKDB, ROUTED_MESSAGES_DUCKDB, reading_columns
from roadlens.operators.messages import landed_side, routed_frame
from roadlens.plans.landing import finish_landing, write_lines
from roadlens.schema import READING_FIELDS


def unlanded_messages(messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Routable messages whose reading is nowhere in the lake.

    ``partition``, ``offset``, ``date``, ``zone`` and ``payload``.  Readings are the
    same if all eight fields are, null being equal to null; one landed copy
    stands for all resends.

    The topic holds days and the lake years.  Only lake rows inside the messages'
    range of event times can match, so the scan is cut to that range and the
    older lake is neither read nor shuffled.
    """
    fields = [f"sent_{name}" for name in READING_FIELDS]
    routed = landed_side(routed_frame(messages).select(
        "partition", "offset", "date", "zone", "payload", "reason",
        *[column.alias(name) for column, name in zip(reading_columns(F.col("_doc")), fields)])).drop("reason")
    first, last = routed.agg(F.min("sent_event_time"), F.max("sent_event_time")).first()
    landed = (lake.filter(F.col("event_time").between(F.lit(first).cast("string"), F.lit(last).cast("string")))
              .select(*[F.col(name).alias(f"lake_{name}") for name in READING_FIELDS]))
    same = [F.col(name).eqNullSafe(F.col(f"lake_{field}")) for name, field in zip(fields, READING_FIELDS)]
    return routed.join(landed, same, "left_anti").drop(*fields)


def repair_landing(messages: DataFrame, lake: DataFrame, lake_root: str, report: str) -> DataFrame:
    """Land the missing messages under ``lake_root`` and return them.

    They are first written to ``report``, a new folder.  The landing copies that
    table, so both hold the same messages although the lake changes meanwhile.  A
    run that dies before its landing is finished has landed nothing, and the next
    one finds the same messages again.
    """
    spark, lake_root = messages.sparkSession, lake_root.rstrip("/")
    unlanded_messages(messages, lake).write.parquet(report)
    missing = spark.read.parquet(report)
    if not missing.isEmpty():
        landing = uuid.uuid4().hex
        write_lines(missing, f"{lake_root}/landing={landing}")
        finish_landing(spark, lake_root, landing)
    return missing


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

LANDING_REPAIR_SQL = "WITH " + ROUTED_MESSAGES_DUCKDB + f""",
sent AS (SELECT "partition", "offset", date, folder_zone, payload AS body, {DECODED_FIELDS_DUCKDB}
         FROM routed WHERE reason IS NULL)
SELECT "partition", "offset", date, folder_zone AS zone, body AS payload FROM sent
WHERE NOT EXISTS (SELECT 1 FROM lake_readings l WHERE """ + " AND ".join(
    f"l.{name} IS NOT DISTINCT FROM sent.{name}" for name in READING_FIELDS) + """)
"""
