"""Parsing of the ISO-8601 event_time text and UTC calendar helpers.

A reading's event_time is valid when it is a real calendar date YYYY-MM-DD,
optionally followed by one separator character and HH:MM, HH:MM:SS or
HH:MM:SS with a 3- or 6-digit fraction, optionally followed by +HH:MM, -HH:MM
or Z.  Without an offset the time is UTC; a bare date means midnight.

All helpers compute on epoch microseconds, so their answers do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.schema import RUSH_HOURS

EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:.(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{3}|\d{6}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _char(text: Column, pos) -> Column:
    return F.substring(text, pos, 1)


def event_ts(text: Column) -> Column:
    """The instant an event_time names, or null when it is invalid.

    One regular-expression test validates the shape; after it the parts sit
    at fixed positions, so they are cut out with substrings, which is several
    times cheaper than extracting regex groups.
    """
    n = F.length(text)
    # Offset: a trailing 'Z', or '+HH:MM' / '-HH:MM' as the last six
    # characters after a time.  The pattern reads a date followed by six such
    # characters as separator plus HH:MM, so a numeric offset needs n >= 22.
    has_z = F.endswith(text, F.lit("Z"))
    has_num_off = (n >= 22) & _char(text, n - 5).isin("+", "-") & (_char(text, n - 2) == ":")
    off_len = F.when(has_z, 1).when(has_num_off, 6).otherwise(0)
    body_len = n - off_len
    off_h = F.when(has_num_off, F.substring(text, n - 4, 2).cast("int")).otherwise(F.lit(0))
    off_m = F.when(has_num_off, F.substring(text, n - 1, 2).cast("int")).otherwise(F.lit(0))
    off_sign = F.when(has_num_off & (_char(text, n - 5) == "-"), F.lit(-1)).otherwise(F.lit(1))
    hh = F.when(body_len >= 16, F.substring(text, 12, 2)).otherwise(F.lit("00"))
    mi = F.when(body_len >= 16, F.substring(text, 15, 2)).otherwise(F.lit("00"))
    ss = F.when(body_len >= 19, F.substring(text, 18, 2)).otherwise(F.lit("00"))
    frac = F.when(body_len > 19, F.rpad(F.substring(text, F.lit(21), body_len - 20), 6, "0")) \
        .otherwise(F.lit("000000"))
    canonical = F.concat(F.substring(text, 1, 10), F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss,
                         F.lit("."), frac, F.lit("+00:00"))
    local = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    off_micros = off_sign * (off_h * 3600 + off_m * 60).cast("long") * 1_000_000
    valid = text.rlike(EVENT_TIME_PATTERN) & (off_h < 24) & (off_m < 60)
    return F.when(valid, F.timestamp_micros(F.unix_micros(local) - off_micros))


def local_date(text: Column, ts: Column) -> Column:
    """The leading calendar date of a valid event_time, in its own offset."""
    return F.when(ts.isNotNull(), F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0-23, of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * _MICROS_PER_HOUR)


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of the given length holding an instant."""
    size = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size)) * size)


def is_rush(hour: Column, rush_hours: list[int] | None = None) -> Column:
    """True in rush hours (UTC 7-9 and 17-19 unless told otherwise)."""
    return hour.isin(list(rush_hours or RUSH_HOURS))


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def with_time_fields(df, text_col: str = "event_time"):
    """Add event_ts, local_date, utc_hour and is_rush computed from event_time."""
    ts = event_ts(F.col(text_col))
    return (df.withColumn("event_ts", ts)
              .withColumn("local_date", local_date(F.col(text_col), F.col("event_ts")))
              .withColumn("utc_hour", utc_hour(F.col("event_ts")))
              .withColumn("is_rush", is_rush(F.col("utc_hour"))))


def _duck_group(col: str, idx: int) -> str:
    return f"regexp_extract({col}, '{EVENT_TIME_PATTERN}', {idx})"


def _duck_int(col: str, idx: int) -> str:
    return f"coalesce(try_cast(nullif({_duck_group(col, idx)}, '') AS BIGINT), 0)"


def duckdb_event_us(col: str) -> str:
    """DuckDB expression: epoch microseconds of a valid event_time, else NULL.

    The same validity rule as :func:`event_ts`, for reference SQL in tests.
    """
    hh, mi, ss = _duck_int(col, 2), _duck_int(col, 3), _duck_int(col, 4)
    frac = (f"coalesce(try_cast(nullif(rpad({_duck_group(col, 5)}, 6, '0'), '000000') AS BIGINT), 0)")
    off = _duck_group(col, 6)
    off_h = f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE try_cast(substr({off}, 2, 2) AS BIGINT) END)"
    off_m = f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE try_cast(substr({off}, 5, 2) AS BIGINT) END)"
    sign = f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    day = f"try_cast(substr({col}, 1, 10) AS DATE)"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{EVENT_TIME_PATTERN}') AND {day} IS NOT NULL"
        f" AND {hh} < 24 AND {mi} < 60 AND {ss} < 60 AND {off_h} < 24 AND {off_m} < 60"
        f" THEN epoch_us(CAST({day} AS TIMESTAMP)) + ({hh} * 3600 + {mi} * 60 + {ss}) * 1000000 + {frac}"
        f" - {sign} * ({off_h} * 3600 + {off_m} * 60) * 1000000 END)"
    )


def duckdb_ts(us: str) -> str:
    """DuckDB expression: a TIMESTAMPTZ from epoch microseconds."""
    return f"timezone('UTC', make_timestamp({us}))"


# Reference SQL fragment: the lake with event_us (epoch micros) and event_ts.
TIMED_LAKE_DUCKDB = (
    "lake AS (SELECT *, " + duckdb_event_us("event_time") + " AS event_us FROM lake_readings), "
    "tl AS (SELECT *, " + duckdb_ts("event_us") + " AS event_ts FROM lake)"
)
