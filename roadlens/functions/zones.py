"""Zone text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.schema import ZONES

# Blanks and tabs that sensors leave around zone names.
_EDGE_SPACE = r"^[ \t]+|[ \t]+$"


def trimmed(zone: Column) -> Column:
    """Zone text with surrounding blanks and tabs removed."""
    return F.regexp_replace(zone, _EDGE_SPACE, "")


def canonical_zone(zone: Column) -> Column:
    """The known zone name a raw zone text stands for, ignoring case and
    surrounding blanks and tabs; null when it names none."""
    key = F.lower(trimmed(zone))
    expr = F.lit(None).cast("string")
    for name in reversed(ZONES):
        expr = F.when(key == name.lower(), F.lit(name)).otherwise(expr)
    return expr


def normalised_zone(zone: Column) -> Column:
    """The canonical name when there is one, otherwise the trimmed text."""
    return F.coalesce(canonical_zone(zone), trimmed(zone))


# Spark reads a folder of this name, which it also gives to empty text, as null.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def zone_folder(zone: Column) -> Column:
    """The folder name a zone text is stored under.

    It is the text itself; texts that Spark would read back as null, and those
    that begin with the mark itself, get a leading ``=``.
    """
    marked = (zone == "") | (zone == _NULL_FOLDER) | zone.startswith("=")
    return F.when(marked, F.concat(F.lit("="), zone)).otherwise(zone)


def zone_of_folder(folder: Column) -> Column:
    """The zone text stored under a folder name."""
    return F.when(folder.startswith("="), F.substring(folder, 2, 1 << 30)).otherwise(folder)


# The canonical zone of column zone, for reference SQL in tests.
CANONICAL_ZONE_DUCKDB = ("CASE lower(regexp_replace(zone, '^[ \\t]+|[ \\t]+$', '', 'g')) "
                         + " ".join(f"WHEN '{name.lower()}' THEN '{name}'" for name in ZONES) + " END")
