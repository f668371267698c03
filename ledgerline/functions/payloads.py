"""Raw JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# From the end of the last match: anything that is no number (strings whole), then one JSON number.
_NEXT_NUMBER = (r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![0-9.eE+-])')


def numbers_as_text(payload: Column) -> Column:
    """The payload with every number in quotes, so that a text field gets it as written.

    Spark's JSON reader prints numbers anew (1.50 as 1.5, 12345678.5 as 1.23456785E7).
    """
    return F.regexp_replace(payload, _NEXT_NUMBER, '$1"$2"')


def is_json_object(payload: Column) -> Column:
    """True for exactly one JSON object; false for NULL, blanks, other values and text after the object."""
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.coalesce(payload.rlike(r"^[ \t\r\n]*\{") & alone, F.lit(False))
