"""Date parsing for the two feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_unicode

# Sales date layouts, tried in this order; single letters accept unpadded fields.
SALES_DATE_PATTERNS = (
    "yyyy/M/d H:m:s",
    "yyyy-M-d'T'H:m:s'Z'",
    "yyyy-M-d'T'H:m:s",
    "yyyy-M-d H:m:s",
    "M-d-yyyy",
    "yyyy-M-d",
)

# The shape of text each sales layout can match: a four-digit year and one or
# two digits for every other field.  The shapes exclude one another, so the
# first layout whose shape fits is the only one that can parse the text.
_SALES_DATE_SHAPES = (
    r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$",
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z$",
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$",
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$",
    r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$",
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
)

# Customer join date layouts: exact, zero-padded; the time part is dropped.
JOIN_DATE_PATTERNS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
)


def _first_match(text: Column, patterns) -> Column:
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in patterns])


def parse_sales_date(c: Column) -> Column:
    """Zoneless timestamp from the first sales layout that matches the whole text.

    'Z' is a literal letter, not a zone: no shift is applied.  Impossible dates,
    offsets and any other text give NULL.  The session zone must be UTC so that
    the parsed instant maps back to the same wall-clock time.
    """
    text = strip_unicode(c)
    # Dispatch on the shape first: a failed parse attempt costs an exception.
    parsed = F.when(F.lit(False), F.lit(None).cast("timestamp"))
    for shape, pattern in zip(_SALES_DATE_SHAPES, SALES_DATE_PATTERNS):
        parsed = parsed.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))
    return parsed.cast("timestamp_ntz")


def parse_join_date(c: Column) -> Column:
    """Date from one of the three exact customer layouts, else NULL."""
    return F.to_date(_first_match(c, JOIN_DATE_PATTERNS))
