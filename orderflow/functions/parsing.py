"""Tolerant typing of landing text.

Each converter returns NULL for text it does not accept instead of failing the
row, so one bad cell never costs the other fields of its event. The accepted
forms are stated as patterns and checked before Spark converts the value, which
keeps the result independent of the session's ANSI setting and time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly yyyy-MM-ddTHH:mm:ssZ, whole seconds, UTC.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
# An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A plain or exponent decimal with an optional d or f suffix, or NaN, inf, Infinity.
DOUBLE_PATTERN = (
    r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"
    r"|^(?i)(nan|[+-]?inf|[+-]?infinity)$"
)

# The 'X' offset letter reads the trailing Z as UTC whatever the session zone.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Text in the exact ``yyyy-MM-ddTHH:mm:ssZ`` form with a real date, else NULL."""
    c = _as_column(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN),
                  F.try_to_timestamp(c, F.lit(_TIMESTAMP_FORMAT)))


def parse_int(c: Column | str) -> Column:
    """A signed decimal integer within 32 bits, surrounding spaces ignored, else NULL."""
    trimmed = F.trim(_as_column(c))
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """A plain or exponent decimal, NaN or infinity, with an optional d/f suffix, else NULL."""
    c = _as_column(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def parser_for(field: str):
    """The converter that types landing ``field``, or None for text fields."""
    from orderflow.schemas import INT_FIELDS, MONEY_FIELDS, TIMESTAMP_FIELDS

    if field in TIMESTAMP_FIELDS:
        return parse_timestamp
    if field in INT_FIELDS:
        return parse_int
    if field in MONEY_FIELDS:
        return parse_double
    return None
