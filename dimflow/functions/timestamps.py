"""Strict parsing of text timestamps from legacy exports.

A bound is accepted only in one of three exact shapes, with no trimming:
``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd`` (midnight).
It must name a real calendar date and time; it is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import c

# The three accepted shapes; the time part is optional and separated by a
# space or a 'T'. Hours 00-23, minutes and seconds 00-59.
_SHAPE = r"^\d{4}-\d{2}-\d{2}(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_DATE_ONLY = 10


def parse_strict_timestamp(text: Column) -> Column:
    """The instant a bound names, or NULL when it is not a valid bound.

    NULL input also gives NULL; use :func:`is_valid_bound` to tell the two apart.
    """
    # With the zone in the text, the session's own plays no part.
    rest = F.when(F.length(text) == _DATE_ONLY, "T00:00:00Z").otherwise("Z")
    return F.when(text.rlike(_SHAPE), F.concat(text, rest).try_cast("timestamp"))


def is_valid_bound(text: Column) -> Column:
    """NULL, or a real date and time in one of the accepted shapes."""
    return text.isNull() | parse_strict_timestamp(text).isNotNull()


def bound_column(name: str) -> Column:
    return parse_strict_timestamp(c(name))
