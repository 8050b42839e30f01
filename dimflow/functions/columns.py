"""Column helpers shared by every operator.

Names are always backtick-quoted, so columns such as ``home city`` or
``a.b`` work everywhere without reaching the SQL parser unquoted.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix given to every batch column while it is joined to the table, so that
# table and batch columns never share a name inside one plan.
SOURCE_PREFIX = "__src_"
# Marker columns: non-NULL exactly when the row came from that side of a join.
TARGET_FLAG = "__in_target"
SOURCE_FLAG = "__in_source"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """A column of the target (or of a single DataFrame) by exact name."""
    return F.col(quote(name))


def s(name: str) -> Column:
    """A column of the batch side of a merge join, by the batch's own column name."""
    return F.col(quote(SOURCE_PREFIX + name))


def any_of(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def all_of(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def is_true(col: Column) -> Column:
    """NULL-proof truth test: NULL counts as false."""
    return F.coalesce(col, F.lit(False))


def timestamp_literal(value: _dt.datetime | str) -> Column:
    """A timestamp literal for an instant.

    Naive datetimes and strings are read as UTC, whatever the session time zone,
    so processing times given by callers never shift with the cluster's zone.
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def as_column(value) -> Column:
    """A literal, unless the value already is a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        return timestamp_literal(value)
    return F.lit(value)
