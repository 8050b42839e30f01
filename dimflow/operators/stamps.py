"""Projections that prepare a batch: control columns, stamps and first loads.

Each is a single ``select`` over the batch: no shuffle, no deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import as_column, c


@dataclass(frozen=True)
class Validity:
    """Names of the three control columns of a versioned (Type 2) table."""

    effective: str = "effective_date"
    end: str = "end_date"
    current: str = "is_current"


@dataclass(frozen=True)
class Audit:
    """Names of the audit columns; actor columns are used only with an actor."""

    created_at: str = "created_at"
    updated_at: str = "updated_at"
    created_by: str = "created_by"
    updated_by: str = "updated_by"


def set_columns(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Replace columns in place, or append them when missing, in one projection."""
    return df.withColumns(values)


def stamp_effective_date(batch: DataFrame, as_of, column: str = "effective_date") -> DataFrame:
    """Stamp the processing time, discarding any value the batch carried."""
    return set_columns(batch, {column: as_column(as_of).cast("timestamp")})


def add_audit_columns(batch: DataFrame, as_of, audit: Audit = Audit(), actor=None) -> DataFrame:
    """Creation and update times (and, given an actor, who) on every row."""
    stamp = as_column(as_of).cast("timestamp")
    values = {audit.created_at: stamp, audit.updated_at: stamp}
    if actor is not None:
        who = as_column(actor).cast("string")
        values.update({audit.created_by: who, audit.updated_by: who})
    return set_columns(batch, values)


def add_prev_columns(
    batch: DataFrame, columns: list[str], *, as_string: bool = True, prefix: str = "prev_"
) -> DataFrame:
    """Add ``prev_<c>`` only where the batch lacks it, so supplied values reach inserts.

    New columns are NULL strings (``as_string``) or NULLs of the column's own type.
    """
    types = {f.name: f.dataType for f in batch.schema.fields}
    missing = {}
    for col in columns:
        name = prefix + col
        if name not in types:
            missing[name] = F.lit(None).cast("string" if as_string else types[col])
    return set_columns(batch, missing) if missing else batch


def initial_load(
    batch: DataFrame,
    scd_type: int,
    *,
    as_of=None,
    validity: Validity = Validity(),
    prev_value_columns: list[str] | None = None,
    prev_as_string: bool = True,
    audit: Audit | None = None,
    actor=None,
) -> DataFrame:
    """Rows of a new table built from a batch, with no deduplication.

    Type 1 stores the batch unchanged. Type 2 opens a version per row at
    ``as_of`` (replacing same-named batch columns). Type 3 adds empty
    ``prev_<c>`` columns, replacing any the batch supplies. With ``audit``,
    both stamps (and actors, given one) are set to the processing time.
    """
    if scd_type not in (1, 2, 3):
        raise ValueError(f"scd_type must be 1, 2 or 3, not {scd_type!r}")
    out = batch
    if scd_type == 2:
        out = set_columns(
            out,
            {
                validity.effective: as_column(as_of).cast("timestamp"),
                validity.end: F.lit(None).cast("timestamp"),
                validity.current: F.lit(True),
            },
        )
    elif scd_type == 3:
        types = {f.name: f.dataType for f in out.schema.fields}
        out = set_columns(
            out,
            {
                f"prev_{n}": F.lit(None).cast("string" if prev_as_string else types[n])
                for n in (prev_value_columns or [])
            },
        )
    if audit is not None:
        out = add_audit_columns(out, as_of, audit, actor)
    return out


def current_rows(history: DataFrame, current: str = "is_current") -> DataFrame:
    """Rows whose current flag is true; false and NULL flags are left out."""
    return history.where(F.coalesce(c(current), F.lit(False)))
