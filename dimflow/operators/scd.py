"""Slowly changing dimension merges, as pure DataFrame transformations.

* :func:`scd1` overwrites values (Type 1).
* :func:`scd2` keeps dated versions (Type 2), either with full history
  (``mode="history"``: a changed current row is closed with its old values and
  a successor opens) or closing in place (``mode="close_in_place"``: the
  changed row takes the new values and is closed, with no successor).
* :func:`scd3` keeps the previous value beside the current one (Type 3), with
  three rules for when ``prev_<c>`` moves (``per_column``, ``row``, ``prev_only``).

Every function takes the table and a batch holding each key at most once and
returns every row of the merged table; nothing is written. The processing time
``as_of`` is a single literal for the whole merge.

With ``in_order`` the batch holds the changes of many batches, described in
:mod:`dimflow.operators.backlog`, which are merged one after another; the result has the
rows of every version. Times, and actors if ``actor`` is true, are then each batch's own.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    SOURCE_FLAG,
    SOURCE_PREFIX,
    all_of,
    as_column,
    c,
    column_differs,
    is_true,
    keys_equal,
    quote,
    row_differs,
    s,
)
from .backlog import ACTOR, AS_OF, Side, history_in_order, merge_in_order, overwrite_in_order
from .matching import key_present, merge, prefix_source
from .stamps import Audit, Validity

Condition = str | Column | Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def _condition(cond: Condition) -> Column:
    """A caller's update condition: SQL text over ``source.*`` and ``target.*``,
    a Column over :func:`c`/:func:`s`, or a function of (table column getter,
    batch column getter)."""
    if isinstance(cond, str):
        return F.expr(_SIDES.sub(_side_column, cond))
    return cond(c, s) if callable(cond) else cond


# String literals, which stay as they are, or a column of one side.
_SIDES = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\b(source|target)\.(`(?:[^`]|``)+`|\w+)""", re.IGNORECASE)


def _side_column(found: re.Match) -> str:
    side, name = found.groups()
    if side is None:
        return found.group()
    name = name[1:-1].replace("``", "`") if name[0] == "`" else name
    return quote(SOURCE_PREFIX + name if side.lower() == "source" else name)


def _default_tracked(target: DataFrame, source: DataFrame, keys: list[str], control: set[str]) -> list[str]:
    """All non-key, non-control columns the batch and the table share."""
    return [n for n in source.columns if n in target.columns and n not in keys and n not in control]


def _audit_names(audit: Audit | None, actor) -> set[str]:
    if audit is None:
        return set()
    names = {audit.created_at, audit.updated_at}
    if actor is not None:
        names |= {audit.created_by, audit.updated_by}
    return names


def _with_actor_columns(target: DataFrame, audit: Audit | None, actor) -> DataFrame:
    """Add NULL actor columns to a table that lacks them, when an actor is given."""
    if audit is None or actor is None:
        return target
    missing = {
        n: F.lit(None).cast("string")
        for n in (audit.created_by, audit.updated_by)
        if n not in target.columns
    }
    return target.withColumns(missing) if missing else target


def _update_stamps(audit: Audit | None, as_of, actor) -> dict[str, Column]:
    if audit is None:
        return {}
    out = {audit.updated_at: as_column(as_of)}
    if actor is not None:
        out[audit.updated_by] = as_column(actor)
    return out


def _insert_stamps(audit: Audit | None, as_of, actor) -> dict[str, Column]:
    if audit is None:
        return {}
    out = {audit.created_at: as_column(as_of), audit.updated_at: as_column(as_of)}
    if actor is not None:
        out[audit.created_by] = as_column(actor)
        out[audit.updated_by] = as_column(actor)
    return out


def _of_batch(new: Side, actor) -> tuple[Column, Column | None]:
    """The time of a change's own batch and, if wanted, who ran it."""
    return new(AS_OF), new(ACTOR) if actor else None


def scd1(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    update_columns: list[str] | None = None,
    *,
    as_of=None,
    audit: Audit | None = None,
    actor=None,
    touch_updated: bool = True,
    decision_column: str | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Type 1: matched rows take the batch's values, new keys are inserted.

    There is no change test: every matched row is assigned, NULLs included.
    ``update_columns=None`` means every shared non-key column; ``[]`` means
    insert only. With ``audit``, inserts get both stamps and, if
    ``touch_updated``, updated rows get a new update stamp (and actor).
    Every copy of a key the table holds twice is updated. ``decision_column``
    adds what happened to each row, as in :func:`merge`.
    """
    target = _with_actor_columns(target, audit, actor)
    control = _audit_names(audit, actor)
    if update_columns is None:
        update_columns = _default_tracked(target, source, keys, control)

    def rules(old: Side, new: Side) -> dict:
        stamps = (audit, *(_of_batch(new, actor) if in_order else (as_of, actor)))
        update_set = {n: new(n) for n in update_columns}
        if update_columns and touch_updated:
            update_set.update(_update_stamps(*stamps))
        return {"update_when": None if update_columns else F.lit(False), "update_set": update_set,
                "insert_values": _insert_stamps(*stamps)}

    if in_order and update_columns:
        return overwrite_in_order(target, source, keys, lambda new: rules(c, new)["update_set"], lambda new: rules(c, new)["insert_values"])
    if in_order:
        return merge_in_order(target, source, keys, rules)
    return merge(target, source, keys, **rules(c, s), decision_column=decision_column)


def scd2(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    tracked: list[str] | None = None,
    *,
    as_of=None,
    mode: str = "history",
    validity: Validity = Validity(),
    audit: Audit | None = None,
    actor=None,
    condition: Condition | None = None,
    null_safe: bool = True,
    archived: DataFrame | None = None,
    full_extract: bool = False,
    decision_column: str | None = None,
    in_order: bool = False,
    first_extract: Column | None = None,
) -> DataFrame:
    """Type 2 merge; see the module docstring for the two modes.

    The change test is ``condition`` when given, else a difference in any
    ``tracked`` column (null-safe unless ``null_safe=False``). Only current rows
    (flag true) are tested. ``close_in_place`` inserts only keys the table does
    not hold at all, so a key whose rows are all closed stays frozen.
    ``history`` adds a successor when a current row closed or the key has no
    current row. ``archived`` has closed rows of the table that ``target`` leaves
    out; they are not returned. With ``full_extract`` the batch names every live key,
    so current rows of other keys close too (``history`` only; rows with a NULL key
    stay). ``decision_column`` adds what happened to each row,
    as in :func:`merge`; a successor is an insert. With ``in_order``, full extracts need
    the first batch in ``first_extract``, and a ``condition`` can't be given.
    """
    if mode not in ("history", "close_in_place"):
        raise ValueError(f"unknown Type 2 mode {mode!r}")
    if full_extract and mode != "history":
        raise ValueError("only a merge that keeps history can take full extracts")
    target = _with_actor_columns(target, audit, actor)
    control = {validity.effective, validity.end, validity.current} | _audit_names(audit, actor)
    if tracked is None:
        tracked = _default_tracked(target, source, keys, control)
    if not tracked and condition is None:
        raise ValueError("a Type 2 merge needs tracked columns or a condition")

    def opening(as_of, actor) -> dict[str, Column]:
        return {
            validity.effective: as_column(as_of).cast("timestamp"),
            validity.end: F.lit(None).cast("timestamp"),
            validity.current: F.lit(True),
            **_insert_stamps(audit, as_of, actor),
        }

    def ending(as_of, actor) -> dict[str, Column]:
        stamp = as_column(as_of).cast("timestamp")
        return {validity.end: stamp, validity.current: F.lit(False), **_update_stamps(audit, as_of, actor)}

    if in_order:
        if condition is not None or full_extract != (first_extract is not None):
            raise ValueError("batches merged in order take no condition, and full extracts need the first of them")

        def differs(old: Side, new: Side) -> Column:
            return row_differs(tracked, null_safe, old, new)

        if mode == "history":
            if not null_safe:
                raise ValueError("batches merged in order with full history compare NULL as a value")
            return history_in_order(target, source, keys, tracked, lambda new: opening(*_of_batch(new, actor)),
                                    lambda new: ending(*_of_batch(new, actor)), is_true(c(validity.current)), first_extract)

        def rules(old: Side, new: Side) -> dict:
            at = _of_batch(new, actor)
            return {"update_when": is_true(old(validity.current)) & differs(old, new),
                    "update_set": {**{n: new(n) for n in tracked}, **ending(*at)}, "insert_values": opening(*at)}

        return merge_in_order(target, source, keys, rules, archived)

    if as_of is None:
        raise ValueError("a Type 2 merge needs the time it is done at")
    changed = _condition(condition) if condition is not None else row_differs(tracked, null_safe)
    opened, closing = opening(as_of, actor), ending(as_of, actor)
    if mode == "close_in_place":
        # Only current rows can change, so only they meet the batch; closed
        # rows pass through, and those with a key of the batch only block
        # inserts: a key whose rows are all closed stays frozen.
        is_current = is_true(c(validity.current))
        current = target.where(is_current)
        closed_rows = target.where(~is_current).select(*[c(k) for k in keys])
        if archived is not None:
            closed_rows = closed_rows.unionByName(archived.select(*[c(k) for k in keys]))
        frozen = key_present(closed_rows.join(source.select(*[c(k) for k in keys]), keys, "left_semi"), keys)
        frozen = frozen.withColumn("__frozen", F.lit(True))
        marked = source.join(frozen, keys, "left")
        merged = merge(
            current,
            marked,
            keys,
            update_when=is_true(changed),
            update_set={**{n: s(n) for n in tracked}, **closing},
            insert_values=opened,
            insert_when=s("__frozen").isNull(),
            decision_column=decision_column,
        )
        passing = target.where(~is_current)
        return (passing.withColumn(decision_column, F.lit("target_only")) if decision_column else passing).unionByName(merged)
    return _scd2_history(target, source, keys, is_true(changed), opened, closing, validity, full_extract, decision_column)


def _scd2_history(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    changed: Column,
    opened: dict[str, Column],
    closing: dict[str, Column],
    validity: Validity,
    full_extract: bool,
    decision_column: str | None,
) -> DataFrame:
    """History-keeping Type 2.

    Closed, NULL-flag and NULL-key rows pass straight through. Current rows are
    left-joined to the batch and close where they differ. A batch row opens a
    successor if a current row of its key closed or the key has none, so a key
    gets one new version however many current rows it had. Batch rows with a
    repeated key each open their own.
    """
    is_current = is_true(c(validity.current))
    key_ok = all_of([c(k).isNotNull() for k in keys])
    met_batch = F.col(SOURCE_FLAG).isNotNull()

    def labelled(label: Column) -> list[Column]:
        return [label.alias(decision_column)] if decision_column else []

    passing = target.where(~is_current | ~key_ok).select("*", *labelled(F.lit("target_only")))
    fields = target.schema.fields
    src = prefix_source(source)
    joined = target.where(is_current & key_ok).join(src, keys_equal(keys), "left")
    closes = ~met_batch | changed if full_extract else met_batch & changed
    kept = joined.select(
        *[
            F.when(closes, closing[f.name].cast(f.dataType)).otherwise(c(f.name)).alias(f.name)
            if f.name in closing
            else c(f.name)
            for f in fields
        ],
        *labelled(F.when(closes, "update").when(met_batch, "unchanged").otherwise("target_only")),
    )
    # One row per batch key that has a current row, no more than the batch holds.
    met = (
        joined.where(met_batch)
        .groupBy(*[s(k).alias(f"__met_{i}") for i, k in enumerate(keys)])
        .agg(F.max(closes).alias("__closed"))
    )
    same_key = all_of([s(k) == F.col(f"__met_{i}") for i, k in enumerate(keys)])
    source_cols = set(source.columns)
    fresh = src.join(met, same_key, "left").where(is_true(F.coalesce("__closed", F.lit(True)))).select(
        *[
            (
                opened[f.name]
                if f.name in opened
                else s(f.name)
                if f.name in source_cols
                else F.lit(None)
            ).cast(f.dataType).alias(f.name)
            for f in fields
        ],
        *labelled(F.lit("insert")),
    )
    return passing.unionByName(kept).unionByName(fresh)


def scd3(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    tracked: list[str] | None = None,
    prev_value_columns: list[str] | None = None,
    *,
    mode: str = "per_column",
    as_of=None,
    audit: Audit | None = None,
    actor=None,
    current: str | None = "is_current",
    prev_as_string: bool = False,
    null_safe: bool | None = None,
    condition: Condition | None = None,
    decision_column: str | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Type 3 merge keeping ``prev_<c>`` beside each column ``c`` of ``prev_value_columns``.

    Modes:

    * ``per_column``: a row updates when any tracked or previous-value column
      differs (null-safe by default); each ``prev_<c>`` takes the old ``c``
      only when ``c`` itself differs.
    * ``row``: a row updates when any tracked column differs (plain inequality
      by default) and every ``prev_<c>`` takes the old ``c``.
    * ``prev_only``: only the previous-value columns trigger and change, and
      only on rows whose ``current`` flag is true.

    ``prev_<c>`` columns the table lacks are added first, typed as ``c``
    (or as strings with ``prev_as_string``), NULL on existing rows. Those the
    batch lacks are NULL on inserted rows; supplied ones reach inserts as given.
    A ``condition`` replaces the test for when a row updates. Inserted rows get ``current`` true in ``per_column`` and ``prev_only`` modes.
    ``decision_column`` adds what happened to each row, as in :func:`merge`.
    """
    if mode not in ("per_column", "row", "prev_only"):
        raise ValueError(f"unknown Type 3 mode {mode!r}")
    prev_value_columns = list(prev_value_columns or [])
    if null_safe is None:
        null_safe = mode == "per_column"
    target_types = {f.name: f.dataType for f in target.schema.fields}
    missing = {
        f"prev_{n}": F.lit(None).cast("string" if prev_as_string else target_types[n])
        for n in prev_value_columns
        if f"prev_{n}" not in target_types
    }
    if missing:
        target = target.withColumns(missing)
    target = _with_actor_columns(target, audit, actor)
    prev_names = {f"prev_{n}" for n in prev_value_columns}
    control = prev_names | _audit_names(audit, actor) | ({current} if current else set())
    if tracked is None:
        tracked = _default_tracked(target, source, keys, control)
    has_flag = current is not None and current in target.columns
    if not (prev_value_columns if mode == "prev_only" else tracked):
        raise ValueError("a Type 3 merge needs columns to test for changes")

    if in_order and condition is not None:
        raise ValueError("batches merged in order take no condition")
    if mode == "prev_only":
        assigned = list(prev_value_columns)
    else:
        assigned = list(dict.fromkeys(tracked + (prev_value_columns if mode == "per_column" else [])))
    prev_types = {f.name: f.dataType for f in target.schema.fields if f.name in prev_names}

    def rules(old: Side, new: Side) -> dict:
        stamps = (audit, *(_of_batch(new, actor) if in_order else (as_of, actor)))
        trigger = _condition(condition) if condition is not None else row_differs(assigned, null_safe, old, new)
        if mode == "prev_only" and has_flag:
            trigger = is_true(old(current)) & trigger
        update_set: dict[str, Column] = {n: new(n) for n in assigned}
        for n in prev_value_columns:
            old_value = old(n).cast(prev_types[f"prev_{n}"])
            if mode == "per_column":
                update_set[f"prev_{n}"] = F.when(column_differs(n, null_safe, old, new), old_value).otherwise(old(f"prev_{n}"))
            else:
                update_set[f"prev_{n}"] = old_value
        update_set.update(_update_stamps(*stamps))
        insert_values = _insert_stamps(*stamps)
        if has_flag and mode != "row":
            insert_values[current] = F.lit(True)
        return {"update_when": trigger, "update_set": update_set, "insert_values": insert_values}

    if in_order:
        return merge_in_order(target, source, keys, rules)
    return merge(target, source, keys, **rules(c, s), decision_column=decision_column)
