"""Many batches merged at once, giving the rows of every version in between.

Batches act on each key on its own, so the changes of a key are put in order and
applied to its rows one after another, while all keys are worked on side by side.
The cost follows the number of rows and changes, not batches times rows.

A row of the result holds in the versions from :data:`SINCE` (NULL: all) to before
:data:`UNTIL` (NULL: it still holds). :data:`ACTION` is 'insert' or 'update', what the
batch of the version :data:`SINCE` did to it, and :data:`BATCH` that batch's id.

``changes`` holds each key at most once per batch, with ``batch_id``, the batch's
:data:`VERSION`, :data:`AS_OF` and :data:`ACTOR`, and for full extracts also :data:`TURN`
(1, 2, ... over the batches with rows) and the batch that follows, in :data:`NEXT`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ..functions import SOURCE_FLAG, SOURCE_PREFIX, TARGET_FLAG, all_of, c, is_true, keys_equal, s
from ..sources.tables import ACTION, SINCE, UNTIL
from .fold import ACTOR, AS_OF
from .matching import prefix_source

VERSION, TURN, NEXT = "__version", "__turn", "__next"
BATCH = "__batch"
_CHANGES = "__changes"
#: A change's place among those of its key, the one before it, the first one, and when what it says ends.
_PLACE, _BEFORE, _FIRST, _END = "__place", "__before", "__first", "__end"
#: The first full extract after a change that lacks its key, the same of the change before it, and of the key's last.
_GONE, _MISSED, _LAST = "__gone", "__missed", "__last"
#: A current row's number among those of its key, whether these differ, and what comes of it.
_COPY, _MIXED, _HELD, _UNTIL, _OPENS = "__copy", "__mixed", "__held", "__ends", "__opens"
#: What a change and :data:`NEXT` say of a batch.
OF_BATCH = [VERSION, AS_OF, ACTOR, "batch_id"]

#: Gives a column of one side of a merge by its name.
Side = Callable[[str], Column]


def _nullable(target: DataFrame) -> StructType:
    """A row of the result, whose columns may all be NULL."""
    own = [StructField(f.name, f.dataType) for f in target.schema.fields]
    return StructType([*own, StructField(SINCE, IntegerType()), StructField(UNTIL, IntegerType()),
                       StructField(ACTION, StringType()), StructField(BATCH, LongType())])


def _row(kind: StructType, values: dict[str, Column]) -> Column:
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in kind.fields]
    return F.struct(*columns).cast(kind)


def _in_order(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with its changes by version, at most one per batch."""
    needed = {*target.columns, *OF_BATCH} - {VERSION, *keys}
    own = [VERSION, *[n for n in changes.columns if n in needed]]
    rows = changes.groupBy(*[c(k).alias(f"__src_{k}") for k in keys])
    return rows.agg(F.sort_array(F.collect_list(F.struct(*[c(n) for n in own]))).alias(_CHANGES)).withColumn(SOURCE_FLAG, F.lit(True))


def _unfolded(rows: DataFrame) -> DataFrame:
    """Every row of the lists, none of which is empty. Spark would work out a list
    once more to test that, if this were not an outer generator."""
    return rows.select(F.inline_outer("__rows"))


def _inserted(target: DataFrame, changes: DataFrame, keys: list[str], new: Side, values: dict[str, Column]) -> dict[str, Column]:
    """The columns of a row that a change adds to the table."""
    own = {n: s(n) if n in keys else new(n) for n in target.columns if n in changes.columns}
    return own | values | {SINCE: new(VERSION), ACTION: F.lit("insert"), BATCH: new("batch_id")}


def merge_in_order(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    rules: Callable[[Side, Side], dict],
    frozen: DataFrame | None = None,
) -> DataFrame:
    """:func:`dimflow.operators.matching.merge` for every batch of ``changes``, one after another.

    ``rules`` gives the ``update_when``, ``update_set`` and ``insert_values`` of that
    function for a table row and a change. Keys of ``frozen`` are not inserted.
    """
    kind = _nullable(target)
    has_key = all_of([c(k).isNotNull() for k in keys])
    source = _in_order(target, changes, keys)
    if frozen is not None:
        held = frozen.select(*[c(k).alias(f"__held_{i}") for i, k in enumerate(keys)]).distinct().withColumn("__frozen", F.lit(True))
        source = source.join(held, all_of([s(k) == c(f"__held_{i}") for i, k in enumerate(keys)]), "left")
    joined = target.where(has_key).withColumn(TARGET_FLAG, F.lit(True)).join(source, keys_equal(keys), "full")
    stored = c(TARGET_FLAG).isNotNull()
    if frozen is not None:
        joined = joined.where(stored | c("__frozen").isNull())

    def first(name: str) -> Column:
        return F.get(c(_CHANGES), F.lit(0))[name]

    def step(rows: Column, change: Column) -> Column:
        def old(name: str) -> Column:
            return F.element_at(rows, -1)[name]

        def new(name: str) -> Column:
            return change[name]

        rule = rules(old, new)
        values = {n: old(n) for n in target.columns} | rule["update_set"]
        values |= {SINCE: new(VERSION), ACTION: F.lit("update"), BATCH: new("batch_id")}
        after = F.concat(rows, F.array(_row(kind, values)))
        when = rule.get("update_when")
        return after if when is None else F.when(is_true(when), after).otherwise(rows)

    inserted = _inserted(target, changes, keys, first, rules(c, first)["insert_values"])
    start = F.when(stored, _row(kind, {n: c(n) for n in target.columns})).otherwise(_row(kind, inserted))
    left = F.when(stored, c(_CHANGES)).otherwise(F.slice(c(_CHANGES), 2, F.greatest(F.size(_CHANGES), F.lit(1))))

    def ended(rows: Column) -> Column:
        return F.transform(rows, lambda row, i: row.withField(UNTIL, F.get(rows, i + 1)[SINCE]))

    rows = F.when(c(_CHANGES).isNull(), F.array(start)).otherwise(F.aggregate(left, F.array(start).cast(ArrayType(kind)), step, ended))
    passing = target.where(~has_key).select(F.array(_row(kind, {n: c(n) for n in target.columns})).alias("__rows"))
    return _unfolded(joined.select(rows.alias("__rows")).unionByName(passing))


def overwrite_in_order(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    update_set: Callable[[Side], dict[str, Column]],
    insert_values: Callable[[Side], dict[str, Column]],
) -> DataFrame:
    """:func:`merge_in_order` where every change overwrites the same columns, whatever they held.

    A row after a change then depends on that change and the row the key began with, so
    no list of versions is built.
    """
    kind = _nullable(target)
    has_key = all_of([c(k).isNotNull() for k in keys])
    order = Window.partitionBy(*[c(k) for k in keys]).orderBy(c(VERSION))
    updated = update_set(s)
    kept = [n for n in changes.columns if n in target.columns and n not in keys and n not in updated]
    source = changes.select(*[c(n) for n in changes.columns if n in target.columns or n in OF_BATCH], F.row_number().over(order).alias(_PLACE),
                            F.lead(c(VERSION)).over(order).alias(_END), F.first(F.struct(*[c(n) for n in [*kept, *OF_BATCH]])).over(order).alias(_FIRST))
    joined = target.where(has_key).withColumn(TARGET_FLAG, F.lit(True)).join(prefix_source(source), keys_equal(keys), "full")
    stored, met = c(TARGET_FLAG).isNotNull(), c(SOURCE_FLAG).isNotNull()

    def first(name: str) -> Column:
        return s(_FIRST)[name]

    begun = {n: first(n) for n in kept} | {k: s(k) for k in keys} | insert_values(first)
    held = {n: c(n) for n in target.columns}
    after = {n: F.when(stored, c(n)).otherwise(begun.get(n, F.lit(None))) for n in target.columns} | updated
    after |= {SINCE: s(VERSION), UNTIL: s(_END), ACTION: F.when(stored | (s(_PLACE) > 1), "update").otherwise("insert"), BATCH: s("batch_id")}
    before = F.when(stored & (~met | (s(_PLACE) == 1)), _row(kind, held | {UNTIL: s(VERSION)}))
    return _listed(joined, [before, F.when(met, _row(kind, after))], keys).unionByName(_passing(target.where(~has_key), kind))


def _listed(rows: DataFrame, found: list[Column], keys: list[str]) -> DataFrame:
    """The rows in some columns, as far as these are not NULL. No row lacks a key."""
    return rows.select(F.inline(F.array(*found))).where(c(keys[0]).isNotNull())


def _passing(target: DataFrame, kind: StructType) -> DataFrame:
    """Rows that no batch can change."""
    return target.select(*[(c(f.name) if f.name in target.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in kind.fields])


def _turns(changes: DataFrame, keys: list[str], tracked: list[str], extracts: bool) -> DataFrame:
    """Each key's first change and those that differ from the one before them, with the batch at which what they say ends.

    With full ``extracts`` it also ends at the first batch that lacks the key.
    """
    order = Window.partitionBy(*[c(k) for k in keys]).orderBy(c(VERSION))
    values, batch = F.struct(*[c(n) for n in tracked]), F.struct(*[c(n) for n in OF_BATCH])
    rows = changes.withColumns({_PLACE: F.row_number().over(order), _BEFORE: F.lag(values).over(order)})
    turned = (c(_PLACE) == 1) | ~values.eqNullSafe(c(_BEFORE))
    if not extracts:
        return rows.where(turned).withColumn(_END, F.lead(batch).over(order)).drop(_BEFORE)
    follows = F.coalesce(F.lead(c(TURN)).over(order) == c(TURN) + 1, F.lit(False))
    rows = rows.withColumn(_GONE, F.when(~follows, c(NEXT)))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({_MISSED: F.lag(c(_GONE)).over(order), _LAST: F.last(c(_GONE)).over(whole)})
    starts = rows.where(turned | c(_MISSED).isNotNull())
    end = F.coalesce(F.lead(F.coalesce(c(_MISSED), batch)).over(order), c(_LAST))
    return starts.withColumn(_END, end).drop(_BEFORE, _GONE, _MISSED, _LAST, NEXT)


def history_in_order(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    tracked: list[str],
    opened: Callable[[Side], dict[str, Column]],
    closing: Callable[[Side], dict[str, Column]],
    is_current: Column,
    first_extract: Column | None = None,
) -> DataFrame:
    """The history-keeping merge of every batch of ``changes``, one after another.

    A current row closes at the first change that differs from it in a ``tracked`` column,
    NULL being a value. A change opens a
    row if it differs from the one before it; a key's first does if a current row
    closes there or the key has none. With ``first_extract``, the
    first batch as in :data:`NEXT`, batches name every live key: rows also close at the first batch without them.
    """
    kind, extracts = _nullable(target), first_extract is not None
    has_key = all_of([c(k).isNotNull() for k in keys])
    needed = {*target.columns, *OF_BATCH, *([TURN, NEXT] if extracts else [])}
    source = prefix_source(_turns(changes.select(*[c(n) for n in changes.columns if n in needed]), keys, tracked, extracts))

    # A key's first change differs from one of its current rows if it differs from any one or these differ.
    copies = Window.partitionBy(*[c(k) for k in keys])
    values = F.struct(*[c(n) for n in tracked])
    current = target.where(is_current & has_key).withColumns({
        TARGET_FLAG: F.lit(True), _COPY: F.row_number().over(copies.orderBy(*[c(k) for k in keys])),
        _MIXED: ~F.min(values).over(copies).eqNullSafe(F.max(values).over(copies)),
    })
    # Later changes only open rows of their own, so one of the key's rows is enough to meet them.
    joined = current.join(source, keys_equal(keys) & ((c(_COPY) == 1) | (s(_PLACE) == 1)), "full")
    stored, met = c(TARGET_FLAG).isNotNull(), c(SOURCE_FLAG).isNotNull()
    differs = ~values.eqNullSafe(F.struct(*[s(n).alias(n) for n in tracked]))
    now = F.struct(*[s(n).alias(n) for n in OF_BATCH])
    end = F.when(met & differs, now).otherwise(s(_END))
    opens = ~stored | (s(_PLACE) > 1) | c(_MIXED) | differs
    if extracts:
        late = ~met | (s(TURN) > 1)
        end, opens = F.when(late, first_extract.cast(source.schema[f"{SOURCE_PREFIX}{_END}"].dataType)).otherwise(end), opens | late
    opens = met & (~stored | (c(_COPY) == 1)) & opens
    joined = joined.withColumns({_HELD: stored & (~met | (s(_PLACE) == 1)), _UNTIL: end, _OPENS: opens})

    def versions(there: Column, values: dict[str, Column], end: Column) -> list[Column]:
        """A row as it is while open and, if it closes, from then on."""
        until = {SINCE: end[VERSION], ACTION: F.lit("update"), BATCH: end["batch_id"]}
        return [F.when(there, _row(kind, values | {UNTIL: end[VERSION]})),
                F.when(there & end.isNotNull(), _row(kind, values | closing(lambda name: end[name]) | until))]

    kept = versions(c(_HELD), {n: c(n) for n in target.columns}, c(_UNTIL))
    fresh = versions(c(_OPENS), _inserted(target, changes, keys, s, opened(s)), s(_END))
    return _listed(joined, [*kept, *fresh], keys).unionByName(_passing(target.where(~is_current | ~has_key), kind))


__all__ = ["ACTION", "ACTOR", "AS_OF", "BATCH", "NEXT", "OF_BATCH", "SINCE", "TURN", "UNTIL", "VERSION", "history_in_order", "merge_in_order", "overwrite_in_order"]
