"""The merge primitive: match batch rows to table rows on a business key,
update matched rows, insert new keys, keep everything else.

Stock Spark cannot ``MERGE`` into Parquet, so a merge is joins plus one
projection: the table is left-joined to the batch, and batch rows whose key the
table lacks are added. No join is hinted, so Spark picks each from real sizes:
a small batch is broadcast and the table stays in place, a large one is shuffled.

Expressions handed to :func:`merge` refer to table columns with
:func:`dimflow.functions.c` and to batch columns with :func:`dimflow.functions.s`.
Right-hand sides of an update see the old table row, as in SQL ``MERGE``.
A join does not enforce ``MERGE``'s cardinality rule: the batch must hold each
key at most once (see :func:`dimflow.operators.checks.key_violations`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ..functions import (
    SOURCE_FLAG,
    SOURCE_PREFIX,
    TARGET_FLAG,
    all_of,
    c,
    is_true,
    keys_equal,
    quote,
    s,
)


def prefix_source(source: DataFrame) -> DataFrame:
    """Rename every batch column with the source prefix and add its marker."""
    return source.select(
        *[c(n).alias(SOURCE_PREFIX + n) for n in source.columns],
        F.lit(True).alias(SOURCE_FLAG),
    )


def mark_target(target: DataFrame) -> DataFrame:
    return target.withColumn(TARGET_FLAG, F.lit(True))


def matched() -> Column:
    """A row of the merge join pairing a table row with a batch row."""
    return F.col(TARGET_FLAG).isNotNull() & F.col(SOURCE_FLAG).isNotNull()


def target_only() -> Column:
    """A table row no batch row matched (NULL keys included)."""
    return F.col(TARGET_FLAG).isNotNull() & F.col(SOURCE_FLAG).isNull()


def source_only() -> Column:
    """A batch row whose key matched no table row."""
    return F.col(TARGET_FLAG).isNull() & F.col(SOURCE_FLAG).isNotNull()


def merge_join(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of both sides, paired on equal keys.

    Each output row is a matched pair, a table row with no batch row, or a batch
    row with no table row; tell them apart with :func:`matched`,
    :func:`target_only` and :func:`source_only`. Table columns keep their names; batch columns are prefixed.
    """
    t = mark_target(target)
    src = prefix_source(source)
    salted = src.withColumn(_SALT_S, null_key_salt(src, [SOURCE_PREFIX + k for k in keys], c))
    paired = t.withColumn(_SALT_T, null_key_salt(t, keys, c)).join(
        salted, keys_equal(keys) & (F.col(_SALT_T) == F.col(_SALT_S)), "left"
    )
    present = shared_keys(target, src, keys)
    present = present.select(*[c(k).alias(f"__present_{i}") for i, k in enumerate(keys)])
    held = all_of([s(k) == F.col(f"__present_{i}") for i, k in enumerate(keys)])
    inserts = src.join(present, held, "left_anti")
    # The insert side carries the table's columns as NULLs so the union lines up.
    inserts = inserts.withColumns({f.name: F.lit(None).cast(f.dataType) for f in t.schema.fields})
    return paired.drop(_SALT_T, _SALT_S).unionByName(inserts)


# Partitions over which rows with a NULL key part are spread in a shuffled join.
NULL_KEY_SPREAD = 1024
_SALT_T = "__salt_t"
_SALT_S = "__salt_s"


def null_key_salt(df: DataFrame, keys: list[str], col=c) -> Column:
    """A join-key companion that spreads rows with a NULL key part.

    A NULL key never matches, so such rows can go to any partition. Joining on
    (key, salt) with salt 0 for every non-NULL key keeps matching rows
    together, while NULL-key rows get a hash of their own content and no
    longer crowd the single partition that NULL hashes to. The hash is
    deterministic, so a retried task routes every row the same way.
    """
    hashable = [col(f.name) for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    any_null = ~all_of([col(k).isNotNull() for k in keys])
    return F.when(any_null, F.pmod(F.xxhash64(*hashable), F.lit(NULL_KEY_SPREAD))).otherwise(F.lit(0)).cast("bigint")


def key_present(target: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL keys of a table, aggregated map-side before the shuffle."""
    cond = None
    for k in keys:
        term = c(k).isNotNull()
        cond = term if cond is None else cond & term
    return target.select(*[c(k) for k in keys]).where(cond).distinct()


def shared_keys(target: DataFrame, prefixed: DataFrame, keys: list[str]) -> DataFrame:
    """The table's keys that a batch (with prefixed names) has too, repeats included.

    Only these can keep a batch row from being new. A small batch is broadcast to
    the table, whose other keys are then never shuffled.
    """
    return target.select(*[c(k) for k in keys]).join(prefixed.select(*[s(k) for k in keys]), keys_equal(keys), "left_semi")


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    *,
    update_when: Column | None = None,
    update_set: Mapping[str, Column] | None = None,
    insert_values: Mapping[str, Column] | None = None,
    insert: bool = True,
    insert_when: Column | None = None,
    decision_column: str | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` and return every row of the result.

    A matched table row takes ``update_set`` when ``update_when`` holds (always
    when it is None; NULL counts as false); other columns keep their values.
    A batch row whose key matches no table row is inserted when ``insert`` is
    true and ``insert_when`` (over batch columns) holds: each table column takes
    ``insert_values[col]`` if given, else the batch's column of that name, else
    NULL; batch rows not inserted are dropped. Unmatched table rows, NULL keys
    included, are kept. The result has the target's schema, plus a
    ``decision_column`` of 'insert', 'update', 'unchanged' or 'target_only'
    when one is named.
    """
    update_set = dict(update_set or {})
    insert_values = dict(insert_values or {})
    source_cols = set(source.columns)
    for name in list(update_set) + list(insert_values):
        if name not in target.columns:
            raise ValueError(f"column {name!r} is not in the target table")

    joined = merge_join(target, source, keys)
    is_insert = source_only() if insert_when is None else (source_only() & is_true(insert_when))
    is_update = matched() if update_when is None else (matched() & is_true(update_when))

    out = []
    for field in target.schema.fields:
        name = field.name
        if name in insert_values:
            inserted = insert_values[name]
        elif name in source_cols:
            inserted = s(name)
        else:
            inserted = F.lit(None)
        inserted = inserted.cast(field.dataType)
        kept = c(name)
        updated = update_set[name].cast(field.dataType) if name in update_set else kept
        out.append(F.when(is_insert, inserted).when(is_update, updated).otherwise(kept).alias(name))
    if decision_column:
        out.append(
            F.when(is_insert, "insert")
            .when(is_update, "update")
            .when(matched(), "unchanged")
            .otherwise("target_only")
            .alias(decision_column)
        )
    result = joined.select(*out, F.col(TARGET_FLAG), F.col(SOURCE_FLAG), is_insert.alias("__inserted"))
    if not insert:
        result = result.where(F.col(TARGET_FLAG).isNotNull())
    elif insert_when is not None:
        result = result.where(F.col(TARGET_FLAG).isNotNull() | F.col("__inserted"))
    return result.drop(TARGET_FLAG, SOURCE_FLAG, "__inserted")


def matched_update(
    target: DataFrame, source: DataFrame, keys: list[str], update_columns: list[str]
) -> DataFrame:
    """Table rows matched by the batch, with the batch's values in ``update_columns``.

    There is no change test: NULLs from the batch are written too. One row per
    matched table row; unmatched rows are not returned.
    """
    src = prefix_source(source)
    joined = target.join(src, keys_equal(keys), "inner")
    return joined.select(
        *[(s(n) if n in update_columns else c(n)).cast(f.dataType).alias(n)
          for f in target.schema.fields for n in [f.name]]
    )


def not_matched_insert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    insert_values: Mapping[str, Column] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Batch rows whose key appears in no table row, shaped as rows to insert.

    ``columns`` defaults to the target's; each takes ``insert_values[col]``,
    else the batch's column, else NULL of the target's type.
    """
    insert_values = dict(insert_values or {})
    present = shared_keys(target, prefix_source(source), keys)
    fresh = source.join(present, [source[k] == present[k] for k in keys], "left_anti")
    types = {f.name: f.dataType for f in target.schema.fields}
    names = columns or target.columns
    out = []
    for n in names:
        if n in insert_values:
            expr = insert_values[n]
        elif n in source.columns:
            expr = fresh[quote(n)]
        else:
            expr = F.lit(None)
        out.append(expr.cast(types[n]).alias(n) if n in types else expr.alias(n))
    return fresh.select(*out)


def target_only_keep(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Table rows the batch does not mention; a missing key is not a delete.

    Rows with a NULL key never match and are always kept; a salt spreads them
    over the anti join's partitions rather than crowding one.
    """
    present = key_present(source, keys).withColumn(_SALT_S, F.lit(0).cast("bigint"))
    rows = target.withColumn(_SALT_T, null_key_salt(target, keys))
    cond = all_of([rows[k] == present[k] for k in keys]) & (F.col(_SALT_T) == F.col(_SALT_S))
    return rows.join(present, cond, "left_anti").drop(_SALT_T)


def key_match(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of table and batch rows with equal keys (NULL keys never match).

    Table columns keep their names; batch columns carry the source prefix.
    """
    return target.join(prefix_source(source).drop(SOURCE_FLAG), keys_equal(keys), "inner")
