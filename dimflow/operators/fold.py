"""Replays computed per key in one pass, whatever order the changes arrived in.

Applying batches one after another in order (``as_of``, then ``batch_id``)
only ever affects each key on its own, so the final table can be computed per
key from the table's starting rows and the key's sequence of net changes (at
most one per batch). That sequence is ordered with a window partitioned by key,
which holds at most one row per batch for a key, however hot the key is in the
raw feed. Nothing depends on the order in which changes were delivered, which
is what a stream with repeated and late deliveries needs.

``changes`` below are net rows: one per (``batch_id``, key), as produced by
:func:`dimflow.operators.net.latest_in_batch`, carrying ``__as_of`` and
``__actor`` from the manifest (:func:`dimflow.operators.net.with_batch_order`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import SOURCE_FLAG, TARGET_FLAG, all_of, c, is_true, keys_equal, s
from .matching import merge, prefix_source
from .stamps import Audit, Validity

AS_OF = "__as_of"
ACTOR = "__actor"


def _tuple(columns: list[str], prefix: str = "") -> Column:
    return F.struct(*[c(prefix + n).alias(n) for n in columns])


def _differs(a: Column, b: Column) -> Column:
    """Null-safe difference of two value tuples: struct equality treats NULL
    fields as equal, so this is the column-by-column null-safe test."""
    return ~a.eqNullSafe(b)


def scd1_fold(
    base: DataFrame,
    changes: DataFrame,
    keys: list[str],
    tracked: list[str],
    *,
    insert_columns: list[str],
    audit: Audit | None = None,
) -> DataFrame:
    """The overwrite-style table after applying every batch of ``changes`` in order.

    Per key, the tracked values are those of the last batch's row and the
    update stamp that batch's ``as_of``; a key the table lacks is inserted with
    the columns of its first batch's row (tracked ones from the last), created
    at the first batch's ``as_of``. One aggregation per key, then one merge.
    """
    order = F.struct(c(AS_OF), c("batch_id"))
    carried = [n for n in insert_columns if n not in keys and n not in tracked]
    per_key = changes.groupBy(*[c(k) for k in keys]).agg(
        F.max_by(F.struct(*[c(n) for n in tracked], c(AS_OF).alias("__last_at")), order).alias("__last"),
        F.min_by(F.struct(*[c(n) for n in carried], c(AS_OF).alias("__first_at")), order).alias("__first"),
    )
    source = per_key.select(
        *[c(k) for k in keys],
        *[F.col("__last")[n].alias(n) for n in tracked],
        *[F.col("__first")[n].alias(n) for n in carried],
        F.col("__last.__last_at").alias("__updated"),
        F.col("__first.__first_at").alias("__created"),
    )
    update_set = {n: s(n) for n in tracked}
    insert_values = {}
    if audit is not None:
        update_set[audit.updated_at] = s("__updated")
        insert_values = {audit.created_at: s("__created"), audit.updated_at: s("__updated")}
    return merge(base, source, keys, update_set=update_set, insert_values=insert_values)


def _sequenced(changes: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Each key's net changes in batch order, with the previous change's values."""
    w = Window.partitionBy(*[c(k) for k in keys]).orderBy(c(AS_OF), c("batch_id"))
    return changes.withColumns(
        {
            "__pos": F.row_number().over(w),
            "__prev": F.lag(_tuple(tracked)).over(w),
        }
    )


def _first_meeting(current: DataFrame, seq: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Per key of the changes: whether the table has current rows for it and
    whether any of them differs from the key's first change."""
    first = seq.where(F.col("__pos") == 1).select(*[c(k) for k in keys], _tuple(tracked).alias("__first_vals"))
    met = current.select(*[c(k) for k in keys], _tuple(tracked).alias("__cur_vals")).join(first, keys, "inner")
    return met.groupBy(*[c(k) for k in keys]).agg(
        F.lit(True).alias("__has_current"),
        F.max(_differs(F.col("__cur_vals"), F.col("__first_vals"))).alias("__any_differs"),
    )


def classify_changes(
    base: DataFrame, changes: DataFrame, keys: list[str], tracked: list[str], validity: Validity = Validity()
) -> DataFrame:
    """Each net change labelled with what a history-keeping replay does with it.

    ``__pos`` is its place in the key's sequence; ``__opens`` says whether a new
    version opens; ``__kind`` is 'inserted' (the key had no current row),
    'changed' (a current row closes) or 'unchanged'.
    """
    current = base.where(is_true(c(validity.current)))
    seq = _sequenced(changes, keys, tracked)
    meeting = _first_meeting(current, seq, keys, tracked)
    seq = seq.join(meeting, keys, "left")
    first = F.col("__pos") == 1
    has_current = F.coalesce(F.col("__has_current"), F.lit(False))
    kind = (
        F.when(first & ~has_current, "inserted")
        .when(first & is_true(F.col("__any_differs")), "changed")
        .when(first, "unchanged")
        .when(_differs(_tuple(tracked), F.col("__prev")), "changed")
        .otherwise("unchanged")
    )
    return seq.withColumn("__kind", kind).withColumn("__opens", F.col("__kind") != "unchanged")


def scd2_history_fold(
    base: DataFrame,
    changes: DataFrame,
    keys: list[str],
    tracked: list[str],
    *,
    validity: Validity = Validity(),
    audit: Audit | None = None,
    with_actor: bool = False,
) -> DataFrame:
    """The versioned table after applying every batch of ``changes`` in order,
    keeping full history (close changed current rows, open successors).

    A version opens at each change that differs from the key's state; it
    closes at the key's next opening. A current row of the starting table
    closes at the key's first change if it differs from it, else at the key's
    next opening after that.
    """
    fields = base.schema.fields
    seq = classify_changes(base, changes, keys, tracked, validity)
    opens = seq.where(F.col("__opens"))
    w = Window.partitionBy(*[c(k) for k in keys]).orderBy(c(AS_OF), c("batch_id"))
    opens = opens.withColumns({"__next_at": F.lead(c(AS_OF)).over(w), "__next_by": F.lead(c(ACTOR)).over(w)})

    def stamp(value: Column) -> Column:
        return value.cast("timestamp")

    new_cols = []
    source_cols = set(changes.columns)
    closed_later = F.col("__next_at").isNotNull()
    for f in fields:
        n = f.name
        if n == validity.effective:
            v = stamp(c(AS_OF))
        elif n == validity.end:
            v = stamp(F.col("__next_at"))
        elif n == validity.current:
            v = ~closed_later
        elif audit is not None and n == audit.created_at:
            v = stamp(c(AS_OF))
        elif audit is not None and n == audit.updated_at:
            v = F.when(closed_later, stamp(F.col("__next_at"))).otherwise(stamp(c(AS_OF)))
        elif audit is not None and with_actor and n == audit.created_by:
            v = c(ACTOR)
        elif audit is not None and with_actor and n == audit.updated_by:
            v = F.when(closed_later, F.col("__next_by")).otherwise(c(ACTOR))
        elif n in source_cols:
            v = c(n)
        else:
            v = F.lit(None)
        new_cols.append(v.cast(f.dataType).alias(n))
    opened_rows = opens.select(*new_cols)

    # When each starting current row closes: at the first change if it differs
    # from it, else at the first opening after the first change.
    per_key = seq.groupBy(*[c(k) for k in keys]).agg(
        F.min_by(F.struct(c(AS_OF).alias("at"), c(ACTOR).alias("by"), _tuple(tracked).alias("vals")),
                 F.col("__pos")).alias("__first"),
        F.min_by(F.struct(c(AS_OF).alias("at"), c(ACTOR).alias("by")),
                 F.when(F.col("__opens") & (F.col("__pos") > 1), F.col("__pos"))).alias("__later"),
    )
    is_current = is_true(c(validity.current))
    current = base.where(is_current).withColumn(TARGET_FLAG, F.lit(True))
    joined = current.join(prefix_source(per_key), keys_equal(keys), "left")
    touched = F.col(SOURCE_FLAG).isNotNull()
    differs_first = touched & _differs(_tuple(tracked), s("__first")["vals"])
    later = s("__later")
    close_at = F.when(differs_first, s("__first")["at"]).when(touched & later.isNotNull(), later["at"])
    close_by = F.when(differs_first, s("__first")["by"]).otherwise(later["by"])
    closes = close_at.isNotNull()
    kept_cols = []
    for f in fields:
        n = f.name
        if n == validity.end:
            v = F.when(closes, stamp(close_at)).otherwise(c(n))
        elif n == validity.current:
            v = F.when(closes, F.lit(False)).otherwise(c(n))
        elif audit is not None and n == audit.updated_at:
            v = F.when(closes, stamp(close_at)).otherwise(c(n))
        elif audit is not None and with_actor and n == audit.updated_by:
            v = F.when(closes, close_by).otherwise(c(n))
        else:
            v = c(n)
        kept_cols.append(v.cast(f.dataType).alias(n))
    starting = joined.select(*kept_cols)
    untouched = base.where(~is_current)
    return untouched.unionByName(starting).unionByName(opened_rows)


def scd3_per_column_fold(
    base: DataFrame,
    changes: DataFrame,
    keys: list[str],
    tracked: list[str],
    prev_value_columns: list[str],
    *,
    audit: Audit | None = None,
    current: str | None = "is_current",
) -> DataFrame:
    """The previous-value table after applying every batch of ``changes`` in
    order with the per-column rule, for a table holding each key once.

    After a batch, a key's tracked values equal that batch's row (either they
    were updated, or they were already equal), so the key's values form a
    sequence: the stored row, then one tuple per batch. A row updates where
    consecutive tuples differ, and ``prev_<c>`` ends as the value ``c`` had
    just before its last change. One window over each key's sequence (the
    stored row plus at most one row per batch) and one aggregation give it.
    """
    prev_names = [f"prev_{n}" for n in prev_value_columns]
    supplied = [n for n in prev_names if n in changes.columns]
    fields = {f.name: f.dataType for f in base.schema.fields}
    seq_cols = [*keys, *tracked]
    stored = base.select(
        *[c(n) for n in seq_cols],
        *[F.lit(None).cast(fields[n]).alias(n) for n in prev_names],
        F.lit(None).cast("timestamp").alias(AS_OF),
        F.lit(0).alias("__seq"),
    )
    w_order = Window.partitionBy(*[c(k) for k in keys]).orderBy(c(AS_OF), c("batch_id"))
    incoming = changes.select(
        *[c(n) for n in seq_cols],
        *[(c(n) if n in supplied else F.lit(None)).cast(fields[n]).alias(n) for n in prev_names],
        c(AS_OF),
        F.row_number().over(w_order).alias("__seq"),
    )
    w = Window.partitionBy(*[c(k) for k in keys]).orderBy("__seq")
    seq = stored.unionByName(incoming).withColumn("__before", F.lag(_tuple(tracked)).over(w))
    has_before = F.col("__before").isNotNull()
    updates = has_before & _differs(_tuple(tracked), F.col("__before"))
    aggs = [
        F.max(F.col("__seq") == 0).alias("__stored"),
        F.max_by(_tuple(tracked), F.col("__seq")).alias("__last"),
        F.max_by(c(AS_OF), F.when(updates, F.col("__seq"))).alias("__updated_at"),
        F.min_by(F.struct(c(AS_OF).alias("at"), *[c(n) for n in prev_names]),
                 F.when(F.col("__seq") > 0, F.col("__seq"))).alias("__first"),
        F.count(F.when(F.col("__seq") > 0, 1)).alias("__changes"),
    ]
    for n in prev_value_columns:
        moves = has_before & ~c(n).eqNullSafe(F.col("__before")[n])
        aggs.append(F.max(moves).alias(f"__moved_{n}"))
        aggs.append(F.max_by(F.col("__before")[n], F.when(moves, F.col("__seq"))).alias(f"__old_{n}"))
    per_key = seq.groupBy(*[c(k) for k in keys]).agg(*aggs).where(F.col("__changes") > 0)

    joined = base.withColumn(TARGET_FLAG, F.lit(True)).join(prefix_source(per_key), keys_equal(keys), "full")
    in_table = F.col(TARGET_FLAG).isNotNull()
    touched = F.col(SOURCE_FLAG).isNotNull()
    out = []
    for name, dtype in fields.items():
        if name in keys:
            v = F.when(in_table, c(name)).otherwise(s(name))
        elif name in tracked:
            v = F.when(touched, s("__last")[name]).otherwise(c(name))
        elif name in prev_names:
            col = name[len("prev_"):]
            start = F.when(in_table, c(name)).otherwise(s("__first")[name])
            v = F.when(touched & is_true(s(f"__moved_{col}")), s(f"__old_{col}")).otherwise(start)
        elif current is not None and name == current:
            v = F.when(in_table, c(name)).otherwise(F.lit(True))
        elif audit is not None and name == audit.created_at:
            v = F.when(in_table, c(name)).otherwise(s("__first")["at"])
        elif audit is not None and name == audit.updated_at:
            start = F.when(in_table, c(name)).otherwise(s("__first")["at"])
            v = F.when(touched & s("__updated_at").isNotNull(), s("__updated_at")).otherwise(start)
        else:
            v = F.when(in_table, c(name))
        out.append(v.cast(dtype).alias(name))
    return joined.select(*out)


def replay_counts(
    base: DataFrame,
    changes: DataFrame,
    batches: DataFrame,
    quarantined: DataFrame,
    keys: list[str],
    tracked: list[str],
    validity: Validity = Validity(),
) -> DataFrame:
    """Per batch, what a history-keeping replay does, counted before it applies.

    ``batches`` lists every batch (``batch_id``, ``as_of``), empty ones
    included. ``quarantined`` holds (``batch_id``, ``change_id``) of rows set
    aside for a NULL key. Columns: batch_id, as_of, inserted, changed,
    unchanged, untouched (distinct keys of the table the batch leaves alone)
    and quarantined.
    """
    seq = classify_changes(base, changes, keys, tracked, validity)
    known = base.where(all_of([c(k).isNotNull() for k in keys])).select(*[c(k) for k in keys]).distinct()
    known_count = known.count()
    seq = seq.join(known.withColumn("__known", F.lit(True)), keys, "left")
    is_new_key = (F.col("__pos") == 1) & F.col("__known").isNull()
    per_batch = seq.groupBy("batch_id").agg(
        F.count(F.when(F.col("__kind") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("__kind") == "changed", 1)).alias("changed"),
        F.count(F.when(F.col("__kind") == "unchanged", 1)).alias("unchanged"),
        F.count(F.lit(1)).alias("__batch_keys"),
        F.count(F.when(is_new_key, 1)).alias("__new_keys"),
    )
    q = quarantined.select("batch_id", "change_id").distinct().groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("quarantined")
    )
    # One row per registered batch: ordering them in one task is fine.
    order = Window.orderBy("as_of", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = batches.select("batch_id", "as_of").join(per_batch, "batch_id", "left").join(q, "batch_id", "left")
    rows = rows.fillna(0, ["inserted", "changed", "unchanged", "__batch_keys", "__new_keys", "quarantined"])
    before = F.lit(known_count) + F.coalesce(F.sum("__new_keys").over(order), F.lit(0))
    untouched = before - (F.col("__batch_keys") - F.col("__new_keys"))
    return rows.select(
        "batch_id",
        "as_of",
        *[F.col(n).cast("bigint").alias(n) for n in ("inserted", "changed", "unchanged")],
        untouched.cast("bigint").alias("untouched"),
        F.col("quarantined").cast("bigint").alias("quarantined"),
    )


__all__ = ["ACTOR", "AS_OF", "classify_changes", "replay_counts", "scd1_fold", "scd2_history_fold",
           "scd3_per_column_fold"]
