"""Apply batches to a stored dimension: create-or-merge, and ordered replays.

These are the only places that write. Each applied batch becomes a new version
of a :class:`dimflow.sources.SnapshotTable`; the merge itself is one of the
pure functions in :mod:`dimflow.operators.scd`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import all_of, as_column, c, is_true
from ..operators.backlog import ACTOR, AS_OF, BATCH, NEXT, TURN, VERSION
from ..operators.checks import SchemaMismatch, conform, require_unique_keys
from ..operators.net import latest_in_batch, latest_per_key, null_keys
from ..operators.scd import scd1, scd2, scd3
from ..operators.stamps import Audit, Validity, initial_load
from ..sources.feeds import Batch
from ..sources.tables import SnapshotTable


def apply_scd(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: list[str],
    scd_type: int = 2,
    *,
    update_columns: list[str] | None = None,
    prev_value_columns: list[str] | None = None,
    mode: str | None = None,
    as_of: _dt.datetime | None = None,
    audit: Audit | None = None,
    actor=None,
    validity: Validity = Validity(),
    condition=None,
    null_safe: bool | None = None,
    prev_as_string: bool = False,
    touch_updated: bool = True,
    check_keys: bool = True,
    batch_id: int | None = None,
    may_lack: list[str] | None = None,
) -> DataFrame:
    """Load the batch as a new table if none is at ``path``, else merge it in.

    Everything is checked before anything is written: the SCD type, the key
    columns on both sides, the batch's schema against the table's (no missing
    required, narrowing or extra column) and, unless ``check_keys`` is false,
    NULL and repeated keys. ``may_lack`` names the table columns that a batch may
    come without, by default all but keys and columns to update. An empty batch
    writes nothing. The result is written as the next version and returned as read
    back; how many rows were inserted, updated and left is counted during the write
    and kept in the table's log. ``condition`` (SQL
    text over ``source.*`` and ``target.*``, a Column or a function) replaces
    the change test of Types 2 and 3; ``null_safe`` defaults to the mode's own.
    """
    if scd_type not in (1, 2, 3):
        raise ValueError(f"scd_type must be 1, 2 or 3, not {scd_type!r}")
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
    table = SnapshotTable(spark, path)
    table._check_location()
    current = table.read() if table.exists() else None
    for side, df in (("batch", source), ("table", current)):
        if df is not None and (absent := [k for k in keys if k not in df.columns]):
            raise SchemaMismatch(f"key columns missing from the {side}: {', '.join(absent)}")
    if current is not None:
        required = {*keys, *(update_columns or []), *(prev_value_columns or [])}
        if may_lack is not None:
            required |= set(current.columns) - set(may_lack)
        supplied = {f"prev_{n}" for n in prev_value_columns or []} - set(current.columns)
        source = conform(source.drop(*supplied), current.schema, optional=set(current.columns) - required)

    def first_load(rows: DataFrame) -> DataFrame:
        return initial_load(rows, scd_type, as_of=as_of, validity=validity, prev_value_columns=prev_value_columns,
                            prev_as_string=prev_as_string, audit=audit, actor=actor)

    if source.isEmpty():
        return first_load(source) if current is None else current
    if check_keys:
        require_unique_keys(source, keys)
    action = None if current is None else "__action"
    try:
        batch = table.stage(source, "batch")
        if current is None:
            result = first_load(batch)
        elif scd_type == 1:
            result = scd1(current, batch, keys, update_columns, as_of=as_of, audit=audit, actor=actor,
                          touch_updated=touch_updated, decision_column=action)
        elif scd_type == 2:
            result = scd2(current, batch, keys, update_columns, as_of=as_of, mode=mode or "history",
                          validity=validity, audit=audit, actor=actor, condition=condition,
                          null_safe=null_safe is not False, decision_column=action)
        else:
            result = scd3(current, batch, keys, update_columns, prev_value_columns, mode=mode or "per_column",
                          as_of=as_of, audit=audit, actor=actor, prev_as_string=prev_as_string,
                          current=validity.current, null_safe=null_safe, condition=condition, decision_column=action)
        table.commit(result, batch_id=batch_id, as_of=as_of, count_by=action)
    finally:
        table.drop_staged()
    return table.read()


MergeStep = Callable[..., DataFrame]
FirstLoad = Callable[[DataFrame, Batch], DataFrame]


class LateBatch(RuntimeError):
    """A batch with rows sorts before one that the table already holds."""


def check_feed(feed: DataFrame, table_schema, required: list[str]) -> None:
    """Fail before the first merge when the feed cannot feed the table: a
    required column missing, or a column whose type would narrow."""
    optional = {f.name for f in table_schema.fields} - set(required)
    conform(feed.limit(0), table_schema, allow_extra=True, optional=optional)


def _pending(table: SnapshotTable, feed: DataFrame, batches: list[Batch], keys: list[str]) -> tuple[list[Batch], set[int], set[int]]:
    """The batches with rows after the last one applied, the ids of those with keys and of those with NULL keys."""
    applied = set(table.applied_batches())
    done_upto = max((i for i, b in enumerate(batches) if b.batch_id in applied), default=-1)
    late = [b.batch_id for b in batches[: done_upto + 1] if b.batch_id not in applied]
    has_key = all_of([c(k).isNotNull() for k in keys])
    found = feed.groupBy("batch_id").agg(F.max(has_key), F.min(has_key)).collect()
    present = {r[0] for r in found}
    if missed := sorted(present.intersection(late)):
        raise LateBatch(f"batches {missed} come before batch {batches[done_upto].batch_id}, which is applied")
    pending = [b for b in batches[done_upto + 1:] if b.batch_id in present]
    return pending, {r[0] for r in found if r[1]}, {r[0] for r in found if not r[2]}


def replay_in_order(
    spark: SparkSession,
    path: str,
    *,
    feed: DataFrame,
    batches: list[Batch],
    keys: list[str],
    merge_all: MergeStep,
    base: DataFrame | None = None,
    first_load: FirstLoad | None = None,
    required: list[str] | None = None,
    most: int | None = None,
    closed: Column | None = None,
    net: Callable[[], DataFrame] | None = None,
) -> SnapshotTable:
    """Apply ``batches`` in order to the table at ``path``, all in one pass, and return the table.

    Does what :func:`replay_batches` does, with a version for each batch, for any number of
    batches: ``merge_all`` gets the table's rows that may change, the net changes of all
    batches, the archive (None without ``closed``) and what is known of the first batch,
    and merges them ``in_order`` (see :mod:`dimflow.operators.backlog`). Its result is written once. The versions
    become visible together, so a run that stops before that starts again. ``net``
    gives the feed's rows :func:`latest_in_batch` where several tables share them.
    """
    table = SnapshotTable(spark, path)
    exists = table.exists()
    start = table.read() if exists else base
    if start is not None and required:
        check_feed(feed, start.schema, required)
    pending, with_keys, with_null_keys = _pending(table, feed, batches, keys)
    pending = pending[:most]
    if not pending:
        return table
    table.begin()

    def of(some: list[Batch]) -> DataFrame:
        """The feed's rows of some batches, with what the manifest says of these."""
        known = spark.createDataFrame([(b.batch_id,) for b in some], "__of bigint")
        return feed.join(F.broadcast(known), c("batch_id") == c("__of"), "left_semi")

    def set_aside(some: list[Batch]) -> DataFrame | None:
        some = [b for b in some if b.batch_id in with_null_keys]
        return null_keys(of(some), keys).withColumn("reason", F.lit("null_key")) if some else None

    while pending and start is None:
        batch = pending.pop(0)
        first = None
        if batch.batch_id in with_keys:
            if first_load is None:
                raise ValueError("no table, no base and no first load given")
            first = first_load(latest_per_key(of([batch]), keys, ["extracted_at", "change_id"]), batch)
        table.commit(first, batch_id=batch.batch_id, as_of=batch.as_of, quarantine=set_aside([batch]), closed=closed)
        if first is not None:
            start, exists = table.read(), True
    if not pending:
        return table
    versions = {b.batch_id: i for i, b in enumerate(pending, table.commits()[-1].version + 1)}
    merged = [b for b in pending if b.batch_id in with_keys]
    if not merged:
        for batch in pending:
            table.commit(None, batch_id=batch.batch_id, as_of=batch.as_of, quarantine=set_aside([batch]))
        return table
    facts = [(versions[b.batch_id], b.as_of, b.actor, b.batch_id) for b in merged]
    kind = f"{VERSION} int, {AS_OF} timestamp, {ACTOR} string, batch_id bigint"
    known = spark.createDataFrame([(f[3], *f[:3], i, after) for i, (f, after) in enumerate(zip(facts, [*facts[1:], None]), 1)],
                                  f"__of bigint, {VERSION} int, {AS_OF} timestamp, {ACTOR} string, {TURN} int, {NEXT} struct<{kind}>")
    # A run of some batches reads and reduces only their rows.
    rows = feed if most is None else of(merged)
    changes = (net() if net else latest_in_batch(rows, keys)).join(F.broadcast(known), c("batch_id") == c("__of")).drop("__of")
    first = F.struct(*[as_column(v).cast(t).alias(n) for v, (n, t) in zip(facts[0], (f.split() for f in kind.split(", ")))])
    archive = closed_rows = None
    if closed is not None and exists:
        archive = table.latest().archive
        start, closed_rows = table.read_parts()
    elif closed is not None:
        archive = table.keep_closed(start.where(is_true(closed)))
        start, closed_rows = start.where(~is_true(closed)), spark.read.schema(start.schema).parquet(*archive)
    result = merge_all(start, changes, closed_rows, first)
    table.commit_in_order(result.drop(BATCH), [(versions[b.batch_id], b.batch_id, b.as_of, b.batch_id in with_keys) for b in pending],
                          closed=closed, archive=archive, quarantine=set_aside(pending))
    return table


def replay_batches(
    spark: SparkSession,
    path: str,
    *,
    feed: DataFrame,
    batches: list[Batch],
    keys: list[str],
    merge_step: MergeStep,
    base: DataFrame | None = None,
    first_load: FirstLoad | None = None,
    required: list[str] | None = None,
    order_by: list[str] | None = None,
    most: int | None = None,
    closed: Column | None = None,
    count_by: str | None = None,
) -> SnapshotTable:
    """Apply ``batches`` in order to the table at ``path`` and return the table.

    Starting point: the table's latest version if it exists (a resumed run),
    else ``base``, else the first batch with rows through ``first_load``. Per
    batch: rows with a NULL key part are set aside in the quarantine; the rest
    are reduced to one row per key (greatest ``order_by``, by default
    extraction time then delivery id); the merge result is committed as a new
    version recording the batch. A batch with no rows writes nothing. Batches
    up to the last one committed are not applied again; one with rows that was
    registered before it only later raises :class:`LateBatch`. With ``most`` the
    run stops after so many written batches, to be resumed by another call. The
    feed is read a fixed number of times, not once per batch.

    Rows for which ``closed`` holds are written once, to the table's archive, and
    not given to later merges. ``merge_step`` then takes the archive as a fourth
    argument, None while there is none. ``count_by`` names the column in which
    ``merge_step`` says what it did to each row, to be counted in the table's log.
    """
    table = SnapshotTable(spark, path)
    applied = set(table.applied_batches())
    done_upto = max((i for i, b in enumerate(batches) if b.batch_id in applied), default=-1)
    pending = batches[done_upto + 1:]
    order_by = order_by or ["extracted_at", "change_id"]
    # One pass over the feed for all pending batches: the net change per
    # (batch, key) and the NULL-key rows, staged in one folder per batch, so
    # each batch below reads only its own rows however many batches there are.
    start = table.read() if table.exists() else base
    if start is not None and required:
        check_feed(feed, start.schema, required)
    late = [b.batch_id for b in batches[: done_upto + 1] if b.batch_id not in applied]
    ids = late + [b.batch_id for b in pending]
    present = {r[0] for r in feed.where(c("batch_id").isin(ids)).select("batch_id").distinct().collect()}
    if missed := sorted(present.intersection(late)):
        raise LateBatch(f"batches {missed} come before batch {batches[done_upto].batch_id}, which is applied")
    pending = [b for b in pending if b.batch_id in present][:most]
    if not pending:
        return table
    try:
        rows = feed.where(c("batch_id").isin([b.batch_id for b in pending]))
        net_all = table.stage(latest_per_key(rows, keys, order_by, group_by=["batch_id"]), "net", ["batch_id"], keys)
        set_aside_all = table.stage(null_keys(rows, keys).withColumn("reason", F.lit("null_key")), "null-keys",
                                    ["batch_id"])
        with_null_keys = {r[0] for r in set_aside_all.select("batch_id").distinct().collect()}
        with_keys = {r[0] for r in net_all.select("batch_id").distinct().collect()}
        for batch in pending:
            archive = None
            if closed is None or not table.exists():
                current = table.read() if table.exists() else base
            else:
                current, archive = table.read_parts()
            net = net_all.where(c("batch_id") == F.lit(batch.batch_id))
            set_aside = None
            if batch.batch_id in with_null_keys:
                set_aside = set_aside_all.where(c("batch_id") == F.lit(batch.batch_id))
            if batch.batch_id not in with_keys:
                # Every row had a NULL key: record what was set aside, keep the table.
                table.commit(None, batch_id=batch.batch_id, as_of=batch.as_of, quarantine=set_aside)
                continue
            if current is None:
                if first_load is None:
                    raise ValueError("no table, no base and no first load given")
                result = first_load(net, batch)
            else:
                result = merge_step(current, net, batch, *([] if closed is None else [archive]))
            table.commit(result, batch_id=batch.batch_id, as_of=batch.as_of, quarantine=set_aside, closed=closed,
                         count_by=count_by if current is not None else None)
    finally:
        table.drop_staged()
    return table


__all__ = ["LateBatch", "SchemaMismatch", "apply_scd", "check_feed", "replay_batches", "replay_in_order"]
