"""Jobs over the account dimension and its change feed.

Each job takes a SparkSession and the folder holding the tables
(``account_changes``, ``account_dim``, ``account_history``, ``account_prev``,
``batch_manifest``) and returns a DataFrame. Jobs that persist a table write it
under a fresh folder of the cluster's ``spark.checkpoint.dir``.

Single-merge jobs apply one batch: per account, the feed row that is latest by
(its batch's processing time, batch id, extraction time, delivery id), NULL
keys excluded. They run with the nightly job's processing time and actor.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import as_column, c, is_true, row_differs, s
from ..operators import checks, fold, history, matching, metrics, net, scd, stamps
from ..operators.backlog import ACTION, BATCH
from ..operators.stamps import Audit, Validity
from ..sources import schemas
from ..sources.feeds import ordered_batches, read_named, table_path
from ..sources.tables import Clustering, SnapshotTable, as_utc, read_table, workspace, write_table
from ..streaming import StreamingDimension, read_feed_stream
from .apply import apply_scd, replay_in_order

# Parameters of the nightly run the single-merge jobs reproduce.
AS_OF = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
ACTOR = "svc_etl_nightly"
# The moment the point-in-time snapshot job reconstructs.
SNAPSHOT_AT = _dt.datetime(2023, 7, 1, tzinfo=_dt.timezone.utc)

KEY = schemas.ACCOUNT_KEY
TRACKED = schemas.ACCOUNT_TRACKED
BUSINESS = schemas.ACCOUNT_COLUMNS
PREV_TRACKED = schemas.ACCOUNT_PREV_TRACKED
PREV_COLUMNS = schemas.ACCOUNT_PREV_COLUMNS


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "account_changes")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "batch_manifest")


def account_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest(spark, data_dir).where(F.col("target") == "account")


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch a single merge applies: one latest feed row per account."""
    m = manifest(spark, data_dir)
    return net.latest_across_batches(feed(spark, data_dir), m, KEY)


def dim(spark, data_dir):
    return read_named(spark, data_dir, "account_dim")


def hist(spark, data_dir):
    return read_named(spark, data_dir, "account_history")


def prev(spark, data_dir):
    return read_named(spark, data_dir, "account_prev")


# ------------------------------------------------------------------ sources and sinks


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overwrite-style dimension's latest contents, exactly as stored."""
    return read_table(spark, table_path(data_dir, "account_dim"))


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest change per account as a new table and read it back."""
    rows = latest_batch(spark, data_dir).select(*BUSINESS)
    return write_table(spark, rows, workspace(spark, "account_table"))


def merge_write(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Persist an overwrite-style merge as the table's next version, read back.

    The stored dimension is version 1, where it is; the merge (tracked columns
    overwritten, update stamp refreshed, new accounts inserted) becomes
    version 2, which the returned read sees.
    """
    path = workspace(spark, "account_dim")
    SnapshotTable(spark, path).adopt(table_path(data_dir, "account_dim"))
    batch = latest_batch(spark, data_dir).select(*BUSINESS)
    return apply_scd(spark, batch, path, KEY, 1, update_columns=TRACKED, as_of=as_of, audit=Audit())


def scd_create_or_merge(spark: SparkSession, data_dir: str, as_of=AS_OF, actor=ACTOR) -> DataFrame:
    """Apply the batch to the versioned dimension at a location: a first load
    if no table is there, else a history-keeping Type 2 merge with audit and
    actor stamps. The location's first version is the stored history, where it is."""
    path = workspace(spark, "account_history")
    SnapshotTable(spark, path).adopt(table_path(data_dir, "account_history"))
    batch = latest_batch(spark, data_dir).select(*BUSINESS)
    return apply_scd(spark, batch, path, KEY, 2, update_columns=TRACKED, mode="history",
                     as_of=as_of, audit=Audit(), actor=actor)


# ------------------------------------------------------------------ first loads and stamps


def scd1_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the whole feed unchanged as a new overwrite-style table."""
    rows = stamps.initial_load(feed(spark, data_dir), 1)
    return write_table(spark, rows, workspace(spark, "account_scd1"))


def scd2_initial_load(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Store the whole feed as a new versioned table, each row opened at ``as_of``."""
    rows = stamps.initial_load(feed(spark, data_dir), 2, as_of=as_of)
    return write_table(spark, rows, workspace(spark, "account_scd2"))


def scd3_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the whole feed as a new previous-value table with empty prev_ columns."""
    rows = stamps.initial_load(feed(spark, data_dir), 3, prev_value_columns=PREV_COLUMNS)
    return write_table(spark, rows, workspace(spark, "account_scd3"))


def custom_control_names(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """First versioned load with the caller's names for the validity columns."""
    names = Validity("valid_from", "valid_to", "current_flag")
    rows = stamps.initial_load(feed(spark, data_dir), 2, as_of=as_of, validity=names)
    return write_table(spark, rows, workspace(spark, "account_scd2_named"))


def stamp_effective_date(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every feed row with its effective date replaced by the processing time."""
    return stamps.stamp_effective_date(feed(spark, data_dir), as_of)


def add_prev_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with prev_ columns for city and segment added where missing."""
    return stamps.add_prev_columns(feed(spark, data_dir), PREV_COLUMNS)


def add_audit_columns(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every feed row with creation and update stamps."""
    return stamps.add_audit_columns(feed(spark, data_dir), as_of)


# ------------------------------------------------------------------ checks


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column verdicts of the feed's schema against the dimension's."""
    return checks.schema_report(spark, feed(spark, data_dir), dim(spark, data_dir))


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated account keys per batch, with row and delivery counts."""
    return checks.key_violations(feed(spark, data_dir), KEY, group_by=["batch_id"], distinct_column="change_id")


def empty_source_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered batch: deliveries in its feed and whether to merge or skip it."""
    feeds = {
        "account": feed(spark, data_dir),
        "store_price": read_named(spark, data_dir, "store_price_changes"),
    }
    return checks.batch_sizes(manifest(spark, data_dir), feeds)


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding at least 1% of the feed's rows, to plan skew handling."""
    return metrics.heavy_keys(feed(spark, data_dir), "account_id", 0.01)


def batch_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One net change per (batch, account), with the number of deliveries folded."""
    picked = net.latest_per_key(
        feed(spark, data_dir), KEY, ["extracted_at", "change_id"], group_by=["batch_id"],
        count_column="row_count", distinct_column="change_id",
    )
    return picked.select("batch_id", "account_id", "change_id", *BUSINESS[1:], "extracted_at", "row_count")


def feed_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Deliveries a replay does not apply, with the first reason that holds
    ('null_key', 'unknown_batch', 'superseded') and how often each was delivered.

    A delivery is superseded when it is not the net change of its (batch,
    account). The net changes are found with the map-side-combined reduction,
    and deliveries are matched to them on ``change_id``, a key spread evenly,
    so a hot account never lands in one task. The set-aside rows, with all
    their columns, are also written as a table at ``path``, or in a fresh folder.
    """
    rows = feed(spark, data_dir)
    known = account_manifest(spark, data_dir).select(F.col("batch_id").alias("__known"))
    # Copies share their change_id and are identical: keep one, count them.
    once = rows.groupBy("change_id").agg(
        *[F.any_value(c(n)).alias(n) for n in rows.columns if n != "change_id"],
        F.count(F.lit(1)).alias("copies"),
    )
    winners = net.latest_in_batch(rows.select("batch_id", "account_id", "extracted_at", "change_id"), KEY)
    winners = winners.select(F.col("change_id").alias("__winner"))
    labelled = (
        once.join(known, once["batch_id"] == known["__known"], "left")
        .join(winners, once["change_id"] == winners["__winner"], "left")
        .withColumn(
            "reason",
            F.when(c("account_id").isNull(), "null_key")
            .when(F.col("__known").isNull(), "unknown_batch")
            .when(F.col("__winner").isNull(), "superseded"),
        )
        .where(F.col("reason").isNotNull())
        .select(*rows.columns, "reason", F.col("copies").cast("bigint").alias("copies"))
    )
    stored = write_table(spark, labelled, path or workspace(spark, "account_quarantine"))
    return stored.select("change_id", "batch_id", "account_id", "reason", "copies")


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account batches later than the dimension's newest update, in apply order,
    for a restart after a stop."""
    mark = as_utc(dim(spark, data_dir).agg(F.max("updated_at")).first()[0])
    m = account_manifest(spark, data_dir)
    if mark is not None:
        m = m.where(F.col("as_of") > F.lit(mark))
    deliveries = (
        feed(spark, data_dir).select("batch_id", "change_id").distinct()
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("change_rows"))
    )
    # The manifest has one row per delivered batch: ordering it in one task is fine.
    order = F.row_number().over(Window.orderBy("as_of", "batch_id")).cast("int")
    return (
        m.join(deliveries, "batch_id", "left")
        .select("batch_id", "as_of", "actor", order.alias("apply_order"),
                F.coalesce("change_rows", F.lit(0)).cast("bigint").alias("change_rows"))
    )


# ------------------------------------------------------------------ merge building blocks


def key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of dimension rows and batch rows sharing an account id."""
    pairs = matching.key_match(dim(spark, data_dir), latest_batch(spark, data_dir), KEY)
    return pairs.select("account_id", s("change_id").alias("change_id"))


def change_detect(spark: SparkSession, data_dir: str, null_safe: bool = False) -> DataFrame:
    """Per matched pair, whether a tracked column changed (plain inequality by default)."""
    pairs = matching.key_match(dim(spark, data_dir), latest_batch(spark, data_dir), KEY)
    return pairs.select("account_id", s("change_id").alias("change_id"),
                        row_differs(TRACKED, null_safe).alias("changed"))


def change_detect_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched pair, whether a tracked column changed, NULL counting as a value."""
    return change_detect(spark, data_dir, null_safe=True)


def current_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current versions of the versioned dimension."""
    return stamps.current_rows(hist(spark, data_dir))


def matched_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched dimension rows with the batch's tracked values applied."""
    return matching.matched_update(dim(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED)


def not_matched_insert(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Rows to insert for accounts the dimension does not hold yet."""
    stamp = as_column(as_of)
    return matching.not_matched_insert(
        dim(spark, data_dir), latest_batch(spark, data_dir), KEY, {"created_at": stamp, "updated_at": stamp}
    )


def target_only_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows the batch does not mention, NULL keys included."""
    return matching.target_only_keep(dim(spark, data_dir), latest_batch(spark, data_dir), KEY)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows an overwrite-style merge would insert, update, leave unchanged or not touch."""
    return metrics.merge_metrics(dim(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED)


def merge_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision for every batch key of a merge, with the tracked columns that changed."""
    return metrics.merge_decisions(dim(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED)


# ------------------------------------------------------------------ single merges


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 without stamps: every matched row takes the tracked values; new keys are inserted."""
    return scd.scd1(dim(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED)


def scd1_upsert_audit(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Type 1 with stamps on inserted rows only; updated rows keep their update time."""
    return scd.scd1(dim(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED,
                    as_of=as_of, audit=Audit(), touch_updated=False)


def scd1_upsert_touch_updated(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Type 1 that also refreshes the update time of every row it updates."""
    return scd.scd1(dim(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED,
                    as_of=as_of, audit=Audit())


def scd1_insert_only(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Type 1 with no update columns: only new keys are inserted."""
    return scd.scd1(dim(spark, data_dir), latest_batch(spark, data_dir), KEY, [], as_of=as_of, audit=Audit())


def audit_actor_columns(spark: SparkSession, data_dir: str, as_of=AS_OF, actor=ACTOR) -> DataFrame:
    """Type 1 recording who created and who last updated each row, besides when."""
    return scd.scd1(dim(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED,
                    as_of=as_of, audit=Audit(), actor=actor)


def scd2_close_in_place(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Type 2 closing in place: a changed current row takes the new values and is closed, no successor."""
    return scd.scd2(hist(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED,
                    as_of=as_of, mode="close_in_place", null_safe=False)


def scd2_close_in_place_audit(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Closing in place with an update stamp on closed rows and both stamps on inserts."""
    return scd.scd2(hist(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED,
                    as_of=as_of, mode="close_in_place", null_safe=False, audit=Audit())


def scd2_history(spark: SparkSession, data_dir: str, as_of=AS_OF, actor=ACTOR) -> DataFrame:
    """Type 2 keeping history: changed current rows close with old values, successors open."""
    return scd.scd2(hist(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED,
                    as_of=as_of, mode="history", audit=Audit(), actor=actor)


def custom_update_condition(spark: SparkSession, data_dir: str, as_of=AS_OF, actor=ACTOR) -> DataFrame:
    """Type 2 with history where a version closes only when the credit limit rises."""
    def rises(table, batch):
        return batch("credit_limit") > table("credit_limit")

    return scd.scd2(hist(spark, data_dir), latest_batch(spark, data_dir), KEY, TRACKED,
                    as_of=as_of, mode="history", audit=Audit(), actor=actor, condition=rises)


def scd3_previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 3 row shift: any tracked change (plain inequality) shifts every prev_ column."""
    return scd.scd3(prev(spark, data_dir), latest_batch(spark, data_dir), KEY, PREV_TRACKED, PREV_COLUMNS,
                    mode="row")


def scd3_prev_only_audit(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Type 3 on the previous-value columns only: city and segment trigger and change, on current rows."""
    return scd.scd3(prev(spark, data_dir), latest_batch(spark, data_dir), KEY, PREV_TRACKED, PREV_COLUMNS,
                    mode="prev_only", as_of=as_of, audit=Audit())


def scd3_per_column(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Type 3 where each prev_ column moves only when its own column changes."""
    return scd.scd3(prev(spark, data_dir), latest_batch(spark, data_dir), KEY, PREV_TRACKED, PREV_COLUMNS,
                    mode="per_column", as_of=as_of, audit=Audit())


def scd3_prev_as_string(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Type 3 keeping the previous age too, every prev_ column stored as text."""
    return scd.scd3(prev(spark, data_dir), latest_batch(spark, data_dir), KEY, PREV_TRACKED,
                    ["age", *PREV_COLUMNS], mode="per_column", as_of=as_of, audit=Audit(), prev_as_string=True)


def scd3_custom_condition(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Type 3 on active rows whose city changes by more than letter case and outer spaces."""
    table = prev(spark, data_dir).withColumnRenamed("is_current", "active")
    return scd.scd3(table, latest_batch(spark, data_dir), KEY, PREV_COLUMNS, PREV_COLUMNS, mode="prev_only", as_of=as_of, audit=Audit(),
                    current="active", condition="lower(trim(source.city)) <> lower(trim(target.city))")


def scd3_evolve_target(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Type 3 that first adds the prev_ columns the table lacks, in the column's own type."""
    return scd.scd3(prev(spark, data_dir), latest_batch(spark, data_dir), KEY, PREV_TRACKED,
                    ["age", *PREV_COLUMNS], mode="per_column", as_of=as_of, audit=Audit())


# ------------------------------------------------------------------ history questions


def history_integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose stored versions break the versioning rules, with counts per rule."""
    return history.integrity_violations(hist(spark, data_dir), "account_id")


def scd2_as_of_snapshot(spark: SparkSession, data_dir: str, at=SNAPSHOT_AT) -> DataFrame:
    """The versioned dimension as it stood at ``at``."""
    rows = history.as_of_snapshot(hist(spark, data_dir), at)
    return rows.select(*BUSINESS, "effective_date", "end_date")


def type1_type2_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts where the overwrite-style table and the current versions disagree."""
    return history.reconcile(dim(spark, data_dir), hist(spark, data_dir), "account_id", TRACKED)


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each change, the stored version valid when the source extracted it."""
    return history.point_in_time(feed(spark, data_dir), hist(spark, data_dir), "account_id", "extracted_at", ["city"])


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes delivered after a newer extraction of the same account was applied."""
    m = account_manifest(spark, data_dir)
    ordered = net.with_batch_order(feed(spark, data_dir), m)
    return history.late_arrivals(ordered, "account_id")



# ------------------------------------------------------------------ ordered replays


def _is_closed() -> Column:
    """Versions that no later batch can change."""
    return ~is_true(c("is_current"))


def _replay(spark, data_dir, name, merge_all, *, path=None, base=None, first_load=None, required=None, most=None, closed=None) -> DataFrame:
    """Replay into the table at ``path``, going on where an earlier run stopped; into a fresh folder by default."""
    table = replay_in_order(
        spark,
        path or workspace(spark, name),
        feed=feed(spark, data_dir),
        batches=ordered_batches(account_manifest(spark, data_dir)),
        keys=KEY,
        merge_all=merge_all,
        base=base,
        first_load=first_load,
        required=required or KEY + TRACKED,
        most=most,
        closed=closed,
    )
    if table.exists():
        return table.read()
    if base is not None:
        return base
    raise ValueError("the feed holds no rows to build a table from")


def scd1_replay(spark: SparkSession, data_dir: str, path: str | None = None, most: int | None = None) -> DataFrame:
    """Apply every account batch in order to the overwrite-style dimension, or the next ``most`` of them."""

    def merge_all(current, changes, archive, first):
        return scd.scd1(current, changes, KEY, TRACKED, audit=Audit(), in_order=True)

    return _replay(spark, data_dir, "account_dim_replay", merge_all, path=path, base=dim(spark, data_dir), most=most)


def scd1_replay_resume(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The overwrite-style replay stopped after its first batch and resumed from what that run wrote."""
    path = path or workspace(spark, "account_dim_resumed")
    scd1_replay(spark, data_dir, path, most=1)
    return scd1_replay(spark, data_dir, path)


def scd2_replay_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Apply every account batch in order to the versioned dimension, keeping full history."""

    def merge_all(current, changes, archive, first):
        return scd.scd2(current, changes, KEY, TRACKED, mode="history", audit=Audit(), actor=True, in_order=True)

    return _replay(spark, data_dir, "account_history_replay", merge_all, path=path, base=hist(spark, data_dir),
                   closed=_is_closed())


def closed_version_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The full-history replay on a table of open versions and an archive that only grows, which says what batch archived a row.

    The stored history is the first version, so that each batch meets open versions
    alone and whatever it closes is its own.
    """
    table = SnapshotTable(spark, path or workspace(spark, "account_history_archived"))
    if not table.exists():
        start = hist(spark, data_dir).withColumn("archived_by", F.lit(None).cast("bigint"))
        table.commit(start, note="import", closed=_is_closed())

    def merge_all(current, changes, archive, first):
        merged = scd.scd2(current, changes, KEY, TRACKED, mode="history", audit=Audit(), actor=True, in_order=True)
        return merged.withColumn("archived_by", F.when(c(ACTION) == "update", c(BATCH)))

    return _replay(spark, data_dir, "account_history_archived", merge_all, path=table.path, closed=_is_closed())


def scd2_full_extracts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The versioned dimension in step with a source that sends full extracts: each batch names every live account.

    Accounts that an extract lacks close, and reopen when they return. Open versions
    are stored by account, so that an extract is shuffled to them and not they to it.
    """
    table = SnapshotTable(spark, path or workspace(spark, "account_history_extracts"))
    if not table.exists():
        start = hist(spark, data_dir).select(*BUSINESS, "effective_date", "end_date", "is_current")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        table.commit(start, note="import", closed=_is_closed(), cluster=Clustering(KEY, buckets))

    def merge_all(current, changes, archive, first):
        return scd.scd2(current, changes, KEY, TRACKED, full_extract=True, in_order=True, first_extract=first)

    return _replay(spark, data_dir, "account_history_extracts", merge_all, path=table.path, closed=_is_closed())


def scd2_replay_close_in_place(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Apply every account batch in order, closing changed rows in place with no successor."""

    def merge_all(current, changes, archive, first):
        return scd.scd2(current, changes, KEY, TRACKED, mode="close_in_place", null_safe=False, audit=Audit(),
                        archived=archive, in_order=True)

    return _replay(spark, data_dir, "account_history_in_place", merge_all, path=path, base=hist(spark, data_dir),
                   closed=_is_closed())


def _scd3_replay(spark, data_dir, name, mode, audit, path):
    def merge_all(current, changes, archive, first):
        return scd.scd3(current, changes, KEY, PREV_TRACKED, PREV_COLUMNS, mode=mode, audit=audit, in_order=True)

    return _replay(spark, data_dir, name, merge_all, path=path, base=prev(spark, data_dir), required=KEY + PREV_TRACKED)


def scd3_replay_per_column(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Apply every account batch in order to the previous-value dimension, per column."""
    return _scd3_replay(spark, data_dir, "account_prev_per_column", "per_column", Audit(), path)


def scd3_replay_row_shift(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Apply every account batch in order, any tracked change shifting every prev_ column."""
    return _scd3_replay(spark, data_dir, "account_prev_row_shift", "row", None, path)


def scd3_replay_prev_only(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Apply every account batch in order, only city and segment triggering, on current rows."""
    return _scd3_replay(spark, data_dir, "account_prev_prev_only", "prev_only", Audit(), path)


def scd1_build_from_feed(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the overwrite-style dimension from nothing, batch by batch."""

    def first(net_rows, batch):
        return net_rows.select(*BUSINESS)

    def merge_all(current, changes, archive, first):
        return scd.scd1(current, changes, KEY, TRACKED, in_order=True)

    return _replay(spark, data_dir, "account_dim_built", merge_all, path=path, first_load=first)


def scd2_build_from_feed(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the versioned dimension from nothing, batch by batch, keeping history."""

    def first(net_rows, batch):
        return stamps.initial_load(net_rows.select(*BUSINESS), 2, as_of=batch.as_of)

    def merge_all(current, changes, archive, first):
        return scd.scd2(current, changes, KEY, TRACKED, mode="history", in_order=True)

    return _replay(spark, data_dir, "account_history_built", merge_all, path=path, first_load=first, closed=_is_closed())


def scd3_build_from_feed(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the previous-value dimension from nothing, batch by batch, per column."""

    def first(net_rows, batch):
        start = net_rows.select("account_id", *PREV_TRACKED)
        return stamps.initial_load(start, 3, prev_value_columns=PREV_COLUMNS)

    def merge_all(current, changes, archive, first):
        return scd.scd3(current, changes, KEY, PREV_TRACKED, PREV_COLUMNS, mode="per_column", current=None, in_order=True)

    return _replay(spark, data_dir, "account_prev_built", merge_all, path=path, first_load=first, required=KEY + PREV_TRACKED)


# ------------------------------------------------------------------ streams and replay counts


def _stream(spark, data_dir, name, path, base, fold_fn) -> DataFrame:
    dimension = StreamingDimension(
        spark,
        path or workspace(spark, name),
        base=base,
        manifest=account_manifest(spark, data_dir),
        keys=KEY,
        fold=fold_fn,
    )
    stream = read_feed_stream(spark, table_path(data_dir, "account_changes"))
    return dimension.run(stream)


def scd1_streaming_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The overwrite-style dimension kept up to date from the feed read as a stream."""

    def fold_fn(base, changes):
        return fold.scd1_fold(base, changes, KEY, TRACKED, insert_columns=BUSINESS, audit=Audit())

    return _stream(spark, data_dir, "account_dim_stream", path, dim(spark, data_dir), fold_fn)


def scd2_streaming_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The versioned dimension's full history kept up to date from the feed read as a stream."""

    def fold_fn(base, changes):
        return fold.scd2_history_fold(base, changes, KEY, TRACKED, audit=Audit(), with_actor=True)

    return _stream(spark, data_dir, "account_history_stream", path, hist(spark, data_dir), fold_fn)


def replay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account batch, what the full-history replay does, counted before it applies."""
    m = account_manifest(spark, data_dir)
    rows = feed(spark, data_dir)
    ordered = net.with_batch_order(net.latest_in_batch(rows, KEY), m)
    set_aside = net.null_keys(rows, KEY)
    return fold.replay_counts(hist(spark, data_dir), ordered, m, set_aside, KEY, TRACKED)


def _ordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = account_manifest(spark, data_dir)
    return net.with_batch_order(net.latest_in_batch(feed(spark, data_dir), KEY), m)


def scd1_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account batch applied to the overwrite-style dimension in one pass.

    The same table as :func:`scd1_replay`, computed per key from the batches'
    net changes with one aggregation and one merge, without the versions in
    between; for catching up many batches at once.
    """
    return fold.scd1_fold(dim(spark, data_dir), _ordered_changes(spark, data_dir), KEY, TRACKED,
                          insert_columns=BUSINESS, audit=Audit())


def scd2_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account batch applied to the versioned dimension in one pass, keeping history.

    The same table as :func:`scd2_replay_history`, computed per key from each
    key's sequence of net changes (a window holding one row per batch).
    """
    return fold.scd2_history_fold(hist(spark, data_dir), _ordered_changes(spark, data_dir), KEY, TRACKED,
                                  audit=Audit(), with_actor=True)


def scd3_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account batch applied to the previous-value dimension in one pass, per column.

    The same table as :func:`scd3_replay_per_column`, from each key's sequence
    of values (stored row, then one net change per batch).
    """
    return fold.scd3_per_column_fold(prev(spark, data_dir), _ordered_changes(spark, data_dir), KEY, PREV_TRACKED,
                                     PREV_COLUMNS, audit=Audit())
