"""One scheduled job across both feeds: every registered batch, in manifest
order, applied to every dimension its target feeds.

Account batches feed the overwrite-style, versioned and previous-value
account dimensions; price batches feed the versioned price history and the
current price list. Each dimension is its own versioned table, so a stop at
any point resumes at the first batch a dimension has not committed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import c, is_true
from ..operators import net, scd
from ..operators.stamps import Audit, current_rows
from ..sources import schemas
from ..sources.feeds import ordered_batches, read_named
from ..sources.tables import SnapshotTable, workspace, write_table
from .apply import replay_in_order
from .prices import LIST_COLUMNS, split_history


@dataclass
class Dimension:
    name: str
    target: str
    keys: list[str]
    required: list[str]
    merge_all: Callable
    base: Callable[[], DataFrame | None]
    # Rows that the first load leaves out, for the table's quarantine.
    set_aside: Callable[[], DataFrame] | None = None
    # Rows that no later batch can change, kept in the table's archive.
    closed: Column | None = None


#: The change feed of each target that the manifest names.
FEEDS = {"account": "account_changes", "store_price": "store_price_changes"}


def _dimensions(spark: SparkSession, data_dir: str) -> list[Dimension]:
    a_key, a_tracked = schemas.ACCOUNT_KEY, schemas.ACCOUNT_TRACKED
    p_key, p_tracked = schemas.STORE_KEY, schemas.STORE_TRACKED

    versions = ~is_true(F.col("is_current"))

    def prices_start():
        return split_history(read_named(spark, data_dir, "store_price"))[0]

    return [
        Dimension("account_dim", "account", a_key, a_key + a_tracked,
                  lambda t, n, *_: scd.scd1(t, n, a_key, a_tracked, audit=Audit(), in_order=True),
                  lambda: read_named(spark, data_dir, "account_dim")),
        Dimension("account_history", "account", a_key, a_key + a_tracked,
                  lambda t, n, *_: scd.scd2(t, n, a_key, a_tracked, mode="history", audit=Audit(), actor=True, in_order=True),
                  lambda: read_named(spark, data_dir, "account_history"), closed=versions),
        Dimension("account_prev", "account", a_key, a_key + schemas.ACCOUNT_PREV_TRACKED,
                  lambda t, n, *_: scd.scd3(t, n, a_key, schemas.ACCOUNT_PREV_TRACKED, schemas.ACCOUNT_PREV_COLUMNS,
                                            mode="per_column", audit=Audit(), in_order=True),
                  lambda: read_named(spark, data_dir, "account_prev")),
        Dimension("store_price_history", "store_price", p_key, p_key + p_tracked,
                  lambda t, n, *_: scd.scd2(t, n, p_key, p_tracked, mode="history", in_order=True),
                  prices_start, lambda: split_history(read_named(spark, data_dir, "store_price"))[1], versions),
        Dimension("store_price_list", "store_price", p_key, p_key + p_tracked,
                  lambda t, n, *_: scd.scd1(t, n, p_key, p_tracked, in_order=True),
                  lambda: current_rows(prices_start()).select(*LIST_COLUMNS)),
    ]


def _apply_all(spark: SparkSession, data_dir: str, root: str, dims: list[Dimension]) -> None:
    """Apply every registered batch in manifest order to some dimensions, each a table of its own under ``root``.

    Spark runs jobs submitted from several threads side by side, so the
    dimensions are driven concurrently, each through its own ordered replay.
    Those of one feed share its net changes, which are worked out once.
    """
    feeds = {target: read_named(spark, data_dir, name) for target, name in FEEDS.items()}
    batches = ordered_batches(read_named(spark, data_dir, "batch_manifest"))

    shared, lock, keys = SnapshotTable(spark, f"{root}/_feeds"), Lock(), {d.target: d.keys for d in dims}

    @cache
    def net_changes(target: str) -> DataFrame:
        return shared.stage(net.latest_in_batch(feeds[target], keys[target]), target)

    def net_once(target: str) -> DataFrame:
        with lock:
            return net_changes(target)

    def run(d: Dimension) -> None:
        path = f"{root}/{d.name}"
        table = SnapshotTable(spark, path)
        if d.set_aside and not table.commits() and not (bad := d.set_aside()).isEmpty():
            table.commit(None, quarantine=bad, note="rows with bad validity bounds")
        replay_in_order(spark, path, feed=feeds[d.target], batches=[b for b in batches if b.target == d.target],
                        keys=d.keys, merge_all=d.merge_all, base=None if table.exists() else d.base(),
                        required=d.required, closed=d.closed, net=lambda: net_once(d.target))

    try:
        with ThreadPoolExecutor(max_workers=len(dims)) as pool:
            for done in [pool.submit(run, d) for d in dims]:
                done.result()
    finally:
        shared.drop_staged()


def run_schedule(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Apply every registered batch in manifest order; return the run report.

    One report row per (batch, dimension its target feeds): the version the
    batch produced and its row count; action 'skip' for a batch with no rows,
    'set_aside' for one whose rows all had NULL keys.
    """
    manifest = read_named(spark, data_dir, "batch_manifest")
    dims = _dimensions(spark, data_dir)
    _apply_all(spark, data_dir, root, dims)
    report = None
    for d in dims:
        table = SnapshotTable(spark, f"{root}/{d.name}")
        log = spark.read.parquet(f"{table.path}/_commits") if table.exists() else None
        if log is None:
            continue
        part = log.where(F.col("batch_id").isNotNull()).select(
            "batch_id", F.lit(d.name).alias("dimension"), F.lit(d.target).alias("__target"), "version", "row_count",
            F.col("data").isNull().alias("__only_set_aside"),
        )
        report = part if report is None else report.unionByName(part)
    targets = spark.createDataFrame([(d.name, d.target) for d in dims], "dimension string, __target string")
    planned = manifest.select("batch_id", "target", "as_of").join(
        targets, manifest["target"] == targets["__target"], "inner"
    ).drop("__target")
    out = planned.join(report.drop("__target"), ["batch_id", "dimension"], "left") if report is not None else planned
    if report is None:
        out = out.withColumns({"version": F.lit(None).cast("int"), "row_count": F.lit(None).cast("bigint"),
                               "__only_set_aside": F.lit(None).cast("boolean")})
    action = (
        F.when(F.col("version").isNull(), "skip")
        .when(F.col("__only_set_aside"), "set_aside")
        .otherwise("merge")
    )
    return out.select("batch_id", "target", "as_of", "dimension", action.alias("action"), "version", "row_count")


def manifest_driven_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job into a fresh folder and return its run report."""
    return run_schedule(spark, data_dir, workspace(spark, "schedule"))


#: The dimensions of a full load, and the stored table that each goes on from.
LOADED = {"account_dim": "account_dim", "account_history": "account_history", "account_prev": "account_prev", "store_price_history": "store_price"}


def load_run_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load four dimensions from both feeds and log what each batch did to each, as counted while it was written.

    One row per batch and dimension it feeds, also for a batch without rows, which
    writes no version. Inserted, updated and stored rows come from the tables' own
    commit logs. The log is itself a table, beside those of the dimensions.
    """
    root = root or workspace(spark, "load")
    dims = [d for d in _dimensions(spark, data_dir) if d.name in LOADED]
    _apply_all(spark, data_dir, root, dims)
    manifest = read_named(spark, data_dir, "batch_manifest").select("batch_id", "target", "as_of", "actor")
    delivered = {}
    for target, keys in {d.target: d.keys for d in dims}.items():
        feed = read_named(spark, data_dir, FEEDS[target])
        # Keys and set-aside deliveries are made distinct first, so no task gets all rows of a batch.
        applied = net.non_null_keys(feed, keys).select("batch_id", *keys).distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("applied"))
        aside = net.null_keys(feed, keys).select("batch_id", "change_id").distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("quarantined"))
        delivered[target] = applied.join(aside, "batch_id", "full")
    report = None
    for d in dims:
        written = [(r.batch_id, r.counts["insert"], r.counts["update"], r.row_count) for r in SnapshotTable(spark, f"{root}/{d.name}").commits() if r.counts]
        before = written[0][3] - written[0][1] if written else d.base().count()
        log = spark.createDataFrame(written, "batch_id bigint, inserted bigint, updated bigint, rows bigint")
        part = manifest.where(c("target") == d.target).join(delivered[d.target], "batch_id", "left").join(log, "batch_id", "left")
        # One row per batch: a batch without a version leaves the rows of the last one.
        so_far = Window.partitionBy("target").orderBy("as_of", "batch_id")
        part = part.withColumn("table_rows", F.coalesce(F.last("rows", ignorenulls=True).over(so_far), F.lit(before)))
        counts = [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("applied", "quarantined", "inserted", "updated", "table_rows")]
        part = part.select("batch_id", F.lit(LOADED[d.name]).alias("dimension"), "as_of", "actor", *counts)
        report = part if report is None else report.unionByName(part)
    return write_table(spark, report, f"{root}/run_log")
