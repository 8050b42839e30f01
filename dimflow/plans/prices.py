"""Jobs over the store price list: a legacy versioned export with text validity
bounds, and its price change feed, keyed by (store_id, sku).

Keys compare exactly: an sku differing in case or white space is another key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import c, is_true, parse_strict_timestamp
from ..operators import checks, scd
from ..operators.price_cuts import price_cuts
from ..operators.stamps import current_rows
from ..sources import schemas
from ..sources.feeds import ordered_batches, read_named
from ..sources.tables import SnapshotTable, workspace
from .apply import replay_in_order

KEY = schemas.STORE_KEY
TRACKED = schemas.STORE_TRACKED
LIST_COLUMNS = ["store_id", "sku", "price", "currency", "status"]
#: How long before a reduction the lowest price counts.
CUT_PERIOD = _dt.timedelta(days=30)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "store_price")


def price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "store_price_changes")


def price_batches(spark: SparkSession, data_dir: str):
    return ordered_batches(read_named(spark, data_dir, "batch_manifest"), "store_price")


def split_history(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed versions, and the rows set aside with the reason.

    Bounds must be NULL or a real instant in an accepted shape; a row whose end
    is earlier than its start is also set aside. Kept rows carry ``valid_from``
    as ``effective_date`` and ``valid_to`` as ``end_date``.
    """
    checked = checks.validity_problems(rows, "valid_from", "valid_to")
    good = checked.where(F.col("problem").isNull()).select(
        "store_id", "sku", "price", "currency", "status",
        parse_strict_timestamp(c("valid_from")).alias("effective_date"),
        parse_strict_timestamp(c("valid_to")).alias("end_date"),
        "is_current",
    )
    bad = checked.where(F.col("problem").isNotNull()).withColumnRenamed("problem", "reason")
    return good, bad


def timestamp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy price rows whose bounds are not timestamps or that end before they start."""
    bad = checks.validity_violations(price_history(spark, data_dir), "valid_from", "valid_to")
    return bad.select("store_id", "sku", "valid_from", "valid_to", "problem")


def store_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated (store_id, sku) keys per price batch, with counts."""
    return checks.key_violations(price_feed(spark, data_dir), KEY, group_by=["batch_id"], distinct_column="change_id")


class BadValidityBounds(ValueError):
    """The legacy history holds rows whose bounds do not parse or run backwards."""


def import_history(spark: SparkSession, rows: DataFrame, path: str, *, on_bad_bounds: str = "fail") -> SnapshotTable:
    """Write the typed legacy history as the first version of the table at ``path``.

    With ``on_bad_bounds="quarantine"`` rows with bad bounds are written to the
    table's quarantine with their reason; with ``"fail"`` the import stops
    before anything is written when any row is bad.
    """
    if on_bad_bounds not in ("quarantine", "fail"):
        raise ValueError(f"on_bad_bounds must be 'quarantine' or 'fail', not {on_bad_bounds!r}")
    good, bad = split_history(rows)
    if on_bad_bounds == "fail":
        sample = bad.limit(5).collect()
        if sample:
            raise BadValidityBounds(f"rows with bad validity bounds, e.g. {[r.asDict() for r in sample]}")
        bad = None
    table = SnapshotTable(spark, path)
    table.commit(good, quarantine=bad, note="import", closed=~is_true(c("is_current")))
    return table


def _import(spark: SparkSession, data_dir: str, path: str) -> SnapshotTable:
    return import_history(spark, price_history(spark, data_dir), path, on_bad_bounds="quarantine")


def store_price_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy history as a typed versioned table; bad rows go to its quarantine."""
    return _import(spark, data_dir, workspace(spark, "store_price")).read()


def store_price_history_replay(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Import the legacy history, then apply every price batch in order, keeping versions."""
    table = SnapshotTable(spark, path or workspace(spark, "store_price_history"))
    if not table.exists():
        _import(spark, data_dir, table.path)

    def merge_all(current, changes, archive, first):
        return scd.scd2(current, changes, KEY, TRACKED, mode="history", in_order=True)

    replayed = replay_in_order(spark, table.path, feed=price_feed(spark, data_dir),
                               batches=price_batches(spark, data_dir), keys=KEY, merge_all=merge_all,
                               required=KEY + TRACKED, closed=~is_true(c("is_current")))
    return replayed.read()


def store_price_scd1_replay(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Keep the current price list up to date by overwriting price and status from each batch."""
    good, _ = split_history(price_history(spark, data_dir))
    start = current_rows(good).select(*LIST_COLUMNS)

    def merge_all(current, changes, archive, first):
        return scd.scd1(current, changes, KEY, TRACKED, in_order=True)

    path = path or workspace(spark, "store_price_list")
    table = replay_in_order(spark, path, feed=price_feed(spark, data_dir), batches=price_batches(spark, data_dir),
                            keys=KEY, merge_all=merge_all, base=start, required=KEY + TRACKED)
    return table.read() if table.exists() else start


def price_cut_check(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every price cut of a store's article against the lowest price of the 30 days before it."""
    return price_cuts(store_price_history_replay(spark, data_dir, path), KEY, "price", CUT_PERIOD)
