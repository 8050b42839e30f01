"""Jobs over whole account histories: keep one by event time, repair it, explain it, sum it up.

Each job takes a SparkSession and the folder holding the tables. Those that write
put their table at ``path``, or under a fresh folder of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bitemporal, net, timeline
from ..sources import schemas
from ..sources.feeds import read_named
from ..sources.tables import SnapshotTable, workspace, write_table

KEY = "account_id"
TRACKED = schemas.ACCOUNT_TRACKED
BUSINESS = schemas.ACCOUNT_COLUMNS
#: Months the portfolio report covers.
FIRST_MONTH, LAST_MONTH = _dt.date(2019, 2, 1), _dt.date(2024, 1, 1)


def scd2_event_time_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The versioned dimension with every change in its true place in time, in whatever order changes were delivered."""
    feed = read_named(spark, data_dir, "account_changes")
    columns = [*BUSINESS, "effective_date", "end_date", "is_current"]
    table = SnapshotTable(spark, path or workspace(spark, "account_history_by_event_time"))
    changes = feed.select(*BUSINESS, "extracted_at", "change_id")
    try:
        result = timeline.event_time_history(
            read_named(spark, data_dir, "account_history").select(columns), changes, KEY, TRACKED, "extracted_at", "change_id", stage=table.stage
        )
        table.commit(result, quarantine=net.null_keys(feed, [KEY]).withColumn("reason", F.lit("null_key")))
    finally:
        table.drop_staged()
    return table.read()


def history_repair(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One gap-free history per account, its last version current; accounts whose versions have no order are set aside."""
    ordered, unordered = timeline.split_unordered(read_named(spark, data_dir, "account_history"), KEY)
    table = SnapshotTable(spark, path or workspace(spark, "account_history_repaired"))
    table.commit(timeline.repair(ordered, KEY), quarantine=unordered.withColumn("reason", F.lit("no_order")))
    return table.read()


def history_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of an account's tracked values: when, by whom, from what to what."""
    return timeline.change_trail(read_named(spark, data_dir, "account_history"), KEY, TRACKED, "created_by")


def segment_portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and credit of each segment at every month's start, by the attributes valid then."""
    history = read_named(spark, data_dir, "account_history")
    report = timeline.monthly_portfolio(history, KEY, "segment", "credit_limit", FIRST_MONTH, LAST_MONTH)
    return report.select("month", "segment", "accounts", F.col("total").cast("decimal(22,2)").alias("total_credit_limit"))


def history_without_personal_data(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The versioned dimension for analysts: country, segment and credit limit only, versions equal in them joined."""
    published = timeline.joined_versions(read_named(spark, data_dir, "account_history"), KEY, ["country", "segment", "credit_limit"])
    return write_table(spark, published, path or workspace(spark, "account_history_published"))


def bitemporal_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every account change with the time it was valid and the time this was known, to reproduce any past report."""
    feed = read_named(spark, data_dir, "account_changes")
    batches = read_named(spark, data_dir, "batch_manifest").where("target = 'account'").select("batch_id", "as_of")
    known = feed.join(batches, "batch_id").withColumn("valid_from", F.coalesce("effective_date", "extracted_at"))
    changes = known.select("change_id", *BUSINESS, "extracted_at", "valid_from", F.col("as_of").alias("known_from"))
    table = SnapshotTable(spark, path or workspace(spark, "account_history_bitemporal"))
    try:
        result = bitemporal.two_axes(changes, KEY, ["extracted_at", "change_id"], stage=table.stage)
        columns = [KEY, "change_id", *BUSINESS[1:], "valid_from", "valid_to", "known_from", "known_to"]
        table.commit(result.select(*columns), quarantine=net.null_keys(feed, [KEY]).withColumn("reason", F.lit("null_key")))
    finally:
        table.drop_staged()
    return table.read()
