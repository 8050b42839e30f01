"""Reduce a change feed to one net change per key.

A feed may deliver a key several times in one batch, deliver exact copies, or
carry NULL keys. A merge needs each key once, so the feed is reduced first: per
key, the row that sorts last by an ordering (for example extraction time, then
delivery id). The reduction is one ``groupBy`` with ``max_by``, which Spark
aggregates partially on the map side, so a key holding a large share of the
feed collapses to one row per input partition before anything is shuffled.
Exact copies share their ordering and payload, so they never change the choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import all_of, c

_ROW = "__row"
_COUNT = "__count"


def non_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.where(all_of([c(k).isNotNull() for k in keys]))


def null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.where(~all_of([c(k).isNotNull() for k in keys]))


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    *,
    group_by: list[str] | None = None,
    count_column: str | None = None,
    distinct_column: str | None = None,
) -> DataFrame:
    """One row per (``group_by`` + ``keys``) with non-NULL keys: the greatest by ``order_by``.

    The output keeps the input's columns in their order. With ``count_column``,
    it also counts the distinct values of ``distinct_column`` in the group (or
    the rows, when no distinct column is named). Rows are then first reduced per
    (group, value), so that no single task receives every row of a hot key.
    """
    group = list(group_by or []) + list(keys)
    payload = [n for n in df.columns if n not in group]
    rows = non_null_keys(df, keys)
    if count_column and distinct_column:
        rows = latest_per_key(df, keys, order_by, group_by=[*(group_by or []), distinct_column])
    picked = rows.groupBy(*[c(g) for g in group]).agg(
        F.max_by(F.struct(*[c(n) for n in payload]), F.struct(*[c(o) for o in order_by])).alias(_ROW),
        F.count(F.lit(1)).alias(_COUNT),
    )
    values = {n: c(n) if n in group else F.col(_ROW)[n].alias(n) for n in df.columns}
    return picked.select(*values.values(), *([F.col(_COUNT).alias(count_column)] if count_column else []))


def with_batch_order(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach each feed row's batch ``as_of`` and ``actor`` from the manifest.

    Rows whose batch the manifest does not list are dropped. The manifest holds
    one row per delivered batch.
    """
    m = manifest.select(
        c("batch_id").alias("__m_batch"), c("as_of").alias("__as_of"), c("actor").alias("__actor")
    )
    return feed.join(m, c("batch_id") == F.col("__m_batch"), "inner").drop("__m_batch")


def latest_across_batches(
    feed: DataFrame, manifest: DataFrame, keys: list[str]
) -> DataFrame:
    """The batch a single merge applies: per non-NULL key, the feed row that is
    latest by (its batch's ``as_of``, ``batch_id``, ``extracted_at``, ``change_id``).
    """
    ordered = with_batch_order(feed, manifest).drop("__actor")
    net = latest_per_key(ordered, keys, ["__as_of", "batch_id", "extracted_at", "change_id"])
    return net.drop("__as_of")


def latest_in_batch(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Per (``batch_id``, key), the row with the greatest (``extracted_at``, ``change_id``)."""
    return latest_per_key(feed, keys, ["extracted_at", "change_id"], group_by=["batch_id"])
