"""What a merge would do, counted or logged per key, without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import c, changed_column_names, row_differs, s
from .matching import matched, merge_join, source_only, target_only

MERGE_ACTIONS = ("inserted", "updated", "unchanged", "target_only")


def merge_actions(
    target: DataFrame, source: DataFrame, keys: list[str], tracked: list[str], *, null_safe: bool = True
) -> DataFrame:
    """Every row of the merge join labelled with what the merge does to it."""
    joined = merge_join(target, source, keys)
    action = (
        F.when(source_only(), "inserted")
        .when(target_only(), "target_only")
        .when(matched() & row_differs(tracked, null_safe), "updated")
        .otherwise("unchanged")
    )
    return joined.withColumn("action", action)


def merge_metrics(
    target: DataFrame, source: DataFrame, keys: list[str], tracked: list[str], *, null_safe: bool = True
) -> DataFrame:
    """Exactly four rows (action, row_count): rows inserted, updated, unchanged
    and left untouched by an overwrite-style merge; zero counts included.

    'updated' and 'unchanged' count table rows (a key stored twice counts
    twice); 'inserted' counts batch rows; 'target_only' includes NULL keys.
    """
    counts = merge_actions(target, source, keys, tracked, null_safe=null_safe).groupBy("action").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    # Pivot to one row of four columns, then unpivot: all four actions appear,
    # zeros included, without joining to a literal list.
    wide = counts.groupBy().pivot("action", list(MERGE_ACTIONS)).agg(F.first("row_count"))
    stacked = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("action"), F.coalesce(F.col(a), F.lit(0)).cast("bigint").alias("row_count")) for a in MERGE_ACTIONS])
        ).alias("m")
    )
    return stacked.select("m.action", "m.row_count")


def merge_decisions(
    target: DataFrame, source: DataFrame, keys: list[str], tracked: list[str], *, null_safe: bool = True
) -> DataFrame:
    """One row per matched (batch row, table row) pair and per unmatched batch row.

    ``action`` is 'insert', 'update' or 'unchanged'; ``changed_columns`` lists
    the differing tracked columns in the order given (empty when unchanged,
    NULL for an insert). Table-only rows are not listed.
    """
    joined = merge_join(target, source, keys).where(matched() | source_only())
    changed = changed_column_names(tracked, null_safe)
    return joined.select(
        *[s(k).alias(k) for k in keys],
        F.when(source_only(), "insert").when(F.size(changed) > 0, "update").otherwise("unchanged").alias("action"),
        F.when(source_only(), F.lit(None).cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows (NULL keys never listed).

    Counts are exact: a partial aggregation combines each key map-side, so even
    a key holding a third of the rows costs one row per input partition in the
    shuffle. The error bound is therefore zero, within any stated bound.
    Columns: the key, ``row_count`` and ``share`` = row_count / all rows.
    """
    per_key = df.groupBy(c(key)).agg(F.count(F.lit(1)).alias("row_count"))
    # One scalar: the number of rows, summed from the per-key counts.
    total = per_key.agg(F.sum("row_count")).first()[0] or 0
    out = per_key.where(c(key).isNotNull() & (F.col("row_count") >= F.lit(total * min_share)))
    return out.select(
        c(key),
        F.col("row_count").cast("bigint").alias("row_count"),
        (F.col("row_count") / F.lit(max(total, 1))).cast("double").alias("share"),
    )
