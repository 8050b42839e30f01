"""Questions asked of a versioned (Type 2) table and its change feed.

Intervals are half-open, ``[effective, end)``: a NULL start means "since
always" and a NULL end means "still open".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import as_column, c, is_true
from .skew import heavy_values, salted_join
from .stamps import Validity


def contains(at: Column, validity: Validity = Validity()) -> Column:
    """Whether a version's interval contains the instant ``at``."""
    starts = c(validity.effective).isNull() | (c(validity.effective) <= at)
    ends = c(validity.end).isNull() | (c(validity.end) > at)
    return starts & ends


def as_of_snapshot(history: DataFrame, at, validity: Validity = Validity()) -> DataFrame:
    """Every version valid at ``at``, ignoring the current flag; a plain filter
    that Spark pushes into the Parquet scan."""
    return history.where(contains(as_column(at), validity))


def point_in_time(
    changes: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    columns: list[str],
    validity: Validity = Validity(),
) -> DataFrame:
    """For each distinct ``change_id`` with a key, the versions valid at its ``at``.

    An equi-join on the key with the interval test in the join condition, as a
    left join, so a change with no valid version gets one row of NULLs. The
    changes of a heavy key are dealt over many tasks, each with that key's versions.
    """
    left = changes.where(c(key).isNotNull()).select(c("change_id"), c(key), c(at)).dropDuplicates(["change_id"])
    right = history.where(c(key).isNotNull()).select(
        c(key),
        c(validity.effective).alias("__h_eff"),
        c(validity.end).alias("__h_end"),
        *[c(n).alias("__h_" + n) for n in columns],
    )
    valid = (F.col("__h_eff").isNull() | (F.col("__h_eff") <= c(at))) & (F.col("__h_end").isNull() | (F.col("__h_end") > c(at)))
    joined = salted_join(left, right, [key], heavy_values(left, key), "left", valid)
    return joined.select(
        c("change_id"),
        c(key),
        c(at),
        F.col("__h_eff").alias(validity.effective),
        F.col("__h_end").alias(validity.end),
        *[F.col("__h_" + n).alias(n) for n in columns],
    )


def integrity_violations(history: DataFrame, key: str, validity: Validity = Validity()) -> DataFrame:
    """Keys whose versions break the rules, with a count per rule.

    ``current_rows`` (flag true), ``null_flags``, ``mismatched`` (true flag with
    an end, or false flag without one), ``backwards`` (end not after start) and
    ``overlaps``: unordered pairs of non-backwards rows sharing a moment. Listed
    when ``current_rows`` is not 1 or any other count is positive.

    Overlaps are counted with a sweep over interval boundaries, not by pairing
    rows: per key, boundaries are sorted (an end before a start at the same
    instant, since intervals are half-open) and each start meets every interval
    still open, which a running sum gives.
    """
    eff, end, cur = c(validity.effective), c(validity.end), c(validity.current)
    rows = history.where(c(key).isNotNull())
    backwards = is_true(end <= eff)
    counts = rows.groupBy(c(key)).agg(
        F.count(F.when(is_true(cur), 1)).alias("current_rows"),
        F.count(F.when(cur.isNull(), 1)).alias("null_flags"),
        F.count(F.when((is_true(cur) & end.isNotNull()) | (is_true(~cur) & end.isNull()), 1)).alias("mismatched"),
        F.count(F.when(backwards, 1)).alias("backwards"),
    )
    spans = rows.where(~backwards).select(c(key), eff.alias("__s"), end.alias("__e"))
    # Boundary events: (instant, kind, delta). kind 0 = end, 1 = start; a NULL
    # start sorts first (minus infinity); a NULL end never closes.
    starts = spans.select(c(key), F.col("__s").alias("__t"), F.lit(1).alias("__kind"))
    ends = spans.where(F.col("__e").isNotNull()).select(c(key), F.col("__e").alias("__t"), F.lit(0).alias("__kind"))
    events = starts.unionByName(ends).withColumn("__delta", F.when(F.col("__kind") == 1, 1).otherwise(-1))
    sweep = Window.partitionBy(c(key)).orderBy(F.col("__t").asc_nulls_first(), F.col("__kind")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    open_before = F.coalesce(F.sum("__delta").over(sweep), F.lit(0))
    overlaps = (
        events.withColumn("__open", open_before)
        .where(F.col("__kind") == 1)
        .groupBy(c(key))
        .agg(F.sum("__open").cast("bigint").alias("overlaps"))
    )
    out = counts.join(overlaps, key, "left").select(
        c(key),
        *[F.col(n).cast("bigint").alias(n) for n in ("current_rows", "null_flags", "mismatched", "backwards")],
        F.coalesce(F.col("overlaps"), F.lit(0)).cast("bigint").alias("overlaps"),
    )
    return out.where(
        (F.col("current_rows") != 1)
        | (F.col("null_flags") > 0)
        | (F.col("mismatched") > 0)
        | (F.col("backwards") > 0)
        | (F.col("overlaps") > 0)
    )


def reconcile(
    overwrite_dim: DataFrame,
    history: DataFrame,
    key: str,
    columns: list[str],
    validity: Validity = Validity(),
) -> DataFrame:
    """Keys where an overwrite-style table and a versioned table's current rows disagree.

    Per non-NULL key, the sets of distinct value tuples on both sides are
    compared (NULL equal to NULL). ``status`` is 'only_dim' when the key has no
    current version, 'only_history' when the overwrite table lacks it, and
    'differs' when both exist with unequal sets. Equal keys are not listed.
    """
    tup = F.struct(*[c(n) for n in columns]).alias("__tup")
    d = overwrite_dim.where(c(key).isNotNull()).select(c(key), tup).distinct().withColumn("__d", F.lit(True))
    h = (
        history.where(c(key).isNotNull() & is_true(c(validity.current)))
        .select(c(key), tup).distinct().withColumn("__h", F.lit(True))
    )
    # Struct equality treats NULL fields as equal, so NULL matches NULL here.
    joined = d.join(h, [key, "__tup"], "full")
    per_key = joined.groupBy(c(key)).agg(
        F.max(F.col("__d").isNotNull()).alias("has_d"),
        F.max(F.col("__h").isNotNull()).alias("has_h"),
        F.max(F.col("__d").isNull() | F.col("__h").isNull()).alias("unequal"),
    )
    status = (
        F.when(~F.col("has_h"), "only_dim")
        .when(~F.col("has_d"), "only_history")
        .when(F.col("unequal"), "differs")
    )
    return per_key.select(c(key), status.alias("status")).where(F.col("status").isNotNull())


def late_arrivals(feed_with_order: DataFrame, key: str) -> DataFrame:
    """Changes that arrive after a newer extraction of the same key was delivered
    in an earlier batch.

    ``feed_with_order`` carries ``__as_of`` (batch processing time) beside
    ``batch_id``. Per (key, batch), the newest extraction is aggregated first
    (map-side); a running maximum over earlier batches then gives
    ``newer_extracted_at``, so the window sees one row per (key, batch), not one
    per change. One row per distinct late ``change_id``.
    """
    rows = feed_with_order.where(c(key).isNotNull())
    per_batch = rows.groupBy(c(key), c("batch_id"), F.col("__as_of")).agg(F.max("extracted_at").alias("__max_x"))
    earlier = Window.partitionBy(c(key)).orderBy(F.col("__as_of"), c("batch_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bounds = per_batch.select(
        c(key), c("batch_id"), F.max("__max_x").over(earlier).alias("newer_extracted_at")
    ).where(F.col("newer_extracted_at").isNotNull())
    late = salted_join(rows, bounds, [key, "batch_id"], heavy_values(rows, key)).where(c("extracted_at") < F.col("newer_extracted_at"))
    return late.select("change_id", "batch_id", key, "extracted_at", "newer_extracted_at").dropDuplicates(["change_id"])
