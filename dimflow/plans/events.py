"""A summary table kept up to date by merging on a composite key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import c
from ..operators import scd
from ..sources.feeds import table_path

SUMMARY_KEY = ["user_id", "event_type"]


def window_counts(events: DataFrame, start: str, end: str) -> DataFrame:
    """Events per (user_id, event_type) with ``start <= ts < end``, repeats included.

    The bounds are wall-clock text cast to the column's own timestamp type, so
    the filter is pushed to the Parquet scan.
    """
    ts_type = events.schema["ts"].dataType
    lo = F.lit(start).cast(ts_type)
    hi = F.lit(end).cast(ts_type)
    return (
        events.where((c("ts") >= lo) & (c("ts") < hi))
        .groupBy(*SUMMARY_KEY)
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def event_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for 1-3 January 2024 upserted with those of 4-6 January, on (user, event type)."""
    events = spark.read.parquet(table_path(data_dir, "events")).select("ts", *SUMMARY_KEY)
    summary = window_counts(events, "2024-01-01 00:00:00", "2024-01-04 00:00:00")
    batch = window_counts(events, "2024-01-04 00:00:00", "2024-01-07 00:00:00")
    return scd.scd1(summary, batch, SUMMARY_KEY, ["event_count"])
