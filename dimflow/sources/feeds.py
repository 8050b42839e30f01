"""Readers for tables, change feeds and the batch manifest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import as_utc


def table_path(data_dir: str, name: str) -> str:
    """Where a named Parquet table lives inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder by name, with the schema it is stored with."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Batch:
    """One delivered batch, as registered in the manifest."""

    batch_id: int
    target: str
    as_of: object
    actor: str | None


def ordered_batches(manifest: DataFrame, target: str | None = None) -> list[Batch]:
    """Registered batches in apply order (``as_of``, then ``batch_id``).

    The manifest holds one row per delivery, so this list is small metadata;
    the rows of each batch stay distributed.
    """
    m = manifest if target is None else manifest.where(F.col("target") == target)
    rows = m.select("batch_id", "target", "as_of", "actor").orderBy("as_of", "batch_id").collect()
    return [Batch(r.batch_id, r.target, as_utc(r.as_of), r.actor) for r in rows]
