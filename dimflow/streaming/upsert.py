"""Keep a dimension up to date from a change feed read as a stream.

Rows may arrive in any order and more than once, and a late row may belong to
a batch whose successors were already applied. Each micro-batch therefore does
not apply its rows directly. Instead (inside ``foreachBatch``):

1. rows with a NULL key are set aside in the table's quarantine;
2. the rest are reduced to one net row per (batch, key) and appended to a
   change log beside the table;
3. the table is recomputed from its starting rows and the whole change log
   with a per-key fold (:mod:`dimflow.operators.fold`), which applies the
   registered batches in manifest order whatever order the rows came in;
4. the result is committed as a new table version recording the epoch.

A retried epoch that was already committed is skipped, the stream's own
checkpoint records which files were read, and redelivered rows reduce to the
same net rows, so restarting loses nothing and applies nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.fold import ACTOR, AS_OF
from ..operators.matching import key_present
from ..operators.net import latest_in_batch, null_keys, with_batch_order
from ..sources.tables import SnapshotTable

Fold = Callable[[DataFrame, DataFrame], DataFrame]


def read_feed_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored feed, one Parquet file or a folder of them, as a stream with its own schema.

    The stream gets the path as a pattern that only the path itself matches:
    it takes a plain path for a folder, in which a single file cannot be found.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


class StreamingDimension:
    """A table kept up to date by a streaming query over its change feed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        base: DataFrame,
        manifest: DataFrame,
        keys: list[str],
        fold: Fold,
    ):
        self.spark = spark
        self.table = SnapshotTable(spark, path)
        self.base = base
        self.manifest = manifest
        self.keys = keys
        self.fold = fold
        self.log_path = f"{self.table.path}/_changes"

    def _committed_epochs(self) -> set[int]:
        return {
            int(r.note.split(":", 1)[1]) for r in self.table.commits() if r.note and r.note.startswith("epoch:")
        }

    def apply_micro_batch(self, rows: DataFrame, epoch_id: int) -> None:
        """Fold the keys that the micro-batch touches anew; all other rows stay as the last version has them."""
        if epoch_id in self._committed_epochs():
            return
        set_aside = null_keys(rows, self.keys).withColumn("reason", F.lit("null_key"))
        latest_in_batch(rows, self.keys).write.mode("append").parquet(self.log_path)
        touched = key_present(rows, self.keys)
        # A key's rows of one batch may have come in several epochs.
        logged = self.spark.read.parquet(self.log_path).join(touched, self.keys, "left_semi").select(rows.columns)
        ordered = with_batch_order(latest_in_batch(logged, self.keys), self.manifest)
        folded = self.fold(self.base.join(touched, self.keys, "left_semi").select(self.base.columns), ordered)
        last = self.table.read() if self.table.exists() else self.fold(self.base, ordered.limit(0))
        rest = last.join(touched, self.keys, "left_anti").select(last.columns)
        self.table.commit(rest.unionByName(folded), quarantine=set_aside, note=f"epoch:{epoch_id}")

    def run(self, stream: DataFrame, checkpoint: str | None = None) -> DataFrame:
        """Run the stream until every available file is processed; return the table.

        Its progress is kept in the table's folder unless ``checkpoint`` names
        another, so a later run goes on where this one ends.
        """
        checkpoint = checkpoint or f"{self.table.path}/_stream_checkpoint"
        query = (
            stream.writeStream.foreachBatch(self.apply_micro_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self.table.read() if self.table.exists() else self.base


__all__ = ["ACTOR", "AS_OF", "StreamingDimension", "read_feed_stream"]
