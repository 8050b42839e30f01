"""Take deliveries of any shape to a stored table and report what became of each."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..operators.checks import problem_columns
from ..sources.tables import SnapshotTable
from .apply import apply_scd

REPORT = "delivery string, accepted boolean, problem_columns array<string>, updated bigint, inserted bigint, table_rows bigint"


def submit(
    spark: SparkSession, path: str, deliveries: Iterable[tuple[str, DataFrame, list[str]]], update_columns: list[str], may_lack: list[str]
) -> DataFrame:
    """Merge deliveries (name, rows, key columns), in order, into the overwrite-style table at ``path``.

    A delivery is rejected, and leaves no file behind, if it has a column that the
    table lacks, lacks one that is not in ``may_lack``, or has a type that may lose
    digits in the table's. Only schemas are compared for that. All others are
    merged, each as a new version. One row per delivery: the columns it was rejected
    for, the table rows it updated, those it inserted, and the table's rows after it.
    """
    table, report = SnapshotTable(spark, path), []
    for name, rows, keys in deliveries:
        schema = table.read().schema
        problems = problem_columns(rows.schema, schema, set(may_lack)) | {k for k in keys if k not in schema.names}
        updated = inserted = 0
        if not problems:
            before = table.latest().version
            apply_scd(spark, rows, path, keys, 1, update_columns=update_columns, may_lack=may_lack)
            last = table.latest()
            if last.version > before:  # an empty delivery writes nothing
                updated, inserted = last.counts["update"], last.counts["insert"]
        report.append((name, not problems, sorted(problems), updated, inserted, table.latest().row_count))
    return spark.createDataFrame(report, REPORT)
