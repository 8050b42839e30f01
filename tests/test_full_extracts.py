"""A history kept by full extracts against a plain Python replay, and the layout that spares its shuffle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimflow.operators.scd import scd2
from dimflow.plans import accounts
from dimflow.sources.feeds import read_named
from dimflow.sources.tables import Clustering, SnapshotTable

from .support import diff, spark_rows
from .test_plans import plan
from .test_timelines import counted

TRACKED = slice(1, 8)


def replayed(history, batches):
    """Applies (processing time, extract by key) pairs to rows that end with start, end and flag."""
    for as_of, extract in batches:
        closed, current, after = set(), set(), []
        for row in history:
            if row[-1]:
                current.add(row[0])
                if row[0] not in extract or extract[row[0]][TRACKED] != row[TRACKED]:
                    closed.add(row[0])
                    row = (*row[:-2], as_of, False)
            after.append(row)
        history = after + [(*row, as_of, None, True) for key, row in extract.items() if key in closed or key not in current]
    return history


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_full_extracts_equal_a_plain_replay(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    columns = [*accounts.BUSINESS, "effective_date", "end_date", "is_current"]
    history = [tuple(r) for r in read_named(spark, d, "account_history").select(columns).collect()]
    changes = read_named(spark, d, "account_changes").where("account_id is not null").select("batch_id", "extracted_at", "change_id", *accounts.BUSINESS).collect()
    batches = []
    for batch in sorted((r for r in accounts.account_manifest(spark, d).collect()), key=lambda r: (r.as_of, r.batch_id)):
        rows = sorted((r for r in changes if r.batch_id == batch.batch_id), key=lambda r: (r.extracted_at, r.change_id))
        if rows:
            batches.append((batch.as_of, {r.account_id: tuple(r)[3:] for r in rows}))
    assert len(batches) > 1
    got, want = spark_rows(accounts.scd2_full_extracts(spark, d)), counted(replayed(history, batches))
    assert got == want, diff(got, want)


def test_merge_into_a_clustered_table_shuffles_the_batch_alone(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/it's a table")
    rows = spark.range(2000).select(F.col("id").alias("k"), F.lit("a").alias("v"), F.lit(None).cast("timestamp").alias("effective_date"),
                                    F.lit(None).cast("timestamp").alias("end_date"), (F.col("id") % 3 > 0).alias("is_current"))
    table.commit(rows, closed=~F.col("is_current"), cluster=Clustering(["k"], 8))
    batch = spark.range(1000, 3000).select(F.col("id").alias("k"), F.lit("b").alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        current, archive = table.read_parts()
        merged = scd2(current, batch, ["k"], as_of=dt.datetime(2024, 1, 1))
        text = plan(merged)
        shuffled = [part for part in text.split("\n\n") if ") Exchange" in part.split("\n")[0]]
        assert shuffled and all("effective_date" not in part for part in shuffled), text
        table.commit(merged, closed=~F.col("is_current"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert table.latest().buckets == 8 and not spark.catalog.listTables()
    assert archive.count() == 667
    assert table.read_parts()[0].count() == table.read().where("is_current").count() == 666 + 2000


def test_clustered_table_without_open_rows(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/t")
    row = spark.createDataFrame([(1, False)], "k int, is_current boolean")
    table.commit(row, closed=~F.col("is_current"), cluster=Clustering(["k"], 4))
    assert table.read_parts()[0].count() == 0 and table.read().count() == 1
    table.commit(row.withColumn("is_current", F.lit(True)), closed=~F.col("is_current"))
    assert table.latest().buckets == 4 and table.read_parts()[0].count() == 1 and table.read().count() == 2
    table.commit(row.limit(0))
    assert table.read().count() == 0
