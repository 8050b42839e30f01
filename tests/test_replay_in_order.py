"""Many batches applied in one pass: every batch's version, stored without repeating the table for each."""

import datetime as dt

from pyspark.sql import functions as F

from dimflow.operators import scd
from dimflow.plans import apply
from dimflow.plans.apply import replay_batches, replay_in_order
from dimflow.sources.feeds import Batch
from dimflow.sources.tables import SnapshotTable

from .support import diff, spark_rows

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BATCHES = [Batch(10 + i, "t", START + dt.timedelta(days=i), f"loader {i}") for i in range(6)]


def test_versions_equal_those_of_single_merges_and_rows_are_stored_once(spark, tmp_path):
    base = spark.range(500).select("id", F.lit("old").alias("v"), F.lit(None).cast("timestamp").alias("effective_date"),
                                   F.lit(None).cast("timestamp").alias("end_date"), (F.col("id") % 5 > 0).alias("is_current"))
    # Made-up changes: one key in every batch, one that comes late, repeats, and a NULL key; the fourth batch is empty.
    rows = [(b.batch_id, key, value, b.as_of, b.batch_id * 10 + n) for i, b in enumerate(BATCHES) if i != 3
            for n, (key, value) in enumerate([(1, f"new {i // 2}"), (600 + i // 2, None), (None, "x"), (7, "old")])]
    feed = spark.createDataFrame(rows, "batch_id bigint, id bigint, v string, extracted_at timestamp, change_id bigint")
    common = {"feed": feed, "batches": BATCHES, "keys": ["id"], "base": base, "closed": ~F.col("is_current")}
    once = replay_in_order(spark, str(tmp_path / "once"), **common,
                           merge_all=lambda t, n, *_: scd.scd2(t, n, ["id"], ["v"], in_order=True))
    single = replay_batches(spark, str(tmp_path / "single"), **common,
                            merge_step=lambda t, n, b, _: scd.scd2(t, n, ["id"], ["v"], as_of=b.as_of))
    assert once.applied_batches() == single.applied_batches() == [10, 11, 12, 14, 15]
    for version in range(1, 6):
        got, want = spark_rows(once.read(version)), spark_rows(single.read(version))
        assert got == want, diff(got, want)
    assert [r.row_count for r in once.commits() if r.data] == [r.row_count for r in single.commits()]
    stored = spark.read.option("recursiveFileLookup", "true").parquet(*[str(p) for p in (tmp_path / "once").glob("v*")])
    assert stored.count() < 500 + 2 * len(rows)
    assert SnapshotTable(spark, once.path).quarantine().count() == 5


def test_a_run_of_some_batches_reduces_only_their_rows(spark, tmp_path, monkeypatch):
    reduced, latest_in_batch = [], apply.latest_in_batch

    def seen(feed, keys):
        reduced.append(sorted(r[0] for r in feed.select("batch_id").distinct().collect()))
        return latest_in_batch(feed, keys)

    monkeypatch.setattr(apply, "latest_in_batch", seen)
    rows = [(b.batch_id, key, f"{b.batch_id}", b.as_of, b.batch_id) for b in BATCHES[:3] for key in (1, b.batch_id)]
    feed = spark.createDataFrame(rows, "batch_id bigint, id bigint, v string, extracted_at timestamp, change_id bigint")
    table = replay_in_order(spark, str(tmp_path / "some"), feed=feed, batches=BATCHES[:3], keys=["id"], most=1,
                            base=spark.createDataFrame([(1, "old"), (1, "copy"), (None, "no key")], "id bigint, v string"),
                            merge_all=lambda t, n, *_: scd.scd1(t, n, ["id"], ["v"], in_order=True))
    assert reduced == [[10]]
    assert sorted(map(tuple, table.read().collect()), key=str) == [(1, "10"), (1, "10"), (10, "10"), (None, "no key")]


def test_history_in_order_equals_single_merges_without_lists_of_changes(spark):
    # Made-up keys: 1 has two current rows that differ, 2 leaves and returns, 3 never comes, 4 is new, 5 has two equal rows.
    kind = "id bigint, v string, effective_date timestamp, end_date timestamp, is_current boolean"
    table = spark.createDataFrame([(k, v, None, None, True) for k, v in [(1, "a"), (1, "b"), (2, "a"), (3, None), (5, "a"), (5, "a"), (None, "a")]], kind)
    given = [[(1, "a"), (2, "a"), (5, "a")], [(1, "a"), (4, None), (5, "b")], [(1, None), (2, "a"), (4, None), (5, "b")]]
    facts = [(i + 1, b.as_of, b.actor, b.batch_id) for i, b in enumerate(BATCHES[:3])]
    of_batch = "__version int, __as_of timestamp, __actor string, batch_id bigint"
    changes = spark.createDataFrame([(k, v, *facts[i], i + 1, facts[i + 1] if i < 2 else None) for i, rows in enumerate(given) for k, v in rows],
                                    f"id bigint, v string, {of_batch}, __turn int, __next struct<{of_batch}>")
    first = F.struct(*[F.lit(x).alias(n.split()[0]) for x, n in zip(facts[0], of_batch.split(", "))])
    for full in (False, True):
        merged = scd.scd2(table, changes, ["id"], ["v"], in_order=True, full_extract=full, first_extract=first if full else None)
        assert "collect_list" not in merged._jdf.queryExecution().optimizedPlan().toString()
        want = table
        for b, rows in zip(BATCHES, given):
            want = scd.scd2(want, spark.createDataFrame(rows, "id bigint, v string"), ["id"], ["v"], as_of=b.as_of, full_extract=full)
            want = spark.createDataFrame(want.collect(), kind)
        got = spark_rows(merged.where("__until is null").select(table.columns))
        assert got == spark_rows(want), diff(got, spark_rows(want))
