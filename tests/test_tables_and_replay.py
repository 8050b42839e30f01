"""Versioned tables, ordered replays and their resume, and the per-key folds
that must give the same tables as replaying batch by batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimflow.operators import fold, net, scd
from dimflow.operators.stamps import Audit
from dimflow.plans import accounts
from dimflow.plans.apply import apply_scd, replay_batches
from dimflow.sources.feeds import Batch, ordered_batches
from dimflow.sources.tables import SnapshotTable, read_table

from .support import diff, spark_rows

UTC = dt.timezone.utc


def test_versions_are_new_folders_and_old_ones_stay_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    table.commit(spark.createDataFrame([(1, "a")], "id int, v string"))
    table.commit(spark.createDataFrame([(1, "b"), (2, "c")], "id int, v string"))
    log = table.commits()
    assert [r.version for r in log] == [1, 2] and log[0].data != log[1].data
    assert table.read(version=1).count() == 1 and table.read().count() == 2
    assert read_table(spark, table.path).count() == 2


def _feed(spark):
    rows = [  # made-up deliveries: batch, key, value, extraction hour, delivery id
        (10, 1, "a", 1, 100), (10, 1, "b", 2, 101), (10, None, "x", 1, 102),
        (20, 1, "c", 1, 200), (20, 2, "d", 1, 201), (20, 2, "d", 1, 201),
        (30, 2, "e", 5, 300), (30, 3, "f", 1, 301), (40, None, "z", 1, 400),
    ]
    return spark.createDataFrame(
        [(b, k, v, dt.datetime(2024, 1, 1, h, tzinfo=UTC), c) for b, k, v, h, c in rows],
        "batch_id bigint, id bigint, v string, extracted_at timestamp, change_id bigint",
    )


BATCHES = [Batch(10, "t", dt.datetime(2024, 2, 1, tzinfo=UTC), "a"),
           Batch(15, "t", dt.datetime(2024, 2, 15, tzinfo=UTC), "a"),
           Batch(20, "t", dt.datetime(2024, 3, 1, tzinfo=UTC), "b"),
           Batch(30, "t", dt.datetime(2024, 4, 1, tzinfo=UTC), "c"),
           Batch(40, "t", dt.datetime(2024, 5, 1, tzinfo=UTC), "d")]


def _step(current, net_rows, batch):
    return scd.scd1(current, net_rows, ["id"], ["v"])


def test_replay_applies_in_order_skips_empty_and_quarantines(spark, tmp_path):
    base = spark.createDataFrame([(1, "old"), (9, "keep")], "id bigint, v string")
    table = replay_batches(spark, str(tmp_path / "t"), feed=_feed(spark), batches=BATCHES, keys=["id"],
                           merge_step=_step, base=base)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "c"), (2, "e"), (3, "f"), (9, "keep")]
    assert table.applied_batches() == [10, 20, 30, 40]
    # The last batch held only a NULL key: it is recorded and set aside, with no new data version.
    assert [r.data is None for r in table.commits()] == [False, False, False, True]
    assert table.quarantine().where(F.col("id").isNull()).count() == 2


def test_replay_resumes_without_applying_a_batch_twice(spark, tmp_path):
    path = str(tmp_path / "t")
    base = spark.createDataFrame([(1, "old")], "id bigint, v string")
    replay_batches(spark, path, feed=_feed(spark), batches=BATCHES[:2], keys=["id"], merge_step=_step, base=base)
    calls = []

    def counting(current, net_rows, batch):
        calls.append(batch.batch_id)
        return _step(current, net_rows, batch)

    table = replay_batches(spark, path, feed=_feed(spark), batches=BATCHES, keys=["id"], merge_step=counting,
                           base=base)
    assert calls == [20, 30]
    assert table.applied_batches() == [10, 20, 30, 40]
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "c"), (2, "e"), (3, "f")]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_folds_equal_batch_by_batch_replays(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    m = accounts.account_manifest(spark, d)
    changes = net.with_batch_order(net.latest_in_batch(accounts.feed(spark, d), ["account_id"]), m)
    one_pass = fold.scd1_fold(accounts.dim(spark, d), changes, ["account_id"], accounts.TRACKED,
                              insert_columns=accounts.BUSINESS, audit=Audit())
    stepwise = accounts.scd1_replay(spark, d)
    a, b = spark_rows(one_pass), spark_rows(stepwise)
    assert a == b, diff(a, b)
    history = fold.scd2_history_fold(accounts.hist(spark, d), changes, ["account_id"], accounts.TRACKED,
                                     audit=Audit(), with_actor=True)
    a, b = spark_rows(history), spark_rows(accounts.scd2_replay_history(spark, d))
    assert a == b, diff(a, b)


def test_history_replay_keeps_one_open_row_per_touched_key(spark, data_root):
    d = f"{data_root}/odd"
    final = accounts.scd2_replay_history(spark, d)
    touched = accounts.feed(spark, d).where("account_id is not null").select("account_id").distinct()
    start = accounts.hist(spark, d).where("is_current").groupBy("account_id").count().where("count > 1")
    open_rows = final.where("is_current").join(touched, "account_id").join(start, "account_id", "left_anti")
    assert open_rows.groupBy("account_id").count().where("count > 1").count() == 0


def test_manifest_order(spark, data_root):
    batches = ordered_batches(accounts.manifest(spark, f"{data_root}/sf0.01"))
    keys = [(b.as_of, b.batch_id) for b in batches]
    assert keys == sorted(keys)


def test_backfills_equal_replays(spark, data_root):
    d = f"{data_root}/sf0.01"
    for one_pass, stepwise in ((accounts.scd1_backfill, accounts.scd1_replay),
                               (accounts.scd2_history_backfill, accounts.scd2_replay_history),
                               (accounts.scd3_backfill, accounts.scd3_replay_per_column)):
        a, b = spark_rows(one_pass(spark, d)), spark_rows(stepwise(spark, d))
        assert a == b, diff(a, b)


def test_a_replay_writes_each_closed_row_once(spark, data_root, tmp_path):
    path = str(tmp_path / "history")
    result = accounts.scd2_replay_history(spark, f"{data_root}/odd", path)
    archived = [str(p) for p in (tmp_path / "history").glob("v*/__closed=true")]
    closed = result.where("not coalesce(is_current, false)")
    assert len(archived) > 1 and spark.read.parquet(*archived).count() == closed.count()
    assert SnapshotTable(spark, path).latest().row_count == result.count()


def test_a_merge_counts_what_it_does_while_it_writes(spark, tmp_path):
    start = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (4, "d")], "id int, v string")
    batch = spark.createDataFrame([(1, "a"), (2, "x"), (3, "y")], "id int, v string")
    wanted = {
        1: {"insert": 1, "update": 3, "unchanged": 0, "target_only": 2},
        2: {"insert": 2, "update": 2, "unchanged": 1, "target_only": 2},
        3: {"insert": 1, "update": 2, "unchanged": 1, "target_only": 2},
    }
    for kind, counts in wanted.items():
        table = SnapshotTable(spark, str(tmp_path / f"t{kind}"))
        first = start if kind != 2 else start.selectExpr("*", "timestamp'2020-01-01' effective_date", "cast(null as timestamp) end_date", "true is_current")
        first.write.parquet(str(tmp_path / f"stored{kind}"))
        table.adopt(str(tmp_path / f"stored{kind}"))
        merged = apply_scd(spark, batch, table.path, ["id"], kind, update_columns=["v"], prev_value_columns=["v"] if kind == 3 else None)
        assert table.latest().counts == counts and table.latest().row_count == merged.count()
        assert merged.columns == first.columns + (["prev_v"] if kind == 3 else [])
