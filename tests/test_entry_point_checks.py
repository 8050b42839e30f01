"""What the create-or-merge entry point, the replays and the imports refuse, and
the options they pass on. All rows are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimflow import Validity, apply_scd, scd2
from dimflow.operators.checks import SchemaMismatch, validity_violations
from dimflow.plans import accounts, prices
from dimflow.plans.apply import LateBatch, replay_batches
from dimflow.sources import Batch
from dimflow.sources.tables import SnapshotTable

from .support import diff, spark_rows

T1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def files(path):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(path) for f in names)


@pytest.mark.parametrize("rows,schema", [
    ([(1, 2.3456)], "id int, price double"),
    ([(1, 2, "x")], "id int, price int, extra string"),
    ([(1,)], "id int"),
    ([(2,)], "price int"),
    ([(1, 2), (1, 3)], "id int, price int"),
    ([], "id int, price int"),
])
def test_refused_and_empty_batches_leave_no_file(spark, tmp_path, rows, schema):
    path = str(tmp_path / "t")
    apply_scd(spark, spark.createDataFrame([(1, 1)], "id int, price int"), path, ["id"], 1)
    before = files(path)
    batch = spark.createDataFrame(rows, schema)
    if rows:
        with pytest.raises(ValueError):
            apply_scd(spark, batch, path, ["id"], 1, update_columns=["price"])
    else:
        assert apply_scd(spark, batch, path, ["id"], 1).count() == 1
    assert files(path) == before and "_staged" not in "".join(before)


def test_type3_takes_condition_flag_name_and_null_safety(spark, tmp_path):
    start = spark.createDataFrame([(1, "a", 5, True), (2, "a", 5, False), (3, None, 5, True)], "id int, city string, size int, live boolean")
    batch = spark.createDataFrame([(1, "b", 9), (2, "b", 9), (3, "b", 2)], "id int, city string, size int")
    args = dict(update_columns=["city", "size"], prev_value_columns=["city"], as_of=T1, validity=Validity(current="live"))

    def run(name, **more):
        SnapshotTable(spark, str(tmp_path / name)).commit(start)
        out = apply_scd(spark, batch, str(tmp_path / name), ["id"], 3, **args, **more)
        return {r.id: (r.city, r.prev_city) for r in out.collect()}

    assert run("flag", mode="prev_only", null_safe=True) == {1: ("b", "a"), 2: ("a", None), 3: ("b", None)}
    assert run("plain", mode="prev_only", null_safe=False)[3] == (None, None)
    text = "source.size > target.`size` and 'source.size' <> 'x'"
    assert run("text", condition=text) == {1: ("b", "a"), 2: ("b", "a"), 3: (None, None)}


def test_history_merge_keeps_maps_and_every_repeated_row(spark):
    table = spark.createDataFrame([(1, "a", {"k": 1}, None, None, True)], "id int, v string, m map<string,int>, effective_date timestamp, end_date timestamp, is_current boolean")
    batch = spark.createDataFrame([(1, "b", {"k": 2}), (1, "c", {"k": 3}), (None, "n", None)], "id int, v string, m map<string,int>")
    out = scd2(table, batch, ["id"], ["v"], as_of=T1)
    found = sorted((str(r.id), r.v, (r.m or {}).get("k"), r.is_current) for r in out.collect())
    assert [x for x in found if x[3]] == [("1", "b", 2, True), ("1", "c", 3, True), ("None", "n", None, True)]


def test_a_commit_by_another_session_is_seen(spark, tmp_path):
    path = str(tmp_path / "t")
    mine = SnapshotTable(spark, path)
    mine.commit(spark.range(1))
    assert mine.read().count() == 1
    # What another process does: write a version, then its log row.
    spark.range(5).write.parquet(f"{path}/v2")
    log = spark.read.parquet(f"{path}/_commits").withColumns({"version": F.lit(2), "data": F.lit(f"{path}/v2")})
    spark.createDataFrame(log.collect(), log.schema).write.mode("append").parquet(f"{path}/_commits")
    assert mine.read().count() == 5


def test_schema_report_reads_the_stored_schemas(spark, data_root, tmp_path):
    feed = accounts.feed(spark, f"{data_root}/odd").drop("email").withColumn("age", F.col("age").cast("string"))
    feed.write.parquet(f"{tmp_path}/account_changes.parquet")
    for name in ("account_dim", "batch_manifest"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    verdicts = {r.column_name: r.verdict for r in accounts.schema_conform(spark, str(tmp_path)).collect()}
    assert (verdicts["email"], verdicts["age"], verdicts["city"]) == ("missing", "narrow", "same")
    table = str(tmp_path / "t")
    with pytest.raises(SchemaMismatch):
        accounts.scd1_replay(spark, str(tmp_path), table)
    assert files(table) == []


def test_late_batch_stops_the_replay(spark, tmp_path):
    feed = spark.createDataFrame([(1, 1, "a", T1, 1), (2, 1, "b", T2, 2)], "batch_id bigint, id bigint, v string, extracted_at timestamp, change_id bigint")
    first, second = Batch(1, "t", T1, None), Batch(2, "t", T2, None)

    def run(batches):
        return replay_batches(spark, str(tmp_path / "t"), feed=feed, batches=batches, keys=["id"],
                              merge_step=lambda t, n, b: t, first_load=lambda n, b: n.select("id", "v"))

    run([second])
    with pytest.raises(LateBatch):
        run([first, second])


def test_resumed_replay_equals_an_uninterrupted_one(spark, data_root, tmp_path):
    d, path = f"{data_root}/odd", str(tmp_path / "t")
    got, want = spark_rows(accounts.scd1_replay_resume(spark, d, path)), spark_rows(accounts.scd1_replay(spark, d))
    assert got == want, diff(got, want)
    ids = SnapshotTable(spark, path).applied_batches()
    assert len(ids) == len(set(ids)) > 1


def test_bounds_with_a_trailing_newline_stop_an_import(spark, tmp_path):
    row = (1, "s", 1, "EUR", "active", "2024-01-01\n", None, True)
    rows = spark.createDataFrame([row], "store_id bigint, sku string, price int, currency string, status string, valid_from string, valid_to string, is_current boolean")
    assert validity_violations(rows, "valid_from", "valid_to").count() == 1
    with pytest.raises(prices.BadValidityBounds):
        prices.import_history(spark, rows, str(tmp_path / "t"))
    assert files(tmp_path / "t") == []
