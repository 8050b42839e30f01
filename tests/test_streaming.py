"""Streaming upserts: rows arriving out of batch order and more than once,
with a restart from the stream's checkpoint, end in the same table as the
ordered replay."""

import os

from pyspark.sql import functions as F

from dimflow.operators import fold
from dimflow.operators.stamps import Audit
from dimflow.plans import accounts
from dimflow.streaming import StreamingDimension, read_feed_stream

from .support import diff, spark_rows


def _pieces(feed):
    last = feed.agg(F.max("batch_id")).first()[0]
    # The newest batch first, then the older ones, then the newest again.
    return [feed.where(F.col("batch_id") == last), feed.where(F.col("batch_id") != last),
            feed.where(F.col("batch_id") == last)]


def _run(spark, data_dir, tmp_path, base, fold_fn):
    landing = str(tmp_path / "landing")
    pieces = _pieces(accounts.feed(spark, data_dir))
    pieces[0].coalesce(1).write.mode("append").parquet(landing)

    def dimension():
        return StreamingDimension(spark, str(tmp_path / "table"), base=base,
                                  manifest=accounts.account_manifest(spark, data_dir), keys=["account_id"],
                                  fold=fold_fn)

    first = dimension().run(read_feed_stream(spark, landing))
    assert first.count() > 0
    for piece in pieces[1:]:
        piece.coalesce(2).write.mode("append").parquet(landing)
    # A new query object on the same table: a restart from its saved progress.
    stream = read_feed_stream(spark, landing, max_files_per_trigger=1)
    return dimension().run(stream)


def test_overwrite_stream_equals_replay(spark, data_root, tmp_path):
    d = f"{data_root}/odd"

    def fold_fn(base, changes):
        return fold.scd1_fold(base, changes, ["account_id"], accounts.TRACKED, insert_columns=accounts.BUSINESS,
                              audit=Audit())

    got = spark_rows(_run(spark, d, tmp_path, accounts.dim(spark, d), fold_fn))
    want = spark_rows(accounts.scd1_replay(spark, d))
    assert got == want, diff(got, want)


def test_history_stream_equals_replay(spark, data_root, tmp_path):
    d = f"{data_root}/odd"

    def fold_fn(base, changes):
        return fold.scd2_history_fold(base, changes, ["account_id"], accounts.TRACKED, audit=Audit(),
                                      with_actor=True)

    got = spark_rows(_run(spark, d, tmp_path, accounts.hist(spark, d), fold_fn))
    want = spark_rows(accounts.scd2_replay_history(spark, d))
    assert got == want, diff(got, want)


def test_jobs_read_a_feed_stored_as_a_folder(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    for name in ("account_dim", "account_history", "batch_manifest"):
        spark.read.parquet(f"{d}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    accounts.feed(spark, d).repartition(4).write.parquet(f"{tmp_path}/account_changes.parquet")
    for stream, replay in ((accounts.scd1_streaming_upsert, accounts.scd1_replay),
                           (accounts.scd2_streaming_history, accounts.scd2_replay_history)):
        got, want = spark_rows(stream(spark, str(tmp_path))), spark_rows(replay(spark, d))
        assert got == want, diff(got, want)


def test_jobs_read_a_feed_stored_as_a_single_file(spark, data_root):
    d = f"{data_root}/odd"
    assert os.path.isfile(f"{d}/account_changes.parquet")
    for stream, replay in ((accounts.scd1_streaming_upsert, accounts.scd1_replay),
                           (accounts.scd2_streaming_history, accounts.scd2_replay_history)):
        got, want = spark_rows(stream(spark, d)), spark_rows(replay(spark, d))
        assert got == want, diff(got, want)
