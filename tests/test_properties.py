"""Properties on generated inputs with NULL keys, NULL values, repeated rows,
repeated keys and keys with two current versions:

* the one-pass folds equal applying the pure merges batch by batch;
* applying the same batch twice changes nothing the second time.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimflow.operators import fold, net, scd
from dimflow.operators.stamps import Audit

from .support import diff, spark_rows

UTC = dt.timezone.utc
KEYS = st.one_of(st.none(), st.integers(1, 4))
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
HISTORY = "k bigint, v string, w int, effective_date timestamp, end_date timestamp, is_current boolean, " \
          "created_at timestamp, updated_at timestamp, created_by string, updated_by string"
FEED = "batch_id bigint, k bigint, v string, w int, extracted_at timestamp, change_id bigint"
T0 = dt.datetime(2023, 1, 1, tzinfo=UTC)

history_rows = st.lists(st.tuples(KEYS, VALUES, st.integers(0, 2), st.one_of(st.none(), st.booleans())), max_size=6)
feed_rows = st.lists(st.tuples(st.integers(1, 3), KEYS, VALUES, st.integers(0, 2), st.integers(0, 3)), max_size=10)


def build(spark, hist, feed):
    h = spark.createDataFrame(
        [(k, v, w, None, None if cur else T0, cur, T0, T0, "seed", "seed") for k, v, w, cur in hist], HISTORY
    )
    f = spark.createDataFrame(
        [(b, k, v, w, dt.datetime(2024, 1, 1, x, tzinfo=UTC), i) for i, (b, k, v, w, x) in enumerate(feed)], FEED
    )
    manifest = spark.createDataFrame(
        [(b, dt.datetime(2024, b, 1, tzinfo=UTC), f"actor{b}") for b in (1, 2, 3)],
        "batch_id bigint, as_of timestamp, actor string",
    )
    return h, f, manifest


def stepwise(h, f, apply):
    current = h
    for b in (1, 2, 3):
        rows = net.latest_in_batch(f.where(f.batch_id == b), ["k"])
        current = apply(current, rows, b)
    return current


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(hist=history_rows, feed=feed_rows)
def test_history_fold_equals_stepwise(spark, hist, feed):
    h, f, m = build(spark, hist, feed)
    changes = net.with_batch_order(net.latest_in_batch(f, ["k"]), m)
    one_pass = fold.scd2_history_fold(h, changes, ["k"], ["v", "w"], audit=Audit(), with_actor=True)

    def apply(current, rows, b):
        as_of = dt.datetime(2024, b, 1, tzinfo=UTC)
        return scd.scd2(current, rows, ["k"], ["v", "w"], as_of=as_of, audit=Audit(), actor=f"actor{b}")

    a, b = spark_rows(one_pass), spark_rows(stepwise(h, f, apply))
    assert a == b, diff(a, b)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(hist=history_rows, feed=feed_rows)
def test_overwrite_fold_equals_stepwise(spark, hist, feed):
    h, f, m = build(spark, hist, feed)
    dim = h.select("k", "v", "w", "created_at", "updated_at")
    changes = net.with_batch_order(net.latest_in_batch(f, ["k"]), m)
    one_pass = fold.scd1_fold(dim, changes, ["k"], ["v"], insert_columns=["k", "v", "w"], audit=Audit())

    def apply(current, rows, b):
        return scd.scd1(current, rows, ["k"], ["v"], as_of=dt.datetime(2024, b, 1, tzinfo=UTC), audit=Audit())

    a, b = spark_rows(one_pass), spark_rows(stepwise(dim, f, apply))
    assert a == b, diff(a, b)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(hist=history_rows, feed=feed_rows)
def test_applying_a_batch_twice_changes_nothing(spark, hist, feed):
    h, f, _ = build(spark, hist, feed)
    rows = net.latest_in_batch(f, ["k"])
    rows = rows.where(rows.batch_id == 1)
    once = scd.scd2(h, rows, ["k"], ["v", "w"], as_of=dt.datetime(2024, 2, 1, tzinfo=UTC))
    twice = scd.scd2(once, rows, ["k"], ["v", "w"], as_of=dt.datetime(2024, 3, 1, tzinfo=UTC))
    a, b = spark_rows(once), spark_rows(twice)
    assert a == b, diff(a, b)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(hist=history_rows, feed=feed_rows)
def test_history_merge_is_the_same_whichever_join_spark_picks(spark, hist, feed):
    h, f, _ = build(spark, hist, feed)
    rows = net.latest_in_batch(f, ["k"])
    rows = rows.where(rows.batch_id == 2)
    as_of = dt.datetime(2024, 2, 1, tzinfo=UTC)
    args = dict(as_of=as_of, audit=Audit(), actor="loader")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    a = spark_rows(scd.scd2(h, rows, ["k"], ["v", "w"], **args))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    b = spark_rows(scd.scd2(h, rows, ["k"], ["v", "w"], **args))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert a == b, diff(a, b)
