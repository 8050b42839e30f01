"""Whole-history jobs against plain Python replays of the same rows."""

import datetime as dt
import decimal
import random
from collections import Counter, defaultdict

import pytest

from dimflow.operators import skew, timeline
from dimflow.plans import timelines

from .support import diff, norm, spark_rows

TRACKED = timelines.TRACKED
DAY = dt.timedelta(days=1)
START = dt.datetime(2023, 1, 1)


def counted(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def stored_rows(spark, data_root, name):
    return spark.read.parquet(f"{data_root}/odd/{name}.parquet").collect()


def replay_by_event_time(history, changes, key="account_id", tracked=TRACKED, columns=timelines.BUSINESS):
    """Applies one change after the other to a list of rows."""
    rows = [r.asDict() for r in history]
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[key]].append(r)
    latest = {}
    for x in changes:
        at = (x[key], x["extracted_at"])
        if x[key] is not None and (at not in latest or latest[at]["change_id"] < x["change_id"]):
            latest[at] = x
    for x in sorted(latest.values(), key=lambda x: x["extracted_at"]):
        at = x["extracted_at"]
        current = [r for r in by_key[x[key]] if r["is_current"]]
        if any(r["effective_date"] is not None and r["effective_date"] >= at for r in current):
            continue
        closing = [r for r in current if any(r[c] != x[c] for c in tracked)]
        for r in closing:
            r.update(end_date=at, is_current=False)
        if closing or not current:
            new = {**{c: x[c] for c in columns}, "effective_date": at, "end_date": None, "is_current": True}
            rows.append(new)
            by_key[x[key]].append(new)
    names = [*columns, "effective_date", "end_date", "is_current"]
    return counted([r[n] for n in names] for r in rows)


def test_event_time_history_equals_replay_on_tables_with_nulls_and_repeats(spark, data_root):
    want = replay_by_event_time(stored_rows(spark, data_root, "account_history"), stored_rows(spark, data_root, "account_changes"))
    got = spark_rows(timelines.scd2_event_time_history(spark, f"{data_root}/odd"))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("spread", [True, False])
def test_event_time_history_in_any_delivery_order(spark, monkeypatch, spread):
    """Few values, so that many changes change nothing; one account has most changes and others start with two current rows."""
    if not spread:
        monkeypatch.setattr(timeline, "heavy_values", lambda *_: [])
    draw = random.Random(4)
    rows = [(k, draw.choice("ab"), START + draw.randrange(20) * DAY if k % 5 else None, None, draw.choice([True, True, False, None])) for k in range(150) for _ in range(draw.choice([0, 1, 2]))]
    changes = [(1 if draw.random() < 0.5 else draw.randrange(160), draw.choice(["a", "b", None]), START + draw.randrange(400) * DAY / 10, i) for i in range(1500)]
    changes += changes[:50] + [(None, "a", START, 9999)]
    history = spark.createDataFrame(rows, "k int, v string, effective_date timestamp, end_date timestamp, is_current boolean")
    wanted = None
    for _ in range(2):
        draw.shuffle(changes)
        feed = spark.createDataFrame(changes, "k int, v string, extracted_at timestamp, change_id int")
        wanted = wanted or replay_by_event_time(history.collect(), feed.collect(), "k", ["v"], ["k", "v"])
        got = spark_rows(timeline.event_time_history(history, feed, "k", ["v"], "extracted_at", "change_id"))
        assert got == wanted, diff(got, wanted)


def test_neighbours_across_the_ranges_of_a_heavy_key(spark):
    rows = [(k, START + i * DAY, i) for k, n in ((1, 700), (2, 3), (3, 1)) for i in range(n)] + [(1, None, -1)]
    df = spark.createDataFrame(rows, "k int, t timestamp, i int").repartition(7)
    back, on = (skew.with_neighbour(df, "k", "t", ["i"], "near", following=f).collect() for f in (False, True))
    for r in back:
        assert (r.near.i if r.near else None) == (r.i - 1 if r.i > 0 or (r.k, r.i) == (1, 0) else None)
    for r in on:
        assert (r.near.i if r.near else None) == (r.i + 1 if r.i + 1 < {1: 700, 2: 3, 3: 1}[r.k] else None)


def test_repair_equals_plain_ordering_and_repairs_once(spark, data_root, tmp_path):
    rows = {tuple(norm(v) for v in r): r for r in stored_rows(spark, data_root, "account_history")}.values()
    by_key, want, aside = defaultdict(list), [], 0
    for r in rows:
        by_key[r.account_id].append(r.asDict())
    for versions in by_key.values():
        if len({r["effective_date"] for r in versions}) < len(versions):
            aside += len(versions)
            continue
        versions.sort(key=lambda r: (r["effective_date"] is not None, r["effective_date"] or START))
        for r, after in zip(versions, [*versions[1:], None]):
            end, current = after and after["effective_date"], after is None
            want.append([*{**r, "end_date": end, "is_current": current}.values(), r["end_date"] != end or r["is_current"] != current])
    got = timelines.history_repair(spark, f"{data_root}/odd", str(tmp_path / "repaired"))
    assert spark_rows(got) == counted(want)
    assert timelines.SnapshotTable(spark, str(tmp_path / "repaired")).quarantine().count() == aside > 0
    again, unordered = timeline.split_unordered(got.drop("repaired"), "account_id")
    assert unordered.isEmpty() and timeline.repair(again, "account_id").where("repaired").isEmpty()


def test_trail_of_versions_with_two_successors_and_open_bounds(spark):
    t = [START + i * DAY for i in range(4)]
    rows = [
        (1, "a", 10, None, t[1], "ann"), (1, "b", 10, t[1], t[2], "bob"), (1, "a", None, t[1], None, "cid"), (1, "b", 10, t[2], None, "dan"),
        (1, "b", 10, t[1], t[2], "bob"), (2, "x", 1, None, None, "ann"), (2, "y", 1, None, None, "bob"), (3, "z", 1, t[1], t[2], "ann"),
    ]
    rows = [(k, n, a if a is None else decimal.Decimal(a), *more) for k, n, a, *more in rows]
    df = spark.createDataFrame(rows, "k int, name string, amount decimal(5,2), effective_date timestamp, end_date timestamp, who string")
    got = timeline.change_trail(df, "k", ["name", "amount"], "who").collect()
    assert counted(got) == counted([(1, t[1], "bob", "name", "a", "b"), (1, t[1], "cid", "amount", "10.00", None)])


def test_portfolio_equals_a_count_per_month(spark, data_root):
    rows = {tuple(norm(v) for v in r): r for r in stored_rows(spark, data_root, "account_history")}.values()
    want = []
    for i in range(60):
        month = dt.datetime(2019 + (i + 1) // 12, (i + 1) % 12 + 1, 1)
        groups = defaultdict(list)
        for r in rows:
            if (r.effective_date is None or r.effective_date <= month) and (r.end_date is None or month < r.end_date):
                groups[r.segment].append(r)
        for segment, valid in groups.items():
            amounts = [r.credit_limit for r in valid if r.credit_limit is not None]
            want.append((month.date(), segment, len({r.account_id for r in valid}), sum(amounts) if amounts else None))
    got = spark_rows(timelines.segment_portfolio_history(spark, f"{data_root}/odd"))
    assert got == counted(want), diff(got, counted(want))
