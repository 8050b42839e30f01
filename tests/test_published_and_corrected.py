"""Jobs over knowledge, published values and price cuts against plain Python counts over the same rows."""

import datetime as dt
import decimal
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dimflow.operators import bitemporal, skew, timeline
from dimflow.operators.price_cuts import price_cuts
from dimflow.plans import accounts, prices, schedule, timelines
from dimflow.sources.feeds import read_named
from dimflow.sources.tables import SnapshotTable

from .support import diff, spark_rows
from .test_timelines import DAY, START, counted

EARLY, LATE = dt.datetime(1900, 1, 1), dt.datetime(2200, 1, 1)


def spans(rows):
    """(key and values, start, end) of the versions that hold at some moment."""
    found = [(r[:-2], r[-2] or EARLY, r[-1] or LATE) for r in rows]
    return [x for x in found if x[1] < x[2]]


def joined(rows):
    by_group, want = defaultdict(list), []
    for group, start, end in spans(rows):
        by_group[group].append((start, end))
    for group, found in by_group.items():
        found.sort()
        merged = [list(found[0])]
        for start, end in found[1:]:
            if start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        want += [(*group, None if a == EARLY else a, None if b == LATE else b, b == LATE) for a, b in merged]
    return counted(want)


def test_published_history_on_tables_with_nulls_and_repeats(spark, data_root):
    columns = ["account_id", "country", "segment", "credit_limit", "effective_date", "end_date"]
    rows = [tuple(r) for r in read_named(spark, f"{data_root}/odd", "account_history").select(columns).collect()]
    got = timelines.history_without_personal_data(spark, f"{data_root}/odd")
    assert spark_rows(got) == joined(rows), diff(spark_rows(got), joined(rows))
    again = timeline.joined_versions(got, "account_id", columns[1:4])
    assert spark_rows(again) == spark_rows(got)


@pytest.mark.parametrize("heavy", [True, False])
def test_joined_versions_of_a_key_with_most_rows(spark, monkeypatch, heavy):
    if not heavy:
        monkeypatch.setattr(timeline, "heavy_values", lambda *_: [])
    draw = random.Random(5)
    rows = [(draw.choice([1, 1, 1, k]), draw.choice(["a", None, ""]), START + draw.randrange(3000) * DAY, draw.randrange(-1, 4)) for k in range(900)]
    rows = [(k, v, a if n else None, a + n * DAY) for k, v, a, n in rows[:880]] + [(k, v, a, None if n == 3 else a + n * DAY) for k, v, a, n in rows[880:]]
    df = spark.createDataFrame(rows, "k int, v string, effective_date timestamp, end_date timestamp")
    got = spark_rows(timeline.joined_versions(df, "k", ["v"]))
    assert got == joined(rows), diff(got, joined(rows))


def known(changes):
    """Replays knowledge moment by moment; changes are (key, id, extracted, start, known from)."""
    rows = sorted(set(changes))
    moments, want = sorted({r[4] for r in rows}), []
    running = {}
    for at in [*moments, None]:
        valid = {}
        if at is not None:
            by_key = defaultdict(dict)
            for r in rows:
                if r[4] <= at:
                    best = by_key[r[0]].get(r[3])
                    if best is None or (r[4], r[2], r[1]) > (best[4], best[2], best[1]):
                        by_key[r[0]][r[3]] = r
            for found in by_key.values():
                starts = [*sorted(found), None]
                for start, following in zip(starts, starts[1:]):
                    valid[found[start][:2] + (start, following)] = True
        want += [(*x, since, at) for x, since in running.items() if x not in valid]
        running = {x: running.get(x, at) for x in valid}
    return counted(want)


def test_bitemporal_history_on_tables_with_nulls_and_repeats(spark, data_root):
    d = f"{data_root}/odd"
    batches = {r.batch_id: r.as_of for r in read_named(spark, d, "batch_manifest").where("target = 'account'").collect()}
    rows = [r for r in read_named(spark, d, "account_changes").collect() if r.account_id is not None and r.batch_id in batches]
    want = known((r.account_id, r.change_id, r.extracted_at, r.effective_date or r.extracted_at, batches[r.batch_id]) for r in rows)
    result = timelines.bitemporal_history(spark, d)
    got = spark_rows(result.select("account_id", "change_id", "valid_from", "valid_to", "known_from", "known_to"))
    assert got == want, diff(got, want)
    one = result.where("tags is not null").first()
    assert one.tags == next(r.tags for r in rows if r.change_id == one.change_id)


@pytest.mark.parametrize("heavy", [True, False])
def test_knowledge_of_late_and_corrected_changes(spark, monkeypatch, heavy):
    """Most changes are of one account, and starts become known in any order."""
    if not heavy:
        monkeypatch.setattr(bitemporal, "in_ranges", lambda *_: None)
    draw = random.Random(6)
    rows = [(draw.choice([1, 1, k % 50]), k, START + draw.randrange(9) * DAY, START + draw.randrange(400) * DAY, START + draw.randrange(12) * DAY) for k in range(1200)]
    df = spark.createDataFrame(rows + rows[:40] + [(None, 1, START, START, START)], "k int, id int, seen timestamp, valid_from timestamp, known_from timestamp")
    got = spark_rows(bitemporal.two_axes(df, "k", ["seen", "id"]).select("k", "id", "valid_from", "valid_to", "known_from", "known_to"))
    assert got == known(rows), diff(got, known(rows))


def plain_cuts(rows):
    by_key, want = defaultdict(list), []
    for (*key, price), start, end in spans([r for r in rows if r[-3] is not None]):
        by_key[tuple(key)].append((start, end, price))
    for key, versions in by_key.items():
        for at in {v[0] for v in versions} & {v[1] for v in versions}:
            old, new = min(v[2] for v in versions if v[1] == at), min(v[2] for v in versions if v[0] == at)
            if new < old:
                lowest = min(v[2] for v in versions if v[0] < at and v[1] > at - 30 * DAY)
                want.append((*key, at, old, new, lowest, new < lowest))
    return counted(want)


def test_price_cuts_equal_a_plain_search(spark, data_root):
    columns = ["store_id", "sku", "price", "effective_date", "end_date"]
    rows = [tuple(r) for r in prices.store_price_history_replay(spark, f"{data_root}/odd").select(columns).collect()]
    got = spark_rows(prices.price_cut_check(spark, f"{data_root}/odd"))
    assert got == plain_cuts(rows), diff(got, plain_cuts(rows))


def test_price_cuts_among_overlapping_and_long_versions(spark):
    draw = random.Random(7)
    moments = [START + draw.randrange(300) * DAY for _ in range(60)] + [None]
    rows = [(k % 40, decimal.Decimal(draw.randrange(5, 30)), draw.choice(moments), draw.choice(moments)) for k in range(1600)] + [(1, None, None, None)]
    df = spark.createDataFrame(rows, "k int, price decimal(10,2), effective_date timestamp, end_date timestamp")
    got = spark_rows(price_cuts(df, ["k"], "price", 30 * DAY))
    want = plain_cuts(rows)
    assert got == want and len(want) > 50, diff(got, want)


def test_archive_holds_each_closed_version_once(spark, data_root, tmp_path):
    d, path = f"{data_root}/odd", str(tmp_path / "archived")
    got = accounts.closed_version_archive(spark, d, path)
    want = accounts.scd2_replay_history(spark, d)
    assert spark_rows(got.drop("archived_by")) == spark_rows(want)
    assert got.where("archived_by is not null and is_current").isEmpty()
    moved = got.where("archived_by is not null").join(read_named(spark, d, "batch_manifest").withColumnRenamed("as_of", "at"), F.col("archived_by") == F.col("batch_id"))
    assert moved.count() > 0 and moved.where("end_date <> at").isEmpty()
    folders = [set(r.archive) for r in SnapshotTable(spark, path).commits() if r.archive]
    assert all(a <= b for a, b in zip(folders, folders[1:]))


def test_run_log_agrees_with_the_tables(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    log = schedule.load_run_log(spark, d, str(tmp_path / "load")).orderBy("as_of", "batch_id").collect()
    manifest = read_named(spark, d, "batch_manifest").collect()
    assert len(log) == sum(3 if r.target == "account" else 1 for r in manifest if r.target in schedule.FEEDS)
    replays = {"account_dim": accounts.scd1_backfill(spark, d), "account_history": accounts.scd2_history_backfill(spark, d),
               "account_prev": accounts.scd3_backfill(spark, d), "store_price": prices.store_price_history_replay(spark, d)}
    starts = {n: read_named(spark, d, n).count() for n in ("account_dim", "account_history", "account_prev")}
    starts["store_price"] = prices.store_price_import(spark, d).count()
    for name, final in replays.items():
        rows = starts[name]
        for r in [r for r in log if r.dimension == name]:
            rows += r.inserted
            assert r.table_rows == rows
        assert rows == final.count()
    counts = {r.batch_id: r for r in accounts.replay_metrics(spark, d).collect()}
    for r in [r for r in log if r.dimension == "account_history"]:
        assert r.quarantined == counts[r.batch_id].quarantined
