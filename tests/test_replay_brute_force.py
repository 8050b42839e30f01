"""Replays checked against a brute-force replay: plain Python over the
collected rows of the small table copy, applying the row rules batch by batch."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from dimflow.plans import accounts, prices
from dimflow.sources.feeds import read_named

from .support import diff, norm, spark_rows

TRACKED = accounts.TRACKED
PREV_TRACKED = accounts.PREV_TRACKED


def plain_differs(a, b):
    return a is not None and b is not None and a != b


def net_batches(spark, data_dir):
    """Per account batch in apply order: (as_of, actor, {key: net row})."""
    manifest = [r for r in accounts.account_manifest(spark, data_dir).collect()]
    manifest.sort(key=lambda r: (r.as_of, r.batch_id))
    by_batch = defaultdict(dict)
    for r in accounts.feed(spark, data_dir).collect():
        if r.account_id is None:
            continue
        best = by_batch[r.batch_id].get(r.account_id)
        if best is None or (r.extracted_at, r.change_id) > (best.extracted_at, best.change_id):
            by_batch[r.batch_id][r.account_id] = r
    return [(m.as_of, m.actor, by_batch.get(m.batch_id, {})) for m in manifest]


def as_counter(rows, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in rows)


def test_close_in_place_replay(spark, data_root):
    d = f"{data_root}/odd"
    start = accounts.hist(spark, d)
    columns = start.columns
    rows = [r.asDict() for r in start.collect()]
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["account_id"]].append(r)
    for as_of, _actor, changes in net_batches(spark, d):
        for key, n in changes.items():
            if by_key.get(key):
                for r in by_key[key]:
                    if r["is_current"] is True and any(plain_differs(r[c], n[c]) for c in TRACKED):
                        r.update({c: n[c] for c in TRACKED})
                        r.update(end_date=as_of, is_current=False, updated_at=as_of)
            else:
                new = {c: n[c] for c in accounts.BUSINESS}
                new.update(effective_date=as_of, end_date=None, is_current=True, created_at=as_of, updated_at=as_of,
                           created_by=None, updated_by=None)
                rows.append(new)
                by_key[key].append(new)
    got = spark_rows(accounts.scd2_replay_close_in_place(spark, d))
    want = as_counter(rows, columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("mode", ["row_shift", "prev_only"])
def test_previous_value_replays(spark, data_root, mode):
    d = f"{data_root}/odd"
    start = accounts.prev(spark, d)
    columns = start.columns
    rows = {r.account_id: r.asDict() for r in start.collect()}
    for as_of, _actor, changes in net_batches(spark, d):
        for key, n in changes.items():
            r = rows.get(key)
            if r is None:
                new = {c: n[c] for c in ["account_id", *PREV_TRACKED]}
                new.update(prev_city=n["prev_city"], prev_segment=None)
                if mode == "row_shift":
                    new.update(is_current=None, created_at=None, updated_at=None)
                else:
                    new.update(is_current=True, created_at=as_of, updated_at=as_of)
                rows[key] = new
            elif mode == "row_shift" and any(plain_differs(r[c], n[c]) for c in PREV_TRACKED):
                r.update(prev_city=r["city"], prev_segment=r["segment"])
                r.update({c: n[c] for c in PREV_TRACKED})
            elif mode == "prev_only" and r["is_current"] is True and any(
                plain_differs(r[c], n[c]) for c in ("city", "segment")
            ):
                r.update(prev_city=r["city"], prev_segment=r["segment"], city=n["city"], segment=n["segment"],
                         updated_at=as_of)
    job = accounts.scd3_replay_row_shift if mode == "row_shift" else accounts.scd3_replay_prev_only
    got = spark_rows(job(spark, d))
    want = as_counter(rows.values(), columns)
    assert got == want, diff(got, want)


def null_safe_differs(a, b):
    return (a is None) != (b is None) or (a is not None and a != b)


def _overwrite(rows, by_key, changes, as_of, stamps):
    for key, n in changes.items():
        if by_key.get(key):
            for r in by_key[key]:
                r.update({c: n[c] for c in TRACKED})
                if stamps:
                    r["updated_at"] = as_of
        else:
            new = {c: n[c] for c in accounts.BUSINESS}
            if stamps:
                new.update(created_at=as_of, updated_at=as_of)
            rows.append(new)
            by_key[key].append(new)


def _history(rows, by_key, changes, as_of, actor, stamps):
    for key, n in changes.items():
        current = [r for r in by_key.get(key, []) if r["is_current"] is True]
        closed = False
        for r in current:
            if any(null_safe_differs(r[c], n[c]) for c in TRACKED):
                r.update(end_date=as_of, is_current=False)
                if stamps:
                    r.update(updated_at=as_of, updated_by=actor)
                closed = True
        if closed or not current:
            new = {c: n[c] for c in accounts.BUSINESS}
            new.update(effective_date=as_of, end_date=None, is_current=True)
            if stamps:
                new.update(created_at=as_of, updated_at=as_of, created_by=actor, updated_by=actor)
            rows.append(new)
            by_key[key].append(new)


def _per_column(rows, changes, as_of, stamps):
    for key, n in changes.items():
        r = rows.get(key)
        if r is None:
            new = {c: n[c] for c in ["account_id", *PREV_TRACKED]}
            new.update(prev_city=n["prev_city"], prev_segment=None)
            if stamps:
                new.update(is_current=True, created_at=as_of, updated_at=as_of)
            rows[key] = new
        elif any(null_safe_differs(r[c], n[c]) for c in PREV_TRACKED):
            for c in ("city", "segment"):
                if null_safe_differs(r[c], n[c]):
                    r[f"prev_{c}"] = r[c]
            r.update({c: n[c] for c in PREV_TRACKED})
            if stamps:
                r["updated_at"] = as_of


def _indexed(df):
    rows = [r.asDict() for r in df.collect()]
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["account_id"]].append(r)
    return rows, by_key


def test_overwrite_and_history_replays(spark, data_root):
    d = f"{data_root}/odd"
    batches = net_batches(spark, d)
    dim, hist = accounts.dim(spark, d), accounts.hist(spark, d)
    rows, by_key = _indexed(dim)
    h_rows, h_by_key = _indexed(hist)
    for as_of, actor, changes in batches:
        _overwrite(rows, by_key, changes, as_of, stamps=True)
        _history(h_rows, h_by_key, changes, as_of, actor, stamps=True)
    for job, want in ((accounts.scd1_replay, as_counter(rows, dim.columns)),
                      (accounts.scd2_replay_history, as_counter(h_rows, hist.columns))):
        got = spark_rows(job(spark, d))
        assert got == want, diff(got, want)


def test_per_column_replay(spark, data_root):
    d = f"{data_root}/odd"
    start = accounts.prev(spark, d)
    rows = {r.account_id: r.asDict() for r in start.collect()}
    for as_of, _actor, changes in net_batches(spark, d):
        _per_column(rows, changes, as_of, stamps=True)
    got = spark_rows(accounts.scd3_replay_per_column(spark, d))
    want = as_counter(rows.values(), start.columns)
    assert got == want, diff(got, want)


def test_builds_from_feed(spark, data_root):
    d = f"{data_root}/odd"
    batches = [b for b in net_batches(spark, d) if b[2]]
    first_at, _, first = batches[0]
    overwrite = [{c: n[c] for c in accounts.BUSINESS} for n in first.values()]
    o_key = defaultdict(list)
    for r in overwrite:
        o_key[r["account_id"]].append(r)
    history = [dict(r, effective_date=first_at, end_date=None, is_current=True) for r in overwrite]
    h_key = defaultdict(list)
    for r in history:
        h_key[r["account_id"]].append(r)
    previous = {k: dict({c: n[c] for c in ["account_id", *PREV_TRACKED]}, prev_city=None, prev_segment=None)
                for k, n in first.items()}
    for as_of, actor, changes in batches[1:]:
        _overwrite(overwrite, o_key, changes, as_of, stamps=False)
        _history(history, h_key, changes, as_of, actor, stamps=False)
        _per_column(previous, changes, as_of, stamps=False)
    checks = (
        (accounts.scd1_build_from_feed, overwrite, accounts.BUSINESS),
        (accounts.scd2_build_from_feed, history, [*accounts.BUSINESS, "effective_date", "end_date", "is_current"]),
        (accounts.scd3_build_from_feed, previous.values(), ["account_id", *PREV_TRACKED, "prev_city", "prev_segment"]),
    )
    for job, rows, columns in checks:
        got = spark_rows(job(spark, d))
        want = as_counter(rows, columns)
        assert got == want, diff(got, want)


def parse_bound(text):
    """Reference parser for text validity bounds: NULL, or an exact
    'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd' real instant."""
    if text is None:
        return True, None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?", text):
        return False, None
    try:
        fmt = "%Y-%m-%d" if len(text) == 10 else "%Y-%m-%d" + text[10] + "%H:%M:%S"
        return True, dt.datetime.strptime(text, fmt)
    except ValueError:
        return False, None


def _price_start(spark, d):
    kept = []
    for r in prices.price_history(spark, d).collect():
        ok_from, start = parse_bound(r.valid_from)
        ok_to, end = parse_bound(r.valid_to)
        if ok_from and ok_to and not (start is not None and end is not None and end < start):
            kept.append(dict(store_id=r.store_id, sku=r.sku, price=r.price, currency=r.currency, status=r.status,
                             effective_date=start, end_date=end, is_current=r.is_current))
    return kept


def _price_batches(spark, d):
    manifest = sorted((r for r in read_named(spark, d, "batch_manifest").collect() if r.target == "store_price"),
                      key=lambda r: (r.as_of, r.batch_id))
    by_batch = defaultdict(dict)
    for r in prices.price_feed(spark, d).collect():
        if r.store_id is None or r.sku is None:
            continue
        key = (r.store_id, r.sku)
        best = by_batch[r.batch_id].get(key)
        if best is None or (r.extracted_at, r.change_id) > (best.extracted_at, best.change_id):
            by_batch[r.batch_id][key] = r
    return [(m.as_of, by_batch.get(m.batch_id, {})) for m in manifest]


def _utc_naive(value):
    """Spark returns the process's local wall clock; compare instants in UTC."""
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_price_replays(spark, data_root):
    d = f"{data_root}/odd"
    history = _price_start(spark, d)
    listing = [{c: r[c] for c in prices.LIST_COLUMNS} for r in history if r["is_current"] is True]
    h_key, l_key = defaultdict(list), defaultdict(list)
    for r in history:
        h_key[(r["store_id"], r["sku"])].append(r)
    for r in listing:
        l_key[(r["store_id"], r["sku"])].append(r)
    for as_of, changes in _price_batches(spark, d):
        as_of = _utc_naive(as_of)
        for key, n in changes.items():
            current = [r for r in h_key[key] if r["is_current"] is True]
            closed = False
            for r in current:
                if any(null_safe_differs(r[c], n[c]) for c in ("price", "status")):
                    r.update(end_date=as_of, is_current=False)
                    closed = True
            if closed or not current:
                new = dict(store_id=n.store_id, sku=n.sku, price=n.price, currency=n.currency, status=n.status,
                           effective_date=as_of, end_date=None, is_current=True)
                history.append(new)
                h_key[key].append(new)
            if l_key[key]:
                for r in l_key[key]:
                    r.update(price=n.price, status=n.status)
            else:
                new = {c: n[c] for c in prices.LIST_COLUMNS}
                listing.append(new)
                l_key[key].append(new)
    got = Counter(tuple(norm(_utc_naive(v) if isinstance(v, dt.datetime) else v) for v in r)
                  for r in prices.store_price_history_replay(spark, d).collect())
    want = as_counter(history, ["store_id", "sku", "price", "currency", "status", "effective_date", "end_date",
                                "is_current"])
    assert got == want, diff(got, want)
    got = spark_rows(prices.store_price_scd1_replay(spark, d))
    want = as_counter(listing, prices.LIST_COLUMNS)
    assert got == want, diff(got, want)
