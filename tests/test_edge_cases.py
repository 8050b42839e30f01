"""Edge cases of the merges: NULL changes, repeated and NULL keys, empty
update lists, typed previous values, awkward column names, bad options."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimflow import Audit, apply_scd, scd1, scd2, scd3
from dimflow.operators.checks import KeyViolation
from dimflow.plans import accounts
from dimflow.sources.tables import SnapshotTable, TableLocationError

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
BASE = "id int, name string, age int, city string"
# Accounts made up for the test.
TARGET = [(1, "Mira", 51, "Lund"), (2, "Jonas", 27, "Porto"), (3, "Tove", 63, "Gent")]


def table(spark, rows=TARGET, schema=BASE):
    return spark.createDataFrame(rows, schema)


def versioned(df):
    return df.withColumns(
        {"effective_date": F.lit(None).cast("timestamp"), "end_date": F.lit(None).cast("timestamp"),
         "is_current": F.lit(True)}
    )


def test_second_change_closes_again(spark):
    t = versioned(table(spark))
    first = scd2(t, table(spark, [(1, "Mira", 32, "Turku")]), ["id"], ["name", "age", "city"], as_of=T1)
    second = scd2(first, table(spark, [(1, "Mira", 33, "Graz")]), ["id"], ["name", "age", "city"], as_of=T2)
    mira = sorted((r.city, r.is_current) for r in second.where("id = 1").collect())
    assert mira == [("Graz", True), ("Lund", False), ("Turku", False)]


@pytest.mark.parametrize("null_safe,expected", [(True, 1), (False, 0)])
def test_change_to_null(spark, null_safe, expected):
    t = versioned(table(spark))
    out = scd2(t, table(spark, [(2, "Jonas", 27, None)]), ["id"], ["name", "age", "city"], as_of=T1,
               null_safe=null_safe, mode="close_in_place")
    assert out.where("id = 2 and not is_current").count() == expected


def test_type1_writes_null_updates(spark):
    out = scd1(table(spark), table(spark, [(2, "Jonas", 27, None)]), ["id"], ["city"])
    assert out.where("id = 2").first().city is None


def test_insert_only_with_empty_update_list(spark):
    out = scd1(table(spark), table(spark, [(1, "Zed", 99, "X"), (9, "New", 1, "Y")]), ["id"], [])
    assert sorted(tuple(r) for r in out.collect())[0] == (1, "Mira", 51, "Lund")
    assert out.count() == 4


def test_age_only_change_keeps_real_previous_city(spark):
    schema = BASE + ", prev_city string"
    t = table(spark, [(1, "Mira", 32, "Turku", "Lund")], schema)
    s = table(spark, [(1, "Mira", 33, "Turku")])
    per_column = scd3(t, s, ["id"], ["name", "age", "city"], ["city"], current=None).first()
    row_shift = scd3(t, s, ["id"], ["name", "age", "city"], ["city"], mode="row", current=None).first()
    assert (per_column.age, per_column.prev_city) == (33, "Lund")
    assert (row_shift.age, row_shift.prev_city) == (33, "Turku")


@pytest.mark.parametrize("as_string,expected", [(False, 51), (True, "51")])
def test_previous_value_type(spark, as_string, expected):
    out = scd3(table(spark), table(spark, [(1, "Mira", 32, "Turku")]), ["id"], ["age", "city"], ["age"],
               prev_as_string=as_string, current=None)
    assert out.where("id = 1").first().prev_age == expected


def test_awkward_column_names(spark):
    schema = "`the id` int, `home city` string"
    t = spark.createDataFrame([(1, "Oslo"), (2, "Rome")], schema)
    s = spark.createDataFrame([(1, "Bergen"), (3, "Nice")], schema)
    out = scd1(t, s, ["the id"], ["home city"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "Bergen"), (2, "Rome"), (3, "Nice")]


def test_composite_key_null_part_never_matches(spark):
    schema = "a int, b string, n int"
    t = spark.createDataFrame([(1, "x", 1), (1, None, 2)], schema)
    s = spark.createDataFrame([(1, "x", 10), (1, None, 20)], schema)
    out = sorted((tuple(r) for r in scd1(t, s, ["a", "b"], ["n"]).collect()), key=repr)
    assert out == sorted([(1, None, 2), (1, None, 20), (1, "x", 10)], key=repr)


def test_audit_stamps(spark):
    schema = BASE + ", created_at timestamp, updated_at timestamp"
    t = table(spark, [r + (T0, T0) for r in TARGET], schema)
    s = table(spark, [(1, "Mira", 32, "Turku"), (4, "Ilse", 28, "SF")])
    touched = {r.id: r for r in scd1(t, s, ["id"], ["age", "city"], as_of=T1, audit=Audit()).collect()}
    kept = {r.id: r for r in scd1(t, s, ["id"], ["age", "city"], as_of=T1, audit=Audit(), touch_updated=False).collect()}
    assert touched[1].updated_at == dt.datetime(2024, 2, 1) and kept[1].updated_at == dt.datetime(2024, 1, 1)
    assert touched[4].created_at == dt.datetime(2024, 2, 1)
    actors = scd1(t, s, ["id"], ["age"], as_of=T1, audit=Audit(), actor="loader").collect()
    by_id = {r.id: r for r in actors}
    assert (by_id[1].updated_by, by_id[1].created_by, by_id[4].created_by) == ("loader", None, "loader")


def test_bad_type_is_rejected_before_any_io(spark, tmp_path):
    with pytest.raises(ValueError):
        apply_scd(spark, table(spark), str(tmp_path / "t"), ["id"], scd_type=4)
    assert not (tmp_path / "t").exists()


def test_create_then_merge_then_empty(spark, tmp_path):
    path = str(tmp_path / "dim")
    first = apply_scd(spark, table(spark), path, ["id"], 1, as_of=T0)
    assert first.count() == 3
    merged = apply_scd(spark, table(spark, [(1, "Mira", 32, "Turku")]), path, ["id"], 1, as_of=T1)
    assert merged.where("id = 1").first().city == "Turku"
    versions = len(SnapshotTable(spark, path).commits())
    apply_scd(spark, table(spark, []), path, ["id"], 1, as_of=T2)
    assert len(SnapshotTable(spark, path).commits()) == versions


def test_null_and_repeated_keys_rejected_before_writing(spark, tmp_path):
    path = str(tmp_path / "dim")
    apply_scd(spark, table(spark), path, ["id"], 1)
    for bad in ([(None, "Eve", 20, "Reno")], [(5, "A", 1, "X"), (5, "B", 2, "Y")]):
        with pytest.raises(KeyViolation):
            apply_scd(spark, table(spark, bad), path, ["id"], 1)
    assert len(SnapshotTable(spark, path).commits()) == 1


def test_refuses_folder_with_other_files(spark, tmp_path):
    folder = tmp_path / "occupied"
    folder.mkdir()
    (folder / "notes.txt").write_text("not a table")
    with pytest.raises(TableLocationError):
        apply_scd(spark, table(spark), str(folder), ["id"], 1)


def test_closed_key_stays_frozen_in_place(spark):
    schema = BASE + ", effective_date timestamp, end_date timestamp, is_current boolean"
    t = spark.createDataFrame([(1, "Mira", 32, "Turku", None, dt.datetime(2024, 2, 1), False)], schema)
    out = scd2(t, table(spark, [(1, "Mira", 33, "Graz")]), ["id"], ["name", "age", "city"], as_of=T2,
               mode="close_in_place", null_safe=False)
    assert [(r.city, r.is_current) for r in out.collect()] == [("Turku", False)]
    history = scd2(t, table(spark, [(1, "Mira", 33, "Graz")]), ["id"], ["name", "age", "city"], as_of=T2)
    assert sorted((r.city, r.is_current) for r in history.collect()) == [("Graz", True), ("Turku", False)]


def test_empty_change_test_is_an_error_for_types_2_and_3(spark):
    t = versioned(table(spark))
    with pytest.raises(ValueError):
        scd2(t, table(spark), ["id"], [], as_of=T1)
    with pytest.raises(ValueError):
        scd3(table(spark, [r + (None,) for r in TARGET], BASE + ", prev_city string"), table(spark), ["id"], [],
             ["city"], mode="row", current=None)


def test_type3_with_a_condition_as_text_and_a_named_flag(spark, data_root):
    d = f"{data_root}/odd"
    batch = {r.account_id: r for r in accounts.latest_batch(spark, d).collect()}
    want, known = [], set()
    for r in accounts.prev(spark, d).collect():
        row, new = r.asDict(), batch.get(r.account_id)
        known.add(r.account_id)
        row["active"] = row.pop("is_current")
        if new and row["active"] and new.city is not None and r.city is not None and new.city.strip(" ").lower() != r.city.strip(" ").lower():
            row.update(city=new.city, segment=new.segment, prev_city=r.city, prev_segment=r.segment, updated_at="now")
        want.append((r.account_id, row["city"], row["segment"], row["prev_city"], row["prev_segment"], row["active"], row["updated_at"] == "now"))
    want += [(k, b.city, b.segment, b.prev_city, None, True, True) for k, b in batch.items() if k not in known]
    result = accounts.scd3_custom_condition(spark, d)
    got = [(r.account_id, r.city, r.segment, r.prev_city, r.prev_segment, r.active, r.updated_at is not None and r.updated_at.year == 2025) for r in result.collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(w[-1] for w in want)
