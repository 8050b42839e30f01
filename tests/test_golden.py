"""The three demo merges (Types 1, 2 and 3) and the history-keeping Type 2,
on three stored accounts and a batch with one change and one new account."""

import datetime as dt

import pytest

from dimflow import Validity, scd1, scd2, scd3

T1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
T1_NAIVE = dt.datetime(2024, 2, 1)

BASE = "id int, name string, age int, city string"
# The documented example of the three merges: three stored accounts, one change and one new account.
TARGET = [(1, "Alice", 30, "New York"), (2, "Bob", 35, "Los Angeles"), (3, "Charlie", 40, "Chicago")]
BATCH = [(1, "Alice", 32, "Boston"), (4, "David", 28, "San Francisco")]


def expected_order(values):
    return sorted(values, key=repr)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_type1_overwrites_and_inserts(spark):
    t = spark.createDataFrame(TARGET, BASE)
    s = spark.createDataFrame(BATCH, BASE)
    out = scd1(t, s, ["id"], ["name", "age", "city"])
    assert rows(out) == expected_order([
        (1, "Alice", 32, "Boston"),
        (2, "Bob", 35, "Los Angeles"),
        (3, "Charlie", 40, "Chicago"),
        (4, "David", 28, "San Francisco"),
    ])


def _type2_target(spark):
    schema = BASE + ", effective_date timestamp, end_date timestamp, is_current boolean"
    return spark.createDataFrame([r + (None, None, True) for r in TARGET], schema), schema


def test_type2_close_in_place_keeps_no_history(spark):
    t, schema = _type2_target(spark)
    s = spark.createDataFrame([r + (None, None, True) for r in BATCH], schema)
    out = scd2(t, s, ["id"], ["name", "age", "city"], as_of=T1, mode="close_in_place", null_safe=False)
    assert rows(out) == expected_order([
        (1, "Alice", 32, "Boston", None, T1_NAIVE, False),
        (2, "Bob", 35, "Los Angeles", None, None, True),
        (3, "Charlie", 40, "Chicago", None, None, True),
        (4, "David", 28, "San Francisco", T1_NAIVE, None, True),
    ])


def test_type2_history_closes_old_and_opens_successor(spark):
    t, schema = _type2_target(spark)
    s = spark.createDataFrame(BATCH, BASE)
    out = scd2(t, s, ["id"], ["name", "age", "city"], as_of=T1)
    assert rows(out) == expected_order([
        (1, "Alice", 30, "New York", None, T1_NAIVE, False),
        (1, "Alice", 32, "Boston", T1_NAIVE, None, True),
        (2, "Bob", 35, "Los Angeles", None, None, True),
        (3, "Charlie", 40, "Chicago", None, None, True),
        (4, "David", 28, "San Francisco", T1_NAIVE, None, True),
    ])


def test_type3_row_shift(spark):
    schema = BASE + ", prev_city string"
    t = spark.createDataFrame([r + (None,) for r in TARGET], schema)
    s = spark.createDataFrame([r + (None,) for r in BATCH], schema)
    out = scd3(t, s, ["id"], ["name", "age", "city"], ["city"], mode="row", current=None)
    assert rows(out) == expected_order([
        (1, "Alice", 32, "Boston", "New York"),
        (2, "Bob", 35, "Los Angeles", None),
        (3, "Charlie", 40, "Chicago", None),
        (4, "David", 28, "San Francisco", None),
    ])


def test_custom_validity_names(spark):
    names = Validity("valid_from", "valid_to", "current_flag")
    schema = BASE + ", valid_from timestamp, valid_to timestamp, current_flag boolean"
    t = spark.createDataFrame([r + (None, None, True) for r in TARGET], schema)
    s = spark.createDataFrame(BATCH, BASE)
    out = scd2(t, s, ["id"], ["name", "age", "city"], as_of=T1, validity=names)
    assert out.columns == ["id", "name", "age", "city", "valid_from", "valid_to", "current_flag"]
    assert out.where("current_flag").count() == 4


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_result_is_the_same_whichever_join_spark_picks(spark, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    t = spark.createDataFrame(TARGET + [(None, "Nobody", 1, "Nowhere")], BASE)
    s = spark.createDataFrame(BATCH, BASE)
    out = scd1(t, s, ["id"], ["age", "city"])
    found = rows(out)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(found) == 5
    assert (None, "Nobody", 1, "Nowhere") in found
