"""Input checks: strict text timestamps, schema verdicts and key violations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.functions import parse_strict_timestamp
from dimflow.operators.checks import SchemaMismatch, conform, key_violations, schema_verdicts

CASES = [
    ("2024-02-28 23:59:59", dt.datetime(2024, 2, 28, 23, 59, 59)),
    ("2024-02-28T08:00:00", dt.datetime(2024, 2, 28, 8)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2023-02-29", None),  # not a real date
    ("2024-02-30 00:00:00", None),
    ("2024-01-01 24:00:00", None),
    ("2024-01-01 23:59:60", None),
    (" 2024-01-01", None),  # no trimming
    ("2024-1-05", None),
    ("05/01/2024", None),
    ("n/a", None),
    ("", None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_strict_timestamps(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(parse_strict_timestamp(F.col("v")).alias("t")).first().t
    assert got == expected


def test_a_strict_timestamp_is_matched_with_its_pattern_once(spark):
    """Each further match costs as much again, on every row of a history."""
    parsed = spark.range(1).select(parse_strict_timestamp(F.col("id").cast("string")).alias("at"))
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert plan.count("(?:[ T]") == 1


def test_schema_verdicts():
    src = T.StructType.fromDDL("a int, b string, c decimal(10,2), d bigint, e array<int>, x string")
    dst = T.StructType.fromDDL("a bigint, b string, c decimal(12,2), d int, e array<bigint>, m timestamp")
    got = {n: v for n, _, _, v in schema_verdicts(src, dst)}
    assert got == {"a": "widen", "b": "same", "c": "widen", "d": "narrow", "e": "widen", "m": "missing", "x": "extra"}


def test_conform_orders_widens_and_rejects(spark):
    target = T.StructType.fromDDL("id bigint, v string, created_at timestamp")
    batch = spark.createDataFrame([("x", 1)], "v string, id int")
    out = conform(batch, target, optional={"created_at"})
    assert out.columns == ["id", "v"] and out.schema["id"].dataType == T.LongType()
    with pytest.raises(SchemaMismatch):
        conform(batch, target)
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([(1, "v", 2)], "id int, v string, extra int"), target, optional={"created_at"})


def test_key_violations_count_repeats_and_deliveries(spark):
    # Deliveries made up for the test: a repeated copy, a repeated key and NULL keys.
    rows = [(1, 5, 100), (1, 5, 100), (1, 5, 101), (1, None, 102), (1, None, 103), (2, 5, 104)]
    df = spark.createDataFrame(rows, "batch_id int, k int, change_id int")
    got = sorted((tuple(r) for r in key_violations(df, ["k"], group_by=["batch_id"], distinct_column="change_id").collect()), key=repr)
    assert got == sorted([(1, 5, 3, 2), (1, None, 2, 2)], key=repr)


def test_price_import_stops_or_quarantines(spark, tmp_path):
    from dimflow.plans.prices import BadValidityBounds, import_history

    # Price rows made up for the test: one good, one with a bad start, one running backwards.
    rows = spark.createDataFrame(
        [(1, "A", None, "EUR", "active", "2024-01-01", None, True),
         (1, "B", None, "EUR", "active", "31/12/2024", None, True),
         (2, "C", None, "EUR", "active", "2024-05-01", "2024-04-01", False)],
        "store_id bigint, sku string, price decimal(10,2), currency string, status string, "
        "valid_from string, valid_to string, is_current boolean",
    )
    with pytest.raises(BadValidityBounds):
        import_history(spark, rows, str(tmp_path / "strict"), on_bad_bounds="fail")
    assert not (tmp_path / "strict").exists()
    table = import_history(spark, rows, str(tmp_path / "lenient"), on_bad_bounds="quarantine")
    assert table.read().count() == 1
    assert sorted(r.reason for r in table.quarantine().collect()) == ["bad_valid_from", "ends_before_start"]
