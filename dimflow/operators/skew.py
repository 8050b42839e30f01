"""Joins and row order per key that hold when one key has a large share of all rows.

A key is heavy if it holds more than a hundredth of the rows, so there are fewer
than a hundred of them. A heavy key's rows are dealt over many tasks, by a salt for
joins and by ranges of time for questions about neighbouring rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ..functions import c
from .metrics import heavy_keys

HEAVY_SHARE = 0.01
#: Tasks over which the rows of one heavy key are dealt.
SPREAD = 100


def heavy_values(rows: DataFrame, key: str, share: float = HEAVY_SHARE) -> list:
    """The keys that hold at least ``share`` of all rows, at most 1 / ``share`` of them."""
    return [r[0] for r in heavy_keys(rows, key, share).select(c(key)).collect()]


def salted_join(left: DataFrame, right: DataFrame, keys: list[str], heavy: list, how: str = "inner", when: Column | None = None) -> DataFrame:
    """Join on ``keys``, with the ``left`` rows of heavy values of the first key dealt by a salt.

    ``right`` must have few rows per key: those of a heavy key are repeated once
    per salt. ``when`` is a further condition over columns of both sides. The key
    columns come from the left side.
    """
    other = right.select(*[c(k).alias(f"__right_{i}") for i, k in enumerate(keys)], *[c(n) for n in right.columns if n not in keys])
    same = F.lit(True) if when is None else when
    for i, k in enumerate(keys):
        same = same & (c(k) == F.col(f"__right_{i}"))
    if heavy:
        hashable = [c(f.name) for f in left.schema.fields if not isinstance(f.dataType, MapType)]
        salt = F.when(c(keys[0]).isin(heavy), F.pmod(F.xxhash64(*hashable), F.lit(SPREAD))).otherwise(0)
        left = left.withColumn("__salt", salt.cast("int"))
        copies = F.when(F.col("__right_0").isin(heavy), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
        other = other.withColumn("__copy", F.explode(copies))
        same = same & (F.col("__salt") == F.col("__copy"))
    return left.join(other, same, how).drop("__salt", "__copy", *[f"__right_{i}" for i in range(len(keys))])


def with_neighbour(rows: DataFrame, key: str, time: str, columns: list[str], name: str, *, following: bool = False, heavy: list | None = None) -> DataFrame:
    """Add the struct ``name``: ``columns`` of the key's previous row in order of ``time``, or of the ``following`` one.

    It is NULL for the first (last) row. A NULL time comes first; times of a key
    must differ. A heavy key is cut into ranges of time with about equal numbers
    of rows: within a range the rows are ordered, and each range's outermost row
    is carried over the border to the next.
    """
    value = F.struct(*[c(n) for n in columns])
    step, outermost = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    ranged = in_ranges(rows, key, time, heavy)
    if ranged is None:
        return rows.withColumn(name, step(value).over(Window.partitionBy(c(key)).orderBy(c(time).asc_nulls_first())))
    near = step(value).over(Window.partitionBy(c(key), "__range").orderBy(c(time).asc_nulls_first()))
    edges = ranged.where(F.col("__key").isNotNull()).groupBy("__key", "__range").agg(outermost(value, F.struct(c(time))).alias("__edge"))
    return _carried(ranged, key, edges, step("__edge").over(Window.partitionBy("__key").orderBy("__range"))).withColumn(name, F.coalesce(near, "__across")).drop(*_RANGED)


def with_earlier_max(rows: DataFrame, key: str, time: str, value: str, name: str, *, heavy: list | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the key's earlier rows in order of ``time``, NULL for the first.

    Times and heavy keys are treated as in :func:`with_neighbour`.
    """
    def earlier(*keys) -> Window:
        return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)

    in_time = c(time).asc_nulls_first()
    ranged = in_ranges(rows, key, time, heavy)
    if ranged is None:
        return rows.withColumn(name, F.max(c(value)).over(earlier(c(key)).orderBy(in_time)))
    near = F.max(c(value)).over(earlier(c(key), "__range").orderBy(in_time))
    edges = ranged.where(F.col("__key").isNotNull()).groupBy("__key", "__range").agg(F.max(c(value)).alias("__edge"))
    return _carried(ranged, key, edges, F.max("__edge").over(earlier("__key").orderBy("__range"))).withColumn(name, F.greatest(near, "__across")).drop(*_RANGED)


_RANGED = ["__key", "__cuts", "__range", "__of", "__from", "__across"]


def in_ranges(rows: DataFrame, key: str, time: str, heavy: list | None = None) -> DataFrame | None:
    """The rows with ``__range``, a number that grows with ``time`` for heavy keys and is 0 for others; None if no key is heavy.

    ``__key`` holds the key where it is heavy. Rows with equal times are in one range.
    """
    heavy = heavy_values(rows, key) if heavy is None else heavy
    if not heavy:
        return None
    micros = F.unix_micros(c(time).cast("timestamp"))
    shares = F.array(*[F.lit(i / SPREAD) for i in range(1, SPREAD)])
    cuts = rows.where(c(key).isin(heavy)).groupBy(c(key)).agg(F.percentile_approx(micros, shares, 10 * SPREAD).alias("cuts")).collect()
    if not cuts:
        return None
    table = rows.sparkSession.createDataFrame([(k, v or []) for k, v in cuts], f"__key {rows.schema[key].dataType.simpleString()}, __cuts array<bigint>")
    number = F.coalesce(F.size(F.filter("__cuts", lambda x: x < micros)), F.lit(0))
    return rows.join(F.broadcast(table), c(key) == F.col("__key"), "left").withColumn("__range", F.when(F.col("__key").isNull(), 0).otherwise(number))


def _carried(ranged: DataFrame, key: str, edges: DataFrame, across: Column) -> DataFrame:
    """The rows with ``__across``, computed from one row per range of a heavy key."""
    carried = edges.select(F.col("__key").alias("__of"), F.col("__range").alias("__from"), across.alias("__across"))
    return ranged.join(F.broadcast(carried), (F.col("__key") == F.col("__of")) & (F.col("__range") == F.col("__from")), "left")
