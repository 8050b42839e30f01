"""Whole timelines of a versioned (Type 2) table: rebuild, repair, explain and sum them up.

Intervals are half-open, ``[effective, end)``; a NULL start means "since always".
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import c, differs_null_safe, is_true
from .skew import heavy_values, salted_join, with_earlier_max, with_neighbour
from .stamps import Validity


def split_unordered(history: DataFrame, key: str, validity: Validity = Validity()) -> tuple[DataFrame, DataFrame]:
    """The distinct versions of keys that time puts in one order, and those of all other keys.

    A key cannot be ordered if two of its versions start at the same moment, NULL
    being a moment of its own.
    """
    rows = history.distinct()
    tied = rows.groupBy(c(key), c(validity.effective)).count().where("count > 1").select(c(key).alias("__tied")).distinct()
    same = c(key).eqNullSafe(F.col("__tied"))
    return rows.join(tied, same, "left_anti"), rows.join(tied, same, "left_semi")


def repair(ordered: DataFrame, key: str, validity: Validity = Validity()) -> DataFrame:
    """One history without gaps per key: each version ends where the next one starts, and the last is current.

    Stored ends and flags play no part. ``repaired`` says whether either changed.
    Repairing a repaired history changes nothing.
    """
    linked = with_neighbour(ordered, key, validity.effective, [validity.effective], "__next", following=True)
    end, current = F.col("__next")[validity.effective], F.col("__next").isNull()
    repaired = differs_null_safe(c(validity.end), end) | differs_null_safe(c(validity.current), current)
    return linked.withColumn("repaired", repaired).withColumns({validity.end: end, validity.current: current}).drop("__next")


def event_time_history(
    history: DataFrame, changes: DataFrame, key: str, tracked: list[str], time: str, order_by: str,
    *, validity: Validity = Validity(), stage: Callable[[DataFrame, str], DataFrame] = lambda df, label: df,
) -> DataFrame:
    """The history after all changes in order of ``time``, however they were delivered.

    Of changes with equal key and time the greatest ``order_by`` counts. A change
    not later than the start of one of its key's current versions is skipped. Any
    other closes the current versions whose ``tracked`` values differ, and opens a
    version if one closed or none was current.

    After its first change a key's current versions all have the values of the last
    one, so each further change is compared with the one before it, never with a
    growing history. ``stage`` may store what is used several times.
    """
    payload = F.struct(*[c(n) for n in changes.columns if n not in (key, time)])
    once = changes.where(c(key).isNotNull()).groupBy(c(key), c(time)).agg(F.max_by(payload, c(order_by)).alias("__row")).select(c(key), c(time), "__row.*")
    is_current = is_true(c(validity.current))
    current = history.where(is_current)
    newest = current.groupBy(c(key)).agg(F.max(c(validity.effective)).alias("__newest"))
    heavy = heavy_values(changes.where(c(key).isNotNull()), key)
    later = salted_join(once, newest, [key], heavy, "left").where("__newest is null or " + f"`{time}` > __newest").drop("__newest")
    applied = stage(with_neighbour(later, key, time, tracked, "__before", heavy=heavy), "applied")

    values = F.struct(*[c(n) for n in tracked])
    first = applied.where(F.col("__before").isNull())
    turned = applied.where(F.col("__before").isNotNull() & ~values.eqNullSafe(F.col("__before")))
    # Each current version meets its key's first change, and closes there or at the first later one that differs.
    met = first.select(c(key).alias("__key"), c(time).alias("__first"), values.alias("__values"))
    turns = turned.groupBy(c(key).alias("__turned")).agg(F.min(c(time)).alias("__turn"))
    differs = ~values.eqNullSafe(F.col("__values"))
    closes = F.when(F.col("__first").isNotNull() & differs, F.col("__first")).otherwise(F.col("__turn"))
    ended = current.join(met, c(key) == F.col("__key"), "left").join(turns, c(key) == F.col("__turned"), "left").withColumn("__closes", closes)
    kept = ended.withColumns({
        validity.end: F.coalesce("__closes", c(validity.end)),
        validity.current: F.when(F.col("__closes").isNotNull(), False).otherwise(c(validity.current)),
    }).select(history.columns)
    same = ended.where("__first is not null").groupBy(c(key)).agg(F.max(differs).alias("__differs"))
    opening = first.join(same.withColumnRenamed(key, "__key"), c(key) == F.col("__key"), "left").where("coalesce(__differs, true)")

    opened = with_neighbour(opening.select(applied.columns).unionByName(turned), key, time, [time], "__next", following=True, heavy=heavy)
    control = {validity.effective: c(time), validity.end: F.col("__next")[time], validity.current: F.col("__next").isNull()}
    new = opened.select(*[(control.get(f.name, c(f.name) if f.name in changes.columns else F.lit(None))).cast(f.dataType).alias(f.name) for f in history.schema.fields])
    return history.where(~is_current).unionByName(kept).unionByName(new)


def change_trail(history: DataFrame, key: str, tracked: list[str], changed_by: str, validity: Validity = Validity()) -> DataFrame:
    """Who changed what and when: one row per differing column of a version and one that follows it.

    A version follows another of its key if it starts exactly where that one ends;
    NULL bounds match nothing. Repeated rows count once. Values are text, decimals
    with all their digits.
    """
    rows = history.distinct()
    old = rows.select(c(key).alias("__key"), c(validity.end).alias("__end"), *[c(n).alias(f"__old_{n}") for n in tracked])
    pairs = rows.join(old, (c(key) == F.col("__key")) & (c(validity.effective) == F.col("__end")))
    cells = F.array(*[
        F.when(differs_null_safe(c(n), c(f"__old_{n}")), F.struct(
            F.lit(n).alias("column_name"), c(f"__old_{n}").cast("string").alias("old_value"), c(n).cast("string").alias("new_value")))
        for n in tracked
    ])
    cell = F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("cell")
    return pairs.select(c(key), c(validity.effective).alias("changed_at"), c(changed_by).alias("changed_by"), cell).select(key, "changed_at", "changed_by", "cell.*")


#: The end of an open version, in microseconds.
FOREVER = 2**63 - 1


def joined_versions(history: DataFrame, key: str, columns: list[str], validity: Validity = Validity()) -> DataFrame:
    """The history of some ``columns`` alone: versions equal in them that overlap or touch become one.

    Other columns and the stored flag play no part, and versions that hold at no
    moment are left out. NULL equals NULL. Joining the result again changes nothing.
    """
    start, end = c(validity.effective), F.coalesce(F.unix_micros(c(validity.end)), F.lit(FOREVER))
    valid = history.select(c(key), *[c(n) for n in columns], start, end.alias("__end")).where(start.isNull() | (F.unix_micros(start) < F.col("__end")))
    # The group as text: names and values, without those that are NULL.
    group = F.to_json(F.struct(c(key), *[c(n) for n in columns]))
    spans = valid.groupBy(c(key), *[c(n) for n in columns], start).agg(F.max("__end").alias("__end")).withColumn("__group", group)
    heavy = heavy_values(spans, "__group")
    # A version that starts after all earlier ones have ended begins a stretch, which the next such version's predecessors end.
    earlier = with_earlier_max(spans, "__group", validity.effective, "__end", "__before", heavy=heavy)
    begins = earlier.where(F.col("__before").isNull() | (F.unix_micros(start) > F.col("__before"))).drop("__end")
    stretches = with_neighbour(begins, "__group", validity.effective, ["__before"], "__next", following=True, heavy=heavy)
    last = spans.groupBy("__group").agg(F.max("__end").alias("__last"))
    ended = salted_join(stretches, last, ["__group"], heavy).withColumn("__end", F.coalesce("__next.__before", "__last"))
    is_open = F.col("__end") == FOREVER
    return ended.select(
        c(key), *[c(n) for n in columns], start, F.when(~is_open, F.timestamp_micros("__end")).alias(validity.end), is_open.alias(validity.current)
    )


def months_until(at: Column, first: _dt.date) -> Column:
    """The number of the first month start (00:00 UTC) at or after an instant, ``first`` being number 0."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))
    whole = (F.year(day) - first.year) * 12 + F.month(day) - first.month
    on_start = (F.dayofmonth(day) == 1) & (F.pmod(F.unix_micros(at), F.lit(86_400_000_000)) == 0)
    return F.when(on_start, whole).otherwise(whole + 1)


def monthly_portfolio(
    history: DataFrame, key: str, group: str, amount: str, first: _dt.date, last: _dt.date, validity: Validity = Validity()
) -> DataFrame:
    """Per month start from ``first`` to ``last`` and ``group`` value: keys and total ``amount`` of the versions valid then.

    Versions become entries and exits, numbered by month, which running sums turn
    into totals; months and versions are never joined. A key with several valid
    versions in a group counts once, and each of them adds its amount. Repeated
    rows count once, the current flag is ignored, NULL is a group of its own, and a
    group without valid versions has no row. The total is NULL if all amounts are.
    """
    months = (last.year - first.year) * 12 + last.month - first.month + 1

    def within(number: Column, missing: int) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(months), F.coalesce(number, F.lit(missing))))

    spans = history.distinct().select(
        c(key).alias("key"), c(group).alias("group"), c(amount).alias("amount"),
        within(months_until(c(validity.effective), first), 0).alias("start"), within(months_until(c(validity.end), first), months).alias("stop"),
    ).where("start < stop")
    # No more rows per key and group than months, whatever the number of versions.
    merged = spans.groupBy("key", "group", "start").agg(F.max("stop").alias("stop"))
    earlier = Window.partitionBy("key", "group").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = merged.withColumn("start", F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0)))).where("start < stop and key is not null")

    def moves(rows: DataFrame, keys: Column, valid: Column, amount: Column, amounts: Column) -> DataFrame:
        """An entry and an exit per row, as changes of the four running sums."""
        ends = F.array(F.struct(F.col("start").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("stop").alias("month"), F.lit(-1).alias("sign")))
        each = rows.withColumn("end", F.explode(ends))
        sums = {"accounts": keys, "valid": valid, "total": amount, "amounts": amounts}
        return each.groupBy("group", F.col("end.month").alias("month")).agg(*[F.sum(F.col("end.sign") * v).alias(n) for n, v in sums.items()])

    none, one = F.lit(0), F.lit(1)
    known = F.when(F.col("amount").isNull(), 0).otherwise(1)
    entries = moves(fresh, one, none, F.lit(0).cast("decimal(1,0)"), none)
    values = moves(spans, none, one, F.coalesce("amount", F.lit(0)), known)
    # Every group needs a row per month, also where nothing moves.
    every = values.select("group").distinct().select("group", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("month"))
    grid = every.select("group", "month", *[F.lit(0).alias(n) for n in ("accounts", "valid", "total", "amounts")])
    moved = entries.unionByName(values).unionByName(grid).groupBy("group", "month").agg(*[F.sum(n).alias(n) for n in ("accounts", "valid", "total", "amounts")])
    running = Window.partitionBy("group").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = moved.select("group", "month", *[F.sum(n).over(running).alias(n) for n in ("accounts", "valid", "total", "amounts")])
    month = F.add_months(F.lit(first), F.col("month"))
    return sums.where(f"month < {months} and valid > 0").select(
        month.alias("month"), F.col("group").alias(group), F.col("accounts").cast("bigint").alias("accounts"), F.when(F.col("amounts") > 0, F.col("total")).alias("total")
    )
