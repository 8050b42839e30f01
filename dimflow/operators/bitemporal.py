"""History on two time axes: when a change was valid, and when that was known.

A change is known from the moment its batch was applied. What is known later about
the same start replaces it, and a start that becomes known later can cut an earlier
change short. Each such correction begins a new stretch of knowledge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import c
from .skew import in_ranges

#: Working columns, in microseconds: when a change starts and became known, and the bounds that are found.
START, KNOWN, FOUND = "__start", "__known", ["__valid_to", "__known_from", "__known_to"]


class Account:
    """The starts of one key met so far, from the latest back.

    ``later`` keeps only starts that some moment of knowledge needs: each was known
    before all nearer ones. So it is never longer than the number of batches.
    """

    def __init__(self):
        self.later: list[tuple[int, int]] = []
        self.start = self.replaced = None

    def meet(self, start: int, known: int) -> list[tuple[int | None, int, int | None]]:
        """The stretches of a change as (valid to, known from, known to); of one start, what was known last comes first."""
        until = self.replaced if start == self.start else None
        found = []
        for first_known, next_start in reversed([x for x in self.later if x[1] > start]):
            if until is None or first_known < until:
                found.append((next_start, max(known, first_known), until))
                until = found[-1][1]
            if first_known <= known:
                break
        else:
            if until is None or known < until:
                found.append((None, known, until))
        while self.later and self.later[-1][0] >= known:
            self.later.pop()
        self.later.append((known, start))
        self.start, self.replaced = start, known
        return found


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each change of sorted rows once per stretch; rows without ``__own`` only tell of starts beyond a range's border."""
    group, account = None, Account()
    for batch in batches:
        rows, found = [], []
        names = batch.schema.names
        columns = [batch.column(names.index(n)).to_pylist() for n in ("__of", "__range", START, KNOWN, "__own")]
        for i, (key, part, start, known, own) in enumerate(zip(*columns)):
            if (key, part) != group:
                group, account = (key, part), Account()
            new = account.meet(start, known)
            if own:
                rows += [i] * len(new)
                found += new
        bounds = [pa.array([x[k] for x in found], pa.int64()) for k in range(3)]
        taken = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*taken.columns, *bounds], [*names, *FOUND])


def two_axes(
    changes: DataFrame, key: str, order_by: list[str], *,
    valid_from: str = "valid_from", known_from: str = "known_from", stage: Callable[[DataFrame, str], DataFrame] = lambda df, label: df,
) -> DataFrame:
    """The changes with ``valid_to`` and ``known_to``, once per unbroken stretch of knowledge with the same validity.

    Of a key's changes that start together, the one known last holds, and of those
    known together the greatest ``order_by``. A change is valid until the key's next
    start known by then. Copies count once, rows without a key or a start are left
    out, and changes that never held give no row.

    Rows are read once in order of time, with a memory of one start per batch. A key
    with a large share of the rows is cut into ranges of time, each told of the starts
    that follow it. ``stage`` may store what is used several times.
    """
    payload = [n for n in changes.columns if n not in (key, valid_from, known_from)]
    usable = changes.where(c(key).isNotNull() & c(valid_from).isNotNull() & c(known_from).isNotNull())
    holding = usable.groupBy(c(key), c(valid_from), c(known_from)).agg(F.max_by(F.struct(*[c(n) for n in payload]), F.struct(*[c(n) for n in order_by])).alias("__row"))
    rows = stage(holding.select(c(key), c(valid_from), c(known_from), "__row.*"), "holding")
    times = {START: F.unix_micros(c(valid_from)), KNOWN: F.unix_micros(c(known_from)), "__own": F.lit(True), "__of": c(key)}
    ranged = in_ranges(rows, key, valid_from)
    if ranged is None:
        told = rows.withColumns(times).withColumn("__range", F.lit(0))
    else:
        ranged = ranged.withColumns(times).drop("__cuts")
        # Per moment of knowledge, each range learns the nearest start after it: one row per range and batch at most.
        nearest = ranged.where(F.col("__key").isNotNull()).groupBy("__of", KNOWN, "__range").agg(F.min(START).alias(START))
        before = F.lag("__range", 1, 0).over(Window.partitionBy("__of", KNOWN).orderBy("__range"))
        spread = F.when(before < F.col("__range"), F.sequence(before, F.col("__range") - 1))
        beyond = nearest.withColumn("__ranges", spread).select("__of", KNOWN, START, F.explode("__ranges").alias("__range"), F.lit(False).alias("__own"))
        told = ranged.drop("__key").unionByName(beyond, allowMissingColumns=True)
    ordered = told.repartition("__of", "__range").sortWithinPartitions("__of", "__range", F.desc(START), F.desc(KNOWN))
    schema = T.StructType(ordered.schema.fields + [T.StructField(n, T.LongType()) for n in FOUND])
    found = ordered.mapInArrow(stretches, schema)
    bounds = [F.timestamp_micros(n).alias(a) for n, a in zip(FOUND, ("valid_to", known_from, "known_to"))]
    return found.select(c(key), *[c(n) for n in payload], c(valid_from), *bounds)
