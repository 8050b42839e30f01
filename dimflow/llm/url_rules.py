"""Judge urls by rules on hosts and paths, held in a cascade of Bloom filters.

A cascade answers exactly which keys of a known universe are listed: its first
filter holds the listed keys, the second those other keys that the first lets
through, the third the listed keys that the second lets through, and so on until
none is left. Its size follows the list, and no join with the list is needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 4


@dataclass(frozen=True)
class Filter:
    """A Bloom filter over pairs of 64-bit hashes."""

    bits: np.ndarray  # 64 to a word
    level: int

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = np.uint64(64 * len(self.bits))
        a = a.view(np.uint64) + np.uint64(self.level * 0x9E3779B97F4A7C15 % 2**64)
        steps = np.arange(1, HASHES + 1, dtype=np.uint64)[:, None]
        mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed + steps * (b.view(np.uint64) | np.uint64(1))) % size

    def has(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.places(a, b)
        return ((self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(0)


def build_filter(keys: DataFrame, level: int, bits_per_key: int = 10) -> Filter | None:
    """A filter of all keys (columns a, b), its words made on the executors; None without keys."""
    n = keys.count()
    if not n:
        return None
    empty = Filter(np.zeros(max(1, math.ceil(n * bits_per_key / 64)), np.uint64), level)

    @F.arrow_udf("array<bigint>")
    def places(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(empty.places(a.to_numpy(), b.to_numpy()).T.astype(np.int64).tolist(), pa.list_(pa.int64()))

    at = keys.select(F.explode(places("a", "b")).alias("at"))
    words = at.groupBy(F.expr("at div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(at % 64))")).alias("bits"))
    for row in words.toLocalIterator():
        empty.bits[row["word"]] = np.int64(row["bits"]).astype(np.uint64)
    return empty


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Filter, ...]

    def has(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """True for listed keys: those that an odd number of levels in a row let through."""
        listed, open_ = np.zeros(len(a), bool), np.ones(len(a), bool)
        for i, level in enumerate(self.levels):
            open_ &= level.has(a, b)
            listed[open_] = i % 2 == 0
        return listed


def hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit(1)).alias("b")]


def passes(level: Filter) -> Column:
    """True where a filter lets the key with the hashes a and b through."""

    @F.arrow_udf("boolean")
    def through(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(level.has(a.to_numpy(), b.to_numpy()))

    return through("a", "b")


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for every key of ``universe``; both tables have one column, ``key``.

    The whole universe is read once; each further level reads only keys that the
    one before lets through. Keys that are null are not listed.
    """
    inside = listed.where("key is not null").select(*hashed(F.col("key"))).distinct()
    outside = universe.where("key is not null").select(*hashed(F.col("key")))
    levels: list[Filter] = []
    sides = [inside, outside]
    while (level := build_filter(sides[0], len(levels))) is not None:
        levels.append(level)
        others = sides[1].where(passes(level))
        if len(levels) == 1:  # only now may the other side still hold listed keys
            others = others.distinct().join(F.broadcast(inside), ["a", "b"], "left_anti")
        sides = [others.distinct().cache(), sides[0]]
    return Cascade(tuple(levels))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, form, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge(pages: DataFrame, rules: dict[str, str], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` maps a host with a path prefix, such as ``example.net/en/``, to a
    verdict. A rule fits its host and all subdomains, for paths that start with
    its own; the longest fitting rule decides. Where none fits, ``rule`` is null
    and the verdict is ``otherwise``. Columns of these names are replaced.
    """
    host, path = split_url(F.col(f"`{url}`"))
    pages = pages.withColumns({"host": host, "path": path})
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    split = [r.partition("/") for r in rules]
    labels = sorted({h.count(".") + 1 for h, _, _ in split})
    lengths = sorted({len(slash + p) for _, slash, p in split})
    # Every key that a rule of these shapes could have for the page.
    keys = F.array_distinct(F.array(*[F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)) for n in labels for m in lengths]))
    session = pages.sparkSession
    listed = session.createDataFrame([(r,) for r in rules], "key string")
    cascade = build_cascade(listed, pages.select(F.explode(keys).alias("key")).distinct())

    @F.arrow_udf("array<boolean>")
    def member(a: pa.Array, b: pa.Array) -> pa.Array:
        found = cascade.has(a.flatten().to_numpy(zero_copy_only=False), b.flatten().to_numpy(zero_copy_only=False))
        sizes = np.concatenate([[0], np.cumsum(a.value_lengths().to_numpy())]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(sizes), pa.array(found))

    pages = pages.withColumn("rule", keys)
    hashes = F.transform("rule", lambda k: hashed(k)[0]), F.transform("rule", lambda k: hashed(k)[1])
    fits = F.filter(F.arrays_zip(F.col("rule").alias("key"), member(*hashes).alias("fits")), lambda x: x["fits"])
    longest = F.array_max(F.transform(fits, lambda x: F.struct(F.length(x["key"]).alias("size"), x["key"].alias("key"))))["key"]
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    return pages.withColumn("rule", longest).withColumn("verdict", F.coalesce(verdicts[F.col("rule")], F.lit(otherwise)))
