"""Add columns to a table batch by batch, and names that cannot clash."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import blocks


class Remembered(dict):
    """A function's results for short strings; the memory starts anew when it is full."""

    def __init__(self, function: Callable, most: int = 700_000):
        self.function, self.most = function, most

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value

    def missing(self, keys: set) -> set:
        """Those of some keys that have no result yet: all of them if the memory must start anew to hold them."""
        new = {key for key in keys if key not in self}
        if len(self) + len(new) > self.most:
            self.clear()
            return keys
        return new


#: What Python needs for an entry of a dictionary of short byte strings, besides their characters.
ENTRY = 170


class Recent(dict):
    """A function's results for short strings, the most recently used ones, in about so many bytes.

    Results are kept in two generations. When the younger one has filled half of the
    room, it becomes the older one, and what was only in that is forgotten. A caller
    must ask for ``unknown`` keys now and then, since only this makes room.
    """

    def __init__(self, function: Callable, most: int = 128 << 20):
        self.function, self.room, self.used, self.older = function, most // 2, 0, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= 64:
            self[key] = value
            self.used += ENTRY + len(key) + len(value)
        return value

    def learn(self, found: dict) -> None:
        """Add results that are known already."""
        self.update(found)
        self.used += ENTRY * len(found) + sum(map(len, found)) + sum(map(len, found.values()))

    def unknown(self, keys: set) -> list:
        """Those of some keys that have no result yet; the others are in use again."""
        if self.used > self.room:
            self.older, self.used = dict(self), 0
            self.clear()
        new = [key for key in keys if key not in self]
        older = self.older
        self.learn({key: older[key] for key in new if key in older})
        return [key for key in new if key not in older]


_kept: dict = {}


def forget() -> None:
    """Free what this Python worker has kept of earlier tasks."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


def kept(make: Callable, *given):
    """``make(*given)``, kept by a Python worker from task to task until another job's tasks need the room."""
    if (make, given) not in _kept:
        forget()
        _kept[make, given] = make(*given)
    return _kept[make, given]


def map_texts(df: DataFrame, text: str, add: Callable[[pa.Array], list[pa.Array]], new: str) -> DataFrame:
    """The table with the columns of the DDL ``new``, which ``add`` computes for some texts at a time.

    Columns of the same names (in any case) are replaced.
    """
    fields = T._parse_datatype_string(new).fields
    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    at = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in names]
    out = [f.name for f in kept + fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text):
                yield pa.RecordBatch.from_arrays([part.column(i) for i in at] + add(part.column(text)), out)

    return df.mapInArrow(run, T.StructType(kept + fields))


def shared_folder(spark: SparkSession) -> str:
    """A new path in the folder that all executors share, as spark.checkpoint.dir names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return os.path.join(folder, f"table-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """The table written to the shared folder and read again, so that nothing computes it twice."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables written to the shared folder, all deleted at the end of a ``with`` block."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.count = spark, shared_folder(spark), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """The table written and read again, for use within the block."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


#: A key with more than this share of all rows is heavy. Fewer than 1 / HEAVY keys can be.
HEAVY = 0.001


def look_up(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """The rows with the columns of their group, where ``groups`` has one row per key and its number of rows.

    Heavy groups, a bounded number, are broadcast, so that their rows stay where they are.
    """
    heavy = groups.where(F.col(size) > HEAVY * total)
    light = rows.join(F.broadcast(heavy.select(*keys)), keys, "left_anti").join(groups.where(F.col(size) <= HEAVY * total), keys)
    return rows.join(F.broadcast(heavy), keys).unionByName(light)
