"""Dimension tables stored as immutable Parquet snapshots with a commit log.

A table is a folder. Each write goes to a new, uniquely named snapshot folder
(``errorifexists``), so the version being read is never overwritten. The write
becomes visible only when a row naming it is appended to the ``_commits`` log,
itself a Parquet dataset written by Spark; a reader therefore sees either the
old or the new version, never a mix, and a snapshot left behind by a failed job
is simply never named. The log also records which batch produced each version,
which lets a replay resume after a stop without applying a batch twice.

A version may consist of several folders: one with the rows that later merges can
change, and an archive of closed rows, to which each version adds only those that
it closed itself. A table may also begin with a folder that is there already. One
that is clustered keeps the rows of each key in one bucket, so that a merge reads
them where they lie and shuffles only its batch.

Many batches can be written at once, each as a version of its own. Their rows are then
stored once, with the versions they hold in, instead of once for every version.

This is a naming convention over Spark's own writer, not a storage engine:
there is no in-place update, no file-level rewrite and one writer per table.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import c, is_true, quote

#: What a merge can do to a row.
ACTIONS = ("insert", "update", "unchanged", "target_only")

_CLOSED = "__closed"
#: The first version that a row holds in and the first that it no longer holds in, and what made it.
SINCE, UNTIL, ACTION = "__since", "__until", "__action"
#: Ends the name of a folder with columns but no rows, which has no buckets either.
_EMPTY = "-empty"
_LOG = "_commits"
_LOG_SCHEMA = (
    "version int, data string, batch_id bigint, as_of timestamp, row_count bigint, "
    "quarantine string, note string, committed_at timestamp, archive array<string>, counts map<string,bigint>, "
    "cluster_by array<string>, buckets int, past string"
)


class Clustering(NamedTuple):
    """The columns whose equal values share a bucket, and the number of buckets."""

    columns: list[str]
    buckets: int


class TableLocationError(RuntimeError):
    """The location holds files but no table, so it is not written to."""


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory); a job never picks a machine-local temporary folder itself.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job tables")
    return f"{base.rstrip('/')}/dimflow/{name}-{uuid.uuid4().hex[:12]}"


def _has_files(spark: SparkSession, path: str) -> bool:
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return listing.select("path").limit(1).count() > 0
    except AnalysisException:
        return False


class SnapshotTable:
    """A versioned table at ``path``; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._staged: list[str] = []

    # ------------------------------------------------------------ reading
    def commits(self) -> list[Row]:
        """The commit log, oldest first (one small row per version), as it is now."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.path}/{_LOG}").orderBy("version").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def exists(self) -> bool:
        """Whether the table has a version with data (a log entry may also
        record only rows set aside)."""
        return any(r.data is not None for r in self.commits())

    def latest(self) -> Row | None:
        log = [r for r in self.commits() if r.data is not None]
        return log[-1] if log else None

    def read(self, version: int | None = None) -> DataFrame:
        log = [r for r in self.commits() if r.data is not None]
        if not log:
            raise FileNotFoundError(f"no table at {self.path}")
        entry = log[-1] if version is None else next(r for r in log if r.version == version)
        folders = [entry.data, *(entry.archive or [])]
        schema = self._own_schema(entry)
        if not entry.past:
            return self.spark.read.schema(schema).parquet(*folders)
        spans = StructType([*schema.fields]).add(SINCE, "integer").add(UNTIL, "integer")
        begun = F.coalesce(SINCE, F.lit(0)) <= entry.version
        rows = self.spark.read.schema(spans).parquet(*folders, entry.past).where(begun & (c(UNTIL).isNull() | (c(UNTIL) > entry.version)))
        return rows.drop(SINCE, UNTIL)

    def _own_schema(self, entry: Row) -> StructType:
        """The columns of a version, without what is stored about its rows."""
        return StructType([f for f in self.spark.read.parquet(entry.data).schema.fields if f.name not in (SINCE, UNTIL, ACTION)])

    def read_parts(self) -> tuple[DataFrame, DataFrame | None]:
        """The latest version's rows that a merge may change, and its archive, or None if it has none."""
        entry = self.latest()
        schema = self._own_schema(entry)
        archive = self.spark.read.schema(schema).parquet(*entry.archive) if entry.archive else None
        in_buckets = entry.buckets and not entry.data.endswith(_EMPTY)
        return self._read_clustered(entry) if in_buckets else self.spark.read.schema(schema).parquet(entry.data), archive

    def _read_clustered(self, entry: Row) -> DataFrame:
        """A version's own rows as a bucketed table, which only the catalog can describe to Spark."""
        name, columns = f"clustered_{uuid.uuid4().hex}", ", ".join(quote(n) for n in entry.cluster_by)
        schema = self._own_schema(entry).toDDL()
        location = entry.data.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({columns}) INTO {entry.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # the catalog's entry alone; the files stay

    def applied_batches(self) -> list[int]:
        return [r.batch_id for r in self.commits() if r.batch_id is not None]

    def quarantine(self) -> DataFrame | None:
        """Rows set aside by all commits, or None if there are none."""
        paths = list(dict.fromkeys(r.quarantine for r in self.commits() if r.quarantine))
        return self.spark.read.parquet(*paths) if paths else None

    # ------------------------------------------------------------ writing
    def _check_location(self, log: list[Row] | None = None) -> None:
        if not (self.commits() if log is None else log) and _has_files(self.spark, self.path):
            raise TableLocationError(f"{self.path} holds files but no table; refusing to write there")

    def stage(
        self, df: DataFrame, label: str, partition_by: list[str] | None = None, keys: list[str] | None = None
    ) -> DataFrame:
        """Write an intermediate result (for example a batch's net changes) and
        read it back, cutting its lineage so that later steps and retries see
        exactly the rows written. With ``partition_by``, each value gets its
        own folder, so a filter on it reads only that folder; ranges of
        (value, ``keys``) keep the number of files near that of the tasks."""
        where = f"{self.path}/_staged/{label}-{uuid.uuid4().hex[:12]}"
        self._staged.append(where)
        if partition_by:
            df = df.repartitionByRange(*[c(n) for n in [*partition_by, *(keys or [])]])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(where)
        if partition_by:
            # Keep the staged rows' own column types and order.
            return self.spark.read.schema(df.schema).parquet(where).select(*df.columns)
        return self.spark.read.parquet(where)

    def drop_staged(self) -> None:
        """Delete what this object has staged."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path
        while self._staged:
            path = hadoop(self._staged.pop())
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def commit(
        self,
        df: DataFrame | None,
        *,
        batch_id: int | None = None,
        as_of: _dt.datetime | None = None,
        quarantine: DataFrame | None = None,
        note: str | None = None,
        closed: Column | None = None,
        count_by: str | None = None,
        cluster: Clustering | None = None,
    ) -> int:
        """Write ``df`` as the next version (and ``quarantine`` beside it), then
        append the commit row that makes both visible. Returns the version.

        With ``closed``, ``df`` stands for the rows of :meth:`read_parts` that may
        change: those that now are closed join the archive, which is kept.
        ``count_by`` names a column of :data:`ACTIONS`, which are counted as the rows
        are written; the counts go to the log, and the column is not stored.
        ``cluster`` organises the rows that may change by key, in this version and all later ones.
        """
        log = self.commits()
        self._check_location(log)
        version = (log[-1].version if log else 0) + 1
        tag = uuid.uuid4().hex[:12]
        data = rows = archive = counts = None
        if df is not None:
            cluster = cluster or next((Clustering(r.cluster_by, r.buckets) for r in reversed(log) if r.buckets), None)
            data = f"{self.path}/v{version:08d}-{tag}"
            if count_by:
                counts = Observation()
                df = df.observe(counts, *[F.count_if(c(count_by) == a).alias(a) for a in ACTIONS]).drop(count_by)
            if closed is None:
                self._write_rows(df, data, cluster)
                if cluster and not _has_files(self.spark, data):
                    data = self._write_empty(df, data)
            else:
                data, archive = self._write_parts(df, data, closed, cluster)
            # Parquet footers hold row counts, so this reads no row data.
            rows = self.spark.read.parquet(data, *(archive or [])).count()
        qpath = None
        if quarantine is not None:
            qpath = f"{self.path}/_quarantine/q{version:08d}-{tag}"
            quarantine.write.mode("errorifexists").parquet(qpath)
        self._log(version, data, batch_id, as_of, rows, qpath, note, archive, counts and counts.get, cluster if data else None)
        return version

    def begin(self) -> None:
        """Log that the table is being built, so that a run that stops before its first version can start again."""
        if not (log := self.commits()):
            self._check_location(log)
            self._log(0, None, None, None, None, None, "begun")

    def commit_in_order(
        self,
        df: DataFrame,
        batches: Iterable[tuple[int, int, _dt.datetime, bool]],
        *,
        closed: Column | None = None,
        archive: list[str] | None = None,
        quarantine: DataFrame | None = None,
    ) -> None:
        """Write the versions of many batches at once; all become visible together.

        ``df`` has the rows of every version that may change or did, with the versions
        they hold in, as :mod:`dimflow.operators.backlog` gives them. ``batches`` has the
        version, id and time of each batch and whether it changed the table. Rows
        that are ``closed`` in the last version join the ``archive``. What
        each batch inserted and updated is counted in the files written.
        """
        log = self.commits()
        self._check_location(log)
        cluster = next((Clustering(r.cluster_by, r.buckets) for r in reversed(log) if r.buckets), None)
        batches = list(batches)
        folder = f"{self.path}/v{batches[-1][0]:08d}-{uuid.uuid4().hex[:12]}"
        kind = F.when(c(UNTIL).isNotNull(), "past").when(F.lit(False) if closed is None else is_true(closed), "true").otherwise("false")
        self._write_rows(df.withColumn(_CLOSED, kind), folder, cluster, _CLOSED)
        kinds = {r[0] for r in self.spark.read.schema(f"{_CLOSED} string").parquet(folder).distinct().collect()}
        archive = [*(archive or []), *([f"{folder}/{_CLOSED}=true"] if "true" in kinds else [])]
        past = f"{folder}/{_CLOSED}=past" if "past" in kinds else None
        data = f"{folder}/{_CLOSED}=false" if "false" in kinds else self._write_empty(df, folder)
        made = self.spark.read.schema(f"{SINCE} int, {ACTION} string").parquet(folder).where(c(ACTION).isNotNull())
        counted = {(r[0], r[1]): r[2] for r in made.groupBy(SINCE, ACTION).count().collect()}
        qpath = None
        if quarantine is not None:
            qpath = f"{self.path}/_quarantine/q{batches[-1][0]:08d}-{uuid.uuid4().hex[:12]}"
            quarantine.write.mode("errorifexists").parquet(qpath)
        rows = self.spark.read.parquet(data, *archive).count()
        last = max(version for version, _, _, changed in batches if changed)
        entries = []
        for version, batch_id, as_of, changed in reversed(batches):
            if not changed:
                entries.append(self._entry(version, None, batch_id, as_of, None, qpath, None))
                continue
            counts = {action: counted.get((version, action), 0) for action in ("insert", "update")}
            entries.append(self._entry(version, data, batch_id, as_of, rows, qpath, None, archive or None, counts, cluster, None if version == last else past))
            rows -= counts["insert"]
        self._append(entries)

    def keep_closed(self, df: DataFrame) -> list[str]:
        """Write the closed rows that a table starts with, as the beginning of its archive."""
        folder = f"{self.path}/v{0:08d}-{uuid.uuid4().hex[:12]}/{_CLOSED}=true"
        df.write.mode("errorifexists").parquet(folder)
        return [folder]

    def _log(self, *values) -> None:
        self._append([self._entry(*values)])

    @staticmethod
    def _entry(version, data, batch_id, as_of, rows, quarantine, note, archive=None, counts=None, cluster=None, past=None) -> tuple:
        now = _dt.datetime.now(_dt.timezone.utc)
        return (version, data, batch_id, as_of, rows, quarantine, note, now, archive, counts, *(cluster or (None, None)), past)

    def _append(self, entries: list[tuple]) -> None:
        log = self.spark.createDataFrame(entries, _LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/{_LOG}")

    def _write_rows(self, df: DataFrame, folder: str, cluster: Clustering | None, partition_by: str | None = None) -> None:
        """Write rows to a new folder, one file per bucket if they are clustered."""
        if cluster:
            # Spark leaves this out where a merge has kept the rows in their buckets.
            df = df.repartition(cluster.buckets, *[c(n) for n in cluster.columns])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if not cluster:
            writer.parquet(folder)
            return
        name = f"written_{uuid.uuid4().hex}"
        writer.bucketBy(cluster.buckets, *cluster.columns).option("path", folder).saveAsTable(name, format="parquet")
        self.spark.sql(f"DROP TABLE {name}")  # the catalog's entry alone; the files stay

    def _write_empty(self, df: DataFrame, folder: str) -> str:
        """A folder that holds the columns of ``df`` but no rows."""
        df.limit(0).write.mode("errorifexists").parquet(folder + _EMPTY)
        return folder + _EMPTY

    def _write_parts(self, df: DataFrame, folder: str, closed: Column, cluster: Clustering | None) -> tuple[str, list[str]]:
        """Write open and closed rows to folders of their own; returns the first and the whole archive."""
        last = self.latest()
        archive = list(last.archive or []) if last else []
        self._write_rows(df.withColumn(_CLOSED, is_true(closed)), folder, cluster, _CLOSED)
        written = self.spark.read.schema(f"{_CLOSED} boolean").parquet(folder).distinct().collect()
        kinds = {r[0] for r in written}
        if True in kinds:
            archive.append(f"{folder}/{_CLOSED}=true")
        if False in kinds:
            return f"{folder}/{_CLOSED}=false", archive
        return self._write_empty(df, folder), archive

    def adopt(self, data: str) -> None:
        """Begin the table with a Parquet folder or file that exists already, which is read but never changed."""
        log = self.commits()
        if log:
            raise TableLocationError(f"{self.path} holds a table already")
        self._check_location(log)
        self._log(1, data, None, None, self.spark.read.parquet(data).count(), None, "adopted")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest contents of a table: a snapshot table's newest version, or a
    plain Parquet dataset as stored."""
    table = SnapshotTable(spark, path)
    if table.exists():
        return table.read()
    return spark.read.parquet(path)


def write_table(spark: SparkSession, df: DataFrame, path: str, **meta) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` (replacing what
    readers see, never the files being read) and return it as read back."""
    table = SnapshotTable(spark, path)
    table.commit(df, **meta)
    return table.read()


def as_utc(value) -> _dt.datetime | None:
    """A timestamp from a collected Row as an aware UTC datetime.

    PySpark returns naive datetimes in the Python process's local zone;
    ``astimezone`` reads them as such, so the instant is kept.
    """
    return None if value is None else value.astimezone(_dt.timezone.utc)
