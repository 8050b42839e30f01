"""Checks that run before a merge, so a bad batch fails before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import c, is_true, is_valid_bound, parse_strict_timestamp

# ---------------------------------------------------------------- schemas

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}


def same_type(a: T.DataType, b: T.DataType) -> bool:
    """Equal types, ignoring nullability; struct fields are matched by name."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fa = {f.name: f.dataType for f in a.fields}
        fb = {f.name: f.dataType for f in b.fields}
        return fa.keys() == fb.keys() and all(same_type(fa[n], fb[n]) for n in fa)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return same_type(a.elementType, b.elementType)
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return same_type(a.keyType, b.keyType) and same_type(a.valueType, b.valueType)
    return a == b


def widens_to(src: T.DataType, dst: T.DataType) -> bool:
    """Whether every value of ``src`` converts to ``dst`` without loss."""
    if same_type(src, dst):
        return True
    s, d = type(src), type(dst)
    if s in _INTEGRAL_RANK and d in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[s] <= _INTEGRAL_RANK[d]
    if s in _INTEGRAL_RANK and d is T.DecimalType:
        return dst.precision - dst.scale >= _INTEGRAL_DIGITS[s]
    if s in _INTEGRAL_RANK and d is T.DoubleType:
        return _INTEGRAL_RANK[s] <= 3
    if s in _INTEGRAL_RANK and d is T.FloatType:
        return _INTEGRAL_RANK[s] <= 2
    if s is T.FloatType and d is T.DoubleType:
        return True
    if s is T.DecimalType and d is T.DecimalType:
        return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
    if s is T.DateType and d in (T.TimestampType, T.TimestampNTZType):
        return True
    if s is T.ArrayType and d is T.ArrayType:
        return widens_to(src.elementType, dst.elementType)
    if s is T.MapType and d is T.MapType:
        return widens_to(src.keyType, dst.keyType) and widens_to(src.valueType, dst.valueType)
    if s is T.StructType and d is T.StructType:
        fs = {f.name: f.dataType for f in src.fields}
        fd = {f.name: f.dataType for f in dst.fields}
        return fs.keys() == fd.keys() and all(widens_to(fs[n], fd[n]) for n in fs)
    return False


def schema_verdicts(source: T.StructType, target: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """One (name, source type, target type, verdict) per column name of either schema.

    Verdicts: 'same', 'widen' (lossless conversion to the table's type),
    'narrow' (any other differing type), 'extra' (batch only), 'missing' (table only).
    Types are Spark SQL type names. Order: the table's columns, then the extras.
    """
    src = {f.name: f.dataType for f in source.fields}
    dst = {f.name: f.dataType for f in target.fields}
    rows = []
    for name in list(dst) + [n for n in src if n not in dst]:
        a, b = src.get(name), dst.get(name)
        if a is None:
            verdict = "missing"
        elif b is None:
            verdict = "extra"
        elif same_type(a, b):
            verdict = "same"
        elif widens_to(a, b):
            verdict = "widen"
        else:
            verdict = "narrow"
        rows.append((name, a.simpleString() if a else None, b.simpleString() if b else None, verdict))
    return rows


def schema_report(spark: SparkSession, source: DataFrame, target: DataFrame) -> DataFrame:
    """The verdicts of :func:`schema_verdicts` as a DataFrame."""
    return spark.createDataFrame(
        schema_verdicts(source.schema, target.schema),
        "column_name string, source_type string, target_type string, verdict string",
    )


def problem_columns(source: T.StructType, target: T.StructType, may_lack: set[str]) -> set[str]:
    """The columns for which a batch does not fit a table: unknown to it, too wide for it, or missing."""
    verdicts = ((name, verdict) for name, _, _, verdict in schema_verdicts(source, target))
    return {name for name, v in verdicts if v in ("extra", "narrow") or v == "missing" and name not in may_lack}


class SchemaMismatch(ValueError):
    """The batch cannot be merged into the table as it is."""


def conform(
    source: DataFrame,
    target_schema: T.StructType,
    *,
    allow_extra: bool = False,
    optional: set[str] | frozenset[str] = frozenset(),
) -> DataFrame:
    """Order and widen the batch's columns to the table's.

    Raises :class:`SchemaMismatch` for a narrowing column, for an extra column
    unless ``allow_extra`` (extras are then dropped), and for a missing column
    unless it is in ``optional`` (control and audit columns the merge fills).
    """
    problems = []
    out = []
    for name, a, b, verdict in schema_verdicts(source.schema, target_schema):
        if verdict == "narrow":
            problems.append(f"{name}: {a} does not fit {b}")
        elif verdict == "extra" and not allow_extra:
            problems.append(f"{name}: not a column of the table")
        elif verdict == "missing" and name not in optional:
            problems.append(f"{name}: missing from the batch")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    src = set(source.columns)
    for field in target_schema.fields:
        if field.name in src:
            out.append(c(field.name).cast(field.dataType).alias(field.name))
    return source.select(*out)


# ---------------------------------------------------------------- keys


def key_violations(
    df: DataFrame,
    keys: list[str],
    *,
    group_by: list[str] | None = None,
    distinct_column: str | None = None,
) -> DataFrame:
    """Groups of (``group_by`` + ``keys``) with a NULL key part or more than one row.

    ``row_count`` counts rows, exact repeats included; ``distinct_changes``
    counts distinct values of ``distinct_column`` (rows, when none is named).
    NULL key parts form their own groups. The first aggregation runs per
    (group, distinct value) so a hot key is spread over many tasks; the second
    combines partial counts map-side before its shuffle.
    """
    group = list(group_by or []) + list(keys)
    inner = group + ([distinct_column] if distinct_column else [])
    per_value = df.groupBy(*[c(g) for g in inner]).agg(F.count(F.lit(1)).alias("__rows"))
    per_group = per_value.groupBy(*[c(g) for g in group]).agg(
        F.sum("__rows").cast("bigint").alias("row_count"),
        (F.count(F.lit(1)) if distinct_column else F.sum("__rows")).cast("bigint").alias("distinct_changes"),
    )
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | c(k).isNull()
    return per_group.where(null_key | (F.col("row_count") > 1))


class KeyViolation(ValueError):
    """The batch holds a NULL or repeated key."""


def require_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise :class:`KeyViolation` when the batch holds a NULL or repeated key."""
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        raise KeyViolation(f"batch has NULL or repeated keys, e.g. {[r.asDict() for r in bad]}")


# ---------------------------------------------------------------- validity bounds


def validity_problems(df: DataFrame, start: str, end: str) -> DataFrame:
    """Adds ``problem``: 'bad_<start>', else 'bad_<end>', else 'ends_before_start', else NULL.

    Bounds are text, checked by :func:`dimflow.functions.is_valid_bound`.
    """
    s_ok = is_valid_bound(c(start))
    e_ok = is_valid_bound(c(end))
    backwards = is_true(parse_strict_timestamp(c(end)) < parse_strict_timestamp(c(start)))
    problem = (
        F.when(~s_ok, F.lit(f"bad_{start}"))
        .when(~e_ok, F.lit(f"bad_{end}"))
        .when(backwards, F.lit("ends_before_start"))
    )
    return df.withColumn("problem", problem)


def validity_violations(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose text bounds do not parse or that end before they start."""
    return validity_problems(df, start, end).where(F.col("problem").isNotNull())


# ---------------------------------------------------------------- empty batches


def batch_sizes(manifest: DataFrame, feeds: dict[str, DataFrame], distinct_column: str = "change_id") -> DataFrame:
    """Per manifest batch: the distinct deliveries its target's feed holds, and
    whether to 'merge' it or 'skip' it (nothing to merge, write nothing).

    ``feeds`` maps a manifest ``target`` value to its change feed.
    """
    counted = None
    for target, feed in feeds.items():
        part = (
            feed.select(c("batch_id"), c(distinct_column)).distinct()
            .groupBy("batch_id").agg(F.count(F.lit(1)).alias("__rows"))
            .withColumn("__target", F.lit(target))
        )
        counted = part if counted is None else counted.unionByName(part)
    m = manifest.select("batch_id", "target")
    joined = m.join(
        counted,
        (m["batch_id"] == counted["batch_id"]) & (m["target"] == counted["__target"]),
        "left",
    ).select(m["batch_id"], m["target"], F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("row_count"))
    return joined.withColumn("action", F.when(F.col("row_count") == 0, "skip").otherwise("merge"))
