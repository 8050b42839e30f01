"""Exact largest inner products by length, rotation and bounds.

Vectors are dealt into blocks from the longest to the shortest. A product is at
most the product of the two lengths, so whole blocks fall away once a query
knows some good scores. Within a block the vectors are rotated onto the axes
that hold most of their length (from an SVD of all vectors); the product over
the first axes plus the lengths of the two remainders (Cauchy-Schwarz) bounds
the rest, and only vectors whose bound reaches the query's score so far are
multiplied out, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import stored

BLOCK = 2048
PACKED = "low double, high double, n int, ids binary, vectors binary"


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor holds a null or a number that is not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite)


def scaled(vector: str, factor: int) -> F.Column:
    """Each component x as floor(factor * x), as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double"))


def packed(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of at most BLOCK vectors (columns id, vector), from long to short."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal lengths, as of many equal vectors, are dealt on by id.
    dealt = vectors.select("id", "vector", length.alias("length")).repartitionByRange(n, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                matrix = np.zeros((rows.num_rows, width))
                sizes = rows.column(1).value_lengths().to_numpy()
                matrix[np.arange(width) < sizes[:, None]] = rows.column(1).flatten().to_numpy()
                lengths = rows.column(2).to_numpy()
                row = [lengths.min(), lengths.max(), rows.num_rows, rows.column(0).to_numpy().tobytes(), matrix.tobytes()]
                yield pa.RecordBatch.from_pylist([dict(zip(("low", "high", "n", "ids", "vectors"), row))], SCHEMA)

    return dealt.mapInArrow(pack, PACKED)


SCHEMA = pa.schema([("low", pa.float64()), ("high", pa.float64()), ("n", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(ids, np.int64)
    return keys, np.frombuffer(vectors).reshape(len(keys), -1)


def rotation(blocks: DataFrame, width: int) -> np.ndarray:
    """The axes of all vectors, those that hold most of their length first.

    They come from the sum of all outer products, which has width x width cells
    whatever the number of vectors.
    """

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for data in batch.column(0).to_pylist():
                block = np.frombuffer(data).reshape(-1, width)
                total += block.T @ block
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = blocks.select("vectors").mapInArrow(outer, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for cell, value in cells.collect():
        total[cell] = value
    return np.linalg.svd(total.reshape(width, width))[0]


def multiply(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: by floating point as long as no sum can pass 2^53."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def best_of_block(queries: tuple, known: np.ndarray, vectors: tuple, axes: np.ndarray, k: int) -> tuple[list, list, list]:
    """Query ids, vector ids and scores that may be among the k best, given scores that k vectors reach."""
    (query_ids, q), (vector_ids, v) = queries, vectors
    first = max(1, q.shape[1] // 4)
    rotated_q, rotated_v = q @ axes, v @ axes
    rest = [np.linalg.norm(x[:, first:], axis=1) for x in (rotated_q, rotated_v)]
    lengths = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
    found: tuple[list, list, list] = ([], [], [])
    known = known.copy()
    best = [np.zeros((0, 2), np.int64)] * len(q)
    for at in range(0, len(v), 256):  # from long to short, so that later vectors meet higher scores
        part = slice(at, at + 256)
        slack = 1 + 1e-9 * np.outer(lengths[0], lengths[1][part])  # what rounding can add up to
        bound = rotated_q[:, :first] @ rotated_v[part, :first].T + np.outer(rest[0], rest[1][part]) + slack
        left = bound >= known[:, None]
        rows, columns = np.flatnonzero(left.any(1)), np.flatnonzero(left.any(0))
        if not len(rows):
            continue
        scores = multiply(q[rows], v[part][columns])
        ids = vector_ids[part][columns]
        for row, line in zip(rows.tolist(), scores):
            good = np.flatnonzero((line >= known[row]) & (ids != query_ids[row]))
            if len(good):
                both = np.concatenate([best[row], np.stack([line[good], ids[good]], 1)])
                best[row] = both[np.lexsort((both[:, 1], -both[:, 0]))[:k]]
                if len(best[row]) == k:
                    known[row] = max(known[row], best[row][-1, 0])
    for row, pairs in enumerate(best):
        found[0].extend([int(query_ids[row])] * len(pairs))
        found[1].extend(pairs[:, 1].tolist())
        found[2].extend(pairs[:, 0].tolist())
    return found


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product.

    Both tables have ``id`` (bigint) and ``vector`` (array<double> of whole
    numbers); shorter vectors count as padded with zeros. A vector with the
    query's own id is no candidate. Ties go to the smaller id. Repeated query
    rows count once, repeated vectors each. Rows with a null id take no part.
    Returns query_id, rank (from 1), id and score; fewer rows where there are
    fewer candidates, none for empty tables.
    """
    vectors, queries = vectors.where("id is not null"), queries.where("id is not null").distinct()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = stored(packed(vectors, width))
    axes = rotation(blocks, width)
    # The longest block gives every query a first score to beat. It is found by its lengths, so that no other block leaves its task.
    reach = blocks.agg(F.max(F.struct("high", "low")).alias("reach")).first()["reach"]
    longest = blocks.where((F.col("high") == reach["high"]) & (F.col("low") == reach["low"])).limit(1).collect() if reach else []
    head = unpack(longest[0]["ids"], longest[0]["vectors"]) if longest else (np.zeros(0, np.int64), np.zeros((0, width)))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, q = unpack(row["ids"], row["vectors"])
                scores = np.where(ids[:, None] == head[0], -np.inf, multiply(q, head[1]).astype(float))
                known = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(q), -np.inf)
                row |= {"known": known.tobytes(), "least": float(known.min())}
                yield pa.RecordBatch.from_pylist([row], SCHEMA.append(pa.field("known", pa.binary())).append(pa.field("least", pa.float64())))

    asked = packed(queries, width).mapInArrow(start, PACKED + ", known binary, least double")
    # Every block of queries visits every lane of blocks whose lengths can still reach its scores.
    lanes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = asked.select(F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.col("high").alias("q_high"), "least", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), "known")
    right = blocks.withColumn("lane", F.pmod(F.hash("ids"), F.lit(lanes)))
    reachable = F.col("q_high") * F.col("high") * (1 + 1e-9) + 1 >= F.col("least")
    # Few queries look small enough to broadcast or to join in one task, but every lane has a copy of them and much to multiply.
    left, right = left.repartition(lanes, "lane"), right.repartition(lanes, "lane")
    met = left.hint("merge").join(right, "lane").where(reachable).select("q_ids", "q_vectors", "known", "ids", "vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q_ids, q, known, ids, v = (c[i].as_py() for c in batch.columns)
                found = best_of_block(unpack(q_ids, q), np.frombuffer(known), unpack(ids, v), axes, k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "id", "score"])

    found = met.mapInArrow(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
