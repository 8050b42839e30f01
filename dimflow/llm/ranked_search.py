"""Exact ranked search of whole documents for a set of queries.

A document is a vector of impacts, one per term, and its score for a query is an
inner product. Each partition orders its vectors by length and takes them in
buckets. A bucket whose longest vector, times the length of a query, stays below
the query's worst score kept so far is skipped (Cauchy-Schwarz). In the other
buckets the terms that can add most are summed first, and only documents whose sum
can still reach that score, by the bucket's largest impact of every further term
and by what is left of both lengths, are scored to the end, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from .columns import Scratch, stored
from .words import blocks

#: Separators become spaces and A-Z lower case; bytes outside ASCII stay.
FOLD = bytes(c if c > 127 or chr(c).isalnum() and not 65 <= c <= 90 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
#: Bytes of query text that are searched for at once, and impacts in a bucket.
QUERY_BYTES, BUCKET = 8 << 20, 4 << 20
#: How many of the longest vectors set the score that others must reach.
HEAD = 2048
#: Terms of a query that are summed before documents are ruled out.
FIRST = 8


def terms(text: str | None) -> list[bytes]:
    """Runs of letters and digits, and of anything outside ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(FOLD).split()


class Queries:
    """A block of queries over one numbering of their terms."""

    def __init__(self, rows: list[Row], key: str, text: str):
        counts = [Counter(terms(r[text])) for r in rows]
        self.keys = [r[key] for r in rows]
        self.number = {t: i for i, t in enumerate(dict.fromkeys(t for c in counts for t in c))}
        self.terms = [np.array([self.number[t] for t in c], np.int64) for c in counts]
        self.times = [np.array(list(c.values()), np.int64) for c in counts]


def term_counts(docs: DataFrame, key: str, text: str, number: dict[bytes, int]) -> DataFrame:
    """Per document: its terms with repeats (``n``), and which of the numbered terms it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                size, found, times = [], [], []
                for value in rows.column(1).to_pylist():
                    words = terms(value)
                    ids, many = np.unique(np.array([i for i in map(number.get, words) if i is not None], np.int32), return_counts=True)
                    size.append(len(words))
                    found.append(ids)
                    times.append(many)
                lists = (pa.array(x, pa.list_(t)) for x, t in ((found, pa.int32()), (times, pa.int64())))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(size, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    source = docs.select(F.col(f"`{key}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, times array<bigint>")


def impacts(counted: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """Per document what one occurrence of each of its terms in a query adds to the score, and the length of that vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, found, times = batch.column(1).to_numpy(), batch.column(2), batch.column(3)
            at = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())])
            often = times.flatten().to_numpy()
            m = np.repeat(75 + 25 * size * n_docs // n_terms, np.diff(at))
            value = weights[found.flatten().to_numpy()] * (1_000_000_000 * often // (1000 * often + 12 * m))
            squares = np.concatenate([[0.0], np.cumsum(value.astype(float) ** 2)])
            length = np.sqrt(np.maximum(np.diff(squares[at]), 0))
            values = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(value))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), found, values], ["doc_id", "length", "terms", "impacts"])

    return counted.where("size(terms) > 0").mapInArrow(run, "doc_id bigint, length double, terms array<int>, impacts array<bigint>")


class Best:
    """The best documents per query so far: scores, and ids to settle ties."""

    def __init__(self, n: int, k: int, least: list[int]):
        self.k, self.least = k, list(least)
        self.scores, self.ids = [np.zeros(0, np.int64)] * n, [np.zeros(0, np.int64)] * n

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]
        if len(order) == self.k:
            self.least[query] = max(self.least[query], int(scores[order[-1]]))


def search_bucket(queries: Queries, ids: np.ndarray, length: np.ndarray, matrix: np.ndarray, best: Best) -> None:
    """Add a bucket's documents to the best; ``matrix`` has a row per term and a column per document."""
    largest = matrix.max(1)
    for q, (own, times) in enumerate(zip(queries.terms, queries.times)):
        least = best.least[q]
        if math.sqrt(float((times**2).sum())) * length.max() * (1 + 1e-9) < least:
            continue
        order = np.argsort(-times * largest[own], kind="stable")
        own, times = own[order], times[order]
        score = times[:FIRST] @ matrix[own[:FIRST]]
        further = int((times[FIRST:] * largest[own[FIRST:]]).sum())
        near = np.flatnonzero(score + further >= least)
        if len(own) > FIRST and len(near):
            first = matrix[own[:FIRST]][:, near].astype(float)
            left = np.sqrt(np.maximum(length[near] ** 2 * (1 + 1e-9) - (first**2).sum(0), 0))
            near = near[score[near] + math.sqrt(float((times[FIRST:] ** 2).sum())) * left * (1 + 1e-9) + 1 >= least]
            score = times @ matrix[np.ix_(own, near)]
        else:
            score = score[near]
        good = score >= max(least, 1)
        best.add(q, score[good], ids[near][good])


def search_partition(queries: Queries, k: int, least: list[int]):
    """A function that finds the best documents per query in a partition sorted by falling length."""
    n_terms = max(1, len(queries.number))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, width = Best(len(queries.keys), k, least), max(1, BUCKET // n_terms)
        for batch in batches:
            for start in range(0, batch.num_rows, width):
                rows = batch.slice(start, width)
                matrix = np.zeros((n_terms, rows.num_rows), np.int64)
                document = np.repeat(np.arange(rows.num_rows), rows.column(2).value_lengths().to_numpy())
                matrix[rows.column(2).flatten().to_numpy(), document] = rows.column(3).flatten().to_numpy()
                ids = rows.column(0).fill_null(np.iinfo(np.int64).max).to_numpy()
                search_bucket(queries, ids, rows.column(1).to_numpy(), matrix, best)
        query = np.repeat(np.arange(len(queries.keys)), [len(s) for s in best.scores])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (best.ids, best.scores))
        null = pa.array(ids, mask=ids == np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays([pa.array(query), null, pa.array(scores)], ["query", "doc_id", "score"])

    return run


def search_block(docs: DataFrame, queries: Queries, k: int, key: str, text: str, scratch: Scratch) -> DataFrame:
    """The best ``k`` documents for a block of queries: the query's number, ``rank``, ``doc_id`` and ``score``."""
    counted = scratch.keep(term_counts(docs, key, text, queries.number))
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the queries, whatever the documents.
    df = np.zeros(max(1, len(queries.number)), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    vectors = scratch.keep(impacts(counted, weights, n_docs, max(1, n_terms)))
    kinds, longest = "query bigint, doc_id bigint, score bigint", F.col("length").desc()
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    place = F.row_number().over(best)
    # What the longest vectors of all reach, every partition must reach.
    cut = vectors.select("length").orderBy(longest).limit(HEAD).agg(F.min("length")).first()[0] or 0.0
    head = vectors.where(F.col("length") >= cut).mapInArrow(search_partition(queries, k, [0] * len(queries.keys)), kinds)
    least = [0] * len(queries.keys)
    for query, score in head.withColumn("rank", place).where(F.col("rank") == k).select("query", "score").collect():
        least[query] = score
    found = vectors.sortWithinPartitions(longest).mapInArrow(search_partition(queries, k, least), kinds)
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    The score sums, over the item's terms with repeats, the term's weight times an
    occurrence count that saturates and counts less in a long document, all in
    integers. Equal scores go by ``doc_id``, null last; scores of 0 are left out.
    Texts that are null or have no term take no part. Repeated documents and items
    each count and are ranked on their own. Items are searched for in blocks of
    some megabytes of text, each with one pass over the documents.
    """
    spark = docs.sparkSession
    items = items.select(F.col(f"`{item_key}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    n_blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / QUERY_BYTES)
    block, result = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)), None
    for number in range(n_blocks):
        queries = Queries(items.where(block == number).collect(), "item_id", "text")
        names = spark.createDataFrame(list(enumerate(queries.keys)), f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        with Scratch(spark) as scratch:
            found = search_block(docs, queries, k, key, text, scratch).join(F.broadcast(names), "query")
            part = stored(found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
        result = part if result is None else result.unionByName(part)
    return result
