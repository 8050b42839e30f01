"""Near-duplicate documents by an LSH forest over MinHash signatures.

A signature has one byte for each of many hash functions; the share of equal
bytes estimates the similarity of two word-shingle sets. The forest sorts all
signatures several times, each time starting from another byte. Documents that
share a long prefix stand together, so each is compared with its neighbours in
every order as long as they share a prefix at all: where documents are few the
comparison reaches all of them, and where they crowd it reaches those that share
the longest prefixes. Pairs that may be similar enough are then checked on their
full sets.

A first search only tries each document's best partners, which joins most copies.
Later searches know these groups and ask for pairs between them alone, so a large
group of copies costs no more per document than a small one. Documents that stand
in a crowd get new signatures, from other hash functions, until a whole search
links nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import Scratch, stored
from .components import components
from .words import Words, blocks, mix, text_buffer

HASHES = 128
ORDERS = 16
#: Neighbours compared on each side in every order, and equal leading bytes that make neighbours.
REACH, PREFIX = 16, 2
#: A row stands in a crowd if its last neighbour shares so many leading bytes, and a document if it does so in more than CROWDED orders.
DEEP, CROWDED = 4, 4
#: An estimate may fall short of the similarity by so much (3.5 standard deviations).
MARGIN = 0.12


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes, rows one after the other, and where each row starts."""
    value, row, _ = Words(texts, lower=True).windows(width, whole_short=True)
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    value, row = value[new], row[new]
    return value, np.searchsorted(row, np.arange(len(texts) + 1))


def signed(value: np.ndarray, at: np.ndarray, turn: int) -> pa.Array:
    """The signature of each set; each turn has its own hash functions."""
    keys = mix(np.arange(2 * HASHES, dtype=np.uint64) + np.uint64((turn + 1) << 32))
    size = np.diff(at)
    filled, least = at[:-1][size > 0], np.zeros((len(size), HASHES), np.uint8)
    for k in range(HASHES if len(value) else 0):
        smallest = np.minimum.reduceat((value ^ keys[2 * k]) * (keys[2 * k + 1] | np.uint64(1)), filled)
        least[size > 0, k] = mix(smallest) & np.uint64(255)
    return pa.array([x.tobytes() for x in least], pa.binary())


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document (doc_id, text): set size, two hashes of the whole set, and the signature."""
    keys = mix(np.arange(2, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                value, at = shingle_sets(rows.column(1), width)
                size = np.diff(at)
                sums = [np.zeros(len(size), np.uint64) for _ in keys]
                for sum_, key in zip(sums, keys if len(value) else ()):
                    sum_[size > 0] = np.add.reduceat(mix(value + key), at[:-1][size > 0])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(size), *(pa.array(x.view(np.int64)) for x in sums), signed(value, at, 0)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                )

    return docs.mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary")


def signed_again(sets: DataFrame, turn: int) -> DataFrame:
    """New signatures of stored shingle sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "shingles"):
                data, at = text_buffer(rows.column(1))
                yield pa.RecordBatch.from_arrays([signed(data.copy().view(np.uint64), at // 8, turn), rows.column(0)], ["signature", "doc_id"])

    return sets.select("doc_id", "shingles").mapInArrow(sign, "signature binary, doc_id bigint")


def best_partners(pairs: np.ndarray, likely: float) -> np.ndarray:
    """Of pairs (a, b, equal) those with each document's closest partner, and with its smallest one of at least ``likely`` equal bytes."""
    ends = np.concatenate([pairs, pairs[:, [1, 0, 2]]])
    closest = ends[np.lexsort((ends[:, 1], -ends[:, 2], ends[:, 0]))]
    smallest = ends[ends[:, 2] >= likely]
    smallest = smallest[np.lexsort((smallest[:, 1], smallest[:, 0]))]
    picked = np.concatenate([x[np.unique(x[:, 0], return_index=True)[1]] for x in (closest, smallest)])
    return np.stack([picked[:, :2].min(1), picked[:, :2].max(1), picked[:, 2]], 1)


def neighbours(batches: Iterator[pa.RecordBatch], least: float, likely: float | None = None) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of near rows in a sorted partition of (turn, signature, doc_id, label), with their equal bytes.

    Rows with the same label make no pair. With ``likely``, only the best partners come out.
    A row (a, a, turn) says that the document stands in a crowd in that order.
    The first and the last REACH rows come out as well, with no pair, to
    be compared across the borders of partitions.
    """

    def edge(rows: pa.RecordBatch) -> pa.RecordBatch:
        none = pa.nulls(rows.num_rows, pa.int64())
        return pa.RecordBatch.from_arrays([none, none, none, *rows.columns], FOREST)

    before = None
    for batch in batches:
        if before is None:
            yield edge(batch.slice(0, REACH))
            rows, old = batch, 0
        else:
            rows = pa.concat_batches([before, batch])
            old = before.num_rows
        turn, ids, label = (rows.column(i).to_numpy() for i in (0, 2, 3))
        signed = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.uint8).reshape(-1, HASHES)
        found, crowd = [np.zeros((0, 3), np.int64)], []
        for step in range(1, min(REACH, len(ids) - 1) + 1):
            a, b = slice(max(0, old - step), len(ids) - step), slice(max(0, old - step) + step, len(ids))
            near = np.flatnonzero((signed[a, :PREFIX] == signed[b, :PREFIX]).all(1) & (turn[a] == turn[b]))
            equal = (signed[a][near] == signed[b][near]).sum(1)
            good = (equal >= least * HASHES) & (label[a][near] != label[b][near])
            one, other = ids[a][near][good], ids[b][near][good]
            found.append(np.stack([np.minimum(one, other), np.maximum(one, other), equal[good]], 1))
            if step == REACH:
                deep = near[(signed[a][near, :DEEP] == signed[b][near, :DEEP]).all(1)]
                crowd = [np.stack([ids[side][deep], ids[side][deep], turn[side][deep]], 1) for side in (a, b)]
        pairs = np.concatenate(found)
        if likely is not None:
            pairs = best_partners(pairs, likely * HASHES)
        pairs = np.unique(np.concatenate([pairs, *crowd]), axis=0)
        none = [pa.nulls(len(pairs), f) for f in (pa.int32(), pa.binary(), pa.int64(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*(pa.array(pairs[:, i]) for i in range(3)), *none], FOREST)
        before = rows.slice(max(0, rows.num_rows - REACH))
    if before is not None:
        yield edge(before)


FOREST = ["a", "b", "equal", "turn", "signature", "doc_id", "label"]


def candidates(signed: DataFrame, least: float, likely: float | None = None) -> DataFrame:
    """Pairs (a < b) of documents (doc_id, signature, label) with an estimated similarity of at least ``least``, found in any order.

    The labels of a pair differ. With ``likely``, each order gives only each document's
    closest partner and its smallest one that is so similar. Rows with a = b name the
    documents in a crowd, one for each order.
    """
    step = HASHES // ORDERS
    turned = [F.concat(F.expr(f"substring(signature, {k * step + 1})"), F.expr(f"substring(signature, 1, {k * step})")) for k in range(ORDERS)]
    rows = signed.select(F.posexplode(F.array(*turned)).alias("turn", "signature"), "doc_id", "label")
    n = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = "a bigint, b bigint, equal bigint, turn int, signature binary, doc_id bigint, label bigint"

    def near(sorted_rows: DataFrame) -> DataFrame:
        return sorted_rows.mapInArrow(lambda batches: neighbours(batches, least, likely), kinds)

    # Ranges of the whole signature: a crowded region is dealt over many partitions.
    place = "turn", "signature", "doc_id"
    found = stored(near(rows.repartitionByRange(n, *place).sortWithinPartitions(*place)))
    # The borders have a fixed number of rows per partition.
    borders = near(found.where("a is null").select(*place, "label").coalesce(1).sortWithinPartitions(*place))
    return found.union(borders).where("a is not null").select("a", "b", "equal").distinct()


def full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the documents with some ids."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                value, at = shingle_sets(rows.column(1), width)
                shingles = [value[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(shingles, pa.binary())], ["doc_id", "shingles"])

    # The ids grow with the documents, so this join is a shuffle at every size.
    chosen = docs.join(ids.distinct().hint("merge"), "doc_id", "left_semi").select("doc_id", "text")
    return chosen.mapInArrow(sets, "doc_id bigint, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            both = np.concatenate([np.frombuffer(z.as_py(), np.uint64) for z in (x, y)])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(both) - common))
        return pa.array(out)

    first = pairs.select("a", "b").join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    second = first.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    return second.where(similar("x", "y")).select("a", "b").distinct()


def apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs that the links do not connect yet."""
    known = components(links)
    for end in ("a", "b"):
        label = known.select(F.col("doc_id").alias(end), F.col("component_id").alias(f"of_{end}"))
        pairs = pairs.join(label, end, "left").withColumn(f"of_{end}", F.coalesce(f"of_{end}", end))
    return pairs.where("of_a <> of_b").select("a", "b", "equal")


def labelled(signed: DataFrame, links: DataFrame) -> DataFrame:
    """The signatures with the component that the links give each document."""
    known = components(links).withColumnRenamed("component_id", "label")
    return signed.join(known, "doc_id", "left").select("doc_id", "signature", F.coalesce("label", "doc_id").alias("label"))


def linked(sets: DataFrame, pairs: DataFrame, links: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The links with further pairs that are similar enough, as many as connect all that are.

    Each document is tried with its next few partners, 32 at first and ever more.
    Then pairs within a component are dropped, until no pair is left.
    """
    few = 32
    while not pairs.isEmpty():
        place = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("equal"), "a"))
        placed = scratch.keep(pairs.withColumn("place", place))
        links = scratch.keep(links.unionByName(confirmed(placed.where(F.col("place") <= few), sets, percent)))
        rest = placed.where(F.col("place") > few)
        if rest.isEmpty():
            return links
        pairs = scratch.keep(apart(rest, links))
        few *= 32
    return links


def all_linked(docs: DataFrame, signatures: DataFrame, width: int, percent: int, scratch: Scratch) -> DataFrame:
    """Components of all documents that are similar enough, crowds searched until a search links nothing more."""
    likely = percent / 100
    least = likely - MARGIN
    best = scratch.keep(candidates(signatures.withColumn("label", F.col("doc_id")), least, likely))
    ends = best.where("a < b").select(F.explode(F.array(F.struct("a", "b", "equal"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "equal"))).alias("x")).select("x.*")
    picks = ends.groupBy("a").agg(F.max_by("b", F.struct("equal", -F.col("b"))).alias("closest"), F.min(F.when(F.col("equal") >= likely * HASHES, F.col("b"))).alias("smallest"))
    tried = picks.select("a", F.explode(F.array("closest", "smallest")).alias("b")).where("b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    ids = scratch.keep(picks.select(F.col("a").alias("doc_id")).union(crowded(best)).distinct())
    # The texts are shuffled once; all later steps read these sets.
    sets = scratch.keep(full_sets(docs, ids, width))
    links = scratch.keep(confirmed(tried, sets, percent))

    near = signatures.join(ids, "doc_id", "left_semi")
    found = scratch.keep(candidates(labelled(near, links), least))
    links = linked(sets, found.where("a < b"), links, percent, scratch)
    crowd = scratch.keep(sets.join(crowded(found), "doc_id", "left_semi"))
    turn, before = 0, -1
    while not crowd.isEmpty() and before < (now := links.count()):
        turn, before = turn + 1, now
        new = scratch.keep(candidates(labelled(signed_again(crowd, turn), links), least).where("a < b"))
        links = linked(crowd, new, links, percent, scratch)
    return components(links)


def crowded(found: DataFrame) -> DataFrame:
    """The documents that stand in a crowd in many orders."""
    return found.where("a = b").groupBy(F.col("a").alias("doc_id")).count().where(F.col("count") > CROWDED).select("doc_id")


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 85) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``width``-word shingles (A-Z
    lower-cased; a shorter text is one shingle) share at least ``percent`` of
    their union. ``component_id`` is the smallest id that links reach, and that
    document is kept. Texts that are null or have no words are linked with
    none. Repeated rows each come back and count as one document; a row without
    an id is kept with a null component. Other columns are not read.
    """
    docs = docs.select(F.col(f"`{key}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        signed = scratch.keep(signatures(docs, width))
        usable = signed.where("doc_id is not null and n_shingles > 0")
        # Equal sets count as one document from here on, under their smallest id.
        same = ["set_a", "set_b", "n_shingles"]
        groups = scratch.keep(usable.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.first("signature").alias("signature")))
        joined = all_linked(docs, groups.select("doc_id", "signature"), width, percent, scratch)
        named = groups.join(joined, "doc_id", "left").select(*same, "last", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
        # Only sets with several documents or links need a look-up.
        shared = named.where("last > doc_id or component_id < doc_id").select(*same, "component_id")
        own = F.coalesce("component_id", "doc_id")
        return stored(signed.join(shared, same, "left").select("doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept")))
