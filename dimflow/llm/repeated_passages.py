"""Remove passages that an earlier document has already.

A window of consecutive words is removed where its word sequence also starts in
a document with a smaller id. Only few windows repeat, so they are found in two
steps. First every block of documents sends a one-row count-min sketch of its
windows, written as the sorted list of its cells; merged over all blocks, a cell
counts at least as many blocks as any of its windows has. Then only windows
whose cell counts two blocks or more are grouped exactly. No window that repeats
can be lost, and what is compared exactly stays small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import Words

#: Bytes of text in a block of documents, and windows in a range of cells.
BLOCK_BYTES, RANGE_WINDOWS = 8 << 20, 2 << 20
#: Cells per window: about one window in so many meets another by chance.
CELLS = 32
LAST = np.iinfo(np.int64).max


def pack(numbers: np.ndarray) -> bytes:
    """Integers by byte position, so that the bytes that hardly vary compress well."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def pack_sorted(numbers: np.ndarray) -> bytes:
    return pack(np.diff(numbers, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def contains(sorted_: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values a sorted array holds."""
    if not len(sorted_):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)
    return sorted_[at] == values


class Windows:
    """The windows of a block of documents, by hash, with the document each starts in."""

    def __init__(self, texts: pa.ChunkedArray, ids: pa.ChunkedArray, width: int):
        self.words = Words(pa.concat_arrays(texts.cast(pa.large_string()).chunks))
        self.hash, self.row, self.at = self.words.windows(width)
        # A document without an id comes after all others.
        self.doc = ids.cast(pa.int64()).fill_null(LAST).to_numpy()

    def first(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each different hash and the smallest document id that has it."""
        ids = self.doc[rows]
        order = np.lexsort((ids, hashes))
        hashes, ids = hashes[order], ids[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        return hashes[new], ids[new]


def ranges(block: int, hashes: np.ndarray, bits: int, columns: list[np.ndarray]) -> list[tuple]:
    """A block's sorted hashes, cut at their leading bits: (range, block, packed hashes, packed columns)."""
    part = (hashes >> np.uint64(64 - bits)) if bits else np.zeros(len(hashes), np.uint64)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(hashes)]]) if len(hashes) else [0]
    return [(int(part[a]), block, pack_sorted(hashes[a:b]), *(pack(c[a:b]) for c in columns)) for a, b in zip(cuts[:-1], cuts[1:])]


def table(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = {"range": pa.int64(), "block": pa.int64()}
    return pa.table({n: pa.array([r[i] for r in rows], kinds.get(n, pa.binary())) for i, n in enumerate(names)})


def answers(of: pa.Table, chosen: list[np.ndarray], hashes: list[np.ndarray]) -> pa.Table:
    """For each block the hashes chosen for it, packed; blocks without any are left out."""
    rows = [(b, pack_sorted(h[c])) for b, h, c in zip(of.column("block").to_pylist(), hashes, chosen) if c.any()]
    return table(rows, ["block", "hashes"])


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 13) -> DataFrame:
    """The documents without words that a window of ``width`` words shares with an earlier document.

    Adds ``n_words`` and ``n_removed``. A text that loses nothing stays as it
    is; otherwise its removed words go, with the white space after them. Windows
    are judged on the texts as given. A null text has no words and stays null;
    rows with equal ids keep what they share; a null id comes last. Columns
    n_words and n_removed of the input are replaced, all others stay.
    """
    session = docs.sparkSession
    fields = [f for f in docs.schema.fields if f.name.lower() not in ("n_words", "n_removed")]
    size = docs.agg(F.sum(F.length(F.col(f"`{text}`").cast("binary")))).first()[0] or 0
    n_blocks = max(int(session.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BLOCK_BYTES))
    windows = max(1, size // 6)
    range_bits = max(0, math.ceil(math.log2(windows / RANGE_WINDOWS))) if windows > RANGE_WINDOWS else 0
    cell_bits = min(64, max(range_bits, math.ceil(math.log2(windows * CELLS))))
    below = np.uint64(64 - cell_bits)

    # All steps read the documents from this one shuffle.
    names = [f"c{i}" for i in range(len(fields))]
    text_at, key_at = (next(i for i, f in enumerate(fields) if f.name.lower() == c.lower()) + 1 for c in (text, key))
    block = F.pmod(F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")), F.lit(n_blocks)).alias("block")
    dealt = docs.select(block, *[F.col(f"`{f.name}`").alias(n) for f, n in zip(fields, names)]).repartition(n_blocks, "block")

    def windows_of(documents: pa.Table) -> Windows:
        return Windows(documents.column(text_at), documents.column(key_at), width)

    def sketch(documents: pa.Table) -> pa.Table:
        cells = np.unique(windows_of(documents).hash >> below << below)
        return table(ranges(documents.column("block")[0].as_py(), cells, range_bits, []), ["range", "block", "hashes"])

    def merge(sketches: pa.Table) -> pa.Table:
        cells = [unpack_sorted(x) for x in sketches.column("hashes").to_pylist()]
        every = np.sort(np.concatenate(cells))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        return answers(sketches, [contains(repeated, c) for c in cells], cells)

    def suspects(documents: pa.Table, repeated: pa.Table) -> pa.Table:
        names = ["range", "block", "hashes", "checks", "docs"]
        if not documents.num_rows or not repeated.num_rows:
            return table([], names)
        own = windows_of(documents)
        cells = np.sort(np.concatenate([unpack_sorted(x) for x in repeated.column("hashes").to_pylist()]))
        chosen = contains(cells, own.hash >> below << below)
        hashes, ids = own.first(own.hash[chosen], own.row[chosen])
        second = own.words.windows(width, seed=1)[0][chosen]  # with it, 128 bits tell windows apart
        order = np.argsort(own.hash[chosen], kind="stable")
        checks = second[order][np.searchsorted(own.hash[chosen][order], hashes)]
        return table(ranges(documents.column("block")[0].as_py(), hashes, range_bits, [checks, ids]), names)

    def group(found: pa.Table) -> pa.Table:
        hashes, checks, ids = ([f(x) for x in found.column(c).to_pylist()] for c, f in (("hashes", unpack_sorted), ("checks", unpack), ("docs", unpack)))
        h, c, d = (np.concatenate(x) for x in (hashes, checks, ids))
        order = np.lexsort((d, c, h))
        new = np.ones(len(h), bool)
        new[1:] = (h[order][1:] != h[order][:-1]) | (c[order][1:] != c[order][:-1])
        smallest = np.empty(len(h), np.uint64)
        smallest[order] = d[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        earlier = np.split(smallest < d, np.cumsum([len(x) for x in hashes])[:-1])
        return answers(found, earlier, hashes)

    out = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(documents: pa.Table, elsewhere: pa.Table) -> pa.Table:
        own = windows_of(documents)
        cells = [unpack_sorted(x) for x in elsewhere.column("hashes").to_pylist()]
        repeated = contains(np.sort(np.concatenate(cells)), own.hash) if cells else np.zeros(len(own.hash), bool)
        hashes, ids = own.first(own.hash, own.row)
        if len(hashes):  # documents of the same block
            repeated |= ids[np.searchsorted(hashes, own.hash)] < own.doc[own.row]
        n = len(own.words.start)
        change = np.bincount(own.at[repeated], minlength=n + 1)[: n + 1] - np.bincount(own.at[repeated] + width, minlength=n + 1)[: n + 1]
        gone = np.cumsum(change)[:n] > 0
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), own.words.row_at[:-1]) * (own.words.count > 0) if n else own.words.count * 0
        columns = documents.columns[1:]
        texts = columns[text_at - 1].to_pylist()
        for i in np.flatnonzero(removed):
            texts[i] = without(texts[i].encode(), own.words, int(i), gone)
        columns[text_at - 1] = pa.array(texts, columns[text_at - 1].type)
        return pa.table([*columns, pa.array(own.words.count), pa.array(removed)], out.names)

    by_block = dealt.groupBy("block")
    pieces = by_block.applyInArrow(sketch, "range bigint, block bigint, hashes binary")
    repeated = pieces.groupBy("range").applyInArrow(merge, "block bigint, hashes binary")
    found = by_block.cogroup(repeated.groupBy("block")).applyInArrow(suspects, "range bigint, block bigint, hashes binary, checks binary, docs binary")
    earlier = found.groupBy("range").applyInArrow(group, "block bigint, hashes binary")
    return by_block.cogroup(earlier.groupBy("block")).applyInArrow(cut, out)


def without(data: bytes, words: Words, row: int, gone: np.ndarray) -> str:
    """A row's text without its removed words and the white space after each run of them."""
    a, b = words.row_at[row], words.row_at[row + 1]
    base = int(words.start[a]) - next(i for i, c in enumerate(data) if c not in b" \t\n\x0b\x0c\r")
    kept, at = [], 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
    for first, last in zip(turns[::2].tolist(), turns[1::2].tolist()):
        kept.append(data[at : int(words.start[a + first]) - base])
        at = int(words.start[a + last]) - base if a + last < b else len(data)
    return (b"".join(kept) + data[at:]).decode()
