"""Concatenate documents as token ids and cut them into sequences of one length.

The first pass tokenizes each document once and stores its ids with its offset
within its partition. The second adds the partitions before it, which gives each
document one offset in a single stream of tokens, and cuts at every multiple of
the sequence length. Only the last sequence can be short.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .byte_tokens import read_vocabulary
from .columns import Recent, forget, kept, stored
from .words import blocks

#: A character put between words of symbols that are encoded together. Words that have it are encoded alone.
MARK = b"~"
BETWEEN = b" ~ "
#: How byte-level vocabularies spell bytes that are no visible Latin-1 character: from U+0100 on, in their order.
HIDDEN = [b for b in range(256) if b < 0x21 or 0x7E < b < 0xA1 or b == 0xAD]
SPELLED = {b: 0x100 + i for i, b in enumerate(HIDDEN)}
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds:
    """Token ids, as little-endian 32-bit integers, by a tokenizer that never joins across white space."""

    def __init__(self, tokenizer: bytes):
        self.tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer)
        self.known = Recent(self.ids)
        if self.tokenizer.encode("A b, c", add_special_tokens=False).ids != self.tokenizer.encode("a", add_special_tokens=False).ids + self.tokenizer.encode("b , c", add_special_tokens=False).ids:
            raise ValueError("the tokenizer encodes a word differently within a text")
        mark = self.all_ids(MARK)
        #: The id of a mark that stands alone, if it is a single one.
        self.mark = int(mark[0]) if len(mark) == 1 else None
        #: Whether the model can be asked for a word of small letters without what surrounds it.
        self.direct = all(self.letters(w) == self.all_ids(w).tobytes() for w in map(str.encode, ("a", "straße", "rétentions", "ıœº")))

    def ids(self, text: bytes) -> bytes:
        """Ids of one word; a letter before a full stop or comma ends a piece, and letters count in lower case."""
        if text[-1:] in (b".", b",") and text[-2:-1].isalnum():
            return self.known[text[:-1]] + self.known[text[-1:]]
        if text.isalpha() and not text.islower():
            return self.known[text.lower()]
        return self.all_ids(text).tobytes()

    def learn(self, words: list[bytes], together: int = 200) -> None:
        """Encode new words: those of small Latin letters by the model itself, others many at a time.

        Capitals and full stops are left to :meth:`ids`.
        """
        bare = {w[:-1] if w[-1:] in (b".", b",") and w[-2:-1].isalnum() else w for w in words}
        bare = self.known.unknown({w.lower() if w.isalpha() else w for w in bare if len(w) <= 64})
        # Letters before U+0250 have no further normal form.
        small = {w for w in bare if self.direct and (w.isalpha() or (t := w.decode()).isalpha() and t.islower() and max(t) < "\u0250")}
        self.known.learn({w: self.letters(w) for w in small})
        other = [w for w in bare if w not in small and MARK not in w]
        for at in range(0, len(other) if self.mark is not None else 0, together):
            part = other[at : at + together]
            ids = self.all_ids(BETWEEN.join([*part, b""]))
            ends = (4 * np.flatnonzero(ids == self.mark)).tolist()
            if len(ends) == len(part):
                data = ids.tobytes()
                self.known.learn({w: data[a:b] for w, a, b in zip(part, [0, *(e + 4 for e in ends)], ends)})

    def letters(self, word: bytes) -> bytes:
        """Ids of one word of small letters, whose bytes the vocabulary spells as characters of their own."""
        text = word.decode("latin-1")
        return array("I", [t.id for t in self.tokenizer.model.tokenize(text if word.isascii() else text.translate(SPELLED))]).tobytes()

    def all_ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.encode().split() for text in texts]  # bytes split at ASCII white space only
        self.learn(self.known.unknown(set().union(*split)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def tokenize(docs: DataFrame, tokenizer: str, end: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's ids, closed by the id ``end``, with its partition and its offset there."""
    data, close = read_vocabulary(tokenizer), np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, offset = kept(WordIds, data), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in blocks(batch, "text"):
                ids = [x + close for x in words.encode(rows.column(1).fill_null("").to_pylist())]
                ends = offset + np.cumsum([len(x) // 4 for x in ids])
                starts = np.concatenate([[offset], ends[:-1]])
                offset = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "offset", "ids"],
                )

    source = docs.select(F.col(f"`{key}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id bigint, part int, offset bigint, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 1, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens, every one but the last full.

    One row per piece: the document, the piece's first token there (``start``),
    its ``length``, its ``ids`` as little-endian 32-bit integers, the document's
    tokens, and the sequence with the piece's ``offset`` in it. A null or empty
    text gives its end id alone. Repeated rows and null keys are packed like any
    other; other columns are not read. An empty table gives no pieces.
    """
    ids = stored(tokenize(docs, tokenizer, end, text, key))
    # One row per partition: few, whatever the documents.
    totals = ids.groupBy("part").agg(F.max(F.col("offset") + F.length("ids") / 4).cast("bigint").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    placed = ids.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("offset")).alias("at"), "ids")
    return placed.mapInArrow(lambda batches: cut(batches, length), PIECES)


def cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The pieces of placed documents, without the words that this worker has kept from tokenizing."""
    forget()
    for batch in batches:
        for rows in blocks(batch, "ids"):
            yield pieces(rows, length)


def pieces(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Cut documents placed in the token stream at every multiple of ``length``."""
    key, at, ids = rows.column(0), rows.column(1).to_numpy(), rows.column(2).to_pylist()
    size = np.array([len(x) // 4 for x in ids], np.int64)
    first, last = at // length, (at + size - 1) // length
    count = last - first + 1
    row = np.repeat(np.arange(len(ids)), count)
    sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = np.maximum(at[row], sequence * length)
    stop = np.minimum(at[row] + size[row], (sequence + 1) * length)
    start = begin - at[row]
    parts = [ids[r][4 * a : 4 * b] for r, a, b in zip(row.tolist(), start.tolist(), (stop - at[row]).tolist())]
    columns = [key.take(pa.array(row)), start, stop - begin, pa.array(parts, pa.binary()), size[row], sequence, begin - sequence * length]
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [c.split()[0] for c in PIECES.split(", ")])


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences: ``sequence_id`` and ``ids``, joined from their pieces in order."""
    part = F.struct("offset", "ids")
    return pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, cast('' as binary), (all, p) -> all || p.ids)").alias("ids")
    )
