"""Byte-level BPE: text to token ids and back to bytes, with exact appends and local edits."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bpe import MergeTable, extend, follow
from .columns import Recent, kept, map_texts

#: Splits a text into the pieces that are encoded one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """A vocabulary of byte strings with ranks, in the form "base64 rank" per line.

    Ids are packed as little-endian 32-bit integers.
    """

    def __init__(self, vocabulary: bytes, split: str = SPLIT):
        self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self.bytes = {i: token for token, i in self.ids.items()}
        self.decimal = {i: str(i) for i in self.bytes}
        self.table = MergeTable(self.ids)
        self.pieces = regex.compile(split).findall
        self.known = Recent(lambda piece: self.encode_pieces([piece])[piece])

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids of different pieces; in order, each goes on from what it shares with the one before."""
        found, before, last = {}, b"", []
        for piece in sorted(pieces):
            data = piece.encode()
            whole = self.packed.get(data)  # a piece that is itself a token is never taken apart
            if whole is None:
                same = 0
                for a, b in zip(before, data):
                    if a != b:
                        break
                    same += 1
                del last[same:]
                extend(self.table, data, last)
                before = data
                whole = b"".join(map(self.packed.__getitem__, follow(last)))
            found[piece] = whole
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.pieces(text) for text in texts]
        self.known.learn(self.encode_pieces(self.known.unknown(set().union(*split))))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, memoryview(ids).cast("i")))

    def decimals(self, ids: bytes) -> str:
        return " ".join(map(self.decimal.__getitem__, memoryview(ids).cast("i")))


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file's content, which goes to the executors with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_column(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", split: str = SPLIT) -> DataFrame:
    """Add each text's token ids, packed as little-endian 32-bit integers; a null text has none.

    A column of the same name is replaced. Texts are encoded whole.
    """
    data = read_vocabulary(vocabulary)

    def add(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(kept(ByteTokens, data, split).encode(texts.fill_null("").to_pylist()), pa.binary())]

    return map_texts(docs, text, add, f"`{ids}` binary")


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text", split: str = SPLIT) -> DataFrame:
    """Encode each text and decode its ids again, in one pass.

    Adds the number of ids, the SHA-256 of them as decimal numbers joined by a space,
    and that of the decoded bytes: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.
    A null text is empty; columns of these names are replaced.
    """
    data = read_vocabulary(vocabulary)

    def add(texts: pa.Array) -> list[pa.Array]:
        tokens = kept(ByteTokens, data, split)
        rows = []
        for ids in tokens.encode(texts.fill_null("").to_pylist()):
            rows.append((len(ids) // 4, sha256(tokens.decimals(ids).encode()).hexdigest(), sha256(tokens.decode(ids)).hexdigest()))
        return [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]

    return map_texts(docs, text, add, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def decode(ids: Column, vocabulary: str) -> Column:
    """The bytes that packed token ids stand for; null for null."""
    return _each(ids, vocabulary, ByteTokens.decode, "binary")


def decimals(ids: Column, vocabulary: str) -> Column:
    """Packed token ids as decimal numbers joined by a space; null for null."""
    return _each(ids, vocabulary, ByteTokens.decimals, "string")


def _each(ids: Column, vocabulary: str, function: Callable, kind: str) -> Column:
    data = read_vocabulary(vocabulary)

    @F.arrow_udf(kind)
    def apply(rows: pa.Array) -> pa.Array:
        tokens = kept(ByteTokens, data, SPLIT)
        return pa.array([None if x is None else function(tokens, x) for x in (row.as_py() for row in rows)], getattr(pa, kind)())

    return apply(ids)
